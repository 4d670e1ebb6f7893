"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import base64
import bz2
import gzip
import hashlib
import html
import lzma
import re
import tracemalloc
import zlib
from contextlib import suppress
from urllib.parse import quote, unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import read_input_rows
from wavepool.llm.jobs import secret_report
from wavepool.llm.secret_scan import OPAQUE, find_secrets, redact_secrets, scan_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_PASSWORD_ASSIGNMENT = "password = 'made-up-value'"
SECRET_KINDS = ("assign", "access", "hex")

ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "escapes": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "references": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "full width": lambda text: "".join(
        c if c in " \n" else chr(ord(c) + 0xFEE0) for c in text
    ),
    "zero width": "\u200b".join,
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(f"ÿ~~?? {text}".encode())
    .decode()
    .rstrip("="),
    "mail base64": lambda text: base64.encodebytes(f"{'x' * 40} {text}".encode())
    .decode()
    .strip(),
    "named base64": lambda text: "x-key-" + base64.b64encode(text.encode()).decode(),
    "named gzip": lambda text: "blob_"
    + base64.urlsafe_b64encode(gzip.compress(text.encode())).decode(),
    "utf-16 base64": lambda text: base64.b64encode(text.encode("utf-16")).decode(),
    "hex": lambda text: text.encode().hex().upper(),
    **{
        module.__name__: lambda text, module=module: base64.b64encode(
            module.compress(text.encode())
        ).decode()
        for module in (gzip, zlib, bz2, lzma)
    },
}


def reference_findings(text, whole_matches=False):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(assign_pattern, 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(0 if whole_matches else group), kind, match.end(group))
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(SECRET_KINDS[kind], start, end) for start, kind, end in sorted(spans)]


TEXT_FRAGMENTS = [
    "token",
    "ToKen",
    "to\u212aen",
    "api_key",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "abc",
    "AKIA",
    "0" * 8,
    "é😀",
    "%41",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_plaintext_findings_match_reference_patterns(text):
    assert [
        finding[:3] for finding in find_secrets(text) if not finding.layers
    ] == reference_findings(text)


@pytest.mark.parametrize("outer", ["url", "escapes", "base64", "gzip"])
@pytest.mark.parametrize("inner", ENCODERS)
def test_detects_secret_under_two_encoding_layers(inner, outer):
    encoded = ENCODERS[outer](ENCODERS[inner](FAKE_PASSWORD_ASSIGNMENT))
    findings = [
        finding
        for finding in find_secrets(f"é😀 {encoded} after")
        if finding.kind == "assign"
    ]
    assert findings and all(
        finding.layers and 3 <= finding.start < finding.end <= 3 + len(encoded)
        for finding in findings
    )


def test_span_maps_to_exact_source_offsets_of_secret():
    text = "😀 see ?token%3Dmade%2Dup%2Dvalue%26next"
    (finding,) = find_secrets(text)
    assert (text[finding.start : finding.end], finding.layers) == (
        "made%2Dup%2Dvalue",
        ("url",),
    )

    text = (
        "https://example.com/some/path/"
        + base64.b64encode(f"é {FAKE_ACCESS_KEY}7 and more".encode()).decode()
    )
    (finding,) = find_secrets(text)
    assert (
        base64.b64decode(text[finding.start : finding.end]).decode()
        == FAKE_ACCESS_KEY + "7"
    )


@pytest.mark.parametrize(
    "name", ["a_", "id_", "ref-", "blob_", "x-key-", "session__state--"]
)
def test_prefix_before_encoded_data_only_shifts_span(name):
    encoded = ENCODERS["base64"](FAKE_PASSWORD_ASSIGNMENT)
    (baseline,) = find_secrets(encoded)
    assert find_secrets(name + encoded) == [
        baseline._replace(
            start=baseline.start + len(name), end=baseline.end + len(name)
        )
    ]


@pytest.mark.parametrize("charset", ["utf-16-le", "utf-16-be", "utf-32"])
def test_span_covers_only_the_secret_in_utf16_and_utf32(charset):
    text = FAKE_PASSWORD_ASSIGNMENT.encode(charset).hex().upper()
    (assignment,) = (
        finding for finding in find_secrets(text) if finding.kind == "assign"
    )
    assert (
        bytes.fromhex(text[assignment.start : assignment.end]).replace(b"\0", b"")
        == b"made-up-value"
    )


def test_no_false_positives_on_slugs_separators_and_encoded_zeros():
    assert not find_secrets(
        f"How-To-Bake-Bread-In-2024 MAX_ROWS_PER_GROUP_OF_FILES {'-' * 80} {'A' * 80}"
    )


def test_decodes_deeply_nested_layers_and_reports_each_occurrence():
    encoded = FAKE_PASSWORD_ASSIGNMENT
    for encoding in ["url", "base64", "gzip"] * 6:
        encoded = ENCODERS[encoding](encoded)
    first, second = find_secrets(f"{encoded} {encoded}")
    assert (
        first.layers.count("base64") == 12 and first.end <= len(encoded) < second.start
    )


def test_terminates_on_escapes_that_decode_to_themselves():
    assert find_secrets("&nosuchname; %FF \\ud800 " + "\\" * 1000) == []


def test_reports_decompression_bomb_as_opaque_with_bounded_memory():
    bomb = base64.b64encode(
        gzip.compress(gzip.compress(b" " * (20 << 20)) * 500)
    ).decode()
    tracemalloc.start()
    findings = find_secrets(f"{FAKE_ACCESS_KEY} {bomb} harmless%20escape")
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [finding[:3] for finding in findings] == [
        ("access", 0, 20),
        (OPAQUE, 21, 21 + len(bomb)),
    ]
    assert peak_bytes < 30 << 20


@pytest.mark.parametrize("n_before", [(1 << 20) - 12, 9 << 20])
def test_detects_secret_at_any_offset_in_large_compressed_log(n_before):
    log = ("all is well\n" * (n_before // 11))[
        : n_before - 1
    ] + f"\n{FAKE_PASSWORD_ASSIGNMENT}\n"
    encoded = base64.b64encode(bz2.compress(gzip.compress(log.encode()))).decode()
    assert [finding[:3] for finding in find_secrets(encoded)] == [
        ("assign", 0, len(encoded))
    ]


def test_no_false_positives_on_long_line_with_deeply_nested_escapes():
    assert (
        find_secrets(
            f"{generate_text(70_000, 'line')} a%{'25' * 8}20b and c&{'amp;' * 8}lt;d"
        )
        == []
    )


def kinds_by_naive_decoding(text):
    """Return the secret kinds found by recursively applying every decoder to the whole text until nothing changes."""
    decoded = {
        unquote(text),
        html.unescape(text),
        re.sub(r"\\u(....)", lambda match: chr(int(match[1], 16)), text),
    }
    for decompress in (bytes, gzip.decompress):
        with suppress(ValueError, OSError):
            decoded.add(decompress(base64.b64decode(text, validate=True)).decode())
    return {kind for kind, *_ in reference_findings(text)}.union(
        *map(kinds_by_naive_decoding, decoded - {text})
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                FAKE_ACCESS_KEY,
                FAKE_PASSWORD_ASSIGNMENT,
                "0f" * 12,
                "token: no",
                "just some words",
            ]
        ),
        max_size=3,
    ),
    st.lists(
        st.sampled_from(["url", "escapes", "references", "base64", "gzip"]), max_size=4
    ),
)
def test_detected_kinds_match_naive_recursive_decoding(parts, layers):
    text = " and ".join(["to begin with", *parts])
    for encoding in layers:
        text = ENCODERS[encoding](text)
    assert {finding.kind for finding in find_secrets(text)} == kinds_by_naive_decoding(
        text
    )


def test_dataframe_scan_matches_find_secrets(spark):
    secret_texts = [
        f"before {encode(secret)}"
        for encode in ENCODERS.values()
        for secret in (FAKE_PASSWORD_ASSIGNMENT, FAKE_ACCESS_KEY)
    ]
    clean_texts = [
        encode("nothing to see in this sentence") for encode in ENCODERS.values()
    ]
    texts = [
        *secret_texts,
        generate_text(300_000, "long") + " " + FAKE_ACCESS_KEY,
        *clean_texts,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_extra_columns(create_documents_df(spark, texts), "secrets")
    rows = scan_secrets(docs.union(docs)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert [
            (*finding[:3], tuple(finding.layers)) for finding in row.secrets
        ] == find_secrets(row.text or "")
        assert bool(row.secrets) == (row.doc_id <= len(secret_texts))
    assert scan_secrets(create_documents_df(spark, [])).count() == 0


def test_redaction_replaces_only_secrets(spark):
    secret_texts = [
        f'é token = "{"ab12" * 8}" and {FAKE_ACCESS_KEY}.',
        f"blob {ENCODERS['gzip'](FAKE_PASSWORD_ASSIGNMENT)} end",
    ]
    redacted_df = redact_secrets(
        with_extra_columns(
            create_documents_df(spark, [*secret_texts, *EDGE_CASE_TEXTS]), "n_secrets"
        )
    )
    rows = redacted_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        'é token = "[REDACTED]" and [REDACTED].',
        "blob [REDACTED] end",
        *EDGE_CASE_TEXTS,
    ]
    assert [row.n_secrets for row in rows[:3]] == [3, 1, 0]
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").count() == 0


def test_report_lists_plaintext_and_encoded_findings(spark, sample_dir, tmp_path):
    texts = [row["text"] for row in read_input_rows(sample_dir, "documents")] + [
        None,
        "token%3Dmade-up",
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_by_id(secret_report(spark, str(tmp_path)))
    for doc_id, findings in enumerate(
        reference_findings(text, whole_matches=True) for text in texts
    ):
        plaintext_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in findings
        )
        counts = [
            sum(finding[0] == kind for finding in findings) for kind in SECRET_KINDS
        ]
        spans = "encoded_assign:0:15" if doc_id == len(texts) - 1 else plaintext_spans
        assert tuple(report[doc_id]) == (
            doc_id,
            *counts,
            hashlib.sha256(plaintext_spans.encode()).hexdigest(),
            spans,
        )


def test_report_spans_whole_assignment_but_applies_min_length_to_value(spark, tmp_path):
    texts = [f'😀 Token = "{"0f" * 12}" {FAKE_ACCESS_KEY} password: short']
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "assign:2:35,hex:11:35,access:37:57"
    (row,) = secret_report(spark, str(tmp_path)).collect()
    assert tuple(row) == (
        0,
        1,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
