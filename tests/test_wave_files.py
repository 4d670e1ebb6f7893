"""Tests for reading downloaded wave files. All corrupt files used here are synthetic."""

import io
import os
import shutil
from datetime import datetime
from random import Random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.plain_reading import as_text, to_long_rows
from tests.stata_files import (
    EXTENDED_MISSING_BYTE,
    MISSING_BYTE,
    MISSING_DOUBLE,
    Variable,
    build_stata_file,
)
from tests.support import assert_rows_equal, write_inputs
from wavepool.operators.joins import Lookup
from wavepool.plans import files, scale
from wavepool.sources import csv_waves, decoding, labelled_waves
from wavepool.sources.decoding import UnreadableFile
from wavepool.sources.stata import StataFile
from wavepool.sources.tables import table_path
from wavepool.sources.wave_files import select_latest_files, read_wave_files
from wavepool.streaming import stream_wave_file_arrivals

VARIABLES = [
    Variable("Id", "d", [7310000000001, 1e22, -0.0], " Größe "),
    Variable("w", "d", [0.1 + 0.2, 1e-7, MISSING_DOUBLE]),
    Variable("f", "f", [0.1, float("nan"), 3], "Single"),
    Variable("c", "4s", ["Ż ", "", "1.0"], "Country"),
    Variable("q1", "b", [-8, MISSING_BYTE, EXTENDED_MISSING_BYTE], "First", "agree"),
    Variable("agree", "i", [1, 2, 3], "Named like a set"),
    Variable("q2", "h", [1, 1, 999], "Second", "agree"),
]
CODES = {
    "Id": ["7310000000001", "1" + "0" * 22, "0"],
    "w": ["0.30000000000000004", "0.0000001", None],
    "f": ["0.1", None, "3"],
    "c": ["Ż ", "", "1.0"],
    "q1": ["-8", None, None],
    "agree": ["1", "2", "3"],
    "q2": ["1", "1", "999"],
}
LABEL_SETS = {
    "agree": {1: "Yes ", -8: "Weiß nicht"},
    "unused": {1: "Never named"},
    "": {1: "Nameless"},
}


@pytest.fixture(params=["whole", "cut"])
def whole_or_cut(request, monkeypatch):
    """Run a test twice: with the default split size, then with one small enough to split every file."""
    if request.param == "cut":
        monkeypatch.setattr(decoding, "PIECE_BYTES", 3)


def write_wave_inputs(tmp_path, contents):
    rows = [(path, datetime(2024, 1, 1), content) for path, content in contents.items()]
    return write_inputs(tmp_path / "input", wave_files=rows)


@pytest.mark.parametrize("order", "<>")
def test_ingest_writes_three_tables_and_quarantines_unreadable_files(
    spark, tmp_path, store, order
):
    valid_bytes = build_stata_file(VARIABLES, LABEL_SETS, order)
    contents = {
        "A/A_v1-9-0.dta": b"",
        "A/A_v1-10-0.dta": valid_bytes,
        "B/B_v1-0-0.dta": valid_bytes,
        "B/B_v2-0-0.dta": valid_bytes[:-1],
        "C/C_v1-0-0.dta": b"",
        "D/D_v1-0-0.dta": valid_bytes.replace(b"118", b"117"),
    }
    for _ in range(2):
        responses = files.ingest_labelled_files(
            spark, write_wave_inputs(tmp_path, contents), store.root
        )
    assert_rows_equal(responses, to_long_rows("A", CODES))
    assert_rows_equal(store.read("responses"), to_long_rows("A", CODES))
    expected_dictionary = [
        ("A", v.name, v.label or None, pos) for pos, v in enumerate(VARIABLES, 1)
    ]
    assert_rows_equal(store.read("var_dictionary"), expected_dictionary)
    expected_labels = [
        ("A", q, str(code), text)
        for q in ("q1", "q2")
        for code, text in LABEL_SETS["agree"].items()
    ]
    assert_rows_equal(store.read("value_labels"), expected_labels)
    expected_errors = [
        ("B", "cut off"),
        ("C", "empty file"),
        ("D", "not a Stata release 118 file"),
    ]
    assert_rows_equal(store.read("unreadable_files").drop("file_path"), expected_errors)


def test_file_truncated_at_any_offset_is_unreadable():
    valid_bytes = build_stata_file(VARIABLES, LABEL_SETS)
    for length in range(len(valid_bytes) - len(b"</stata_dta>")):
        for suffix in (b"", b"</stata_dta>"):
            with pytest.raises(UnreadableFile):
                StataFile(valid_bytes[:length] + suffix)


def test_corrupt_file_is_rejected_or_fully_decoded():
    valid_bytes = build_stata_file(
        [*VARIABLES, Variable("t", "Q", ["a", "", "b"])], LABEL_SETS
    )
    rng = Random(0)
    candidate_offsets = [
        offset + delta
        for offset, byte in enumerate(valid_bytes[:-3])
        if byte
        for delta in (0, 3)
    ]
    for _ in range(5000):
        corrupt_bytes = bytearray(valid_bytes)
        corrupt_bytes[rng.choice(candidate_offsets)] = rng.choice(
            [0, 255, rng.randrange(256)]
        )
        try:
            file = StataFile(bytes(corrupt_bytes))
        except UnreadableFile:
            continue
        assert all(len(file.codes(name, slice(None))) == 3 for name in file.names)


@given(
    st.lists(
        st.tuples(
            st.floats(-1e300, 1e300),
            st.text(st.characters(codec="utf-8", min_codepoint=1)),
        )
    )
)
@settings(deadline=None)
def test_file_written_by_pandas_round_trips(rows):
    buffer = io.BytesIO()
    pandas_df = pd.DataFrame([(0.5, "é" * 3000), *rows], columns=["number", "text"])
    pandas_df.to_stata(buffer, version=118, write_index=False, data_label="<map>")
    file = StataFile(buffer.getvalue())
    assert file.codes("number", slice(None)).to_pylist() == [
        as_text(x + 0) for x in pandas_df.number
    ]
    assert file.codes("text", slice(None)).to_pylist() == list(pandas_df.text)


def test_reads_file_with_no_respondents_or_no_variables():
    assert StataFile(build_stata_file([Variable("v", "b", [])])).names == ["v"]
    assert StataFile(build_stata_file([])).n_respondents == 0


@pytest.mark.parametrize("order", "<>")
def test_splitting_preserves_long_strings_and_case_ids(
    spark, tmp_path, monkeypatch, whole_or_cut, order
):
    monkeypatch.setattr(labelled_waves, "VALUES_PER_CHUNK", 90)
    codes = {
        "n": [str(n) for n in range(2500)],
        "text": ["é" * 3000, "", "a", "b", "a"] * 500,
    }
    variables = [Variable("n", "i", range(2500)), Variable("text", "Q", codes["text"])]
    input_dir = write_wave_inputs(
        tmp_path, {"A/A_v1-0-0.dta": build_stata_file(variables, order=order)}
    )
    assert_rows_equal(
        files.ingest_labelled_files(spark, input_dir), to_long_rows("A", codes)
    )


@pytest.mark.parametrize("with_selection", [False, True])
def test_large_file_is_decoded_in_parallel(
    spark, tmp_path, monkeypatch, with_selection
):
    monkeypatch.setattr(decoding, "PIECE_BYTES", 2000)
    input_dir = write_wave_inputs(
        tmp_path,
        {"A/A_v1-0-0.dta": build_stata_file([Variable("n", "i", range(1, 50_001))])},
    )
    splits = labelled_waves.split_files(
        select_latest_files(read_wave_files(spark, input_dir), "dta")
    )
    selection = (
        Lookup.of(labelled_waves.extract_dictionary(splits)) if with_selection else None
    )
    responses = labelled_waves.decode_labelled_responses(splits, selection)
    assert not any("wave_files" in path for path in responses.inputFiles())
    partition_counts = (
        responses.where("string(caseid) = value_code")
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) < 50_000 / spark.sparkContext.defaultParallelism + 1000

    monkeypatch.setattr(decoding, "TASK_BYTES", 10_000)
    assert (
        labelled_waves.decode_labelled_responses(
            splits, selection
        ).rdd.getNumPartitions()
        > 4 * 50_000 / 10_000
    )


@pytest.mark.parametrize("text", ["Größe", "Weiß", "Ż "])
def test_file_with_invalid_utf8_is_unreadable(text):
    corrupt_bytes = build_stata_file(VARIABLES, LABEL_SETS).replace(
        text.encode(), b"\xff" * len(text.encode())
    )
    with pytest.raises(UnreadableFile, match="not UTF-8"):
        StataFile(corrupt_bytes)


def test_ingest_accepts_directory_instead_of_table(spark, tmp_path):
    wave_dir = tmp_path / "my input" / "wave_files" / "A 1"
    wave_dir.mkdir(parents=True)
    (wave_dir / "A 1_v1-0-0.dta").write_bytes(build_stata_file(VARIABLES))
    (wave_dir / "notes.txt").write_text("Not a data file")
    assert_rows_equal(
        files.ingest_labelled_files(spark, str(tmp_path / "my input")),
        to_long_rows("A 1", CODES),
    )


def test_empty_file_in_directory_supersedes_older_versions(spark, tmp_path, store):
    wave_dir = tmp_path / "wave_files" / "A 1"
    wave_dir.mkdir(parents=True)
    (wave_dir / "A 1_v1-0-0.dta").write_bytes(build_stata_file(VARIABLES))
    (wave_dir / "A 1_v2-0-0.dta").write_bytes(b"")
    assert_rows_equal(files.ingest_labelled_files(spark, str(tmp_path), store.root), [])
    assert_rows_equal(
        store.read("unreadable_files"), [("A 1", "A 1/A 1_v2-0-0.dta", "empty file")]
    )


def test_ingested_tables_feed_downstream_jobs(spark, rough_dir, tmp_path):
    for name in ("wave_files", "label_rules", "survey_waves"):
        shutil.copy(table_path(rough_dir, name), tmp_path)
    files.ingest_labelled_files(spark, str(tmp_path), str(tmp_path))
    expected = scale.harmonize_scale_from_files(spark, rough_dir).collect()
    assert_rows_equal(scale.harmonize_scale_wide(spark, str(tmp_path)), expected)


def test_csv_preserves_record_numbers_and_quarantines_malformed_records(
    spark, tmp_path, store, whole_or_cut
):
    contents = {
        "A/A_v1-0-0.csv": '\ufeffid,Q\r\n1.0,"a,""b""\r\nc"\r\n2\r\n\r\n4, NA\r\n5,""\r\n6,"cut'.encode(),
        "B/B_v1-0-0.csv": b"only\n-3.00\n\n" + b"x" * 200_000,
        "C/C_v1-0-0.csv": b"a,a\n1,2\n",
        "D/D_v1-0-0.csv": b"a\n1\n\xff\n",
        "E/E_v1-0-0.csv": b"",
    }
    records = {1: ("1", 'a,"b"\r\nc'), 4: ("4", " NA"), 5: ("5", None)}
    expected = [
        ("A", n, *pair)
        for n, fields in records.items()
        for pair in zip(("id", "Q"), fields)
    ]
    expected += to_long_rows("B", {"only": ["-3", None, "x" * 200_000]})
    assert_rows_equal(
        files.stack_csv_waves(spark, write_wave_inputs(tmp_path, contents), store.root),
        expected,
    )
    assert_rows_equal(
        store.read("csv_quarantine").drop("archive_id"),
        [
            ("A/A_v1-0-0.csv", 2, "1 fields instead of 2", ["2"], 27, 3, 1),
            ("A/A_v1-0-0.csv", 3, "1 fields instead of 2", [""], 30, 2, 1),
            ("A/A_v1-0-0.csv", 6, "broken quoting", [], 45, 6, 1),
            ("C/C_v1-0-0.csv", None, "a name occurs twice in the header", *[None] * 4),
            ("D/D_v1-0-0.csv", None, "not UTF-8", *[None] * 4),
            ("E/E_v1-0-0.csv", None, "no header", *[None] * 4),
        ],
    )


def test_quarantine_reports_bytes_and_lines_consumed_by_unclosed_quote(
    spark, tmp_path, store, whole_or_cut
):
    contents = {"A/A_v1-0-0.csv": b'a\n1\n"never closed\n' + b"2\n" * 1000}
    assert_rows_equal(
        files.stack_csv_waves(spark, write_wave_inputs(tmp_path, contents), store.root),
        [("A", 1, "a", "1")],
    )
    assert_rows_equal(
        store.read("csv_quarantine").select(
            "caseid", "first_byte", "n_bytes", "n_lines"
        ),
        [(2, 4, 2014, 1001)],
    )


@given(st.text('a,"\r\n', max_size=200), st.integers(1, 100))
@settings(deadline=None, max_examples=1000)
def test_splitting_csv_preserves_records(body, split_bytes):
    def parse_records(content, n_before=0, **_):
        return [
            (n_before + number, fields)
            for number, fields in csv_waves._parse_csv(io.BytesIO(content))[1]
        ]

    content = b"h\n" + body.encode()
    assert [
        record
        for split in csv_waves._split_content(content, split_bytes)
        for record in parse_records(**split)
    ] == parse_records(content)


def test_directory_stream_resumes_after_restart(spark, tmp_path, store):
    wave_dir = tmp_path / "wave_files" / "A+1"
    wave_dir.mkdir(parents=True)

    def run_stream():
        return stream_wave_file_arrivals(spark, str(tmp_path), store.root).select(
            "version", "readable", "is_newest"
        )

    (wave_dir / "A+1_v1-0-0.dta").write_bytes(build_stata_file(VARIABLES))
    assert_rows_equal(run_stream(), [("1-0-0", True, True)])
    (wave_dir / "A+1_v2-0-0.dta").write_bytes(build_stata_file(VARIABLES))
    os.utime(wave_dir / "A+1_v2-0-0.dta", (1e9, 1e9))
    (wave_dir / "A+1_v3-0-0.dta").write_bytes(b"")
    assert_rows_equal(
        run_stream(),
        [("1-0-0", True, False), ("2-0-0", True, False), ("3-0-0", False, True)],
    )
    versions = store.history("file_register")
    run_stream()
    assert store.history("file_register") == versions


def test_partial_download_completed_in_place_is_revalidated(spark, tmp_path, store):
    (tmp_path / "wave_files" / "A").mkdir(parents=True)
    path = tmp_path / "wave_files" / "A" / "A_v1-0-0.dta"
    valid_bytes = build_stata_file(VARIABLES)
    for content, expected in (
        (valid_bytes[:2000], (False, None)),
        (valid_bytes, (True, 3)),
    ):
        path.write_bytes(content)
        os.utime(path, (1e9, 1e9))
        file_register = stream_wave_file_arrivals(spark, str(tmp_path), store.root)
        assert_rows_equal(file_register.select("readable", "n_respondents"), [expected])
