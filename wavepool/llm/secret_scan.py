"""Detect and redact credentials in text, including those nested in any number of encoding layers."""

import re
from collections import deque
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.llm.blocks import sanitize_text, with_block_columns
from wavepool.llm.decoders import ENCODINGS, CompressedPayload, DecodedText
from wavepool.llm.inflation import (
    DecompressionBombError,
    DecodeBudget,
    iter_decompressed_passages,
)

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# A decompression bomb cannot be fully scanned, so it is reported as this kind instead of passing silently.
OPAQUE = "opaque"
SECRET_KINDS = (*SECRET_PATTERNS, OPAQUE)

# A text is treated as a decompression bomb if its decoded layers exceed this base character budget
# plus its own length times the maximum deflate ratio.
_FUSE_CHARACTERS, _DEFLATE_RATIO = 256 << 20, 1032

_COMPILED_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in SECRET_PATTERNS.items()
}
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in SECRET_PATTERNS.values()),
        *(e.sign.pattern for e in ENCODINGS),
    ]
)
_FINDINGS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>"


class Finding(NamedTuple):
    """A detected secret, with its code point span in the original text and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


class _Layer(NamedTuple):
    text: str
    encodings: tuple[str, ...] = ()
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return (
            (int(self.starts[start]), int(self.ends[end - 1]))
            if self.encodings
            else (start, end)
        )

    def inner(self, encoding: str, decoded: DecodedText) -> "_Layer":
        if not self.encodings:
            return _Layer(decoded.text, (encoding,), decoded.starts, decoded.ends)
        encodings = (*self.encodings, encoding)
        return _Layer(
            decoded.text,
            encodings,
            self.starts[decoded.starts],
            self.ends[decoded.ends - 1],
        )


def scan_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Add a ``secrets`` column listing each text's findings, sorted by start, kind and end.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the key name instead.

    Null or empty text gets an empty list, and long texts are scanned in full. Rows are processed
    independently, including duplicates, so there is no shuffle. An existing ``secrets`` column is
    overwritten, and empty input produces empty output.
    """

    def collect_findings(block: pa.RecordBatch) -> dict:
        secrets = [[]] * len(block)
        for row_idx, _, findings in _scan_block(block["text"], whole_matches):
            secrets[row_idx] = findings
        return {"secrets": secrets}

    return with_block_columns(
        docs, [sanitize_text()], collect_findings, _FINDINGS_SCHEMA
    )


def redact_secrets(docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in ``text`` with ``marker`` and add the number of findings as ``n_secrets``.

    Overlapping secrets share one marker. No rows are dropped, and text without secrets, including
    null or empty text, is unchanged.
    """

    def redact_block(block: pa.RecordBatch) -> dict:
        redactions = [(0, None)] * len(block)
        for row_idx, text, findings in _scan_block(block["text"]):
            segments, cursor = [], 0
            for finding in findings:
                if finding.start >= cursor:
                    segments.append(text[cursor : finding.start])
                cursor = max(cursor, finding.end)
            redactions[row_idx] = len(findings), marker.join([*segments, text[cursor:]])
        return {"n_secrets": redactions}

    redacted = with_block_columns(
        docs,
        [sanitize_text()],
        redact_block,
        "n_secrets struct<n: bigint, text: string>",
    )
    return redacted.withColumns(
        {
            "text": F.coalesce("n_secrets.text", "text"),
            "n_secrets": F.col("n_secrets.n"),
        }
    )


def find_secrets(text: str, whole_matches: bool = False) -> list[Finding]:
    """Scan a text and its recursively decoded layers for secrets, until no new layers remain.

    To limit memory use, the next passage of a compressed payload is read only when the worklist is empty.
    """
    layers_by_span: dict[tuple[str, int, int], tuple[str, ...]] = {}
    budget = DecodeBudget(_FUSE_CHARACTERS + _DEFLATE_RATIO * len(text))
    worklist = deque([_Layer(text)])
    streams = []
    seen = set()

    def iter_decompressed_layers(
        payload: bytes, span: tuple[int, int], encodings: tuple[str, ...]
    ) -> Iterator[_Layer]:
        try:
            for passage in iter_decompressed_passages(payload, budget):
                yield _Layer(
                    passage,
                    encodings,
                    *(
                        np.broadcast_to(np.int32(offset), len(passage))
                        for offset in span
                    ),
                )
        except DecompressionBombError:
            layers_by_span.setdefault((OPAQUE, *span), encodings)

    def enqueue_decoded(
        layer: _Layer, encoding: str, decoded: DecodedText | CompressedPayload
    ) -> None:
        if isinstance(decoded, CompressedPayload):
            span = layer.origin(decoded.start, decoded.end)
            streams.append(
                iter_decompressed_layers(
                    decoded.payload, span, (*layer.encodings, encoding)
                )
            )
        elif decoded.text:
            inner = layer.inner(encoding, decoded)
            try:
                budget.burn(len(inner.text))
                worklist.append(inner)
            except DecompressionBombError:
                layers_by_span.setdefault(
                    (OPAQUE, *inner.origin(0, len(inner.text))), inner.encodings
                )

    while worklist or streams:
        layer = worklist.popleft() if worklist else next(streams[-1], None)
        if layer is None:
            streams.pop()
        elif (dedup_key := _layer_dedup_key(layer)) not in seen:
            seen.add(dedup_key)
            for kind, start, end in _iter_matches(layer.text, whole_matches):
                layers_by_span.setdefault(
                    (kind, *layer.origin(start, end)), layer.encodings
                )
            for encoding, signature, decode in ENCODINGS:
                for decoded in (
                    decode(layer.text) if signature.search(layer.text) else ()
                ):
                    enqueue_decoded(layer, encoding, decoded)
    findings = (Finding(*span, layers) for span, layers in layers_by_span.items())
    return sorted(
        findings,
        key=lambda f: (f.start, bool(f.layers), SECRET_KINDS.index(f.kind), f.end),
    )


def _scan_block(
    texts: pa.Array, whole_matches: bool = False
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield (row index, text, findings) for each text that contains secrets.

    A linear-time regex prefilter skips texts with nothing to match or decode.
    """
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py()
        if findings := find_secrets(text, whole_matches):
            yield row_idx, text, findings


def _iter_matches(text: str, whole_matches: bool) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield kind, match.start() if whole_matches else start, end


def _layer_dedup_key(layer: _Layer) -> tuple:
    """Key a layer by text digest and source span, to skip repeats from cycles or a different decoding order."""
    digest = blake2b(layer.text.encode(errors="surrogatepass"), digest_size=16).digest()
    return digest, layer.origin(0, len(layer.text))
