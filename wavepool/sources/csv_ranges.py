"""Parallel detection of record boundaries in CSV files of any size, using byte-range scans.

Whether a line break ends a record depends on all preceding bytes. However, a line can only start in one
of two states: inside or outside quotes. Each task parses its lines under both assumptions, and a window
over the file's ranges then determines which one applies.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Matches one record as the CSV reader delimits it: up to a line break outside quotes. A quote opens only at the
# start of a field, and after a misplaced quote or a carriage return the reader discards the rest of the line.
RECORD_PATTERN = (
    rb"""(?:[^"\r\n]+|(?<=[^,\n])"|"(?:[^"]+|"")*+"(?:[^,\n][^\n]*)?|\r[^\n]*)*+\n"""
)

_PARSE_RESULT_TYPE = pa.struct(
    {"n_ended": pa.int64(), "last_end": pa.int64(), "ends_inside": pa.bool_()}
)
RANGE_SCAN_FIELDS = {"if_outside": _PARSE_RESULT_TYPE, "if_inside": _PARSE_RESULT_TYPE}

_RECORD_REGEX = re.compile(RECORD_PATTERN)
_READ_BYTES = 1 << 16


def read_header_bytes(file: pa.NativeFile) -> bytes:
    """Return the header bytes, or the entire file if it contains no record terminator."""
    content = b""
    bom_regex = re.compile(rb"(?:\xef\xbb\xbf)?")
    for chunk in _iter_remaining_chunks(file, 0):
        content += chunk
        bom_length = bom_regex.match(content).end()
        if record := _RECORD_REGEX.match(content[bom_length:]):
            return content[: bom_length + record.end()]
    return content


def scan_range(file: pa.NativeFile, start: int, end: int, header_bytes: int) -> dict:
    """Compute ``RANGE_SCAN_FIELDS`` for the data lines that start in a byte range. Raises on invalid UTF-8."""
    start, lines = _read_lines_in_range(file, max(start, header_bytes), end)
    lines.decode()
    is_last = bool(lines) and start + len(lines) == file.size()
    return {
        "if_outside": _parse_lines(lines, start, is_last),
        "if_inside": _parse_lines(b'"' + lines, start - 1, is_last),
    }


def resolve_record_boundaries(scans: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` offsets and the preceding record count to each range in which a record ends.

    A range preserves the quote state, flips it, or resets it to the same value from either initial state.
    The state after a range is therefore the most recent reset value, toggled once per flip since then.
    """
    file_window = Window.partitionBy("file_path").orderBy("first_byte")
    from_outside, from_inside = (
        F.col(name)["ends_inside"].cast("int") for name in RANGE_SCAN_FIELDS
    )
    reset_state = F.when(from_outside == from_inside, from_outside + F.col("n_flips"))
    quote_state = (
        F.coalesce(F.last(reset_state, ignorenulls=True).over(file_window), F.lit(0))
        + F.col("n_flips")
    ) % 2
    parse_result = F.when(
        F.lag("state").over(file_window) == 1, F.col("if_inside")
    ).otherwise(F.col("if_outside"))
    return (
        scans.withColumn(
            "n_flips", F.count_if(from_outside > from_inside).over(file_window)
        )
        .withColumn("state", quote_state)
        .withColumn("outcome", parse_result)
        .filter(F.col("outcome.last_end").isNotNull())
        .select(
            *scans.drop("first_byte", *RANGE_SCAN_FIELDS).columns,
            F.coalesce(
                F.lag("outcome.last_end").over(file_window), "header_bytes"
            ).alias("start"),
            F.col("outcome.last_end").alias("end"),
            (
                F.sum("outcome.n_ended").over(file_window) - F.col("outcome.n_ended")
            ).alias("n_before"),
        )
    )


def _parse_lines(lines: bytes, start: int, is_last: bool) -> dict:
    n_ended = end = 0
    while record := _RECORD_REGEX.match(lines, end):
        n_ended, end = n_ended + 1, record.end()
    # EOF terminates any open record.
    last_end = start + len(lines) if is_last else start + end if n_ended else None
    return {"n_ended": n_ended, "last_end": last_end, "ends_inside": end < len(lines)}


def _read_lines_in_range(
    file: pa.NativeFile, start: int, end: int
) -> tuple[int, bytes]:
    """Return the offset and bytes of the complete lines that start in a range. Requires ``start > 0``."""
    end = min(end, file.size())
    _, _, lines = (
        file.read_at(end - start + 1, start - 1).partition(b"\n")
        if start < end
        else (b"",) * 3
    )
    start = end - len(lines)
    for chunk in (
        _iter_remaining_chunks(file, end) if lines and not lines.endswith(b"\n") else ()
    ):
        line_tail, line_break, _ = chunk.partition(b"\n")
        lines += line_tail + line_break
        if line_break:
            break
    return start, lines


def _iter_remaining_chunks(file: pa.NativeFile, start: int) -> Iterator[bytes]:
    """Yield the file's bytes from ``start`` onwards, in chunks that double in size."""
    chunk_size = _READ_BYTES
    while start < file.size():
        yield file.read_at(min(chunk_size, file.size() - start), start)
        start = start + chunk_size
        chunk_size = 2 * chunk_size
