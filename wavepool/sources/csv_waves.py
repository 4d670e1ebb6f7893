"""Read responses from a table of wide CSV exports, each with its own header.

Spark's CSV source needs one schema for all files and does not number records, so tasks parse the
files with the standard library's reader. Files that tasks can open directly are read by byte range.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wavepool.functions.codes import drop_zero_fraction
from wavepool.operators.joins import Lookup
from wavepool.runtime import map_batches, stored
from wavepool.sources import decoding
from wavepool.sources.csv_ranges import (
    RECORD_PATTERN,
    RANGE_SCAN_FIELDS,
    read_header_bytes,
    resolve_record_boundaries,
    scan_range,
)
from wavepool.sources.decoding import (
    VALUES_PER_CHUNK,
    UnreadableFile,
    iter_file_rows,
    to_record_batches,
    distribute_splits,
    build_response_batch,
)
from wavepool.sources.direct_files import open_file
from wavepool.sources.tables import SCHEMAS

_SOURCE_FIELDS = {"archive_id": pa.string(), "file_path": pa.string()}
_INT64 = pa.int64()
# Adding ``shift`` to a byte offset within a split gives the offset in its source file.
_SPLIT_SCHEMA = pa.schema(
    _SOURCE_FIELDS
    | {
        "problem": pa.string(),
        "n_before": _INT64,
        "shift": _INT64,
        "n_bytes": _INT64,
        "content": pa.binary(),
    }
)
_ERROR_SCHEMA = pa.schema(
    _SOURCE_FIELDS
    | {"caseid": _INT64, "problem": pa.string(), "fields": pa.list_(pa.string())}
    | {"first_byte": _INT64, "n_bytes": _INT64, "n_lines": _INT64}
)
_RANGE_SCAN_SCHEMA = pa.schema(
    _SOURCE_FIELDS
    | {
        "uri": pa.string(),
        "length": _INT64,
        "first_byte": _INT64,
        "header_bytes": _INT64,
        "problem": pa.string(),
    }
    | RANGE_SCAN_FIELDS
)
_ENCODING_ERROR = "not UTF-8"

Record = tuple[int, list[str]]


def split_csv_files(files: DataFrame) -> DataFrame:
    """Materialize each file's splits, or its ``problem`` if it is unreadable, in one pass over the content."""
    split_bytes = decoding.PIECE_BYTES
    if "uri" in files.columns:
        return _split_by_ranges(files, split_bytes)

    def split_file(file_row: dict) -> Iterator[dict]:
        source_fields = {name: file_row[name] for name in _SOURCE_FIELDS}
        try:
            yield from (
                source_fields | split
                for split in _split_content(file_row["content"], split_bytes)
            )
        except UnreadableFile as error:
            yield source_fields | {"problem": str(error)}

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (
                split
                for file_row in iter_file_rows(batches)
                for split in split_file(file_row)
            ),
            _SPLIT_SCHEMA,
        )

    return stored(map_batches(files, split_batches, from_arrow_schema(_SPLIT_SCHEMA)))


def csv_responses(parts: DataFrame) -> DataFrame:
    """Return one row per well-formed record and variable. Empty fields become null, and ``3.0`` becomes ``3``."""
    raw_responses = map_batches(
        distribute_splits(parts), _decode_batches, SCHEMAS["responses"]
    )
    return raw_responses.withColumn(
        "value_code", drop_zero_fraction(F.nullif("value_code", F.lit("")))
    )


def csv_problems(parts: DataFrame) -> DataFrame:
    """Report the malformed records and unreadable files (null ``caseid``) that ``csv_responses`` skips.

    Each record includes ``first_byte``, ``n_bytes`` and ``n_lines``, which show how much of a file
    an unclosed quote has consumed.
    """

    def find_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (
                error
                for split in iter_file_rows(batches)
                for error in _find_malformed_records(split)
            ),
            _ERROR_SCHEMA,
        )

    file_errors = parts.select(*_SOURCE_FIELDS, "problem").dropna(subset="problem")
    record_errors = map_batches(
        distribute_splits(parts), find_errors, from_arrow_schema(_ERROR_SCHEMA)
    )
    return record_errors.unionByName(file_errors, allowMissingColumns=True)


def _split_by_ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    """Compute splits as byte offsets into their files. Each scan reads at most a range, the header and one record."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (
                part | _scan_file_range(part, split_bytes)
                for part in iter_file_rows(batches)
            ),
            _RANGE_SCAN_SCHEMA,
        )

    listing = Lookup.of(files).table
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        n_cores, (listing.agg(F.sum("length")).first()[0] or 0) // decoding.TASK_BYTES
    )
    ranges = listing.withColumn(
        "first_byte", F.explode(F.sequence(F.lit(0), "length", F.lit(split_bytes)))
    )
    repartitioned = ranges.repartition(n_tasks, "file_path", "first_byte")
    scans = stored(
        map_batches(repartitioned, scan_batches, from_arrow_schema(_RANGE_SCAN_SCHEMA))
    )
    primary_error = F.max_by("problem", F.col("problem") == _ENCODING_ERROR).alias(
        "problem"
    )
    unreadable_files = Lookup.of(
        scans.dropna(subset="problem").groupBy(*_SOURCE_FIELDS).agg(primary_error)
    )
    record_ranges = resolve_record_boundaries(
        unreadable_files.select("file_path").join_onto(
            scans, ["file_path"], "left_anti"
        )
    )
    shift = F.col("start") - F.col("header_bytes")
    splits = record_ranges.withColumns(
        {"shift": shift, "n_bytes": F.col("end") - shift}
    )
    return stored(splits.unionByName(unreadable_files.table, allowMissingColumns=True))


def _scan_file_range(part: dict, split_bytes: int) -> dict:
    try:
        with _open_unchanged_file(part) as file:
            header = read_header_bytes(file)
            start = part["first_byte"]
            scan_result = scan_range(file, start, start + split_bytes, len(header))
        _parse_csv(io.BytesIO(header))
        return scan_result | {"header_bytes": len(header)}
    except UnreadableFile as error:
        return {"problem": str(error)}
    except UnicodeDecodeError:
        return {"problem": _ENCODING_ERROR}


@contextmanager
def _open_unchanged_file(part: dict) -> Iterator[pa.NativeFile]:
    with open_file(part["uri"]) as file:
        if file.size() != part["length"]:
            raise UnreadableFile("changed since it was listed")
        yield file


def _content(split: dict) -> bytes:
    """Return a split's bytes as a standalone CSV file, including the header."""
    if "uri" not in split:
        return split["content"]
    with _open_unchanged_file(split) as file:
        return file.read_at(split["header_bytes"], 0) + file.read_at(
            split["end"] - split["start"], split["start"]
        )


def _parse_csv(file: io.BytesIO) -> tuple[list[str], Iterator[Record]]:
    """Return the validated header and an iterator over the records, numbered from 1."""
    content = file.getvalue()
    try:
        content.decode()
    except UnicodeDecodeError as error:
        raise UnreadableFile(_ENCODING_ERROR) from error
    if content.startswith(codecs.BOM_UTF8):
        file.seek(len(codecs.BOM_UTF8))
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    records = _enumerate_records(csv.reader(map(bytes.decode, file), strict=True))
    _, header = next(records, (0, []))
    if not header:
        raise UnreadableFile("no header")
    if len(set(header)) < len(header):
        raise UnreadableFile("a name occurs twice in the header")
    return header, records


def _enumerate_records(reader: Iterator[list[str]]) -> Iterator[Record]:
    """All records from 0. A blank line has one empty field, and broken quoting gives none."""
    for record_number in count():
        try:
            yield record_number, next(reader) or [""]
        except csv.Error:
            yield record_number, []
        except StopIteration:
            return


def _split_content(content: bytes, split_bytes: int) -> Iterator[dict]:
    """Split a file at record boundaries, matching many records per step. Each split includes the header."""
    file = io.BytesIO(content)
    _parse_csv(file)
    header = content[: file.tell()]
    start = file.tell()
    n_before = 0
    records_per_step = max(
        content.count(b"\n") * split_bytes // (8 * max(len(content), split_bytes)), 1
    )
    step_regex = re.compile(b"(?:%b){%d}+" % (RECORD_PATTERN, records_per_step))
    while start < len(content):
        end, n_records = start, 0
        while end < min(start + split_bytes, len(content)):
            match = step_regex.match(content, end)
            end = match.end() if match else len(content)
            n_records = n_records + records_per_step
        split_content = header + content[start:end]
        yield {
            "n_before": n_before,
            "shift": start - len(header),
            "n_bytes": len(split_content),
            "content": split_content,
        }
        start, n_before = end, n_before + n_records


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in iter_file_rows(batches):
        header, records = _parse_csv(io.BytesIO(_content(split)))
        valid_records = (record for record in records if len(record[1]) == len(header))
        while chunk := list(
            islice(valid_records, max(VALUES_PER_CHUNK // len(header), 1))
        ):
            record_numbers, rows = zip(*chunk)
            columns = (pa.array(column, pa.string()) for column in zip(*rows))
            yield build_response_batch(
                split, np.array(record_numbers), dict(zip(header, columns))
            )


def _find_malformed_records(split: dict) -> Iterator[dict]:
    content = _content(split)
    file = io.BytesIO(content)
    header, records = _parse_csv(file)
    end = file.tell()
    for record_number, fields in records:
        start, end = end, file.tell()
        if len(fields) != len(header):
            yield {name: split[name] for name in _SOURCE_FIELDS} | {
                "caseid": split["n_before"] + record_number,
                "problem": (
                    f"{len(fields)} fields instead of {len(header)}"
                    if fields
                    else "broken quoting"
                ),
                "fields": fields,
                "first_byte": split["shift"] + start,
                "n_bytes": end - start,
                "n_lines": content.count(b"\n", start, end - 1) + 1,
            }
