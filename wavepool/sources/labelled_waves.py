"""Extract responses, dictionary rows and value labels from a DataFrame of labelled (Stata) wave files.

Each file is divided into splits that are decoded in parallel. With a ``uri`` column, a split is a byte range
read directly from the source file. With a ``content`` column, the splits are extracted and materialized.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wavepool.operators.joins import Lookup
from wavepool.runtime import map_batches, stored
from wavepool.sources import decoding
from wavepool.sources.decoding import (
    VALUES_PER_CHUNK,
    UnreadableFile,
    iter_file_rows,
    to_record_batches,
    distribute_splits,
    build_response_batch,
    with_selected_variables,
)
from wavepool.sources.direct_files import open_file
from wavepool.sources.stata import StataFile, value_type
from wavepool.sources.stata_ranges import StataRangeReader
from wavepool.sources.tables import SCHEMAS

_TEXT, _NUMBER = pa.string(), pa.int64()
_SOURCE_COLUMNS = ("archive_id", "file_path")
_ERROR_FIELDS = dict.fromkeys((*_SOURCE_COLUMNS, "problem"), _TEXT)
_METADATA_FIELDS = _ERROR_FIELDS | {
    "n_respondents": _NUMBER,
    "variables": pa.list_(
        pa.struct(
            {
                "var_name": _TEXT,
                "var_label": _TEXT,
                "label_set": _TEXT,
                "storage": _NUMBER,
            }
        )
    ),
    "label_sets": pa.map_(_TEXT, pa.map_(pa.int32(), _TEXT)),
}
_SPLIT_FIELDS = {"n_before": _NUMBER, "n_bytes": _NUMBER}
_RANGE_FIELDS = _SPLIT_FIELDS | {
    "uri": _TEXT,
    "length": _NUMBER,
    "n_rows": _NUMBER,
    "has_text": pa.bool_(),
    "text_blocks": pa.list_(pa.list_(_NUMBER)),
}


def describe_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its respondent count, variables and label sets, or an error in ``problem``."""
    if "uri" in files.columns:
        return (
            split_files(files)
            .where(F.col("n_bytes").isNull())
            .select(*_METADATA_FIELDS)
        )
    return _read_files(files, partial(_split_content, None), _METADATA_FIELDS)


def split_files(files: DataFrame) -> DataFrame:
    """Return the metadata rows of ``describe_files`` plus one row per split of each readable file."""
    if "uri" not in files.columns:
        columns = _METADATA_FIELDS | _SPLIT_FIELDS | {"content": pa.binary()}
        return stored(
            _read_files(files, partial(_split_content, decoding.PIECE_BYTES), columns)
        )
    splits_df = stored(
        _read_files(
            files,
            partial(_plan_ranges, decoding.PIECE_BYTES),
            _METADATA_FIELDS | _RANGE_FIELDS,
        )
    )
    corrupt_files = _find_corrupt_files(splits_df)
    valid_df = corrupt_files.select(*_SOURCE_COLUMNS).join_onto(
        splits_df, _SOURCE_COLUMNS, "left_anti"
    )
    return (
        valid_df.unionByName(corrupt_files.table, allowMissingColumns=True)
        if corrupt_files.n_rows
        else splits_df
    )


def unreadable_files(metadata_df: DataFrame) -> DataFrame:
    """Return the files that could not be read, with their error messages."""
    return metadata_df.select("archive_id", "file_path", "problem").dropna(
        subset="problem"
    )


def extract_dictionary(metadata_df: DataFrame) -> DataFrame:
    """Extract dictionary rows from file metadata, converting empty labels to null."""
    variables_df = metadata_df.select(
        "archive_id", F.posexplode("variables").alias("place", "variable")
    )
    return variables_df.select(
        "archive_id",
        "variable.var_name",
        F.nullif("variable.var_label", F.lit("")).alias("var_label"),
        (F.col("place") + 1).alias("var_pos"),
    )


def embedded_value_labels(metadata_df: DataFrame) -> DataFrame:
    """Extract value labels from file metadata, repeating a shared label set for each variable that uses it."""
    variables_df = metadata_df.select("archive_id", "label_sets", F.inline("variables"))
    label_entries = F.explode(F.try_element_at("label_sets", "label_set")).alias(
        "value_code", "value_label"
    )
    labels_df = variables_df.where(F.col("label_set") != "").select(
        "archive_id", "var_name", label_entries
    )
    return labels_df.withColumn("value_code", F.col("value_code").cast("string"))


def decode_labelled_responses(
    splits_df: DataFrame, selection: Lookup | None = None
) -> DataFrame:
    """Decode the readable files from ``split_files`` into one row per respondent and variable.

    If ``selection`` is given, only the selected waves are opened and only the selected variables are decoded.
    """
    splits_df = splits_df.drop("n_respondents", "variables", "label_sets")
    selected_df = (
        splits_df
        if selection is None
        else with_selected_variables(splits_df, selection)
    )
    return map_batches(
        distribute_splits(selected_df), _decode_batches, SCHEMAS["responses"]
    )


def open_splits(rows: Iterable[dict]) -> Iterator[tuple[dict, StataFile]]:
    """Yield each split row with a standalone ``StataFile`` containing its respondents."""
    for (uri, length), splits in groupby(
        rows, lambda split: (split.get("uri"), split.get("length"))
    ):
        if uri is None:
            yield from ((split, StataFile(split["content"])) for split in splits)
            continue
        with _open_ranges(uri, length) as reader:
            yield from ((split, _read_split(reader, split)) for split in splits)


@contextmanager
def _open_ranges(uri: str, length: int) -> Iterator[StataRangeReader]:
    with open_file(uri) as file:
        if file.size() != length:
            raise UnreadableFile("changed since it was listed")
        yield StataRangeReader(file)


def _read_split(reader: StataRangeReader, split: dict) -> StataFile:
    return reader.piece(split["n_before"], split["n_rows"], split["text_blocks"])


def _extract_metadata(file: StataFile, n_respondents: int) -> dict:
    variables = list(
        zip(file.names, file.labels, file.label_set_names, file.storage.values())
    )
    return {
        "n_respondents": n_respondents,
        "variables": variables,
        "label_sets": file.label_sets,
    }


def _split_content(piece_bytes: int | None, download: dict) -> Iterator[dict]:
    file = StataFile(download["content"])
    yield _extract_metadata(file, file.n_respondents)
    for row_offset, split_content in file.pieces(piece_bytes) if piece_bytes else ():
        yield {
            "n_before": row_offset,
            "n_bytes": len(split_content),
            "content": split_content,
        }


def _plan_ranges(piece_bytes: int, download: dict) -> Iterator[dict]:
    file_info = {name: download[name] for name in ("uri", "length")}
    with _open_ranges(**file_info) as reader:
        has_text = _TEXT in map(value_type, reader.described.storage.values())
        file_info |= {
            "has_text": has_text,
            "text_blocks": list(map(list, reader.text_blocks(piece_bytes))),
        }
    yield _extract_metadata(reader.described, reader.n_respondents)
    for row_offset, n_rows, n_bytes in reader.ranges(piece_bytes):
        yield file_info | {"n_before": row_offset, "n_rows": n_rows, "n_bytes": n_bytes}


def _read_files(
    files: DataFrame, parse_file: Callable[[dict], Iterator[dict]], columns: dict
) -> DataFrame:
    schema = pa.schema(columns)

    def parse_or_report_error(download: dict) -> Iterator[dict]:
        source_fields = {name: download[name] for name in _SOURCE_COLUMNS}
        try:
            yield from (source_fields | record for record in parse_file(download))
        except UnreadableFile as error:
            yield source_fields | {"problem": str(error)}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (
                record
                for download in iter_file_rows(batches)
                for record in parse_or_report_error(download)
            ),
            schema,
        )

    return map_batches(files, parse_batches, from_arrow_schema(schema))


def _find_corrupt_files(splits_df: DataFrame) -> Lookup:
    """Validate splits with string columns before decoding, since one invalid string makes the whole file unreadable."""
    schema = pa.schema(_ERROR_FIELDS)

    def iter_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        splits_by_file = groupby(
            iter_file_rows(batches),
            lambda split: [split[name] for name in ("uri", "length", *_SOURCE_COLUMNS)],
        )
        for (uri, length, *source_values), splits in splits_by_file:
            try:
                with _open_ranges(uri, length) as reader:
                    for split in splits:
                        _read_split(reader, split)
            except UnreadableFile as error:
                yield dict(zip(_ERROR_FIELDS, (*source_values, str(error))))

    ranges_df = distribute_splits(
        splits_df.where("has_text").select(*_SOURCE_COLUMNS, *_RANGE_FIELDS)
    )
    errors_df = map_batches(
        ranges_df,
        lambda batches: to_record_batches(iter_errors(batches), schema),
        from_arrow_schema(schema),
    )
    return Lookup.of(
        errors_df.groupBy(*_SOURCE_COLUMNS).agg(F.min("problem").alias("problem"))
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, file in open_splits(iter_file_rows(batches)):
        var_names = sorted(
            set(file.names).intersection(split.get("wanted", file.names))
        )
        rows_per_chunk = max(VALUES_PER_CHUNK // max(len(var_names), 1), 1)
        for start in range(0, file.n_respondents if var_names else 0, rows_per_chunk):
            end = min(start + rows_per_chunk, file.n_respondents)
            codes = {name: file.codes(name, slice(start, end)) for name in var_names}
            yield build_response_batch(split, np.arange(start, end) + 1, codes)
