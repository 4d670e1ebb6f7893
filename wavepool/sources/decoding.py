"""Shared utilities for wave file readers: the error type, output batches and partitioning of file splits."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.keys import WAVE_KEY
from wavepool.operators.joins import Lookup

# Target split size. One input byte can expand to a whole row, so one megabyte already justifies a task.
PIECE_BYTES = 1 << 20
# Approximate upper bound on the bytes decoded per task, regardless of archive size.
TASK_BYTES = 16 << 20
# Number of decoded values a task holds in memory at a time.
VALUES_PER_CHUNK = 1_000_000

_ROWS_PER_BATCH = 1000


class UnreadableFile(ValueError):
    """Raised when a downloaded file is empty, truncated or not in the expected format."""


def with_selected_variables(table: DataFrame, selection: Lookup) -> DataFrame:
    """Filter to the selected waves and add each wave's selected variable names as ``wanted``."""
    var_names = F.collect_set("var_name").alias("wanted")
    return selection.narrowed(
        lambda variables: variables.groupBy(*WAVE_KEY).agg(var_names)
    ).join_onto(table, WAVE_KEY)


def distribute_splits(splits: DataFrame) -> DataFrame:
    """Filter to non-empty file splits and repartition them by total size."""
    non_empty_splits = splits.filter(F.col("n_bytes") > 0)
    return repartition_by_size(
        non_empty_splits, non_empty_splits.agg(F.sum("n_bytes")).first()[0] or 0
    )


def repartition_by_size(splits: DataFrame, n_bytes: int) -> DataFrame:
    """Range-partition file splits, targeting ``TASK_BYTES`` per partition and at least one partition per core."""
    n_cores = splits.sparkSession.sparkContext.defaultParallelism
    return splits.repartitionByRange(
        max(n_cores, n_bytes // TASK_BYTES + 1), "archive_id", "n_before"
    )


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by both row count and total ``n_bytes``."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += row.get("n_bytes", 0)
        if len(batch) >= _ROWS_PER_BATCH or n_bytes >= TASK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def iter_file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying the content of only one file at a time."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def build_response_batch(
    split: dict, record_numbers: np.ndarray, codes: dict[str, pa.Array]
) -> pa.RecordBatch:
    """Unpivot code columns, keyed by variable name, into response rows. Record numbers are relative to the split."""
    var_names = pa.array(list(codes), pa.string()).take(
        np.repeat(np.arange(len(codes)), len(record_numbers))
    )
    return pa.record_batch(
        {
            "archive_id": pa.repeat(split["archive_id"], len(var_names)),
            "caseid": np.tile(split["n_before"] + record_numbers, len(codes)),
            "var_name": var_names,
            "value_code": pa.concat_arrays(list(codes.values())),
        }
    )
