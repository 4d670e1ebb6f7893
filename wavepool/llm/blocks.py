"""Apply vectorized functions to a DataFrame in size-bounded Arrow blocks, and materialize intermediate results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavepool.runtime import (
    checkpoint_with_aggregates,
    map_batches,
    register_pickle_by_value,
)
from wavepool.session import set_if_unset

BLOCK_BYTES = 1 << 20
# Lower Spark's 64 MB default, because several copies of each batch are held off-heap and in Python.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_ROWS_PER_PARTITION = 200_000

BlockFunction = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def sanitize_text(column: str = "text") -> Column:
    """Prepare a column for block functions: fix invalid UTF-8, replace null with "", and alias it as ``text``."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns, dropping documents with a null id."""
    valid_df = docs_df.where(F.col("doc_id").isNotNull())
    return valid_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text(), *extra_cols
    )


def map_blocks(
    table: DataFrame,
    func: BlockFunction,
    schema: str,
    size_col: str = "text",
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a function to each block of a table and return the resulting rows.

    A block holds whole rows totaling about ``size`` bytes in the column ``size_col``, so a task's
    memory use depends on its longest text rather than on its partition size.
    """
    arrow_schema = _parse_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, size_col, size):
            yield _to_record_batch(func(block), arrow_schema)

    set_if_unset(table.sparkSession, _BATCH_SETTINGS)
    return map_batches(table, process_batches, schema)


def with_block_columns(
    table: DataFrame,
    input_cols: Sequence[Column],
    func: BlockFunction,
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that a function computes for each row of a block, replacing columns of the same name.

    Only ``input_cols`` are sent from the JVM to Python. The first of them is used to size the blocks.
    """
    arrow_schema = _parse_arrow_schema(schema)

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_blocks(
            map(pa.RecordBatch.from_struct_array, structs), 0, size
        ):
            yield _to_record_batch(func(block), arrow_schema).to_struct_array()

    set_if_unset(table.sparkSession, _BATCH_SETTINGS)
    register_pickle_by_value()
    udf_result = F.arrow_udf(process_batches, StructType.fromDDL(schema))(
        F.struct(*input_cols)
    )
    temp_col = f"_{uuid.uuid4().hex}"
    # Wrap the UDF in explode so that pushdown of a later filter cannot make Spark evaluate it twice.
    result_df = table.select("*", F.explode(F.array(udf_result)).alias(temp_col))
    return (
        result_df.drop(*arrow_schema.names).select("*", f"{temp_col}.*").drop(temp_col)
    )


def map_groups(
    table: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Mapping[str, Sequence]],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply a function to the batches of each non-null key, sorted by ``sort_cols``, and return the resulting rows.

    Set ``n_partitions`` for compute-heavy work on little data, which adaptive query execution would coalesce.
    """
    return stream_groups(
        table, key, sort_cols, lambda batches: [func(batches)], schema, n_partitions
    )


def stream_groups(
    table: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping[str, Sequence]]],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Like ``map_groups``, but for a function that yields its output in chunks."""
    arrow_schema = _parse_arrow_schema(schema)

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            runs = pc.run_end_encode(batch[key])
            for key_value, (start, end) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                yield key_value, batch[start:end]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            for chunk in func(map(itemgetter(1), group)):
                yield _to_record_batch(chunk, arrow_schema)

    partitioned_df = (
        table.repartition(n_partitions, key) if n_partitions else table.repartition(key)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(key, *sort_cols), process_batches, schema
    )


def materialize_with_totals(
    table: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Run ``checkpoint_with_aggregates`` for a step that shuffles much more data than it returns.

    Shuffle files are released immediately, and the result is coalesced according to its row count.
    """
    table, (n_rows, *agg_values) = checkpoint_with_aggregates(
        table, F.count("*"), *aggregates, release_shuffles=True
    )
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return table.coalesce(max(parallelism, n_rows // _ROWS_PER_PARTITION)), agg_values


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a table like ``materialize_with_totals``, without returning aggregates."""
    return materialize_with_totals(table)[0]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], size_col: str | int, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = np.cumsum(_row_bytes(batch[size_col]), dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch[start:end]
    # The Python worker outlives its task, so release pooled memory for the executor's later stages.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).to_numpy()
    return pc.binary_length(column).to_numpy()


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(
    columns: Mapping[str, Sequence], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )
