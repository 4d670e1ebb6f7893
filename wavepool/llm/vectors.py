"""Helpers for validating embedding columns and processing batches of them as NumPy matrices."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.llm.arrays import to_list_array
from wavepool.llm.blocks import map_groups
from wavepool.runtime import map_batches


def is_finite(column: str = "embedding") -> Column:
    """Return a condition that is true for non-empty vectors containing only finite values."""
    # array_contains returns null if there is a null element and no match. Spark orders NaN above infinity.
    has_no_nulls = ~F.array_contains(column, math.inf)
    return (
        has_no_nulls
        & (F.array_max(column) < math.inf)
        & (F.array_min(column) > -math.inf)
    )


def find_most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common ``embedding`` length and its row count. Ties go to the larger length."""
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimension")).count()
    return tuple(
        dimension_counts.orderBy(F.desc("count"), F.desc("dimension")).first() or (0, 0)
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of ``as_matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sum_over_blocks(
    vectors: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``block_fn`` to each block of a non-empty, single-column DataFrame and sum the resulting matrices.

    Each task computes a partial sum. The partial sums are merged row by row on the executors, so the driver
    collects a single matrix regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(block_fn(as_matrix(batch[0])) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "sums": as_vectors(total)}
            )

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> dict:
        first = next(batches)
        total = sum(
            (as_matrix(batch["sums"]).sum(axis=0) for batch in batches),
            as_matrix(first["sums"]).sum(axis=0),
        )
        return {"row": first["row"][:1], "sums": [total]}

    schema = "row bigint, sums array<double>"
    partial_sums = map_batches(vectors, sum_partition, schema).withColumn(
        "task", F.spark_partition_id()
    )
    totals = (
        map_groups(partial_sums, "row", ["task"], merge_partial_sums, schema)
        .toArrow()
        .sort_by("row")
    )
    return as_matrix(totals["sums"].combine_chunks())
