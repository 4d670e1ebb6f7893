"""Pairwise item correlations, computed from per-task matrix products."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.operators.batches import group_rows_by_cell, with_cell_keys
from wavepool.runtime import map_batches

SUM_COLUMNS = ("n", "a", "b", "aa", "bb", "ab")

# Variances and correlations below these tolerances are treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-12
_CORRELATION_TOLERANCE = 1e-9


def compute_pairwise_sums(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``SUM_COLUMNS`` per cell and item pair ``var_a < var_b``, over rows with both items.

    Each row has the arrays ``items`` (distinct names) and ``values``, where null means unanswered.
    Rows are never exploded into item pairs. Each task computes Gram matrices from the row-by-item
    matrix of each cell in its batch, and only those partial sums are shuffled and aggregated.
    """
    df = df.select(*by, "items", "values")
    schema = df.select(
        *by,
        *(F.lit(None).cast("string").alias(name) for name in ("var_a", "var_b")),
        *(F.lit(None).cast("double").alias(name) for name in SUM_COLUMNS),
    ).schema
    partial_sums = map_batches(df, partial(_compute_batch_sums, by=by), schema)
    return partial_sums.groupBy(*by, "var_a", "var_b").agg(
        *(F.sum(s).alias(s) for s in SUM_COLUMNS)
    )


def compute_pairwise_correlations(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation per cell and item pair, or null if either item is constant."""
    n, a, b, aa, bb, ab = map(F.col, SUM_COLUMNS)
    scaled_var_a = n * aa - a * a
    scaled_var_b = n * bb - b * b
    both_vary = (scaled_var_a > _VARIANCE_TOLERANCE * n * aa) & (
        scaled_var_b > _VARIANCE_TOLERANCE * n * bb
    )
    r = F.when(
        both_vary, F.try_divide(n * ab - a * b, F.sqrt(scaled_var_a * scaled_var_b))
    )
    return compute_pairwise_sums(df, by).select(
        *by,
        "var_a",
        "var_b",
        n.cast("bigint"),
        F.when(F.abs(r) < _CORRELATION_TOLERANCE, 0.0)
        .otherwise(r)
        .alias("correlation"),
    )


def _compute_batch_sums(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        items = batch["items"].flatten()
        item_names = pc.unique(items).sort()
        col_indices = pc.index_in(items, item_names).to_numpy()
        answers = np.full((batch.num_rows, len(item_names)), np.nan)
        row_indices = np.repeat(
            np.arange(batch.num_rows), batch["items"].value_lengths().to_numpy()
        )
        answers[row_indices, col_indices] = (
            batch["values"].flatten().to_numpy(zero_copy_only=False)
        )
        cell_sums = [
            _compute_cell_sums(answers[rows], rows[0])
            for rows in group_rows_by_cell(batch, by)
        ]
        key_rows, indices_a, indices_b, *sums = map(np.concatenate, zip(*cell_sums))
        pairs = {
            "var_a": item_names.take(indices_a),
            "var_b": item_names.take(indices_b),
        }
        yield with_cell_keys(batch, by, key_rows, pairs | dict(zip(SUM_COLUMNS, sums)))


def _compute_cell_sums(answers: np.ndarray, key_row: int) -> list[np.ndarray]:
    observed_cols = np.flatnonzero(~np.isnan(answers).all(axis=0))
    is_missing = np.isnan(answers[:, observed_cols])
    valid_mask = 1.0 - is_missing
    x = np.where(is_missing, 0.0, answers[:, observed_cols])
    n = valid_mask.T @ valid_mask
    totals = x.T @ valid_mask
    squares = (x * x).T @ valid_mask
    a, b = np.nonzero(np.triu(n, 1))
    sums = (
        n[a, b],
        totals[a, b],
        totals[b, a],
        squares[a, b],
        squares[b, a],
        (x.T @ x)[a, b],
    )
    return [np.full(len(a), key_row), observed_cols[a], observed_cols[b], *sums]
