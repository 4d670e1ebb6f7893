"""Bootstrap confidence intervals for weighted means, computed in a single pass."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.operators.batches import group_rows_by_cell, with_cell_keys
from wavepool.runtime import map_batches

# The increment and the (shift, multiplier) steps of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

# Resample in chunks of this many rows so that the random draws fit in the CPU cache.
_CHUNK_ROWS = 256


def bootstrap_means(
    respondents: DataFrame,
    target: str,
    by: Sequence[str],
    key: Sequence[str],
    n_resamples: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Compute each cell's weighted mean with a bootstrap standard error and 95% confidence interval.

    ``weight`` must be positive. The Poisson bootstrap includes each respondent in each resample an
    independent Poisson(1) number of times, so a cell can be resampled across tasks in parallel.
    Draws depend only on ``key`` and ``seed``, so row order and task retries do not affect them.
    A resample that leaves a small cell empty is ignored for that cell.
    """
    answers = respondents.filter(F.col(target).isNotNull()).select(
        *by,
        F.xxhash64(F.lit(seed), *key).alias("stream"),
        F.col("weight").cast("double"),
        F.col(target).cast("double").alias("answer"),
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in answers.select(*by).dtypes
    )
    partial_sums = map_batches(
        answers.sortWithinPartitions(*by),
        partial(_resample, by=by, n_resamples=n_resamples),
        f"{key_schema}, resample bigint, n double, weight double, total double",
    )
    means = partial_sums.groupBy(*by, "resample").agg(
        F.sum("n").alias("n"),
        F.try_divide(F.sum("total"), F.sum("weight")).alias("mean"),
    )
    is_original = F.col("resample") == 0
    resampled_mean = F.when(~is_original, F.col("mean"))
    n_valid = F.max(F.when(is_original, F.col("n"))).cast("bigint")
    ci_bounds = F.when(n_valid > 1, F.percentile(resampled_mean, [0.025, 0.975]))
    return means.groupBy(*by).agg(
        n_valid.alias("n_valid"),
        F.max(F.when(is_original, F.col("mean"))).alias("mean"),
        F.when(n_valid > 1, F.stddev_samp(resampled_mean)).alias("se"),
        ci_bounds[0].alias("ci_low"),
        ci_bounds[1].alias("ci_high"),
    )


def _resample(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per cell and resample. Resample 0 is the original sample."""
    poisson_table = _build_poisson_table()
    for batch in filter(len, batches):
        seeds = batch["stream"].to_numpy().view(np.uint64)
        weight = batch["weight"].to_numpy()
        terms = np.stack(
            [np.ones_like(weight), weight, weight * batch["answer"].to_numpy()]
        )
        cells = group_rows_by_cell(batch, by)
        sums = np.zeros((len(terms), len(cells), n_resamples + 1))
        for cell_idx, rows in enumerate(cells):
            for chunk in np.split(rows, range(_CHUNK_ROWS, len(rows), _CHUNK_ROWS)):
                draw_counts = poisson_table.take(
                    _generate_random_draws(seeds[chunk], n_resamples + 1)
                )
                draw_counts[:, 0] = 1
                sums[:, cell_idx] += terms[:, chunk] @ draw_counts.astype(np.float64)
        columns = {"resample": np.tile(np.arange(n_resamples + 1), len(cells))}
        columns |= dict(zip(("n", "weight", "total"), sums.reshape(len(terms), -1)))
        key_rows = np.repeat([rows[0] for rows in cells], n_resamples + 1)
        yield with_cell_keys(batch, by, key_rows, columns)


def _generate_random_draws(seeds: np.ndarray, n: int) -> np.ndarray:
    """Return the first ``n`` 16-bit random numbers generated from each seed."""
    state = seeds[:, None] + np.arange(1, n // 4 + 2, dtype=np.uint64) * np.uint64(
        _SPLITMIX_INCREMENT
    )
    for shift, multiplier in _SPLITMIX_STEPS:
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state.view(np.uint16)[:, :n]


def _build_poisson_table() -> np.ndarray:
    """Build an inverse CDF table that maps each 16-bit random number to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
