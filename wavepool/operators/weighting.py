"""Calibrate and validate survey weights per cell.

Each adjustment aggregates by cell first and joins the result back. A window partitioned by cell
would be more concise, but would process the largest country in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.errors import DataError
from wavepool.functions.weights import effective_sample_size, total_weight
from wavepool.operators.joins import Lookup

_CALIBRATION_TOLERANCE = 1e-6
_MIN_SHARE = 1e-15
_BISECTION_ITERATIONS = 80


def rescale_weights(respondents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``weight_cal``: ``weight`` divided by its cell mean, or null where that mean is 0.

    The input is read twice, so checkpoint it first if it is expensive to compute.
    """
    mean_weight = total_weight(F.col("weight")) / F.count("*")
    mean_lookup = Lookup.of(respondents.groupBy(*by).agg(mean_weight.alias("_mean")))
    joined = mean_lookup.join_onto(respondents, by, "left")
    return joined.withColumn("weight_cal", F.col("weight") / F.col("_mean")).drop(
        "_mean"
    )


def summarize_weights(respondents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute summary statistics of the raw and calibrated weights in each cell."""
    return respondents.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg("weight").alias("mean_weight"),
        F.count_if(F.col("weight") < 0).alias("n_negative"),
        F.avg("weight_cal").alias("mean_cal"),
        F.min("weight_cal").alias("min_cal"),
        F.max("weight_cal").alias("max_cal"),
        effective_sample_size(F.col("weight_cal")).alias("effective_n"),
    )


def is_miscalibrated() -> Column:
    """Return an aggregate that is true if the mean of ``weight_cal`` differs from 1 beyond rounding error."""
    return F.abs(F.avg("weight_cal") - 1) > _CALIBRATION_TOLERANCE * F.abs(
        F.max("weight_cal")
    )


def require_calibrated(respondents: DataFrame, by: Sequence[str]) -> None:
    """Raise ``DataError`` unless ``weight_cal`` averages 1 in every cell with calibrated weights."""
    cells = respondents.groupBy(*by).agg(
        F.avg("weight_cal").alias("mean_cal"), is_miscalibrated().alias("is_off")
    )
    invalid_cell = cells.filter("is_off").drop("is_off").first()
    if invalid_cell is not None:
        raise DataError(
            f"calibrated weights do not average 1 in {invalid_cell.asDict()}"
        )


def weight_quantiles(
    respondents: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate quantiles of ``weight`` in each cell, within ``n / accuracy`` of the true rank."""
    stats = respondents.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.min("weight").alias("min_weight"),
        F.percentile_approx("weight", list(probabilities.values()), accuracy).alias(
            "quantiles"
        ),
        F.max("weight").alias("max_weight"),
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    return stats.select(*by, "n", "min_weight", *quantile_cols, "max_weight")


def compute_raking_factors(
    respondents: DataFrame, targets: DataFrame, by: Sequence[str], n_bands: int
) -> DataFrame:
    """Compute the factors that rake each cell's weights to two population margins.

    ``respondents`` have a positive ``weight``, a boolean ``flag`` (e.g. being a woman) and a
    zero-based ``band``. ``targets`` has a subset of the ``by`` columns, the population's ``flag_share``
    and its array of ``band_shares``. A cell that cannot be raked has a ``problem`` and no factors.

    Iterative proportional fitting (IPF) is not needed. Given the flag factor, the band margins
    determine all other factors, and the flagged share increases monotonically with it. One bisection
    per cell therefore finds the solution that IPF converges to, after a single pass over the respondents.
    """
    bands = range(n_bands)

    def sum_weights_by_band(flag: Column) -> Column:
        conditions = (flag & (F.col("band") == band) for band in bands)
        return F.array(
            *(F.sum(F.when(condition, F.col("weight"))) for condition in conditions)
        )

    cells = respondents.groupBy(*by).agg(
        F.count("*").alias("n"),
        sum_weights_by_band(F.col("flag")).alias("flagged"),
        sum_weights_by_band(~F.col("flag")).alias("others"),
    )
    flagged, unflagged, shares = (
        [F.col(name)[band] for band in bands]
        for name in ("flagged", "others", "band_shares")
    )
    target_share = F.col("flag_share")
    flag_factor = F.col("flag_factor")
    has_all_combinations = reduce(
        and_, (total.isNotNull() for total in flagged + unflagged)
    )
    problem = F.when(~has_all_combinations, "empty combination").when(
        F.least(target_share, 1 - target_share, *shares) < _MIN_SHARE,
        "target share not above 0",
    )

    def flagged_share(log_factor: Column) -> Column:
        odds_against = (unflagged[b] / flagged[b] * F.exp(-log_factor) for b in bands)
        return reduce(
            add, (share / (1 + odds) for share, odds in zip(shares, odds_against))
        )

    # The log factor at which each band alone reaches the target share; their min and max bracket the solution.
    log_factors = F.array(
        *(
            F.log(target_share / (1 - target_share) * unflagged[b] / flagged[b])
            for b in bands
        )
    )
    solution = F.exp(
        _bisect(
            flagged_share,
            target_share,
            F.array_min(log_factors),
            F.array_max(log_factors),
        )
    )
    band_factors = (
        F.col("n") * shares[b] / (flag_factor * flagged[b] + unflagged[b])
        for b in bands
    )
    return (
        cells.join(targets, [key for key in by if key in targets.columns])
        .withColumn("problem", problem)
        .withColumn("flag_factor", F.when(F.col("problem").isNull(), solution))
        .select(
            *by,
            "n",
            "problem",
            flag_factor,
            F.array(*band_factors).alias("band_factors"),
        )
    )


def _bisect(
    func: Callable[[Column], Column], target: Column, low: Column, high: Column
) -> Column:
    """Solve ``func(x) == target`` between ``low`` and ``high`` by bisection. ``func`` must be increasing."""

    def step(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + (high - low) / F.pow(F.lit(2.0), iteration)
        return F.when(func(midpoint) <= target, midpoint).otherwise(lower_bound)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)), low, step)


def apply_raking(
    respondents: DataFrame, factors: Lookup, by: Sequence[str]
) -> DataFrame:
    """Add ``raked_weight``, keeping only respondents whose cell has factors from ``compute_raking_factors``."""
    flag_factor = F.when(F.col("flag"), F.col("flag_factor")).otherwise(1.0)
    raked_weight = F.col("weight") * flag_factor * F.col("band_factors")[F.col("band")]
    factor_lookup = factors.select(*by, "flag_factor", "band_factors")
    joined = factor_lookup.join_onto(respondents, by)
    return joined.select(*respondents.columns, raked_weight.alias("raked_weight"))
