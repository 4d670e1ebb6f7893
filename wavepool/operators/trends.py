"""Estimates for one scale in a harmonized table with one row per respondent."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavepool.functions.estimators import (
    Z_95,
    confidence_interval,
    standard_error,
    weighted_mean,
    weighted_missing_share,
)

# Prevents floating-point error from being flagged as a jump, even when the standard error is zero.
_ROUNDING_TOLERANCE = 1e-9


def cell_means(
    respondents: DataFrame,
    target: str,
    by: Sequence[str],
    denominator: Literal["count", "weight"] = "count",
    n: Literal["all", "valid"] = "all",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each cell's mean weighted by ``weight_cal``, with its standard error and 95% confidence interval.

    See ``weighted_mean`` for ``denominator`` and ``standard_error`` for ``n``. ``also`` lists extra aggregates.
    """
    answer = F.col(target)
    cells = respondents.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count(answer).alias("n_valid"),
        weighted_mean(answer, F.col("weight_cal"), denominator).alias("mean"),
        standard_error(answer, n).alias("se"),
        *also,
    )
    return cells.withColumns(confidence_interval(F.col("mean"), F.col("se")))


def ratio_means(respondents: DataFrame, target: str, by: Sequence[str]) -> DataFrame:
    """Compute weighted means over valid answers only, dividing both by total weight and by answer count."""
    answer = F.col(target)
    weight = F.col("weight_cal")
    valid_rows = respondents.filter(answer.isNotNull() & weight.isNotNull())
    cells = valid_rows.groupBy(*by).agg(
        F.count("*").alias("n_valid"),
        weighted_mean(answer, weight, "weight").alias("mean"),
        weighted_mean(answer, weight, "count").alias("mean_by_count"),
        standard_error(answer, "valid").alias("se"),
    )
    return cells.withColumns(confidence_interval(F.col("mean"), F.col("se")))


def missing_shares(respondents: DataFrame, target: str, by: Sequence[str]) -> DataFrame:
    """Compute the count and weighted share of missing answers in each cell."""
    answer = F.col(target)
    return respondents.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(answer.isNull()).alias("n_missing"),
        weighted_missing_share(answer, F.col("weight_cal")).alias("missing_share"),
    )


def drop_unasked_cells(shares: DataFrame) -> DataFrame:
    """Drop cells in which every answer is missing, assuming the question was not asked there."""
    return shares.filter(F.col("n_missing") < F.col("n"))


def answer_distribution(
    respondents: DataFrame, target: str, by: Sequence[str]
) -> DataFrame:
    """Compute the share and cumulative share of each answer per cell, using only positive raw weights."""
    valid_rows = respondents.filter(F.col(target).isNotNull() & (F.col("weight") > 0))
    frequencies = valid_rows.groupBy(*by, target).agg(
        F.count("*").alias("n"), F.sum("weight").alias("mass")
    )
    cell_window = Window.partitionBy(*by)
    total = F.sum("mass").over(cell_window)
    return frequencies.select(
        *by,
        target,
        "n",
        (F.col("mass") / total).alias("share"),
        (F.sum("mass").over(cell_window.orderBy(target)) / total).alias(
            "cumulative_share"
        ),
    )


def compute_wave_changes(trend: DataFrame) -> DataFrame:
    """Compare each dated estimate with its country's previous one and flag significant jumps.

    The previous estimate is the preceding wave with the same date, or else the last wave of the
    previous date. The per-country window therefore sorts one row per date, not one per wave.
    """
    series = trend.dropna(subset=["country", "mid_survey", "mean", "se"])
    estimate = F.struct("archive_id", "mid_survey", "mean", "se")
    date_key = ["country", "mid_survey"]
    prior_date_lag = F.lag(F.max(estimate)).over(
        Window.partitionBy("country").orderBy("mid_survey")
    )
    series = series.join(
        series.groupBy(*date_key).agg(prior_date_lag.alias("date_before")), date_key
    )
    same_date_lag = F.lag(estimate).over(
        Window.partitionBy(*date_key).orderBy("archive_id")
    )
    previous = F.coalesce(same_date_lag, "date_before")
    se_change = F.hypot("se", "previous.se")
    abs_change = F.abs(F.col("mean") - F.col("previous.mean"))
    return series.withColumn("previous", previous).select(
        "country",
        "archive_id",
        "mid_survey",
        "mean",
        F.col("previous.archive_id").alias("previous_archive_id"),
        F.col("previous.mean").alias("previous_mean"),
        F.datediff("mid_survey", "previous.mid_survey").alias("days_between"),
        se_change.alias("se_change"),
        (abs_change > Z_95 * se_change + _ROUNDING_TOLERANCE).alias("is_jump"),
    )


def subgroup_means(
    respondents: DataFrame, target: str, by: Sequence[str], subgroups: Sequence[str]
) -> DataFrame:
    """Compute each subgroup's mean and non-response share weighted by ``weight``, with ``all`` subtotals.

    Respondents are pre-aggregated at the finest grain, so only the sums are replicated for subtotals.
    """
    answer, weight = F.col(target), F.col("weight")
    aggs = {
        "n": F.count("*"),
        "n_valid": F.count(answer),
        "total": F.sum(answer * weight),
        "answered": F.sum(F.when(answer.isNotNull(), weight).otherwise(0.0)),
        "unanswered": F.sum(F.when(answer.isNull(), weight).otherwise(0.0)),
    }
    totals = respondents.groupBy(*by, *subgroups).agg(
        *(aggs[name].alias(name) for name in aggs)
    )
    for name in subgroups:
        totals = totals.withColumn(name, F.explode(F.array(name, F.lit("all"))))
    totals = totals.groupBy(*by, *subgroups).agg(
        *(F.sum(name).alias(name) for name in aggs)
    )
    return totals.select(
        *by,
        *subgroups,
        "n",
        "n_valid",
        F.try_divide("total", "answered").alias("mean"),
        F.try_divide("unanswered", F.col("answered") + F.col("unanswered")).alias(
            "missing_share"
        ),
    )


def regional_means(
    respondents: DataFrame, countries: DataFrame, target: str, by: Sequence[str]
) -> DataFrame:
    """Compute regional means, weighting each country by its adult population."""
    answer = F.col(target)
    country_means = (
        respondents.filter(answer.isNotNull())
        .groupBy(*by, "country")
        .agg(
            F.count("*").alias("n"),
            weighted_mean(answer, F.col("weight"), "weight").alias("mean"),
        )
    )
    with_population = country_means.join(
        countries.filter(F.col("adults") > 0), "country"
    )
    return with_population.groupBy(*by, "macro_region").agg(
        F.count("*").alias("n_countries"),
        F.sum("n").alias("n_valid"),
        F.sum("adults").alias("adults"),
        weighted_mean(F.col("mean"), F.col("adults"), "weight").alias("mean"),
    )


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in the given order, with their row number as ``position``."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")
