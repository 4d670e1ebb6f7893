"""Streaming aggregates for the monthly survey.

Interviews can be resent after any delay and late arrivals must still be counted, so these streams use no
watermark. State consists of one id per interview, partitioned by that id, and one row per aggregation cell.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.estimators import (
    standard_error,
    weighted_mean,
    weighted_missing_share,
)
from wavepool.functions.weights import impute_weight, total_weight
from wavepool.keys import MONTHLY_CELL_KEY
from wavepool.plans.monthly.questionnaire import placement
from wavepool.sources.store import Store
from wavepool.sources.tables import read_stream
from wavepool.streaming.runner import maintain_aggregate

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def stream_round_estimates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update left-right means and non-response rates by month and country with new interviews."""
    return maintain_estimates(
        read_stream(spark, input_dir, "interviews"), Store(spark, output_dir)
    )


def stream_fieldwork_progress(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update interview counts by day and country, revising earlier days when data arrives late."""
    return maintain_progress(
        read_stream(spark, input_dir, "interviews"), Store(spark, output_dir)
    )


def maintain_estimates(interviews: DataFrame, store: Store) -> DataFrame:
    """Maintain ``monthly_estimates`` from a stream of interviews.

    Calibration divides every weight in a cell by the same factor, so it is applied to the aggregated
    sums and earlier interviews never need reweighting.
    """
    response = placement()
    weight = impute_weight(F.col("weight"))
    deduplicated = interviews.select(
        "interview_id", *MONTHLY_CELL_KEY, "weight", "lr"
    ).dropDuplicates(["interview_id"])
    estimates = deduplicated.groupBy(*MONTHLY_CELL_KEY).agg(
        F.count("*").alias("n"),
        F.count(response).alias("n_valid"),
        (weighted_mean(response, weight) * F.count("*") / total_weight(weight)).alias(
            "mean"
        ),
        standard_error(response).alias("se"),
        weighted_missing_share(response, weight).alias("missing_share"),
    )
    return maintain_aggregate(estimates, store, "monthly_estimates")


def maintain_progress(interviews: DataFrame, store: Store) -> DataFrame:
    """Maintain ``fieldwork_progress`` from a stream of interviews."""
    interviewed_at = F.col("interviewed_at")
    received_at = F.col("received_at")
    deduplicated = interviews.select(
        "interview_id", "country", interviewed_at, received_at, "lr"
    ).dropDuplicates(["interview_id"])
    progress = deduplicated.groupBy(
        interviewed_at.cast("date").alias("field_day"), "country"
    ).agg(
        F.count("*").alias("n"),
        F.count(placement()).alias("n_placed"),
        F.count_if(received_at > interviewed_at + F.expr(LATENESS_THRESHOLD)).alias(
            "n_late"
        ),
        F.count_if(received_at < interviewed_at).alias("n_clock_errors"),
    )
    return maintain_aggregate(progress, store, "fieldwork_progress")
