"""Jobs that weight and reshape the monthly survey interviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.recodes import mapping_status
from wavepool.functions.weights import (
    impute_weight,
    is_absent_weight,
    is_positive_weight,
    positive_weight,
)
from wavepool.keys import MONTHLY_CELL_KEY
from wavepool.operators.joins import Lookup
from wavepool.operators.weighting import (
    apply_raking,
    compute_raking_factors,
    rescale_weights,
    weight_quantiles,
)
from wavepool.plans.inputs import read_interviews
from wavepool.plans.monthly import questionnaire
from wavepool.plans.scale.pooling import harmonized_scale
from wavepool.runtime import checkpoint, run_concurrently
from wavepool.sources.store import Store
from wavepool.sources.tables import read_table
from wavepool.study import DEFAULT_STUDY, Study


def calibrate_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing weights and rescale all weights to a mean of 1 per month and country."""
    return _read_calibrated_interviews(spark, input_dir)


def approx_weight_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of raw weights by month and country, to guide trimming."""
    interviews = read_interviews(spark, input_dir, *MONTHLY_CELL_KEY, "weight")
    valid_df = interviews.filter(is_positive_weight(F.col("weight")))
    return weight_quantiles(
        valid_df, MONTHLY_CELL_KEY, {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )


def rake_weights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rake weights to the population's sex and age margins within each month and country.

    Cells that cannot be raked get null weights in ``raked_weights``, with the reason in ``unraked_cells``.
    """
    interviews = read_interviews(
        spark, input_dir, *MONTHLY_CELL_KEY, "weight", "sex", "age"
    )
    age = F.col("age")
    young_share = F.col("young_share")
    old_share = F.col("old_share")
    age_band = (
        F.when(age < questionnaire.MIDDLE_AGE, 0)
        .when(age < questionnaire.OLD_AGE, 1)
        .otherwise(2)
    )
    respondents = checkpoint(
        interviews.filter(questionnaire.has_sex_and_age()).select(
            "interview_id",
            *MONTHLY_CELL_KEY,
            positive_weight(F.col("weight")).alias("weight"),
            (F.col("sex") == questionnaire.FEMALE).alias("flag"),
            age_band.alias("band"),
        )
    )
    population_margins = read_table(spark, input_dir, "countries").select(
        "country",
        F.col("female_share").alias("flag_share"),
        F.array(young_share, 1 - young_share - old_share, old_share).alias(
            "band_shares"
        ),
    )
    factors = Lookup.of(
        compute_raking_factors(
            respondents, population_margins, MONTHLY_CELL_KEY, n_bands=3
        )
    )
    raked_df = apply_raking(respondents, factors, MONTHLY_CELL_KEY)
    return Store(spark, output_dir).write_all(
        raked_weights=raked_df.select(
            "interview_id", *MONTHLY_CELL_KEY, "raked_weight"
        ),
        unraked_cells=factors.table.select(*MONTHLY_CELL_KEY, "n", "problem").dropna(
            subset="problem"
        ),
    )["raked_weights"]


def interviews_to_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot trust items to one recoded row per interview and institution asked about that month."""
    rename_map = dict(zip(questionnaire.TRUST_COLUMNS, questionnaire.INSTITUTIONS))
    count_exprs = (F.count(column).alias(name) for column, name in rename_map.items())
    monthly_counts = (
        read_table(spark, input_dir, "interviews")
        .groupBy("survey_round")
        .agg(*count_exprs)
    )
    asked_items = (
        monthly_counts.unpivot("survey_round", None, "var", "n")
        .filter(F.col("n") > 0)
        .drop("n")
    )
    wide_df = read_interviews(
        spark, input_dir, *MONTHLY_CELL_KEY, *rename_map
    ).withColumnsRenamed(rename_map)
    long_df = wide_df.unpivot(["interview_id", *MONTHLY_CELL_KEY], None, "var", "code")
    code = F.col("code")
    value = questionnaire.decode_column("code", questionnaire.TRUST_CODES)
    status = mapping_status(value, code.isin(*questionnaire.TRUST_CODES))
    return (
        Lookup.of(asked_items)
        .join_onto(long_df, ["survey_round", "var"], "left_semi")
        .select(*long_df.columns, value.alias("value"))
        .withColumn("status", F.when(code.isNull(), "system_missing").otherwise(status))
    )


def pool_survey_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Union the left-right responses from the archive and the monthly survey, tagged by source."""
    archive_df, feed_df = run_concurrently(
        spark,
        lambda: harmonized_scale(spark, input_dir, study, without=["id"]),
        lambda: _read_calibrated_interviews(spark, input_dir, "survey_mode", "lr"),
    )
    archive_responses = archive_df.select(
        F.lit("archive").alias("source"),
        F.col("archive_id").alias("survey"),
        F.col("caseid").alias("case_no"),
        "year",
        "country",
        F.lit(None).cast("string").alias("survey_mode"),
        "lrscale",
        "weight_cal",
    )
    feed_responses = feed_df.select(
        F.lit("feed").alias("source"),
        F.col("survey_round").cast("string").alias("survey"),
        F.col("interview_id").alias("case_no"),
        (F.col("survey_round") / 100).cast("int").alias("year"),
        "country",
        "survey_mode",
        questionnaire.placement().alias("lrscale"),
        "weight_cal",
    )
    return Store(spark, output_dir).write(
        "pooled_scale", archive_responses.unionByName(feed_responses)
    )


def _read_calibrated_interviews(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    raw_weight = F.col("weight")
    interviews = read_interviews(
        spark, input_dir, *MONTHLY_CELL_KEY, *columns, "weight"
    )
    weighted_df = interviews.withColumns(
        {"weight": impute_weight(raw_weight), "imputed": is_absent_weight(raw_weight)}
    )
    return rescale_weights(checkpoint(weighted_df), MONTHLY_CELL_KEY)
