"""Left-right estimates from the monthly survey, computed with positive weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.weights import positive_weight
from wavepool.keys import MONTHLY_CELL_KEY
from wavepool.models.regression import fit_grouped_regression
from wavepool.operators.bootstrap import bootstrap_means
from wavepool.operators.trends import regional_means, subgroup_means
from wavepool.plans.inputs import read_interviews
from wavepool.plans.monthly.questionnaire import (
    EDUCATION_LEVELS,
    FEMALE,
    SEXES,
    decode_column,
    has_sex_and_age,
    placement,
)
from wavepool.sources.tables import read_table


def population_weighted_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly left-right means by region, weighting countries by population, not sample size."""
    placements = _read_placements(spark, input_dir, *MONTHLY_CELL_KEY)
    countries = read_table(spark, input_dir, "countries")
    return regional_means(placements, countries, "lr", ["survey_round"])


def subgroup_estimates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the left-right mean and non-response by month, country, sex and education, with subtotals."""
    subgroups = {
        name: F.coalesce(decode_column(name, labels), F.lit("unknown"))
        for name, labels in (("sex", SEXES), ("education", EDUCATION_LEVELS))
    }
    placements = _read_placements(
        spark, input_dir, *MONTHLY_CELL_KEY, *subgroups
    ).withColumns(subgroups)
    return subgroup_means(placements, "lr", MONTHLY_CELL_KEY, list(subgroups))


def bootstrap_scale_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for monthly left-right means, accounting for unequal weights."""
    placements = _read_placements(spark, input_dir, *MONTHLY_CELL_KEY)
    return bootstrap_means(placements, "lr", MONTHLY_CELL_KEY, key=["interview_id"])


def scale_regression_by_country(
    spark: SparkSession, input_dir: str, min_n: int = 30
) -> DataFrame:
    """Regress left-right placement on sex, age and education in each country."""
    placements = _read_placements(
        spark, input_dir, "country", "sex", "age", "education"
    )
    complete_cases = placements.filter(
        F.col("lr").isNotNull()
        & has_sex_and_age()
        & F.col("education").isin(*EDUCATION_LEVELS)
    )
    encoded_df = complete_cases.withColumn(
        "female", (F.col("sex") == FEMALE).cast("int")
    )
    return fit_grouped_regression(
        encoded_df, "lr", ["female", "age", "education"], ["country"], min_n
    )


def _read_placements(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    interviews = read_interviews(spark, input_dir, *columns, "weight", "lr")
    return interviews.withColumns(
        {"weight": positive_weight(F.col("weight")), "lr": placement()}
    )
