"""Country names, cohorts and coverage. A null country is treated as a regular value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavepool.functions.search import is_not_in
from wavepool.operators.joins import join_by_hash


def filter_countries(
    df: DataFrame, only: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Filter rows by country. ``exclude`` never drops rows with a null country."""
    filtered = df.filter(is_not_in(F.col("country"), exclude))
    return (
        filtered if only is None else filtered.filter(F.col("country").isin(list(only)))
    )


def attach_country_names(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``countryn``, which is null for sample codes and unknown countries."""
    return df.join(countries.select("country", "countryn"), "country", "left")


def filter_cohort(
    df: DataFrame, before_year: int, exclude: Sequence[str] = ()
) -> DataFrame:
    """Keep all rows, including later years, of the countries surveyed before ``before_year``."""
    early_rows = filter_countries(
        df.filter(F.col("year") < before_year), exclude=exclude
    )
    return join_by_hash(
        df, early_rows.select("country").distinct(), ["country"], "left_semi"
    )


def compute_country_spans(
    respondents: DataFrame, before_year: int, exclude: Sequence[str]
) -> DataFrame:
    """Compute each country's range of survey years and whether ``filter_cohort`` would keep it."""
    spans = respondents.groupBy("country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("archive_id").alias("n_waves"),
        F.count("*").alias("n"),
    )
    is_before_cutoff = F.coalesce(F.col("first_year") < before_year, F.lit(False))
    return spans.withColumn(
        "in_cohort", is_before_cutoff & is_not_in(F.col("country"), exclude)
    )


def count_waves_per_country(df: DataFrame) -> DataFrame:
    """Count the distinct (wave, year) pairs per country."""
    country_waves = df.select("country", "wave", "year").distinct()
    return country_waves.groupBy("country").agg(F.count("*").alias("n_waves"))


def order_by_coverage(coverage: DataFrame) -> DataFrame:
    """Add ``position`` to the output of ``count_waves_per_country``, by ascending wave count."""
    window = Window.orderBy("n_waves", F.asc_nulls_last("country"))
    return coverage.withColumn("position", F.row_number().over(window))
