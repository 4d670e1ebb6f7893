"""Input readers and filters shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.operators.countries import filter_countries
from wavepool.operators.joins import Lookup
from wavepool.operators.waves import build_wave_lookup
from wavepool.sources.tables import read_table
from wavepool.study import Study


def read_wave_metadata(spark: SparkSession, input_dir: str, *columns: str) -> Lookup:
    """Read the given wave metadata or derived date columns. Fails if a wave has conflicting rows."""
    return build_wave_lookup(read_table(spark, input_dir, "survey_waves"), *columns)


def read_recent_waves(spark: SparkSession, input_dir: str, study: Study) -> Lookup:
    """Read the year and wave number of each wave covered by the study's trust trends."""
    waves = read_wave_metadata(spark, input_dir, "year", "wave")
    return waves.narrowed(lambda df: df.filter(F.col("year") >= study.trend_since_year))


def filter_study_countries(df: DataFrame, input_dir: str, study: Study) -> DataFrame:
    """Filter to the study's countries and regions, or keep all rows if none are configured."""
    included_countries = list(study.countries)
    if study.regions:
        countries = read_table(df.sparkSession, input_dir, "countries")
        included_countries += [
            row.country
            for row in countries.filter(
                F.col("macro_region").isin(*study.regions)
            ).collect()
        ]
    return (
        filter_countries(df, only=included_countries)
        if study.countries or study.regions
        else df
    )


def filter_study_items(df: DataFrame, study: Study) -> DataFrame:
    """Filter to the study's trust items, or keep all rows if none are configured."""
    return df.filter(F.col("var").isin(*study.items)) if study.items else df


def read_interviews(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read the interview ID and given columns, deduplicated. Resent interviews are exact duplicates."""
    return (
        read_table(spark, input_dir, "interviews")
        .select("interview_id", *columns)
        .distinct()
    )
