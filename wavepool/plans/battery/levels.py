"""Estimate institutional trust per country and year, controlling for which items were asked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.codes import null_if_out_of_range
from wavepool.models.item_effects import remove_item_effects
from wavepool.models.latent_trend import estimate_latent_series
from wavepool.operators.items import item_means, yearly_item_means
from wavepool.operators.reshape import to_item_long
from wavepool.operators.waves import attach_wave_metadata
from wavepool.plans.battery.pooling import load_records_and_years
from wavepool.plans.battery.question import scale_max
from wavepool.runtime import checkpoint
from wavepool.sources.store import Store
from wavepool.sources.tables import read_table
from wavepool.study import DEFAULT_STUDY, Study


def country_year_trust_levels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate trust by country and year from the binary-scale waves, with item effects removed.

    Also writes ``trust_levels_fit``, which records the iteration count and whether the fit converged.
    """
    records, years = load_records_and_years(spark, input_dir, study)
    binary_records = records.filter(scale_max(study) == 1)
    yearly_means = yearly_item_means(
        attach_wave_metadata(item_means(to_item_long(binary_records)), years)
    )
    known_country_means = yearly_means.join(
        read_table(spark, input_dir, "countries"), "country", "left_semi"
    )
    country_year_key = ("country", "year")
    observations = checkpoint(
        known_country_means.select(
            *country_year_key, "var", F.col("mean").alias("value")
        )
    )
    adjusted_df, fit_report = remove_item_effects(observations, country_year_key)
    levels = adjusted_df.groupBy(*country_year_key).agg(
        F.count("*").alias("n_items"), F.avg("adjusted").alias("level")
    )
    stored_tables = Store(spark, output_dir).write_all(
        country_year_trust_levels=levels, trust_levels_fit=fit_report
    )
    return stored_tables["country_year_trust_levels"]


def latent_trust_trend(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate a smoothed yearly series of latent trust per country, from 0 to 1 with a 95% interval.

    Answers on all scales are included and normalized to the range 0 to 1. Each combination of
    institution and scale is treated as a separate item, so a change of scale is not mistaken for a
    change in trust. Years without a survey have ``n_answers`` 0 and are interpolated.
    """
    max_value = scale_max(study)
    records, years = load_records_and_years(spark, input_dir, study)
    normalized_df = to_item_long(records).withColumn(
        "value", null_if_out_of_range(F.col("value") / max_value, 0, 1)
    )
    means = item_means(normalized_df).withColumn(
        "var", F.concat_ws("/", "var", max_value.cast("string"))
    )
    yearly_means = yearly_item_means(attach_wave_metadata(means, years))
    return estimate_latent_series(yearly_means).withColumnRenamed("estimate", "trust")
