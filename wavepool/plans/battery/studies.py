"""Trust jobs driven by analyst input: a corrected crosswalk or a study configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.keys import WAVE_KEY
from wavepool.operators.countries import attach_country_names
from wavepool.operators.crosswalk import attach_targets, fill_crosswalk_for_selected
from wavepool.operators.harmonize import LONG_ROLES, recode_selected_by_crosswalk
from wavepool.operators.items import complete_item_means, only_values, yearly_shares
from wavepool.operators.joins import Lookup
from wavepool.operators.reshape import to_records
from wavepool.operators.waves import attach_wave_metadata
from wavepool.plans.battery.pooling import store_harmonized_battery
from wavepool.plans.battery.question import TrustBattery
from wavepool.plans.inputs import (
    filter_study_countries,
    filter_study_items,
    read_recent_waves,
)
from wavepool.runtime import checkpoint
from wavepool.sources.archives import Archive
from wavepool.sources.store import Store
from wavepool.sources.tables import read_crosswalk, read_table
from wavepool.study import DEFAULT_STUDY, EASTERN_TRUST_STUDY, Study


def pool_from_corrected_crosswalk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    crosswalk: str = "",
) -> DataFrame:
    """Pool the trust items using a crosswalk that an analyst has corrected.

    Without ``crosswalk``, the job applies the recode rules and exports the generated crosswalk as the CSV
    table ``crosswalk_for_review``. Rerun it with the path of the corrected copy, a CSV file or a Parquet
    table. That copy is never modified and must not map a code to two values for the same target. Deleted
    rows do not fall back to the rules: their codes become null and are listed in ``battery_uncovered_codes``.

    Also writes the same tables as ``harmonize_battery_long``, and the applied mappings as ``corrected_crosswalk``.
    """
    store = Store(spark, output_dir)
    corrected_crosswalk = read_crosswalk(spark, crosswalk) if crosswalk else None
    pooled_df = store_harmonized_battery(
        Archive.from_tables(spark, input_dir),
        input_dir,
        store,
        study,
        corrected_crosswalk,
    )
    if corrected_crosswalk is None:
        store.write_csv("crosswalk_for_review", store.read("battery_crosswalk"))
    return pooled_df


def configured_trust_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = EASTERN_TRUST_STUDY,
) -> DataFrame:
    """Compute yearly trust shares for a study's countries and institutions, using its code mappings.

    Only the values 0 and 1 are counted, so ``wave_mappings`` should binarize every longer scale. The
    default study covers four political institutions in the eastern countries. Writes ``trust_study`` and
    the applied crosswalk as ``trust_study_crosswalk``.
    """
    battery = TrustBattery.load(spark, input_dir, study)
    archive = Archive.from_tables(spark, input_dir)
    waves = read_recent_waves(spark, input_dir, study)
    variables = waves.join_onto(
        battery.select(archive.dictionary), WAVE_KEY, "left_semi"
    )
    if study.items and (study.countries or study.regions):
        # Safe to filter early: other items could only add respondents without a country, which the country filter drops.
        variables = variables.filter(
            F.col("target_var").isin(*study.items, *LONG_ROLES)
        )
    selection = Lookup.of(variables)
    selected_responses = checkpoint(
        attach_targets(archive.responses_to(selection), selection)
    )
    crosswalk = Lookup.of(
        fill_crosswalk_for_selected(
            selected_responses, selection, archive.value_labels, battery.recodes
        )
    )
    records = to_records(
        recode_selected_by_crosswalk(selected_responses, crosswalk), roles=LONG_ROLES
    )
    cell_means = filter_study_items(
        filter_study_countries(
            complete_item_means(only_values(records, 0, 1)), input_dir, study
        ),
        study,
    )
    shares = yearly_shares(attach_wave_metadata(cell_means, waves))
    shares_with_names = attach_country_names(
        shares, read_table(spark, input_dir, "countries")
    )
    trend = shares_with_names.select(
        "country", "countryn", *shares.drop("country").columns
    )
    return Store(spark, output_dir).write_all(
        trust_study=trend, trust_study_crosswalk=crosswalk.table
    )["trust_study"]
