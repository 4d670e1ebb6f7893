"""Jobs that find the trust items of all waves and pool them into one row per respondent and item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.recodes import UNMAPPED
from wavepool.keys import MAPPING_KEY, WAVE_KEY
from wavepool.operators.catalog import label_counts, rule_hits
from wavepool.operators.crosswalk import (
    attach_targets,
    validate_crosswalk,
    fill_crosswalk_for_selected,
    fill_crosswalk,
    filter_to_variables,
)
from wavepool.operators.harmonize import (
    LONG_ROLES,
    harmonize_long,
    recode_selected_by_crosswalk,
)
from wavepool.operators.items import answer_scales
from wavepool.operators.joins import Lookup
from wavepool.operators.reshape import (
    find_conflicting_answers,
    to_records,
    collect_wave_items,
)
from wavepool.operators.selection import (
    list_candidates_per_wave,
    count_targets,
    drop_technical_vars,
    find_role_problems,
    split_ballot_variables,
)
from wavepool.plans.battery.question import TrustBattery
from wavepool.plans.inputs import read_wave_metadata
from wavepool.runtime import checkpoint, run_concurrently
from wavepool.sources.archives import Archive, resolve_wide_waves_path
from wavepool.sources.label_rules import read_label_rules
from wavepool.sources.store import LazyTable, Store
from wavepool.sources.tables import read_table
from wavepool.study import DEFAULT_STUDY, Study


def target_names_from_labels(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the target name derived from each trust label, before false positives are excluded."""
    battery = TrustBattery.load(spark, input_dir, study)
    labels = label_counts(
        read_table(spark, input_dir, "var_dictionary").filter(battery.found)
    )
    name_cols = (battery.base_name.alias("base_name"), battery.name.alias("target_var"))
    return labels.select("var_label", *name_cols, "n_variables")


def excluded_trust_labels(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the labels that each ``exclude`` rule removes from the trust search.

    Rules also match inside words, so use this report to find items that were excluded by mistake.
    """
    rules = read_label_rules(spark, input_dir)
    battery = TrustBattery(rules, study)
    labels = label_counts(
        read_table(spark, input_dir, "var_dictionary").filter(battery.in_scope)
    )
    matches = rule_hits(
        labels, [(rule.rule_no, rule.pattern) for rule in rules.of_kind("exclude")]
    )
    return matches.select(
        "rule_no",
        "pattern",
        "var_label",
        battery.name.alias("target_var"),
        "n_variables",
    )


def select_battery_variables(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select and name the trust items in the dictionary, along with each wave's country variable."""
    battery = TrustBattery.load(spark, input_dir, study)
    return battery.select(read_table(spark, input_dir, "var_dictionary"))


def target_frequency(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count source variables per institution; a low count often indicates an unmerged spelling variant."""
    battery = TrustBattery.load(spark, input_dir, study)
    return count_targets(
        battery.select_items(read_table(spark, input_dir, "var_dictionary"))
    )


def response_scale_inventory(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the response scales of each institution, to find waves that need a custom recode."""
    battery = TrustBattery.load(spark, input_dir, study)
    items = Lookup.of(
        battery.select_items(read_table(spark, input_dir, "var_dictionary"))
    )
    return answer_scales(items, read_table(spark, input_dir, "value_labels"))


def battery_crosswalk(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the crosswalk of every trust and country code, with its recoded value, label and count."""
    battery = TrustBattery.load(spark, input_dir, study)
    archive = Archive.from_tables(spark, input_dir)
    selection = Lookup.of(battery.select(archive.dictionary))
    responses = archive.responses_to(selection)
    return fill_crosswalk(responses, selection, archive.value_labels, battery.recodes)


def harmonize_battery_long(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    buckets: int = 0,
) -> DataFrame:
    """Pool the trust items of all ingested waves, recoding each wave according to its scale.

    Writes ``harmonized_battery`` and its data quality reports: ``battery_crosswalk``,
    ``battery_unmapped_codes``, ``battery_role_problems`` and ``battery_conflicts``. Tables written
    with the same number of ``buckets`` can be joined on the respondent key without a shuffle.
    """
    archive = Archive.from_tables(spark, input_dir)
    return store_harmonized_battery(
        archive, input_dir, Store(spark, output_dir, buckets), study
    )


def harmonize_battery_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Pool the trust items directly from downloaded Stata files.

    Writes the same tables as ``harmonize_battery_long``, plus ``unreadable_files``.
    """
    archive = Archive.from_labelled_files(spark, input_dir)
    return store_harmonized_battery(archive, input_dir, Store(spark, output_dir), study)


def harmonize_battery_from_wide_waves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    waves: str = "",
) -> DataFrame:
    """Pool the trust items from labelled Parquet tables in ``wide_waves/ID``, or under the ``waves`` path."""
    archive = Archive.from_wide_waves(
        spark, waves or resolve_wide_waves_path(spark, input_dir)
    )
    return store_harmonized_battery(archive, input_dir, Store(spark, output_dir), study)


def store_harmonized_battery(
    archive: Archive,
    input_dir: str,
    store: Store,
    study: Study,
    corrected_crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Write the tables from ``build_harmonized_battery_tables`` and return the pooled table."""
    tables = build_harmonized_battery_tables(
        store.spark, archive, input_dir, study, corrected_crosswalk
    )
    return store.write_all(**tables)["harmonized_battery"]


def build_harmonized_battery_tables(
    spark: SparkSession,
    archive: Archive,
    input_dir: str,
    study: Study,
    corrected_crosswalk: DataFrame | None = None,
) -> dict[str, LazyTable]:
    """Build an archive's pooled table and reports, using the rules and wave metadata in ``input_dir``.

    The responses are scanned once. They are recoded with the same crosswalk that is written out, or
    with ``corrected_crosswalk`` if given, so analysts can audit exactly which mappings were applied.
    """
    battery = TrustBattery.load(spark, input_dir, study)
    waves, selection = run_concurrently(
        spark,
        lambda: read_wave_metadata(spark, input_dir, "year", "wave"),
        lambda: Lookup.of(battery.select(archive.dictionary)),
    )
    selected_responses = checkpoint(
        attach_targets(archive.responses_to(selection), selection)
    )
    crosswalk = Lookup.of(
        fill_crosswalk_for_selected(
            selected_responses, selection, archive.value_labels, battery.recodes
        )
    )
    applied_crosswalk = observed_crosswalk = crosswalk.narrowed(
        lambda df: df.filter(F.col("n") > 0)
    )
    reports = dict(archive.reports)
    if corrected_crosswalk is not None:
        applied_crosswalk = Lookup.of(validate_crosswalk(corrected_crosswalk))
        uncovered_codes = applied_crosswalk.join_onto(
            observed_crosswalk.table.select(*MAPPING_KEY, "value", "n"),
            MAPPING_KEY,
            "left_anti",
        )
        reports |= {
            "corrected_crosswalk": applied_crosswalk.table,
            "battery_uncovered_codes": uncovered_codes,
        }

    def build_harmonized() -> DataFrame:
        items = observed_crosswalk.narrowed(
            lambda df: collect_wave_items(drop_technical_vars(df, LONG_ROLES))
        )
        return harmonize_long(
            recode_selected_by_crosswalk(selected_responses, applied_crosswalk),
            items,
            waves,
        )

    def find_conflicts() -> DataFrame:
        split_ballot_responses = filter_to_variables(
            selected_responses, selection.narrowed(split_ballot_variables)
        )
        return find_conflicting_answers(
            recode_selected_by_crosswalk(split_ballot_responses, applied_crosswalk)
        )

    def find_country_problems() -> DataFrame:
        return find_role_problems(
            list_candidates_per_wave(archive.dictionary, selection.table, battery.roles)
        )

    return dict(
        harmonized_battery=build_harmonized,
        battery_crosswalk=crosswalk.table,
        battery_unmapped_codes=observed_crosswalk.table.filter(
            F.col("status") == UNMAPPED
        ),
        battery_role_problems=find_country_problems,
        battery_conflicts=find_conflicts,
        **reports,
    )


def load_battery_answers(
    spark: SparkSession, input_dir: str, study: Study, waves: Lookup | None = None
) -> DataFrame:
    """Load the recoded trust and country answers for reporting, optionally filtered to ``waves``."""
    battery = TrustBattery.load(spark, input_dir, study)
    archive = Archive.from_tables(spark, input_dir)
    variables = battery.select(archive.dictionary)
    if waves is not None:
        variables = waves.join_onto(variables, WAVE_KEY, "left_semi")
    selection = Lookup.of(variables)
    return battery.answers(
        archive.responses_to(selection), selection, archive.value_labels
    )


def load_battery_records(
    spark: SparkSession, input_dir: str, study: Study, waves: Lookup | None = None
) -> DataFrame:
    """Return the output of ``load_battery_answers`` as one record per respondent."""
    return to_records(
        load_battery_answers(spark, input_dir, study, waves), roles=LONG_ROLES
    )


def load_records_and_years(
    spark: SparkSession, input_dir: str, study: Study
) -> tuple[DataFrame, Lookup]:
    """Return the output of ``load_battery_records`` and a lookup of each wave's ``year`` for downstream joins."""
    return run_concurrently(
        spark,
        lambda: load_battery_records(spark, input_dir, study),
        lambda: read_wave_metadata(spark, input_dir, "year"),
    )
