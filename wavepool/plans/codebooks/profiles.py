"""Jobs that profile every variable in the ingested responses."""

from pyspark.sql import DataFrame, SparkSession

from wavepool.functions.search import match_labels_regex
from wavepool.keys import VARIABLE_KEY
from wavepool.operators import codebook
from wavepool.operators.duplicates import find_duplicate_records
from wavepool.operators.joins import Lookup
from wavepool.operators.waves import attach_wave_metadata
from wavepool.plans.inputs import read_wave_metadata
from wavepool.sources.label_rules import read_label_rules
from wavepool.sources.store import Store
from wavepool.sources.tables import read_table


def crosswalk_template(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a blank crosswalk listing every code of every ingested variable, with label, count and position."""
    table_names = ("responses", "var_dictionary", "value_labels")
    template = codebook.build_blank_crosswalk(
        *(read_table(spark, input_dir, name) for name in table_names)
    )
    return Store(spark, output_dir).write("crosswalk_template", template)


def frequency_codebook(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a codebook of all ingested waves, with the labels and frequency of every value."""
    counts = codebook.count_codes(read_table(spark, input_dir, "responses"))
    with_value_labels = codebook.attach_value_labels(
        counts, read_table(spark, input_dir, "value_labels")
    )
    with_var_labels = codebook.attach_variable_labels(
        with_value_labels, read_table(spark, input_dir, "var_dictionary")
    )
    entries = attach_wave_metadata(
        with_var_labels, read_wave_metadata(spark, input_dir, "wave")
    ).select(
        "archive_id", "wave", "var_name", "var_label", "value_code", "value_label", "n"
    )
    return Store(spark, output_dir).write("frequency_codebook", entries)


def approx_variable_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cardinality of each variable, to distinguish coded questions from ids and weights."""
    return codebook.estimate_cardinality(read_table(spark, input_dir, "responses"))


def duplicate_respondents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate records within each wave, ignoring id variables."""
    is_id = match_labels_regex(
        read_label_rules(spark, input_dir).patterns("id"), ignore_case=True
    )
    id_vars = (
        read_table(spark, input_dir, "var_dictionary")
        .filter(is_id)
        .select(*VARIABLE_KEY)
        .distinct()
    )
    responses = read_table(spark, input_dir, "responses")
    return find_duplicate_records(
        Lookup.of(id_vars).join_onto(responses, VARIABLE_KEY, "left_anti")
    )
