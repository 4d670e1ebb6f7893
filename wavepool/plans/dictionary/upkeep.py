"""Jobs that update and publish the variable dictionary."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.functions.search import in_range
from wavepool.operators.catalog import count_variables, reconcile_archive
from wavepool.operators.releases import (
    compare_releases,
    find_new_waves,
    select_release_rows,
)
from wavepool.operators.waves import attach_wave_metadata, wave_metadata
from wavepool.plans.inputs import read_wave_metadata
from wavepool.sources.increments import IncrementalWaveTable
from wavepool.sources.store import Store
from wavepool.sources.tables import SCHEMAS, read_table
from wavepool.sources.variable_list import VariableList

PUBLISHED_WAVE_COLUMNS = ("wave", "description", "timeframe")


def variables_per_wave(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the dictionary's rows, variables and unlabelled variables per wave."""
    return count_variables(read_table(spark, input_dir, "var_dictionary"))


def fieldwork_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each wave's timeframe into its fieldwork year, start, end and midpoint."""
    waves = wave_metadata(read_table(spark, input_dir, "survey_waves"))
    return waves.drop("programme", "description")


def archive_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile wave metadata, dictionary and responses per wave to find gaps before harmonizing."""
    table_names = ("responses", "var_dictionary", "survey_waves")
    return reconcile_archive(
        *(read_table(spark, input_dir, name) for name in table_names)
    )


def release_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the variables that each release of a wave added, removed or relabelled."""
    return compare_releases(read_table(spark, input_dir, "dictionary_updates"))


def update_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly published waves to the stored dictionary, leaving existing waves unchanged.

    The first run initializes the table from ``var_dictionary``. Later runs write only the rows of
    new waves, and are a no-op if there are none.
    """
    schema = f"{SCHEMAS['var_dictionary']}, is_new boolean"
    dictionary_table = IncrementalWaveTable(
        Store(spark, output_dir), "dictionary_increments", schema
    )
    if not dictionary_table.is_started():
        initial_df = read_table(spark, input_dir, "var_dictionary").distinct()
        dictionary_table.append(initial_df.withColumn("is_new", F.lit(False)))
    updates = read_table(spark, input_dir, "dictionary_updates")
    new_waves = find_new_waves(dictionary_table.finished_waves(), updates)
    if new_waves.n_rows > 0:
        dictionary_table.append(
            select_release_rows(updates, new_waves)
            .drop("release_no")
            .withColumn("is_new", F.lit(True))
        )
    return dictionary_table.rows()


def replace_revised_waves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[str] = ("2024-07-01",),
) -> DataFrame:
    """Upsert releases into the stored dictionary; a newer release replaces its entire wave.

    Updates are merged in batches, split on ``received_at`` at ``batch_starts``. Each batch writes only
    the waves it changes, and the result does not depend on the batch boundaries.
    """
    variable_list = VariableList(Store(spark, output_dir), "revised_variables")
    variable_list.start(read_table(spark, input_dir, "var_dictionary"))
    updates = read_table(spark, input_dir, "dictionary_updates")
    boundaries = [F.lit(start).cast("timestamp_ntz") for start in sorted(batch_starts)]
    for start, end in pairwise([None, *boundaries, None]):
        variable_list.merge(updates.filter(in_range(F.col("received_at"), start, end)))
    return variable_list.rows()


def publish_dictionary_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dictionary and its wave metadata to CSV, and read it back losslessly."""
    variables = read_table(spark, input_dir, "var_dictionary").distinct()
    waves = read_wave_metadata(spark, input_dir, *PUBLISHED_WAVE_COLUMNS)
    return Store(spark, output_dir).write_csv(
        "dictionary_csv", attach_wave_metadata(variables, waves)
    )
