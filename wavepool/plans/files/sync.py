"""Incremental sync of the ingested archive with its download directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.keys import RESPONDENT_KEY, VARIABLE_KEY, WAVE_KEY
from wavepool.runtime import checkpoint_with_aggregates, run_concurrently
from wavepool.sources import labelled_waves
from wavepool.sources.csv_waves import csv_problems, csv_responses, split_csv_files
from wavepool.sources.store import Store
from wavepool.sources.tables import INGESTED_TABLES, SCHEMAS, SYNCED_ARCHIVE
from wavepool.sources.wave_files import (
    ADDED,
    REMOVED,
    REPLACED,
    UNCHANGED,
    diff_listings,
    build_latest_listing,
    select_listed_files,
    read_wave_files,
)
from wavepool.sources.wave_tables import WaveTables

QUARANTINE_SCHEMA = (
    "archive_id string, file_path string, caseid bigint, problem string, fields array<string>, "
    "first_byte bigint, n_bytes bigint, n_lines bigint"
)


def sync_wave_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads: str = "",
    compact: bool = False,
) -> DataFrame:
    """Sync the stored responses, dictionary and value labels with the downloaded files.

    A wave is re-ingested if the path, size or modification time of its latest file has changed, e.g. after
    a new version or a completed partial download. No other files are opened and no other waves are written.
    A wave with an unreadable file keeps only its ``quarantine`` row, and a wave with no file is deleted.

    ``downloads`` overrides the input's ``wave_files`` directory. ``compact`` merges all stored segments
    into one after the sync. The output directory can be used as input to other jobs. Returns each wave
    with its ``action`` and counts of its stored data.
    """
    archive = SyncedArchive(Store(spark, output_dir))
    actions = archive.sync(read_wave_files(spark, input_dir, downloads))
    if compact:
        archive.tables.compact(n_kept=0)
    return archive.with_counts(actions)


class SyncedArchive:
    """Ingested tables whose manifest also tracks their source files."""

    def __init__(self, store: Store):
        schemas = {name: SCHEMAS[name] for name in INGESTED_TABLES} | {
            "quarantine": QUARANTINE_SCHEMA
        }
        file_metadata_schema = "file_path string, modified_at timestamp_ntz"
        self.tables = WaveTables(
            store, SYNCED_ARCHIVE, schemas, file_metadata_schema, large=["responses"]
        )

    def sync(self, files: DataFrame) -> DataFrame:
        """Apply changes in ``files`` (from ``read_wave_files``) and return each wave's path and ``action``."""
        stored_listing = self.tables.waves().withColumnRenamed("size", "length")
        listing_diff = diff_listings(
            stored_listing, build_latest_listing(files), "archive_id"
        )
        action = F.col("action")
        waves, (n_changes,) = checkpoint_with_aggregates(
            listing_diff, F.count_if(action != UNCHANGED)
        )
        if n_changes:
            upserts = waves.filter(action.isin(ADDED, REPLACED)).drop("action")
            deletes = waves.filter(action == REMOVED)
            self.tables.replace(
                upserts.withColumnRenamed("length", "size"),
                _ingest(files, upserts),
                deletes,
            )
        return waves.filter(action != REMOVED).select(*WAVE_KEY, "file_path", "action")

    def with_counts(self, waves: DataFrame) -> DataFrame:
        """Add per-wave counts of stored respondents, non-null codes, variables and value labels."""
        respondents = (
            self.tables.read("responses")
            .groupBy(*RESPONDENT_KEY)
            .agg(F.count("value_code").alias("n"))
        )
        count_dfs = [
            respondents.groupBy(*WAVE_KEY).agg(
                F.count("*").alias("n_respondents"), F.sum("n").alias("n_codes")
            ),
            self.tables.read("var_dictionary")
            .groupBy(*WAVE_KEY)
            .agg(F.count("*").alias("n_variables")),
            self.tables.read("value_labels")
            .groupBy(*WAVE_KEY)
            .agg(F.count("*").alias("n_value_labels")),
        ]
        for count_df in count_dfs:
            waves = waves.join(count_df, *WAVE_KEY, "left").fillna(
                0, count_df.drop(*WAVE_KEY).columns
            )
        return waves


def _ingest(files: DataFrame, listing: DataFrame) -> dict[str, DataFrame]:
    stata_splits, csv_splits = run_concurrently(
        files.sparkSession,
        lambda: labelled_waves.split_files(select_listed_files(files, listing, "dta")),
        lambda: split_csv_files(select_listed_files(files, listing, "csv")),
    )
    responses = labelled_waves.decode_labelled_responses(stata_splits).unionByName(
        csv_responses(csv_splits)
    )
    unreadable_df = labelled_waves.unreadable_files(stata_splits)
    return {
        "responses": responses.sortWithinPartitions(*VARIABLE_KEY, "caseid"),
        "var_dictionary": labelled_waves.extract_dictionary(stata_splits),
        "value_labels": labelled_waves.embedded_value_labels(stata_splits),
        "quarantine": csv_problems(csv_splits).unionByName(
            unreadable_df, allowMissingColumns=True
        ),
    }
