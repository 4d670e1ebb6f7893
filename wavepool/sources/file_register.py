"""Persistent register of downloaded Stata files, tracking which are readable and the latest for each wave."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.keys import WAVE_KEY
from wavepool.operators.joins import Lookup
from wavepool.operators.selection import get_distinct_waves
from wavepool.runtime import checkpoint
from wavepool.sources.labelled_waves import describe_files
from wavepool.sources.store import Store
from wavepool.sources.wave_files import (
    REMOVED,
    FINGERPRINT_COLUMNS,
    UNCHANGED,
    diff_listings,
    filter_data_files,
    select_listed_files,
    version_sort_key,
)
from wavepool.sources.wave_tables import WaveTables

_SCHEMA = (
    "file_path string, archive_id string, version string, readable boolean, n_respondents bigint, "
    "n_variables int, is_newest boolean, length bigint, modified_at timestamp_ntz"
)


class FileRegister:
    """Holds one entry per wave version. Updates read only changed files and rewrite only the affected waves.

    Each entry stores its file's length and modification time as of validation, so the fingerprint and the
    validation result stay in sync.
    """

    NAME = "file_register"

    def __init__(self, store: Store):
        self.tables = WaveTables(store, self.NAME, {"files": _SCHEMA})

    def rows(self) -> DataFrame:
        """Return the current register entries."""
        return self.tables.read("files").drop("length", "modified_at")

    def add(self, downloads: DataFrame) -> None:
        """Upsert a batch of files with their ``content``. Replaying a batch writes nothing.

        Entries are keyed by path. Duplicate paths within a batch resolve to the most complete download.
        """
        null_fingerprint = {
            "length": F.lit(None).cast("bigint"),
            "modified_at": F.lit(None).cast("timestamp_ntz"),
        }
        entries = checkpoint(
            _validate_files(_filter_stata_files(downloads)).withColumns(
                null_fingerprint
            )
        )
        self._replace(entries, entries)

    def follow(self, files: DataFrame) -> None:
        """Sync with a full directory: validate new files and those whose length or mtime changed, and drop deleted ones."""
        listing = _filter_stata_files(files).select(*WAVE_KEY, *FINGERPRINT_COLUMNS)
        diff = diff_listings(self.tables.read("files"), listing, "file_path")
        changes = checkpoint(
            filter_data_files(diff.filter(F.col("action") != UNCHANGED))
        )
        if not changes.isEmpty():
            upserts = changes.filter(F.col("action") != REMOVED)
            entries = _validate_files(select_listed_files(files, upserts, "dta")).join(
                upserts.select(*FINGERPRINT_COLUMNS), "file_path"
            )
            self._replace(changes, checkpoint(entries))

    def _replace(self, paths: DataFrame, entries: DataFrame) -> None:
        """Replace the existing rows for ``paths`` with ``entries``, and write only the waves that changed."""
        before = checkpoint(
            self.tables.read("files", Lookup.of(get_distinct_waves(paths)))
        )
        retained = before.drop("is_newest").join(
            paths.select("file_path"), "file_path", "left_anti"
        )
        after = checkpoint(
            _with_latest_flag(retained.unionByName(entries)).select(*before.columns)
        )
        changed_waves = Lookup.of(
            get_distinct_waves(after.subtract(before).union(before.subtract(after)))
        )
        if changed_waves.n_rows > 0:
            rows = changed_waves.join_onto(after, WAVE_KEY, "left_semi")
            self.tables.replace(
                rows.groupBy(*WAVE_KEY).agg(F.count("*").alias("size")),
                {"files": rows},
                changed_waves.table,
            )


def _filter_stata_files(files: DataFrame) -> DataFrame:
    return filter_data_files(files).filter(F.col("format") == "dta")


def _validate_files(files: DataFrame) -> DataFrame:
    readable = F.isnull("problem").alias("readable")
    n_variables = F.array_size("variables").alias("n_variables")
    most_complete = F.max(F.struct(readable, "n_respondents", n_variables)).alias(
        "file"
    )
    entries = (
        filter_data_files(describe_files(files))
        .groupBy("file_path", *WAVE_KEY, "version")
        .agg(most_complete)
    )
    return entries.select("file_path", *WAVE_KEY, "version", "file.*")


def _with_latest_flag(entries: DataFrame) -> DataFrame:
    latest_paths = Lookup.of(
        entries.groupBy(*WAVE_KEY).agg(
            F.max(version_sort_key())["file_path"].alias("newest")
        )
    )
    return latest_paths.join_onto(entries, WAVE_KEY).withColumn(
        "is_newest", F.col("file_path") == F.col("newest")
    )
