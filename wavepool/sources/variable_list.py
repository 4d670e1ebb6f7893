"""Persisted variable list that holds the latest release of each wave."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.keys import WAVE_KEY
from wavepool.operators.joins import Lookup
from wavepool.operators.releases import merge_releases
from wavepool.operators.selection import get_distinct_waves
from wavepool.runtime import checkpoint
from wavepool.sources.store import Store
from wavepool.sources.tables import SCHEMAS
from wavepool.sources.wave_tables import WaveTables


class VariableList:
    """Dictionary rows with their ``release_no``. Merge cost scales with the size of the affected waves."""

    def __init__(self, store: Store, name: str):
        schemas = {"variables": f"{SCHEMAS['var_dictionary']}, release_no int"}
        self.tables = WaveTables(store, name, schemas, details="release_no int")

    def start(self, dictionary_df: DataFrame) -> None:
        """Seed the list with a baseline dictionary that any release supersedes. No-op if already initialized."""
        if not self.tables.is_started():
            self._store_changed(
                dictionary_df.distinct().withColumn(
                    "release_no", F.lit(None).cast("int")
                )
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Merge a batch of releases. A batch with no changes, such as a replay, writes nothing."""
        affected_waves = Lookup.of(get_distinct_waves(updates_df))
        if affected_waves.n_rows > 0:
            self._store_changed(
                merge_releases(
                    self.tables.read("variables", affected_waves), updates_df
                )
            )

    def rows(self) -> DataFrame:
        """Return the current variable list."""
        return self.tables.read("variables")

    def _store_changed(self, full_waves_df: DataFrame) -> None:
        """Rewrite waves whose release number or row count changed. Releases are append-only, so this finds every change."""
        variables_df = checkpoint(full_waves_df)
        wave_stats_df = variables_df.groupBy(*WAVE_KEY).agg(
            F.count("*").alias("size"), F.max("release_no").alias("release_no")
        )
        changed_waves = Lookup.of(wave_stats_df.subtract(self.tables.waves()))
        if changed_waves.n_rows > 0:
            self.tables.replace(
                changed_waves.table,
                {
                    "variables": changed_waves.select(*WAVE_KEY).join_onto(
                        variables_df, WAVE_KEY, "left_semi"
                    )
                },
            )
