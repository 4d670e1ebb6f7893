"""Persisted crosswalk that holds the latest edit for each source value code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.keys import WAVE_KEY
from wavepool.operators.crosswalk import get_latest_edits, get_active_mappings
from wavepool.operators.joins import Lookup
from wavepool.operators.selection import get_distinct_waves
from wavepool.runtime import checkpoint
from wavepool.sources.store import Store
from wavepool.sources.tables import SCHEMAS
from wavepool.sources.wave_tables import WaveTables


class StoredCrosswalk:
    """The latest edits, including withdrawals. Merge cost scales with the size of the affected waves."""

    def __init__(self, store: Store, name: str = "crosswalk_in_force"):
        self.tables = WaveTables(store, name, {"edits": SCHEMAS["crosswalk_edits"]})

    def merge(self, edits_df: DataFrame) -> None:
        """Upsert a batch of edits. Only waves whose latest edits change are rewritten, so a replay is a no-op."""
        existing_df = self.tables.read("edits", Lookup.of(get_distinct_waves(edits_df)))
        merged_df = checkpoint(
            get_latest_edits(
                existing_df.unionByName(edits_df.select(existing_df.columns))
            ).select(existing_df.columns)
        )
        changed_waves = Lookup.of(get_distinct_waves(merged_df.subtract(existing_df)))
        if changed_waves.n_rows > 0:
            updated_df = changed_waves.join_onto(merged_df, WAVE_KEY, "left_semi")
            self.tables.replace(
                updated_df.groupBy(*WAVE_KEY).agg(F.count("*").alias("size")),
                {"edits": updated_df},
            )

    def mappings(self) -> DataFrame:
        """Return the active crosswalk mappings."""
        return get_active_mappings(self.tables.read("edits"))
