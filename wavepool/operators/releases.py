"""Versioned variable lists. Each release is a full snapshot of its wave; a higher number is newer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavepool.keys import WAVE_KEY
from wavepool.operators.joins import Lookup
from wavepool.operators.selection import DICTIONARY_COLUMNS, get_distinct_waves

RELEASE_KEY = ("archive_id", "release_no")
RELEASE_COLUMNS = (*DICTIONARY_COLUMNS, "release_no")


def find_new_waves(existing: DataFrame, updates: DataFrame) -> Lookup:
    """Return the waves in ``updates`` that are not in ``existing``, with their latest release number."""
    latest_releases = updates.groupBy(*WAVE_KEY).agg(
        F.max("release_no").alias("release_no")
    )
    return Lookup.of(
        latest_releases.join(get_distinct_waves(existing), "archive_id", "left_anti")
    )


def select_release_rows(updates: DataFrame, releases: Lookup) -> DataFrame:
    """Return the deduplicated variables of the given releases."""
    return (
        releases.join_onto(updates, RELEASE_KEY, "left_semi")
        .select(*RELEASE_COLUMNS)
        .distinct()
    )


def merge_releases(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the stored list, keeping all rows seen so far of each wave's latest release.

    A null ``release_no`` in the stored list is older than any release. The merge is idempotent and
    does not depend on how updates are batched or ordered. Waves without updates pass through
    without a shuffle.
    """
    stored = stored.select(*RELEASE_COLUMNS)
    updates = updates.select(*RELEASE_COLUMNS)
    combined = stored.withColumn("updated", F.lit(False)).union(
        updates.withColumn("updated", F.lit(True))
    )
    waves = combined.groupBy(*WAVE_KEY).agg(
        F.max("release_no").alias("release_no"), F.bool_or("updated").alias("updated")
    )
    latest = Lookup.of(waves.filter("updated").select(*RELEASE_KEY))
    return latest.join_onto(stored, WAVE_KEY, "left_anti").unionByName(
        select_release_rows(combined, latest)
    )


def compare_releases(updates: DataFrame) -> DataFrame:
    """Return the variables that each release added, removed or relabelled since the previous release."""
    release_window = Window.partitionBy(*WAVE_KEY).orderBy("release_no")
    adjacent_releases = Lookup.of(
        updates.select(*RELEASE_KEY)
        .distinct()
        .withColumn("before", F.lag("release_no").over(release_window))
        .withColumn("after", F.lead("release_no").over(release_window))
    )
    # Each row is in two diffs: as the new side against the previous release, and the old side against the next.
    release_pairs = F.array(
        F.struct(F.col("before").alias("older"), F.col("release_no").alias("newer")),
        F.struct(F.col("release_no").alias("older"), F.col("after").alias("newer")),
    )
    exploded = adjacent_releases.join_onto(updates, RELEASE_KEY).select(
        "*", F.inline(release_pairs)
    )
    is_new = F.col("release_no") == F.col("newer")
    diffs = (
        exploded.dropna(subset=["older", "newer"])
        .groupBy("archive_id", "newer", "var_name", "older")
        .agg(
            F.every(is_new).alias("only_new"),
            F.every(~is_new).alias("only_old"),
            F.max(F.when(~is_new, F.col("var_label"))).alias("old_label"),
            F.max(F.when(is_new, F.col("var_label"))).alias("new_label"),
        )
    )
    change_type = (
        F.when(F.col("only_new"), "added")
        .when(F.col("only_old"), "removed")
        .when(~F.col("old_label").eqNullSafe(F.col("new_label")), "relabelled")
    )
    return diffs.select(
        "archive_id",
        F.col("newer").alias("release_no"),
        "var_name",
        F.col("older").alias("previous_release"),
        change_type.alias("change"),
        "old_label",
        "new_label",
    ).dropna(subset="change")
