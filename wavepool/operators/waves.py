"""Wave list operations: validate one row per wave, derive fieldwork dates, and join to other tables."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavepool.functions.fieldwork import (
    fieldwork_bounds,
    fieldwork_midpoint,
    fieldwork_months,
    fieldwork_year,
)
from wavepool.functions.quoting import quoted_text
from wavepool.functions.search import in_waves
from wavepool.keys import WAVE_KEY
from wavepool.operators.joins import Lookup
from wavepool.operators.validation import require_unique_key

MAX_LITERAL_WAVES = 20_000
_MAX_LISTED_ROWS = 1_000_000
# Every read loads a table's full file listing on the driver, so cap the number of partition directories:
# a base allowance, plus one for each _BYTES_PER_FOLDER bytes of wave files.
_FREE_FOLDERS, _BYTES_PER_FOLDER = 100, 16 << 20


def filter_waves(
    table: DataFrame,
    only: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    since: str | None = None,
) -> DataFrame:
    """Keep the rows of the requested waves. ``since`` compares archive IDs lexicographically."""
    return table.filter(in_waves(only, exclude, since))


def prefilter_by_keys(
    table: DataFrame, lookup: Lookup, keys: Sequence[str]
) -> DataFrame:
    """Prune rows that cannot match a lookup on the given string keys. The exact join must still follow.

    A low-cardinality key becomes a literal IN filter, which lets Spark skip partitions and Parquet row groups.
    Above ``MAX_LITERAL_WAVES`` values, the wave key uses ``prune_wave_partitions`` and other keys get no filter.
    """
    for key, values in zip(keys, _collect_distinct_values(lookup, keys)):
        if len(values) <= MAX_LITERAL_WAVES:
            table = table.filter(
                f"{key} IN ({', '.join(map(quoted_text, sorted(values))) or 'NULL'})"
            )
        elif key in WAVE_KEY:
            table = prune_wave_partitions(table, lookup)
    return table


def prune_wave_partitions(table: DataFrame, lookup: Lookup) -> DataFrame:
    """Filter to the waves in a lookup, using a semi join that triggers dynamic partition pruning.

    Pruning requires a broadcast join on the partition column itself, not on a lookup's hashed key. If there
    are too many waves to broadcast (about a million), filtering is left to the exact join.
    """
    waves = Lookup.of(lookup.table.select(*WAVE_KEY).distinct())
    if not waves.fits_broadcast():
        return table
    # Dynamic partition pruning requires a filter on the build side. Every ID passes this one.
    wave_ids = waves.table.select(F.col("archive_id").alias("_wanted")).filter(
        F.col("_wanted") >= ""
    )
    return table.join(
        wave_ids.hint("broadcast"), F.col("archive_id") == F.col("_wanted"), "left_semi"
    )


def choose_partition_columns(n_waves: int, n_bytes: int) -> Sequence[str]:
    """Choose partition columns that let any selection skip the other waves of a stored table.

    Sorting files by wave is enough for literal filters, and avoids a directory per small wave. Scanning small
    waves together is faster than listing them separately, however many there are, so the total size of the
    wave files (``n_bytes``) caps the number of partitions.
    """
    return (
        WAVE_KEY
        if MAX_LITERAL_WAVES < n_waves <= _FREE_FOLDERS + n_bytes // _BYTES_PER_FOLDER
        else ()
    )


def scan_waves(table: DataFrame, waves: Lookup) -> DataFrame:
    """Return the rows of the waves in a lookup, scanning as little of a stored table as possible."""
    return waves.select(*WAVE_KEY).join_onto(
        prefilter_by_keys(table, waves, WAVE_KEY), WAVE_KEY, "left_semi"
    )


def _collect_distinct_values(lookup: Lookup, keys: Sequence[str]) -> list[list[str]]:
    """Collect each key's distinct values; for a large lookup, only enough to detect that they exceed the limit."""
    if lookup.n_rows <= _MAX_LISTED_ROWS:
        return list(
            map(
                json.loads,
                lookup.table.agg(
                    *(F.to_json(F.collect_set(key)) for key in keys)
                ).collect()[0],
            )
        )
    key_dfs = (lookup.table.select(key).dropna().distinct() for key in keys)
    return [
        [value for (value,) in key_df.take(MAX_LITERAL_WAVES + 1)] for key_df in key_dfs
    ]


def with_fieldwork_dates(waves: DataFrame) -> DataFrame:
    """Add ``year``, ``start_date``, ``end_date`` and ``mid_survey``, parsed from ``timeframe``."""
    timeframe = F.col("timeframe")
    first_month, second_month = fieldwork_months(timeframe)
    start, end = fieldwork_bounds(F.col("year"), F.col("_first"), F.col("_second"))
    return (
        waves.withColumns(
            {
                "year": fieldwork_year(timeframe),
                "_first": first_month,
                "_second": second_month,
            }
        )
        .withColumns({"start_date": start, "end_date": end})
        .withColumn(
            "mid_survey", fieldwork_midpoint(F.col("start_date"), F.col("end_date"))
        )
        .drop("_first", "_second")
    )


def wave_metadata(survey_waves: DataFrame) -> DataFrame:
    """Return the wave list with fieldwork dates, deduplicated by wave so that joins never fan out."""
    return with_fieldwork_dates(
        require_unique_key(survey_waves, WAVE_KEY, "the wave list")
    )


def build_wave_lookup(survey_waves: DataFrame, *columns: str) -> Lookup:
    """Build an eagerly validated lookup of the given ``wave_metadata`` columns."""
    return Lookup.of(wave_metadata(survey_waves).select(*WAVE_KEY, *columns))


def attach_wave_metadata(table: DataFrame, waves: Lookup) -> DataFrame:
    """Left join a ``build_wave_lookup`` result onto a table of any size; unmatched waves get nulls."""
    return waves.join_onto(table, WAVE_KEY, "left")


def rank_waves(table: DataFrame) -> DataFrame:
    """Return the distinct wave numbers of a table with their ``position`` in lexicographic order.

    The window runs in a single task, which is acceptable because all waves end up in one source note.
    """
    waves = table.select("wave").dropna().distinct()
    return waves.withColumn("position", F.row_number().over(Window.orderBy("wave")))


def bucket_waves(waves: DataFrame, n_buckets: int = 7) -> DataFrame:
    """Split ``rank_waves`` output into contiguous buckets of near-equal size. None is larger than the last."""
    n_waves = F.count("*").over(Window.partitionBy())
    return waves.withColumn(
        "bucket", F.ceil(F.col("position").cast("bigint") * n_buckets / n_waves)
    )


def format_wave_list(buckets: DataFrame) -> DataFrame:
    """Format the text of a source note, with one line of wave numbers per bucket."""
    sorted_waves = F.sort_array(F.collect_list(F.struct("position", "wave")))["wave"]
    lines = buckets.groupBy("bucket").agg(
        F.count("*").alias("n"), F.array_join(sorted_waves, ", ").alias("line")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("bucket", "line")))["line"], "\n"
    )
    return lines.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_waves"),
        F.when(F.count("*") > 0, text).alias("listing"),
    )
