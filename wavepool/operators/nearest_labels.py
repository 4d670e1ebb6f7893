"""Fuzzy-match labels to the closest variable in the same wave by edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.functions.evaluation import prevent_filter_pushdown
from wavepool.operators.joins import Lookup
from wavepool.operators.selection import filter_to_selected_waves
from wavepool.runtime import checkpoint

# A bucket holds the distinct labels of one length in one wave.
BUCKET_KEY = ("archive_id", "length")
# Buckets with at most this many labels are compared by brute force; larger ones are indexed.
SMALL_SHELF = 16
# Buckets with more labels than this are split across multiple tasks.
LABELS_PER_TASK = 512


def find_nearest_variables(
    labels: DataFrame, dictionary: DataFrame, max_distance: int
) -> DataFrame:
    """For each distinct ``archive_id`` and ``label``, find the wave's variable with the closest label.

    Matching is case-insensitive, and ties go to the variable that comes first in the file. Labels
    with no match within ``max_distance`` are kept, with nulls in the match columns.

    Only buckets whose length differs by at most ``max_distance`` are searched. Labels in large
    buckets are split into ``max_distance + 1`` segments. Any match contains at least one segment
    unchanged and near its original offset, so an equi-join on the segments finds every match
    (Pass-Join; Li et al., 2011).
    """
    labels = checkpoint(labels.select("archive_id", "label").distinct())
    variables = checkpoint(
        filter_to_selected_waves(dictionary.dropna(subset="var_label"), labels)
        .groupBy("archive_id", F.lower("var_label").alias("known"))
        .agg(F.min(F.struct("var_pos", "var_name", "var_label")).alias("variable"))
        .withColumn("length", F.length("known"))
    )
    buckets = Lookup.of(
        variables.groupBy(*BUCKET_KEY).agg(
            ((F.count("*") > SMALL_SHELF) & (F.col("length") > max_distance)).alias(
                "indexed"
            ),
            F.ceil(F.count("*") / LABELS_PER_TASK).alias("n_parts"),
        )
    )
    distance = prevent_filter_pushdown(
        F.levenshtein("text", "known", max_distance)
    ).alias("distance")
    candidates = (
        _generate_probes(labels, buckets, max_distance)
        .join(
            _index(variables, buckets, max_distance).hint("merge"),
            ["piece", "piece_no", "part", *BUCKET_KEY],
        )
        .select("archive_id", "label", "variable", distance)
    )
    best_matches = (
        candidates.filter(F.col("distance") >= 0)
        .groupBy("archive_id", "label")
        .agg(F.min(F.struct("distance", "variable")).alias("best"))
    )
    return labels.join(best_matches, ["archive_id", "label"], "left").select(
        "archive_id",
        "label",
        "best.variable.var_name",
        "best.variable.var_label",
        "best.distance",
    )


def _index(variables: DataFrame, buckets: Lookup, max_distance: int) -> DataFrame:
    """Build the segment index, with one row per segment of each dictionary label."""
    segments = _explode_segments(buckets.join_onto(variables, BUCKET_KEY), max_distance)
    return segments.select(
        *variables.columns,
        "piece_no",
        F.substr("known", F.col("start") + 1, "width").alias("piece"),
        F.pmod(F.xxhash64("known"), "n_parts").alias("part"),
    )


def _generate_probes(
    labels: DataFrame, buckets: Lookup, max_distance: int
) -> DataFrame:
    """Generate the substrings of each query label that could be an unedited segment of a match."""
    queries = labels.withColumn("text", F.lower("label")).withColumn(
        "own_length", F.length("text")
    )
    query_length = F.col("own_length")
    segment_idx = F.col("piece_no")
    candidate_lengths = queries.withColumn(
        "length",
        _explode_range(query_length - max_distance, query_length + max_distance),
    )
    segments = _explode_segments(
        buckets.join_onto(candidate_lengths, BUCKET_KEY), max_distance
    )
    # Bound the shift: some unedited segment has no more edits than segments on each side of it.
    length_diff = query_length - F.col("length")
    n_segments_after = max_distance - segment_idx
    min_shift = F.greatest(
        -segment_idx, length_diff - n_segments_after, -F.col("start")
    )
    max_shift = F.least(segment_idx, length_diff + n_segments_after)
    return segments.withColumn("shift", _explode_range(min_shift, max_shift)).select(
        *BUCKET_KEY,
        "label",
        "text",
        segment_idx,
        F.substr("text", F.col("start") + F.col("shift") + 1, "width").alias("piece"),
        _explode_range(F.lit(0), F.col("n_parts") - 1).alias("part"),
    )


def _explode_segments(bucketed_labels: DataFrame, max_distance: int) -> DataFrame:
    """Explode labels into segments with ``start`` and ``width``. Unindexed labels get one empty segment."""

    def get_segment_start(segment_idx: Column) -> Column:
        offset = F.floor(segment_idx * F.col("length") / (max_distance + 1)).cast("int")
        return F.when(F.col("indexed"), offset).otherwise(0)

    last_segment_idx = F.when(F.col("indexed"), max_distance).otherwise(0)
    start = get_segment_start(F.col("piece_no"))
    end = get_segment_start(F.col("piece_no") + 1)
    segments = bucketed_labels.withColumn(
        "piece_no", _explode_range(F.lit(0), last_segment_idx)
    )
    return segments.withColumns({"start": start, "width": end - start})


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last)))
