"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under several global orderings.

A pair is fully compared only if its prefixes overlap under four orderings. The first prefilters whole
documents, the rarest-first ordering generates candidate pairs, and the other two are checked per pair.

Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle size
forms a single shingle, and shingles are compared by 64-bit hash. Texts are never truncated, and a null
or blank text matches nothing. The similarity threshold is inclusive.
Duplicate rows count once, rows with a null ``doc_id`` are dropped, and other columns are ignored.
"""

from functools import reduce
from itertools import count
from operator import add, and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.llm.blocks import select_id_and_text, materialize, materialize_with_totals
from wavepool.llm.shingles import (
    PAIR_PREFIX_COLUMNS,
    PARITY_WORDS,
    SimilarityConfig,
    build_prefix_index,
    prefilter_documents,
    build_shingle_sets,
)
from wavepool.operators.families import connected_components
from wavepool.operators.joins import Lookup, join_by_hash
from wavepool.runtime import stored

# Sets that share a shingle are joined in tiles of about this many sets per side, each with its own join key.
_TILE = 1024
# Maximum number of pivots a set is compared with per round.
_N_PIVOTS = 4
# Pivot rounds continue while the average number of unchecked candidates per index entry exceeds this.
_SMALL_CANDIDATE_COUNT = 64
_EDGES_PER_TASK = 1_000_000


class SimilarPairs(NamedTuple):
    """``members`` maps each ``doc_id`` to its ``n_shingles`` and ``first_copy``, the smallest id with the same
    shingle set. ``pairs`` holds all similar first copies as ``left_id`` < ``right_id``, with their ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


class _PrefixIndex(NamedTuple):
    members: DataFrame
    sets: DataFrame
    entries: DataFrame
    similarity: SimilarityConfig


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets. A large near-duplicate group yields very many pairs."""
    index = _build_index(docs, similarity)
    entries = _find_unresolved_entries(index.entries, similarity)[0]
    return SimilarPairs(
        index.members, _verify(_generate_remaining_candidates(entries, index), index)
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Sets that are already connected need no comparison, so each set is first compared with a few pivots,
    which connects a near-duplicate group in linear time. All candidate pairs that still span different
    components are then verified, so the result is exact regardless of how effective the pivots were.
    """
    index = _build_index(docs, similarity)
    entries, _, n_unchecked = _find_unresolved_entries(index.entries, similarity)
    components = docs.sparkSession.range(0).select(
        F.col("id").alias("node"), F.col("id").alias("root")
    )
    for iteration in count():
        components = _merge_components(
            components, _verify(_generate_pivot_candidates(entries), index)
        )
        relabelled = _with_components(entries, components, "doc_id")
        reranked = relabelled.withColumn(
            "rank", F.xxhash64("shingle", "doc_id", F.lit(iteration))
        )
        prev_unchecked, (entries, n_entries, n_unchecked) = (
            n_unchecked,
            _find_unresolved_entries(reranked, similarity),
        )
        if n_unchecked <= _SMALL_CANDIDATE_COUNT * n_entries or (
            iteration and n_unchecked > 0.9 * prev_unchecked
        ):
            break
    if n_unchecked:
        components = _merge_components(
            components, _verify(_generate_remaining_candidates(entries, index), index)
        )
    grouped = _with_components(index.members, components, "first_copy")
    return grouped.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest ``doc_id`` in each group."""
    duplicates = group_near_duplicates(docs, similarity).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return Lookup.of(duplicates.select("doc_id")).join_onto(
        docs, ["doc_id"], "left_anti"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the minimum row for each non-null ``doc_id``. Only rows with a duplicate id are shuffled."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = Lookup.of(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.n_rows == 0:
        return docs
    min_rows = (
        duplicate_ids.join_onto(docs, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.min(F.struct("*")).alias("row"))
    )
    return duplicate_ids.join_onto(docs, ["doc_id"], "left_anti").union(
        min_rows.select("row.*")
    )


def _build_index(docs: DataFrame, similarity: SimilarityConfig) -> _PrefixIndex:
    """Build the prefix index over distinct shingle sets, skipping documents that cannot have a match."""
    texts = select_id_and_text(docs)
    prefiltered = prefilter_documents(texts, similarity)
    candidate_ids = Lookup.of(prefiltered.filter(~F.col("is_alone")).select("doc_id"))
    sets = stored(
        build_shingle_sets(
            candidate_ids.join_onto(texts, ["doc_id"], "left_semi"), similarity
        )
    )
    non_empty_sets = sets.filter(F.col("size") > 0)
    first_copies = Lookup.of(
        non_empty_sets.groupBy("digest").agg(F.min("doc_id").alias("first_copy"))
    )
    members = (
        first_copies.join_onto(
            sets.select("doc_id", "size", "digest").distinct(), ["digest"], "left"
        )
        .unionByName(prefiltered.filter("is_alone"), allowMissingColumns=True)
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("first_copy", "doc_id").alias("first_copy"),
        )
    )
    first_copy_ids = first_copies.narrowed(
        lambda table: table.select(F.col("first_copy").alias("doc_id"))
    )
    entries = build_prefix_index(
        first_copy_ids.join_onto(non_empty_sets, ["doc_id"], "left_semi"), similarity
    )
    # Break typicality ties with a scaled-down hash of the id, so that a group's sets pick the same pivot.
    rank = F.col("typicality") + F.xxhash64("doc_id") / 2.0**80
    return _PrefixIndex(
        members,
        sets,
        entries.withColumns({"rank": rank, "component": F.col("doc_id")}),
        similarity,
    )


def _find_unresolved_entries(
    entries: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int, int]:
    """Return the entries that could still connect two components, their count, and an upper bound on their pairs.

    Each entry gets its shingle's ``pivot``, the set with the highest ``rank``. The position of the rarest shared
    shingle bounds the overlap of two sets, so an entry is dropped if that bound fails even for the smallest set.
    """
    entries = entries.select("shingle", "doc_id", "size", "place", "component", "rank")
    shingle_stats = (
        entries.groupBy("shingle")
        .agg(
            _spans_multiple_components(),
            F.count("*").alias("n_sets"),
            F.min("size").alias("smallest"),
            F.max_by("doc_id", "rank").alias("pivot"),
            F.max_by("component", "rank").alias("pivot_component"),
        )
        .filter("is_open")
    )
    is_outside_pivot_component = F.col("component") != F.col("pivot_component")
    unresolved = (
        join_by_hash(entries, shingle_stats, ["shingle"])
        .filter(
            similarity.allows(
                F.col("size") - F.col("place"), F.col("size") + F.col("smallest")
            )
        )
        .select(
            *entries.columns[:-1],
            "n_sets",
            "pivot",
            is_outside_pivot_component.alias("is_outsider"),
        )
    )
    n_candidates = F.when(F.col("is_outsider"), F.col("n_sets") - 1)
    unresolved, (n_entries, n_pairs) = materialize_with_totals(
        unresolved, F.count("*"), F.sum(n_candidates)
    )
    return unresolved, n_entries, n_pairs or 0


def _spans_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_open")


def _generate_pivot_candidates(entries: DataFrame) -> DataFrame:
    bucket = F.pmod("shingle", F.lit(_N_PIVOTS))
    pivots = F.array(
        *(
            F.max_by("pivot", F.when(bucket == bucket_id, F.col("n_sets")))
            for bucket_id in range(_N_PIVOTS)
        )
    )
    doc_pivots = (
        entries.filter("is_outsider")
        .groupBy("doc_id")
        .agg(F.array_compact(pivots).alias("pivots"))
    )
    return _to_ordered_pairs(
        doc_pivots.withColumn("pivot", F.explode(F.array_distinct("pivots"))),
        "doc_id",
        "pivot",
    )


def _generate_remaining_candidates(
    entries: DataFrame, index: _PrefixIndex
) -> DataFrame:
    """Return all cross-component pairs that share an indexed shingle and pass the overlap bounds.

    One side of the join is restricted to sets outside the pivot's component, so pairs within it are never
    generated. The positional and parity bitmap filters run inside the join, so failing pairs are never emitted.
    """
    n_tiles = {
        "n_rows": F.ceil(F.count_if("is_outsider") / _TILE),
        "n_columns": F.ceil(F.count("*") / _TILE),
    }
    grids = entries.groupBy("shingle").agg(
        *(n.alias(name) for name, n in n_tiles.items()), _spans_multiple_components()
    )
    tiled = join_by_hash(entries, grids.filter("is_open"), ["shingle"])
    entries = materialize(
        join_by_hash(tiled, index.sets.select("doc_id", "parity"), ["doc_id"])
    )

    def build_join_side(
        table: DataFrame, alias: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return table.select(
            "shingle",
            F.pmod(F.xxhash64("doc_id"), F.col(f"n_{hashed_axis}s")).alias(hashed_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1)).alias(
                replicated_axis
            ),
            F.struct(
                "doc_id", "size", "place", "component", "is_outsider", "parity"
            ).alias(alias),
        )

    a, b = F.col("a"), F.col("b")
    total_size = a["size"] + b["size"]
    hamming_distances = (
        F.bit_count(a["parity"][word].bitwiseXOR(b["parity"][word]))
        for word in range(PARITY_WORDS)
    )
    left = build_join_side(entries.filter("is_outsider"), "a", "row", "column")
    right = build_join_side(entries, "b", "column", "row")
    candidates = join_by_hash(left, right, ["shingle", "row", "column"]).filter(
        (a["component"] != b["component"])
        & (~b["is_outsider"] | (a["doc_id"] < b["doc_id"]))
        & index.similarity.allows(
            F.least(a["size"] - a["place"], b["size"] - b["place"]), total_size
        )
        & index.similarity.allows(
            (total_size - reduce(add, hamming_distances)) / 2, total_size
        )
    )
    return _to_ordered_pairs(candidates, "a.doc_id", "b.doc_id").distinct()


def _to_ordered_pairs(table: DataFrame, *ids: str) -> DataFrame:
    return table.select(
        F.least(*ids).alias("left_id"), F.greatest(*ids).alias("right_id")
    )


def _verify(candidates: DataFrame, index: _PrefixIndex) -> DataFrame:
    """Return the pairs that meet the threshold. Full sets are joined only for pairs whose other prefixes also overlap."""
    prefix_overlaps = (
        F.size(F.array_intersect(f"left.{column}", f"right.{column}")) > 0
        for column in PAIR_PREFIX_COLUMNS
    )
    filtered_pairs = _join_pair_sets(
        candidates, index.sets, *PAIR_PREFIX_COLUMNS
    ).filter(reduce(and_, prefix_overlaps))
    intersection_size = F.size(
        F.array_intersect("left.shingles", "right.shingles")
    ).cast("bigint")
    total_size = F.col("left.size") + F.col("right.size")
    pairs_with_sets = _join_pair_sets(filtered_pairs, index.sets, "size", "shingles")
    matches = pairs_with_sets.filter(
        index.similarity.allows(intersection_size, total_size)
    )
    return matches.select(
        "left_id",
        "right_id",
        (intersection_size / (total_size - intersection_size)).alias("jaccard"),
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Attach ``columns`` of both sets to each distinct pair as ``left`` and ``right`` structs, scanning ``sets`` once."""
    pair_lookup = Lookup.of(
        pairs.select(
            "left_id",
            "right_id",
            F.explode(F.array("left_id", "right_id")).alias("doc_id"),
        )
    )
    side_structs = (
        F.collect_list(
            F.when(F.col("doc_id") == F.col(f"{side}_id"), F.struct(*columns))
        )[0].alias(side)
        for side in ("left", "right")
    )
    joined = pair_lookup.join_onto(sets.select("doc_id", *columns), ["doc_id"])
    return (
        joined.repartition("left_id", "right_id")
        .groupBy("left_id", "right_id")
        .agg(*side_structs)
    )


def _merge_components(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    edges, (n_edges,) = materialize_with_totals(
        edges.union(pairs.select("right_id", "left_id")), F.count("node")
    )
    return connected_components(edges.coalesce(1 + n_edges // _EDGES_PER_TASK))


def _with_components(
    table: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    roots = Lookup.of(components.select(F.col("node").alias(id_column), "root"))
    joined = roots.join_onto(table, [id_column], "left")
    return joined.withColumn("component", F.coalesce("root", id_column)).drop("root")
