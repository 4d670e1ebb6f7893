"""Approximate nearest neighbour search: each query probes only the posting lists with nearby centroids."""

import math
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavepool.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    ranges,
    run_starts,
)
from wavepool.llm.blocks import map_blocks, stream_groups
from wavepool.llm.vector_index import VectorIndex, sample_vectors, filter_valid_vectors
from wavepool.llm.vectors import as_matrix

# Approximate limit on the embedding values a task holds in memory for its postings. Queries are streamed.
SHARD_VALUES = 1 << 23

_MAX_SCORES_PER_BATCH = 1 << 20
# Candidate ratios for calibration. The last one probes every list.
_PRUNING_RATIOS = (*(1 + 2 ** np.arange(-6, 10, 1 / 8)), math.inf)
_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


class PruningCalibration(NamedTuple):
    """A squared-distance pruning ratio, with its measured recall and mean postings read per query per indexed vector."""

    ratio: float
    recall: float
    share_read: float


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, ratio: float | None = None
) -> DataFrame:
    """Return the top inner-product hits for each ``query_id`` as ``vec_id``, ``score`` and a 1-based ``rank``.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. Each query probes the lists within ``ratio`` of
    its nearest list, and always enough lists to return ``index.n_neighbours`` hits if the index has that many.
    ``ratio`` defaults to the result of ``calibrate_pruning``. A query never matches its own id. Scores are
    exact in double precision, and ties are broken by the smaller id.

    Query rows that would be invalid for indexing are dropped. Rows with the same id form one query, a duplicate
    vector id keeps its best score, and other columns are ignored. The result is empty if either input is empty.
    """
    spark = queries.sparkSession
    queries = filter_valid_vectors(queries, index.dimension)
    if index.shared_graph is None:
        return spark.createDataFrame([], _NEIGHBOURS_SCHEMA)
    ratio = ratio or calibrate_pruning(index, queries).ratio
    n_neighbours = index.n_neighbours
    n_shards = math.ceil(index.n_postings.sum() * index.dimension / SHARD_VALUES)
    layout = _ShardLayout(
        lengths_to_offsets(index.n_postings),
        max(n_shards, spark.sparkContext.defaultParallelism),
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        postings, query_batches = _split_postings_and_queries(batches)
        shard = _Shard(postings) if len(postings) else None
        for block in query_batches if shard else ():
            query_idx, hit_rows, scores = shard.best(
                block, *_explode_lists(block), n_neighbours
            )
            offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(block)))
            hits = pa.StructArray.from_arrays(
                [shard.ids[hit_rows], scores], ["vec_id", "score"]
            )
            yield {"query_id": block["vec_id"], "hits": to_list_array(hits, offsets)}

    routed = _route_postings(index, layout).unionByName(
        _route_queries(index, queries, ratio, layout)
    )
    schema = "query_id bigint, hits array<struct<vec_id: bigint, score: double>>"
    shard_hits = stream_groups(
        routed, "shard", ["asks"], search_shard, schema, 2 * layout.n_shards
    )
    return _rank_top_hits(
        shard_hits.repartition("query_id").select("query_id", F.inline("hits")),
        n_neighbours,
    )


def calibrate_pruning(
    index: VectorIndex, queries: DataFrame, recall: float = 0.95, max_queries: int = 256
) -> PruningCalibration:
    """Find the smallest pruning ratio that reaches the target ``recall`` on a sample of the queries.

    Ground truth is computed by brute force, in one pass that scores the sample against every indexed vector.
    """
    queries = filter_valid_vectors(queries, index.dimension)
    if (n_queries := queries.count()) == 0:
        return PruningCalibration(math.inf, 1.0, 0.0)
    sample = sample_vectors(queries, n_queries, max_queries)
    list_chooser = index.list_chooser()
    ground_truth = _find_exact_neighbours(index, sample)
    n_lists = len(index.n_postings)
    neighbour_idx, lists = _explode_lists(ground_truth)
    target_keys = ground_truth["query_id"].to_numpy()[neighbour_idx] * n_lists + lists

    def evaluate_ratio(ratio: float) -> PruningCalibration:
        query_idx, probed_lists = list_chooser.choose(
            as_matrix(sample["embedding"]), ratio
        )
        n_found = len(
            np.unique(
                neighbour_idx[np.isin(target_keys, query_idx * n_lists + probed_lists)]
            )
        )
        share_read = (
            index.n_postings[probed_lists].sum() / len(sample) / index.n_own.sum()
        )
        return PruningCalibration(
            float(ratio),
            n_found / len(ground_truth) if len(ground_truth) else 1.0,
            float(share_read),
        )

    low, high = 0, len(_PRUNING_RATIOS) - 1
    while low < high:
        middle = (low + high) // 2
        low, high = (
            (low, middle)
            if evaluate_ratio(_PRUNING_RATIOS[middle]).recall >= recall
            else (middle + 1, high)
        )
    return evaluate_ratio(_PRUNING_RATIOS[low])


class _ShardLayout(NamedTuple):
    """Range partitioning of the concatenated posting lists into equal-sized shards. A list may span several shards."""

    bounds: np.ndarray
    n_shards: int

    def shard_at(self, positions: np.ndarray) -> np.ndarray:
        return positions // -(-self.bounds[-1] // self.n_shards)


class _Shard:
    """The vectors held by one task, with the row indices of each posting list."""

    def __init__(self, postings: pa.RecordBatch, in_one_list: bool = False):
        self.ids = postings["vec_id"].to_numpy()
        self.vectors = as_matrix(postings["embedding"])
        self.members = (
            {0: np.arange(len(postings))}
            if in_one_list
            else dict(_group_by_list(*_explode_lists(postings)))
        )
        self.longest = np.linalg.norm(self.vectors, axis=1).max()

    def best(
        self, queries: pa.RecordBatch, query_idx: np.ndarray, lists: np.ndarray, n: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row index and score of each query's top ``n`` vectors in the lists it probes.

        Rounding in a matrix product depends on a vector's position, so products only select candidates,
        with a tolerance for that error. Final scores are then accumulated one dimension at a time.
        """
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = as_matrix(queries["embedding"])
        tolerance = (
            4
            * query_vectors.shape[1]
            * np.finfo(float).eps
            * np.linalg.norm(query_vectors, axis=1)
            * self.longest
        )
        thresholds = np.full(len(query_vectors), -np.finfo(float).max)
        candidates = [(query_idx[:0], query_idx[:0], tolerance[:0])]
        n_pending = 0
        for query_rows, rows in self._meetings(query_idx, lists):
            scores = query_vectors[query_rows] @ self.vectors[rows].T
            scores[query_ids[query_rows, None] == self.ids[rows]] = -np.inf
            if len(rows) > 8 * n:
                thresholds[query_rows] = np.maximum(
                    thresholds[query_rows],
                    np.partition(scores, -n)[:, -n] - tolerance[query_rows],
                )
            i, j = np.nonzero(scores >= thresholds[query_rows, None])
            candidates.append((query_rows[i], rows[j], scores[i, j]))
            if (n_pending := n_pending + len(i)) > 4 * n * len(query_vectors):
                candidates = [self._shorten(candidates, thresholds, tolerance, n)]
                n_pending = 0
        query_idx, rows, _ = self._shorten(candidates, thresholds, tolerance, n)
        scores = np.zeros(len(rows))
        for query_values, posting_values in zip(query_vectors.T, self.vectors.T):
            scores += query_values[query_idx] * posting_values[rows]
        order = np.lexsort((self.ids[rows], -scores, query_idx))
        top_idx = order[np.arange(len(order)) - run_starts(query_idx[order]) < n]
        return query_idx[top_idx], rows[top_idx], scores[top_idx]

    def _meetings(
        self, query_idx: np.ndarray, lists: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for list_id, query_rows in _group_by_list(query_idx, lists):
            if (rows := self.members.get(list_id)) is not None:
                batch_size = max(_MAX_SCORES_PER_BATCH // len(query_rows), 1)
                yield from (
                    (query_rows, rows[start : start + batch_size])
                    for start in range(0, len(rows), batch_size)
                )

    def _shorten(
        self,
        candidates: list[tuple],
        thresholds: np.ndarray,
        tolerance: np.ndarray,
        n: int,
    ) -> tuple[np.ndarray, ...]:
        """Deduplicate and prune candidates, raising each query's threshold in place to just below its n-th best score."""
        query_idx, rows, scores = map(np.concatenate, zip(*candidates))
        unique_idx = np.unique(query_idx * len(self.ids) + rows, return_index=True)[1]
        order = unique_idx[np.lexsort((-scores[unique_idx], query_idx[unique_idx]))]
        nth_idx = order[np.arange(len(order)) - run_starts(query_idx[order]) == n - 1]
        thresholds[query_idx[nth_idx]] = scores[nth_idx] - tolerance[query_idx[nth_idx]]
        keep_idx = order[scores[order] >= thresholds[query_idx[order]]]
        return query_idx[keep_idx], rows[keep_idx], scores[keep_idx]


def _explode_lists(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Explode the ``lists`` column into parallel arrays of row indices and list ids."""
    lengths = pc.list_value_length(rows["lists"]).to_numpy()
    return (
        offsets_to_parent_indices(lengths_to_offsets(lengths)),
        pc.list_flatten(rows["lists"]).to_numpy(),
    )


def _group_by_list(
    rows: np.ndarray, lists: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(lists, kind="stable")
    list_ids, starts = np.unique(lists[order], return_index=True)
    return zip(
        list_ids.tolist(),
        (rows[order[start:end]] for start, end in pairwise([*starts, len(order)])),
    )


def _split_postings_and_queries(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]:
    """Split a shard's rows into the leading postings and an iterator over the query batches that follow."""
    postings = []
    for batch in batches:
        n_postings = batch["asks"].false_count
        postings.append(batch[:n_postings])
        if n_postings < len(batch):
            return pa.concat_batches(postings), chain([batch[n_postings:]], batches)
    return pa.concat_batches(postings), batches


def _route_postings(index: VectorIndex, layout: _ShardLayout) -> DataFrame:
    def assign_shards(block: pa.RecordBatch) -> dict:
        rows, lists = _explode_lists(block)
        id_hashes = mix64(block["vec_id"].to_numpy().view(np.uint64)).view(np.int64)[
            rows
        ]
        positions = layout.bounds[lists] + id_hashes % np.diff(layout.bounds)[lists]
        return _group_lists_by_shard(block, rows, lists, layout.shard_at(positions))

    return _route_vectors(index.postings, assign_shards).withColumn(
        "asks", F.lit(False)
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, ratio: float, layout: _ShardLayout
) -> DataFrame:
    list_chooser = index.list_chooser()

    def assign_shards(block: pa.RecordBatch) -> dict:
        rows, lists = list_chooser.choose(as_matrix(block["embedding"]), ratio)
        first_shard = layout.shard_at(layout.bounds[lists])
        n_spanned = layout.shard_at(layout.bounds[lists + 1] - 1) - first_shard + 1
        return _group_lists_by_shard(
            block,
            rows.repeat(n_spanned),
            lists.repeat(n_spanned),
            ranges(first_shard, n_spanned),
        )

    # Size blocks for the worst case, where every query probes every list and is sent to every shard.
    queries_per_block = max(
        _MAX_SCORES_PER_BATCH
        // (len(layout.bounds) + layout.n_shards * index.dimension),
        1,
    )
    return _route_vectors(
        queries, assign_shards, size=8 * index.dimension * queries_per_block
    ).withColumn("asks", F.lit(True))


def _route_vectors(vectors: DataFrame, assign_shards, **blocks) -> DataFrame:
    schema = f"shard bigint, vec_id bigint, embedding {dict(vectors.dtypes)['embedding']}, lists array<int>"
    return map_blocks(vectors, assign_shards, schema, "embedding", **blocks)


def _group_lists_by_shard(
    block: pa.RecordBatch, rows: np.ndarray, lists: np.ndarray, shards: np.ndarray
) -> dict:
    """Group list ids by vector and shard, so that each vector is sent to a shard only once."""
    order = np.lexsort((shards, rows))
    rows, shards = rows[order], shards[order]
    group_starts = np.flatnonzero(
        np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1)
    )
    return {
        "shard": shards[group_starts],
        "vec_id": block["vec_id"].take(rows[group_starts]),
        "embedding": block["embedding"].take(rows[group_starts]),
        "lists": to_list_array(
            lists[order].astype(np.int32), np.append(group_starts, len(order))
        ),
    }


def _rank_top_hits(hits: DataFrame, n: int) -> DataFrame:
    unique_hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return unique_hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= n
    )


def _find_exact_neighbours(index: VectorIndex, sample: pa.RecordBatch) -> pa.Table:
    """Return the ``lists`` of each query's exact neighbours. ``query_id`` is the query's row index in ``sample``."""
    n_neighbours = index.n_neighbours
    sample_idx = np.arange(len(sample))

    def search_block(block: pa.RecordBatch) -> dict:
        query_idx, rows, scores = _Shard(block, in_one_list=True).best(
            sample, sample_idx, 0 * sample_idx, n_neighbours
        )
        return {"query_id": query_idx, "score": scores} | {
            name: block[name].take(rows) for name in ("vec_id", "lists")
        }

    schema = "query_id bigint, vec_id bigint, score double, lists array<int>"
    hits = map_blocks(
        index.postings, search_block, schema, "embedding", 8 * SHARD_VALUES
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= n_neighbours)
        .select("query_id", "lists")
        .toArrow()
    )
