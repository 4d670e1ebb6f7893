"""Top-n BM25 search for the neighbours of seed documents, using an inverted index sharded across tasks."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavepool.llm.arrays import to_list_array, lengths_to_offsets, run_starts
from wavepool.llm.blocks import stream_groups
from wavepool.llm.bm25 import CorpusStatistics, InvertedIndex
from wavepool.llm.term_blocks import cluster_into_blocks
from wavepool.runtime import chunked

# These only control task and array sizes. Every seed is searched against every shard, regardless of shard count.
_DOCS_PER_SHARD, _DOCS_AT_ONCE = 1 << 16, 4096
_SEEDS_PER_TASK, _SEEDS_AT_ONCE = 1 << 16, 1024
_MAX_SEGMENT_BYTES = 48 << 20

_HIT_DTYPE = np.dtype(
    [("score", "f4"), ("doc_id", "i8"), ("row", "i8"), ("length", "i8")]
)
_HITS_SCHEMA = (
    "seed bigint, seed_id bigint, filled bigint, "
    "hits array<struct<score: float, doc_id: bigint, row: bigint, length: bigint>>"
)


def find_top_neighbours(
    docs: DataFrame, is_seed: Column, statistics: CorpusStatistics, n: int
) -> DataFrame:
    """Return the exact top ``n`` non-seed documents and their ``rank`` for each seed, querying with all its terms.

    ``docs`` must have a unique ``row``, plus ``doc_id``, ``length``, ``terms``, ``counts`` and ``key_term``.
    Each result has the neighbour's ``row``, ``doc_id``, ``length`` and ``score``, and the seed's first three as
    ``seed``, ``seed_id`` and ``filled``. Ties go to the smaller id. Documents sharing no term with a seed are excluded.

    Documents are hash-partitioned into shards, which spreads the postings of a hot term evenly. Each task holds
    a bounded group of seeds in memory and streams through one shard. It prunes pairs whose score upper bound is
    below the seed's current n-th best score, which skips dissimilar texts. Among similar texts the cost is still
    O(seeds * documents).
    """

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        seeds, doc_batches = _split_seeds_and_docs(batches)
        collectors = [
            _TopHits(seeds.take(block), n)
            for block in cluster_into_blocks(seeds, statistics, _SEEDS_AT_ONCE)
        ]
        while segment_docs := _read_next_segment(doc_batches):
            segment = _IndexSegment(segment_docs, statistics)
            for collector in collectors:
                collector.search(segment)
            del segment
        return (collector.rows() for collector in collectors)

    n_seeds, n_indexed = docs.agg(F.count_if(is_seed), F.count_if(~is_seed)).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        -(-n_indexed // _DOCS_PER_SHARD),
        min(n_indexed // _DOCS_AT_ONCE + 1, parallelism),
    )
    n_groups = max(-(-n_seeds // _SEEDS_PER_TASK), 1)
    shard, group = (
        F.pmod(F.xxhash64("row"), F.lit(size)) for size in (n_shards, n_groups)
    )
    seed_task_ids = F.sequence(group * n_shards, (group + 1) * n_shards - 1)
    doc_task_ids = F.sequence(shard, F.lit(n_groups * n_shards - 1), F.lit(n_shards))
    replicated = docs.select(
        *("row", "doc_id", "length", "key_term", "terms"),
        F.when(~is_seed, F.col("counts")).alias("counts"),
        (~is_seed).alias("is_indexed"),
        F.explode(F.when(is_seed, seed_task_ids).otherwise(doc_task_ids)).alias("task"),
    )
    shard_hits = stream_groups(
        replicated,
        "task",
        ["is_indexed", "key_term"],
        search_shard,
        _HITS_SCHEMA,
        8 * n_shards * n_groups,
    )
    hits = shard_hits.repartition("seed").select(
        "seed", "seed_id", "filled", F.inline("hits")
    )
    rank = F.row_number().over(
        Window.partitionBy("seed").orderBy(F.desc("score"), "doc_id", "row")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= n)


class _IndexSegment:
    """A batch of documents sorted by id, with an inverted index for each block of similar documents."""

    def __init__(self, docs: pa.RecordBatch, statistics: CorpusStatistics):
        self.docs, self.statistics = docs, statistics
        self.blocks = cluster_into_blocks(docs, statistics, _DOCS_AT_ONCE)
        self.indexes = list(map(self.index, self.blocks))

    def index(self, positions: np.ndarray) -> InvertedIndex:
        """Build an inverted index over the documents at ``positions``."""
        return InvertedIndex(
            self.statistics.term_counts(self.docs.take(positions)), self.statistics
        )

    def hits(self, positions: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Build hit records for the documents at ``positions`` with the given scores."""
        hits = np.zeros(len(positions), _HIT_DTYPE)
        hits["score"] = scores
        for name in _HIT_DTYPE.names[1:]:
            hits[name] = self.docs[name].to_numpy()[positions]
        return hits


class _TopHits:
    """Collects the running top-n hits for each seed in a block."""

    def __init__(self, seeds: pa.RecordBatch, n: int):
        self.seeds, self._n = seeds, n
        self._owners = np.zeros(0, np.intp)
        self._hits = np.zeros(0, _HIT_DTYPE)
        # Minimum score a hit needs to enter each seed's top n.
        self._floors = np.full(len(seeds), np.finfo(np.float32).tiny)

    def search(self, segment: _IndexSegment) -> None:
        """Merge in a segment's top hits, visiting blocks by descending mean upper bound so later ones can be pruned.

        A few outlier documents could prevent a whole block from being pruned, so they are scored together at the end.
        """
        queries = segment.statistics.terms(self.seeds)
        deferred = []
        block_bounds = [
            (index.ceilings(*queries), index, block)
            for index, block in zip(segment.indexes, segment.blocks)
        ]
        for upper_bounds, index, block in sorted(
            block_bounds, key=lambda entry: -entry[0].mean()
        ):
            seed_idx, outliers = upper_bounds.cover(self._floors)
            deferred.append(block[outliers])
            if len(seed_idx):
                scores = index.scores(
                    *segment.statistics.terms(self.seeds.take(seed_idx))
                )
                scores[:, outliers] = 0
                self._offer(seed_idx, segment, block, scores)
        for block in chunked(np.sort(np.concatenate(deferred)), _DOCS_AT_ONCE):
            self._offer(
                np.arange(len(self.seeds)),
                segment,
                block,
                segment.index(block).scores(*queries),
            )

    def rows(self) -> dict:
        """Return the output columns, with one row per seed holding its hits."""
        hits = pa.StructArray.from_arrays(
            [self._hits[name] for name in _HIT_DTYPE.names], _HIT_DTYPE.names
        )
        hit_lists = to_list_array(
            hits,
            lengths_to_offsets(np.bincount(self._owners, minlength=len(self.seeds))),
        )
        seeds = self.seeds
        return {
            "seed": seeds["row"],
            "seed_id": seeds["doc_id"],
            "filled": seeds["length"],
            "hits": hit_lists,
        }

    def _offer(
        self,
        seed_idx: np.ndarray,
        segment: _IndexSegment,
        block: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge a seed-by-document score matrix into the top hits. The documents must be sorted by id."""
        row_idx, col_idx = np.divmod(self._contenders(seed_idx, scores), len(block))
        if len(col_idx) == 0:
            return
        hit_seeds = np.append(self._owners, seed_idx[row_idx])
        hits = np.append(
            self._hits, segment.hits(block[col_idx], scores[row_idx, col_idx])
        )
        order = np.lexsort((hits["row"], hits["doc_id"], -hits["score"], hit_seeds))
        ranks = np.arange(len(order)) - run_starts(hit_seeds[order])
        top_idx = order[ranks < self._n]
        nth_idx = order[ranks == self._n - 1]
        self._owners, self._hits = hit_seeds[top_idx], hits.take(top_idx)
        self._floors[hit_seeds[nth_idx]] = hits["score"][nth_idx]

    def _contenders(self, seed_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return flat indices of the scores that may enter the top n: a few per seed, even with thousands of ties."""
        thresholds = self._floors[seed_idx]
        n_docs = scores.shape[1]
        if n_docs >= (n_buckets := 8 * self._n):
            # The n-th largest maximum of disjoint buckets is a lower bound on the n-th largest score overall.
            maxima = (
                scores[:, : n_docs - n_docs % n_buckets]
                .reshape(len(seed_idx), -1, n_buckets)
                .max(axis=1)
            )
            thresholds = np.maximum(
                thresholds, np.partition(maxima, -self._n)[:, -self._n]
            )
        candidates = np.flatnonzero(scores >= thresholds[:, None])
        tied = np.flatnonzero(
            scores.take(candidates) == thresholds[candidates // n_docs]
        )
        return np.delete(
            candidates,
            tied[
                np.arange(len(tied)) - run_starts(candidates[tied] // n_docs) >= self._n
            ],
        )


def _read_next_segment(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
    """Read batches until ``_MAX_SEGMENT_BYTES`` is reached and return them sorted by id, or None if exhausted."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _MAX_SEGMENT_BYTES:
            break
    return (
        pa.concat_batches(buffer).sort_by(
            [("doc_id", "ascending"), ("row", "ascending")]
        )
        if buffer
        else None
    )


def _split_seeds_and_docs(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]:
    """Split a task's input into its leading seed rows and an iterator over the shard's document batches."""
    seeds = []
    for batch in batches:
        seeds.append(batch[: batch["is_indexed"].false_count])
        if len(seeds[-1]) < len(batch):
            return pa.concat_batches(seeds), chain([batch[len(seeds[-1]) :]], batches)
    return pa.concat_batches(seeds), batches
