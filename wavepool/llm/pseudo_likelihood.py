"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the same corpus.

A token is a run of alphanumeric characters or a run of punctuation. Each frequent token has a dedicated
embedding and output class in the network. Rare tokens are hashed to shared ids, and the probability of a
shared id is split among its tokens in proportion to their corpus counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.llm.arrays import (
    to_binary_array,
    factorize,
    from_binary_array,
    lookup_sorted,
    mix64,
    offsets_to_parent_indices,
    sums,
)
from wavepool.llm.blocks import map_blocks, map_groups, sanitize_text
from wavepool.llm.texts import ALPHANUMERIC, Texts, Words, build_byte_class_table
from wavepool.llm.window_network import WindowNetwork
from wavepool.runtime import stored

_TOKEN_BYTE_CLASSES = build_byte_class_table(
    lambda byte: 0 if byte.isspace() else 2 - ALPHANUMERIC[byte[0]]
)
_COUNTING_BLOCK_BYTES = 4 << 20
_MODELS_PER_AVERAGE = 16
# Smoothing pseudo-count that each shared id reserves for tokens not seen in the corpus.
_UNSEEN_COUNT = 0.5
# Target sizes for the count lookup tasks. The number of buckets and tasks scales with the number of tokens.
_TOKENS_PER_BUCKET = 1 << 18
_LOOKUPS_PER_TASK = 1 << 21


@dataclass(frozen=True)
class MaskedTrainingConfig:
    """Model dimensions and training hyperparameters."""

    # Number of dedicated ids for the most frequent tokens, and of shared ids that the rest are hashed to.
    n_own_ids: int = 4096
    n_shared_ids: int = 2048
    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    # Fraction of each document's tokens to mask during training. Scoring masks every token in turn.
    mask_share: float = 0.1
    n_rounds: int = 4
    windows_per_worker: int = 200_000
    batch_size: int = 1024
    learning_rate: float = 0.1


class Vocabulary(NamedTuple):
    """Mapping from token hashes to ids. Shared ids for rare tokens come first, then the frequent tokens' ids.

    ``frequent`` holds the hashes of the frequent tokens, and ``counts`` the corpus frequency of each id.
    """

    frequent: pa.Array
    counts: np.ndarray

    @property
    def n_shared(self) -> int:
        """The number of shared ids for rare tokens."""
        return len(self.counts) - len(self.frequent)

    def windows(
        self, words: Words, radius: int, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the context window of ids for each token in ``indices`` (default all), padded at text boundaries."""
        hashes = words.hashes.view(np.int64)
        frequent_idx = pc.index_in(hashes, self.frequent).fill_null(-1).to_numpy()
        ids = np.where(
            frequent_idx >= 0, self.n_shared + frequent_idx, hashes % self.n_shared
        )
        starts = np.arange(len(ids)) + radius * offsets_to_parent_indices(words.bounds)
        pad_id = len(self.counts)
        padded = np.full(
            len(ids) + radius * (len(words.bounds) + 1) + 1,
            pad_id,
            np.min_scalar_type(pad_id),
        )
        padded[starts + radius] = ids
        return sliding_window_view(padded, 2 * radius + 1)[starts[indices]]


class MaskedModel(NamedTuple):
    """Fitted model for ``score_documents``. Rare token counts grow with the corpus, so they stay in a DataFrame.

    ``rare_counts`` has one row per hash ``bucket``, with its sorted ``tokens`` and their ``counts``.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    rare_counts: DataFrame
    n_buckets: int


def fit_masked_model(
    docs: DataFrame, config: MaskedTrainingConfig = MaskedTrainingConfig()
) -> MaskedModel:
    """Count all tokens and train the network on masked tokens sampled from every document.

    Documents are assigned to rounds and workers by a hash of ``doc_id`` and ``text``. In each round, every
    worker trains a replica of the network and the replicas are averaged. The worker count scales with the
    corpus to bound the load per worker, and the result does not depend on how the input is partitioned.
    """
    counts = stored(_count_tokens(docs))
    vocabulary = _fit_vocabulary(counts, config)
    network = WindowNetwork.initial(
        vocabulary.counts, config.radius, config.embedding_size, config.hidden_size
    )
    examples = stored(_build_masked_windows(docs, vocabulary, config))
    windows_per_round = vocabulary.counts.sum() * config.mask_share / config.n_rounds
    n_workers = int(windows_per_round // config.windows_per_worker) + 1
    for round_idx in range(config.n_rounds):
        network = _train_round(
            examples.filter(F.col("round") == round_idx), network, n_workers, config
        )
    n_buckets = counts.count() // _TOKENS_PER_BUCKET + 1
    return MaskedModel(
        vocabulary,
        network,
        stored(_bucket_rare_counts(counts, vocabulary, n_buckets)),
        n_buckets,
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each input row.

    The log-likelihood is the sum of each token's log-probability given its left and right context, over
    the full text. Null or empty text has a log-likelihood of 0 and a null perplexity. Rows are scored
    independently, including duplicates and rows with a null id, and identical texts get the same score.
    Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = model.vocabulary
    network = model.network
    log_normalizers = np.log(vocabulary.counts[: vocabulary.n_shared] + _UNSEEN_COUNT)

    def score_block(block: pa.RecordBatch) -> dict:
        words = Texts.of(block["text"]).words(_TOKEN_BYTE_CLASSES)
        windows = vocabulary.windows(words, network.radius)
        rare_idx = np.flatnonzero(windows[:, network.radius] < vocabulary.n_shared)
        rare_offsets = np.searchsorted(rare_idx, words.bounds)
        log_probs = sums(network.log_probabilities(windows), words.bounds, np.float64)
        return {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(words.bounds),
            "log_likelihood": log_probs
            - sums(
                log_normalizers[windows[rare_idx, network.radius]],
                rare_offsets,
                np.float64,
            ),
            "tokens": to_binary_array(words.hashes[rare_idx], rare_offsets),
            "n_rare": np.diff(rare_offsets),
        }

    schema = "doc_id bigint, n_tokens bigint, log_likelihood double, tokens binary, n_rare bigint"
    scored = map_blocks(
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text()),
        score_block,
        schema,
    )
    # Materialize so that the generated row ids stay stable across task retries.
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    log_likelihood = F.col("log_likelihood") + F.coalesce("log_counts", F.lit(0.0))
    return (
        scored.join(_sum_rare_log_counts(scored, model).hint("merge"), "row", "left")
        .select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        .withColumn(
            "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
        )
    )


def _sum_rare_log_counts(scored: DataFrame, model: MaskedModel) -> DataFrame:
    """Sum the log corpus counts of the rare ``tokens`` for each ``row`` that has any.

    To avoid skew from hot tokens, lookups are salted by row and each bucket is replicated once per salt.
    """
    n_buckets = model.n_buckets

    def split_by_bucket(block: pa.RecordBatch) -> dict:
        tokens, offsets = from_binary_array(block["tokens"], np.int64)
        group_keys = offsets_to_parent_indices(offsets) * n_buckets + tokens % n_buckets
        order = np.argsort(group_keys, kind="stable")
        starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
        row_idx, bucket = np.divmod(group_keys[order[starts]], n_buckets)
        grouped_tokens = to_binary_array(tokens[order], np.append(starts, len(tokens)))
        return {
            "row": block["row"].take(row_idx),
            "bucket": bucket,
            "tokens": grouped_tokens,
        }

    def lookup_log_counts(batches: Iterator[pa.RecordBatch]) -> dict:
        bucket_tokens = np.zeros(0, np.int64)
        counts = np.zeros(0)
        row_ids = []
        totals = []
        for batch in batches:
            # The record holding the bucket's counts has a null row id, so it sorts first.
            if batch["row"].null_count:
                bucket_tokens = from_binary_array(batch["tokens"][:1], np.int64)[
                    0
                ].copy()
                counts = from_binary_array(batch["counts"][:1], np.int64)[0].astype(
                    np.float64
                )
                batch = batch[1:]
            tokens, offsets = from_binary_array(batch["tokens"], np.int64)
            row_ids.append(batch["row"].to_numpy().copy())
            totals.append(
                sums(
                    np.log(lookup_sorted(bucket_tokens, counts, tokens, _UNSEEN_COUNT)),
                    offsets,
                    np.float64,
                )
            )
        return {"row": np.concatenate(row_ids), "log_counts": np.concatenate(totals)}

    n_lookups = scored.agg(F.sum("n_rare")).first()[0] or 0
    n_tasks = max(
        n_lookups // _LOOKUPS_PER_TASK,
        int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    n_salts = -(-n_tasks // n_buckets)
    lookups = map_blocks(
        scored.select("row", "tokens"),
        split_by_bucket,
        "row bigint, bucket bigint, tokens binary",
        "tokens",
    )
    lookups = lookups.withColumn("salt", F.pmod(F.hash("row"), F.lit(n_salts)))
    salted_counts = model.rare_counts.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    combined = lookups.unionByName(salted_counts, allowMissingColumns=True)
    keyed = combined.select(
        (F.col("bucket") * n_salts + F.col("salt")).alias("cell"),
        "row",
        "tokens",
        "counts",
    )
    partial_sums = map_groups(
        keyed, "cell", ["row"], lookup_log_counts, "row bigint, log_counts double"
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    total = F.sum(F.col("log_counts").cast("decimal(18, 7)")).cast("double")
    return partial_sums.groupBy("row").agg(total.alias("log_counts"))


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> dict:
        tokens, codes = factorize(
            Texts.of(block["text"]).words(_TOKEN_BYTE_CLASSES).hashes.view(np.int64)
        )
        return {"token": tokens, "n": np.bincount(codes)}

    block_counts = map_blocks(
        docs.select(sanitize_text()),
        count_block,
        "token bigint, n bigint",
        size=_COUNTING_BLOCK_BYTES,
    )
    return block_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _fit_vocabulary(counts: DataFrame, config: MaskedTrainingConfig) -> Vocabulary:
    frequent = counts.orderBy(F.desc("n"), "token").limit(config.n_own_ids).toArrow()
    hashed_counts = (
        counts.groupBy(F.pmod("token", F.lit(config.n_shared_ids)))
        .agg(F.sum("n"))
        .toArrow()
    )
    shared_counts = np.zeros(config.n_shared_ids, np.int64)
    shared_counts[hashed_counts[0].to_numpy()] = hashed_counts[1].to_numpy()
    np.subtract.at(
        shared_counts,
        frequent["token"].to_numpy() % len(shared_counts),
        frequent["n"].to_numpy(),
    )
    return Vocabulary(
        frequent["token"].combine_chunks(),
        np.concatenate([shared_counts, frequent["n"].to_numpy()]),
    )


def _bucket_rare_counts(
    counts: DataFrame, vocabulary: Vocabulary, n_buckets: int
) -> DataFrame:
    def pack_bucket(batches: Iterator[pa.RecordBatch]) -> dict:
        table = pa.Table.from_batches(batches)
        rare = table.filter(pc.invert(pc.is_in(table["token"], vocabulary.frequent)))
        token_bytes, count_bytes = (
            rare[name].to_numpy().tobytes() for name in ("token", "n")
        )
        return {
            "bucket": [table["bucket"][0].as_py()],
            "tokens": [token_bytes],
            "counts": [count_bytes],
        }

    bucketed = counts.select(
        F.pmod("token", F.lit(n_buckets)).alias("bucket"), "token", "n"
    )
    return map_groups(
        bucketed,
        "bucket",
        ["token"],
        pack_bucket,
        "bucket bigint, tokens binary, counts binary",
    )


def _build_masked_windows(
    docs: DataFrame, vocabulary: Vocabulary, config: MaskedTrainingConfig
) -> DataFrame:
    def sample_windows(block: pa.RecordBatch) -> dict:
        words = Texts.of(block["text"]).words(_TOKEN_BYTE_CLASSES)
        seeds = (
            np.repeat(block["draw"].to_numpy(), np.diff(words.bounds)) + words.places()
        )
        masked_idx = np.flatnonzero(
            mix64(seeds.view(np.uint64)) <= config.mask_share * 2**64
        )
        windows = vocabulary.windows(words, config.radius, masked_idx)
        offsets = np.searchsorted(masked_idx, words.bounds) * windows.shape[1]
        return {
            "draw": block["draw"],
            "windows": to_binary_array(windows.ravel(), offsets),
        }

    seeded_docs = docs.select(
        sanitize_text(), F.xxhash64("doc_id", "text").alias("draw")
    )
    examples = map_blocks(
        seeded_docs, sample_windows, "draw bigint, windows binary"
    ).filter(F.length("windows") > 0)
    return examples.withColumn("round", F.pmod(F.hash("draw"), F.lit(config.n_rounds)))


def _train_round(
    examples: DataFrame,
    network: WindowNetwork,
    n_workers: int,
    config: MaskedTrainingConfig,
) -> WindowNetwork:
    """Train one replica on each worker's examples, then average the replicas with a tree aggregation."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> dict:
        table = pa.Table.from_batches(batches)
        ids, _ = from_binary_array(
            table["windows"].combine_chunks(),
            np.min_scalar_type(network.class_bounds[-1]),
        )
        windows = ids.reshape(-1, 2 * network.radius + 1)
        params = network.trained(
            windows, config.batch_size, config.learning_rate
        ).values
        return {
            "member": [table["team"][0].as_py()],
            "n": [len(windows)],
            "values": [params.tobytes()],
        }

    def average_replicas(batches: Iterator[pa.RecordBatch]) -> dict:
        table = pa.Table.from_batches(batches)
        replica_params = from_binary_array(
            table["values"].combine_chunks(), np.float32
        )[0].reshape(len(table), -1)
        params = np.average(replica_params, axis=0, weights=table["n"].to_numpy())
        n = pc.sum(table["n"]).as_py()
        return {
            "member": [table["team"][0].as_py()],
            "n": [n],
            "values": [params.astype(np.float32).tobytes()],
        }

    schema = "member bigint, n bigint, values binary"
    keyed = examples.withColumn("team", F.pmod("draw", F.lit(n_workers)))
    n_tasks = min(
        2 * n_workers,
        int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    replicas = map_groups(keyed, "team", ["draw"], train_replica, schema, n_tasks)
    while n_workers > 1:
        n_workers = -(-n_workers // _MODELS_PER_AVERAGE)
        keyed = replicas.withColumn("team", F.col("member") % n_workers)
        replicas = map_groups(keyed, "team", ["member"], average_replicas, schema)
    for row in replicas.collect():
        network = network._replace(values=np.frombuffer(row["values"], np.float32))
    return network
