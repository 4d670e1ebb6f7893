"""Pack tokenized documents into training sequences, placing lexically similar documents together."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    offsets_to_parent_indices,
    ranges,
    unique_per_list,
)
from wavepool.llm.blocks import (
    select_id_and_text,
    map_blocks,
    map_groups,
    with_block_columns,
)
from wavepool.llm.bm25 import COUNT_TYPE, CorpusStatistics, InvertedIndex, term_id_dtype
from wavepool.llm.bpe import BLOCK_BYTES, ByteBpe
from wavepool.llm.claims import assign_neighbours_to_seeds
from wavepool.llm.lexical_search import find_top_neighbours
from wavepool.llm.ranks import compute_global_ranks
from wavepool.llm.texts import Texts
from wavepool.operators.joins import Lookup
from wavepool.runtime import stored

TOKEN_ID_DTYPE = np.dtype("<u4")

_SPAN_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, token_ids binary"
_CHUNK_SCHEMA = (
    f"{_SPAN_SCHEMA}, length bigint, tail_ids binary, terms binary, counts binary"
)
_PIECE_SCHEMA = f"{_SPAN_SCHEMA}, sequence_id bigint, offset bigint"
_TERM_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and neighbour search settings."""

    window: int = 1024
    separator_id: int = 0
    # A seed's last neighbour overflows into a second sequence, so one seed per two sequences is enough.
    seeds_per_sequence: float = 0.5
    # Number of neighbours retrieved per seed.
    n_neighbours: int = 16
    # Number of seeds and unassigned documents packed together. A task's score matrix is quadratic in this.
    docs_per_shard: int = 1024


def pack_documents(
    docs: DataFrame, tokenizer: ByteBpe, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with ``token_ids`` as little-endian uint32.

    A piece covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not consecutive.

    A long document first fills whole sequences on its own. Seeds are sampled by a checksum of ``doc_id``, and each
    retrieves its top BM25 neighbours from the whole corpus, using all token ids of both texts as terms. Neighbours
    not assigned to a better seed fill its window, and the one that overflows is split. The remainder is packed in
    shards of similar documents, where each split document is followed by its best unused neighbours in that shard.
    As a result, only the last sequence of a shard needs padding.

    A null or empty text yields only the separator. Ties are broken by the smaller ``doc_id``. Duplicate rows are
    all packed, rows with a null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    n_terms = max(tokenizer.n_ids, config.separator_id + 1)
    chunks = _tokenize_into_chunks(select_id_and_text(docs), tokenizer, n_terms, config)
    # Materialize the generated row ids so that they stay stable when a task is rerun.
    chunks = stored(chunks.withColumn("row", F.monotonically_increasing_id()))
    is_last = F.col("start") + config.window >= F.col("doc_tokens")
    tails = chunks.filter(is_last).drop("token_ids")
    n_docs, n_tokens, mean_tail_length = tails.agg(
        F.count("*"), F.sum("doc_tokens"), F.avg("length")
    ).first()
    statistics = _compute_corpus_statistics(tails, n_terms, n_docs, n_tokens or 0)
    statistics.idf[config.separator_id] = 0

    def compute_key_terms(block: pa.RecordBatch) -> dict:
        return {"key_term": statistics.key_terms(statistics.term_counts(block))}

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> dict:
        return _pack_shard(pa.concat_batches(list(batches)), statistics, config.window)

    keyed_tails = with_block_columns(
        tails, [F.col("terms"), F.col("counts")], compute_key_terms, "key_term bigint"
    )
    seed_fraction = config.seeds_per_sequence * (mean_tail_length or 0) / config.window
    is_seed = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) < seed_fraction * 2**32
    )
    assignments = assign_neighbours_to_seeds(
        find_top_neighbours(keyed_tails, is_seed, statistics, config.n_neighbours),
        config.window,
    )
    sharded_tails = _assign_rows_to_shards(
        keyed_tails, Lookup.of(assignments), config.docs_per_shard
    ).join_onto(tails, ["row"])
    packed = map_groups(
        sharded_tails, "shard", ["seed_id", "seed", "turn"], pack_batches, _PIECE_SCHEMA
    )
    full_chunks = chunks.filter(~is_last).withColumns(
        {"sequence_id": F.col("row"), "offset": F.lit(0)}
    )
    pieces = full_chunks.select(packed.columns).union(packed)
    return pieces.withColumn(
        "length", (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_into_chunks(
    texts: DataFrame, tokenizer: ByteBpe, n_terms: int, config: PackingConfig
) -> DataFrame:
    """Tokenize each document into window-sized chunks. The last chunk (the tail) holds the whole text's term counts.

    Only the tail is shuffled, so its tokens are stored in ``tail_ids`` using the narrowest dtype that fits.
    """

    def tokenize_block(block: pa.RecordBatch) -> dict:
        token_ids, doc_offsets = tokenizer.encode(Texts.of(block["text"]))
        token_ids = np.insert(token_ids, doc_offsets[1:], config.separator_id).astype(
            TOKEN_ID_DTYPE
        )
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        doc_lengths = np.diff(doc_offsets)
        n_chunks = -(-doc_lengths // config.window)
        chunk_starts = ranges(doc_offsets[:-1], n_chunks, config.window)
        chunk_offsets = lengths_to_offsets(n_chunks)
        doc_idx = offsets_to_parent_indices(chunk_offsets)
        terms, counts, term_offsets = unique_per_list(token_ids, doc_offsets)
        terms = terms.astype(term_id_dtype(n_terms))
        padded_doc_idx = np.append(doc_idx, len(doc_lengths))
        chunk_lengths = np.diff(chunk_starts, append=len(token_ids))
        is_last = np.diff(padded_doc_idx) > 0
        in_tail = np.repeat(is_last, chunk_lengths)
        return {
            "doc_id": block["doc_id"].take(doc_idx),
            "start": chunk_starts - doc_offsets[doc_idx],
            "doc_tokens": doc_lengths[doc_idx],
            "token_ids": to_binary_array(
                token_ids[~in_tail], lengths_to_offsets(chunk_lengths * ~is_last)
            ),
            "length": chunk_lengths,
            "tail_ids": to_binary_array(
                token_ids[in_tail].astype(terms.dtype),
                lengths_to_offsets(chunk_lengths * is_last),
            ),
            "terms": to_binary_array(terms, term_offsets[padded_doc_idx]),
            "counts": to_binary_array(
                counts.astype(COUNT_TYPE), term_offsets[padded_doc_idx]
            ),
        }

    return map_blocks(texts, tokenize_block, _CHUNK_SCHEMA, size=BLOCK_BYTES)


def _compute_corpus_statistics(
    tails: DataFrame, n_terms: int, n_docs: int, n_tokens: int
) -> CorpusStatistics:
    """Compute exact corpus statistics. Their size is bounded by the tokenizer's vocabulary."""

    def count_doc_freqs(block: pa.RecordBatch) -> dict:
        block_freqs = np.bincount(
            from_binary_array(block["terms"], term_id_dtype(n_terms))[0]
        )
        return {"term": np.flatnonzero(block_freqs), "n": block_freqs[block_freqs > 0]}

    partial_counts = map_blocks(
        tails.select("terms"),
        count_doc_freqs,
        "term bigint, n bigint",
        "terms",
        _TERM_BLOCK_BYTES,
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(n_terms, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return CorpusStatistics.of(doc_freqs, n_docs, n_tokens)


def _assign_rows_to_shards(
    keyed_tails: DataFrame, assignments: Lookup, docs_per_shard: int
) -> Lookup:
    """Map each ``row`` to its ``shard``, ``seed`` and position after that seed (``turn``). Unassigned rows are their own seed."""
    unassigned = assignments.select("row").join_onto(
        keyed_tails.select("row", "doc_id", "key_term"), ["row"], "left_anti"
    )
    seeds = Lookup.of(
        unassigned.selectExpr("row AS seed", "doc_id AS seed_id", "key_term")
    ).table
    ranked_seeds = compute_global_ranks(seeds, ["key_term", "seed_id"], "seed")
    seed_shards = Lookup.of(
        ranked_seeds.select(
            "seed", F.floor(F.col("rank") / docs_per_shard).alias("shard")
        )
    )
    members = assignments.table.unionByName(
        seeds.selectExpr("seed AS row", "seed", "seed_id", "0L AS turn")
    )
    return Lookup.of(seed_shards.join_onto(members, ["seed"]))


def _compute_retrieval_order(
    scores: np.ndarray, lengths: list[int], window: int
) -> list[int]:
    """Return the greedy order in which documents fill sequences, given their pairwise score matrix."""
    is_unused = np.ones(len(lengths), bool)
    order = []
    offset = 0
    zero_scores = seed_scores = np.zeros(len(lengths))
    for _ in lengths:
        doc_idx = int(np.where(is_unused, seed_scores, -1).argmax())
        order.append(doc_idx)
        is_unused[doc_idx] = False
        starts_sequence = offset == 0 or offset + lengths[doc_idx] >= window
        offset = (offset + lengths[doc_idx]) % window
        if starts_sequence:
            seed_scores = scores[doc_idx] if offset else zero_scores
    return order


def _compute_token_layout(
    tails: pa.RecordBatch,
    doc_offsets: np.ndarray,
    statistics: CorpusStatistics,
    window: int,
) -> np.ndarray:
    """Return a shard's token indices in packed order: the windows filled by seed groups, then the remainders."""
    group_offsets = np.append(np.flatnonzero(tails["turn"].to_numpy() == 0), len(tails))
    starts = doc_offsets[group_offsets[:-1]]
    lengths = np.diff(doc_offsets[group_offsets])
    packed_lengths = window * (lengths >= window)
    # A full window's overflow is part of its last document, which represents it. A partial window is represented by its seed.
    representatives = np.where(
        packed_lengths, group_offsets[1:] - 1, group_offsets[:-1]
    )
    remaining = np.flatnonzero(lengths > packed_lengths)
    remaining = remaining[
        np.argsort(
            tails["doc_id"].to_numpy()[representatives[remaining]], kind="stable"
        )
    ]
    term_counts = statistics.term_counts(tails.take(representatives[remaining]))
    scores = InvertedIndex(term_counts, statistics).scores(
        term_counts.terms, term_counts.bounds
    )
    remaining = remaining[
        _compute_retrieval_order(
            scores, (lengths - packed_lengths)[remaining].tolist(), window
        )
    ]
    return ranges(
        np.append(starts, (starts + packed_lengths)[remaining]),
        np.append(packed_lengths, (lengths - packed_lengths)[remaining]),
    )


def _pack_shard(
    tails: pa.RecordBatch, statistics: CorpusStatistics, window: int
) -> dict:
    token_ids, doc_offsets = from_binary_array(
        tails["tail_ids"], term_id_dtype(len(statistics.idf))
    )
    token_order = _compute_token_layout(tails, doc_offsets, statistics, window)
    token_doc_idx = offsets_to_parent_indices(doc_offsets)[token_order]
    piece_starts = np.union1d(
        np.flatnonzero(np.diff(token_doc_idx)) + 1, np.arange(0, len(token_ids), window)
    )
    doc_idx, (sequence_idx, offset) = token_doc_idx[piece_starts], np.divmod(
        piece_starts, window
    )
    return {
        "doc_id": tails["doc_id"].take(doc_idx),
        "start": tails["start"].to_numpy()[doc_idx]
        + token_order[piece_starts]
        - doc_offsets[doc_idx],
        "doc_tokens": tails["doc_tokens"].take(doc_idx),
        "token_ids": to_binary_array(
            token_ids[token_order].astype(TOKEN_ID_DTYPE),
            np.append(piece_starts, len(token_ids)),
        ),
        # A shard never has more sequences than rows, so its unique row ids can be reused as sequence ids.
        "sequence_id": tails["row"].take(sequence_idx),
        "offset": offset,
    }
