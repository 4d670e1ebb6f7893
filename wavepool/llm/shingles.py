"""Word shingle sets and prefix filtering under multiple global orderings.

If two similar sets are sorted by the same ordering, their prefixes must overlap. This holds for any
ordering, so each additional ordering provides another filter (Rong et al., 2013).
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    ranges,
    unique_per_list,
)
from wavepool.llm.blocks import map_blocks, materialize
from wavepool.llm.texts import NON_SPACE, Texts
from wavepool.operators.joins import Lookup

# Columns holding a set's prefix under each ordering that is checked per candidate pair.
PAIR_PREFIX_COLUMNS = ("second_prefix", "third_prefix")
PARITY_WORDS = 16

# Prefixes under the first ordering are extended by this percentage of the set size.
_EXTENSION_PERCENT = 10
# Shingles that occur in at most this many sets are treated as equally rare.
_RARE_SHINGLE_THRESHOLD = 8


def _ceil_percent(size, percent: int):
    """Return ``percent`` percent of an integer column or array, rounded up."""
    scaled = size * percent + 99
    return (
        F.call_function("div", scaled, F.lit(100))
        if isinstance(size, Column)
        else scaled // 100
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity settings: the number of words per shingle and the threshold as a percentage."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must lie between 1 and 100"
            )

    def allows(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return 100 * overlap >= self.min_percent * (size_sum - overlap)

    def prefix_length(self, size):
        """Return the prefix length that guarantees an overlap with the prefix of any similar set."""
        return size - _ceil_percent(size, self.min_percent) + 1


def prefilter_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Flag each ``doc_id`` as ``is_alone`` if the first ordering rules out any match, and if so give its ``size``.

    This ordering is by hash, so it needs no frequency counts. When prefixes are extended by ``e``
    elements, those of similar sets share ``e + 1`` elements, so a document with too many unshared
    prefix shingles can be pruned. This lets most of a corpus skip all later stages.
    """

    def extended_length(size):
        return config.prefix_length(size) + _ceil_percent(size, _EXTENSION_PERCENT)

    def compute_prefixes(batch: pa.RecordBatch) -> dict:
        shingles, offsets = _compute_shingle_sets(batch["text"], config)
        sizes = np.diff(offsets)
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "prefix": _take_prefixes(shingles, offsets, extended_length(sizes)),
        }

    size = F.col("size")
    min_overlap = _ceil_percent(size, config.min_percent)
    min_prefix_overlap = F.least(
        _ceil_percent(min_overlap, _EXTENSION_PERCENT) + 1, min_overlap
    )
    n_shared = F.least(extended_length(size), size) - F.col("n_unshared")
    return materialize(
        map_blocks(
            texts, compute_prefixes, "doc_id bigint, size bigint, prefix array<bigint>"
        )
        .select("doc_id", "size", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter(F.col("n") == 1)
        .unionByName(texts.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), F.count("n").alias("n_unshared"))
        .select(
            "doc_id",
            "size",
            (n_shared < min_prefix_overlap).eqNullSafe(True).alias("is_alone"),
        )
    )


def build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's ``shingles``, their ``size`` and ``digest``, and two kinds of signature for cheap filtering.

    The signatures are the prefixes in ``PAIR_PREFIX_COLUMNS`` and a ``parity`` bitmap in which each shingle
    flips one bit. The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        shingles, offsets = _compute_shingle_sets(batch["text"], config)
        sizes = np.diff(offsets)
        parity = np.zeros(len(batch) * PARITY_WORDS, np.int64)
        bits = (shingles % np.uint64(64 * PARITY_WORDS)).view(np.int64)
        np.bitwise_xor.at(
            parity,
            offsets_to_parent_indices(offsets) * PARITY_WORDS + (bits >> 6),
            1 << (bits & 63),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": [
                blake2b(shingles[start:end], digest_size=16).digest()
                for start, end in pairwise(offsets)
            ],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
            "parity": to_list_array(parity, np.arange(len(batch) + 1) * PARITY_WORDS),
        }
        for name in PAIR_PREFIX_COLUMNS:
            shingles = unique_per_list(mix64(shingles + GOLDEN_RATIO_64), offsets)[0]
            columns[name] = _take_prefixes(
                shingles, offsets, config.prefix_length(sizes)
            )
        return columns

    array_fields = ", ".join(
        f"{name} array<bigint>" for name in ("shingles", "parity", *PAIR_PREFIX_COLUMNS)
    )
    return map_blocks(
        texts,
        compute_signatures,
        f"doc_id bigint, size bigint, digest binary, {array_fields}",
    )


def build_prefix_index(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build an inverted index of rarest-first prefixes, with columns ``shingle``, ``doc_id``, ``size`` and ``place``.

    Boilerplate sorts last in this ordering, so it generates no candidates. ``typicality`` is the mean
    frequency of a set's shingles; among near-duplicates it is highest for the least edited document.
    """
    occurrences = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    frequent_shingles = Lookup.of(
        materialize(
            occurrences.groupBy("shingle")
            .count()
            .filter(F.col("count") > _RARE_SHINGLE_THRESHOLD)
        )
    )
    frequent_by_doc = (
        frequent_shingles.join_onto(occurrences, ["shingle"])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "frequent"
            ),
            F.sum("count").alias("total"),
        )
    )
    frequent_suffix = F.array_distinct(F.coalesce("frequent", F.array()))
    prefix_length = config.prefix_length(F.col("size")).cast("int")
    prefixes = materialize(
        shingle_sets.join(frequent_by_doc, "doc_id", "left").select(
            "doc_id",
            "size",
            (F.coalesce("total", F.lit(0)) / F.col("size")).alias("typicality"),
            F.slice(
                F.concat(F.array_except("shingles", frequent_suffix), frequent_suffix),
                1,
                prefix_length,
            ).alias("prefix"),
        )
    )
    return prefixes.select(
        "doc_id", "size", "typicality", F.posexplode("prefix").alias("place", "shingle")
    )


def _compute_shingle_sets(
    texts: pa.Array, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    words = Texts.of(texts).lower().words(NON_SPACE)
    starts = np.flatnonzero(
        (words.remaining() >= config.shingle_words) | (words.places() == 0)
    )
    ngrams = words.ngrams(config.shingle_words)[starts]
    shingles, _, offsets = unique_per_list(
        ngrams, np.searchsorted(starts, words.bounds)
    )
    return shingles, offsets


def _take_prefixes(
    values: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    lengths = np.minimum(lengths, np.diff(offsets))
    return to_list_array(
        values.view(np.int64)[ranges(offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )
