"""An inverted index of words by variable-length grams (VGRAM; Li, Wang and Yang, 2007).

The dictionary is a frequency-pruned trie: a gram has children only if it is frequent. At each position
a word uses the longest matching gram in the trie, so common substrings get long grams, rare substrings
get short grams, and the posting lists of both stay short.

The gram chosen at a position depends only on that gram's own characters. An edit therefore affects
exactly the grams that overlap it, and two words at edit distance 1 share all their other grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyIndex,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    ranges,
    sums,
)
from wavepool.llm.blocks import map_blocks, materialize
from wavepool.llm.texts import Texts

# Sentinel outside the Unicode range, used to pad both ends of every word.
_PADDING_CODE_POINT = 0x110000
# Keep batches small: the intermediate arrays take about 100 times the size of the input.
_BLOCK_BYTES = 1 << 18
_POSTINGS_SCHEMA = "list bigint, word_id bigint, before int, after int, min_shared int"


@dataclass(frozen=True)
class GramIndexConfig:
    """Tuning parameters for the gram index. They affect the cost of a search but never its results."""

    shortest: int = 2
    longest: int = 6
    # A gram is frequent if it occurs more than this many times across the distinct words.
    list_length: int = 16
    # The threshold is doubled until at most this many grams are frequent. Each adds 8 bytes to the broadcast.
    dictionary_size: int = 2_000_000


class Grams(NamedTuple):
    """The gram at each position of a batch of words, including positions in each word's leading padding.

    ``is_crowded`` marks stop grams: those that are still frequent at the maximum length.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    is_crowded: np.ndarray
    bounds: np.ndarray


class Edits(NamedTuple):
    """All possible edit positions in a batch of words: each character and each gap before or after one."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, grams: Grams, n_padding: int) -> "Edits":
        """Enumerate the alternating gaps and characters of each word. A gap is a zero-length span."""
        n_edits = 2 * (np.diff(grams.bounds) - n_padding) + 1
        doubled_positions = ranges(2 * (grams.bounds[:-1] + n_padding), n_edits)
        return cls(
            doubled_positions // 2,
            (doubled_positions + 1) // 2,
            lengths_to_offsets(n_edits),
        )

    def sum_unaffected(
        self, grams: Grams, before_values: np.ndarray, after_values: np.ndarray
    ) -> np.ndarray:
        """For each edit, sum ``before_values`` over the word's grams before it and ``after_values`` over those after it."""
        word_indices = offsets_to_parent_indices(self.bounds)
        gram_ends = np.arange(len(grams.lengths)) + grams.lengths
        sums_by_end = np.zeros(gram_ends.max() + 1, np.int64)
        np.add.at(sums_by_end, gram_ends, before_values)
        before_sums = (
            sums_by_end.cumsum()[self.starts]
            - lengths_to_offsets(before_values)[grams.bounds[word_indices]]
        )
        after_cumsum = lengths_to_offsets(after_values)
        return (
            before_sums
            + after_cumsum[grams.bounds[word_indices + 1]]
            - after_cumsum[self.ends]
        )


@dataclass
class GramDictionary:
    """The hashes of the frequent grams, which are the internal nodes of the trie."""

    frequent: Broadcast
    limits: GramIndexConfig

    def decompose(self, words: pa.Array) -> Grams:
        """Decompose words into grams, extending the gram at each position while it is frequent."""
        code_points, offsets = _pad_words(words, self.limits)
        gram_hashes = np.zeros(offsets[-1], np.uint64)
        is_frequent = np.ones(offsets[-1], bool)
        lengths = np.full(offsets[-1], self.limits.shortest - 1)
        for hashes in _iter_gram_hashes(code_points, offsets, self.limits):
            active = np.flatnonzero(is_frequent)
            gram_hashes[active] = hashes[active]
            lengths[active] += 1
            is_frequent[active] = self._index[gram_hashes[active]] < len(self._index)
        return Grams(gram_hashes, lengths, is_frequent, offsets)

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.frequent.value)


def build_dictionary(
    words: DataFrame, config: GramIndexConfig = GramIndexConfig()
) -> GramDictionary:
    """Count the grams of all allowed lengths in every ``word``, and prune the rare ones."""

    def count_grams(batch: pa.RecordBatch) -> dict:
        grams = np.concatenate(
            list(_iter_gram_hashes(*_pad_words(batch["word"], config), config))
        )
        return dict(
            zip(("gram", "n"), np.unique(grams.view(np.int64), return_counts=True))
        )

    counts = map_blocks(
        words.select("word"), count_grams, "gram bigint, n bigint", "word", _BLOCK_BYTES
    )
    threshold = config.list_length
    frequent_grams = materialize(
        counts.groupBy("gram").agg(F.sum("n").alias("n")).filter(F.col("n") > threshold)
    )
    while frequent_grams.count() > config.dictionary_size:
        threshold = max(2 * threshold, 1)
        frequent_grams = frequent_grams.filter(F.col("n") > threshold)
    hashes = frequent_grams.select("gram").toArrow()["gram"].to_numpy()
    return GramDictionary(words.sparkSession.sparkContext.broadcast(hashes), config)


def build_posting_lists(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Return the postings of each ``word_id``, with the gram's offsets from the word's start (``before``) and end (``after``).

    A word at edit distance 1 shares at least ``min_shared`` of these posting lists: the total minus the
    maximum number that a single edit of this word can affect.

    Stop grams are not indexed, because their posting lists are too long to scan. If an edit would leave
    only stop grams unaffected, the word is added to the intersection of their lists instead. That list
    is short, since its words match everywhere except at the edit.
    """

    def build_postings(batch: pa.RecordBatch) -> dict:
        grams = dictionary.decompose(batch["word"])
        edits = Edits.of(grams, dictionary.limits.longest - 1)
        is_indexed = (~grams.is_crowded).astype(np.int64)
        n_indexed = sums(is_indexed, grams.bounds)
        n_unaffected = edits.sum_unaffected(grams, is_indexed, is_indexed)
        edit_to_word = offsets_to_parent_indices(edits.bounds)
        gram_to_word = offsets_to_parent_indices(grams.bounds)
        max_affected = np.maximum.reduceat(
            n_indexed[edit_to_word] - n_unaffected, edits.bounds[:-1]
        )

        before = np.arange(len(gram_to_word)) - grams.bounds[gram_to_word]
        after = grams.bounds[gram_to_word + 1] - np.arange(len(gram_to_word))
        positional_hashes = (
            mix64(grams.hashes + position.view(np.uint64) * GOLDEN_RATIO_64).view(
                np.int64
            )
            for position in (before, -after)
        )
        intersection_keys = edits.sum_unaffected(grams, *positional_hashes)[
            n_unaffected == 0
        ]
        indexed_grams = np.flatnonzero(is_indexed)
        zero_positions = np.zeros(len(intersection_keys), np.int64)
        posting_to_word = np.concatenate(
            [gram_to_word[indexed_grams], edit_to_word[n_unaffected == 0]]
        )
        return {
            "list": np.concatenate(
                [grams.hashes.view(np.int64)[indexed_grams], intersection_keys]
            ),
            "word_id": batch["word_id"].take(posting_to_word),
            "before": np.concatenate([before[indexed_grams], zero_positions]),
            "after": np.concatenate([after[indexed_grams], zero_positions]),
            "min_shared": np.maximum(n_indexed - max_affected, 1)[posting_to_word],
        }

    return map_blocks(
        words.select("word_id", "word"),
        build_postings,
        _POSTINGS_SCHEMA,
        "word",
        _BLOCK_BYTES,
    )


def merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Return candidate pairs (``word_id`` < ``other_id``) that share at least the ``min_shared`` lists of both words.

    The join includes a position filter: an edit shifts a gram by at most one position, and relative to only one end of the word.
    """
    left = postings.alias("ours")
    right = postings.alias("theirs").hint("merge")
    shift = F.expr("abs(ours.before - theirs.before) + abs(ours.after - theirs.after)")
    join_condition = F.expr(
        "ours.list = theirs.list AND ours.word_id < theirs.word_id"
    ) & (shift <= 1)
    min_shared = F.max(F.greatest("ours.min_shared", "theirs.min_shared"))
    pairs = left.join(right, join_condition).groupBy(
        "ours.word_id", F.col("theirs.word_id").alias("other_id")
    )
    return (
        pairs.agg((F.count("*") >= min_shared).alias("is_enough"))
        .filter("is_enough")
        .drop("is_enough")
    )


def _pad_words(
    words: pa.Array, config: GramIndexConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' code points with padding around them, and offsets that include each word's leading padding."""
    code_points, offsets = Texts.of(words).characters()
    n_padding = config.longest - 1
    return np.insert(
        code_points, np.repeat(offsets, n_padding), _PADDING_CODE_POINT
    ), offsets + n_padding * np.arange(len(offsets))


def _iter_gram_hashes(
    code_points: np.ndarray, offsets: np.ndarray, config: GramIndexConfig
) -> Iterator[np.ndarray]:
    """Yield the hashes of the grams starting at every position, one array per allowed length, shortest first."""
    hashes = np.ones(offsets[-1], np.uint64)
    for length in range(1, config.longest + 1):
        hashes = hashes * GOLDEN_RATIO_64 + code_points[length - 1 :][: len(hashes)]
        if length >= config.shortest:
            yield mix64(hashes)
