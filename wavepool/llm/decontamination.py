"""Finding benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of the k-grams inside each window of words, the one with the smallest hash is a fingerprint. The
choice depends on nothing but the window, so two texts that share a window share its fingerprint.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.llm.arrays import to_list_array, lengths_to_offsets, ranges
from wavepool.llm.blocks import select_id_and_text, sanitize_text, with_block_columns
from wavepool.llm.texts import ALPHANUMERIC, Texts, Words
from wavepool.operators.joins import Lookup

_FINGERPRINT_SCHEMA = (
    "n_words bigint, prints array<struct<fingerprint: bigint, start: bigint, width: int, "
    "before: array<bigint>, after: array<bigint>>>"
)
# Size limit, in 64-bit words, of the benchmark fingerprint bitmap sent to tasks (16 MB).
_MAX_BITMAP_WORDS = 1 << 21


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 6
) -> DataFrame:
    """For each ``doc_id``, find the words that match a passage of the benchmark's ``text``.

    A passage is ``window`` consecutive words of an item, or the whole item if it is shorter. Words are
    alphanumeric runs, with A-Z lowercased, and are compared by 64-bit hash. The result has ``n_words``,
    ``n_hit``, the matched ``spans`` as word index ranges, and the sorted ``item_ids``.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows in either table
    count once, and tied k-grams are all kept. Items with a null id still match but are not listed,
    documents with a null id are dropped, and other columns are ignored.
    """
    if not 1 <= k <= window:
        raise ValueError("k must lie between 1 and the window")
    item_fingerprints = Lookup.of(_item_fingerprints(benchmark, window, k))
    doc_fingerprints = _document_fingerprints(
        select_id_and_text(docs), item_fingerprints, window, k
    )
    n_left, n_right = (
        _common_prefix_length(side, f"item_{side}", window - k)
        for side in ("before", "after")
    )
    start = F.col("start") - n_left
    end = F.col("start") + F.col("width") + n_right
    is_passage = end - start >= F.col("passage_words")
    hits = (
        item_fingerprints.join_onto(doc_fingerprints, ["fingerprint", "width"], "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set(F.when(is_passage, F.sequence(start, end - 1))).alias("hit"),
            F.sort_array(F.collect_set(F.when(is_passage, F.col("item_id")))).alias(
                "item_ids"
            ),
        )
        .withColumn("hit", F.sort_array(F.array_distinct(F.flatten("hit"))))
    )
    n_hit = F.size("hit").cast("bigint").alias("n_hit")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit,
        _consecutive_ranges(F.col("hit")).alias("spans"),
        "item_ids",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents in which ``find_contamination`` detects a benchmark passage."""
    contaminated = find_contamination(docs, benchmark).filter(F.col("n_hit") > 0)
    return Lookup.of(contaminated.select("doc_id")).join_onto(
        docs, ["doc_id"], "left_anti"
    )


def winnow(words: Words, gram_hashes: np.ndarray, window: int, k: int) -> np.ndarray:
    """Return a mask of the k-grams that have the minimum hash in at least one window containing them."""
    shifts = range(1, window - k + 1)
    min_hashes = gram_hashes.copy()
    is_full_window = words.remaining() >= window
    for shift in shifts:
        np.minimum(min_hashes[:-shift], gram_hashes[shift:], out=min_hashes[:-shift])
    is_selected = is_full_window & (min_hashes == gram_hashes)
    for shift in shifts:
        is_selected[shift:] |= is_full_window[:-shift] & (
            min_hashes[:-shift] == gram_hashes[shift:]
        )
    return is_selected


def _item_fingerprints(benchmark: DataFrame, window: int, k: int) -> DataFrame:
    def select_ngrams(words: Words) -> list[tuple]:
        gram_hashes = words.ngrams(k)
        lengths = np.diff(words.bounds)
        short_widths = (
            width for width in np.unique(lengths).tolist() if 0 < width < window
        )
        whole_item_ngrams = [
            (width, words.ngrams(width), words.bounds[:-1][lengths == width])
            for width in short_widths
        ]
        return [
            (k, gram_hashes, np.flatnonzero(winnow(words, gram_hashes, window, k))),
            *whole_item_ngrams,
        ]

    fingerprints = _add_fingerprints(
        benchmark.select("item_id", "text"), select_ngrams, window - k
    )
    return (
        fingerprints.select(
            "item_id",
            F.least("n_words", F.lit(window)).alias("passage_words"),
            F.inline("prints"),
        )
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .drop("start")
        .distinct()
    )


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: Lookup, window: int, k: int
) -> DataFrame:
    """Return the fingerprints that may match a benchmark item, plus one row for each document with none.

    Items shorter than the window cannot be winnowed, so every n-gram of the same length is a candidate.
    """
    might_contain = _build_bitmap_filter(item_fingerprints)
    short_widths = (
        item_fingerprints.table.filter(F.col("passage_words") < window)
        .agg(F.collect_set("width"))
        .first()[0]
    )

    def select_ngrams(words: Words) -> list[tuple]:
        gram_hashes = words.ngrams(k)
        candidates = [
            (k, gram_hashes, np.flatnonzero(winnow(words, gram_hashes, window, k)))
        ]
        candidates += [
            (width, words.ngrams(width), np.flatnonzero(words.remaining() >= width))
            for width in short_widths
        ]
        return [
            (width, gram_hashes, positions[might_contain(gram_hashes[positions])])
            for width, gram_hashes, positions in candidates
        ]

    fingerprints = _add_fingerprints(docs, select_ngrams, window - k).select(
        "doc_id", "n_words", F.inline_outer("prints")
    )
    # Replace null fingerprints with doc_id to avoid join skew. These rows have a null width, so they never match.
    return fingerprints.withColumn("fingerprint", F.coalesce("fingerprint", "doc_id"))


def _add_fingerprints(
    df: DataFrame, select_ngrams: Callable[[Words], list[tuple]], context_size: int
) -> DataFrame:
    """Add the n-grams that ``select_ngrams`` returns per width, with up to ``context_size`` words on each side."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Texts.of(batch["text"]).lower().words(ALPHANUMERIC)
        selected = [
            (positions, gram_hashes[positions], np.full(len(positions), width))
            for width, gram_hashes, positions in select_ngrams(words)
        ]
        positions, hashes, widths = map(np.concatenate, zip(*selected))
        order = np.argsort(positions, kind="stable")
        positions, hashes, widths = positions[order], hashes[order], widths[order]
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        starts = positions - words.bounds[text_indices]
        word_hashes = words.hashes.view(np.int64)
        n_before = np.minimum(starts, context_size)
        n_after = np.minimum(
            words.bounds[text_indices + 1] - positions - widths, context_size
        )
        fields = {
            "fingerprint": hashes.view(np.int64),
            "start": starts,
            "width": widths.astype(np.int32),
            "before": to_list_array(
                word_hashes[ranges(positions - 1, n_before, step=-1)],
                lengths_to_offsets(n_before),
            ),
            "after": to_list_array(
                word_hashes[ranges(positions + widths, n_after)],
                lengths_to_offsets(n_after),
            ),
        }
        fingerprints = to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(positions, words.bounds),
        )
        return {"n_words": np.diff(words.bounds), "prints": fingerprints}

    return with_block_columns(
        df, [sanitize_text()], fingerprint_batch, _FINGERPRINT_SCHEMA
    )


def _build_bitmap_filter(
    item_fingerprints: Lookup,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership test with no false negatives and few false positives. It only reduces the join input."""
    n_words = min(1 << (16 * item_fingerprints.n_rows).bit_length(), _MAX_BITMAP_WORDS)
    nonzero_words = (
        item_fingerprints.table.groupBy(
            F.shiftright("fingerprint", 6).bitwiseAND(n_words - 1).alias("word")
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        signed_hashes = hashes.view(np.int64)
        return (
            bitmap[(signed_hashes >> 6) & (n_words - 1)] >> (signed_hashes & 63) & 1
            == 1
        )

    return might_contain


def _common_prefix_length(left_col: str, right_col: str, max_length: int) -> Column:
    """Return the length of the common prefix of two array columns, capped at ``max_length``."""
    prefix_length = F.lit(max_length)
    for i in reversed(range(max_length)):
        prefix_length = F.when(
            F.get(left_col, i) == F.get(right_col, i), prefix_length
        ).otherwise(i)
    return prefix_length


def _consecutive_ranges(values: Column) -> Column:
    """Collapse a sorted array of distinct integers into ranges with a ``start`` and an exclusive ``end``."""
    first_values = F.filter(
        values, lambda x, i: ~F.get(values, i - 1).eqNullSafe(x - 1)
    )
    last_values = F.filter(values, lambda x, i: ~F.get(values, i + 1).eqNullSafe(x + 1))
    return F.zip_with(
        first_values,
        last_values,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
