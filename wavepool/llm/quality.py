"""Quality filtering that compares a document's character and common-word distributions with its language profile."""

import unicodedata
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wavepool.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    histograms,
    offsets_to_parent_indices,
    unique_per_list,
    sums,
)
from wavepool.llm.blocks import map_blocks, sanitize_text, with_block_columns
from wavepool.llm.texts import (
    ALPHANUMERIC,
    NON_SPACE,
    CharacterTable,
    Texts,
    build_byte_class_table,
)
from wavepool.operators.joins import Lookup
from wavepool.runtime import checkpoint, stored, materialize_parts

# Maximum profiles (about 2 KB each) held in memory per pass over the texts. More languages require more passes.
_LANGUAGES_AT_ONCE = 10_000

# Character classes are matched by explicit membership first, then by Unicode category prefix.
_EXPLICIT_CHAR_CLASSES = (" \t", "\n\r", ".,;:", "!?", "#*$%&|<>@/\\_")
_UNICODE_CATEGORY_CLASSES = ("Ll", "Lu", "L", "M", "N", "P", "S", "")
_N_CHAR_CLASSES = len(_EXPLICIT_CHAR_CLASSES) + len(_UNICODE_CATEGORY_CLASSES)

_SYMBOL_BYTES = build_byte_class_table(lambda byte: byte in b"#*$%&|<>")
_WORD_CHAR_START_BYTES = build_byte_class_table(
    lambda byte: not byte.isspace() and byte[0] & 0xC0 != 0x80
)
_NON_NEWLINE_BYTES = build_byte_class_table(lambda byte: byte != b"\n")
_REPEAT_WINDOW = 3

_COUNTS_SCHEMA = "lang string, kind string, key bigint, n bigint"
_REFERENCE_SCHEMA = "lang string, class_shares binary, words binary, word_shares binary"
_COMPARISON_COLUMNS = ("kept", "reference_lang", "char_distance", "word_distance")
_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Distances range from 0 (identical) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.2
    # Minimum relative frequency within a language for a word to count as common.
    common_word_share: float = 0.002
    # Languages with fewer words than this get no profile.
    min_reference_words: int = 1000
    # Bins whose expected count for the document's length is below this are pooled.
    min_expected_count: float = 2.0


class LanguageProfile(NamedTuple):
    """A language's character class and common word frequencies. The last word share covers all other words."""

    class_shares: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray


class LanguageProfiles(Mapping[str, LanguageProfile]):
    """Profiles for any number of languages, backed by a materialized DataFrame and fetched one page at a time."""

    def __init__(self, table: DataFrame):
        self.table = table

    def __getitem__(self, language: str) -> LanguageProfile:
        return dict(
            LanguageProfiles(self.table.where(F.col("lang") == language)).items()
        )[language]

    def __iter__(self) -> Iterator[str]:
        return (language for language, _ in self.items())

    def __len__(self) -> int:
        return self.table.count()

    def items(self) -> Iterator[tuple[str, LanguageProfile]]:
        """Yield (language, profile) pairs, sorted by language."""
        for page in _paginate_languages(self.table):
            for language, *buffers in page:
                yield language, LanguageProfile(
                    *map(np.frombuffer, buffers, (np.float64, np.uint64, np.float64))
                )


def fit_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> LanguageProfiles:
    """Compute exact histograms for each ``lang`` from all of its documents.

    Two passes avoid shuffling the full vocabulary. The first counts a word only in blocks where it reaches
    half of ``common_word_share``, so it underestimates the overall frequency by less than that amount.
    The second computes exact counts for the few candidates that could still be common.
    """
    labelled_docs = docs.where(F.col("lang").isNotNull()).select(
        sanitize_text(), F.col("lang").cast("string")
    )
    profile_pages = (
        _fit_profile_page(labelled_docs, page, rules)
        for page in _paginate_languages(_find_candidate_words(labelled_docs, rules))
    )
    return LanguageProfiles(
        materialize_parts(docs.sparkSession, profile_pages, _REFERENCE_SCHEMA)
    )


def evaluate_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add word statistics, two Jensen-Shannon distances and a ``kept`` flag to each document.

    ``base_failed`` flags text that is too short or too repetitive. Other documents are kept unless a
    distance exceeds its threshold by more than the sampling noise for their length. Each document is
    compared with the profile for its ``lang``, or with the nearest profile if ``lang`` is null or has
    none. If there are no profiles, the distances are null and only the base rules apply.

    Null text is treated as empty and is not kept. Texts are never truncated, rows are evaluated
    independently, and ties resolve to the first language. Existing columns with the output names are
    overwritten. Empty input produces empty output.
    """
    profile_iter = iter(references.items())
    evaluated = _evaluate_documents(
        docs, dict(islice(profile_iter, _LANGUAGES_AT_ONCE)), rules
    )
    while page := dict(islice(profile_iter, _LANGUAGES_AT_ONCE)):
        evaluated = _reevaluate_documents(stored(evaluated), page, rules)
    return evaluated


def jensen_shannon(
    counts: np.ndarray, shares: np.ndarray, min_expected: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's Jensen-Shannon divergence from ``shares`` in bits, and a margin for sampling noise.

    For ``n`` samples drawn from ``shares``, ``8 n ln 2`` times the divergence is approximately chi-squared.
    The margin is three standard deviations above its mean.
    """
    n = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    unpooled = n * shares >= min_expected
    observed, expected = (
        np.hstack([probs * unpooled, (probs * ~unpooled).sum(axis=1, keepdims=True)])
        for probs in (counts / n, shares)
    )
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    dof = np.maximum(unpooled.sum(axis=1), 1)
    return divergence.clip(0, 1), (dof + 3 * np.sqrt(2 * dof)) / (
        8 * np.log(2) * n[:, 0]
    )


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=1)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    matches = [character in members for members in _EXPLICIT_CHAR_CLASSES]
    return (
        matches + [category.startswith(prefix) for prefix in _UNICODE_CATEGORY_CLASSES]
    ).index(True)


_CHAR_CLASS_TABLE = CharacterTable(_classify_character)


def _build_word_histograms(texts: Texts, vocabulary: np.ndarray) -> np.ndarray:
    """Count each word of a sorted vocabulary per text, with a final bin for out-of-vocabulary words."""
    words = texts.lower().words(ALPHANUMERIC)
    bins = (
        pc.index_in(words.hashes, pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    return histograms(bins, words.bounds, len(vocabulary) + 1)


def _count_by_language(labelled_docs: DataFrame, count) -> DataFrame:
    """Sum the ``{kind: (keys, counts)}`` results of ``count(language, texts)`` across all blocks."""

    def count_block(block: pa.RecordBatch) -> dict:
        columns = {"lang": [], "kind": [], "key": [], "n": []}
        for language in block["lang"].unique().to_pylist():
            texts = Texts.of(block["text"].filter(pc.equal(block["lang"], language)))
            for kind, (keys, counts) in count(language, texts).items():
                columns["lang"] += [language] * len(keys)
                columns["kind"] += [kind] * len(keys)
                columns["key"] += keys.tolist()
                columns["n"] += counts.tolist()
        return columns

    return (
        map_blocks(labelled_docs, count_block, _COUNTS_SCHEMA)
        .groupBy("lang", "kind", "key")
        .agg(F.sum("n").alias("n"))
    )


def _find_candidate_words(labelled_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return at most ``2 / common_word_share`` candidate words per language, including all of its common words."""
    half_share = rules.common_word_share / 2

    def count_frequent_words(_: str, texts: Texts) -> dict[str, tuple]:
        hashes = texts.lower().words(ALPHANUMERIC).hashes.view(np.int64)
        words, counts = np.unique(hashes, return_counts=True)
        is_frequent = counts >= half_share * len(hashes)
        return {
            "word": (words[is_frequent], counts[is_frequent]),
            "all": (np.array([0]), np.array([len(hashes)])),
        }

    counts = checkpoint(_count_by_language(labelled_docs, count_frequent_words))
    is_eligible_total = (F.col("kind") == "all") & (
        F.col("n") >= max(rules.min_reference_words, 1)
    )
    totals = Lookup.of(
        counts.where(is_eligible_total).select("lang", F.col("n").alias("total"))
    )
    frequent = totals.join_onto(counts, ["lang"]).where(
        F.col("n") >= half_share * F.col("total")
    )
    words = F.collect_list(F.when(F.col("kind") == "word", F.col("key")))
    return checkpoint(frequent.groupBy("lang").agg(words.alias("words")))


def _paginate_languages(languages: DataFrame) -> Iterator[list[Row]]:
    """Yield sorted, bounded pages of a DataFrame with one row per ``lang``, using keyset pagination."""
    remaining = languages
    while page := remaining.orderBy("lang").take(_LANGUAGES_AT_ONCE):
        yield page
        if len(page) < _LANGUAGES_AT_ONCE:
            return
        remaining = languages.where(F.col("lang") > page[-1].lang)


def _fit_profile_page(
    labelled_docs: DataFrame, page: list[Row], rules: QualityRules
) -> DataFrame:
    """Fit profiles for one page of languages, using exact counts of the words from ``_find_candidate_words``."""
    candidates = {
        language: np.sort(np.array(words, np.int64).view(np.uint64))
        for language, words in page
    }

    def count_classes_and_words(language: str, texts: Texts) -> dict[str, tuple]:
        if language not in candidates:
            return {}
        class_counts = np.bincount(
            _CHAR_CLASS_TABLE[texts.characters()[0]], minlength=_N_CHAR_CLASSES
        )
        word_counts = _build_word_histograms(texts, candidates[language]).sum(axis=0)
        return {
            "class": (np.arange(_N_CHAR_CLASSES), class_counts),
            "word": (np.arange(len(word_counts)), word_counts),
        }

    page_docs = labelled_docs.where(F.col("lang").between(page[0].lang, page[-1].lang))
    counts = (
        _count_by_language(page_docs, count_classes_and_words)
        .toArrow()
        .sort_by("key")
        .to_pandas()
    )
    bin_counts = {
        key: group["n"].to_numpy() for key, group in counts.groupby(["lang", "kind"])
    }
    rows = []
    for language, words in candidates.items():
        class_shares, word_shares = (
            bin_counts[language, kind] / bin_counts[language, kind].sum()
            for kind in ("class", "word")
        )
        common_idx = np.flatnonzero(word_shares[:-1] >= rules.common_word_share)
        other_share = (
            np.delete(bin_counts[language, "word"], common_idx).sum()
            / bin_counts[language, "word"].sum()
        )
        profile = LanguageProfile(
            class_shares,
            words[common_idx],
            np.append(word_shares[common_idx], other_share),
        )
        rows.append(
            {"lang": language}
            | {name: array.tobytes() for name, array in profile._asdict().items()}
        )
    return labelled_docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows), _REFERENCE_SCHEMA
    )


def _evaluate_documents(
    docs: DataFrame, references: dict[str, LanguageProfile], rules: QualityRules
) -> DataFrame:
    def evaluate_block(block: pa.RecordBatch) -> dict:
        texts = Texts.of(block["text"])
        stats = _compute_base_statistics(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
        )
        base_failed = (stats["n_words"] < rules.min_words) | is_repetitive
        distances, diverges = _compare_to_profiles(block, references, rules)
        return (
            stats
            | distances
            | {"base_failed": base_failed, "kept": ~base_failed & ~diverges}
        )

    return with_block_columns(
        docs,
        [sanitize_text(), F.col("lang").cast("string").alias("lang")],
        evaluate_block,
        _QUALITY_SCHEMA,
    )


def _reevaluate_documents(
    evaluated: DataFrame, references: dict[str, LanguageProfile], rules: QualityRules
) -> DataFrame:
    """Update the results where another page of profiles has the document's own language or, failing that, a nearer one."""
    temp_col = f"_{uuid.uuid4().hex}"
    declared_lang = F.col("lang").cast("string")
    reevaluated = _evaluate_documents(
        evaluated.withColumn(temp_col, F.struct(*_COMPARISON_COLUMNS)),
        references,
        rules,
    )
    previous = F.col(temp_col)
    current = F.struct(*_COMPARISON_COLUMNS)

    def match_cost(comparison: Column) -> Column:
        divergence = comparison["char_distance"] ** 2 + comparison["word_distance"] ** 2
        return F.when(comparison["reference_lang"] == declared_lang, -1).otherwise(
            divergence
        )

    best_matches = reevaluated.withColumn(
        temp_col,
        F.when(match_cost(current) < match_cost(previous), current).otherwise(previous),
    )
    return best_matches.withColumns(
        {field: F.col(temp_col)[field] for field in _COMPARISON_COLUMNS}
    ).drop(temp_col)


def _compute_base_statistics(texts: Texts) -> dict[str, np.ndarray]:
    starts, ends = texts.runs(NON_SPACE)
    words = texts.words(NON_SPACE)
    ngram_starts = np.flatnonzero(words.remaining() >= _REPEAT_WINDOW)
    ngram_keys = (
        words.ngrams(_REPEAT_WINDOW)
        + offsets_to_parent_indices(words.bounds).view(np.uint64) * GOLDEN_RATIO_64
    )
    _, ngram_ids = factorize(ngram_keys[ngram_starts])
    repeat_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeat = np.zeros(len(words.hashes), bool)
    is_repeat[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True

    line_starts, line_ends = texts.runs(_NON_NEWLINE_BYTES)
    has_words = np.searchsorted(starts, line_starts) < np.searchsorted(
        ends, line_ends, "right"
    )
    line_offsets = np.searchsorted(line_starts[has_words], texts.bounds)
    *_, distinct_offsets = unique_per_list(
        texts.hash_spans(line_starts[has_words], line_ends[has_words]), line_offsets
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": texts.count(_WORD_CHAR_START_BYTES),
        "n_symbols": texts.count(_SYMBOL_BYTES),
        "n_dup_lines": np.diff(line_offsets) - np.diff(distinct_offsets),
        "n_repeat_words": sums(is_repeat, words.bounds),
    }


def _compute_divergences(
    texts: Texts, profile: LanguageProfile, rules: QualityRules
) -> np.ndarray:
    """Return one row per text: the character and word divergences, followed by their noise margins."""
    code_points, offsets = texts.characters()
    class_counts = histograms(_CHAR_CLASS_TABLE[code_points], offsets, _N_CHAR_CLASSES)
    word_counts = _build_word_histograms(texts, profile.words)
    char_divergence, char_noise = jensen_shannon(
        class_counts, profile.class_shares, rules.min_expected_count
    )
    word_divergence, word_noise = jensen_shannon(
        word_counts, profile.word_shares, rules.min_expected_count
    )
    return np.column_stack([char_divergence, word_divergence, char_noise, word_noise])


def _compare_to_profiles(
    block: pa.RecordBatch, references: dict[str, LanguageProfile], rules: QualityRules
) -> tuple[dict, np.ndarray]:
    """Return each text's reference language and distances, and a mask of texts that exceed either threshold."""
    languages = pa.array(list(references), pa.string())
    declared_idx = pc.index_in(block["lang"], languages).fill_null(-1).to_numpy()
    best_idx = np.full(len(block), -1)
    best_scores = np.full((len(block), 4), np.inf)
    has_text = pc.binary_length(block["text"]).to_numpy() > 0
    for profile_idx, profile in enumerate(references.values()):
        if len(
            rows := np.flatnonzero(has_text & np.isin(declared_idx, (profile_idx, -1)))
        ):
            scores = _compute_divergences(
                Texts.of(block["text"].take(rows)), profile, rules
            )
            is_nearer = scores[:, :2].sum(axis=1) < best_scores[rows, :2].sum(axis=1)
            best_idx[rows[is_nearer]], best_scores[rows[is_nearer]] = (
                profile_idx,
                scores[is_nearer],
            )
    char_divergence, word_divergence, char_noise, word_noise = best_scores.T
    diverges = (char_divergence > rules.max_char_distance**2 + char_noise) | (
        word_divergence > rules.max_word_distance**2 + word_noise
    )
    return {
        "reference_lang": languages.take(pa.array(best_idx, mask=best_idx < 0)),
        "char_distance": pa.array(np.sqrt(char_divergence), mask=best_idx < 0),
        "word_distance": pa.array(np.sqrt(word_divergence), mask=best_idx < 0),
    }, diverges
