"""Group spelling variants by mapping each rare word to a more frequent word at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.llm.blocks import materialize, sanitize_text
from wavepool.llm.variable_grams import (
    GramIndexConfig,
    build_dictionary,
    merge_posting_lists,
    build_posting_lists,
)
from wavepool.operators.joins import Lookup
from wavepool.runtime import ensure_parallelism, stored


def extract_latin_words(min_length: int) -> Column:
    """Extract runs of at least ``min_length`` characters in A-Z or U+00C0-U+00FF from ``text``, lowercasing A-Z."""
    lowercased = F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), 0)


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Build a vocabulary from one row per occurrence: each ``word`` that meets both minimums, with its count ``n``."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown of the length check, so it runs per word rather than per occurrence.
    return counts.filter(
        F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    )


def group_variants(
    vocabulary: DataFrame,
    min_ratio: float = 2,
    config: GramIndexConfig = GramIndexConfig(),
) -> DataFrame:
    """Return each vocabulary ``word`` with its count ``n``, its standard spelling ``form`` and its ``root``.

    Two words are neighbours if their Levenshtein distance in code points is 1, and ``n_near`` is a word's
    neighbour count. A word's form is its most frequent neighbour, with ties broken by code-point order,
    provided that the neighbour's count ``form_n`` is at least ``min_ratio`` times the word's. Otherwise both
    columns are null. The root is the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null or empty word or without a positive count are
    dropped, word length is unlimited, and other columns are ignored. Empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form has to be commoner than its variants, so min_ratio must exceed 1"
        )
    words = _assign_word_ids(vocabulary)
    pairs = _find_one_edit_pairs(words, config)
    both_directions = F.array(
        F.struct("word_id", "other_id"),
        F.expr("struct(other_id AS word_id, word_id AS other_id)"),
    )
    neighbours = (
        pairs.select(F.inline(both_directions))
        .groupBy("word_id")
        .agg(F.count("*").alias("n_near"), F.min("other_id").alias("other_id"))
    )
    with_best_neighbour = (
        _join_other_word(neighbours, words)
        .hint("merge")
        .join(words, "word_id", "right")
    )
    is_variant = F.col("other_n") >= F.col("n").cast("decimal(20, 0)") * min_ratio
    word_forms = materialize(
        with_best_neighbour.select(
            "word",
            F.when(is_variant, F.col("other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("other_n")).alias("form_n"),
        )
    )
    with_roots = _resolve_form_roots(word_forms).join_onto(word_forms, ["form"], "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_similar_words(
    vocabulary: DataFrame, config: GramIndexConfig = GramIndexConfig()
) -> DataFrame:
    """Return each pair of neighbours (see ``group_variants``) once, as the more frequent ``word`` and the ``other``."""
    return _find_one_edit_pairs(_assign_word_ids(vocabulary), config).select(
        "word", "other"
    )


def _assign_word_ids(vocabulary: DataFrame) -> DataFrame:
    """Deduplicate the words and assign ``word_id`` by descending count, so that smaller ids are preferred as forms."""
    sanitized = vocabulary.select(
        sanitize_text("word").alias("word"), F.col("n").cast("bigint")
    )
    words = (
        sanitized.filter("word <> '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return stored(
        materialize(words)
        .orderBy(F.desc("n"), "word")
        .withColumn("word_id", F.monotonically_increasing_id())
    )


def _find_one_edit_pairs(words: DataFrame, config: GramIndexConfig) -> DataFrame:
    """Generate candidate pairs from the gram index and keep those at edit distance 1."""
    partitioned_words = ensure_parallelism(words)
    candidates = merge_posting_lists(
        build_posting_lists(
            partitioned_words, build_dictionary(partitioned_words, config)
        )
    )
    word_pairs = _join_other_word(candidates, words).join(
        words.hint("merge"), "word_id"
    )
    return word_pairs.filter(F.levenshtein("word", "other", 1) == 1)


def _join_other_word(pairs: DataFrame, words: DataFrame) -> DataFrame:
    other_words = words.selectExpr(
        "word_id AS other_id", "word AS other", "n AS other_n"
    )
    return pairs.join(other_words.hint("merge"), "other_id")


def _resolve_form_roots(word_forms: DataFrame) -> Lookup:
    """Find the ``root`` of each ``form`` that is itself a variant by pointer jumping, doubling the hops per pass."""
    variants = word_forms.filter(F.col("form").isNotNull())
    edges = variants.selectExpr("word AS form", "form AS root")
    roots = Lookup.of(
        edges.join(
            variants.select("form").distinct().hint("merge"), "form", "left_semi"
        )
    )
    while True:
        next_hops = roots.narrowed(
            lambda df: df.selectExpr("form AS root", "root AS further")
        )
        with_next_hop = Lookup.of(next_hops.join_onto(roots.table, ["root"], "left"))
        if with_next_hop.table.filter(F.col("further").isNotNull()).isEmpty():
            return roots
        roots = with_next_hop.narrowed(
            lambda df: df.select("form", F.coalesce("further", "root").alias("root"))
        )
