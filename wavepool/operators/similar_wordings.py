"""Exact set similarity self-join on question wordings, without an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.operators.joins import Lookup
from wavepool.runtime import checkpoint

# A signature shared by more wordings than this is treated as skewed and salted across several tasks.
WORDINGS_PER_TASK = 256


def find_similar_wordings(
    wordings: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all pairs of distinct ``wording`` values whose word sets meet a Jaccard similarity threshold.

    Uses prefix filtering (Xiao et al., 2008) with two-word signatures (Wang et al., 2012).
    Words are sorted by ascending frequency. A similar pair has few unshared words, so its first
    two shared words lie in a short prefix of both wordings, and only wordings that have such a
    pair of rare words in common are compared. There are no false negatives.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            "two-word signatures need a threshold above 1/2, and at most 1"
        )
    token_sets = checkpoint(_tokenize_by_frequency(wordings))
    # Maximum fraction of both wordings' words that may be unshared. It also bounds that of the shorter wording.
    max_diff = (1 - threshold) / (1 + threshold)
    candidates = _salted_signature_join(
        _prefix_signatures(token_sets, max_diff, "a"),
        _prefix_signatures(token_sets, 1 - threshold, "b"),
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered_pair = (size_a < size_b) | (
        (size_a == size_b) & (F.col("id_a") < F.col("id_b"))
    )
    # Each bit that differs between the masks implies at least one unshared word, which gives a lower bound.
    min_unshared = F.greatest(
        F.bit_count(F.col("mask_a").bitwiseXOR(F.col("mask_b"))), size_b - size_a
    )
    is_within_bound = (
        min_unshared * max_diff.denominator <= (size_a + size_b) * max_diff.numerator
    )
    pairs = (
        candidates.filter(is_within_bound & is_ordered_pair)
        .select("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        suffixed = token_sets.toDF(*(f"{name}_{side}" for name in token_sets.columns))
        pairs = pairs.join(suffixed.hint("merge"), f"id_{side}")
    intersection_size = F.size(F.array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    return pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).select(
        F.least("wording_a", "wording_b").alias("wording_a"),
        F.greatest("wording_a", "wording_b").alias("wording_b"),
        (intersection_size / union_size).alias("similarity"),
    )


def _tokenize_by_frequency(wordings: DataFrame) -> DataFrame:
    """Return each distinct wording with a hash ``id``, its ``words`` (rarest first) and their bit ``mask``."""
    distinct_wordings = (
        wordings.select("wording")
        .distinct()
        .withColumn("id", F.unhex(F.sha2("wording", 224)))
    )
    exploded_words = F.posexplode(F.array_distinct(F.split("wording", " "))).alias(
        "place", "word"
    )
    words = (
        checkpoint(distinct_wordings)
        .filter(F.col("wording") != "")
        .select("*", exploded_words)
    )
    # Keep the full text only on the first word's row to reduce shuffle size.
    words = words.withColumn("wording", F.when(F.col("place") == 0, F.col("wording")))
    words_with_counts = Lookup.of(words.groupBy("word").count()).join_onto(
        words, ["word"]
    )
    return words_with_counts.groupBy("id").agg(
        F.max("wording").alias("wording"),
        F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias("words"),
        F.bit_or(F.expr("shiftleft(1L, hash(word) & 63)")).alias("mask"),
    )


def _prefix_signatures(
    token_sets: DataFrame, max_unshared_ratio: Fraction, side: str
) -> DataFrame:
    """Hash each pair of words that could be the first two shared, given the maximum unshared fraction."""
    size = F.size("words")
    max_unshared = F.floor(
        size * max_unshared_ratio.numerator / max_unshared_ratio.denominator
    ).cast("int")
    # Repeat the word of a single-word wording so that it still has a two-word signature.
    words = F.when(size == 1, F.concat("words", "words")).otherwise(F.col("words"))
    prefixes = token_sets.withColumns(
        {"size": size, "prefix": F.slice(words, 1, max_unshared + 2)}
    )
    first_words = prefixes.select("*", F.posexplode("prefix").alias("place", "first"))
    remaining_words = F.slice("prefix", F.col("place") + 2, F.size("prefix"))
    return first_words.withColumn("second", F.explode(remaining_words)).select(
        F.xxhash64("first", "second").alias("signature"),
        *(F.col(name).alias(f"{name}_{side}") for name in ("id", "size", "mask")),
    )


def _salted_signature_join(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    """Join on the signature, salting skewed signatures to spread their wordings across several tasks."""
    n_salts = F.ceil(F.count("*") / WORDINGS_PER_TASK).alias("n_parts")
    skewed_signatures = Lookup.of(
        shorter.groupBy("signature").agg(n_salts).filter(F.col("n_parts") > 1)
    )
    shorter, longer = (
        skewed_signatures.join_onto(side, ["signature"], "left").fillna({"n_parts": 1})
        for side in (shorter, longer)
    )
    salted = shorter.withColumn("part", F.pmod(F.xxhash64("id_a"), "n_parts"))
    replicated = longer.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    return replicated.join(salted.hint("merge"), ["signature", "part"])
