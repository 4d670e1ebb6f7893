"""Tests for spelling variant detection with a variable-length gram index. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import NO_BROADCAST_SETTINGS, assert_rows_equal, settings
from wavepool.llm.jobs import spelling_variants
from wavepool.llm.spelling import group_variants, find_similar_words
from wavepool.llm.variable_grams import (
    GramIndexConfig,
    build_dictionary,
    merge_posting_lists,
    build_posting_lists,
)


def vocabulary(spark, counts):
    return spark.createDataFrame(list(counts), "word string, n bigint").coalesce(2)


def create_words_df(spark, words):
    return spark.createDataFrame(
        list(enumerate(words)), "word_id bigint, word string"
    ).coalesce(2)


def is_within_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    mismatch_pos = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(shorter)
    )
    return longer[:mismatch_pos] + longer[mismatch_pos + 1 :] == shorter


def reference_variants(counts, find_neighbors=None):
    """Compute the expected rows of ``group_variants``, using brute-force pairwise comparison by default."""
    neighbors = {
        word: (
            find_neighbors(word)
            if find_neighbors
            else [other for other in counts if is_within_one_edit(word, other)]
        )
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbors[word]
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def generate_misspelled_words(seed):
    """Generate short words with many close neighbors, and long words with single edits at varied positions."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("aé𝒳", k=rng.randint(1, 7))) for _ in range(400)}
    for _ in range(40):
        word = "".join(rng.choices("abcdefghé", k=rng.randint(5, 25)))
        for pos in (0, len(word) - 1, len(word), rng.randrange(len(word))):
            words |= {
                word[:pos] + letter + word[pos + n_deleted :]
                for letter in ("", "é")
                for n_deleted in (0, 1)
            }
    return sorted(words)


@pytest.mark.parametrize(
    "limits",
    [
        GramIndexConfig(),
        GramIndexConfig(1, 1, 0),
        GramIndexConfig(2, 3, 0),
        GramIndexConfig(1, 4, 3),
        GramIndexConfig(2, 8, 1, 40),
    ],
    ids=["usual", "single letters", "all crowded", "mixed", "pruned hard"],
)
def test_finds_exactly_the_pairs_at_edit_distance_one_for_any_config(spark, limits):
    words = generate_misspelled_words(seed=1)
    expected = [pair for pair in combinations(words, 2) if is_within_one_edit(*pair)]
    assert_rows_equal(
        find_similar_words(vocabulary(spark, ((word, 1) for word in words)), limits),
        expected,
    )


def test_frequent_substrings_get_longer_grams_and_dictionary_size_is_bounded(spark):
    words_df = create_words_df(spark, [f"{letter}tion" for letter in "abcdefgh"])
    grams = build_dictionary(words_df, GramIndexConfig(2, 4, list_length=3)).decompose(
        pa.array(["ation"])
    )
    # The first three positions are padding, followed by a, t, i, o, n.
    assert grams.lengths.tolist() == [4, 3, 2, 2, 4, 4, 4, 4]
    assert grams.is_crowded.tolist() == [False] * 4 + [True] * 4
    assert len(
        build_dictionary(
            words_df, GramIndexConfig(2, 4, 0, dictionary_size=15)
        ).frequent.value
    ) in range(1, 16)


def test_posting_lists_stay_bounded_for_highly_similar_words(spark):
    words = [
        f"common{''.join(letters)}ending" for letters in product("abcdefgh", repeat=4)
    ]
    words_df = create_words_df(spark, words)
    postings_df = build_posting_lists(words_df, build_dictionary(words_df))
    assert (
        postings_df.groupBy("list").count().agg(F.max("count")).first()[0]
        <= GramIndexConfig().list_length
    )
    n_similar_pairs = len(words) * 4 * 7 // 2
    assert (
        n_similar_pairs
        <= merge_posting_lists(postings_df).count()
        < 2 * n_similar_pairs
    )


def test_overlap_bound_prunes_partially_matching_words(spark):
    words_df = create_words_df(
        spark, ["abcdefghijklmnop", "abcdefghQRSTUVWX", "abcdefghijklmnoZ"]
    )
    assert_rows_equal(
        merge_posting_lists(build_posting_lists(words_df, build_dictionary(words_df))),
        [(0, 2)],
    )


def test_forms_and_roots_match_reference(spark):
    rng = random.Random(2)
    counts = {word: 2 ** rng.randrange(8) for word in generate_misspelled_words(seed=2)}
    counts |= {"z" * length: 2**length for length in range(3, 63)}
    with settings(spark, NO_BROADCAST_SETTINGS):
        grouped_df = group_variants(
            with_extra_columns(
                vocabulary(spark, counts.items()), "form", "root", "word_id"
            )
        )
        assert_rows_equal(grouped_df, reference_variants(counts))


def test_handles_ties_duplicates_nulls_and_ratio_boundary(spark):
    rows = [("cart", 3), ("cért", 6), ("czrt", 4), ("czrt", 2), ("dog", 3), ("dig", 5)]
    rows += [(None, 9), ("", 9), ("dug", None), ("dag", 0)]
    expected = [
        ("cart", "czrt", "czrt", 3, 2, 6),
        ("dog", None, "dog", 3, 1, None),
        ("dig", None, "dig", 5, 1, None),
    ]
    expected += [(word, None, word, 6, 2, None) for word in ("cért", "czrt")]
    assert_rows_equal(group_variants(vocabulary(spark, rows)), expected)
    assert group_variants(vocabulary(spark, [])).count() == 0


def test_job_reads_edge_case_and_long_texts_without_truncation(spark, tmp_path):
    long_word = "y" * 5000
    texts = [
        *EDGE_CASE_TEXTS * 3,
        generate_text(3000, 1) + " Finale finale FINALE",
        f"{long_word} " * 6 + f"{long_word}é " * 3,
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    raw_counts = Counter(
        word.encode().lower().decode()
        for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = {word: n for word, n in raw_counts.items() if len(word) >= 5 and n >= 3}
    assert {"finale", "École", "x" * 70_000} <= counts.keys()
    assert_rows_equal(
        spelling_variants(spark, str(tmp_path)), reference_variants(counts)
    )
