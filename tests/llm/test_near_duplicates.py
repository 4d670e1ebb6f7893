"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_extra_columns,
    words,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows_equal,
    read_input_rows,
    settings,
)
from wavepool.llm import near_duplicates
from wavepool.llm.jobs import duplicate_groups
from wavepool.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from wavepool.llm.shingles import SimilarityConfig


def get_shingles(text, n):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def find_similar_pairs(shingle_sets, min_percent):
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= min_percent * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= min_percent * (
                union := len(set_a) + len(set_b) - overlap
            ):
                yield a, b, overlap / union


def brute_force_duplicate_groups(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    component = list(range(len(texts)))
    for a, b, _ in find_similar_pairs(shingle_sets, similarity.min_percent):
        low, high = sorted((component[a], component[b]))
        component = [low if label == high else label for label in component]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(component)
    ]


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 2)] = [f"edit{rng.randrange(50)}"]
    return edited


def generate_overlapping_texts(seed):
    """Generate diverging edit chains and truncated copies from base texts, a third of which share a passage."""
    rng = random.Random(seed)
    passage = words(60, "passage")
    texts = [
        words(rng.randint(1, 150), (seed, n)) + passage * (n % 3 == 0)
        for n in range(60)
    ]
    for _ in range(200):
        original = rng.choice(texts[-25:])
        truncated = original[: len(original) * rng.randint(75, 100) // 100]
        texts.append(
            truncated
            if rng.random() < 0.3 and truncated
            else apply_random_edits(original, rng.randint(0, 3), rng)
        )
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.parametrize(
    ("similarity", "session"),
    [
        (SimilarityConfig(4, 85), {}),
        (SimilarityConfig(), NO_BROADCAST_SETTINGS),
        (SimilarityConfig(1, 50), {}),
    ],
)
def test_groups_match_brute_force(spark, similarity, session):
    texts = generate_overlapping_texts(similarity.min_percent)
    with settings(spark, session):
        assert_rows_equal(
            group_near_duplicates(create_documents_df(spark, texts), similarity),
            brute_force_duplicate_groups(texts, similarity),
        )


def test_join_finds_all_similar_pairs_of_distinct_sets_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE", 3)
    texts = generate_overlapping_texts(1)
    shingle_sets = [get_shingles(text, 5) for text in texts]
    members, pairs = similar_pairs(create_documents_df(spark, texts))
    assert_rows_equal(
        members,
        [
            (doc_id, len(shingles), shingle_sets.index(shingles))
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )
    representative_ids = set(map(shingle_sets.index, shingle_sets))
    assert_rows_equal(
        pairs,
        [
            pair
            for pair in find_similar_pairs(shingle_sets, 80)
            if {*pair[:2]} <= representative_ids
        ],
    )


def test_handles_edge_cases_long_texts_and_threshold_boundary(spark):
    long_doc = words(200_000, "long")
    unique_words = [f"w{n}" for n in range(103)]
    shared_prefix_docs = [
        long_doc,
        long_doc[:-5000],
        long_doc[:100_000] + words(100_000, "other"),
    ]
    boundary_docs = [unique_words, unique_words[:88], unique_words[16:]]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(" ".join, shared_prefix_docs + boundary_docs),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, texts), "size", "component_id", "shingle", "root"
    )
    null_id_df = docs.withColumn("doc_id", F.lit(None).cast("bigint")).filter(
        F.length("text") < 1000
    )
    expected = brute_force_duplicate_groups(texts, SimilarityConfig(4, 85))
    assert [row[2] for row in expected[-6:]] == [24, 24, 26, 27, 27, 29]
    assert_rows_equal(
        group_near_duplicates(
            docs.union(docs).union(null_id_df), SimilarityConfig(4, 85)
        ),
        expected,
    )


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    original = words(200, "original")
    candidate_counts = []
    verify = near_duplicates._verify

    def verify_spy(candidates, index):
        candidate_counts.append(candidates.count())
        return verify(candidates, index)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    texts = [" ".join(apply_random_edits(original, 1, rng)) for _ in range(2000)] + [
        " ".join(words(200, "alone"))
    ]
    docs = with_extra_columns(create_documents_df(spark, texts), "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        collect_by_id(deduplicated_df)
    ) == [0, 2000]
    assert sum(candidate_counts) < 5 * len(texts)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    docs = sorted(
        read_input_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    ids = [doc["doc_id"] for doc in docs]
    expected = brute_force_duplicate_groups(
        [doc["text"] for doc in docs], SimilarityConfig(4, 85)
    )
    assert_rows_equal(
        duplicate_groups(spark, sample_dir),
        [(ids[i], size, ids[root]) for i, size, root in expected],
    )
