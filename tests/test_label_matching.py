"""Tests for index-based label matching, checked against brute-force pairwise comparison."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows_equal,
    create_input_df,
    read_input_rows,
    settings,
)
from wavepool.operators import nearest_labels, similar_wordings
from wavepool.operators.families import connected_components
from wavepool.plans import dictionary


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def components(edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


@pytest.mark.parametrize("max_distance", [0, 2, 6])
def test_nearest_variables_match_brute_force_in_large_wave(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(nearest_labels, "SMALL_SHELF", 2)
    monkeypatch.setattr(nearest_labels, "LABELS_PER_TASK", 3)
    rng = Random(max_distance)
    alphabet = "abcdefgHż \U0001f600"

    def apply_random_edits(text):
        for _ in range(rng.randrange(10)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", rng.choice(alphabet)])
                + text[index + rng.randrange(2) :]
            )
        return text

    known_labels = [
        "".join(rng.choices(alphabet, k=rng.randrange(32))) for _ in range(130)
    ]
    variables = [("W", f"v{i}", text, i // 3) for i, text in enumerate(known_labels)]
    query_labels = {apply_random_edits(text) for text in known_labels * 2}
    expected = [("other", "abc", None, None, None)]
    for label in query_labels:
        candidates = (
            (edit_distance(label.lower(), t.lower()), pos, v, t)
            for _, v, t, pos in variables
        )
        distance, _, name, text = min(candidates)
        expected.append(
            (
                "W",
                label,
                *((name, text, distance) if distance <= max_distance else [None] * 3),
            )
        )
    labels_df = spark.createDataFrame(
        [row[:2] for row in expected], "archive_id string, label string"
    )
    matches_df = nearest_labels.find_nearest_variables(
        labels_df, create_input_df(spark, "var_dictionary", variables), max_distance
    )
    assert_rows_equal(matches_df, expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5), Fraction(1)])
def test_similar_wordings_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similar_wordings, "WORDINGS_PER_TASK", 2)
    rng = Random(1)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = set()
    for size in [*range(1, 13), 18, 27, 40] * 3:
        words = rng.sample(vocabulary, size)
        for _ in range(10):
            sampled_words = rng.sample(words, size - rng.randrange(size // 4 + 1))
            texts.add(
                " ".join(sampled_words + rng.choices(vocabulary, k=rng.randrange(3)))
            )
    expected = []
    for a, b in combinations(sorted(texts), 2):
        tokens_a = set(a.split())
        tokens_b = set(b.split())
        if (
            similarity := Fraction(len(tokens_a & tokens_b), len(tokens_a | tokens_b))
        ) >= threshold:
            expected.append((a, b, float(similarity)))
    wordings_df = spark.createDataFrame(
        [(text,) for text in [*texts, *texts, "", None]], "wording string"
    )
    assert len(expected) > 20
    assert_rows_equal(
        similar_wordings.find_similar_wordings(wordings_df, threshold), expected
    )


def test_wording_similarity_ignores_repeated_words(spark):
    wordings_df = spark.createDataFrame(
        [("no",), ("no no",), ("yes",), ("no yes",)], "wording string"
    )
    assert_rows_equal(
        similar_wordings.find_similar_wordings(wordings_df), [("no", "no no", 1.0)]
    )


def test_connected_components_across_many_partitions(spark):
    nodes = [f"n{i}" for i in Random(2).sample(range(9000), 2500)]
    chain = nodes[:1500]
    star = nodes[1500:2400]
    ring = nodes[2400:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    expected = [
        (node, min(component))
        for node, component in components(edges).items()
        if node != min(component)
    ]
    with settings(spark, NO_BROADCAST_SETTINGS | {"spark.sql.shuffle.partitions": "9"}):
        assert_rows_equal(
            connected_components(
                spark.createDataFrame(edges, "node string, root string")
            ),
            expected,
        )


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_question_families_group_transitively_linked_labels(request, spark, folder):
    input_dir = request.getfixturevalue(folder)
    labels_by_key = defaultdict(list)
    for row in read_input_rows(input_dir, "var_dictionary") + read_input_rows(
        input_dir, "dictionary_updates"
    ):
        label = row["var_label"]
        if normalized_label := "".join(
            c for c in (label or "").lower() if c.isalpha() or re.match("[0-9]", c)
        ):
            labels_by_key[normalized_label].append(label)
            labels_by_key[row["archive_id"], row["var_name"]].append(label)
    families = components(
        (labels[0], label) for labels in labels_by_key.values() for label in labels
    )
    expected = [(label, min(family), len(family)) for label, family in families.items()]
    assert_rows_equal(dictionary.question_families(spark, input_dir), expected)
