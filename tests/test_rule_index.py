"""Test label matching and rewriting with thousands of regex rules. All labels and rules are synthetic."""

import re
from functools import reduce
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate_expression
from wavepool.functions.labels import canonicalize_target
from wavepool.functions.patterns import extract_required_literals
from wavepool.functions.rule_index import RuleIndex
from wavepool.functions.search import exclude_labels, match_labels_regex

RANDOM = Random(1)
WORDS = [
    "".join(RANDOM.choices("abcdefgłó", k=RANDOM.randint(5, 9))) for _ in range(12_000)
]
PATTERN_TEMPLATES = ["{} {}", "{}|{}$", "^{}( {})?", "({}|{})s?", r"{}\b.*{}"]
PATTERNS = [
    template.format(*RANDOM.sample(WORDS[:6000], 2))
    for template in PATTERN_TEMPLATES * 1200
]
LABELS = [" ".join(RANDOM.choices(WORDS, k=RANDOM.randint(0, 5))) for _ in range(200)]

QUANTIFIERS = st.sampled_from(["", "", "", "?", "*", "+", "{0,2}", "+?"])
REGEXES = st.recursive(
    st.builds(
        "{}{}".format,
        st.sampled_from(["a", "b", "ab", "ba", ".", "[a|]", r"\.", r"\w"]),
        QUANTIFIERS,
    ),
    lambda inner: st.builds(
        "{}{}{}".format, inner, st.sampled_from(["", "", "|"]), inner
    )
    | st.builds(
        "{}{}){}".format,
        st.sampled_from(["(", "(?:", "(?!", "(?="]),
        inner,
        QUANTIFIERS,
    ),
    max_leaves=6,
)


@pytest.mark.parametrize(
    ("pattern", "texts"),
    [
        ("^TRUST IN( THE)? PRESS$", ["TRUST IN"]),
        ("(TRUST|RELY) (IN|ON)", ["TRUST", "RELY"]),
        (r"colou?r|\(REC\)", ["colo", "(REC)"]),
        ("TRUST|[0-9]+", []),
        ("(?i)trust", []),
        (r"\x41BC", []),
    ],
)
def test_extracts_required_literals_from_pattern(pattern, texts):
    assert extract_required_literals(pattern) == texts


@settings(max_examples=1000, deadline=None)
@given(REGEXES, st.lists(st.text("ab.|", max_size=6), min_size=10))
def test_every_match_contains_a_required_literal(pattern, labels):
    literals = extract_required_literals(pattern) or [""]
    assert all(
        any(literal in label for literal in literals)
        for label in labels
        if re.search(pattern, label)
    )


@pytest.mark.parametrize("ignore_case", [False, True])
def test_indexed_search_matches_brute_force_for_many_patterns(spark, ignore_case):
    patterns = [*PATTERNS, "^[0-9]+$", "zz"]
    compiled_patterns = [
        re.compile(pattern, re.IGNORECASE * ignore_case) for pattern in patterns
    ]
    labels = [*LABELS, *map(str.upper, LABELS[:50]), "2024", "jazz"]
    expected = [
        any(pattern.search(label) for pattern in compiled_patterns) for label in labels
    ]
    labels_df = spark.createDataFrame(
        [(label,) for label in (*labels, None)], "var_label string"
    )
    predicates = {
        "hit": match_labels_regex(patterns, ignore_case),
        "kept": exclude_labels(patterns),
    }
    rows = labels_df.withColumns(predicates).collect()
    assert [row.hit for row in rows] == [*expected, None] and 50 < sum(expected) < 200
    assert ignore_case or [row.kept for row in rows] == [
        *(not is_match for is_match in expected),
        True,
    ]


def test_index_returns_few_candidate_rules_per_label(spark):
    candidate_counts = evaluate_expression(
        spark, lambda label: F.size(RuleIndex(PATTERNS).candidates(label)), LABELS
    )
    assert sum(candidate_counts) / len(LABELS) < len(PATTERNS) / 500


def test_index_matches_unindexed_search_for_unicode_case_folding(spark):
    patterns = ["istanbul", "straße", "οδος", "kiss", "İzmir", "漢字"]
    labels = [
        "İSTANBUL",
        "ıstanbul",
        "STRAẞE",
        "STRASSE",
        "ΟΔΟΣΑ",
        "Kiſſ",
        "izmir",
        "漢字",
    ]
    unindexed_hits = F.array(
        *(
            F.when(match_labels_regex([pattern], True), i)
            for i, pattern in enumerate(patterns)
        )
    )
    indexed_hits = RuleIndex(patterns, ignore_case=True).hits(F.col("var_label"))
    rows = (
        spark.createDataFrame(zip(labels), "var_label string")
        .select(indexed_hits, F.array_compact(unindexed_hits))
        .collect()
    )
    assert (
        all(row[0] == row[1] for row in rows) and sum(bool(row[0]) for row in rows) >= 6
    )


def test_many_rewrites_are_applied_sequentially(spark):
    rng = Random(2)
    rewrites = [(pattern, rng.choice([*WORDS[:6000:20], ""])) for pattern in PATTERNS]
    rewrites[3000:3000] = [("^$", "blank"), ("blank", "empty")]
    compiled_rules = [
        (re.compile(pattern), replacement) for pattern, replacement in rewrites
    ]
    expected = [
        reduce(lambda acc, rule: rule[0].sub(rule[1], acc), compiled_rules, label)
        for label in LABELS
    ]
    assert evaluate_expression(
        spark, lambda name: canonicalize_target(name, rewrites), [*LABELS, None]
    ) == [*expected, None]
