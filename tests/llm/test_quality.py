"""Tests for document quality rules."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import read_input_rows
from wavepool.llm import quality
from wavepool.llm.jobs import quality_verdicts
from wavepool.llm.quality import (
    QualityRules,
    fit_language_profiles,
    jensen_shannon,
    evaluate_quality,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def reference_statistics(text):
    text = text or ""
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def plain_histograms(text):
    """Count character classes and words in a text containing only ASCII letters, spaces, '.' and '#'."""
    char_classes = (
        "lower" if char.islower() else "upper" if char.isupper() else char
        for char in text
    )
    return Counter(char_classes), Counter(re.findall(r"\w+", text.lower()))


def reference_excess_divergence(counts, ref_counts, min_share):
    """Return the Jensen-Shannon divergence from the reference minus sampling noise, after pooling sparse bins."""
    n = counts.total()
    shares = {key: count / ref_counts.total() for key, count in ref_counts.items()}
    bins = [
        (counts[key] / n, share)
        for key, share in shares.items()
        if share >= min_share and n * share >= 2
    ]
    rare_keys = [key for key in {*counts, *shares} if shares.get(key, 0) < min_share]
    if n * (share := sum(shares.get(key, 0) for key in rare_keys)) >= 2:
        bins.append((sum(counts[key] for key in rare_keys) / n, share))
    pooled = tuple(max(1 - sum(probs), 0) for probs in zip(*bins))
    divergence = sum(
        x * math.log2(2 * x / sum(pair)) / 2
        for pair in (*bins, pooled)
        for x in pair
        if x
    )
    return divergence - (len(bins) + 3 * math.sqrt(2 * len(bins))) / (
        8 * math.log(2) * n
    )


@pytest.fixture(scope="module")
def references(spark):
    langs = ["ka", "sz"] * 30
    return fit_language_profiles(
        create_documents_df(
            spark,
            [generate_text(300, seed, lang) for seed, lang in enumerate(langs)],
            langs,
        )
    )


def test_statistics_match_reference_for_edge_case_and_long_texts(spark, references):
    base_words = [f"w{n}" for n in range(25)]
    boundary_texts = [
        " ".join(base_words + base_words[:24]),
        " ".join(base_words * 2 + [f"v{n}" for n in range(50)]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a|b <c> #1 é$",
        generate_text(300_000, "long"),
    ]
    results = collect_by_id(
        evaluate_quality(
            with_extra_columns(create_documents_df(spark, texts), "kept", "n_words"),
            references,
        )
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            results[doc_id][name] for name in BASE_COLUMNS
        ) == reference_statistics(text)
        assert not (results[doc_id].base_failed and results[doc_id].kept)
    assert results[len(texts) - 1].kept
    assert (results[0].kept, results[0].char_distance, results[0].word_distance) == (
        False,
        None,
        None,
    )


def test_char_and_word_distances_reject_low_quality_text(spark, references):
    clean_text = generate_text(200, "new")
    cases = {
        (clean_text, "ka"): True,
        (clean_text, None): True,
        (clean_text, "unheard of"): True,
        (generate_text(50, "short"), "ka"): True,
        (clean_text, "sz"): False,
        (clean_text.upper(), "ka"): False,
        (clean_text.replace(" ", "### "), "ka"): False,
        (
            " ".join(word for word in words(600, "keywords") if len(word) == 8),
            "ka",
        ): False,
    }
    results = collect_by_id(
        evaluate_quality(create_documents_df(spark, *zip(*cases)), references)
    )
    assert [results[doc_id].kept for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert not any(row.base_failed for row in results.values())
    assert results[1].reference_lang == "ka"
    assert (
        results[5].word_distance == results[0].word_distance
        and results[5].char_distance > 0.5
    )


def test_results_match_reference_histograms_and_ties_resolve_to_first_language(spark):
    corpus = [generate_text(300, seed) for seed in range(20)]
    profiles = fit_language_profiles(
        create_documents_df(spark, corpus * 2, ["twin"] * 20 + ["ka"] * 20)
    )
    texts = [generate_text(200, n).replace(" ", "## ", 8 * n) for n in range(20)]
    texts += [
        f"{generate_text(1000 - 40 * n, n)} {' '.join(f'q{word}' for word in words(40 * n, n))}"
        for n in range(20)
    ]
    results = collect_by_id(
        evaluate_quality(create_documents_df(spark, texts), profiles)
    )
    ref_classes, ref_words = plain_histograms("".join(corpus))
    expected = [
        reference_excess_divergence(doc_classes, ref_classes, 0) <= 0.25**2
        and reference_excess_divergence(doc_words, ref_words, 0.002) <= 0.2**2
        for doc_classes, doc_words in map(plain_histograms, texts)
    ]
    assert [results[doc_id].kept for doc_id in range(40)] == expected
    assert set(expected[:20]) == set(expected[20:]) == {True, False}
    assert {row.reference_lang for row in results.values()} == {"ka"}


def test_batching_languages_does_not_change_results(spark, monkeypatch):
    styles = {"a": "ka", "b": "sz", "c": "ou", "d": "ka", "e": "sz"}
    corpus = create_documents_df(
        spark,
        [generate_text(3000, 1, style) for style in styles.values()],
        list(styles),
    )
    cases = [
        (generate_text(200, 2, style), lang)
        for style in ("ka", "sz", "ou")
        for lang in (*styles, None, "unheard of")
    ]
    docs = create_documents_df(spark, *zip(*cases, (None, "d")))
    single_pass = collect_by_id(evaluate_quality(docs, fit_language_profiles(corpus)))
    monkeypatch.setattr(quality, "_LANGUAGES_AT_ONCE", 2)
    profiles = fit_language_profiles(corpus)
    assert list(profiles) == list(styles) and "f" not in profiles
    assert collect_by_id(evaluate_quality(docs, profiles)) == single_pass
    assert (
        "".join(single_pass[doc_id].reference_lang for doc_id in range(len(cases)))
        == "abcdeaaabcdebbabcdecc"
    )


def test_jensen_shannon_matches_definition():
    counts = np.array([[50, 50, 0], [25, 25, 50], [0, 0, 0]])
    shares = np.array([0.25, 0.25, 0.5])
    divergence, noise = jensen_shannon(counts, shares, min_expected=2)
    expected = (
        math.log2(0.5 / 0.375)
        + 0.5 * math.log2(0.25 / 0.375)
        + 0.5 * math.log2(0.5 / 0.25)
    ) / 2
    assert divergence[:2] == pytest.approx([expected, 0])
    assert jensen_shannon(100 * counts, shares, min_expected=2)[1][0] == pytest.approx(
        noise[0] / 100
    )


def test_profiles_contain_exactly_the_corpus_wide_common_words(spark):
    texts = [generate_text(150, seed) for seed in range(59)] + ["bunched " * 30]
    counts = Counter(re.findall(r"\w+", " ".join(texts).lower()))
    shares = sorted(n / counts.total() for n in counts.values())
    expected = [share for share in shares if share >= QualityRules().common_word_share]
    docs = create_documents_df(
        spark,
        [*texts, "too few words", generate_text(5000, 0)],
        ["ka"] * 60 + ["xx", None],
    )
    for n_partitions in (1, 7):
        profiles = fit_language_profiles(
            with_extra_columns(docs, "key", "n").repartition(n_partitions)
        )
        assert list(profiles) == ["ka"]
        assert sorted(profiles["ka"].word_shares[:-1]) == pytest.approx(expected)


def test_falls_back_to_base_rules_without_profiles_and_preserves_duplicate_rows(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [generate_text(80, 1).upper(), "short"])
    assert (
        fit_language_profiles(empty_df) == {}
        and evaluate_quality(empty_df, {}).count() == 0
    )
    results = (
        evaluate_quality(docs.union(docs), {})
        .select("doc_id", "kept", "char_distance")
        .collect()
    )
    assert sorted(map(tuple, results)) == [(0, True, None)] * 2 + [(1, False, None)] * 2


def test_results_agree_with_sample_labels(spark, sample_dir):
    results = collect_by_id(quality_verdicts(spark, sample_dir))
    for row in read_input_rows(sample_dir, "documents"):
        assert tuple(
            results[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == reference_statistics(row["text"])
    labels = [
        label
        for label in read_input_rows(sample_dir, "labels")
        if not results[label["doc_id"]].base_failed
    ]
    kept_by_label = {
        label: [
            results[row["doc_id"]].kept for row in labels if row["quality"] == label
        ]
        for label in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.1
