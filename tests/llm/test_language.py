"""Tests for language identification and its character n-gram models."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import read_input_rows
from wavepool.llm.jobs import language_predictions
from wavepool.llm.kneser_ney import ALPHABET_SIZE, CharacterModel
from wavepool.llm.language import (
    LanguageTrainingConfig,
    fit_language_identifier,
    identify_languages,
)


def to_code_point_matrix(ngrams):
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    )


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    follower_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not follower_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(follower_counts) * lower_order_prob
    ) / sum(follower_counts)


@pytest.fixture(scope="module")
def training_docs(spark):
    langs = ["ka", "sz"] * 100
    return create_documents_df(
        spark, [generate_text(60, seed, lang) for seed, lang in enumerate(langs)], langs
    )


@pytest.fixture(scope="module")
def identifier(training_docs):
    return fit_language_identifier(
        with_extra_columns(training_docs, "count", "held_out")
    )


def test_model_matches_interpolated_kneser_ney_and_sums_to_one():
    text = generate_text(200, 1)
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = CharacterModel.fit(
        to_code_point_matrix(counts), np.array(list(counts.values()))
    )
    queries = [*list(counts)[:20], "kaz", "zka", "zzk", "zzz"]
    assert model.probabilities(to_code_point_matrix(queries)) == pytest.approx(
        [reference_probability(counts, g) for g in queries]
    )
    for context in ("ka", "za", "zz"):
        continuations = to_code_point_matrix(
            context + chr(code) for code in range(ALPHABET_SIZE)
        )
        assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    langs = ["ka", "sz", "ou"] * 20
    texts = [generate_text(8, f"new {seed}", lang) for seed, lang in enumerate(langs)]
    predictions = collect_by_id(
        identify_languages(create_documents_df(spark, texts, ["sz"] * 60), identifier)
    )
    for doc_id, lang in enumerate(langs):
        assert predictions[doc_id].rejected == (lang == "ou")
        assert predictions[doc_id].lang_pred in (
            ("ka", "sz") if lang == "ou" else (lang,)
        )


def test_accepts_mixed_known_languages_and_single_unknown_word(spark, identifier):
    texts = [
        f"{generate_text(100, 1, 'ka')} {generate_text(n, 2, 'sz')}"
        for n in range(40, 140, 10)
    ] + ["Ka qxvf."]
    assert (
        identify_languages(create_documents_df(spark, texts), identifier)
        .filter("rejected")
        .isEmpty()
    )


def test_cross_entropy_covers_long_text_without_truncation(spark, identifier):
    text = "kato " * 500_000 + "szczem " * 1000
    padded = "   " + text
    counts = Counter(padded[start : start + 4] for start in range(len(text)))
    bits = -np.log2(
        identifier.models[0].probabilities(to_code_point_matrix(counts))
    ) @ list(counts.values())
    predictions = collect_by_id(
        identify_languages(
            create_documents_df(spark, ["Kato!", text, "kato "]).coalesce(1), identifier
        )
    )
    assert predictions[1].cross_entropy == pytest.approx(bits / len(text))
    assert predictions[0].cross_entropy == pytest.approx(predictions[2].cross_entropy)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    docs = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
    )
    rows = identify_languages(docs.union(docs), identifier).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= 1
        assert has_letter or (
            row.rejected and row.score == 0 and row.cross_entropy is None
        )


def test_training_ignores_duplicates_partitioning_and_invalid_rows(
    spark, training_docs, identifier
):
    invalid_df = create_documents_df(
        spark, [None, "123", "unlabelled"], ["xx", "yy", None]
    )
    refitted = fit_language_identifier(
        training_docs.union(training_docs).union(invalid_df).repartition(5)
    )
    assert refitted.languages == ["ka", "sz"]
    assert refitted.limits == pytest.approx(identifier.limits) and max(
        refitted.limits
    ) < math.log2(ALPHABET_SIZE)


def test_sample_size_limit_reduces_model_size(training_docs, identifier):
    capped = fit_language_identifier(
        training_docs, LanguageTrainingConfig(texts_per_language=10)
    )
    assert capped.languages == identifier.languages
    assert all(
        len(a.levels[-1].grams) < len(b.levels[-1].grams)
        for a, b in zip(capped.models, identifier.models)
    )


def test_minority_language_keeps_its_ngrams_under_class_imbalance(spark, training_docs):
    minority_df = create_documents_df(spark, [generate_text(8, 1, "ou")], ["ou"])
    fitted = fit_language_identifier(training_docs.union(minority_df))
    assert fitted.languages == ["ka", "ou", "sz"]
    assert identify_languages(minority_df, fitted).first().lang_pred == "ou"


def test_heavy_duplication_does_not_shrink_training_sample(spark, training_docs):
    duplicates_df = spark.range(2_000_000).selectExpr(
        "if(id % 2 = 0, 'Wy rz em.', string(id)) text", "'sz' lang"
    )
    fitted = fit_language_identifier(
        training_docs.select("text", "lang").union(duplicates_df)
    )
    assert (
        identify_languages(training_docs, fitted)
        .filter("rejected OR lang_pred <> lang")
        .isEmpty()
    )


def test_predictions_match_unpruned_reference_models(spark):
    def generate_normalized_text(n_words, seed, lang):
        return generate_text(n_words, seed, lang).lower().replace(".", "")

    def get_ngrams(text):
        return [("   " + text)[start : start + 4] for start in range(len(text))]

    train_texts = {
        lang: generate_normalized_text(150, 1, lang) for lang in ("ka", "ou", "sz")
    }
    test_texts = [
        generate_normalized_text(3, seed, lang)
        for seed in (2, 3)
        for lang in train_texts
    ] + ["ka rz ou", "x"]
    fitted = fit_language_identifier(
        create_documents_df(spark, list(train_texts.values()), train_texts)
    )
    for row in identify_languages(
        create_documents_df(spark, test_texts), fitted
    ).collect():
        models = (
            (Counter(get_ngrams(text)), lang) for lang, text in train_texts.items()
        )
        bits = (
            (
                -np.log2(
                    [reference_probability(counts, g) for g in get_ngrams(row.text)]
                ),
                lang,
            )
            for counts, lang in models
        )
        entropy, lang = min((char_bits.mean(), lang) for char_bits, lang in bits)
        assert (row.cross_entropy, row.lang_pred) == (pytest.approx(entropy), lang)


def test_ties_break_alphabetically_and_untrained_identifier_does_not_reject(spark):
    docs = create_documents_df(spark, ["same words", "same words"], ["b", "a"])
    tied = identify_languages(docs, fit_language_identifier(docs)).first()
    assert (tied.lang_pred, tied.score, tied.rejected) == ("a", 0.5, False)
    untrained = fit_language_identifier(docs.filter(F.lit(False)))
    assert tuple(
        identify_languages(docs, untrained).select("lang_pred", "rejected").first()
    ) == ("und", False)
    assert identify_languages(create_documents_df(spark, []), untrained).count() == 0


def test_held_out_accuracy_and_rejection_rate_on_sample_data(spark, sample_dir):
    predictions = collect_by_id(language_predictions(spark, sample_dir))
    held_out = [
        row
        for row in read_input_rows(sample_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions.values()]) < 0.01
