"""Tests for masked pseudo-likelihood scoring and its underlying network."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_extra_columns,
)
from tests.support import NO_BROADCAST_SETTINGS, read_input_rows, settings
from wavepool.llm import pseudo_likelihood
from wavepool.llm.jobs import fluency_scores
from wavepool.llm.pseudo_likelihood import (
    MaskedTrainingConfig,
    fit_masked_model,
    score_documents,
)
from wavepool.llm.texts import ALPHANUMERIC, Texts
from wavepool.llm.window_network import WindowNetwork

# Synthetic grammar: each sentence takes one word from each list.
GRAMMAR = [
    ["the", "a"],
    ["red", "old", "shy"],
    ["fox", "owl", "elk"],
    ["sees", "hears"],
    ["us", "them"],
    ["."],
]
TRAINING_CONFIG = MaskedTrainingConfig(
    mask_share=0.5, batch_size=32, windows_per_worker=500
)


def generate_sentences(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(choices) for _ in range(n) for choices in GRAMMAR)


def reference_log_probability(network, left_ids, token_id, right_ids):
    """Compute the log probability of one masked token with a single forward pass."""
    weights = network.parts(network.values.astype(float))
    bounds = network.class_bounds.tolist()
    inputs = np.concatenate(
        [weights.embeddings[context_id] for context_id in left_ids + right_ids]
    )
    hidden = np.maximum(inputs @ weights.hidden + weights.hidden_bias, 0)
    exp_logits = np.exp(weights.outputs @ hidden + weights.output_bias[:, 0])
    class_id = max(i for i, start in enumerate(bounds) if start <= token_id)
    class_prob = exp_logits[bounds[-1] + class_id] / exp_logits[bounds[-1] :].sum()
    return np.log(
        class_prob
        * exp_logits[token_id]
        / exp_logits[bounds[class_id] : bounds[class_id + 1]].sum()
    )


def reference_log_likelihood(text, counts, network, config):
    """Compute the pseudo-log-likelihood of a words-only text, one word at a time, given the corpus word counts."""
    tokens = re.findall(r"\w+", text)
    radius = config.radius
    n_shared = config.n_shared_ids
    all_words = [*counts, *tokens]
    hashes = dict(
        zip(
            all_words,
            Texts.of(pa.array(all_words))
            .words(ALPHANUMERIC)
            .hashes.view(np.int64)
            .tolist(),
        )
    )
    frequent = sorted(counts, key=lambda word: (-counts[word], hashes[word]))[
        : config.n_own_ids
    ]
    ids = {word: hashes[word] % n_shared for word in all_words} | {
        word: n_shared + n for n, word in enumerate(frequent)
    }
    padding = [n_shared + len(frequent)] * radius
    padded_ids = padding + [ids[word] for word in tokens] + padding
    total = 0
    for pos, word in enumerate(tokens, radius):
        total += reference_log_probability(
            network,
            padded_ids[pos - radius : pos],
            padded_ids[pos],
            padded_ids[pos + 1 :][:radius],
        )
        if word not in frequent:
            shared_id_count = sum(
                n for other, n in counts.items() if ids[other] == ids[word]
            )
            total += np.log((counts[word] or 0.5) / (shared_id_count + 0.5))
    return total


@pytest.fixture
def network():
    initial = WindowNetwork.initial(
        np.arange(200, 0, -1), radius=2, embedding_size=3, hidden_size=4
    )
    return initial._replace(
        values=np.random.default_rng(1).normal(0, 0.5, len(initial.values))
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark, [generate_sentences(30, seed) for seed in range(400)] + EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_masked_model(
        with_extra_columns(corpus, "draw", "round"), TRAINING_CONFIG
    )


def test_probabilities_sum_to_one_and_depend_on_left_and_right_context(network):
    def predict_distribution(left, right):
        return np.exp(
            network.log_probabilities(
                np.array([[*left, token, *right] for token in range(200)])
            )
        )

    assert predict_distribution((1, 2), (3, 200)).sum() == pytest.approx(1)
    assert not np.allclose(
        predict_distribution((1, 2), (3, 4)), predict_distribution((9, 2), (3, 4))
    )
    assert not np.allclose(
        predict_distribution((1, 2), (3, 4)), predict_distribution((1, 2), (3, 9))
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    windows = rng.integers(0, 200, (300, 5))
    for direction in rng.normal(0, 1e-7, (5, len(network.values))):
        perturbed = (
            network._replace(values=network.values + sign * direction)
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -net.log_probabilities(windows).mean() for net in perturbed
        )
        assert network.gradient(windows) @ direction == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-3
        )


def test_held_out_sentences_have_much_lower_perplexity_than_shuffled_words(
    spark, model
):
    fluent = generate_sentences(50, "new")
    shuffled = " ".join(random.Random(1).sample(fluent.split(), 300))
    scores = collect_by_id(
        score_documents(create_documents_df(spark, [fluent, shuffled]), model)
    )
    optimal_perplexity = np.prod(list(map(len, GRAMMAR))) ** (1 / len(GRAMMAR))
    assert (
        0.97 * optimal_perplexity
        < scores[0].pseudo_perplexity
        < 1.2 * optimal_perplexity
    )
    assert scores[1].pseudo_perplexity > 10 * optimal_perplexity


def test_training_is_independent_of_partitioning(corpus, model):
    assert np.array_equal(
        fit_masked_model(corpus.repartition(7), TRAINING_CONFIG).network.values,
        model.network.values,
    )


def test_scores_edge_case_long_and_duplicate_rows_independently_without_truncation(
    spark, model
):
    sentence = "the red fox sees us. "
    texts = [
        sentence * 2,
        sentence * 3,
        sentence * 100_002,
        *EDGE_CASE_TEXTS,
        sentence * 2,
    ]
    docs = with_extra_columns(
        create_documents_df(spark, texts), "n_tokens", "row", "tokens"
    )
    rows = score_documents(docs.union(docs), model).orderBy("doc_id").collect()[::2]
    two_sentence_score, three_sentence_score, long_score = (
        row.log_likelihood for row in rows[:3]
    )
    assert long_score == pytest.approx(
        two_sentence_score + 100_000 * (three_sentence_score - two_sentence_score),
        rel=1e-4,
    )
    assert (
        rows[-1].log_likelihood == pytest.approx(two_sentence_score)
        and rows[0].n_tokens == 12
    )
    for row in rows:
        if not (texts[row.doc_id] or "").strip():
            assert (row.n_tokens, row.log_likelihood, row.pseudo_perplexity) == (
                0,
                0,
                None,
            )
        else:
            assert row.pseudo_perplexity == pytest.approx(
                np.exp(-row.log_likelihood / row.n_tokens)
            )


@pytest.mark.parametrize("n_shared_ids", [3, 2**16 + 3])
def test_scores_match_reference_forward_pass_with_rare_token_correction(
    spark, monkeypatch, n_shared_ids
):
    monkeypatch.setattr(pseudo_likelihood, "_TOKENS_PER_BUCKET", 2)
    texts = [generate_sentences(seed % 5, seed).replace(".", "") for seed in range(30)]
    config = MaskedTrainingConfig(
        n_own_ids=4,
        n_shared_ids=n_shared_ids,
        mask_share=0.5,
        n_rounds=1,
        batch_size=16,
    )
    model = fit_masked_model(create_documents_df(spark, texts), config)
    counts = Counter(" ".join(texts).split())
    eval_texts = [*texts[:5], "a yak yak fox", "owl"]
    docs = create_documents_df(spark, eval_texts)
    with settings(spark, NO_BROADCAST_SETTINGS):
        rows = sorted(
            score_documents(docs.union(docs), model).collect(),
            key=lambda row: row.doc_id,
        )
    expected = [
        reference_log_likelihood(text, counts, model.network, config)
        for text in eval_texts
    ]
    assert [row.log_likelihood for row in rows] == pytest.approx(
        np.repeat(expected, 2), rel=1e-5
    )


def test_tokens_with_shared_ids_are_predicted_from_context(spark, corpus):
    model = fit_masked_model(corpus, replace(TRAINING_CONFIG, n_own_ids=1))
    scores = collect_by_id(
        score_documents(
            create_documents_df(
                spark, ["the red fox sees us .", "the fox red sees us ."]
            ),
            model,
        )
    )
    assert scores[0].log_likelihood > scores[1].log_likelihood + 5


def test_scores_row_with_null_doc_id(spark, model):
    docs = spark.createDataFrame(
        [(None, "the red fox"), (1, "the red fox")], "doc_id bigint, text string"
    )
    scores = collect_by_id(score_documents(docs, model))
    assert scores[None].log_likelihood == pytest.approx(scores[1].log_likelihood)


def test_model_fitted_on_empty_corpus_can_score_documents(spark):
    untrained = fit_masked_model(create_documents_df(spark, []))
    assert score_documents(create_documents_df(spark, []), untrained).count() == 0
    assert (
        score_documents(create_documents_df(spark, ["some words"]), untrained)
        .first()
        .log_likelihood
        < 0
    )


def test_scores_are_finite_on_sample_data(spark, sample_dir):
    scores = collect_by_id(fluency_scores(spark, sample_dir))
    assert scores.keys() == {
        row["doc_id"] for row in read_input_rows(sample_dir, "documents")
    }
    assert all(
        1 < row.pseudo_perplexity < np.inf for row in scores.values() if row.n_tokens
    )
