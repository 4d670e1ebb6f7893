"""Language identification that picks the character n-gram model with the lowest cross-entropy on a text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.llm.arrays import lengths_to_offsets, factorize, ranges, sums
from wavepool.llm.blocks import (
    map_blocks,
    map_groups,
    sanitize_text,
    with_block_columns,
)
from wavepool.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, hash_ngrams
from wavepool.llm.texts import CharacterTable, Texts
from wavepool.operators.joins import Lookup
from wavepool.runtime import stored

UNDETERMINED = "und"

_SEPARATOR = ord(" ")
_LETTERS = CharacterTable(
    lambda character: ord(character.lower()[0]) if character.isalpha() else _SEPARATOR
)
_CHUNK_SIZE = 1 << 20
_PASSAGE, _ODD_WORD_BITS = 64, 150
_N_CALIBRATION_FOLDS = 5
_TEMPERATURES = 2.0 ** np.arange(0, 10, 0.5)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. The two sample size limits apply regardless of corpus size."""

    order: int = 4
    # Approximate number of distinct texts per language, sampled by hash.
    texts_per_language: int = 5000
    # Maximum number of held-out texts used to calibrate the scores and rejection thresholds.
    max_calibration_texts: int = 20_000
    # Fraction of a language's own held-out texts that its threshold may reject.
    false_rejection_rate: float = 0.001
    # A language with fewer held-out texts only rejects text that is as unlikely as random characters.
    min_calibration_texts: int = 10


class LanguageIdentifier(NamedTuple):
    """Per-language models, their cross-entropy rejection thresholds (``limits``) and the softmax temperature."""

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    temperature: float


class _BroadcastModels:
    """Models broadcast once to each executor. The per-language sample limit bounds their size."""

    def __init__(self, spark: SparkSession, models: Sequence[CharacterModel]):
        self._arrays = spark.sparkContext.broadcast(
            [model.to_bytes() for model in models]
        )

    @cached_property
    def models(self) -> list[CharacterModel]:
        return list(map(CharacterModel.from_bytes, self._arrays.value))


def fit_language_identifier(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageIdentifier:
    """Fit a language identifier on a bounded sample of documents, reading only ``text`` and ``lang``.

    Rows with no language or no letters are ignored, and duplicates count once. Trial models are fitted on
    80% of the sample and calibrated on the other 20%; the final models use the full sample. Each
    language is fitted on an executor, and only the serialized models are collected to the driver.
    """
    sample = stored(_sample_training_texts(docs, config.texts_per_language))

    def fit_language(batches: Iterator[pa.RecordBatch]) -> dict:
        counts = pa.Table.from_batches(batches)
        ngrams = (
            np.array(counts["gram"].to_pylist(), f"<U{config.order}")
            .view("<u4")
            .reshape(len(counts), -1)
        )
        models = {
            name: [CharacterModel.fit(ngrams, counts[name].to_numpy()).to_bytes()]
            for name in ("n", "n_trial")
        }
        return {"lang": counts["lang"][:1].to_pylist()} | models

    models_df = map_groups(
        _count_ngrams(sample, config),
        "lang",
        [],
        fit_language,
        "lang string, n binary, n_trial binary",
    )
    fitted = models_df.toArrow().sort_by("lang").to_pydict()
    languages = fitted["lang"]
    final_models, trial_models = (
        list(map(CharacterModel.from_bytes, fitted[name])) for name in ("n", "n_trial")
    )
    return LanguageIdentifier(
        languages,
        final_models,
        *_calibrate(sample.filter("held_out"), languages, trial_models, config),
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, ``cross_entropy`` and ``rejected`` to each document.

    The prediction is the language with the fewest bits per character over the full, untruncated text; ties go
    to the first language. ``rejected`` is true when no mix of known languages fits. A text that is null
    or has no letters gets ``und`` with score 0 and is rejected. If the identifier has no languages, all other
    texts also get ``und`` but are not rejected. Rows are scored independently, including duplicates. Existing
    columns with these names are replaced, and empty input returns no rows.
    """
    languages, models, thresholds, temperature = identifier
    broadcast = _BroadcastModels(docs.sparkSession, models)
    labels = pa.array([*languages, UNDETERMINED])

    def predict(batch: pa.RecordBatch) -> dict:
        bits, lengths, outlier_scores = _compute_surprisal(
            Texts.of(batch["text"]), broadcast.models
        )
        is_blank = lengths == 0
        if not languages:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
            return {name: [value] * len(batch) for name, value in defaults.items()} | {
                "rejected": is_blank
            }
        best_idx = bits.argmin(axis=1)
        cross_entropy = bits.min(axis=1) / np.maximum(lengths, 1)
        return {
            "lang_pred": labels.take(np.where(is_blank, len(languages), best_idx)),
            "score": np.where(
                is_blank, 0, _compute_posteriors(bits, temperature).max(axis=1)
            ),
            "cross_entropy": pa.array(cross_entropy, mask=is_blank),
            "rejected": is_blank | (outlier_scores > thresholds[best_idx]),
        }

    return with_block_columns(
        docs, [sanitize_text()], predict, _PREDICTION_SCHEMA, _CHUNK_SIZE
    )


def _encode_letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter codes and text offsets, collapsing the non-letters after a word into one separator."""
    code_points, offsets = texts.characters()
    symbols = _LETTERS[code_points]
    is_letter = symbols != _SEPARATOR
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    return symbols[keep_mask].view(np.uint32), offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _iter_ngram_chunks(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple]:
    """Yield each chunk's distinct n-grams and the index of the n-gram that ends at each symbol.

    Each text is left-padded with separators. Chunking bounds memory use on very long texts.
    """
    padding = np.repeat(offsets[:-1], order - 1)
    padded = np.insert(symbols, padding, _SEPARATOR)
    is_content = np.insert(np.ones(len(symbols), bool), padding, False)
    for start in range(0, len(padded) - order + 1, _CHUNK_SIZE):
        windows = sliding_window_view(
            padded[start : start + _CHUNK_SIZE + order - 1], order
        )
        content_idx = np.flatnonzero(is_content[start + order - 1 :][: len(windows)])
        unique_hashes, ngram_ids = factorize(hash_ngrams(windows)[content_idx])
        representative_idx = np.empty(len(unique_hashes), np.int64)
        representative_idx[ngram_ids] = content_idx
        yield windows[representative_idx], ngram_ids


def _compute_surprisal(
    texts: Texts, models: Sequence[CharacterModel]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's surprisal in bits under each model, its symbol count and its outlier score.

    The outlier score is the bits per symbol when each passage uses its best model, after an allowance for one
    unusual word. This prevents a quotation in another known language, a name or a key from causing rejection.
    """
    symbols, offsets = _encode_letters(texts)
    lengths = np.diff(offsets)
    n_passages = np.maximum(-(-lengths // _PASSAGE), 1)
    passage_offsets = np.append(
        ranges(offsets[:-1], n_passages, _PASSAGE), len(symbols)
    )
    first_passages = lengths_to_offsets(n_passages)[:-1]
    bits = np.zeros((len(passage_offsets) - 1, len(models)))
    n_processed = 0
    for ngrams, ngram_ids in (
        _iter_ngram_chunks(symbols, offsets, len(models[0].levels)) if models else ()
    ):
        local_offsets = (passage_offsets - n_processed).clip(0, len(ngram_ids))
        n_processed = n_processed + len(ngram_ids)
        for model_idx, model in enumerate(models):
            bits[:, model_idx] -= sums(
                np.log2(model.probabilities(ngrams)).take(ngram_ids),
                local_offsets,
                np.float64,
            )
    adjusted_bits = (
        np.add.reduceat(bits.min(axis=1, initial=np.inf), first_passages)
        - _ODD_WORD_BITS
    )
    return (
        np.add.reduceat(bits, first_passages),
        lengths,
        adjusted_bits / np.maximum(lengths, 1),
    )


def _compute_posteriors(bits: np.ndarray, temperature: float) -> np.ndarray:
    odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) / temperature)
    return odds / odds.sum(axis=1, keepdims=True)


def _sample_training_texts(docs: DataFrame, texts_per_language: int) -> DataFrame:
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        sanitize_text(), F.col("lang").cast("string")
    )
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    text_counts = labelled.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("count")
    )
    with_counts = Lookup.of(text_counts).join_onto(labelled, ["lang"])
    hash_fraction = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    sample = (
        with_counts.filter(hash_fraction * F.col("count") < texts_per_language)
        .select("text", "lang")
        .distinct()
    )
    return sample.withColumn(
        "held_out", F.pmod(F.xxhash64("text"), F.lit(_N_CALIBRATION_FOLDS)) == 0
    )


def _count_ngrams(sample: DataFrame, config: LanguageTrainingConfig) -> DataFrame:
    """Count n-grams per language: ``n`` over all texts, and ``n_trial`` excluding held-out texts."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        columns = {"lang": [], "held_out": [], "gram": [], "n": []}
        groups = (
            pa.table(batch)
            .group_by(["lang", "held_out"], use_threads=False)
            .aggregate([("text", "list")])
        )
        for language, held_out, texts in zip(
            groups["lang"], groups["held_out"], groups["text_list"]
        ):
            for ngrams, ngram_ids in _iter_ngram_chunks(
                *_encode_letters(Texts.of(texts.values)), config.order
            ):
                columns["lang"] += [language.as_py()] * len(ngrams)
                columns["held_out"] += [held_out.as_py()] * len(ngrams)
                columns["gram"] += ngrams.view(f"<U{config.order}").ravel().tolist()
                columns["n"] += np.bincount(ngram_ids).tolist()
        return columns

    trial_count = F.when(F.col("held_out"), 0).otherwise(F.col("n"))
    return (
        map_blocks(
            sample,
            count_batch,
            "lang string, held_out boolean, gram string, n bigint",
            size=_CHUNK_SIZE,
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum(trial_count).alias("n_trial"))
    )


def _calibrate(
    held_out: DataFrame,
    languages: list[str],
    models: list[CharacterModel],
    config: LanguageTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return each language's rejection threshold and the temperature that minimizes held-out log loss.

    A threshold is the midpoint of the model's median cross-entropy on its own language and on other languages,
    capped at twice the former. It is raised if it would exceed the configured false rejection rate.
    """
    thresholds = np.full(len(languages), np.log2(ALPHABET_SIZE))
    broadcast = _BroadcastModels(held_out.sparkSession, models)

    def score_batch(batch: pa.RecordBatch) -> dict:
        bits, lengths, outlier_scores = _compute_surprisal(
            Texts.of(batch["text"]), broadcast.models
        )
        return {"bits": list(bits), "length": lengths, "strangeness": outlier_scores}

    scored = (
        with_block_columns(
            held_out,
            [sanitize_text()],
            score_batch,
            "bits array<double>, length bigint, strangeness double",
        )
        .filter((F.col("length") > 0) & F.col("lang").isin(languages))
        .select(
            F.xxhash64("text").alias("draw"), "lang", "bits", "length", "strangeness"
        )
        .orderBy(F.hash("draw"), "draw", "lang")
        .limit(config.max_calibration_texts)
        .toArrow()
    )
    if not len(scored):
        return thresholds, 1.0
    bits = pc.list_flatten(scored["bits"]).to_numpy().reshape(len(scored), -1)
    entropies = bits / scored["length"].to_numpy()[:, None]
    labels = pc.index_in(scored["lang"], pa.array(languages)).to_numpy()
    is_correct = bits.argmin(axis=1) == labels
    for lang_idx in range(len(languages)):
        lang_mask = is_correct & (labels == lang_idx)
        other_entropies = entropies[is_correct & (labels != lang_idx), lang_idx]
        if lang_mask.sum() >= config.min_calibration_texts:
            median_entropy, outlier_scores = (
                np.median(entropies[lang_mask, lang_idx]),
                scored["strangeness"].to_numpy()[lang_mask],
            )
            margin = (
                min(median_entropy, (np.median(other_entropies) - median_entropy) / 2)
                if len(other_entropies)
                else median_entropy
            )
            upper_quantile = np.quantile(
                outlier_scores, 1 - config.false_rejection_rate, method="higher"
            )
            thresholds[lang_idx] = max(median_entropy + margin, upper_quantile)

    def log_loss(temperature: float) -> float:
        return -np.log(
            _compute_posteriors(bits, temperature)[np.arange(len(bits)), labels] + 1e-6
        ).sum()

    return thresholds, float(min(_TEMPERATURES, key=log_loss))
