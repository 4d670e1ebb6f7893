"""A character language model with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999)."""

import pickle
from typing import NamedTuple

import numpy as np

from wavepool.llm.arrays import GOLDEN_RATIO_64, lookup_sorted, mix64

# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes *= GOLDEN_RATIO_64
        hashes += code_points
    return mix64(hashes)


def estimate_discount(n_once: int, n_twice: int) -> float:
    """Estimate the discount from the number of n-grams seen exactly once and exactly twice."""
    return (n_once + 1) / (n_once + 1 + 2 * (n_twice + 1))


class Level(NamedTuple):
    """The n-grams of one order and their contexts, each stored as a sorted array of hashes.

    ``shares`` holds the discounted n-gram probabilities. ``backoffs`` holds each context's backoff
    weight, the probability mass reserved for the next lower order.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "Level":
        """Fit one order from distinct n-grams, estimating the discount from those seen once or twice."""
        discount = estimate_discount(
            np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
        )
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        hashes = hash_ngrams(ngrams)
        sort_idx = np.argsort(hashes)
        probs = (counts - discount) / totals[context_ids]
        return cls(
            hashes[sort_idx],
            probs[sort_idx],
            contexts,
            discount * np.bincount(context_ids) / totals,
        )


class CharacterModel(NamedTuple):
    """A character n-gram model. ``levels`` has one entry per order, starting with unigrams."""

    levels: tuple[Level, ...]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model from distinct n-grams (one row of code points each) and their counts.

        Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
        """
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        levels = []
        while ngrams.shape[1]:
            levels.append(Level.fit(ngrams, counts))
            _, first_idx, counts = np.unique(
                hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(tuple(reversed(levels)))

    def to_bytes(self) -> bytes:
        """Serialize the model's arrays for a binary column or a broadcast variable."""
        return pickle.dumps(list(map(tuple, self.levels)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CharacterModel":
        """Deserialize a model produced by ``to_bytes``."""
        return cls(tuple(Level(*level) for level in pickle.loads(data)))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last character given the preceding ones."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order, level in enumerate(self.levels, start=1):
            probs *= lookup_sorted(
                level.contexts, level.backoffs, hash_ngrams(ngrams[:, -order:-1]), 1
            )
            probs += lookup_sorted(
                level.grams, level.shares, hash_ngrams(ngrams[:, -order:]), 0
            )
        return probs
