"""BM25 retrieval (Robertson and Zaragoza, 2009) within one shard, using corpus-wide statistics."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wavepool.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    offsets_to_parent_indices,
    ranges,
    sums,
)

COUNT_TYPE = np.dtype("<u4")

_K1, _B = 1.2, 0.75
# Weights are rounded up to this many steps per unit, so scores below 16,384 do not depend on summation order.
_QUANTIZATION_STEPS = 1024
# Higher scores can have this relative error, which upper bounds must allow for.
_ROUNDING_TOLERANCE = 1 / 256
# Matrix multiplication performs about this many additions in the time it takes to process one posting.
_MATRIX_SPEEDUP = 600
_MAX_MATRIX_TERMS = 1536
_POSTINGS_BATCH_SIZE = 1 << 15


def term_id_dtype(n_terms: int) -> np.dtype:
    """Return the smallest dtype that can hold every term id."""
    return np.min_scalar_type(n_terms - 1).newbyteorder("<")


class TermCounts(NamedTuple):
    """Distinct terms and term frequencies for a batch of documents. Every document has at least one term."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


class ScoreUpperBounds(NamedTuple):
    """Per-query and per-document values whose sum is an upper bound on the score of that pair."""

    of_queries: np.ndarray
    of_docs: np.ndarray

    def mean(self) -> float:
        """Return the mean upper bound over all query-document pairs."""
        return self.of_queries.mean() + self.of_docs.mean()

    def cover(self, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select a small set of queries and documents that covers every pair that may reach its query's threshold."""
        min_doc_bounds = thresholds * (1 - _ROUNDING_TOLERANCE) - self.of_queries
        order = np.argsort(min_doc_bounds)
        n_queries = len(min_doc_bounds)
        n_docs = len(self.of_docs)
        cutoffs = np.append(min_doc_bounds[order], np.inf)
        n_candidate_docs = n_docs - np.searchsorted(np.sort(self.of_docs), cutoffs)
        # A selected document must be reindexed, which costs about as much as scoring it.
        n_selected_queries = np.argmin(
            np.arange(n_queries + 1) * n_docs + 2 * n_queries * n_candidate_docs
        )
        return np.sort(order[:n_selected_queries]), np.flatnonzero(
            self.of_docs >= cutoffs[n_selected_queries]
        )


class CorpusStatistics(NamedTuple):
    """The inverse document frequency of each term, and the mean document length."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, n_docs: int, n_tokens: int
    ) -> "CorpusStatistics":
        """Compute the statistics from each term's document frequency and the corpus totals."""
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf, n_tokens / max(n_docs, 1))

    def terms(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Decode the binary ``terms`` column into term ids and row offsets."""
        term_ids, offsets = from_binary_array(
            batch["terms"], term_id_dtype(len(self.idf))
        )
        return term_ids.astype(np.intp), offsets

    def term_counts(self, batch: pa.RecordBatch) -> TermCounts:
        """Decode the binary ``terms`` and ``counts`` columns."""
        return TermCounts(
            self.terms(batch)[0], *from_binary_array(batch["counts"], COUNT_TYPE)
        )

    def weights(self, docs: TermCounts) -> np.ndarray:
        """Return the quantized BM25 weight of each term in each document."""
        length_norm = _K1 * (
            1 - _B + _B * sums(docs.counts, docs.bounds) / self.mean_length
        )
        saturated_tf = (
            docs.counts
            * (_K1 + 1)
            / (docs.counts + np.repeat(length_norm, np.diff(docs.bounds)))
        )
        return (
            np.ceil(
                self.idf.take(docs.terms) * saturated_tf * _QUANTIZATION_STEPS
            ).astype(np.float32)
            / _QUANTIZATION_STEPS
        )

    def key_terms(self, docs: TermCounts) -> np.ndarray:
        """Return each document's top TF-IDF term, a proxy for its language or topic. Ties go to the lowest term id."""
        tf_idf = self.idf.take(docs.terms) * docs.counts
        max_tf_idf = np.repeat(
            np.maximum.reduceat(tf_idf, docs.bounds[:-1]), np.diff(docs.bounds)
        )
        max_indices = np.flatnonzero(tf_idf == max_tf_idf)
        return docs.terms[max_indices[np.searchsorted(max_indices, docs.bounds[:-1])]]


class InvertedIndex:
    """Posting lists of documents and weights for each term. The longest lists are also stored as a dense matrix."""

    def __init__(self, docs: TermCounts, corpus_stats: CorpusStatistics):
        weights = corpus_stats.weights(docs)
        doc_indices = offsets_to_parent_indices(docs.bounds)
        n_terms = len(corpus_stats.idf)
        order = np.argsort(docs.terms.astype(term_id_dtype(n_terms)), kind="stable")
        self._n_docs = len(docs.bounds) - 1
        self._lengths = np.bincount(docs.terms, minlength=n_terms)
        self._starts = lengths_to_offsets(self._lengths)
        self._posted_docs = doc_indices.astype(np.int32).take(order)
        self._posted_weights = weights.take(order)
        frequent_terms = np.flatnonzero(self._lengths * _MATRIX_SPEEDUP > self._n_docs)
        self._common = frequent_terms[
            np.argsort(-self._lengths[frequent_terms])[:_MAX_MATRIX_TERMS]
        ]
        self._matrix = np.zeros(
            (len(self._common) + 1, self._n_docs),
            np.min_scalar_type(int(weights.max() * _QUANTIZATION_STEPS)),
        )
        self._matrix[self._places_among(self._common, docs.terms), doc_indices] = (
            weights * _QUANTIZATION_STEPS
        )
        self._means = (
            sums(self._posted_weights, self._starts, np.float32) / self._n_docs
        )
        self._highest, indexed_terms = np.zeros(n_terms, np.float32), np.flatnonzero(
            self._lengths
        )
        self._highest[indexed_terms] = np.maximum.reduceat(
            self._posted_weights, self._starts[indexed_terms]
        )

    def ceilings(self, terms: np.ndarray, offsets: np.ndarray) -> ScoreUpperBounds:
        """Compute upper bounds on the ``scores`` of a batch of queries, at the cost of scoring one query.

        Each term contributes either to the document bounds, as if every query contained it, or to the query
        bounds, as if every document had its maximum weight. It is assigned to whichever side adds less on average.
        """
        query_fraction = np.bincount(terms, minlength=len(self._lengths)) / (
            len(offsets) - 1
        )
        is_doc_side = query_fraction * self._highest > self._means
        (doc_bounds,) = self.scores(
            np.flatnonzero(is_doc_side), np.array([0, is_doc_side.sum()])
        )
        return ScoreUpperBounds(
            sums((self._highest * ~is_doc_side).take(terms), offsets, np.float64),
            doc_bounds,
        )

    def scores(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a score matrix with one row per query and one column per document.

        Terms that are frequent in both queries and documents are scored by matrix multiplication, and all
        others from their posting lists. Both paths give the same result.
        """
        n_queries = len(offsets) - 1
        query_indices = offsets_to_parent_indices(offsets)
        n_postings = (np.bincount(terms, minlength=len(self._lengths)) * self._lengths)[
            self._common
        ]
        dense_rows = np.flatnonzero(
            n_postings * _MATRIX_SPEEDUP > n_queries * self._n_docs
        )
        columns = self._places_among(self._common[dense_rows], terms)
        query_matrix = np.zeros((n_queries, len(dense_rows) + 1), np.float32)
        query_matrix.ravel()[query_indices * query_matrix.shape[1] + columns] = (
            1 / _QUANTIZATION_STEPS
        )
        scores = query_matrix[:, :-1] @ self._matrix[dense_rows].astype(np.float32)
        sparse_indices = np.flatnonzero(columns == len(dense_rows))
        self._add_postings(
            scores.ravel(),
            query_indices[sparse_indices] * self._n_docs,
            terms[sparse_indices],
        )
        return scores

    def _add_postings(
        self, scores: np.ndarray, row_offsets: np.ndarray, terms: np.ndarray
    ) -> None:
        starts = self._starts[terms]
        lengths = self._lengths[terms]
        batch_starts = np.searchsorted(
            lengths_to_offsets(lengths),
            np.arange(0, lengths.sum(), _POSTINGS_BATCH_SIZE),
        )
        for start, end in pairwise([*batch_starts.tolist(), len(terms)]):
            postings = ranges(starts[start:end], lengths[start:end])
            flat_indices = row_offsets[start:end].repeat(
                lengths[start:end]
            ) + self._posted_docs.take(postings)
            np.add.at(scores, flat_indices, self._posted_weights.take(postings))

    def _places_among(
        self, selected_terms: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Return each term's index in ``selected_terms``, or ``len(selected_terms)`` if it is not found."""
        index_by_term = np.full(len(self._lengths), len(selected_terms))
        index_by_term[selected_terms] = np.arange(len(selected_terms))
        return index_by_term.take(terms)
