"""Cluster documents into blocks with similar terms, so that per-block score bounds are tight."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wavepool.llm.arrays import offsets_to_parent_indices
from wavepool.llm.bm25 import CorpusStatistics
from wavepool.runtime import chunked

_N_CLUSTERS, _N_STEPS = 8, 6
_N_PROFILE_TERMS = 256
_ROWS_PER_BATCH = 2048


def cluster_into_blocks(
    docs: pa.RecordBatch, statistics: CorpusStatistics, block_size: int
) -> list[np.ndarray]:
    """Partition the row indices into blocks of at most ``block_size``, each sorted in ascending order.

    Rows are clustered by which of the most frequent ``terms`` they contain, using spherical k-means seeded
    from rows with different ``key_term`` values. Each cluster is then split into blocks by term count.
    """
    if len(docs) <= block_size:
        return [np.arange(len(docs))] if len(docs) else []
    key_order = np.argsort(docs["key_term"].to_numpy(), kind="stable")
    centroids = _fit_centroids(
        _build_term_profiles(
            docs.take(key_order[:: -(-len(docs) // _ROWS_PER_BATCH)]), statistics
        )
    )
    similarities = [
        _build_term_profiles(chunk, statistics) @ centroids.T
        for chunk in chunked(docs, _ROWS_PER_BATCH)
    ]
    labels = np.concatenate(similarities).argmax(axis=1)
    length_order = np.argsort(pc.binary_length(docs["terms"]).to_numpy(), kind="stable")
    cluster_rows = (
        length_order[labels[length_order] == label] for label in np.unique(labels)
    )
    return [
        np.sort(block)
        for rows in cluster_rows
        for block in np.array_split(rows, -(-len(rows) // block_size))
    ]


def _build_term_profiles(
    docs: pa.RecordBatch, statistics: CorpusStatistics
) -> np.ndarray:
    """Return an L2-normalized term presence vector per document, with one column per top term and one for the rest."""
    top_terms = np.argsort(statistics.idf, kind="stable")[:_N_PROFILE_TERMS]
    term_to_column = np.full(len(statistics.idf), len(top_terms))
    term_to_column[top_terms] = np.arange(len(top_terms))
    terms, offsets = statistics.terms(docs)
    profiles = np.zeros((len(docs), len(top_terms) + 1), np.float32)
    profiles[offsets_to_parent_indices(offsets), term_to_column.take(terms)] = 1
    return _normalize_rows(profiles)


def _fit_centroids(profiles: np.ndarray) -> np.ndarray:
    centroids = profiles[:: -(-len(profiles) // _N_CLUSTERS)]
    for _ in range(_N_STEPS):
        labels = (profiles @ centroids.T).argmax(axis=1)
        centroids = _normalize_rows((np.unique(labels)[:, None] == labels) @ profiles)
    return centroids


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
