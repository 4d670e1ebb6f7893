"""PCA whitening of embeddings, producing uncorrelated components with unit variance."""

from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.llm.blocks import with_block_columns
from wavepool.llm.qdwh import iter_eigenpairs
from wavepool.llm.vectors import (
    as_matrix,
    as_vectors,
    is_finite,
    sum_over_blocks,
    find_most_common_dimension,
)

# Values this small relative to their inputs are treated as floating-point rounding error.
_NOISE_TOLERANCE = 1e-12


class WhiteningModel(NamedTuple):
    """The count and ``sums`` of the training vectors, with their principal ``axes`` and component ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    embeddings: DataFrame, n_components: int | None = None
) -> WhiteningModel:
    """Fit the top principal components of ``embedding`` from the population covariance (divisor n).

    Each task centres its vectors and sums their outer products. Only these partial sums are shuffled, and
    the size of the decomposed matrix is independent of the row count.

    Vectors are skipped if they are null or empty, contain a null or non-finite value, or do not have the most
    common length. Duplicate rows are all counted. Zero-variance directions cannot be scaled to unit variance
    and are dropped, so too few distinct vectors yield fewer than ``n_components``, and empty input yields none.
    For tied variances, the axes are an arbitrary orthonormal basis of the eigenspace.
    """
    dimension, n = find_most_common_dimension(embeddings.filter(is_finite()))
    if n == 0:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = _filter_valid_embeddings(embeddings, dimension).select("embedding")
    (sums,) = sum_over_blocks(vectors, lambda block: block.sum(axis=0, keepdims=True))
    covariance = _compute_covariance(vectors, sums / n)
    noise_floor = (
        _NOISE_TOLERANCE * np.trace(covariance)
        + (_NOISE_TOLERANCE * np.linalg.norm(sums / n)) ** 2
    )
    eigenpairs = list(
        takewhile(
            lambda pair: pair[0] > noise_floor,
            islice(iter_eigenpairs(covariance), n_components),
        )
    )
    axes = np.array([axis for _, axis in eigenpairs]).reshape(-1, dimension)
    return WhiteningModel(
        n,
        sums,
        axes,
        np.array([variance for variance, _ in eigenpairs]),
        float(np.trace(covariance)),
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` column: each centred vector projected onto the components and scaled to unit variance.

    Rows with vectors that are invalid for the model are dropped, and an existing ``whitened`` column is replaced.
    The transform is row-wise, so it needs no shuffle. The broadcast matrix has at most ``dimension ** 2`` entries.
    """
    mean = model.sums / max(model.n, 1)
    projection = model.axes.T / np.sqrt(model.variances)
    projection_bc = embeddings.sparkSession.sparkContext.broadcast(projection)

    def project(block: pa.RecordBatch) -> dict:
        return {
            "whitened": as_vectors(
                (as_matrix(block["embedding"]) - mean) @ projection_bc.value
            )
        }

    return with_block_columns(
        _filter_valid_embeddings(embeddings, len(mean)),
        [F.col("embedding")],
        project,
        "whitened array<double>",
    )


def compute_whitening_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the covariance of the ``whiten`` output and the identity."""
    n_dims = len(model.variances)
    if n_dims == 0 or whitened.isEmpty():
        return 0.0
    return float(
        np.abs(
            _compute_covariance(whitened.select("whitened"), np.zeros(n_dims))
            - np.eye(n_dims)
        ).max()
    )


def _filter_valid_embeddings(embeddings: DataFrame, dimension: int) -> DataFrame:
    return embeddings.filter(is_finite() & (F.size("embedding") == dimension))


def _compute_covariance(vectors: DataFrame, approx_mean: np.ndarray) -> np.ndarray:
    """Compute the covariance from shifted data. A column of ones yields the row count and the residual mean."""

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        centred = np.column_stack([np.ones(len(block)), block - approx_mean])
        return centred.T @ centred

    gram = sum_over_blocks(vectors, compute_gram_matrix)
    moments = gram / gram[0, 0]
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
