"""An inverted index of embeddings with balanced posting lists, for maximum inner product search (Chen et al., 2021)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavepool.llm.arrays import to_list_array
from wavepool.llm.blocks import materialize, with_block_columns
from wavepool.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    assign_closure_clusters,
)
from wavepool.llm.vectors import as_matrix, is_finite, find_most_common_dimension

# Minimum number of sampled vectors per centroid, provided that the table has enough rows.
_SAMPLES_PER_LIST = 8
# Above this magnitude, products of vector entries can overflow double precision.
_MAX_ENTRY_MAGNITUDE = 1e150


@dataclass(frozen=True)
class VectorIndexConfig:
    """Parameters for building a vector index."""

    # Number of neighbours returned per query.
    n_neighbours: int = 20
    # Target vectors per posting list, excluding replicas. Lists grow larger once the sample size caps their number.
    list_size: int = 128
    # Maximum number of scalar values in the centroid training sample, which is selected by a hash of ``vec_id``.
    # The default equals 131,072 vectors of 64 dimensions and limits the centroids to 8 MB.
    sample_values: int = 1 << 23
    # A vector is assigned to at most ``replicas`` lists, each within ``boundary_ratio`` times the nearest squared distance.
    replicas: int = 8
    boundary_ratio: float = 2.0


class VectorIndex(NamedTuple):
    """Each ``vec_id`` with its ``embedding`` and posting ``lists``, plus the metadata for selecting lists to probe.

    ``n_postings`` counts all vectors in each list, and ``n_own`` those for which it is the nearest list.
    """

    postings: DataFrame
    shared_graph: Broadcast | None
    n_postings: np.ndarray
    n_own: np.ndarray
    dimension: int
    n_neighbours: int

    def list_chooser(self) -> "ListChooser":
        """Return the part of the index that tasks hold in memory."""
        return ListChooser(self.shared_graph, self.n_own, self.n_neighbours + 1)


class ListChooser(NamedTuple):
    """Selects the posting lists to probe for each query by searching the centroid graph."""

    shared_graph: Broadcast
    n_own: np.ndarray
    fewest_vectors: int

    def choose(
        self, queries: np.ndarray, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, list id) pairs for the lists within ``ratio`` times each query's nearest squared distance."""
        unit_queries = _augment_to_unit_norm(queries / _lengths(queries)[:, None])
        return CentroidGraph(*self.shared_graph.value).select(
            unit_queries, ratio, self.n_own, self.fewest_vectors
        )


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows with a non-null id and a finite, non-zero vector."""
    max_abs = F.greatest(
        *(
            F.abs(array_fn("embedding").cast("double"))
            for array_fn in (F.array_min, F.array_max)
        )
    )
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").dropna()
    vectors = vectors.filter(
        is_finite() & (max_abs > 0) & (max_abs < _MAX_ENTRY_MAGNITUDE)
    )
    return (
        vectors
        if dimension is None
        else vectors.filter(F.size("embedding") == dimension)
    )


def sample_vectors(vectors: DataFrame, n_rows: int, max_rows: int) -> pa.RecordBatch:
    """Sample at most ``max_rows`` rows from a non-empty table, selected by a hash of ``vec_id``."""
    hashed_vectors = vectors.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / 2**53
    )
    # Filter first so that the input to the sort stays on the order of the sample size.
    sample = (
        hashed_vectors.filter(F.col("draw") * n_rows < 2 * max_rows)
        .orderBy("draw", "embedding")
        .limit(max_rows)
        .toArrow()
    )
    rows = (
        sample
        if len(sample)
        else hashed_vectors.orderBy("draw", "embedding").limit(1).toArrow()
    )
    return pa.concat_batches(rows.to_batches())


def build_index(
    embeddings: DataFrame, config: VectorIndexConfig = VectorIndexConfig()
) -> VectorIndex:
    """Fit centroids to a bounded sample and assign every vector to the posting lists of its nearest centroids.

    A row is dropped if its id is null, or if its vector is null, empty or zero, has a null or non-finite
    entry, or does not have the most common dimension. Duplicate rows count once, and other columns are
    ignored. Among identical vectors, only the smallest ids are indexed, as many as a query could need.
    """
    dimension, n_rows = find_most_common_dimension(filter_valid_vectors(embeddings))
    vectors = filter_valid_vectors(embeddings, dimension)
    if n_rows == 0:
        return VectorIndex(
            vectors, None, np.zeros(0), np.zeros(0), dimension, config.n_neighbours
        )
    sample = as_matrix(
        sample_vectors(vectors, n_rows, max(config.sample_values // dimension, 1))[
            "embedding"
        ]
    )
    max_norm = _lengths(sample).max()
    distinct_sample = np.unique(sample, axis=0)
    n_lists = max(
        int(
            len(distinct_sample)
            / max(config.list_size * len(sample) / n_rows, _SAMPLES_PER_LIST)
        ),
        1,
    )
    graph = CentroidGraph.of(
        balanced_centroids(_augment_to_unit_norm(distinct_sample / max_norm), n_lists)
    )
    broadcast_graph = embeddings.sparkSession.sparkContext.broadcast(tuple(graph))

    def assign_lists(batch: pa.RecordBatch) -> dict:
        points = _augment_to_unit_norm(as_matrix(batch["embedding"]) / max_norm)
        centroids = CentroidGraph(*broadcast_graph.value).centroids
        list_ids, offsets = assign_closure_clusters(
            points, centroids, config.replicas, config.boundary_ratio
        )
        return {"lists": to_list_array(list_ids.astype(np.int32), offsets)}

    vectors_to_index = _limit_duplicates(vectors, config.n_neighbours + 1)
    postings = materialize(
        with_block_columns(
            vectors_to_index, [F.col("embedding")], assign_lists, "lists array<int>"
        )
    )
    return VectorIndex(
        postings,
        broadcast_graph,
        *_count_postings_per_list(postings, len(graph.centroids)),
        dimension,
        config.n_neighbours
    )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a dimension that pads shorter vectors to unit norm, reducing inner product search to nearest neighbour search."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", vectors, vectors), 0))]
    )


def _limit_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest distinct ids per embedding.

    Spark applies the limit in every task before the shuffle, so a large duplicate group does not cause skew.
    """
    duplicate_window = Window.partitionBy("digest", "embedding").orderBy("vec_id")
    ranked = vectors.withColumn("digest", F.xxhash64("embedding")).withColumn(
        "copy", F.dense_rank().over(duplicate_window)
    )
    is_duplicate_row = (
        F.lag("vec_id").over(duplicate_window).eqNullSafe(F.col("vec_id"))
    )
    top_ranked = ranked.filter(F.col("copy") <= max_copies).withColumn(
        "is_repeat", is_duplicate_row
    )
    return top_ranked.filter("NOT is_repeat").select("vec_id", "embedding")


def _count_postings_per_list(postings: DataFrame, n_lists: int) -> np.ndarray:
    entries = postings.select(F.posexplode("lists").alias("place", "list"))
    counts = (
        entries.groupBy("list")
        .agg(F.count("*"), F.count_if(F.col("place") == 0))
        .toArrow()
    )
    sizes = np.zeros((2, n_lists), np.int64)
    sizes[:, counts["list"].to_numpy()] = counts[1].to_numpy(), counts[2].to_numpy()
    return sizes
