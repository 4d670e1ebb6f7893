"""The in-memory part of a vector index: balanced clustering and a search graph over the centroids."""

from typing import NamedTuple

import numpy as np

from wavepool.llm.arrays import lengths_to_offsets, ranges, run_starts

_SPLIT_STEPS = 8
_TIE_RATIO = 1.005
_GRAPH_DEGREE = 12
# The search always expands this many nearest centroids, whether or not they are selected.
_BEAM_WIDTH = 16
# Maximum number of elements in an intermediate array.
_MAX_MATRIX_CELLS = 1 << 22


def balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the distinct centroids of equal-sized clusters, ordered so that those of a region are contiguous.

    Uses bisecting k-means, with each split sized in proportion to the number of clusters on either side.
    """
    rng = np.random.default_rng(0)
    stack = [(points, n_clusters)]
    centroids = []
    while stack:
        members, n_parts = stack.pop()
        if n_parts == 1:
            centroids.append(members.mean(axis=0))
            continue
        split_index = len(members) * (n_parts // 2) // n_parts
        direction = rng.normal(size=points.shape[1])
        for _ in range(_SPLIT_STEPS):
            low, high = np.split(
                members[np.argpartition(members @ direction, split_index)],
                [split_index],
            )
            direction = high.mean(axis=0) - low.mean(axis=0)
        stack += [(high, n_parts - n_parts // 2), (low, n_parts // 2)]
    return np.array(centroids)[
        np.sort(np.unique(centroids, axis=0, return_index=True)[1])
    ]


def assign_closure_clusters(
    points: np.ndarray, centroids: np.ndarray, replicas: int, ratio: float
) -> tuple[np.ndarray, ...]:
    """Return the clusters assigned to each point, nearest first, and the per-point offsets.

    A boundary point is replicated to other clusters whose squared distance is within ``ratio`` of the
    nearest. Unless it nearly ties with the nearest, a candidate is pruned if it is closer to an already
    assigned cluster than to the point, since a query that selects one would usually select both.
    """
    nearest, distances = _find_nearest_centroids(points, centroids, replicas)
    is_assigned, is_tie = (
        distances <= threshold * distances[:, :1] for threshold in (ratio, _TIE_RATIO)
    )
    for i in range(1, nearest.shape[1]):
        for j in range(i):
            centroid_distances = _squared_norms(
                centroids[nearest[:, i]] - centroids[nearest[:, j]]
            )
            is_assigned[:, i] &= (
                is_tie[:, i]
                | ~is_assigned[:, j]
                | (centroid_distances >= distances[:, i])
            )
    return nearest[is_assigned], lengths_to_offsets(is_assigned.sum(axis=1))


class CentroidGraph(NamedTuple):
    """A proximity graph over centroids in CSR format: ``edges`` holds the targets and ``bounds`` the offsets."""

    centroids: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build a graph with bidirectional nearest-neighbour edges and skip edges at index offsets 1, 4, 16...

        The skip edges keep the graph connected and let a search leave any region in a few hops.
        """
        n = len(centroids)
        nodes = np.arange(len(centroids))[:, None]
        neighbours = _find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)[0]
        skip_targets = (nodes + 2 ** np.arange(0, n.bit_length(), 2)) % n
        sources, targets = np.divmod(
            np.unique(
                np.hstack(
                    [
                        nodes * n + neighbours,
                        neighbours * n + nodes,
                        nodes * n + skip_targets,
                    ]
                )
            ),
            n,
        )
        return cls(centroids, targets, lengths_to_offsets(np.bincount(sources)))

    def select(
        self, queries: np.ndarray, ratio: float, sizes: np.ndarray, fewest: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query and cluster indices of the clusters to probe, sorted by query and then distance.

        Selects the clusters whose squared distance is within ``ratio`` of the nearest, plus as many more
        as needed for their ``sizes`` to total at least ``fewest``.
        """
        batch_size = max(_MAX_MATRIX_CELLS // self.centroids.size, 1)
        pairs = []
        for start in range(0, len(queries), batch_size):
            query_ids, cluster_ids = self._walk(
                queries[start : start + batch_size], ratio, sizes, fewest
            )
            pairs.append((start + query_ids, cluster_ids))
        return tuple(map(np.concatenate, zip(*pairs)))

    def _walk(
        self, queries: np.ndarray, ratio: float, sizes: np.ndarray, fewest: int
    ) -> tuple[np.ndarray, ...]:
        """Run a batched beam search to each query's nearest centroids, then expand through the selected clusters."""
        n = len(self.centroids)
        is_visited, is_expanded = np.zeros((2, len(queries) * n), bool)
        # Each (query, centroid) pair is encoded as query * n + centroid.
        visited = np.zeros(0, np.int64)
        distances = np.zeros(0)
        frontier = np.arange(len(queries)) * n
        has_converged = False
        while True:
            is_visited[frontier] = True
            visited = np.append(visited, frontier)
            distances = np.append(
                distances,
                _squared_norms(queries[frontier // n] - self.centroids[frontier % n]),
            )
            order = np.lexsort((distances, visited // n))
            visited = visited[order]
            distances = distances[order]
            query_ids, cluster_ids = np.divmod(visited, n)
            nearest = run_starts(query_ids)
            cumulative_sizes = lengths_to_offsets(sizes[cluster_ids])
            is_selected = (distances / ratio <= distances[nearest]) | (
                cumulative_sizes[:-1] - cumulative_sizes[nearest] < fewest
            )
            is_candidate = (np.arange(len(visited)) - nearest < _BEAM_WIDTH) | (
                is_selected & has_converged
            )
            to_expand = np.flatnonzero(is_candidate & ~is_expanded[visited])
            if has_converged and not len(to_expand):
                return query_ids[is_selected], cluster_ids[is_selected]
            has_converged |= not len(to_expand)
            is_expanded[visited[to_expand]] = True
            edge_starts = self.bounds[cluster_ids[to_expand]]
            degrees = np.diff(self.bounds)[cluster_ids[to_expand]]
            neighbours = (
                np.repeat(query_ids[to_expand] * n, degrees)
                + self.edges[ranges(edge_starts, degrees)]
            )
            frontier = np.unique(neighbours[~is_visited[neighbours]])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``n`` nearest centroids, nearest first, and their squared distances."""
    n, batch_size, half_squared_norms = (
        min(n, len(centroids)),
        max(_MAX_MATRIX_CELLS // len(centroids), 1),
        _squared_norms(centroids) / 2,
    )
    batches = (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    )
    nearest = np.vstack(
        [
            np.argpartition(half_squared_norms - batch @ centroids.T, n - 1)[
                :, :n
            ].copy()
            for batch in batches
        ]
    )
    distances = np.column_stack(
        [_squared_norms(points - centroids[column]) for column in nearest.T]
    )
    order = np.lexsort((nearest, distances))
    return np.take_along_axis(nearest, order, 1), np.take_along_axis(
        distances, order, 1
    )
