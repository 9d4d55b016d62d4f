"""The in-memory part of a vector index, held by every task: balanced centroids and their graph."""

import numpy as np

_KMEANS_ITERATIONS = 6
_NUM_NEIGHBOUR_LINKS = 16

# Points per block when computing distances to all centroids.
_BLOCK_SIZE = 256

# Target number of entries (points times beam width) per beam search batch.
_BEAM_ENTRIES = 2**12


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_norm_sums = (points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ others.T, 0)


def _centroid(points: np.ndarray) -> np.ndarray:
    mean = points.mean(axis=0)
    return mean * (np.linalg.norm(points, axis=1).mean() / (np.linalg.norm(mean) or 1))


def _split_evenly(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return centroids of up to ``num_clusters`` equal-sized clusters using rank-based 2-means splits."""
    if num_clusters == 1 or (points == points[0]).all():
        return _centroid(points)[None]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(points.shape[1])
    for _ in range(_KMEANS_ITERATIONS):
        low, high = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = zip((low, high), (num_clusters // 2, num_clusters - num_clusters // 2))
    return np.concatenate([_split_evenly(*half, rng) for half in halves])


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Fit up to ``num_clusters`` roughly balanced clusters and return their centroids in split order.

    Balanced top-down splits are refined by a few k-means iterations. In high dimensions, cluster
    means concentrate near the global mean, where the innermost would attract most points. Each
    centroid is therefore rescaled to its members' average distance from the global mean.
    """
    global_mean = points.mean(axis=0)
    points = points - global_mean
    centroids = _split_evenly(
        points, min(num_clusters, len(points)), np.random.default_rng(seed)
    )
    blocks = np.array_split(points, len(points) // _BLOCK_SIZE + 1)
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [squared_distances(b, centroids).argmin(axis=1) for b in blocks]
        )
        order = np.argsort(labels, kind="stable")
        cluster_ids, starts = np.unique(labels[order], return_index=True)
        centroids[cluster_ids] = [
            _centroid(members) for members in np.split(points[order], starts[1:])
        ]
    return centroids + global_mean


def build_centroid_graph(centroids: np.ndarray) -> np.ndarray:
    """Link each centroid to its nearest neighbours and those at offsets 1, 2, 4, ... in split order.

    The skip links keep the graph connected and let a search cross it in a logarithmic number of hops.
    """
    num_centroids = len(centroids)
    degree = min(_NUM_NEIGHBOUR_LINKS + 1, num_centroids)
    neighbour_links = [
        np.argpartition(squared_distances(block, centroids), degree - 1)[
            :, :degree
        ].copy()
        for block in np.array_split(centroids, num_centroids // _BLOCK_SIZE + 1)
    ]
    skip_links = (
        np.arange(num_centroids)[:, None] + 2 ** np.arange(num_centroids.bit_length())
    ) % num_centroids
    return np.hstack([np.concatenate(neighbour_links), skip_links])


def _beam_search(
    points: np.ndarray, centroids: np.ndarray, links: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized beam search, encoding each candidate as ``point * num_centroids + centroid``."""
    num_centroids = len(centroids)
    visited = np.zeros(len(points) * num_centroids, bool)
    best = np.empty(0, np.int64)
    distances = np.empty(0)
    frontier = np.arange(len(points)) * num_centroids
    while len(frontier):
        visited[frontier] = True
        diffs = points[frontier // num_centroids] - centroids[frontier % num_centroids]
        candidates = np.concatenate([best, frontier])
        distances = np.concatenate([distances, np.einsum("ij,ij->i", diffs, diffs)])
        order = np.lexsort((distances, candidates // num_centroids))
        point_ids = candidates[order] // num_centroids
        order = order[
            np.arange(len(order)) - np.searchsorted(point_ids, point_ids) < beam
        ]
        new_point_ids, new_centroid_ids = np.divmod(
            candidates[order[order >= len(best)]], num_centroids
        )
        best = candidates[order]
        distances = distances[order]
        neighbours = (
            new_point_ids[:, None] * num_centroids + links[new_centroid_ids]
        ).ravel()
        frontier = np.unique(neighbours[~visited[neighbours]])
    return (best % num_centroids).reshape(-1, beam), distances.reshape(-1, beam)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, links: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``beam`` approximate nearest centroids and their squared distances."""
    beam = min(beam, len(centroids))
    blocks = np.array_split(
        points, min(len(points), len(points) * beam // _BEAM_ENTRIES + 1)
    )
    results = [_beam_search(block, centroids, links, beam) for block in blocks]
    return tuple(np.concatenate(parts) for parts in zip(*results))


def assign_posting_lists(
    nearest: np.ndarray,
    distances: np.ndarray,
    centroids: np.ndarray,
    max_ratio: float,
    replicas: int,
) -> np.ndarray:
    """Return a mask assigning each point to its nearest centroid and others at a similar distance.

    A candidate is pruned if it is closer to an already selected centroid than to the point, since
    queries that probe it tend to probe the selected centroid too.
    """
    selected = distances <= max_ratio * distances[:, :1]
    for rank in range(1, nearest.shape[1]):
        diffs = centroids[nearest[:, :rank]] - centroids[nearest[:, rank, None]]
        is_closer = np.einsum("ijk,ijk->ij", diffs, diffs) < distances[:, rank, None]
        selected[:, rank] &= ~(is_closer & selected[:, :rank]).any(axis=1)
    return selected & (selected.cumsum(axis=1) <= replicas)
