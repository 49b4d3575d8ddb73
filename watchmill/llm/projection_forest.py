"""A random-projection forest for maximum inner product search over one shard of vectors."""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush
from itertools import islice

import numpy as np

from watchmill.llm.arrays import lengths_to_offsets, concat_ranges

ROWS_IN_CACHE = 256


@dataclass(frozen=True)
class ForestSettings:
    """Index settings. Leaf visits are tuned to ``recall`` on ``probes`` vectors from each shard."""

    neighbours: int = 20
    recall: float = 0.96
    trees: int = 16
    leaf_size: int = 48
    probes: int = 100
    shard_rows: int = 10_000


@dataclass(frozen=True)
class Forest:
    """Complete binary trees over a shard's distinct ``vectors``, each with one or more ids.

    Node N of a tree has children 2N and 2N + 1; the root is 1. ``planes`` holds each internal
    node's unit normal followed by its offset, and ``leaves`` holds each leaf's vector indices.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    planes: np.ndarray
    leaves: np.ndarray
    visits: int = 1

    def to_bytes(self) -> bytes:
        with io.BytesIO() as buffer:
            np.savez(buffer, **vars(self))
            return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self, query: np.ndarray, exclude_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and exact scores in the nearest leaves, smaller id first on ties."""
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[
            self.leaves[list(islice(self.nearest_leaves(query), int(self.visits)))]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        scores = np.empty(len(candidates))
        for start in range(0, len(candidates), ROWS_IN_CACHE):
            block = slice(start, start + ROWS_IN_CACHE)
            # Unlike matmul, vecdot sums every row in the same order, so equal vectors tie exactly.
            np.vecdot(
                self.vectors.take(candidates[block], axis=0), query, out=scores[block]
            )
        if len(candidates) > k + 1:
            top_mask = scores >= np.partition(scores, -k - 1)[-k - 1]
            candidates = candidates[top_mask]
            scores = scores[top_mask]
        id_counts = np.minimum(
            self.id_bounds[candidates + 1] - self.id_bounds[candidates], k + 1
        )
        ids = self.ids[concat_ranges(self.id_bounds[candidates], id_counts)]
        scores = scores.repeat(id_counts)
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != exclude_id][:k]
        return ids[order], scores[order]

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees best-first, by the sum of squared margins of crossed planes."""
        num_trees, num_leaves, _ = self.planes.shape
        direction = query / np.abs(query).max()
        point = np.concatenate([direction / np.linalg.norm(direction), [0, -1]])
        margins = memoryview(
            self.planes.reshape(num_trees * num_leaves, -1) @ point.astype(np.float32)
        )
        queue = [(0.0, tree * num_leaves, 1) for tree in range(num_trees)]
        while queue:
            cost, tree_start, node = heappop(queue)
            while node < num_leaves:
                margin = margins[tree_start + node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree_start, node ^ 1))
            yield tree_start + node - num_leaves


def build_forest(
    ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
) -> Forest:
    """Build a forest deterministically, regardless of input row order."""
    unique_vectors, inverse, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    # An extra coordinate maps vectors onto a sphere, reducing the problem to nearest-neighbour search.
    points = unique_vectors / np.abs(unique_vectors).max()
    squared_norms = (points**2).sum(axis=1)
    points = np.column_stack(
        [points, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())

    rng = np.random.default_rng(0)
    depth = max(math.ceil(math.log2(len(points) / settings.leaf_size)), 0)
    trees = [_build_tree(points, depth, rng) for _ in range(settings.trees)]
    planes, leaves = zip(*trees, strict=True)
    ids = ids[np.lexsort((ids, inverse))]
    forest = Forest(
        unique_vectors,
        ids,
        lengths_to_offsets(counts),
        np.stack(planes),
        np.concatenate(leaves),
    )
    probes = rng.permutation(len(unique_vectors))[: settings.probes]
    return replace(forest, visits=_estimate_leaf_visits(forest, probes, settings))


def _build_tree(points: np.ndarray, depth: int, rng: np.random.Generator) -> tuple:
    """Build a tree by median-splitting each node along the line through two of its points.

    A few points are repeated as padding so that all leaves have the same size.
    """
    planes = np.zeros((1 << depth, points.shape[1] + 1), np.float32)
    members = np.resize(
        rng.permutation(len(points)), (1, -(-len(points) >> depth) << depth)
    )
    for _ in range(depth):
        num_nodes, node_size = members.shape
        pivots = np.take_along_axis(
            members, rng.integers(node_size, size=(num_nodes, 2)), axis=1
        )
        normals = points[pivots[:, 0]] - points[pivots[:, 1]]
        normals += rng.normal(0, 1e-12, normals.shape)
        normals /= np.linalg.norm(normals, axis=1, keepdims=True)
        projections = np.einsum("nsd,nd->ns", points[members], normals)
        planes[num_nodes : 2 * num_nodes] = np.column_stack(
            [normals, np.median(projections, axis=1)]
        )
        members = np.take_along_axis(members, projections.argsort(axis=1), 1).reshape(
            2 * num_nodes, -1
        )
    return planes, members.astype(np.int32)


def _estimate_leaf_visits(
    forest: Forest, probes: np.ndarray, settings: ForestSettings
) -> int:
    """Estimate the leaf visits needed for the target recall of the probes' brute-force neighbours."""
    visit_counts = []
    for probe in probes:
        query = forest.vectors[probe]
        nearest = np.argsort(-(forest.vectors @ query))
        missing = set(nearest[nearest != probe][: settings.neighbours].tolist())
        for visits, leaf in enumerate(forest.nearest_leaves(query), 1):
            found = missing.intersection(forest.leaves[leaf].tolist())
            visit_counts += [visits] * len(found)
            missing -= found
            if not missing:
                break
    return max(
        math.ceil(np.quantile(visit_counts or [1], settings.recall)), settings.trees
    )
