"""Task-local nearest-neighbour search in one cell. :mod:`planchet.operators.neighbors` distributes the cells."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_POINTS = 64
_ROUNDING_MARGIN = 1e-9


class SpacePartitioner:
    """A k-d tree that splits space ``depth`` times at the median of the given points, yielding balanced cells.

    Splits use randomly rotated axes: measurements have so many duplicate values that a split along an original axis
    might not separate any points.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.tilt = np.linalg.qr(
            np.random.default_rng(0).normal(size=(points.shape[1],) * 2)
        )[0]
        # Binary heap layout: node 1 is the root, and nodes 2n and 2n + 1 are the children of node n.
        self.axis = np.zeros(2**depth, int)
        self.cut = np.zeros(2**depth)
        points_by_node = {1: points @ self.tilt}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self.axis[node] = node_points.std(axis=0).argmax()
                self.cut[node] = np.median(node_points[:, self.axis[node]])
            is_right = node_points[:, self.axis[node]] > self.cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point (its home cell)."""
        rotated = points @ self.tilt
        indexes = np.arange(len(points))
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (rotated[indexes, self.axis[node]] > self.cut[node])
        return node

    def others_within(
        self, points: np.ndarray, radius: np.ndarray, home_cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indexes paired with the cells that may overlap their radius, excluding their home cells."""
        rotated = points @ self.tilt
        indexes = np.arange(len(points))
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            split_offset = rotated[indexes, self.axis[node]] - self.cut[node]
            padded_radius = radius[indexes] + _ROUNDING_MARGIN
            overlaps_left = split_offset <= padded_radius
            overlaps_right = split_offset >= -padded_radius
            indexes = np.concatenate([indexes[overlaps_left], indexes[overlaps_right]])
            node = np.concatenate(
                [2 * node[overlaps_left], 2 * node[overlaps_right] + 1]
            )
        is_other_cell = node != home_cells[indexes]
        return indexes[is_other_cell], node[is_other_cell]


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indexes of each query's ``k`` nearest points, in ascending order of distance.

    If there are fewer than ``k`` points, the remaining distances are infinite.
    """
    partitioner = SpacePartitioner(points, (len(points) // _LEAF_POINTS).bit_length())
    indexes_by_leaf = _group_indexes_by_value(partitioner.home(points))
    distances = np.full((len(queries), k), np.inf)
    neighbor_indexes = np.zeros((len(queries), k), int)

    def search_leaves(query_indexes: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, positions in _group_indexes_by_value(leaves).items():
            rows = query_indexes[positions]
            point_indexes = indexes_by_leaf.get(leaf, np.empty(0, int))
            candidate_distances = np.hstack(
                [
                    distances[rows],
                    np.linalg.norm(queries[rows, None] - points[point_indexes], axis=2),
                ]
            )
            candidate_indexes = np.hstack(
                [neighbor_indexes[rows], np.tile(point_indexes, (len(rows), 1))]
            )
            top_k = np.argsort(candidate_distances, axis=1)[:, :k]
            distances[rows], neighbor_indexes[rows] = np.take_along_axis(
                candidate_distances, top_k, 1
            ), np.take_along_axis(candidate_indexes, top_k, 1)

    home_cells = partitioner.home(queries)
    search_leaves(np.arange(len(queries)), home_cells)
    search_leaves(*partitioner.others_within(queries, distances[:, -1], home_cells))
    return distances, neighbor_indexes


def search_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, coord_cols: list[str], k: int
) -> pd.DataFrame:
    """Return the queries with the ``ids`` and ``distances`` of their ``k`` nearest candidates in one cell."""
    if queries.empty or candidates.empty:
        return queries.iloc[:0].assign(ids=None, distances=None)
    candidates = candidates.sort_values("id")
    distances, neighbor_indexes = find_k_nearest(
        queries[coord_cols].to_numpy(), candidates[coord_cols].to_numpy(), k
    )
    return queries.assign(
        ids=list(candidates["id"].to_numpy()[neighbor_indexes]),
        distances=list(distances),
    )


def _group_indexes_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(values).groupby(values).indices
