"""A kd-tree for incremental nearest-neighbour search over low-dimensional points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from auditloom.llm.arrays import lengths_to_offsets, concat_ranges


class KdTree:
    """Splits each node at the median of its highest-variance axis. The leaf bounding boxes partition the space."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        node_rows, self.levels = [np.arange(len(points))], []
        self.lows, self.highs = np.full((2, 1, points.shape[1]), np.inf) * [
            [[-1]],
            [[1]],
        ]
        while len(points) / len(node_rows) > max(leaf_size, 2):
            axes = np.array([points[rows].var(axis=0).argmax() for rows in node_rows])
            sorted_rows = (
                rows[np.argsort(points[rows, axis], kind="stable")]
                for rows, axis in zip(node_rows, axes)
            )
            node_rows = [
                half for rows in sorted_rows for half in np.array_split(rows, 2)
            ]
            split_values = points[
                [right_rows[0] for right_rows in node_rows[1::2]], axes
            ]
            self.levels.append((axes, split_values))
            self.lows, self.highs = np.repeat(self.lows, 2, axis=0), np.repeat(
                self.highs, 2, axis=0
            )
            left_nodes = np.arange(0, len(node_rows), 2)
            self.highs[left_nodes, axes] = self.lows[left_nodes + 1, axes] = (
                split_values
            )
        self.rows = np.concatenate(node_rows)
        self.sizes = np.array(list(map(len, node_rows)))
        self.points, self.starts = points[self.rows], lengths_to_offsets(self.sizes)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for axes, split_values in self.levels:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= split_values[nodes]
            )
        return nodes

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return np.square(np.clip(point, self.lows, self.highs) - point).sum(axis=1)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield batches of row indices, their ascending squared distances, and a lower bound for all remaining rows.

        Each batch visits twice as many leaves as the last. Points are buffered until no unvisited leaf can be closer.
        """
        leaf_distances = self.gaps(point)
        unvisited = np.argsort(leaf_distances, kind="stable")
        n_leaves = 1
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        while len(unvisited):
            leaves = unvisited[:n_leaves]
            unvisited = unvisited[n_leaves:]
            n_leaves = 2 * n_leaves
            point_idx = concat_ranges(self.starts[leaves], self.sizes[leaves])
            deltas = self.points[point_idx] - point
            pending = np.append(pending, point_idx)
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            lower_bound = leaf_distances[unvisited[0]] if len(unvisited) else np.inf
            deferred = distances > lower_bound
            ready = np.flatnonzero(~deferred)
            ready = ready[np.argsort(distances[ready], kind="stable")]
            yield self.rows[pending[ready]], distances[ready], lower_bound
            pending = pending[deferred]
            distances = distances[deferred]
