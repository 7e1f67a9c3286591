"""Array-backed union-find (disjoint sets) for edges held in memory by a single task."""

import numpy as np


class UnionFind:
    """Vectorized union-find, where ``roots[i]`` is the lowest node index connected to ``i``."""

    def __init__(self, n_nodes: int):
        self.roots = np.arange(n_nodes)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets containing ``a[i]`` and ``b[i]`` for every ``i``."""
        while not np.array_equal(root_a := self.roots[a], root_b := self.roots[b]):
            np.minimum.at(self.roots, root_a, root_b)
            np.minimum.at(self.roots, root_b, root_a)
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents

    def edges(self, node_ids: np.ndarray) -> dict[str, np.ndarray]:
        """Return a minimal ``(a, b)`` edge list over ``node_ids`` that preserves connectivity."""
        non_root_indices = np.flatnonzero(self.roots != np.arange(len(node_ids)))
        return {
            "a": node_ids[self.roots[non_root_indices]],
            "b": node_ids[non_root_indices],
        }
