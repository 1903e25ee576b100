"""Map-side reduction of the graph edges found by each task, to cut shuffle volume."""

from __future__ import annotations

import numpy as np


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each node in the edge list with the smallest node in its connected component.

    This preserves connectivity while reducing a duplicate cluster from one edge per pair to one per member.
    """
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    (src, dst), parents = np.split(endpoint_indices, 2), np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return nodes, nodes[parents]
