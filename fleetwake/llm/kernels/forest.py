"""A union-find forest that tracks connected components with one entry per node, regardless of the edge count."""

from __future__ import annotations

import numpy as np


def union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place. ``root`` maps every node to the smallest node in its component."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root[:] = root[root]
