"""Small helpers for links between rows that one task has found, as numpy arrays."""

from __future__ import annotations

import numpy as np


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connects the same nodes as the links ``a[i] - b[i]``.

    Every node is linked to the smallest node that it reaches, so a dense cluster of n nodes
    leaves the task as n links rather than n * n.
    """
    if len(a) == 0:
        return a, b
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = np.minimum(new, new[root])
        while True:
            jumped = new[new]
            if np.array_equal(jumped, new):
                break
            new = jumped
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Positions at which a run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)


def pair_slices(left_start: np.ndarray, left_count: np.ndarray, limit: int):
    """All pairs of each row i with the rows ``left_start[i]`` to ``+ left_count[i]``.

    Yields (left, right) index arrays of about ``limit`` pairs at most, or of one row's
    pairs if those alone are more.
    """
    ends = np.cumsum(left_count)
    at = 0
    while at < len(left_count):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        count = left_count[at:stop]
        right = np.repeat(np.arange(at, stop), count)
        left = np.arange(len(right)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(left_start[at:stop], count)
        if len(right):
            yield left, right
        at = stop
