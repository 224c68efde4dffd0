"""An R-tree over count vectors, joined with itself.

A set's tokens are hashed into groups; the set becomes the point of its group
counts.  Two sets share at most the sum of the smaller counts of every group, so
a pair whose sum is too small cannot be similar.  A node of the tree holds the
largest count of every group among its points, which gives the same bound for
all pairs of two nodes at once.

The join is vectorised: it works on arrays of node pairs, descending with a
limited number of them at a time.
"""

from __future__ import annotations

import numpy as np

GROUPS = 128
#: Largest count that is stored; it stands for any count from there on.
FULL = 65535
#: Children of a node.
FANOUT = 16
#: Pairs of nodes whose children are paired at once: this bounds the memory of a search.
NODE_PAIRS = 1 << 10
#: Pairs bounded at once.
BLOCK = 1 << 14


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Group counts of distinct 64-bit token hashes."""
    return np.minimum(np.bincount((tokens >> np.uint64(57)).astype(np.int64), minlength=GROUPS), FULL).astype(np.uint16)


def most_common(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Most tokens that the sets of each two count vectors can share; without limit where both are full in a group."""
    least = np.minimum(p, q)
    return np.where((least == FULL).any(axis=1), np.iinfo(np.int64).max, least.sum(axis=1, dtype=np.int64))


def least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Fewest common tokens with which sets of sizes ``a`` and ``b`` have that Jaccard similarity."""
    return -(-percent * (a + b) // (100 + percent))


def may_match(points: np.ndarray, low: np.ndarray, high: np.ndarray, a: np.ndarray, b: np.ndarray,
              percent: int) -> np.ndarray:
    """Whether some sets under ``a[i]`` and ``b[i]`` can be similar.

    ``points`` are (largest) group counts, ``low`` and ``high`` the least and
    largest set sizes under each.
    """
    fits = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
    for i in range(0, len(a), BLOCK):
        part = slice(i, i + BLOCK)
        bound = most_common(points[a[part]], points[b[part]])
        fits[part] &= bound >= least_overlap(low[a[part]], low[b[part]], percent)
    return fits


def _upper(values: np.ndarray, starts: np.ndarray, function: np.ufunc) -> np.ndarray:
    return function.reduceat(values, starts, axis=0)


def tree_join(points: np.ndarray, sizes: np.ndarray, labels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with different labels that the count bound cannot rule out.

    Nodes are packed in order of label and size.  Two nodes that hold one and
    the same label are skipped, however many points they have.
    """
    order = np.lexsort((sizes, labels))
    level = (points[order], sizes[order], sizes[order], labels[order], labels[order])
    levels = [level]
    while len(level[1]) > FANOUT:
        starts = np.arange(0, len(level[1]), FANOUT)
        level = tuple(_upper(v, starts, f) for v, f in
                      zip(level, (np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)))
        levels.append(level)
    found = [np.zeros((2, 0), np.int64)]

    def descend(depth: int, a: np.ndarray, b: np.ndarray) -> None:
        high_points, low, high, first, last = levels[depth]
        open_pair = (a <= b) & ~((first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b]))
        a, b = a[open_pair], b[open_pair]
        fits = may_match(high_points, low, high, a, b, percent)
        a, b = a[fits], b[fits]
        if depth == 0:
            found.append(np.stack([order[a], order[b]]))
            return
        below, step = len(levels[depth - 1][1]), np.arange(FANOUT)
        for i in range(0, len(a), NODE_PAIRS):
            left = a[i:i + NODE_PAIRS, None, None] * FANOUT + step[:, None]
            right = b[i:i + NODE_PAIRS, None, None] * FANOUT + step
            left, right = (x.ravel() for x in np.broadcast_arrays(left, right))
            inside = (left < below) & (right < below)
            descend(depth - 1, left[inside], right[inside])

    top = np.arange(len(level[1]))
    descend(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top, indexing="ij")))
    return tuple(np.concatenate(found, axis=1))
