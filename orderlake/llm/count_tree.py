"""An R-tree over counts of hashed tokens, for finding sets that overlap much.

The tokens of a set are hashed into groups, and the group counts are a point.
Two sets share at most the sum of the smaller count of each group, and a tree
node bounds that for all its points by the largest counts in it. The tree holds
coarse points; the pairs that it finds are compared by all of their groups.
"""

from __future__ import annotations

import numpy as np

NODE_POINTS = 16
PAIRS_AT_ONCE = 8_192
TOKENS_PER_GROUP, LEAST_GROUPS = 2, 16
#: Groups of a point that are one in the tree.
GROUPS_IN_TREE = 4
#: Group counts that are compared at once.
GROUPS_AT_ONCE = 1_000_000


def group_counts(tokens: np.ndarray) -> np.ndarray:
    """Counts of a set's token hashes by group: a power of two of them, so that a longer list folds into a shorter."""
    groups = max(LEAST_GROUPS, 1 << max(0, len(tokens) // TOKENS_PER_GROUP - 1).bit_length())
    return np.bincount((tokens & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint16)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    return counts if len(counts) == groups else counts.reshape(-1, groups).sum(axis=0, dtype=np.uint16)


def similar_enough(shared: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether sets that share so many tokens have a Jaccard similarity of 0.8: 100 * shared >= 80 * union."""
    return 9 * shared >= 4 * (size + other)


def may_be_similar(counts: np.ndarray, size: int, others: np.ndarray, other: int) -> bool:
    """Whether the group counts of two sets allow for enough shared tokens."""
    groups = min(len(counts), len(others))
    shared = np.minimum(folded(counts, groups), folded(others, groups)).sum(dtype=np.int64)
    return bool(similar_enough(shared, size, other))


class CountTree:
    """A tree over points with their set sizes and labels; searches leave out points with the searcher's label."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, labels: np.ndarray):
        self.order = np.lexsort((sizes, labels))
        points, sizes, labels = points[self.order], sizes[self.order], labels[self.order]
        # Each level: largest counts, least and largest size, and the label if all points share it, else -1.
        self.levels = [(points, sizes, sizes, labels)]
        while len(self.levels[-1][0]) > NODE_POINTS:
            counts, least, most, label = self.levels[-1]
            starts = np.arange(0, len(counts), NODE_POINTS)
            low, high = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
            self.levels.append((
                np.maximum.reduceat(counts, starts, axis=0), np.minimum.reduceat(least, starts),
                np.maximum.reduceat(most, starts), np.where(low == high, low, -1),
            ))

    def search(self, points: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searcher, point) that may be similar enough."""
        found_by, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        top = len(self.levels) - 1
        roots = len(self.levels[top][0])
        # Searchers go down in blocks, so that a level's pairs fit in memory.
        for first in range(0, len(points), 512):
            own = np.arange(first, min(first + 512, len(points)))
            by, node = np.repeat(own, roots), np.tile(np.arange(roots), len(own))
            for level in range(top, -1, -1):
                keep = self._possible(level, by, node, points, sizes, labels)
                by, node = by[keep], node[keep]
                if level:
                    below = len(self.levels[level - 1][0])
                    by, node = np.repeat(by, NODE_POINTS), (node[:, None] * NODE_POINTS + np.arange(NODE_POINTS)).ravel()
                    by, node = by[node < below], node[node < below]
            found_by.append(by)
            found.append(self.order[node])
        return np.concatenate(found_by), np.concatenate(found)

    def _possible(self, level, by, node, points, sizes, labels) -> np.ndarray:
        counts, least, most, label = self.levels[level]
        size = sizes[by]
        keep = (label[node] != labels[by]) & (5 * most[node] >= 4 * size) & (4 * least[node] <= 5 * size)
        live = np.flatnonzero(keep)
        for i in range(0, len(live), PAIRS_AT_ONCE):
            some = live[i : i + PAIRS_AT_ONCE]
            shared = np.minimum(points[by[some]], counts[node[some]]).sum(axis=1, dtype=np.int64)
            keep[some] = similar_enough(shared, size[some], np.maximum(least[node[some]], 4 * size[some] // 5))
        return keep


def _still_possible(points, sizes, others, other_sizes, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (a of ``points``, b of ``others``) those that may be similar by all groups."""
    keep, step = np.zeros(len(a), bool), max(1, GROUPS_AT_ONCE // points.shape[1])
    for i in range(0, len(a), step):
        x, y = a[i : i + step], b[i : i + step]
        keep[i : i + step] = similar_enough(np.minimum(points[x], others[y]).sum(axis=1, dtype=np.int64), sizes[x], other_sizes[y])
    return a[keep], b[keep]


def candidate_pairs(counts: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with different labels that may be similar enough, each once."""
    groups = np.array([len(c) for c in counts])
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for g in np.unique(groups):
        own, longer = np.flatnonzero(groups == g), np.flatnonzero(groups == 2 * g)
        coarse = max(LEAST_GROUPS, int(g) // GROUPS_IN_TREE)
        whole = np.stack([counts[i] for i in own])
        points = whole.reshape(len(own), -1, coarse).sum(axis=1, dtype=np.uint16)
        tree = CountTree(points, sizes[own], labels[own])
        by, found = tree.search(points, sizes[own], labels[own])
        once = by < found
        by, found = _still_possible(whole, sizes[own], whole, sizes[own], by[once], found[once])
        left.append(own[by])
        right.append(own[found])
        if len(longer):
            others = np.stack([folded(counts[i], int(g)) for i in longer])
            by, found = tree.search(others.reshape(len(longer), -1, coarse).sum(axis=1, dtype=np.uint16), sizes[longer], labels[longer])
            by, found = _still_possible(others, sizes[longer], whole, sizes[own], by, found)
            left.append(longer[by])
            right.append(own[found])
    return np.concatenate(left), np.concatenate(right)
