"""Nearest codebook entries by exact integer distances, most of them ruled out beforehand.

The distances from every vector to a few fixed pivots are worked out once. By
the triangle inequality, a vector's and an entry's distances to a pivot differ
by no more than the distance between the two. The largest difference over the
pivots is a lower bound, which needs no components. The entry with the least
bound is measured first, then only those whose bound does not exceed that distance.
"""

from __future__ import annotations

import numpy as np

#: Relative room for rounding in 32-bit distances.
ROUNDING = 1e-6


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer arrays."""
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from each vector to each pivot, rounded to 32 bits."""
    return np.sqrt(squared(vectors[:, None], pivots[None]).astype(np.float64)).astype(np.float32)


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors that lie far from each other: each is the farthest from those chosen before."""
    chosen = [0]
    nearest = squared(vectors, vectors[0])
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(vectors, vectors[chosen[-1]]))
    return vectors[chosen]


def nearest_entries(vectors: np.ndarray, reach: np.ndarray, entries: np.ndarray, entry_reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest entry (ties: the first) and the squared distance to it.

    ``reach`` and ``entry_reach`` are the distances of both to the same pivots.
    Vectors with the same first entry are measured together, against every
    entry that one of them still needs.
    """
    bound = np.zeros((len(vectors), len(entries)), np.float32)
    for own, theirs in zip(reach.T, entry_reach.T):
        np.maximum(bound, np.abs(own[:, None] - theirs), out=bound)
    first = bound.argmin(axis=1)
    least = np.sqrt(squared(vectors, entries[first]).astype(np.float64))
    room = ROUNDING * (reach.max(axis=1, initial=0) + entry_reach.max(initial=0) + least)
    open_pairs = bound <= (least + room).astype(np.float32)[:, None]

    # Small integers multiply exactly, and faster, as 64-bit floats.
    largest = max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * vectors.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    vectors, entries = vectors.astype(kind), entries.astype(kind)
    lengths, entry_lengths = (vectors * vectors).sum(axis=1), (entries * entries).sum(axis=1)
    nearest, error = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    order = np.argsort(first, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(first[order])) + 1) if len(order) else []:
        needed = np.flatnonzero(open_pairs[group].any(axis=0))
        measured = entry_lengths[needed] - 2 * (vectors[group] @ entries[needed].T)
        best = measured.argmin(axis=1)
        nearest[group] = needed[best]
        error[group] = lengths[group] + measured[np.arange(len(group)), best]
    return nearest, error
