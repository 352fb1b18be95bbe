"""Simple-8b coding of unsigned ids in 64-bit words.

The top four bits of a word are its selector: how many ids the word holds and
in how many bits each. Ids of 60 bits and more stand in a separate list, and a
word with the escape selector holds their place in it. Every block of
``BLOCK`` ids starts a new word, so a reader can start at any block, and all
words of all blocks are packed and unpacked together with array operations.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
ESCAPE = 15
BLOCK = 240


def _widths(ids: np.ndarray) -> np.ndarray:
    """Bits that each id needs, at least 1, at most 64."""
    if len(ids) and ids.max() < 2**53:  # exact as floating-point numbers, whose exponents tell the width
        return np.maximum(np.frexp(ids.astype(np.float64))[1], 1).astype(np.uint8)
    width = np.ones(len(ids), np.uint8)
    for bits in range(1, 64):
        wider = ids >> np.uint64(bits) != 0
        if not wider.any():
            break
        width += wider
    return width


def _selectors(width: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For each place, the densest selector of a word that starts there. left: ids to the block's end."""
    n = len(width)
    best = np.full(n, ESCAPE, np.uint8)
    best[width <= 60] = 13
    widest, held = width, 1  # of the ``held`` ids from each place on
    for selector in range(12, -1, -1):
        count = int(COUNTS[selector])
        while held < count:
            step = min(held, count - held)
            if n <= held + step - 1:
                return best
            widest = np.maximum(widest[: n - held - step + 1], widest[step : n - held + 1])
            held += step
        fits = (widest <= 60 // count) & (left[: len(widest)] >= count)
        best[: len(widest)][fits] = selector
    return best


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack several lists of ids (one after another in ``ids``; ``lengths`` of each).

    Returns the words, the number of words of each list, the first word of
    each block within its list, the number of blocks of each list, and the
    ids that are too large for a word (places count within all of ``ids``).
    """
    ids = np.asarray(ids, np.uint64)
    lengths = np.asarray(lengths, np.int64)
    blocks = -(-lengths // BLOCK)
    list_of = np.repeat(np.arange(len(lengths)), blocks)
    nth = np.arange(len(list_of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = (np.cumsum(lengths) - lengths)[list_of] + nth * BLOCK
    end = np.minimum(start + BLOCK, np.cumsum(lengths)[list_of])
    left = (np.repeat(end, end - start) - np.arange(len(ids))).astype(np.uint8)
    selector = _selectors(_widths(ids), left)

    # All blocks advance together, one word at a time.
    places, owners, turns = [], [], []
    at, live, turn = start.copy(), np.arange(len(start)), 0
    while len(live):
        here = at[live]
        places.append(here)
        owners.append(live)
        turns.append(np.full(len(live), turn))
        at[live] = here + COUNTS[selector[here]]
        live = live[at[live] < end[live]]
        turn += 1
    none = np.zeros(0, np.int64)
    place, owner, turn = (np.concatenate(x) if x else none for x in (places, owners, turns))
    per_block = np.bincount(owner, minlength=len(start))
    first = np.cumsum(per_block) - per_block
    begin = np.empty(len(place), np.int64)
    begin[first[owner] + turn] = place

    chosen = selector[begin] if len(begin) else np.zeros(0, np.uint8)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        own, count = np.flatnonzero(chosen == s), int(COUNTS[s])
        if s == ESCAPE:
            words[own] |= np.arange(len(own), dtype=np.uint64)
            continue
        for j in range(count):
            words[own] |= ids[begin[own] + j] << np.uint64(j * (60 // count))
    escaped = ids[begin[chosen == ESCAPE]]
    per_list = np.bincount(list_of, weights=per_block, minlength=len(lengths)).astype(np.int64)
    within = first - (np.cumsum(per_list) - per_list)[list_of]
    return words, per_list, within, blocks, escaped


def unpack(words: np.ndarray, escaped: np.ndarray | None = None) -> np.ndarray:
    """All ids of the words, in order."""
    chosen = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[chosen]
    to = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(chosen):
        own, count = np.flatnonzero(chosen == s), int(COUNTS[s])
        if s == ESCAPE:
            ids[to[own]] = escaped[(words[own] & np.uint64(2**60 - 1)).astype(np.int64)]
            continue
        width = 60 // count
        for j in range(count):
            ids[to[own] + j] = words[own] >> np.uint64(j * width) & np.uint64(2**width - 1)
    return ids
