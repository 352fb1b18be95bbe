"""Restore words written to slip past a filter.

A writer's word passes a noisy channel: letters become digits or signs, are
repeated, or are set apart. Each written character has a few readings with a
cost, and the cheapest path through them under a character language model is
the restored word.
"""

from __future__ import annotations

import re
import string

import numpy as np

#: Signs that stand for letters.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c",
}
SWAP_COST, DROP_COST, REPEAT_COST = 1.0, 0.5, 0.5
#: Cost of taking a letter written twice for one; a third and more cost REPEAT_COST.
DOUBLE_COST = 2.0
#: Cost of taking these signs for punctuation at either end of a word, where they hardly stand otherwise.
UNUSUAL_MARKS, UNUSUAL_COST = "$@", 3.0
#: Readings kept for each state of the lattice, and for a whole word.
KEPT, READINGS = 4, 8

_MARKS = string.punctuation + "¡¿«»“”„…"
PLAIN_MARKS = "".join(c for c in _MARKS if c not in LOOKALIKES)
_SET_APART = rf"[{re.escape(_MARKS)}]*+(?!\S)"
#: Three or more characters set apart by spaces; each may be repeated, and marks may follow it.
SPACED_OUT = re.compile(rf"(?<!\S)(\S)\1*+{_SET_APART}(?:\s++(\S)\2*+{_SET_APART}){{2,}}")
_REPEATED = re.compile(r"(.)\1+")

#: Character classes of the language model: 0 for what stands between words, a to z, and other letters.
CLASSES = 28
_CLASS_OF_BYTE = np.array(
    [ord(chr(b).lower()) - 96 if chr(b).isalpha() and b < 128 else 27 if b >= 128 else 0 for b in range(256)], np.int32
)


def trigram_counts(texts: list[str]) -> np.ndarray:
    """How often each three character classes follow each other in the texts."""
    classes = _CLASS_OF_BYTE[np.frombuffer("\n".join(["", *texts, ""]).encode("utf-8", "surrogatepass"), np.uint8)]
    if len(classes) < 3:
        return np.zeros(CLASSES**3, np.int64)
    return np.bincount((classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:], minlength=CLASSES**3)


def trigram_costs(counts: np.ndarray) -> np.ndarray:
    """Cost (negative log probability) of a class after the two before it, smoothed by shorter contexts."""
    c3 = counts.reshape(CLASSES, CLASSES, CLASSES).astype(float)
    c2, c1 = c3.sum(axis=0), c3.sum(axis=(0, 1))
    p1 = (c1 + 1) / (c1.sum() + CLASSES)
    p2 = (c2 + 5 * p1) / (c2.sum(axis=1, keepdims=True) + 5)
    return -np.log((c3 + 5 * p2) / (c3.sum(axis=2, keepdims=True) + 5))


def _class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def restore(word: str, costs: np.ndarray) -> str:
    """The likeliest reading of a lower-case word: its letters, without marks around it."""
    return readings(word, costs)[0]


def squeezed(word: str) -> str:
    """The word with every repeated letter once; all readings of a plain word share it."""
    return _REPEATED.sub(r"\1", word)


def readings(written: str, costs: np.ndarray) -> list[str]:
    """What a lower-case word can stand for, the likeliest reading first.

    In letters set apart by spaces, every space is a gap within a word or the
    end of one, so a reading can have several words. Look-alikes at either end
    are letters or punctuation.
    """
    written = written.strip(PLAIN_MARKS)
    if written.isalpha() and not _REPEATED.search(written) or not any(c.isalpha() for c in written):
        return [written.strip(_MARKS)]
    first, last = len(written) - len(written.lstrip(_MARKS)), len(written.rstrip(_MARKS))
    flat = memoryview(np.ascontiguousarray(costs, np.float64)).cast("B").cast("d")
    # For each last two classes, the cheapest paths: by a hash of what was read, its cost and its letters as a linked list.
    paths: dict[int, dict[int, tuple[float, tuple | None]]] = {0: {0: (0.0, None)}}
    for place, sign in enumerate(written):
        plain = sign.isalpha()
        options = [(c, _class(c), 0.0 if plain else SWAP_COST) for c in (sign if plain else LOOKALIKES.get(sign, ""))]
        dropped = None
        if sign.isspace():
            options, dropped = [(" ", 0, 0.0)], 0.0
        elif not options:
            dropped = DROP_COST
        elif not plain and sign in _MARKS and not first <= place < last:
            dropped = UNUSUAL_COST if sign in UNUSUAL_MARKS else DROP_COST
        repeated = REPEAT_COST if written[max(0, place - 2) : place] == sign * 2 else DOUBLE_COST
        following: dict[int, dict[int, tuple[float, tuple | None]]] = {}

        def offer(state: int, key: int, cost: float, read: tuple | None) -> None:
            held = following.setdefault(state, {})
            if key not in held or cost < held[key][0]:
                held[key] = cost, read

        for state, held in paths.items():
            for key, (cost, read) in held.items():
                for letter, c, swap in options:
                    offer(state % CLASSES * CLASSES + c, hash((key, letter)), cost + flat[state * CLASSES + c] + swap, (read, letter))
                    if read and read[1] == letter:
                        offer(state, key, cost + repeated + swap, read)
                if dropped is not None:
                    offer(state, key, cost + dropped, read)
        for state, held in following.items():
            if len(held) > KEPT:
                following[state] = dict(sorted(held.items(), key=lambda path: path[1][0])[:KEPT])
        paths = following
    ends = [(cost + flat[state * CLASSES], read) for state, held in paths.items() for cost, read in held.values()]
    return [_spelled(read) for _, read in sorted(ends, key=lambda end: end[0])[:READINGS]]


def _spelled(read: tuple | None) -> str:
    letters = []
    while read:
        read, letter = read
        letters.append(letter)
    return "".join(reversed(letters))
