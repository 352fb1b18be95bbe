"""What a Python worker remembers between texts and tasks, within bounds.

Words repeat, so what was worked out for one is looked up the next time. Spark
reuses its workers for later stages, whose words are treated otherwise. So a
worker keeps the memory of one purpose only, and drops it for the next.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

#: Bytes of words and results that a memory holds before it starts anew.
MOST_BYTES = 64_000_000
#: Bytes taken by an entry besides its word's characters.
ENTRY_BYTES = 150


class Remembered(dict):
    """Results by word; subclasses work out a missing one and ``keep`` it."""

    held = 0

    def __init__(self, most_bytes: int = MOST_BYTES):
        super().__init__()
        self.most_bytes = most_bytes

    def keep(self, word: Any, result: Any) -> Any:
        self.held += ENTRY_BYTES + len(word)
        if self.held > self.most_bytes:
            self.clear()
            self.held = ENTRY_BYTES + len(word)
        self[word] = result
        return result


_kept: dict[Hashable, Any] = {}


def kept_by_worker(purpose: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gave for this purpose, unless the worker served another one since."""
    if purpose not in _kept:
        _kept.clear()
        _kept[purpose] = make()
    return _kept[purpose]
