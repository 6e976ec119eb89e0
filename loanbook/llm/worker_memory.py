"""What a Python worker keeps from one slice of texts to the next, and from task to task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_tables: dict[tuple, Any] = {}


def kept(key: tuple, make: Callable[[], Any]) -> Any:
    """The worker's table for ``key``, made once; see :func:`release_others`."""
    if key not in _tables:
        _tables[key] = make()
    return _tables[key]


def release_others(key: tuple | None) -> None:
    """Drop the tables of operators that ran in this worker before, so that their memory is free for this one."""
    for other in [*_tables]:
        if other != key:
            del _tables[other]


def return_unused() -> None:
    """Give memory that Arrow has freed, but holds for later, back to the system.

    Workers live on between tasks, beside the executor's own memory.
    """
    pa.default_memory_pool().release_unused()


class WordMemory:
    """Remembers what was found for words: those of the last slice, and up to ``most`` that came in two slices running.

    Most words of a corpus are rare; the ones worth keeping show themselves by coming again.
    """

    def __init__(self, most: int = 300_000):
        self.most = most
        self.lasting: dict[str, Any] = {}
        self.last: dict[str, Any] = {}

    def look_up(self, words: list[str], find: Callable[[list[str]], list[Any]]) -> list[Any]:
        """The values of distinct ``words``; ``find`` gives those of words not remembered."""
        lasting, last = self.lasting, self.last
        values = [lasting.get(w) for w in words]
        new = []
        for i, value in enumerate(values):
            if value is None:
                word = words[i]
                value = values[i] = last.get(word)
                if value is None:
                    new.append(i)
                elif len(lasting) < self.most:
                    lasting[word] = value
        fresh = [words[i] for i in new]
        found = find(fresh)
        for i, value in zip(new, found):
            values[i] = value
        self.last = dict(zip(fresh, found))
        return values
