"""What a worker process remembers from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable

_held: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], object]) -> object:
    """What ``make`` returned when this key was first asked for, until another key is.

    Jobs that follow one another share worker processes, so each process holds the words of one job only.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
