"""One deterministic byte automaton for many regular expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_LANES = 4096


class _Nfa:
    """A nondeterministic automaton that reads the matches of its patterns from their last byte to their first."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.step: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.step.append(None)
        return len(self.free) - 1

    def add(self, parsed, at: int, fold: bool = False) -> int:
        """Append a parsed pattern, last element first, after state ``at``; return the state behind it."""
        for op, arg in reversed(list(parsed)):
            kind = str(op)
            if kind in ("LITERAL", "NOT_LITERAL", "IN"):
                target = self.state()
                self.step[at] = (_bytes_of(kind, arg, fold), target)
                at = target
            elif kind == "SUBPATTERN":
                _, on, off, inner = arg
                at = self.add(inner, at, (fold or bool(on & re.IGNORECASE)) and not off & re.IGNORECASE)
            elif kind == "BRANCH":
                end = self.state()
                for option in arg[1]:
                    self.free[at].append(entry := self.state())
                    self.free[self.add(option, entry, fold)].append(end)
                at = end
            elif kind == "MAX_REPEAT":
                low, high, inner = arg
                for _ in range(low):
                    at = self.add(inner, at, fold)
                if str(high) == "MAXREPEAT":
                    self.free[at].append(loop := self.state())
                    self.free[self.add(inner, loop, fold)].append(loop)
                    at = loop
                else:
                    self.free[at].append(end := self.state())
                    for _ in range(high - low):
                        self.free[at := self.add(inner, at, fold)].append(end)
                    at = end
            else:
                raise ValueError(f"a rule may not use {kind}")
            self.free[at].append(after := self.state())
            at = after
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            new = [t for t in self.free[todo.pop()] if t not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)


def _bytes_of(kind: str, arg, fold: bool) -> frozenset[int]:
    out: set[int] = set()
    negate = kind == "NOT_LITERAL"
    for op, value in arg if kind == "IN" else [("LITERAL", arg)]:
        if str(op) == "NEGATE":
            negate = True
        elif str(op) == "LITERAL":
            out.add(value)
        elif str(op) == "RANGE":
            out.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"a rule's character class may not use {op}")
    if out and max(out) > 127:
        raise ValueError("rules are written in ASCII")
    if fold:
        out |= {b ^ 32 for b in out if chr(b).isalpha()}
    return frozenset(set(range(256)) - out if negate else out)


@dataclass(frozen=True)
class Automaton:
    """Transitions as one flat array (state * 256 + byte), and the patterns each state accepts as bits."""

    moves: np.ndarray
    accepts: np.ndarray

    def starts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a match of some pattern begins, ascending, with the patterns' bits.

        The bytes are read once, from last to first, in many equal lanes side
        by side. Every lane assumes that it begins in the initial state. Where
        the lane before it ended in another one, it is read anew until both
        ways meet, which takes about as many bytes as a match needs.
        """
        width = min(_LANES, max(1, len(data) // 64))
        length = -(-len(data) // width)
        lanes = np.zeros(width * length, np.uint8)
        lanes[: len(data)] = data[::-1]
        lanes = np.ascontiguousarray(lanes.reshape(width, length).T)
        path = np.empty((length, width), self.moves.dtype)
        state = np.zeros(width, np.int64)
        for i in range(length):
            path[i] = state = self.moves[state * 256 + lanes[i]]
            state = state.astype(np.int64)
        begin = np.zeros(width, self.moves.dtype)
        while True:
            true = np.concatenate([begin[:1], path[-1, :-1]]) if length else begin
            lane = np.flatnonzero(true != begin)
            if not len(lane):
                break
            begin, state = true, true[lane].astype(np.int64)
            for i in range(length):
                state = self.moves[state * 256 + lanes[i, lane]]
                apart = state != path[i, lane]
                if not apart.any():
                    break
                lane, state = lane[apart], state[apart]
                path[i, lane] = state
                state = state.astype(np.int64)
        bits = self.accepts[path]
        row, column = np.nonzero(bits)
        at = len(data) - 1 - (column * length + row)
        order = np.argsort(at)
        order = order[np.searchsorted(at[order], 0) :]
        return at[order], bits[row, column][order]


def compile_patterns(patterns: Sequence[str]) -> Automaton:
    """Join patterns into one automaton by subset construction, then merge equal states.

    Patterns use literals, classes, groups, alternatives and greedy repeats,
    in ASCII; (?i:...) folds the case of ASCII letters.
    """
    nfa, first, final = _Nfa(), [], {}
    for bit, pattern in enumerate(patterns):
        first.append(start := nfa.state())
        final[nfa.add(re._parser.parse(pattern), start)] = 1 << bit
    # Bytes that no pattern tells apart share a column during construction.
    sets = list(dict.fromkeys(s[0] for s in nfa.step if s))
    signs = {b: tuple(b in s for s in sets) for b in range(256)}
    columns = {sign: i for i, sign in enumerate(dict.fromkeys(signs.values()))}
    sample = {i: next(b for b in range(256) if columns[signs[b]] == i) for i in columns.values()}

    root = nfa.closure(set(first))
    known, todo, rows = {root: 0}, [root], []
    while len(rows) < len(todo):
        here = [nfa.step[s] for s in todo[len(rows)] if nfa.step[s]]
        row = []
        for i in range(len(columns)):
            there = nfa.closure({t for allowed, t in here if sample[i] in allowed}) | root
            if there not in known:
                known[there] = len(todo)
                todo.append(there)
            row.append(known[there])
        rows.append(row)
    moves = np.array(rows)
    accepts = np.array([sum(final.get(s, 0) for s in states) for states in todo])

    label = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([label, label[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == label.max():
            break
        label = finer
    # Number the merged states by first appearance, so that the initial state is 0.
    chosen = np.sort(np.unique(label, return_index=True)[1])
    number = np.empty(len(chosen), np.uint16)
    number[label[chosen]] = np.arange(len(chosen))
    column_of = np.array([columns[signs[b]] for b in range(256)])
    return Automaton(number[label[moves[chosen]]][:, column_of].ravel(), accepts[chosen].astype(np.uint16))
