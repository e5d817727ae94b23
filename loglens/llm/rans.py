"""Static range asymmetric numeral system over integer symbols, many interleaved lanes at a time.

Symbol i of a block belongs to lane i mod n. All lanes take one step together,
which numpy does on whole arrays, and they share one stream of 32-bit words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LOW = np.uint64(1 << 31)  # a lane's state stays in [2^31, 2^63)
_WORD = np.uint64(32)
_LANES = 2048


@dataclass(frozen=True)
class Table:
    """Frequencies of symbols, scaled to a total of 2^bits; ``symbols`` ascend."""

    symbols: np.ndarray
    weights: np.ndarray
    bits: int

    @classmethod
    def of(cls, symbols: np.ndarray, counts: np.ndarray) -> Table:
        """Scale counts so that every symbol that occurs keeps a weight of 1 or more."""
        bits = max(18, int(len(symbols)).bit_length() + 2)
        total = 1 << bits
        weights = np.maximum(1, counts * (total - len(symbols)) // max(1, int(counts.sum()))).astype(np.int64)
        if len(weights):
            weights[np.argmax(weights)] += total - int(weights.sum())
        return cls(symbols, weights, bits)

    def starts(self) -> np.ndarray:
        return np.cumsum(self.weights) - self.weights


def encode(ranks: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray]:
    """Encode symbols, given as positions in the table; return the lanes' states and the words."""
    lanes = min(_LANES, max(1, len(ranks) // 256))
    weight = table.weights.astype(np.uint64)[ranks]
    start = table.starts().astype(np.uint64)[ranks]
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    states = np.full(lanes, _LOW)
    words = []
    for at in reversed(range(0, len(ranks), lanes)):
        f, c = weight[at : at + lanes], start[at : at + lanes]
        x = states[: len(f)]
        full = (x >> room) >= f
        words.append(x[full].astype(np.uint32))  # the low half
        x = np.where(full, x >> _WORD, x)
        q = x // f
        states[: len(f)] = (q << bits) + (x - q * f) + c
    return states, np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)


class Decoder:
    """Decodes any block that was encoded with the table."""

    def __init__(self, table: Table) -> None:
        self.symbols = table.symbols
        self.bits = np.uint64(table.bits)
        self.rank = np.repeat(np.arange(len(table.weights), dtype=np.int64), table.weights)
        self.weight = table.weights.astype(np.uint64)
        self.start = table.starts().astype(np.uint64)

    def decode(self, n: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The ``n`` symbols of a block; raises ValueError if its stream does not end where it began."""
        out, states, used = np.empty(n, np.int64), states.copy(), 0
        mask = np.uint64((1 << int(self.bits)) - 1)
        words = words.astype(np.uint64)
        for at in range(0, n, len(states)):
            x = states[: n - at]
            slot = x & mask
            rank = self.rank[slot]
            out[at : at + len(x)] = rank
            x = self.weight[rank] * (x >> self.bits) + slot - self.start[rank]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[used : used + len(low)]
            used += len(low)
            states[: len(x)] = x
        if used != len(words) or (states != _LOW).any():
            raise ValueError("the block is damaged")
        return self.symbols[out]
