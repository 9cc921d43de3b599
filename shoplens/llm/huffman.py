"""Canonical Huffman codes of limited length, written and read with array operations."""

from __future__ import annotations

import numpy as np

#: Every so many ids a block notes its bit position, so that all stretches decode side by side.
STRETCH = 128


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """The code length of each symbol (0 if its count is 0): the shortest total with no code over ``limit`` bits.

    Package-merge (Larmore and Hirschberg, 1990): in each round the symbols are merged with the pairs
    of the round before; a symbol gets one bit for each round in which it is among the chosen.
    """
    symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) > 1 << limit:
        raise ValueError(f"{len(symbols)} symbols do not fit codes of {limit} bits")
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(float)
    rounds, pairs = [], weights[:0]
    for _ in range(limit):
        merged = np.concatenate([weights, pairs])
        order = np.argsort(merged, kind="stable")
        rounds.append(order < len(weights))
        merged = merged[order]
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(symbols) - 2
    for is_symbol in reversed(rounds):
        own = int(is_symbol[:chosen].sum())
        lengths[symbols[:own]] += 1
        chosen = 2 * (chosen - own)
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: counted up by length, then by symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.uint64(1) << (np.uint64(63) - lengths[order].astype(np.uint64))
    out = np.zeros(len(lengths), np.uint64)
    out[order] = (np.cumsum(spans) - spans) >> (np.uint64(63) - lengths[order].astype(np.uint64))
    return out


class Coder:
    """Encodes and decodes blocks of ids with one code, known from its lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.codes = lengths.astype(np.int64), codes(lengths)
        self.width = max(1, int(lengths.max(initial=1)))
        used = np.flatnonzero(lengths)
        used = used[np.argsort(self.codes[used] << (self.width - self.lengths[used]).astype(np.uint64), kind="stable")]
        self.symbol_at = np.repeat(used, 1 << (self.width - self.lengths[used]))  # by the next ``width`` bits

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, first bit highest, and the bit position of every ``STRETCH``-th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        words = np.zeros(int(ends[-1] if len(ends) else 0) // 64 + 2, np.uint64)
        word, room = starts >> 6, 64 - (starts & 63) - sizes
        code = self.codes[ids]
        inside = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.add.reduceat(inside, first)
        over = np.flatnonzero(room < 0)  # at most one code goes on in each next word
        words[word[over] + 1] += code[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes(), starts[::STRETCH]

    def decode(self, bits: bytes, stretches: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block: one table look-up for each id, in all stretches at once."""
        raw = np.frombuffer(bits, np.uint8).astype(np.int64)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]  # 32 bits from each byte on
        at, mask = stretches.astype(np.int64), (1 << self.width) - 1
        out = np.zeros((len(at), STRETCH), np.int64)
        for i in range(STRETCH):
            if i == count - (len(at) - 1) * STRETCH:
                at = at[:-1]  # the last stretch is shorter
            if not len(at):
                break
            out[: len(at), i] = ids = self.symbol_at[windows[at >> 3] >> (32 - self.width - (at & 7)) & mask]
            at = at + self.lengths[ids]
        return out.ravel()[:count]
