"""Keys under which nearby fingerprints meet, from the perfect binary Golay code.

Every 23-bit word is within three bits of exactly one of the code's 4,096
codewords. A fingerprint is cut into three segments, each a word of the code
with a leading 0 or two. Halfway between two fingerprints that differ in up to
four bits lies a third that both reach by flipping up to two. Two flips leave at
least one of three segments as it is, so few combinations of neighbours arise:
a fingerprint's keys are the triples of codeword indices that its segments decode
to with no, one or two bits flipped. Fingerprints in reach of each other share
such a triple for certain, others hardly ever: a triple has 36 bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product

import numpy as np

GENERATOR = 0b101011100011  # of the cyclic (23, 12) Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width


@lru_cache(maxsize=1)
def nearest_codeword() -> np.ndarray:
    """For each 23-bit word the index of the codeword within three bits of it."""
    codewords = np.zeros(4096, np.int64)
    for bit in range(12):
        codewords ^= np.where(np.arange(4096) >> bit & 1, GENERATOR << bit, 0)
    errors = [sum(1 << bit for bit in bits) for size in range(4) for bits in combinations(range(23), size)]
    nearest = np.zeros(1 << 23, np.uint16)
    for error in errors:
        nearest[codewords ^ error] = np.arange(4096)
    return nearest


def keys(fingerprints: np.ndarray, distance: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` arrays: fingerprints at most ``distance`` bits apart (up to 4) share a key."""
    if not 0 <= distance <= 4:
        raise ValueError("the keys cover distances from 0 to 4")
    values, flips = fingerprints.astype("<i8").view("<u8"), (distance + 1) // 2
    indices: list[list[np.ndarray]] = []  # of each segment, by the number of flipped bits
    for first, width in SEGMENTS:
        word = (values >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        masks = [[sum(1 << bit for bit in bits) for bits in combinations(range(width), n)] for n in range(flips + 1)]
        indices.append([nearest_codeword()[word[:, None] ^ np.array(mask)].astype(np.int64) for mask in masks])
    triples = []
    for i, j, k in product(range(flips + 1), repeat=3):
        if i + j + k <= flips:
            a, b, c = indices[0][i], indices[1][j], indices[2][k]
            both = a[:, :, None] << 24 | b[:, None, :] << 12
            triples.append((both[:, :, :, None] | c[:, None, None, :]).reshape(len(values), -1))
    found = np.sort(np.concatenate(triples, axis=1), axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new]
