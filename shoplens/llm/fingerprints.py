"""SimHash fingerprints: 64 bits that differ little between texts that differ little."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from shoplens.llm.batches import slices, texts

#: Row v holds the bits of byte v, lowest first.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
PLACE_OF_BYTE = 256 * np.arange(8)


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case. A bit is 1 if more than half of the
    shingles' XXH64 hashes have it; repeated shingles count each time. A text of fewer words is one
    shingle, and a text without words has fingerprint 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = [0, *(ends[:-words] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[min(words, len(parts)) - 1 :].tolist())]
    places = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + PLACE_OF_BYTE
    ones = np.einsum("bv,vi->bi", np.bincount(places.ravel(), minlength=2048).reshape(8, 256), BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(batches: Iterator[pa.RecordBatch], words: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Each row's ``doc_id`` and the ``fingerprint`` of its text."""
    for batch in slices(batches):
        prints = pa.array([fingerprint(text, words, seed) for text in texts(batch)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])
