"""Counts the phrases of a text stream in bounded memory.

The words of a language get ids as they turn up. A shallow trie leads from the digits
of a phrase's first word id to a hash container, which bursts into children when it
grows. When all containers together hold too much, the largest subtrees leave as runs
sorted by phrase, to be merged with those of other tasks.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
#: Whatever ends a piece of text becomes a line break, and a tab a space.
PLAIN = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
DIGIT = 4  # bits of a word id that one level of the trie looks at
DEPTH = 3
BURST = 1 << 18  # phrases in a container
PART = 1 << 16  # phrases in a part of a run
LOW = (1 << 32) - 1


def stretches(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in stretches of about ``size`` bytes that end where a piece ends."""
    start = 0
    while start < len(text):
        end = text.rfind(b"\n", start, start + size) + 1 or text.find(b"\n", start + size) + 1 or len(text)
        yield text[start:end]
        start = end


def words_of(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words of ``text`` and the number of the piece that each lies in. Pieces end at line breaks."""
    raw = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    ends_piece = raw == 10
    in_word = ~(ends_piece | (raw == 32))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw[in_word])]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers), np.searchsorted(np.flatnonzero(ends_piece), starts)


class Container:
    """Phrases with their counts, or children by the next digit of the first word's id."""

    def __init__(self, depth: int = 0):
        self.depth, self.parts, self.size = depth, [], 0
        self.children: list[Container] = []

    def add(self, phrases: pa.Table) -> None:
        """Take in phrases: ``head`` holds the ids of the first two words, ``tail`` of the others."""
        if self.children:
            self._pass_on(phrases)
            return
        self.parts.append(phrases)
        self.size += len(phrases)
        if self.size > BURST:
            self._combine()
            if self.size > BURST // 2 and self.depth < DEPTH:
                whole, self.parts = self.parts[0], []
                self.children = [Container(self.depth + 1) for _ in range(1 << DIGIT)]
                self._pass_on(whole)

    def _combine(self) -> None:
        together = pa.concat_tables(self.parts).group_by(["head", "tail"], use_threads=False)
        self.parts = [together.aggregate([("count", "sum")]).rename_columns(["head", "tail", "count"])]
        self.size = len(self.parts[0])

    def _pass_on(self, phrases: pa.Table) -> None:
        digit = phrases["head"].to_numpy() >> 32 + DIGIT * self.depth & (1 << DIGIT) - 1
        order = np.argsort(digit.astype(np.uint8), kind="stable")
        ordered = phrases.take(order)
        ends = np.cumsum(np.bincount(digit, minlength=1 << DIGIT)).tolist()
        for child, start, end in zip(self.children, [0, *ends], ends):
            if end > start:
                child.add(ordered.slice(start, end - start))
        self.size = sum(child.size for child in self.children)

    def take_all(self) -> Iterator[pa.Table]:
        """Empty the subtree, container by container."""
        for child in self.children:
            yield from child.take_all()
        if self.parts:
            self._combine()
            yield self.parts[0]
        self.parts, self.children, self.size = [], [], 0


class PhraseTrie:
    """The phrases of up to four words of one language."""

    def __init__(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.hashes = array("q", [0])
        self.root = Container()
        self.words = self.word_bytes = 0

    @property
    def size(self) -> int:
        return self.root.size

    def add(self, text: bytes) -> None:
        """Count the phrases of a text in which only line breaks end a piece."""
        words, piece = words_of(text)
        if not len(words):
            return
        self.words += len(words)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.ids]
        self.ids.update(zip(new, range(len(self.ids) + 1, len(self.ids) + len(new) + 1)))
        self.hashes.extend(map(crc32, new))
        self.word_bytes += sum(map(len, new))
        ids = np.fromiter(map(self.ids.__getitem__, distinct), np.int64, len(distinct))
        word = np.append(ids[coded.indices.to_numpy()], [0, 0, 0])
        piece = np.append(piece, [-1, -1, -1])
        count = len(words)
        second, third, fourth = (np.where(piece[n : n + count] == piece[:count], word[n : n + count], 0) for n in (1, 2, 3))
        one = word[:count] << 32
        two, three = one | second, third << 32
        heads = [one, two[second > 0], two[third > 0], two[fourth > 0]]
        tails = [np.zeros(count + len(heads[1]), np.int64), three[third > 0], (three | fourth)[fourth > 0]]
        head, tail = np.concatenate(heads), np.concatenate(tails)
        self.root.add(pa.table({"head": head, "tail": tail, "count": np.ones(len(head), np.int64)}))

    def spill(self, buckets: int, keep: int = 0) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """A run of the largest subtrees, so that at most ``keep`` phrases are left.

        The run is sorted by bucket and then by the ids of the first words, which lets it compress well.
        It comes in parts of one bucket each: its number, phrases and their counts. The bucket follows
        from the first two words, so that it is the same in every task.
        """
        vocabulary = pa.array([b"", *self.ids], pa.binary())
        hashes = np.array(self.hashes)
        subtrees = sorted(self.root.children or [self.root], key=lambda subtree: subtree.size)
        taken = []
        while self.root.size > keep:
            subtree = subtrees.pop()
            self.root.size -= subtree.size
            taken += subtree.take_all()
        if not self.root.size:
            self.ids, self.hashes, self.word_bytes, self.root = {}, array("q", [0]), 0, Container()
        if not taken:
            return
        head, tail, count = (column.to_numpy() for column in pa.concat_tables(taken).columns)
        ids = np.array([head >> 32, head & LOW, tail >> 32, tail & LOW])
        bucket = (hashes[ids[0]] + 31 * hashes[ids[1]]) % buckets
        width = len(vocabulary).bit_length()
        spare = 63 - buckets.bit_length() - 2 * width  # bits for the third word
        order = np.argsort(((bucket << width | ids[0]) << width | ids[1]) << spare | ids[2] >> max(width - spare, 0))
        ids, count, bucket = ids[:, order], count[order], bucket[order]
        ends = (np.flatnonzero(np.diff(bucket, append=-1)) + 1).tolist()
        for start, end in zip([0, *ends], ends):
            for at in range(start, end, PART):
                part = slice(at, min(at + PART, end))
                words = [vocabulary.take(pa.array(column, mask=column == 0)) for column in ids[:, part]]
                phrases = pc.binary_join_element_wise(*words, b" ", null_handling="skip")
                yield int(bucket[at]), phrases, count[part]
