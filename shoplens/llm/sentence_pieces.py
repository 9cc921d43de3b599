"""Encoding and decoding with merge-type SentencePiece vocabularies.

The encoder keeps an agenda of adjacent symbol pairs that form a piece of the
vocabulary and always joins the pair with the best score, the leftmost first.
No piece of such a vocabulary goes on from a word into the punctuation or space
after it, so words are encoded on their own and remembered. The new words of a
batch are merged side by side; very long ones, those after several spaces and
those with characters beyond the vocabulary are merged alone. Each Arrow batch is checked against the
``sentencepiece`` library: should a text ever differ, the library's ids stand and
the row says so.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections import ChainMap
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from shoplens.llm.batches import id_and_text, slices, texts

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Spaces and a plain word, or punctuation, or else all up to the next space.
WORD = re.compile(rf"{SPACE}*+(?:[{LETTERS}]++(?!\w)|[^\w{SPACE}]++(?!_)|[^{SPACE}]+)|{SPACE}+")
#: Where ``WORD`` may cut a text: no piece may hold such a place.
CUT = re.compile(rf"[^{SPACE}]{SPACE}|[{LETTERS}]\W|[^\w{SPACE}][^\W_]")
LONGEST = 24  # characters of a word that is merged beside others


class MergeEncoder:
    def __init__(self, path: str, cache_size: int = 300_000):
        self.library = SentencePieceProcessor(model_file=path)
        model = self.library
        plain = [
            i
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        self.pieces = {model.id_to_piece(i): (-model.get_score(i), i) for i in plain}
        if any(map(CUT.search, self.pieces)):
            raise ValueError("pieces of this vocabulary reach across words")
        self.bytes = {i: model.piece_to_id(f"<0x{i:02X}>") for i in range(256)}
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size
        self._rank_pieces()

    def _rank_pieces(self) -> None:
        """Number the pieces by score, and list which two make which: ``makes`` for the sorted keys ``pairs``."""
        ranked = sorted(self.pieces, key=self.pieces.__getitem__)
        rank = {piece: i for i, piece in enumerate(ranked)}
        self.none = len(ranked)
        self.known = {piece for piece in ranked if len(piece) == 1}
        self.ids = np.array([self.pieces[piece][1] for piece in ranked], "<i4")
        self.rank_of_character = np.full(sys.maxunicode + 1, self.none)
        for character in self.known:
            self.rank_of_character[ord(character)] = rank[character]
        pairs = {
            rank[piece[:i]] * (self.none + 1) + rank[piece[i:]]: rank[piece]
            for piece in ranked
            for i in range(1, len(piece))
            if piece[:i] in rank and piece[i:] in rank
        }
        self.pairs = np.array([*sorted(pairs), (self.none + 1) ** 2])
        self.makes = np.array([*(pairs[pair] for pair in sorted(pairs)), self.none])
        # Among equal scores the leftmost pair comes first, which ranks cannot tell. Runs of spaces have such scores.
        scores = [self.pieces[piece][0] for piece in ranked if len(piece) > 1 and 2 * SPACE not in piece]
        self.side_by_side = len(set(scores)) == len(scores)

    def encode(self, rows: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        cut = [WORD.findall(self.library.normalize(text)) for text in rows]
        new = self._merge_words(set().union(*cut).difference(self.cache))
        if len(self.cache) < self.cache_size:
            self.cache.update(new)
            find = self.cache.__getitem__
        else:
            find = ChainMap(new, self.cache).__getitem__ if new else self.cache.__getitem__
        return [b"".join(map(find, words)) for words in cut]

    def _merge_words(self, words: set[str]) -> dict[str, bytes]:
        out, plain = {}, []
        for word in words:
            if self.side_by_side and len(word) <= LONGEST and 2 * SPACE not in word and self.known.issuperset(word):
                plain.append(word)
            else:
                out[word] = np.fromiter(self.merge(word), "<i4").tobytes()
        plain.sort(key=len)
        for i in range(0, len(plain), 4096):
            out |= self.merge_side_by_side(plain[i : i + 4096])
        return out

    def _made_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.makes[at], self.none)

    def merge_side_by_side(self, words: list[str]) -> dict[str, bytes]:
        """Join the best pair of each word, then the next best, in all words at once.

        Every word has a row of symbols with an empty place at both ends. The agenda holds, for each
        symbol, the piece that it makes with the one after it.
        """
        letters = np.array(words).view(np.uint32).reshape(len(words), -1)
        symbols = np.pad(self.rank_of_character[letters], ((0, 0), (1, 1)), constant_values=self.none).ravel()
        width, place = letters.shape[1] + 2, np.arange(len(symbols))
        before, after = place - 1, place + 1
        agenda = np.append(self._made_of(symbols[:-1], symbols[1:]), self.none)
        open_ = np.arange(len(words))
        while len(open_):
            left = open_ * width + agenda.reshape(-1, width)[open_].argmin(axis=1)
            more = agenda[left] < self.none
            open_, left = open_[more], left[more]
            right = after[left]
            symbols[left], symbols[right], agenda[right] = agenda[left], self.none, self.none
            after[left] = after[right]
            before[after[left]] = left
            agenda[left] = self._made_of(symbols[left], symbols[after[left]])
            agenda[before[left]] = self._made_of(symbols[before[left]], symbols[left])
        used = symbols < self.none
        ids = self.ids[symbols[used]].tobytes()
        ends = 4 * np.cumsum(used.reshape(-1, width).sum(axis=1))
        return {word: ids[a:b] for word, a, b in zip(words, [0, *ends.tolist()], ends.tolist())}

    def merge(self, word: str) -> Iterator[int]:
        """Join pairs in the order of their scores until no two neighbours form a piece."""
        symbols = list(word)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, str]] = []

        def propose(left: int) -> None:
            if left >= 0 and after[left] < len(symbols):
                pair = symbols[left] + symbols[after[left]]
                if pair in self.pieces:
                    heapq.heappush(agenda, (self.pieces[pair][0], left, pair))

        for left in range(len(symbols) - 1):
            propose(left)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right == len(symbols) or symbols[left] + symbols[right] != pair:
                continue  # one of the two was joined with another meanwhile
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[right] < len(symbols):
                before[after[right]] = left
            propose(before[left])
            propose(left)
        for symbol in filter(None, symbols):
            if symbol in self.pieces:
                yield self.pieces[symbol][1]
            else:
                yield from (self.bytes[byte] for byte in symbol.encode())


@lru_cache(maxsize=1)
def merge_encoder(path: str) -> MergeEncoder:
    return MergeEncoder(path)


def _encode(batches: Iterator[pa.RecordBatch], model: str, schema: StructType) -> Iterator[pa.RecordBatch]:
    encoder = merge_encoder(model)
    for batch in slices(batches, size=1 << 20):
        rows = texts(batch)
        raw, expected = encoder.encode(rows), encoder.library.encode(rows, num_threads=1)
        found = [np.frombuffer(ids, "<i4").tolist() for ids in raw]
        differs = [a != b for a, b in zip(found, expected)]
        for i in np.flatnonzero(differs).tolist():
            found[i], raw[i] = expected[i], np.array(expected[i], "<i4").tobytes()
        offsets = np.cumsum([0, *map(len, found)])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(raw), "<i4")))
        decoded = pa.array(encoder.library.decode(found, num_threads=1), pa.string())
        columns = [batch.column("doc_id"), ids, decoded, pa.array(differs)]
        arrow = to_arrow_schema(schema)
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, decoded, corrected`` for each row of ``docs``.

    ``ids`` has no begin or end ids, ``decoded`` is the text that they stand for, and ``corrected`` says
    that the library's ids replaced others. A null text counts as empty and has no ids; repeated rows
    each get their row; columns beside ``doc_id`` and ``text`` are not read.
    """
    schema = StructType(
        [
            docs.schema["doc_id"],
            StructField("ids", ArrayType(IntegerType())),
            StructField("decoded", StringType()),
            StructField("corrected", BooleanType()),
        ]
    )
    return id_and_text(docs).mapInArrow(partial(_encode, model=model, schema=schema), schema)
