"""Token ids of whole texts from a byte-level BPE tokenizer file.

Texts repeat their words, so the ``tokenizers`` library encodes each piece of
white space plus word once and a bounded cache answers the rest. The byte-level
split never joins a word to the white space or punctuation after it, so the ids
of the pieces in a row are the ids of the text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Unicode's white space, as the tokenizer's own split pattern takes it.
WHITE_SPACE = r" \t\n\v\f\r\x85\xa0  -     　"
#: A plain word, else all up to the next white space: neither shares a token with what follows.
PIECE = re.compile(
    rf"[{WHITE_SPACE}]*[A-Za-zÀ-ÖØ-öø-ÿ]++(?!\w)|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
)


#: A word that the tokenizer's split pattern leaves whole.
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
LONGEST = 64  # characters of a piece that is remembered


def byte_characters() -> dict[int, int]:
    """The character by which a byte-level vocabulary writes each byte: printable ones as they are, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {byte: 256 + i for i, byte in enumerate(others)}


class ByteBpe:
    """Encodes texts to ids of the NumPy type ``kind``, without special tokens around them.

    The cache holds up to ``cache_size`` pieces of at most ``LONGEST`` characters.
    """

    def __init__(self, path: str, kind: str, cache_size: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.characters = byte_characters()
        self.kind, self.cache_size = kind, cache_size
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. What the cache lacks goes to the library, each piece once."""
        cut = [PIECE.findall(text) for text in texts]
        lacking = set().union(*cut).difference(self.cache)
        room = self.cache_size - len(self.cache)
        self.cache.update(self._encode_pieces(lacking))
        encoded = [b"".join(map(self.cache.__getitem__, pieces)) for pieces in cut]
        for place, piece in enumerate(lacking):
            if place >= room or len(piece) > LONGEST:
                del self.cache[piece]
        return encoded

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Plain words need no splitting and go straight to the tokenizer's merges."""
        out, others = {}, []
        for piece in pieces:
            if PLAIN_WORD.fullmatch(piece):
                tokens = self.merge(piece.encode().decode("latin-1").translate(self.characters))
                out[piece] = np.array([token.id for token in tokens], self.kind).tobytes()
            else:
                others.append(piece)
        encoded = self.tokenizer.encode_batch(others, add_special_tokens=False)
        return out | {piece: np.array(e.ids, self.kind).tobytes() for piece, e in zip(others, encoded)}


@lru_cache(maxsize=1)
def byte_bpe(path: str, kind: str = "<u4") -> ByteBpe:
    """The encoder of a Python worker, loaded once."""
    return ByteBpe(path, kind)
