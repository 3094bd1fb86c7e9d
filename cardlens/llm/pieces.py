"""Pre-tokenisation shared by the byte-pair tokenizers: texts cut into pieces, ids packed.

A tokenizer never merges across the pieces that its pattern cuts out of a text, so each distinct
piece is encoded once and then looked up. Ids are packed as little-endian unsigned 32-bit
integers, so the ids of a text are the joined bytes of its pieces.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable

#: A text without these characters is cut by Python's `re` exactly as the tokenizers library does
#: it: control characters, dotted capital I and everything after the Latin letters.
NOT_LATIN = re.compile("[^\t-\r -įı-ɏ]")


def latin_pattern(pattern: str) -> re.Pattern[str]:
    """The pattern with \\p{L} and \\p{N}, within brackets, spelled out for Latin text."""
    for kind in "LN":
        own = [c for c in map(chr, range(0x250)) if unicodedata.category(c)[0] == kind]
        pattern = pattern.replace(rf"\p{{{kind}}}", "".join(own))
    return re.compile(pattern)


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


def spelled(piece: str) -> str:
    """The piece in the alphabet of a byte-level vocabulary, one character a byte."""
    if piece.isascii() and piece.isprintable():
        return piece.replace(" ", BYTE_CHARACTERS[32])
    return piece.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)


class PieceIds(dict[str, bytes]):
    """Packed ids by piece, filled as pieces turn up.

    Once full, it starts anew and takes back from the older pieces those that turn up again, so
    memory is bounded and frequent pieces stay.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], size: int):
        """`size` is the number of pieces that fill it; each takes about 200 bytes."""
        super().__init__()
        self._encode = encode
        self._size = size
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        packed = self._older.get(piece)
        if packed is None:
            packed = array("I", self._encode(piece)).tobytes()
        self[piece] = packed
        return packed
