"""Split texts into the pieces a tokenizer merges separately, and remember their ids.

A byte-pair tokenizer never merges across the pieces its split pattern finds, so
a piece has the same ids wherever it stands.  Running text repeats most of its
pieces; ``PieceCoder`` encodes each new piece once and looks up the others, and
``KnownPieces`` does so in the same pass where pieces are encoded one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import regex

SPLIT_PATTERN = r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PATTERN = r"""\p{L}+|'(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]+"""

# Latin-1 members of the Unicode classes in the patterns above.
LATIN_CLASSES = {
    r"\p{L}": "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff",
    r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe",
    r"\s": "\t-\r \x85\xa0",
}

SEGMENT_CHARS = 1 << 19
_SAFE_CUT = re.compile(r"[a-z](?= [a-z])")


def latin_pattern(pattern: str) -> re.Pattern:
    """The pattern for Latin-1 text, in the standard library's faster engine."""
    out = pattern.replace(r"\S", "[^" + LATIN_CLASSES[r"\s"] + "]")
    # Inside brackets a class is spliced in as it is, elsewhere it needs brackets.
    out = re.sub(r"\[\^[^\]]*\\[^\]]*\]", lambda m: _spliced(m[0]), out)
    for name, members in LATIN_CLASSES.items():
        out = out.replace(name, f"[{members}]")
    return re.compile(out)


def _spliced(brackets: str) -> str:
    for name, members in LATIN_CLASSES.items():
        brackets = brackets.replace(name, members)
    return brackets


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a long text before a space between two letters, where a piece always ends."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


class KnownPieces(dict):
    """Packed ids of pieces; one that is missing is encoded when it is looked up."""

    def __init__(self, encode_piece: Callable[[str], bytes], limit: int = 500_000):
        super().__init__()
        self.encode_piece, self.limit = encode_piece, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[piece] = self.encode_piece(piece)
        return ids


class PieceCoder:
    """Ids of whole texts from a function that encodes lists of pieces.

    ``encode_pieces`` takes a list of pieces and returns their ids, each packed as
    little-endian unsigned 32-bit integers; at most ``limit`` pieces are remembered at
    a time.  It can also be given as ``KnownPieces``, which remember on their own.
    ``encode_text``, when given, encodes texts beyond Latin-1 as a whole; otherwise the
    Unicode pattern splits them.
    """

    def __init__(
        self,
        pattern: str,
        encode_pieces: Callable[[list[str]], list[bytes]] | KnownPieces,
        encode_text: Callable[[str], bytes] | None = None,
        lower: bool = False,
        limit: int = 200_000,
    ):
        self.latin = latin_pattern(pattern).findall
        self.unicode = regex.compile(pattern).findall
        self.encode_pieces, self.encode_text = encode_pieces, encode_text
        self.lower, self.limit = lower, limit
        self.known: dict[str, bytes] = encode_pieces if isinstance(encode_pieces, KnownPieces) else {}

    def _split(self, text: str) -> list[str] | None:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return None if self.encode_text else self.unicode(text)
        return self.latin(text.lower() if self.lower else text)

    def _learn(self, found: set[str]) -> None:
        new = found - self.known.keys()
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, found
        if new:
            order = list(new)
            self.known.update(zip(order, self.encode_pieces(order)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text; new pieces of all texts are encoded together."""
        split = [self._split(t) for t in texts]
        if self.known is not self.encode_pieces:
            self._learn(set().union(*filter(None, split)))
        ids = self.known.__getitem__
        return [
            self.encode_text(t) if pieces is None else b"".join(map(ids, pieces))
            for t, pieces in zip(texts, split)
        ]

    def encode_all(self, texts: Iterator[str | None]) -> Iterator[bytes]:
        """Packed ids of a stream of texts (null: none), in groups of bounded size."""
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            group.append(list(segments(text or "")))
            chars += len(text or "")
            if chars >= SEGMENT_CHARS:
                yield from self._grouped(group)
                group, chars = [], 0
        yield from self._grouped(group)

    def _grouped(self, group: list[list[str]]) -> Iterator[bytes]:
        if sum(map(len, group)) > len(group):  # a long text: one segment at a time
            for parts in group:
                yield b"".join(self.encode([part])[0] for part in parts)
        else:
            yield from self.encode([parts[0] for parts in group])


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u4")
