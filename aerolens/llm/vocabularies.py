"""Coders over the ``tokenizers`` library's vocabulary files, kept per worker process."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np

from aerolens.llm.pieces import SPLIT_PATTERN, WORD_PATTERN, KnownPieces, PieceCoder


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def library_coder(path: str, words: bool) -> PieceCoder:
    """A coder whose ids equal ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``words``: the vocabulary lower-cases and drops white space (word ends are
    marked) instead of keeping spaces with byte-level pieces.  Strings of special
    tokens inside a text are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    merge, visible = tokenizer.model.tokenize, byte_characters()
    space = visible[0x20]

    def encode_piece(piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # only the space has another character
            shown = piece.replace(" ", space)
        else:
            shown = piece.encode().decode("latin-1").translate(visible)
        return array("I", [token.id for token in merge(shown)]).tobytes()

    return PieceCoder(
        WORD_PATTERN if words else SPLIT_PATTERN,
        KnownPieces(encode_piece),
        lambda text: packed(tokenizer.encode(text, add_special_tokens=False).ids),
        lower=words,
    )
