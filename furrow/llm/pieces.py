"""Byte-level BPE ids of whole texts through the tokenizers library, each distinct piece once.

Byte-level BPE first cuts a text by a pattern that never joins two runs of non-space characters.
So a text can be cut at those runs, each distinct run encoded once by the library's model, and its
ids reused.  Most words of a text have been seen before, which makes this several times faster than
encoding every text anew, with the same ids.
"""

from __future__ import annotations

import functools
import re

import numpy as np

# The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as that pattern sees it: the separators \x1c-\x1f, which Python counts in, are none.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
PIECE = re.compile(f" ?{_OTHER}+|{_SPACE}+(?!{_OTHER})|{_SPACE}")
_CUT = re.compile(rf"(?<={_OTHER}) ")

# Characters of text split into pieces at a time, and bytes that the pieces one worker remembers may take.
SLICE_CHARS = 1 << 18
REMEMBERED = 24 << 20
# What a piece and its ids take besides their own bytes: two objects and a place in the table.
_ENTRY = 180


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes take the code points from 256 on in turn."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def slices(text: str, size: int = SLICE_CHARS):
    """A long text in parts, cut before a space that follows a word, where no id spans the cut."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class PieceEncoder:
    """Encode texts to little-endian ids of ``dtype`` with a byte-level BPE tokenizer."""

    def __init__(self, tokenizer_json: str, dtype: str = "<u4", remembered: int = REMEMBERED):
        import regex
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer_json).model
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.characters = dict(enumerate(byte_characters()))
        self.dtype = np.dtype(dtype)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.held = 0

    def learn(self, pieces: list[str]) -> None:
        for piece in set(pieces).difference(self.known):
            ids = [token.id for match in self.split(piece)
                   for token in self.model.tokenize(match.encode().decode("latin-1").translate(self.characters))]
            self.known[piece] = np.array(ids, self.dtype).tobytes()
            self.held += _ENTRY + 4 * len(piece) + len(self.known[piece])

    def encode(self, text: str) -> bytes:
        out = []
        for part in slices(text):
            pieces = PIECE.findall(part)
            try:
                out.append(b"".join(map(self.known.__getitem__, pieces)))
            except KeyError:
                self.learn(pieces)
                out.append(b"".join(map(self.known.__getitem__, pieces)))
                if self.held > self.remembered:
                    self.known, self.held = {}, 0
        return out[0] if len(out) == 1 else b"".join(out)


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str, dtype: str = "<u4", remembered: int = REMEMBERED) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task with the pieces it knows."""
    return PieceEncoder(tokenizer_json, dtype, remembered)
