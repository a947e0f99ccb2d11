"""Byte-level BPE token ids of whole texts.

Most of a text repeats words seen before.  The tokenizer's split pattern always parts a
text before a white-space character that a word or mark follows, so texts are cut there,
and each distinct piece is encoded once and kept in a bounded cache.  Texts that name a
special token, or hold a character that only Python takes for white space, are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import tokenizers
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
RUN = re.compile(r"\s\s")
PIECE = re.compile(r"\s?\S+|\s+(?!\S)")


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class Pieces(dict):
    """Ids of pieces, each encoded when it is first asked for.

    A piece stands for itself if it begins with white space, else for a space and itself.
    """

    def __init__(self, tokenizer: Tokenizer, kind: str) -> None:
        self.tokenizer, self.model, self.kind, self.letters = tokenizer, tokenizer.model, kind, byte_letters()
        self.marks = {mark: self.ids([tokenizer.token_to_id(mark)]) for mark in ".,"}

    def ids(self, numbers: list[int]) -> bytes:
        return array(self.kind, numbers).tobytes()

    def whole(self, text: str) -> bytes:
        return self.ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        if piece[-1:] in self.marks and piece[:-1].isalpha():
            found = self[piece[:-1]] + self.marks[piece[-1]]
        elif piece.isalpha():  # one word for the split pattern: the model can take it directly
            found = self.word(piece, self.letters[32])
        elif piece[:1] == "\n" and piece[1:].isalpha():
            found = self["\n"] + self.word(piece[1:])
        else:
            found = self.whole(piece if piece[:1].isspace() else f" {piece}")
        self[piece] = found
        return found

    def word(self, word: str, space: str = "") -> bytes:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return self.ids([t.id for t in self.model.tokenize(space + letters)])


class Encoder:
    """Encodes texts to arrays of ids, the same as the tokenizer gives for the whole text."""

    def __init__(self, path: str, keep: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.kind = np.uint16 if self.size <= 1 << 16 else np.uint32
        self.apart = [*(t.content for t in self.tokenizer.get_added_tokens_decoder().values()), *map(chr, range(28, 32))]
        self.keep = keep  # pieces in the cache, about 200 bytes each
        self.cache = Pieces(self.tokenizer, np.dtype(self.kind).char)

    def __call__(self, text: str) -> np.ndarray:
        text = text.encode("utf-8", "replace").decode()
        if any(x in text for x in self.apart):
            return np.frombuffer(self.cache.whole(text), dtype=self.kind)
        if RUN.search(text):
            first, *rest = PIECE.findall(text)
            rest = [p[1:] if p[0] == " " and p[1:2].strip() else p for p in rest]
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
        if len(self.cache) > self.keep:
            self.cache.clear()
        return np.frombuffer(self.cache.whole(first) + b"".join(map(self.cache.__getitem__, rest)), dtype=self.kind)


def shared_encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file: later tasks of a worker know the pieces of earlier ones.

    It is kept at the tokenizers library, because this module travels anew with every task.
    """
    kept = vars(tokenizers).setdefault("shared_encoders", {})
    if path not in kept:
        kept[path] = Encoder(path)
    return kept[path]
