"""Byte-level BPE token ids for whole texts, with remembered words.

The tokenizer splits a text into pieces (words with the space before them,
numbers, punctuation, white space) and merges bytes within each piece only.
Pieces repeat, so each is merged once and looked up after that. Many texts are
cut together with array operations, and each different piece is looked up once
for all of them.
"""

from __future__ import annotations

import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from orderlake.llm.memory import MOST_BYTES, Remembered, kept_by_worker

VOCABULARY_FILE = "byte_bpe_50k.json"

# The tokenizer's published splitting rule.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LETTER, _NUMBER, _SPACE = 1, 2, 3  # 0: any other character
# The vocabulary writes each byte as one printable character: bytes that print
# in Latin-1 stand for themselves, the others take the characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = dict(zip(_PRINTED, map(chr, _PRINTED))) | dict(
    zip((b for b in range(256) if b not in _PRINTED), map(chr, range(256, 512)))
)
# UTF-8 never uses this byte, so no merge does: pieces with it between them merge as if each were alone.
_BETWEEN = _BYTE_CHARACTERS[0xC0]
#: Pieces merged in one call: most of a call's fixed cost is saved, and longer input takes more time a piece.
PIECES_AT_ONCE = 20


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's JSON, to be sent to the executors with a task's code."""
    with open(path or default_vocabulary(), encoding="utf-8") as f:
        return f.read()


class _Written(dict):
    """Character to the vocabulary's characters for its UTF-8 bytes."""

    def __missing__(self, character: str) -> str:
        written = self[character] = "".join(_BYTE_CHARACTERS[b] for b in character.encode())
        return written


@cache
def _kinds() -> np.ndarray:
    """For each code point, which of the splitting rule's kinds of characters it is."""
    kinds, characters = np.zeros(0x110000, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, rule in (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+"):
        for run in regex.finditer(rule, characters):
            kinds[run.start() : run.end()] = kind
    return kinds


def _cuts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces start in texts that follow one another; ``first`` holds the places where texts start.

    Only "'" and letters after it stay together, as they may be a contraction.
    """
    kind = _kinds()[codes]
    starts_text = np.zeros(len(codes) + 1, bool)
    starts_text[first] = True
    cut = starts_text[:-1].copy()
    # A piece has characters of one kind, with a single space before them.
    cut[1:] |= (kind[1:] != kind[:-1]) & (codes[:-1] != ord(" "))
    after = np.flatnonzero(codes[:-1] == ord("'")) + 1
    cut[after[(kind[after] == _LETTER) & ~starts_text[after]]] = False
    # Of several white-space characters before a word, the last one stands apart.
    space = kind == _SPACE
    more = np.flatnonzero(space[1:-1] & space[:-2]) + 1
    cut[more[~space[more + 1] & ~starts_text[more + 1]]] = True
    return np.flatnonzero(cut)


class _Words(Remembered):
    """Piece, with the space before it if it has one, to its ids as little-endian 32-bit integers."""

    def __init__(self, model, most_bytes: int):
        super().__init__(most_bytes)
        self.model = model
        self.written = _Written()

    def write(self, piece: str) -> str:
        # ASCII letters are written as they are.
        letters = piece[1:] if piece[0] == " " else piece
        if letters.isascii() and letters.isalpha():
            return _BYTE_CHARACTERS[32] + letters if piece[0] == " " else letters
        return "".join(map(self.written.__getitem__, piece))

    def __missing__(self, piece: str) -> bytes:
        return self.keep(piece, array("I", [token.id for token in self.model.tokenize(self.write(piece))]).tobytes())

    def merged(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that are not remembered."""
        between = self.model.token_to_id(_BETWEEN)
        if between is None or self.model.ignore_merges:  # such a vocabulary takes one piece at a time
            return [self[piece] for piece in pieces]
        ids = array("I")
        for some in range(0, len(pieces), PIECES_AT_ONCE):
            written = _BETWEEN.join([*map(self.write, pieces[some : some + PIECES_AT_ONCE]), ""])
            ids.extend([token.id for token in self.model.tokenize(written)])
        joined, ends = ids.tobytes(), np.flatnonzero(np.array(ids, np.uint32) == between) * 4
        return [joined[start:end] for start, end in zip([0, *(ends + 4).tolist()], ends.tolist())]

    def of(self, cut: list[str]) -> list[bytes]:
        """Ids of each of these different parts of texts: single pieces, or several around a "'"."""
        ids = list(map(self.get, cut))
        new = [part for part, known in zip(cut, ids) if known is None]
        single = [part for part in new if "'" not in part]
        found = dict(zip(single, self.merged(single)))
        for part in new:
            if part not in found:
                found[part] = b"".join([self[piece] for piece in _PIECES.findall(part)])
            self.keep(part, found[part])
        return [found[part] if known is None else known for part, known in zip(cut, ids)]


class TextEncoder:
    """Encodes texts to ids. Text that looks like a special token stays ordinary text."""

    def __init__(self, vocabulary_json: str, most_bytes: int = MOST_BYTES):
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(vocabulary_json).model
        # Its own cache would fill with joined pieces, which rarely come again; single pieces are remembered here.
        model._resize_cache(0)
        self.words = _Words(model, most_bytes)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit integers; none for a null or empty text."""
        return self.encode_all([text or ""])[0].as_py()

    def encode_all(self, texts: list[str]) -> pa.LargeBinaryArray:
        """Each text's ids as little-endian 32-bit integers."""
        joined = "".join(texts)
        if not joined:
            return pa.array([b""] * len(texts), pa.large_binary())
        starts = np.cumsum([0, *map(len, texts)])
        cuts = _cuts(np.frombuffer(joined.encode("utf-32-le"), "<u4"), starts)
        data = joined.encode()
        # Arrow counts bytes; a character's later bytes are 10xxxxxx.
        at = cuts if len(data) == len(joined) else np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[cuts]
        bounds = pa.py_buffer(np.append(at, len(data)))
        parts = pa.LargeStringArray.from_buffers(len(at), bounds, pa.py_buffer(data)).dictionary_encode()
        ids = self.words.of(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, ends, coded = pa.array(ids, pa.large_binary()).take(parts.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(cuts, starts)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), coded])


def worker_encoder(vocabulary_json: str, most_bytes: int = MOST_BYTES) -> TextEncoder:
    """One encoder for each Python worker, so that its words stay remembered between tasks."""
    return kept_by_worker((hash(vocabulary_json), most_bytes), lambda: TextEncoder(vocabulary_json, most_bytes))
