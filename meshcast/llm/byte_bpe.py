"""Byte-level BPE: texts to token ids and back, with merges exactly as the ranks prescribe.

A text is cut by the split pattern; each piece is encoded on its own.  An
Aho-Corasick automaton over the vocabulary (bytes mapped to Latin-1
characters) finds the longest token at every position in one pass.  The
encoder then walks from the left, always trying the longest token first and
falling back to shorter ones.  Two neighbours may stand side by side only if
BPE itself would have left them apart; that test is memoised per pair.  A
position that turned out to be a dead end is never entered again, so a piece
of any length takes linear time.

``encode`` and ``decode`` are column functions.  Null text encodes as the
empty text, and null ids decode as no bytes; repeated rows and other columns
are not touched.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meshcast.llm.words import WordMemory, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words and neighbour tests kept per Python worker.
KEPT_CHUNKS = 1 << 19
KEPT_PIECES = 1 << 18
KEPT_PAIRS = 1 << 19

# A space before more white space or the end, which the pattern does not give to the next word.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as a tiktoken rank file's content."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.lengths = [len(t) for t in self.tokens]
        self.pattern = regex.compile(pattern)
        self.shorter = [self._longest_prefix(t) for t in self.tokens]
        self.parts: list[tuple[int, int] | None] = [None] * len(self.tokens)
        for rank, token in enumerate(self.tokens):
            if len(token) > 1:
                self.parts[rank] = self._last_merge(rank, token)
        self.pairs: dict[int, bool] = {}
        self.pieces = WordMemory(self._pieces, KEPT_PIECES)
        self.chunks = WordMemory(self._chunks, KEPT_CHUNKS)

    def _longest_prefix(self, token: bytes) -> int:
        """The longest other token that ``token`` starts with, or -1 for a single byte."""
        return next((self.ranks[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in self.ranks), -1)

    def _last_merge(self, rank: int, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if merges never reach it."""
        for k in range(1, len(token)):
            left, right = self.ranks.get(token[:k]), self.ranks.get(token[k:])
            if left is not None and right is not None and max(left, right) < rank and self._apart(left, right, rank):
                return left, right
        return None

    def _apart(self, left: int, right: int, before: int) -> bool:
        """Whether merges of rank below ``before`` leave the two tokens unjoined.

        Undoes the merges on both sides of the seam, latest first.  If at any
        time the tokens at the seam could have merged earlier than the merge
        undone last, BPE would have crossed the seam.  Equal ranks merge from
        left to right.
        """
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < before:
                return False
            if left > right:
                if self.parts[left] is None:
                    return True
                before, left = left, self.parts[left][1]
            else:
                if self.parts[right] is None:
                    return True
                before, right = right + 1, self.parts[right][0]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding; remembered in ``pairs``."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        known = self.pairs[left << 32 | right] = self._apart(left, right, len(self.tokens))
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        lengths, shorter, pairs = self.lengths, self.shorter, self.pairs
        longest = [0] * len(piece)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token  # ends ascend, so the longest comes last
        dead = bytearray(len(piece) + 1)
        ids: list[int] = []
        at, token, last = 0, longest[0], -1
        while True:
            end = at + lengths[token]
            if not dead[end]:
                fits = last < 0 or pairs.get(last << 32 | token)
                if fits is None:
                    fits = self.neighbours(last, token)
                if fits:
                    ids.append(token)
                    if end == len(piece):
                        return ids
                    at, token, last = end, longest[end], token
                    continue
            token = shorter[token]
            if token < 0:
                dead[at] = 1
                token = ids.pop()
                at -= lengths[token]
                last = ids[-1] if ids else -1

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        return [array("i", self.encode_piece(p.encode())).tobytes() for p in pieces]

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        """Codes of words that a space leads, punctuation and line ends after them included."""
        return [b"".join(self.pieces(self.pattern.findall(" " + c))) for c in chunks]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers.

        The pattern always starts a new piece at a single space before a word,
        so such spaces cut the text into chunks that repeat and are cached.
        """
        if _LOOSE_SPACE.search(text):
            return b"".join(self.pieces(self.pattern.findall(text)))
        first, *rest = text.split(" ")
        return b"".join([*self.pieces(self.pattern.findall(first)), *self.chunks(rest)])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBpe:
    """One codec per Python worker and vocabulary."""
    return ByteBpe(rank_file)


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Token ids of each text: array<int>, without special tokens.

    ``ranks`` is the content of a rank file (about a megabyte), sent to each executor once.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for texts in slices(batches):
            yield _lists([codec.encode(t.as_py() or "") for t in texts])

    return token_ids(text)


def decode(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; cast to string for the text."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for rows in slices(batches):
            yield pa.array([codec.decode(r.values.to_numpy().tolist() if r.is_valid else []) for r in rows],
                           pa.binary())

    return token_bytes(ids)


def round_trip(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """struct<ids: binary, decoded: binary> of each text, to check an encoding in one pass.

    ``ids`` are little-endian unsigned 32-bit integers, the form of flat token files.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for texts in slices(batches):
            ids = [codec.encode(t.as_py() or "") for t in texts]
            decoded = [codec.decode(np.frombuffer(i, "<i4").tolist()) for i in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                             ["ids", "decoded"])

    return both(text)
