"""Byte-level BPE encoding and decoding in linear time.

A text is cut into pieces by the vocabulary's split pattern.  Each piece is
encoded by backtracking: a trie gives the longest token starting at each byte
that a token ends before, and a token is accepted when it is compatible with the
token before it, which means that running the merges over both tokens' bytes
gives exactly those two tokens.  If no token fits, the last one is taken back
and shortened.  The result equals applying the merges in order, without ever
applying them.  Decoding copies each token's bytes out of one byte table
through a table of offsets.

Texts repeat their words, so each Python worker remembers the ids of words and
pieces it saw first, ``CACHE_WORDS`` of each; the memory only saves time.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.batches import keep_long_lived

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for ASCII text, which Python's own expressions cut faster.
ASCII_PATTERN = re.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII
)
# A text may be cut before a space that a visible character follows: no piece spans that point.
WORD_START = re.compile(r" (?=[^\s᠎])")
OTHER_SPACE = re.compile(r" (?![^\s᠎])")
# Words, and pieces, that one Python worker remembers (about 150 bytes each).
CACHE_WORDS = 300_000
# Tokens decoded at a time, which bounds the memory that a very long text takes.
DECODE_TOKENS = 1 << 18
NEVER = 1 << 40


def default_tokenizer(name: str) -> str:
    """Path of vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Known(dict):
    """Ids of strings as little-endian unsigned 32-bit integers, encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, string: str) -> bytes:
        ids = self.encode(string)
        if len(self) < CACHE_WORDS:
            self[string] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file (tokenizers JSON format)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = {i: bytes(alphabet[c] for c in t) for t, i in vocab.items() if t not in self.special}
        table = [b""] * (max([*spelled, *self.special.values()]) + 1)
        for i, spelling in spelled.items():
            table[i] = spelling
        for text, i in self.special.items():
            table[i] = text.encode()
        self.spellings = np.frombuffer(b"".join(table), np.uint8)
        self.offsets = np.cumsum([0, *map(len, table)])

        self.pairs: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.pairs[pair] = rank
            self.parts.setdefault(vocab[left + right], (*pair, rank))
        self.compatible: dict[tuple[int, int], bool] = {}

        # only tokens that merges can reach take part in encoding
        reachable = {i: s for i, s in spelled.items() if len(s) == 1 or i in self.parts}
        by_spelling = {s.decode("latin-1"): i for i, s in reachable.items()}
        self.widest = max(map(len, by_spelling))
        self.trie = ahocorasick.Automaton()
        # the longest token, with its length, that each beginning of a token starts with
        self.longest: dict[str, tuple[int, int]] = {}
        for spelling in by_spelling:
            self.trie.add_word(spelling, True)
            for n in range(1, len(spelling) + 1):
                start = spelling[:n]
                if start not in self.longest:
                    self.longest[start] = (n, by_spelling[start]) if start in by_spelling else self.longest[start[:-1]]
        self.shorter = {i: self.longest.get(s[:-1]) for s, i in by_spelling.items()}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = Known(lambda piece: array("I", self.encode_piece(piece.encode())).tobytes())
        self.words = Known(self.encode_word)

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave the border between two adjacent tokens alone; kept in the table of pairs.

        On the left side of the border stand, over time, ever larger endings
        of ``left``; on the right side, ever larger beginnings of ``right``.
        The border vanishes if two of them merge before either grows.
        """
        fits, ending, left_grows = True, left, NEVER
        while fits:
            beginning, right_grows = right, NEVER
            while fits:
                rank = self.pairs.get((ending, beginning), NEVER)
                fits = rank == NEVER or rank >= left_grows or rank > right_grows
                if beginning not in self.parts:
                    break
                beginning, _, right_grows = self.parts[beginning]
            if ending not in self.parts:
                break
            _, ending, left_grows = self.parts[ending]
        if len(self.compatible) < CACHE_WORDS:
            self.compatible[left, right] = fits
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece, to which the merges apply without further cuts."""
        text, size = piece.decode("latin-1"), len(piece)
        longest, reach, widest = self.longest, self.trie.longest_prefix, self.widest
        match = longest[text[: reach(text[:widest])]]
        if match[0] == size:
            return [match[1]]
        known, shorter = self.compatible, self.shorter
        taken: list[tuple[int, int]] = []
        dead_ends: set[int] = set()
        at, last = 0, None
        while True:
            while match:
                if at + match[0] not in dead_ends:
                    if last is None:
                        break
                    pair = last[1], match[1]
                    if known[pair] if pair in known else self.fits(*pair):
                        break
                match = shorter[match[1]]
            if match:
                taken.append(match)
                at += match[0]
                if at == size:
                    return [token for _, token in taken]
                rest = text[at : at + widest]
                last, match = match, longest[rest[: reach(rest)]]
            else:
                dead_ends.add(at)
                match = taken.pop()
                at -= match[0]
                last = taken[-1] if taken else None

    def encode_word(self, word: str, before: str = " ") -> bytes:
        """Ids of a word and what stands before it."""
        pattern = ASCII_PATTERN if word.isascii() else self.pattern
        return b"".join(map(self.pieces.__getitem__, pattern.findall(before + word)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        parts = self.at_special.split(text) if self.at_special else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                # if every space starts a word, the plain split gives the same words
                first, *rest = WORD_START.split(part) if OTHER_SPACE.search(part) else part.split(" ")
                found.append(self.encode_word(first, before=""))
                found.extend(map(self.words.__getitem__, rest))
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        found = []
        for start in range(0, len(ids), DECODE_TOKENS):
            some = ids[start : start + DECODE_TOKENS]
            begin = self.offsets[some]
            size = self.offsets[some + 1] - begin
            places = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
            found.append(self.spellings[places].tobytes())
        return b"".join(found).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, kept by each Python worker."""
    keep_long_lived()
    return ByteBpe(path)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids (``array<int>``) of each whole text.

    A null text gives null, an empty one an empty array.  Special tokens
    written out in a text become their ids.  ``tokenizer`` is the path of a
    byte-level BPE vocabulary that every executor can open.
    """

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        found = [None if t is None else bpe.encode(t) for t in texts.to_pylist()]
        values = np.frombuffer(b"".join(x or b"" for x in found), "<i4")
        ends = np.cumsum([0] + [len(x or b"") // 4 for x in found]).astype("i4")
        return pa.ListArray.from_arrays(
            pa.array(ends), pa.array(values), mask=pa.array([x is None for x in found], pa.bool_())
        )

    return ids_of(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of each array of token ids; null gives null, an empty array an empty text."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        ends = lists.offsets.to_numpy()
        values = lists.values.to_numpy()
        missing = lists.is_null().to_pylist()
        return pa.array(
            [None if gone else bpe.decode(values[a:b]) for gone, a, b in zip(missing, ends[:-1], ends[1:])],
            pa.string(),
        )

    return text_of(ids)
