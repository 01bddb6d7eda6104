"""Byte-pair encoding and decoding of whole texts, word prefixes computed once.

A text is cut into words by the vocabulary's split pattern.  The encoding of a
word follows from the *last token* of each of its prefixes: the last token of a
prefix is the one suffix in the vocabulary that may stand after the last token
of the shorter prefix before it.  These states depend on the prefix alone, so
the distinct words of a slice of texts form a trie whose nodes carry one state
each; it is walked depth first and every shared prefix is computed once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from probelake.llm.text import CACHE_WORDS, SLICE_BYTES, map_rows

# Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space next to other white space: only there can a word span a space.
SPACES = re.compile(r" \s|\s ")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of_char() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary file stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special strings of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        chars = byte_of_char()
        self.ids = {bytes(chars[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.starts = {token[:n] for token in self.ids for n in range(len(token) + 1)}
        self._steps: dict[bytes, tuple[bytes, tuple[tuple[int, int], ...]]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (bytes(chars[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            a, b, whole = self.ids[left], self.ids[right], self.ids[left + right]
            self.rank.setdefault((a, b), rank)
            self.parts.setdefault(whole, (a, b, rank))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._follows: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one edge while ``token`` was built, each with the
        rank of the merge that ended it."""
        out, end = [], float("inf")
        while True:
            out.append((token, end))
            if token not in self.parts:
                return out
            a, b, end = self.parts[token]
            token = b if side else a

    def follows(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' bytes gives these two tokens again.

        It does unless a merge across the seam comes up while both of its parts
        stand there.  Equal merges are applied from the left, so one across the
        seam precedes an equal one inside ``right`` but not one inside ``left``.
        """
        known = self._follows.get((left, right))
        if known is None:
            if len(self._follows) >= 2 * CACHE_WORDS:
                self._follows.clear()
            starts = self._edge(right, 0)
            known = self._follows[left, right] = not any(
                (rank := self.rank.get((a, b))) is not None and rank < a_end and rank <= b_end
                for a, a_end in self._edge(left, 1) for b, b_end in starts)
        return known

    def _step(self, tail: bytes) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        """The longest end of ``tail`` that begins a token, and all tokens that ``tail``
        ends with, longest first, with their lengths."""
        begun = next(tail[i:] for i in range(len(tail) + 1) if tail[i:] in self.starts)
        ends = tuple((self.ids[begun[i:]], len(begun) - i) for i in range(len(begun)) if begun[i:] in self.ids)
        if len(self._steps) >= CACHE_WORDS:
            self._steps.clear()
        self._steps[tail] = begun, ends
        return begun, ends

    def encode_words(self, words: set[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Token ids of each word.

        Sorted words are the trie's leaves in depth-first order: ``last`` holds
        the states on the path to the current leaf, and what a word shares with
        the one before it is not computed again.
        """
        last, begun, before = [-1], [b""], b""
        steps, known = self._steps, self._follows
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1:], begun[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                tail = begun[-1] + word[end - 1:end]
                state, tokens = steps.get(tail) or self._step(tail)
                begun.append(state)
                for token, length in tokens:
                    pair = last[end - length], token
                    if length == end or known.get(pair) or (pair not in known and self.follows(*pair)):
                        last.append(token)
                        break
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= len(self.tokens[last[end]])
            yield word, ids[::-1]
            before = word


class Encoder:
    """Encodes texts to packed ids; keeps the encodings of the words it has met."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.pattern = regex.compile(PATTERN)
        self.whole: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def _pieces(self, text: str) -> tuple[list[str], bool]:
        """Pieces of a text and whether a space belongs before each but the first."""
        if SPACES.search(text):
            return self.pattern.findall(text), False
        return text.split(" "), True

    def _learn(self, pieces: list[tuple[list[str], bool]]) -> None:
        """Encode the pieces that are not yet known, through one trie of their words."""
        if len(self.whole) + len(self.spaced) >= CACHE_WORDS:
            self.whole.clear()
            self.spaced.clear()
        whole, spaced = set(), set()
        for found, cut_at_spaces in pieces:
            if cut_at_spaces:
                whole.add(found[0])
                spaced.update(found[1:])
            else:
                whole.update(found)
        new = [(self.whole, p, p) for p in whole if p not in self.whole]
        new += [(self.spaced, p, " " + p) for p in spaced if p not in self.spaced]
        words = [[w.encode() for w in self.pattern.findall(text)] for _, _, text in new]
        known = {w: array("I", ids).tobytes() for w, ids in self.vocabulary.encode_words({w for ws in words for w in ws})}
        for (cache, piece, _), ws in zip(new, words):
            cache[piece] = known[ws[0]] if len(ws) == 1 else b"".join([known[w] for w in ws])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Strings of special tokens inside a text get those tokens' ids.
        """
        special = self.vocabulary.split_special
        parts = [[s if i % 2 else self._pieces(s) for i, s in enumerate(special.split(text) if special else [text])] for text in texts]
        self._learn([p for text in parts for p in text[::2]])
        out = []
        for text in parts:
            ids = []
            for i, part in enumerate(text):
                if i % 2:
                    ids.append(np.array([self.vocabulary.special[part]], "<u4").tobytes())
                    continue
                found, cut_at_spaces = part
                if cut_at_spaces:
                    ids.append(self.whole[found[0]])
                    ids.extend(map(self.spaced.__getitem__, found[1:]))
                else:
                    ids.extend(map(self.whole.__getitem__, found))
            out.append(b"".join(ids))
        return out

    def decode(self, ids: bytes) -> str:
        tokens = self.vocabulary.tokens
        return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file."""
    return Encoder(path)


def encoded_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[object, bytes]]:
    """Id and packed token ids of each (id, text) row, a slice of texts at a time."""
    worker = encoder(path)
    keys: list = []
    held: list[str] = []
    size = 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            keys.append(key.as_py())
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= SLICE_BYTES:
                yield from zip(keys, worker.encode(held))
                keys, held, size = [], [], 0
    yield from zip(keys, worker.encode(held))


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``: each row's token ids, packed as unsigned 32-bit integers.

    A null text counts as empty and has no ids; rows with a null or repeated id
    are encoded like any other.
    """
    source = docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text_col}` text")
    return map_rows(source, lambda batches: encoded_batches(batches, vocabulary_path(vocabulary)), "doc_id long, ids binary", 500)


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: the texts that rows of :func:`encode` stand for."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        worker = encoder(vocabulary_path(vocabulary))
        for batch in batches:
            for key, ids in zip(batch.column(0), batch.column(1)):
                packed = ids.as_py() or b""
                yield key.as_py(), packed, worker.decode(packed)

    return map_rows(encoded.select("doc_id", "ids"), rows, "doc_id long, ids binary, text string", 500)
