"""Token sequences of power-of-two lengths in which no two documents meet.

A document's tokens are cut into full-length pieces and, for the rest, one piece
for each binary digit that is set in its length.  Every piece is a sequence of
its own, so attention never crosses documents and nothing is padded; pieces of
equal length form a bucket from which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.bpe import PATTERN, Encoder, Vocabulary, vocabulary_path
from probelake.llm.text import map_rows

# Longest sequence, a power of two.
MAX_LENGTH = 2048

# Token that ends every document.
END = 1


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The vocabulary in the compiled tokenizer, which is the fastest for text in bulk."""
    vocabulary = Vocabulary(path)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special)


@lru_cache(maxsize=1)
def patient_tokenizer(path: str) -> Encoder:
    return Encoder(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """Token ids of a text.

    The compiled tokenizer gives up on runs of about a million white-space characters;
    such texts are encoded by the slower one, which gives the same ids.
    """
    try:
        return tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.frombuffer(patient_tokenizer(path).encode([text])[0], "<u4")


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Lengths of a document's pieces, longest first; each is a power of two.

    >>> piece_lengths(4096 + 13)
    [2048, 2048, 8, 4, 1]
    """
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
         max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per sequence: the document's piece, its tokens and its bucket.

    ``ids`` holds unsigned 32-bit token ids, ``start`` the number of the document's
    ids before them, ``doc_tokens`` all of its ids with the end token.  ``length``
    is the bucket.  A null or empty text gives one sequence of the end token; rows
    with equal ids are packed on their own.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        path = vocabulary_path(vocabulary)
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", path), END).astype("<u4")
                key, start = key.as_py(), 0
                for length in piece_lengths(len(ids), max_length):
                    yield key, start, length, ids[start:start + length].tobytes(), len(ids)
                    start += length

    source = docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text_col}` text")
    pieces = map_rows(source, rows, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """The sequences of ``docs`` with a checksum in place of the tokens."""
    return pack(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
