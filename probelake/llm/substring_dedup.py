"""Removal of word passages that an earlier document already has.

A passage is ``window`` consecutive words.  Hashing every window of a corpus would
write more than the corpus itself, so only *anchors* are hashed first: shorter runs
of words whose start, modulo a period, lies in a difference cover.  For any two
offsets some small common shift takes both into the cover, so two documents that
share a whole window always share an anchor inside it, wherever the window begins
in either.  Only the windows around shared anchors are then compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.text import SLICE_BYTES, WordHashes, documents, mix, settled

# Words of a passage.
WINDOW = 50

# Perfect difference sets: every shift modulo the period is a difference of two members.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (3, 6, 7, 12, 14),
    31: (1, 5, 11, 24, 25, 27),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# A word with the ASCII white space after it.
SPACED_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
RUNS = "kind int, key long, check long, id long, digest long, at binary"


def cover(window: int) -> tuple[int, tuple[int, ...]]:
    """Period and difference cover for a window; anchors keep over a third of its words."""
    period = max(p for p in COVERS if p == 1 or p <= 0.65 * window)
    return period, COVERS[period]


class Runs:
    """Hashes of runs of consecutive words by polynomials modulo 2**64."""

    def __init__(self) -> None:
        self.powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _powers(self, base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        if base not in self.powers or len(self.powers[base][0]) < n:
            size = 1 << max(12, (n - 1).bit_length())
            up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.powers[base] = np.cumprod(up), np.cumprod(down)
        return self.powers[base]

    def hashes(self, words: np.ndarray, length: int, base: int) -> np.ndarray:
        """Hash of the ``length`` words from each start that has as many after it."""
        if len(words) < length:
            return np.empty(0, np.uint64)
        up, down = self._powers(base, len(words))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * down[:len(words)])])
        return mix((total[length:] - total[:-length]) * up[:len(total) - length])


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes, list | None]]]:
    """Documents (id, digest, text, found positions) in id order, some megabytes at a time."""
    held, size = [], 0
    for batch in batches:
        found = batch.column("found") if "found" in batch.schema.names else [None] * batch.num_rows
        for i, digest, text, at in zip(batch.column("id"), batch.column("digest"), batch.column("text"), found):
            held.append((i.as_py(), digest.as_py(), text.as_py(), at.as_py() if at is not None else None))
            size += len(held[-1][2])
            if size >= SLICE_BYTES:
                yield sorted(held, key=lambda d: d[:2])
                held, size = [], 0
    if held:
        yield sorted(held, key=lambda d: d[:2])


def positions(found: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(found or []), "<i4")


def packed(at: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The positions of each row as one binary value; ``starts`` says where rows begin."""
    offsets = np.append(starts, len(at)).astype(np.int32) * 4
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(at.astype("<i4"))])


def combined(docs: list, key: np.ndarray, check: np.ndarray, doc: np.ndarray, at: np.ndarray, both: bool) -> Iterator[pa.RecordBatch]:
    """Rows that settle, over all documents, which runs an earlier or other document has.

    What the slice settles itself leaves as rows of kind 0 with the positions that
    are repeated.  Of each run only its first document here asks the rest of the
    corpus (kind 1), so even a run that most documents have gives one row a slice.
    With ``both`` the first document's own positions count as repeated, too.
    """
    ids, digests = (np.array([d[i] for d in docs], np.int64) for i in (0, 1))
    order = np.argsort(key, kind="stable")
    key, check, doc, at = key[order], check[order], doc[order], at[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
    group = np.cumsum(new) - 1
    lead = ids[doc[new]][group]
    later = ids[doc] > lead
    ask = ~later
    settled = later
    if both and later.any():
        shared = np.zeros(group[-1] + 1, bool)
        shared[group[later]] = True
        settled = shared[group]
    if settled.any():
        by = np.argsort(doc[settled], kind="stable")
        d, a = doc[settled][by], at[settled][by]
        start = np.flatnonzero(np.append(True, d[1:] != d[:-1]))
        d = d[start]
        yield _rows(0, digests[d], ids[d], ids[d], digests[d], packed(a, start))
    if ask.any():
        k, c, d, g = key[ask], check[ask], doc[ask], group[ask]
        start = np.flatnonzero(np.append(True, (g[1:] != g[:-1]) | (d[1:] != d[:-1])))
        d = d[start]
        yield _rows(1, k[start].view(np.int64), c[start].view(np.int64), ids[d], digests[d], packed(at[ask], start))


def _rows(kind: int, key: np.ndarray, check: np.ndarray, ids: np.ndarray, digests: np.ndarray, at: pa.Array) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(key), kind, np.int32)), *map(pa.array, (key, check, ids, digests)), at]
    return pa.RecordBatch.from_arrays(columns, names=["kind", "key", "check", "id", "digest", "at"])


def anchors(window: int):
    """Task that hashes each document's anchors."""
    period, members = cover(window)
    length = window - period + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, runs = WordHashes(), Runs()
        for docs in slices(batches):
            keys, where = [], []
            for _, _, text, _ in docs:
                words = text.encode().split()
                hashes = runs.hashes(known.of(words), length, BASES[0]) if len(words) >= window else np.empty(0, np.uint64)
                at = np.flatnonzero(np.isin(np.arange(period), members)[np.arange(len(hashes)) % period])
                keys.append(hashes[at])
                where.append(at)
            doc = np.repeat(np.arange(len(docs)), [len(k) for k in keys])
            key = np.concatenate(keys)
            if len(key):
                yield from combined(docs, key, np.zeros(len(key), np.uint64), doc, np.concatenate(where), True)

    return run


def windows(window: int):
    """Task that hashes the whole windows around each document's shared anchors."""
    reach = cover(window)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, runs = WordHashes(), Runs()
        for docs in slices(batches):
            keys, checks, where = [], [], []
            for _, _, text, found in docs:
                words = known.of(text.encode().split())
                edge = np.zeros(len(words) + 1, np.int64)
                at = np.unique(positions(found))
                np.add.at(edge, np.maximum(at - reach + 1, 0), 1)
                np.add.at(edge, at + 1, -1)
                start = np.flatnonzero(np.cumsum(edge)[:len(words) - window + 1] > 0)
                keys.append(runs.hashes(words, window, BASES[0])[start])
                checks.append(runs.hashes(words, window, BASES[1])[start])
                where.append(start)
            doc = np.repeat(np.arange(len(docs)), [len(k) for k in keys])
            if len(doc):
                yield from combined(docs, np.concatenate(keys), np.concatenate(checks), doc, np.concatenate(where), False)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   keep_spaces: bool = False) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller id.

    Words are separated by ASCII white space.  Returns ``row`` (the input's other
    columns but the text), ``n_words``, ``n_removed`` and ``kept``: the words left, joined
    by one space or, with ``keep_spaces``, each with the white space after it.  Windows are judged on the input, so chains of copies all give way to the
    first.  A null text has no words; documents with a null id come last, and rows
    that share an id do not give way to each other.
    """
    texts = documents(docs, id_col, text_col)
    keys = ["id", "digest"]
    same = texts.select("id", "digest", F.md5(F.col("text").cast("binary")).alias("sum"))
    first = same.groupBy("sum").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = settled(same.join(first, "sum").where("id > first").select(*keys).distinct()).withColumn("copy", F.lit(True))
    texts = texts.join(copies, keys, "left")

    own = Window.partitionBy("kind", "key", "check")
    shared = (texts.where("copy is null").mapInArrow(anchors(window), RUNS)
              .select("*", F.min("id").over(own).alias("least"), F.max("id").over(own).alias("most"))
              .where("kind = 0 or least < most").groupBy(*keys).agg(F.collect_list("at").alias("found")))
    repeated = (texts.where("copy is null").join(shared, keys).mapInArrow(windows(window), RUNS)
                .select("*", F.min("id").over(own).alias("least"))
                .where("kind = 0 or least < id").groupBy(*keys).agg(F.collect_list("at").alias("found")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, copy, found in zip(batch.column("text"), batch.column("copy"), batch.column("found")):
                words = text.as_py().encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                if copy.as_py() and len(words) >= window:
                    edge[0] = 1
                elif found.is_valid:
                    at = np.unique(positions(found.as_py()))
                    edge[at] += 1
                    edge[at + window] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                total.append(len(words))
                removed.append(int(gone.sum()))
                if keep_spaces:
                    if removed[-1]:
                        words = SPACED_WORD.findall(text.as_py().encode())
                        kept.append(b"".join([words[i] for i in np.flatnonzero(~gone)]).decode())
                    else:
                        kept.append(text.as_py())
                else:
                    kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if removed[-1] else words).decode())
            columns = [batch.column("row"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "n_removed", "kept"])

    every = texts.join(repeated, keys, "left")
    return every.mapInArrow(cut, f"row {every.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document: word counts and the digest of the kept words."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
