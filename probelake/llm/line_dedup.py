"""Removal of runs of lines that occur elsewhere in the corpus.

Lines are grouped into chunks whose ends depend on the lines themselves: a chunk
ends where a hash rolling over the last lines' hashes hits a given residue.  Lines
put in front of a passage thus shift its chunks but leave them whole, and the same
passage gives the same chunks in every document.  A chunk of several lines that
occurs more than once stays in its first place only, once its bytes have been
compared with those of that place.  From there the match is extended line by line in
both directions, so that the whole run the two places have in common goes.

A run is missed if no whole chunk of several lines lies in it, which happens to short
ones, and lines next to a chunk stay if only a later place than its first shares them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.text import WordHashes, documents, map_rows, mix, settled

# Lines that the rolling hash covers, and its period: one line in so many ends a chunk.
ROLL = 2
PERIOD = 3

PLACE = ["id", "digest", "start"]


def chunks(known: WordHashes, lines: list[bytes]) -> list[tuple[int, int]]:
    """Start and end of each chunk; together they cover all lines."""
    hashes = known.of(lines)
    rolling = hashes.copy()
    for back in range(1, ROLL):
        rolling[back:] = rolling[back:] + hashes[:-back] * np.uint64(2 * back + 1)
    ends = np.flatnonzero(mix(rolling) % np.uint64(PERIOD) == 0) + 1
    ends = np.unique(np.append(ends, len(lines))).tolist()
    return list(zip([0, *ends[:-1]], ends))


def _chunk_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    known = WordHashes()
    for batch in batches:
        for key, digest, text in zip(*(batch.column(c) for c in ("id", "digest", "text"))):
            lines = text.as_py().encode().split(b"\n")
            for start, end in chunks(known, lines):
                if end - start > 1:
                    yield xxhash.xxh3_64_intdigest(b"\n".join(lines[start:end])) - 2**63, key.as_py(), digest.as_py(), start, end


def _chunk_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for key, digest, text, places in zip(*(batch.column(c) for c in ("id", "digest", "text", "places"))):
            lines = text.as_py().encode().split(b"\n")
            for place in places.as_py():
                yield (place["chunk"], key.as_py(), digest.as_py(), place["start"], place["end"],
                       b"\n".join(lines[place["start"]:place["end"]]))


def _line_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for key, digest, text in zip(*(batch.column(c) for c in ("id", "digest", "text"))):
            yield key.as_py(), digest.as_py(), b"".join(map(xxhash.xxh3_128_digest, text.as_py().encode().split(b"\n")))


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many lines two sequences of line digests have in common at their start."""
    most = min(len(a), len(b))
    done, step = 0, 32
    while done < most:
        end = min(done + step, most)
        apart = (a[done:end] != b[done:end]).any(axis=1)
        if apart.any():
            return done + int(apart.argmax())
        done, step = end, 2 * step
    return most


def _common_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The matched chunks of a document and an earlier place, each extended to its whole run."""
    for batch in batches:
        for key, digest, *lines, places in zip(*(batch.column(c) for c in ("id", "digest", "lines", "ahead", "places"))):
            own, ahead = (np.frombuffer(x.as_py(), np.int64).reshape(-1, 2) for x in lines)
            reached: dict[int, int] = {}
            for place in sorted(places.as_py(), key=lambda x: x["start"]):
                start, end, at = place["start"], place["end"], place["at"]
                if reached.get(start - at, 0) >= end:
                    continue
                after = end + agreeing(own[end:], ahead[at + end - start:])
                before = start - agreeing(own[:start][::-1], ahead[:at][::-1])
                reached[start - at] = after
                yield key.as_py(), digest.as_py(), before, after


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every run of lines around a multi-line chunk that an earlier place in the corpus already has.

    Places are ordered by id, then by position.  Returns ``row`` (the input's columns
    but the text), ``n_lines``, ``n_removed`` and ``kept`` (the lines left).  A null
    text is one empty line and loses nothing; documents with a null id come last, and
    equal rows that share an id keep or lose the same lines.
    """
    texts = documents(docs, id_col, text_col)
    keys = ["id", "digest"]
    found = settled(map_rows(texts.select(*keys, "text"), _chunk_hashes, "chunk long, id long, digest long, start int, end int").distinct())
    repeated = found.groupBy("chunk").agg(F.count("*").alias("n")).where("n > 1").select("chunk")
    places = (found.join(repeated, "chunk").groupBy(*keys)
              .agg(F.collect_list(F.struct("chunk", "start", "end")).alias("places")))
    bodies = settled(map_rows(texts.join(places, keys).dropDuplicates(keys), _chunk_bytes,
                              "chunk long, id long, digest long, start int, end int, body binary", 500))

    # The first place of each chunk; where other bytes have its hash, of each of them.
    first = bodies.groupBy("chunk", "body").agg(F.min(F.struct(*PLACE)).alias("first"))
    pairs = settled(bodies.join(first, ["chunk", "body"]).where(F.struct(*PLACE) > F.col("first"))
                    .groupBy(*keys, F.col("first.id").alias("first_id"), F.col("first.digest").alias("first_digest"))
                    .agg(F.collect_list(F.struct("start", "end", F.col("first.start").alias("at"))).alias("places")))
    involved = pairs.select(*keys).union(pairs.select("first_id", "first_digest")).distinct()
    lines = settled(map_rows(texts.join(involved, keys, "left_semi").dropDuplicates(keys).select(*keys, "text"), _line_digests,
                             "id long, digest long, lines binary", 500))
    ahead = lines.select(F.col("id").alias("first_id"), F.col("digest").alias("first_digest"), F.col("lines").alias("ahead"))
    runs = map_rows(pairs.join(lines, keys).join(ahead, ["first_id", "first_digest"]), _common_runs, "id long, digest long, start int, end int")
    gone = runs.groupBy(*keys).agg(F.collect_list(F.struct("start", "end")).alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("gone")):
                lines = text.as_py().split("\n")
                total.append(len(lines))
                for span in spans.as_py() or []:
                    lines[span["start"]:span["end"]] = [None] * (span["end"] - span["start"])
                left = [line for line in lines if line is not None]
                removed.append(total[-1] - len(left))
                kept.append("\n".join(left))
            columns = [batch.column("row"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_lines", "n_removed", "kept"])

    every = texts.join(gone, keys, "left")
    return every.mapInArrow(cut, f"row {every.schema['row'].dataType.simpleString()}, n_lines long, n_removed long, kept string")


def documents_without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Line counts of each document and the digest of the lines left."""
    return remove_repeated_lines(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
