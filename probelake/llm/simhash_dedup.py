"""Groups of near-duplicate documents by SimHash, found with multi-index hashing.

A text's fingerprint has 64 bits; each is the majority vote of the hashes of the text's
shingles.  Two fingerprints are linked if at most ``RADIUS`` bits differ.

The bits are cut into two segments.  Linked fingerprints differ in one bit at most in one
of them.  So it is enough to look up, for each value that a segment takes, the values in
the ball of radius one around it.  Fingerprints met that way are compared in full.

Equal fingerprints are searched once.  A list of fingerprints that meet yields links that
hold its groups together, not all its pairs.  A list that is too long for one task is cut
again in the same way, by the half of the bits that its members need not share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.text import map_rows, settled
from probelake.operators.graph import connected_components

BITS = 64
SHINGLE = 3
SEED = 42

# Most bits in which linked fingerprints differ.  With more than three, two segments could
# both differ in two bits, and pairs would be missed.
RADIUS = 3

# Fingerprints that are compared in one task; longer lists are cut once more.
LIST_SIZE = 20_000

# Shingles whose votes are counted at a time.
SLICE = 50_000

# Stands for the id of documents without one.
NO_ID = 2**63 - 1


def fingerprint(text: bytes) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes.

    Shingles are runs of three words, repeats included, A-Z lower-cased; a text with
    fewer words is one shingle, one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(words, words[1:], words[2:]) if len(words) >= SHINGLE else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SLICE):
        bits = np.unpackbits(hashes[start:start + SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for key, text in zip(batch.column("doc_id"), batch.column("text")):
            yield key.as_py(), fingerprint((text.as_py() or "").encode())


def spanning_links(prints: np.ndarray, nodes: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[int, int]]:
    """Links between nodes that connect all whose fingerprints are linked, directly or not.

    Each node that is reached is compared once with those that are still left.
    """
    prints, first = np.unique(prints.view(np.uint64), return_index=True)
    nodes = nodes[first]
    while len(nodes):
        reached = [(prints[0], nodes[0])]
        prints, nodes = prints[1:], nodes[1:]
        while reached and len(nodes):
            at, node = reached.pop()
            near = np.bitwise_count(prints ^ at) <= radius
            for other in nodes[near]:
                yield int(node), int(other)
            reached.extend(zip(prints[near], nodes[near]))
            prints, nodes = prints[~near], nodes[~near]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for prints, nodes in zip(batch.column("prints"), batch.column("nodes")):
            yield from spanning_links(prints.values.to_numpy(), nodes.values.to_numpy())


def _lists(prints: DataFrame, starts: tuple[int, int], bits: int) -> DataFrame:
    """The lists in which fingerprints meet that differ in one bit at most in one segment.

    Segments of ``bits`` bits begin at ``starts``.  ``prints`` has ``list``, ``print`` and
    ``node``; fingerprints of different lists stay apart.  A new list is named by one
    value of a segment: it holds the fingerprints with that value and those whose value
    has one bit more.  Returns ``list, start, print, node`` and the list's ``size``.
    """
    segments = F.array(*(F.struct(F.lit(start).alias("start"), F.shiftrightunsigned("print", start).bitwiseAND(F.lit((1 << bits) - 1)).alias("value"))
                         for start in starts))
    cut = prints.select("list", "print", "node", F.inline(segments))
    values = settled(cut.groupBy("list", "start", "value").agg(F.count("*").alias("n")))
    ball = values.withColumn("bit", F.explode(F.array(*(F.lit(1 << bit) for bit in range(bits))))).where(F.col("value").bitwiseAND(F.col("bit")) != 0)
    near = ball.select("list", "start", "value", "n", F.col("value").bitwiseXOR(F.col("bit")).alias("name"))
    names = values.select("list", "start", F.col("value").alias("name"), F.col("n").alias("own"))
    near = settled(near.join(names, ["list", "start", "name"]))
    own = near.select("list", "start", F.col("name").alias("value"), F.col("own").alias("n"), "name").union(
        values.where("n > 1").select("list", "start", "value", "n", F.col("value").alias("name")))
    meet = near.select(*own.columns).union(own.distinct())
    sizes = meet.groupBy("list", "start", "name").agg(F.sum("n").alias("size"))
    meet = meet.join(sizes, ["list", "start", "name"]).drop("n")
    return cut.join(meet, ["list", "start", "value"]).select(F.concat_ws(" ", "list", "start", "name").alias("list"), "start", "print", "node", "size")


def links(prints: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """Pairs of nodes that connect all nodes whose fingerprints are linked.

    ``prints`` has ``print``, all different, and ``node``.
    """
    half, quarter = BITS // 2, BITS // 4
    lists = settled(_lists(prints.select(F.lit("").alias("list"), "print", "node"), (0, half), half))
    short, long = lists.where(F.col("size") <= list_size), lists.where(F.col("size") > list_size)
    if not long.isEmpty():
        for start in (0, half):
            free = half - start
            short = short.union(_lists(long.where(F.col("start") == start).drop("start", "size"), (free, free + quarter), quarter))
    gathered = short.groupBy("list").agg(F.collect_list("print").alias("prints"), F.collect_list("node").alias("nodes"))
    return map_rows(gathered.select("prints", "nodes"), _links, "a long, b long")


def group_by_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", list_size: int = LIST_SIZE) -> DataFrame:
    """``doc_id``, ``print`` (the fingerprint) and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest id that links reach, the document's own included.
    A null text is empty; texts without words have fingerprint zero and are linked like
    any other.  Rows that share an id are one document with several texts.  A document
    without id never gives its id to others; a group of such documents only has none.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    found = settled(map_rows(texts, _fingerprints, "doc_id long, print long"))
    nodes = settled(found.groupBy("print").agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("node")))
    joined = connected_components(links(nodes, list_size))
    label = nodes.join(joined, "node", "left").select("print", F.nullif(F.coalesce("component", "node"), F.lit(NO_ID)).alias("component_id"))
    return found.join(label, "print").select("doc_id", "print", "component_id")


def near_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and component of every document."""
    return group_by_fingerprint(docs).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
