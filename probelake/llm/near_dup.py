"""Groups of near-duplicate documents through shared MinHash bands.

A document's shingles are reduced to least hashes, in which two documents agree about
as often as their shingle sets overlap.  Its signature has one value for every
``BAND`` of them.  Documents are posted under each value, and pairs that collide often
enough are candidates.  Unlike documents share many a single least hash in a large
corpus, but hardly ever a whole band.  Three steps keep the lists short without losing
a candidate:

* documents with equal shingle sets are one node;
* a value that no other node has cannot collide, and a node with fewer shared values
  than the threshold is out.  Of the others only a *prefix* is posted: ordered from
  rare to common, two signatures that collide ``MATCHES`` times must meet in it;
* the *leader* of a node is the least node that it has most values from.  All nodes of a
  list meet one *first* node, the commonest leader among them, so a group of copies needs few.

Nodes that met the same first node, but are not joined by it, may still be linked among
themselves.  Then they differ from it in the same shingles, so they are looked up by the
rarest of their differences, not compared all with all.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.text import WordHashes, documents, map_rows, mix, settled
from probelake.operators.graph import connected_components
from probelake.operators.joins import join_checked

# Values of a signature, hash functions behind each, and collisions that make a pair a
# candidate.  A pair at 80 % similarity collides less often with a chance of about one in 100,000.
BANDS = 21
BAND = 3
MATCHES = 2

# Least similarity of a link, in percent.
SIMILARITY = 80

# Most rows of two numbers that are broadcast to save a shuffle of texts or shingle sets.
BROADCAST_ROWS = 1_000_000

# Nodes of a long list that others are compared with in one task.
BLOCK = 1000

# 64-bit words of the bitmap that rules out most unlike sets before they are compared.
BITMAP_WORDS = 16

_SEEDS = mix(np.arange(1, BANDS * BAND + 1, dtype=np.uint64))
_FACTORS = mix(_SEEDS) | np.uint64(1)


def shingles(known: WordHashes, text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, letters A-Z lower-cased.

    A text with fewer words has its whole sequence as the only shingle, one without
    words has none.
    """
    words = known.of(text.lower().split())
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i])
    return np.unique(total)


def signature(found: np.ndarray) -> np.ndarray:
    """One value for the least hashes of each band, spread so that equal ones of
    different bands differ."""
    least = np.full(BANDS * BAND, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        part = (found[None, start:start + 4096] ^ _SEEDS[:, None]) * _FACTORS[:, None]
        least = np.minimum(least, part.min(axis=1))
    return mix(least + _SEEDS).reshape(BANDS, BAND).sum(axis=1)


def bitmap(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of the hashes falls on each bit.

    Two sets' bitmaps differ in no more bits than the sets differ in members.
    """
    bits = np.bincount((found % np.uint64(64 * BITMAP_WORDS)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sketches(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        known = WordHashes()
        for batch in batches:
            for key, digest, text in zip(*(batch.column(c) for c in ("id", "digest", "text"))):
                found = shingles(known, text.as_py().encode(), size)
                sums = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)
                yield (key.as_py(), digest.as_py(), len(found), int(sums[0]), int(sums[1]),
                       signature(found).view(np.int64) if len(found) else None)

    return rows


def _sets(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        known = WordHashes()
        for batch in batches:
            for key, text in zip(batch.column("node"), batch.column("text")):
                found = shingles(known, text.as_py().encode(), size)
                yield key.as_py(), found.view(np.int64), bitmap(found)

    return rows


def similar(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` members in common are linked."""
    return 100 * shared >= SIMILARITY * (a + b - shared)


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs ``first``, ``node``, so that any two nodes that collide often enough have a ``first`` in common."""
    posts = nodes.select("node", F.explode("signature").alias("value"))
    # Counting nodes, not rows, needs the same columns as the join, which then reuses the shuffle.
    common = posts.groupBy("value").agg(F.count("node").alias("nodes"), F.min("node").alias("least")).where("nodes > 1")
    posted = posts.join(common, "value").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("nodes", "value"))).alias("posted"), F.mode("least", True).alias("leader"))
    posted = posted.where(F.size("posted") >= MATCHES)
    prefix = F.slice("posted.value", F.lit(1), F.size("posted") - MATCHES + 1)
    lists = settled(posted.select("node", "leader", F.explode(prefix).alias("value")))
    firsts = lists.groupBy("value").agg(F.count("node").alias("nodes"), F.mode("leader", True).alias("first")).where("nodes > 1")
    return lists.join(firsts.select("value", "first"), "value").where("first != node").select("first", "node").distinct()


def late_links(met: DataFrame, sets: DataFrame) -> DataFrame:
    """Linked components ``first``, ``second`` among nodes that met the same first node.

    ``met`` has ``differ``, the shingles that only one of ``first`` and ``node`` has, and
    ``apart`` where the first node's component is another.  Sets are linked if they differ
    in at most a ninth of the sum of their sizes.  Two nodes, one of them apart, thus share
    at least half of what their differences exceed that by, which is never nothing.
    """
    star = met.join(met.where("apart").select("first").distinct(), "first", "left_semi")
    posts = star.select("first", "node", F.explode("differ").alias("value"))
    common = posts.groupBy("first", "value").agg(F.count("node").alias("nodes")).where("nodes > 1")
    shared = posts.join(common, ["first", "value"]).groupBy("first", "node").agg(F.sort_array(F.collect_list(F.struct("nodes", "value"))).alias("values"))
    # Only a list's value with enough others behind it can be the first that two nodes share.
    places = shared.select("first", "node", F.size("values").alias("size"), F.posexplode("values").alias("place", "value"))
    places = places.select("first", "node", "value.*", (F.col("size") - F.col("place")).alias("behind"))
    lists = places.join(star.select("first", "node", "n_first", "n", "component", "apart", "bits", F.size("differ").alias("off")), ["first", "node"])
    # A linked node's set has at most 5/4 of the size, and differs from the first node in nearly as many shingles.
    lists = lists.where((F.col("behind") >= F.col("off") - F.col("n") / 4) & (F.col("apart") | (18 * F.col("behind") > 9 * F.col("off") + F.col("n_first") - F.col("n"))))
    lists = settled(lists.withColumn("blocks", F.ceil(F.col("nodes") / BLOCK).cast("int")).drop("n_first", "nodes"))
    a = lists.where("apart").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("a")
    b = lists.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).alias("b")
    differ = sum((F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    both = F.col("a.n") + F.col("b.n")
    pairs = settled(a.join(b, (F.col("a.first") == F.col("b.first")) & (F.col("a.value") == F.col("b.value")) & (F.col("a.block") == F.col("b.block")) & (F.col("a.component") != F.col("b.component"))
                           & (18 * F.least("a.behind", "b.behind") >= 9 * (F.col("a.off") + F.col("b.off")) - both) & (9 * differ <= both))
                    .select(F.col("a.node").alias("node"), F.col("b.node").alias("other"), F.col("a.component").alias("first"), F.col("b.component").alias("second")).distinct())
    left = join_checked(sets, pairs, "node", max_rows=BROADCAST_ROWS).withColumnRenamed("shingles", "own").drop("node", "bits")
    right = join_checked(sets.select(F.col("node").alias("other"), "shingles"), pairs.select("other").distinct(), "other", "left_semi", BROADCAST_ROWS)
    linked = similar(F.size(F.array_intersect("own", "shingles")), F.size("own"), F.size("shingles"))
    return left.join(right, "other").where(linked).select("first", "second").distinct()


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5) -> DataFrame:
    """``row`` (the input's columns but the text), ``text``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links of at least 80 % similarity reach,
    the document's own included.  Null and blank texts have no shingles and no links.
    Rows that share an id are one document with several texts; a null id counts as the
    largest possible one.
    """
    texts = documents(docs, id_col, text_col)
    sketched = settled(map_rows(texts.select("id", "digest", "text"), _sketches(size),
                                "id long, digest long, n_shingles long, sum1 long, sum2 long, signature array<long>", 500))
    groups = sketched.where("n_shingles > 0").groupBy("sum1", "sum2")
    nodes = settled(groups.agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    meet = settled(candidates(groups.agg(F.min("id").alias("node"), F.first("signature").alias("signature"))))
    sources = sketched.join(nodes.select("sum1", "sum2", F.col("node").alias("id")), ["id", "sum1", "sum2"]).select("id", "digest")
    involved = meet.select(F.explode(F.array("first", "node")).alias("id"))
    sources = settled(sources.join(involved, "id", "left_semi").distinct())
    sets = settled(map_rows(join_checked(texts, sources, ["id", "digest"], max_rows=BROADCAST_ROWS).select(F.col("id").alias("node"), "text"), _sets(size),
                            "node long, shingles array<long>, bits array<long>", 200))

    ahead = join_checked(sets.select(F.col("node").alias("first"), F.col("shingles").alias("ahead")), meet.select("first").distinct(), "first", "left_semi", BROADCAST_ROWS)
    differ = F.concat(F.array_except("ahead", "shingles"), F.array_except("shingles", "ahead"))
    met = settled(join_checked(sets, meet, "node", max_rows=BROADCAST_ROWS).join(ahead, "first").select(
        "first", "node", F.size("ahead").alias("n_first"), F.size("shingles").alias("n"), "bits", differ.alias("differ")))
    shared = (F.col("n_first") + F.col("n") - F.size("differ")) / 2
    joined = connected_components(met.where(similar(shared, F.col("n_first"), F.col("n"))).select("first", "node"))

    # Nodes that their list's first node did not join, against all that met the same one.
    label = joined.select("node", "component")
    known = met.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = known.join(label.select(F.col("node").alias("first"), F.col("component").alias("of_first")), "first", "left")
    late = settled(late_links(known.withColumn("apart", F.col("component") != F.coalesce("of_first", "first")), sets))
    if not late.isEmpty():
        over = connected_components(late).select(F.col("node").alias("component"), F.col("component").alias("over"))
        # Components that only late links touch hold single nodes, which have no label yet.
        label = (label.select("node", "component").union(late.select(F.explode(F.array("first", "second")).alias("node"), "node")).distinct()
                 .join(over, "component", "left").groupBy("node").agg(F.min(F.coalesce("over", "component")).alias("component")))

    found = (nodes.join(label, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
             .where("copies > 1 or component_id != node").select("sum1", "sum2", "component_id"))
    result = (sketched.join(found, ["sum1", "sum2"], "left")
              .select("id", "digest", "n_shingles", F.coalesce("component_id", "id").alias("component_id")).dropDuplicates(["id", "digest"]))
    return texts.join(result, ["id", "digest"]).select("row", "text", "n_shingles", "component_id")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Component of every document over word pairs, and whether it is the one to keep."""
    return group_near_duplicates(docs.select("doc_id", "text"), size=2).select(
        "row.doc_id", "n_shingles", "component_id", (F.col("row.doc_id") == F.col("component_id")).alias("kept"))
