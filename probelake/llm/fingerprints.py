"""SimHash fingerprints of texts, and the fingerprints within a Hamming radius.

A text's terms are its pairs of neighbouring words.  Each term is hashed to 128 bits
and votes for or against every bit with its number of letters as weight; the bits
that win are the fingerprint.  Texts with many terms in common differ in few bits.

Votes are counted for two bits at once, in the halves of a 64-bit sum, so one
aggregation with 64 sums replaces a row per bit.  Everything runs on built-in
functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
HALVES = 0x0000000100000001


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` with ``high`` and ``low``, the halves of the fingerprint of each key's text.

    Equal texts have equal fingerprints.  A text without words, or null, has
    fingerprint zero.  Rows that share a key are one text.
    """
    words = F.split(F.coalesce(text_col, F.lit("")), WHITE_SPACE)
    pairs = texts.select(*keys, words.alias("words")).select(
        *keys, F.inline(F.arrays_zip(F.col("words").alias("word"), F.slice("words", F.lit(2), F.size("words")).alias("next"))))
    weight = (F.length("word") + F.coalesce(F.length("next"), F.lit(0))).cast("long")
    terms = pairs.select(*keys, F.xxhash64("word", "next").alias("h0"), F.xxhash64("next", "word", F.lit(1)).alias("h1"), weight.alias("weight"))
    votes = [F.sum(F.shiftrightunsigned(f"h{half}", bit).bitwiseAND(F.lit(HALVES)) * F.col("weight")).alias(f"v{half}_{bit}")
             for half in (0, 1) for bit in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("weight"), *votes)

    def won(half: int) -> Column:
        bits = []
        for bit in range(32):
            votes = F.col(f"v{half}_{bit}")
            for at, count in ((bit, votes.bitwiseAND(F.lit(0xFFFFFFFF))), (bit + 32, F.shiftrightunsigned(votes, 32))):
                bits.append(F.shiftleft((2 * count > F.col("weight")).cast("long"), at))
        return reduce(Column.bitwiseOR, bits)

    return counted.select(*keys, won(0).alias("high"), won(1).alias("low"))


def distance(high_a: Column, low_a: Column, high_b: Column, low_b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(high_a.bitwiseXOR(high_b)) + F.bit_count(low_a.bitwiseXOR(low_b))


def likeness(high_a: Column, low_a: Column, high_b: Column, low_b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(high_a, low_a, high_b, low_b) / F.lit(float(BITS))


def hexadecimal(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def within_radius(prints: DataFrame, radius: int = 6) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    ``prints`` has ``high`` and ``low``.  The bits are cut into ``radius + 2`` blocks;
    two fingerprints within the radius agree in two blocks at least.  For each choice
    of two blocks a table holds the fingerprints with these blocks in front, so that a
    lookup by them finds every such pair.  Returns ``high_a, low_a, high_b, low_b,
    distance`` with the smaller fingerprint first; documents are expected to be joined
    to fingerprints, so equal ones never multiply.
    """
    distinct = prints.select("high", "low").dropna().distinct()
    bits = F.concat(F.lpad(F.bin("high"), 64, "0"), F.lpad(F.bin("low"), 64, "0"))
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [F.substring("bits", edges[i] + 1, edges[i + 1] - edges[i]) for i in range(blocks)]
    fronts = F.array(*(F.concat(F.lit(f"{i} {j} "), block[i], block[j]) for i, j in combinations(range(blocks), 2)))
    tables = distinct.withColumn("bits", bits).select("high", "low", F.explode(fronts).alias("front"))
    a, b = tables.alias("a"), tables.alias("b")
    apart = distance(F.col("a.high"), F.col("a.low"), F.col("b.high"), F.col("b.low"))
    before = F.struct("a.high", "a.low") < F.struct("b.high", "b.low")
    return (a.join(b, (F.col("a.front") == F.col("b.front")) & before & (apart <= radius))
            .select(F.col("a.high").alias("high_a"), F.col("a.low").alias("low_a"), F.col("b.high").alias("high_b"),
                    F.col("b.low").alias("low_b"), apart.alias("distance")).distinct())


def near_fingerprints(docs: DataFrame, radius: int = 6) -> DataFrame:
    """Pairs of distinct fingerprints of ``docs`` within the radius, as hexadecimal strings."""
    pairs = within_radius(fingerprint_texts(docs.select("doc_id", "text"), ["doc_id"]), radius)
    return pairs.select(hexadecimal(F.col("high_a"), F.col("low_a")).alias("fingerprint"),
                        hexadecimal(F.col("high_b"), F.col("low_b")).alias("near_fingerprint"), "distance")
