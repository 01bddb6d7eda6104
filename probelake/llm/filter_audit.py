"""How filters of a corpus interact: what each one removes, alone and in every order.

A chain of filters hides what each is worth, since a filter only sees what the earlier
ones left.  The audit counts the documents by the set of filters that they fail, which
gives the number that any *coalition* of filters removes.  From these follow

* the counts of every step of every order, as differences between two coalitions;
* the Shapley value of each filter: its share of all removals, fair to every order.  It
  is the exact solution of a least squares problem over the coalitions, in which the
  shares must add up to what all filters remove.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.text import map_rows, settled

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")

# What separates words, and the characters that mark code and markup.
SPACE = " \t\n\x0b\f\r"
MARKS = "[#$%&*|]"


def solved(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The exact solution of a regular system of linear equations, for all right sides."""
    rows = [a + b for a, b in zip(matrix, right)]
    size = len(rows)
    for i in range(size):
        at = next(k for k in range(i, size) if rows[k][i])
        rows[i], rows[at] = rows[at], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(size):
            if k != i:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[size:] for row in rows]


@lru_cache
def shares(filters: int) -> list[list[Fraction]]:
    """For each filter, the weight of each coalition's removals in its Shapley value.

    Coalitions are bit sets.  The values minimise the weighted squares of what a coalition
    removes less the sum of its members' values, under the condition that all values sum
    up to what all filters remove.  These normal equations are linear in the removals, so
    they are solved once for each coalition's removal set to one.
    """
    every = (1 << filters) - 1
    weight = {c: Fraction(filters - 1, comb(filters, c.bit_count()) * c.bit_count() * (filters - c.bit_count())) for c in range(1, every)}
    in_both = [[sum((w for c, w in weight.items() if c >> i & c >> k & 1), Fraction(0)) for k in range(filters)] for i in range(filters)]
    one, none = Fraction(1), Fraction(0)
    matrix = [row + [one] for row in in_both] + [[one] * filters + [none]]
    right = [[weight.get(c, none) * (c >> i & 1) for c in range(every + 1)] for i in range(filters)] + [[none] * every + [one]]
    return solved(matrix, right)[:filters]


def removed_by(counts: Sequence[int]) -> list[int]:
    """For each coalition, how many documents fail one of its filters at least.

    ``counts`` has the number of documents for each set of failed filters.
    """
    return [sum(n for failed, n in enumerate(counts) if failed & coalition) for coalition in range(len(counts))]


def steps(names: str, total: Sequence[int], good: Sequence[int], toxic: Sequence[int]) -> Iterator[tuple]:
    """Every step of every order of the filters, from the counts by failed filters."""
    removed, good, toxic = removed_by(total), removed_by(good), removed_by(toxic)
    documents, every, orders = sum(total), len(total) - 1, factorial(len(names))
    values = [int(orders * sum(w * r for w, r in zip(weights, removed))) for weights in shares(len(names))]
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after, own = before | 1 << i, removed[before | 1 << i] - removed[before]
            yield ("".join(names[k] for k in order), step, documents - removed[after], own, removed[1 << i] - own,
                   removed[every] - removed[every ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], values[i])
            before = after


def audit(failures: DataFrame, names: str) -> DataFrame:
    """The steps of all orders of the filters for each ``part``.

    ``failures`` has ``part``, a boolean column for each letter of ``names`` that says
    whether the document fails that filter, and ``good`` and ``toxic``.  Null counts as
    false, a null part as the empty one.  Columns: the order, ``step`` and, after it, the
    documents ``kept``; those ``removed`` by it, ``good_lost`` and ``toxic_lost`` among
    them; those ``redundant``, which fail its filter but were removed earlier;
    ``unique_fails``, which fail no other; and ``shapley``, the filter's removals summed
    over all orders.
    """
    sets = 1 << len(names)
    failed = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
    rows = failures.select(F.coalesce("part", F.lit("")).alias("part"), failed.alias("failed"), "good", "toxic")
    counts = rows.groupBy("part", "failed").agg(F.count("*").alias("total"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "total", "good", "toxic")).alias("counts"))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in batch.to_pylist():
                tables = [[0] * sets for _ in range(3)]
                for count in part["counts"]:
                    for table, kind in zip(tables, ("total", "good", "toxic")):
                        table[count["failed"]] = count[kind]
                for step in steps(names, *tables):
                    yield part["part"], *step

    return map_rows(parts, rows_of, STEPS)


def _words(text: Column) -> Column:
    """The words of a text; a text without words gives none."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+"))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters every document fails, by source, with its labels.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 2 % capital
    letters A-Z; D: a character of code or markup; E: the same text as a document with a
    smaller id.  A null text is empty and a null id larger than all others.  Of several
    labels of a document, one is enough to make it good or toxic.
    """
    text, words = F.coalesce("text", F.lit("")), F.col("words")
    read = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), F.col("source").alias("part"),
                       text.alias("text"), _words(text).alias("words"))
    capitals = F.length("text") - F.length(F.translate("text", ascii_uppercase, ""))
    read = settled(read.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), (F.size(words) < 200).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * capitals > 2 * F.length("text")).alias("C"), F.col("text").rlike(MARKS).alias("D")))
    first = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (read.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
            .select("part", "A", "B", "C", "D", F.col("first").isNull().alias("E"), "good", "toxic"))


def audited_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All orders of the five filters of documents, for each source."""
    return audit(document_failures(docs, labels), "ABCDE")
