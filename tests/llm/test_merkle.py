"""The Merkle manifest against a plain Python tree.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from probelake.llm import merkle

FAN_OUT = merkle.FAN_OUT


def h(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i:i + FAN_OUT]) for i in range(0, len(found[-1]), FAN_OUT)])
    return found


def path(tree: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    """Siblings before and after the node on each level from a leaf to the root."""
    beside = []
    for level in tree[:-1]:
        first = at // FAN_OUT * FAN_OUT
        beside.append((level[first:at], level[at + 1:first + FAN_OUT]))
        at //= FAN_OUT
    return beside


def expected(rows: list[tuple]) -> list[tuple]:
    """(id, digest, subroot, root, proof, folded) of rows (group, id, text, found text)."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    of = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, h(r[2]))) for g in groups}
    trees = {g: levels([h(r[2]) for r in of[g]]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    out = []
    for place, g in enumerate(groups):
        for at, (_, key, text, found) in enumerate(of[g]):
            beside, folded = path(trees[g], at) + path(top, place), h(found)
            for before, after in beside:
                folded = h(*before, folded, *after)
            proof = h(*(digest for before, after in beside for digest in before + after))
            out.append((key, h(text), trees[g][-1][0], top[-1][0], proof, folded))
    return sorted(out, key=repr)


GROUPS = {
    "empty": [],
    "one row": [("a", 1, "x", "x")],
    "one row, changed": [("a", 1, "x", "y")],
    "one group": [("a", i, str(i), str(i)) for i in range(9)],
    "uneven groups": [(g, 7 * i % 101, f"{g}{i}", f"{g}{i}" if i % 3 else "changed")
                      for g, n in ((None, 1), ("", 8), ("a", 65), ("é", 2), ("b", 73)) for i in range(n)],
    "many groups": [(f"g{i}", i, str(i), str(i)) for i in range(10)],
    "repeated rows and null ids": [("a", i, t, t) for i in (None, None, 3, 3) for t in ("x", "x", "y")],
}


@pytest.mark.parametrize("name", GROUPS)
def test_proofs_equal_a_plain_tree(spark, tmp_path, name):
    rows = spark.createDataFrame(GROUPS[name], "group string, id long, text string, copy string")
    digests = [F.unhex(F.sha2(c, 256)).alias(as_) for c, as_ in (("text", "digest"), ("copy", "found"))]
    merkle.build(rows.select("group", "id", *digests), str(tmp_path / "manifest"))
    found = merkle.verify(spark, str(tmp_path / "manifest"))
    found = found.select("id", *(merkle.hexadecimal(F.col(c)) for c in ("digest", "subroot", "root", "proof", "folded")))
    assert sorted(map(tuple, found.collect()), key=repr) == expected(GROUPS[name])


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (None, "é"), (1, "")], "a long, b string")
    found = [r[0] for r in rows.select(merkle.hexadecimal(merkle.digest_of(F.col("a"), F.col("b")))).collect()]
    assert found == [h("1:1-"), h("1:11:-"), h("-2:é"), h("1:10:")]
