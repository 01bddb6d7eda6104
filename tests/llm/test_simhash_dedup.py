"""SimHash groups against brute force.  All texts and fingerprints are made up for the tests."""

from __future__ import annotations

import random

import xxhash

from probelake.llm import simhash_dedup
from probelake.operators.graph import connected_components


def groups(prints: dict[int, int]) -> dict[int, int]:
    """Smallest key that links of at most three bits reach, comparing all pairs."""
    found = {}
    for key in sorted(prints):
        if key in found:
            continue
        found[key], todo = key, [key]
        while todo:
            at = prints[todo.pop()]
            near = [k for k, other in prints.items() if k not in found and (at ^ other).bit_count() <= 3]
            found |= dict.fromkeys(near, key)
            todo += near
    return found


def plain_print(text: str) -> int:
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_documents(spark):
    pick = random.Random(3)
    texts = [" ".join(pick.choices(["a", "Bb", "cé", "dd", "É", "f\x0bg"], k=pick.choice([1, 2, 3, 40, 300]))) for _ in range(150)]
    texts += [t.upper() for t in texts[:20]] + [t + "  x" for t in texts[:60]] + ["", " \n", "word " * 120_000]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(1000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, node long")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicate_documents(docs).collect()}
    prints = {r[0]: plain_print(r[1] or "") for r in rows}
    assert found == {key: (f"{prints[key]:016x}", group) for key, group in groups(prints).items()}


def test_links_connect_all_near_fingerprints_in_short_and_cut_lists(spark):
    pick = random.Random(7)
    centres = [pick.getrandbits(64) for _ in range(30)]
    prints = {centre ^ sum({1 << pick.randrange(64) for _ in range(pick.randrange(5))}) for centre in centres for _ in range(40)}
    prints = dict(enumerate(sorted(prints)))
    rows = spark.createDataFrame([(p - (p >> 63 << 64), key) for key, p in prints.items()], "print long, node long")
    for size in (simhash_dedup.LIST_SIZE, 2):
        found = {r.node: r.component for r in connected_components(simhash_dedup.links(rows, size)).collect()}
        assert {key: found.get(key, key) for key in prints} == groups(prints)


def test_rows_without_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "other words here"), (None, "alone in here")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash_dedup.near_duplicate_documents(docs).collect()}
    assert found == {(None, 4), (4, 4), (None, None)}
    assert simhash_dedup.near_duplicate_documents(docs.limit(0)).collect() == []
