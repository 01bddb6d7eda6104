"""The filter audit against running every order of the filters.  All rows are made up for the tests."""

from __future__ import annotations

import random
from itertools import permutations

from probelake.llm import filter_audit

NAMES = "ABCDE"


def run_all_orders(rows: list[tuple[str, str, bool, bool]]) -> set[tuple]:
    """Every step of every order on rows (part, failed filters, good, toxic)."""
    found = []
    for part in {r[0] for r in rows}:
        own, total = [r for r in rows if r[0] == part], dict.fromkeys(NAMES, 0)
        for order in permutations(NAMES):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                total[name] += len(gone)
                found.append((part, "".join(order), step, len(left), len(gone), sum(name in r[1] for r in own) - len(gone),
                              sum(r[1] == name for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone)))
        found = [(*r, total[r[1][r[2] - 1]]) if len(r) == 9 else r for r in found]
    return set(found)


def test_all_orders_of_random_failures(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["", "web", "books"]), "".join(n for n in NAMES if pick.random() < 0.3), pick.random() < 0.5, pick.random() < 0.2)
            for _ in range(400)]
    failures = spark.createDataFrame([(part or None, *(n in failed or None for n in NAMES), good, toxic) for part, failed, good, toxic in rows],
                                     "part string, A boolean, B boolean, C boolean, D boolean, E boolean, good boolean, toxic boolean")
    found = filter_audit.audit(failures, NAMES).collect()
    assert len(found) == 3 * 600
    assert set(map(tuple, found)) == run_all_orders(rows)
    assert filter_audit.audit(failures.limit(0), NAMES).collect() == []


def test_shares_are_those_of_the_average_order():
    removed = filter_audit.removed_by([0, 5, 3, 1, 2, 0, 7, 4])
    average = [0] * 3
    for order in permutations(range(3)):
        before = 0
        for i in order:
            average[i] += removed[before | 1 << i] - removed[before]
            before |= 1 << i
    assert [6 * sum(w * r for w, r in zip(weights, removed)) for weights in filter_audit.shares(3)] == average


def test_document_filters(spark):
    words = " ".join(f"w{i}" for i in range(200))
    texts = {1: (words, ""), 2: (words, "E"), 3: (words[:-5], "A"), 4: (" x" * 200, "B"), 5: (words + " y" * 202, ""),
             6: (words + " y" * 203, "B"), 7: ("ABC " + words, ""), 8: (words + "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "C"), 9: (words + "é|", "D"),
             10: (None, "A"), 11: ("", "AE"), 12: ("\x0b \n", "A"), 13: (words.replace(" ", "\u00a0"), "A"), None: (words, "E")}
    docs = spark.createDataFrame([(key, text, None if text is None else str(key), "x") for key, (text, _) in texts.items()],
                                 "doc_id long, text string, source string, words string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    found = {r.part: r for r in filter_audit.document_failures(docs, labels).collect()}
    expected = {None if text is None else str(key): failed for key, (text, failed) in texts.items()}
    assert {part: "".join(n for n in NAMES if r[n]) for part, r in found.items()} == expected
    assert (found["1"].good, found["1"].toxic) == (True, True)
    assert (bool(found["2"].good), found["2"].toxic) == (False, True)
    assert not any(r.good or r.toxic for part, r in found.items() if part not in ("1", "2"))
