"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages, vectors and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from probelake.llm import bpe, fingerprints, line_dedup, near_dup, neighbours, packing, preferences, quality, substring_dedup, warc

DOCS = "doc_id long, text string, row string, id long"


def made_texts(seed: int, n: int, words: int) -> list[str]:
    """Random prose with shared passages, copies and small edits."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 5))) for _ in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(1, words))) for _ in range(n)]
    for i in range(0, n, 3):
        source = texts[pick.randrange(n)].split(" ")
        start = pick.randrange(len(source))
        texts[i] = pick.choice([texts[i] + "\t" + " ".join(source[start:]), " ".join(source),
                                " ".join(w if pick.random() > 0.02 else "x" for w in source)])
    return [*texts, "", "  \n ", "word", "Word", "a b", "A  b "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra", -i) for i, text in enumerate(made_texts(1, 90, 160))] + [(500, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_encoding_equals_tokenizers_library(spark, docs):
    pick = random.Random(5)
    odd = ["".join(pick.choices(["a", " ", "\n", "  ", "é", "中", "9", "'s", "!", " ", "<|endoftext|>", "the"], k=30)) for _ in range(300)]
    more = docs.union(spark.createDataFrame([(1000 + i, text, None, None) for i, text in enumerate(odd)], DOCS))
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    found = by_id(bpe.decode(bpe.encode(more)))
    for key, text in texts_of(more).items():
        assert np.frombuffer(found[key].ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert found[key].text == text


def test_packing_covers_every_token_once(docs):
    pieces = packing.pack(docs, max_length=64).collect()
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for key, text in texts_of(docs).items():
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 64 for p in own)


def test_very_long_white_space_is_packed(spark):
    text = "a" + " " * 2_000_000 + "b\n"
    found = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in found]).tolist()
    assert ids == [*Tokenizer.from_file(bpe.vocabulary_path()).encode(text, add_special_tokens=False).ids, packing.END]


@pytest.mark.parametrize("window", [5, 12, 50])
def test_covers_align_every_pair_of_offsets(window):
    period, members = substring_dedup.cover(window)
    assert all(any((i + s) % period in members and (j + s) % period in members for s in range(period))
               for i in range(period) for j in range(period))


@pytest.mark.parametrize("window", [5, 50])
def test_passages_of_earlier_documents_go(docs, window):
    words = {key: text.encode().split() for key, text in texts_of(docs).items()}
    first: dict = {}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i:i + window]), key)
    found = {r["row"]["doc_id"]: r for r in substring_dedup.remove_repeats(docs, window=window).collect()}
    for key, own in words.items():
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i:i + window])] < key for j in range(i, i + window)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        assert (found[key].n_words, found[key].n_removed, found[key].kept) == (len(own), len(gone), kept)


def test_near_duplicate_groups(docs):
    sets = {}
    for key, text in texts_of(docs).items():
        words = text.encode().lower().split()
        sets[key] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    group = {key: key for key in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    found = by_id(near_dup.near_duplicate_groups(docs))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == \
        {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_documents_of_shared_blocks_lose_no_link(spark, monkeypatch):
    # Pairs share nine of ten blocks, and every block is in many documents.
    pick = random.Random(11)
    blocks = [" ".join(f"{pick.randrange(10**6)}" for _ in range(30)) for _ in range(60)]
    texts = []
    for _ in range(250):
        chosen = pick.sample(blocks, 11)
        texts += [" ".join(chosen[:10]), " ".join([*chosen[:9], chosen[10]])]
    sets = [set(near_dup.shingles(near_dup.WordHashes(), t.encode(), 5).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (near_dup.BLOCK, 20):
        monkeypatch.setattr(near_dup, "BLOCK", size)
        found = {r.row.doc_id: r.component_id for r in near_dup.group_near_duplicates(docs).collect()}
        assert found == dict(enumerate(group)) and len(set(group)) < 260


def test_unlike_copies_of_one_text_meet_few_nodes_and_lose_no_link(spark):
    # Made-up copies of one text with up to a fifth of their words replaced by common ones.
    pick = random.Random(5)
    base, texts = [f"w{pick.randrange(200)}" for _ in range(150)], []
    for _ in range(400):
        changed = pick.choice((0, 4, 10, 20, 30))
        places = set(pick.sample(range(150), changed))
        texts.append(" ".join(f"w{pick.randrange(200)}" if i in places else word for i, word in enumerate(base)))
    texts = sorted(set(texts))
    sets = [near_dup.shingles(near_dup.WordHashes(), t.encode(), 2) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    nodes = spark.createDataFrame([(i, near_dup.signature(s).view(np.int64).tolist()) for i, s in enumerate(sets)], "node long, signature array<long>")
    assert near_dup.candidates(nodes).count() < 2 * len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: r.component_id for r in near_dup.group_near_duplicates(docs, size=2).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) > 50


def test_unlike_documents_of_common_word_pairs_are_no_candidates(spark):
    rng = np.random.default_rng(5)
    # Made up for the test: every pair of these words is in several texts, but no two texts are alike.
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 150, 400)) for _ in range(300)]
    nodes = [(i, near_dup.signature(near_dup.shingles(near_dup.WordHashes(), t.encode(), 2)).view(np.int64).tolist()) for i, t in enumerate(texts)]
    assert near_dup.candidates(spark.createDataFrame(nodes, "node long, signature array<long>")).count() < len(texts) / 10


def test_bitmaps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for common, own in ((0, 1), (50, 5), (300, 80), (5000, 900)):
        both = rng.integers(0, 2**63, common, np.uint64)
        a, b = (near_dup.bitmap(np.append(both, rng.integers(0, 2**63, own, np.uint64))) for _ in range(2))
        assert len(a) == near_dup.BITMAP_WORDS
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= 2 * own
    assert not near_dup.bitmap(np.empty(0, np.uint64)).any()


def test_repeated_chunks_of_lines_stay_once(spark):
    pick = random.Random(2)
    passage = [f"shared line {i}" for i in range(12)]
    texts = ["\n".join([*(f"own {i} {pick.random()}" for _ in range(i % 4)), *passage, f"end {i}"]) for i in range(8)]
    texts += ["", "one line", "one line"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*texts, None])], DOCS)
    found = {r["row"]["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[0].kept == texts[0] and found[0].n_removed == 0
    for i in range(1, 8):
        kept = found[i].kept.split("\n")
        assert found[i].n_removed == found[i].n_lines - len(kept) > 0
        assert set(texts[i].split("\n")) - set(kept) <= set(passage) and kept[-1] == f"end {i}"
    assert [found[i].kept for i in (8, 9, 10, 11)] == ["", "one line", "one line", ""]


def test_matched_chunks_grow_to_the_whole_common_run(spark):
    passage = [f"shared line {i}" for i in range(30)]
    texts = ["\n".join([f"before {i}", *passage, f"after {i}"]) for i in range(4)]
    texts += [texts[0], "\n".join([*passage, *passage])]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = {r["row"]["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[0].kept == texts[0]
    assert [found[i].kept for i in (1, 2, 3)] == [f"before {i}\nafter {i}" for i in (1, 2, 3)]
    assert (found[4].n_removed, found[4].kept) == (32, "") and (found[5].n_removed, found[5].kept) == (60, "")


def test_fingerprints(spark, docs):
    found = by_id(fingerprints.fingerprint_texts(docs, ["doc_id"]))
    texts = texts_of(docs)
    equal = [(a, b) for a, b in combinations(texts, 2) if texts[a] == texts[b]]
    assert equal and all(found[a][1:] == found[b][1:] for a, b in equal)
    rng = random.Random(3)
    bits = [rng.getrandbits(128) for _ in range(40)]
    bits += [b ^ sum(1 << i for i in rng.sample(range(128), rng.randint(0, 8))) for b in bits]
    signed = [tuple(int.from_bytes(part, "big", signed=True) for part in (b.to_bytes(16, "big")[:8], b.to_bytes(16, "big")[8:])) for b in bits]
    near = fingerprints.within_radius(spark.createDataFrame(signed, "high long, low long"), 6).collect()
    expected = {(min(a, b), max(a, b)) for (a, x), (b, y) in combinations(list(zip(signed, bits)), 2) if a != b and (x ^ y).bit_count() <= 6}
    assert {((r.high_a, r.low_a), (r.high_b, r.low_b)) for r in near} == expected and len(near) == len(expected)


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    pages = [(i, f"http://a/{i}\r\nX: y" if i % 5 else None, "é" * (i % 7) * 30) for i in range(60)] + [(60, "http://a", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(warc.pages_to_archive(frame), str(tmp_path))
    found = warc.read_archives(files, range_bytes=97).collect()
    assert len(found) == len(pages)
    first: dict = {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record = next(r for r in found if r.record_id == f"urn:page:{page_id}")
        again = first.setdefault(payload, page_id) != page_id and len(payload) >= 100
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert record.refers_to == (f"urn:page:{first[payload]}" if again else None)
        assert record.payload == (None if again else payload)


def test_neighbours_with_copies_and_broken_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = [rng.normal(size=8).round(2).tolist() for _ in range(600)]
    vectors[100:160] = [vectors[100]] * 60
    broken = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8]
    rows = list(enumerate(vectors + broken))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.neighbours_of_every_twentieth(frame).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    table, hits = np.array(vectors), 0
    for query in range(0, 600, 20):
        scores = table @ table[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores.round(9)))[:20]
        got = [found[query][rank][0] for rank in range(1, 21)]
        hits += len({*got} & {*best.tolist()})
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 600


def test_neighbours_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 10)
    table = np.random.default_rng(7).normal(size=(8000, 64))
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    frame = spark.createDataFrame(list(enumerate(table.tolist())), "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 40 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = table[::40] @ table.T
    scores[np.arange(200), np.arange(0, 8000, 40)] = -np.inf
    hits = sum(len(found[40 * i] & {*np.argsort(-row)[:20].tolist()}) for i, row in enumerate(scores))
    assert hits >= 0.9 * 200 * 20


def test_quality_on_held_out_documents(spark):
    pick = random.Random(4)
    def text(good: bool) -> str:
        lines = [" ".join(pick.choices(["the", "cat", "sat", "often", "there"], k=9)) + "." for _ in range(6)]
        return "\n".join(lines if good else [line.upper().replace(" ", "!! ") for line in lines])
    rows = [(i, text(i % 4 > 0), None, None) for i in range(400)] + [(400, None, None, None), (401, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(401, None)], "doc_id long, quality int")
    found = by_id(quality.scored_documents(docs, labels))
    held = [i for i in range(400) if found[i].held_out]
    assert len(found) == 402 and len(held) > 90 and sum(found[i].predicted == int(i % 4 > 0) for i in held) > 0.95 * len(held)
    assert found[400].score == found[401].score and 0 <= found[400].score <= 1


def test_preferences_render_the_common_turns_once(spark):
    rows = [(1, True, 0, "user", "hi"), (1, True, 1, "assistant", "good"), (1, False, 0, "user", "hi"), (1, False, 1, "assistant", "bad"),
            (1, False, 2, "user", None), (2, True, 0, "user", "same"), (2, False, 0, "user", "same"), (3, True, None, None, "x")]
    found = by_id(preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, preferred boolean, turn int, role string, text string")))
    assert found[1].prompt == "<|user|>\nhi<|end|>\n" and found[1].prompt_turns == 1
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(s) for s in found[1].rejected][1:] == [("bad<|end|>\n", True), ("<|user|>\n", False), ("<|end|>\n", False)]
    assert found[2].chosen == found[2].rejected == [] and found[3].prompt == "" and found[3].rejected == []


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for job in (near_dup.near_duplicate_groups, substring_dedup.documents_without_repeats, packing.packed_documents,
                line_dedup.documents_without_repeated_lines, bpe.encode):
        assert job(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.neighbours_of_every_twentieth(vectors).count() == 0


def test_pipeline_stages_keep_the_columns(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_a_very_long_labelled_text_is_scored_but_not_learned_from(spark):
    rows = [(i, "\n".join(["some plain words in a line"] * 3 if i % 2 else ["$$$ 000 |||"] * 4)) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(61)], "doc_id long, quality int")
    without = quality.train(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    docs = spark.createDataFrame([*rows, (60, "some plain words in a line\n" * 30_000)], "doc_id long, text string")
    field = quality.train(docs, labels)
    assert (field.weights == without.weights).all() and field.stay == without.stay
    assert {r.doc_id: r.score > 0.5 for r in quality.score(docs, field).collect()} == {i: i % 2 == 1 or i == 60 for i in range(61)}


def test_archives_on_s3_open_by_each_of_its_names(monkeypatch):
    opened = []
    monkeypatch.setattr(warc, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=opened.append)))
    for path in ("s3a://bucket/a", "s3n://bucket/a", "s3://bucket/a", "file:///s3a://x"):
        warc.opened(path)
    assert opened == ["s3://bucket/a"] * 3 + ["file:///s3a://x"]
