"""Random lines: the Spark parse agrees with the plain-Python rules.

The generated records are made up for the test; values are drawn from the
right type, a wrong type, null, or left out.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from probelake.config import prepare_session
from probelake.operators.parse import records, typed_test_keys
from probelake.schemas import BASE_NAMES

KEY = "2020-01-01/r-XX-AS1-{}-1.json"

times = st.sampled_from(["2019-12-30 10:00:00", "2020-02-29T23:59:59Z", "30/12/2019 10:00", "n/a", "", None,
                         5, "2019", "2019-03", "10:00:00"])
strings = st.one_of(st.text(max_size=5), st.integers(-5, 5), st.none(), st.just({"code": 7}), st.just([1, "a"]))
doubles = st.one_of(st.floats(-100, 100, allow_nan=False).map(lambda x: round(x, 3)), st.integers(-3, 3),
                    st.sampled_from(["high", "NaN", True, None]))
ints = st.one_of(st.integers(-2**31, 2**31 - 1), st.sampled_from([2**40, 3.0, 3.5, "12", None, False]))
longs = st.one_of(st.integers(-2**40, 2**40), st.sampled_from([1.5, "300s", None]))
bools = st.sampled_from([True, False, None, "yes", 1])
KINDS = {"str": strings, "double": doubles, "int": ints, "long": longs, "bool": bools, "ts": times,
         "date": st.sampled_from(["2020-01-01", "01/01/2020", None, "2019", "2019-3-1", "2020-01-01 10:00:00"])}


@st.composite
def record(draw):
    test = draw(st.sampled_from(brute.TESTS + ("dns_consistency",)))
    obj = {}
    for name, kind in brute.BASE:
        if name == "test_name":
            obj[name] = test
        elif draw(st.booleans()):
            obj[name] = draw(KINDS[kind])
    keys = {}
    for name, kind in brute.KEYS.get(test, []):
        if draw(st.booleans()):
            keys[name] = draw(KINDS[kind])
    if draw(st.booleans()):
        keys["extra"] = draw(strings)
    obj["test_keys"] = keys if draw(st.integers(0, 9)) else draw(st.sampled_from([None, "x", [1], json.dumps(keys)]))
    return obj


@st.composite
def line(draw):
    shape = draw(st.integers(0, 9))
    if shape == 0:
        return draw(st.sampled_from([b"", b"  ", b"{oops", b"[1,2]", b"null"]))
    if shape == 1:
        return json.dumps([draw(record()), draw(record())]).encode()
    if shape == 2:
        whole = draw(st.sampled_from([draw(record()), [draw(record())]]))
        return json.dumps(whole).encode() + draw(st.sampled_from([b" x", b"{}", b",", b"]", b'{"id": "b"}']))
    if shape == 3:
        return json.dumps([json.dumps(draw(record())), draw(record())]).encode()
    if shape == 4:
        return b"{'id': 'a', 'test_name': 'tor'}"
    return json.dumps(draw(record())).encode()


def expected(rows):
    out = []
    for key, raw in rows:
        test = key.split("-")[-2]
        for kind, obj in brute.elements(raw):
            if kind != "obj" or test not in brute.KEYS:
                continue
            try:
                rec = brute.typed(obj, test)
            except brute.Bad:
                continue
            if rec["test_name"] == test:
                out.append(tuple(rec[n] for n, _ in brute.BASE) + (rec["test_keys"],))
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(st.sampled_from(brute.TESTS), line()), min_size=1, max_size=60))
def test_parse_matches_rules(spark, rows):
    prepare_session(spark)
    rows = [(KEY.format(t), raw) for t, raw in rows]
    df = spark.createDataFrame(rows, "key string, line binary")
    typed = {}
    for t in brute.TESTS:
        part = records(df, [t]).select(*BASE_NAMES, typed_test_keys(t).alias("k")).collect()
        typed[t] = [tuple(r[n] for n in BASE_NAMES) + (tuple(r["k"]),) for r in part]
    got = sorted((x for t in brute.TESTS for x in typed[t]), key=repr)
    assert got == expected(rows)
