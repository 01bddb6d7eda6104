"""Erased reports, restored countries, faults of lookup tables and facts with results.

All identifiers, countries and networks here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest

import fixture
from probelake.config import TESTS, prepare_session
from probelake.operators.incidents import compare_tools
from probelake.plans import corrections, load, report
from probelake.schemas import FACT_COLUMNS
from probelake.sources.lake import TABLES, Lake
from probelake.sources.manifest import write_key_lists
from probelake.sources.tables import InputTables

WEB_KEY = "2020-01-01/r8-CN-AS1-web_connectivity-w.json"
GONE_KEY = "2020-01-01/r9-CN-AS1-web_connectivity-gone.json"


def web_line(**fields) -> bytes:
    return fixture._line(id="w1", test_name="web_connectivity", measurement_start_time="2020-01-01 00:00:00", report_id="r8", **fields)


@pytest.fixture()
def tables(spark, scratch):
    prepare_session(spark)
    lines = [web_line(test_keys={"accessible": False, "blocking": "dns"}), web_line(test_keys={"accessible": False, "blocking": "dns"}, probe_cc=None),
             web_line(test_keys={"accessible": True, "blocking": False}), web_line(), web_line(test_keys={"accessible": "no"})]
    fixture.write_tables(spark, f"{scratch}/tables", extra_lines=[(WEB_KEY, line) for line in lines])
    return InputTables(spark, f"{scratch}/tables")


def contents(lake: Lake, gone: tuple[str, ...] = ()) -> dict[str, list[str]]:
    return {table: sorted(str(r) for r in lake.read(table).collect() if table == "start_time_table" or r.report_id not in gone) for table in TABLES}


def test_erased_reports_leave_no_row_and_no_file(tables, scratch):
    spark, lake, full = tables.spark, Lake(tables.spark, f"{scratch}/lake"), Lake(tables.spark, f"{scratch}/full")
    for each in (lake, full):
        load.load_history(tables, each)
    withdrawn = spark.createDataFrame([("r2",), ("r3",), ("R1",), (None,)], "report_id string")
    removed = {(r.test_name, r.batch): (r.facts, r.times, r.reports) for r in corrections.erase_reports(lake, withdrawn).collect()}
    # The second batch loses everything; in the first, one time was the withdrawn fact's alone.
    assert removed == {("http_requests", fixture.BATCH_A): (1, 1, 1), ("http_requests", fixture.BATCH_B): (3, 3, 2)}
    left, before = contents(lake), contents(full, ("r2", "r3"))
    assert left["test_table"] == before["test_table"] and left["report_table"] == before["report_table"]
    times = {t for r in lake.read("test_table").collect() for t in (r.measurement_start_time, r.test_start_time)}
    assert {r.start_time for r in lake.read("start_time_table").collect()} == times and None in times
    for table in ("test_table", "report_table"):
        files = [f"{at}/{name}" for at, _, names in os.walk(lake.path(table)) for name in names if name.endswith(".parquet")]
        assert not {"r2", "r3"} & {r.report_id for f in files for r in spark.read.parquet(f).select("report_id").collect()}
    assert spark.read.schema(lake.read("test_table").schema).parquet(lake.pair_path("test_table", "http_requests", fixture.BATCH_B)).count() == 0
    assert corrections.erase_reports(lake, withdrawn).collect() == []
    assert contents(lake) == left


def test_restored_countries(spark, scratch):
    at = dt.datetime(2020, 1, 1)
    given = [("CN", "AS1"), ("CN", " AS1 "), ("IN", "AS1"), ("IN", "AS2"), ("CN", "AS2"), ("ZZ", "AS1 "), (None, "AS2"), ("us", "AS1"), ("zz", "AS1"),
             ("CN\n", "AS3"), ("", None), ("ZZ", "AS0"), ("US", "AS0"), ("US", ""), ("ZZ", " "), ("ßß", "AS1"), ("U", "AS9")]
    rows = [(TESTS[i % 5], str(i), at, None, code, network, "r") for i, (code, network) in enumerate(given)]
    found = corrections.restore_countries(spark.createDataFrame(
        rows, "test_name string, id string, measurement_start_time timestamp, test_start_time timestamp, probe_cc string, probe_asn string, report_id string"),
        f"{scratch}/facts")
    assert found.columns == ["test_name", *FACT_COLUMNS, "country", "source"]
    assert {int(r.id): (r.country, r.source) for r in found.collect()} == {
        5: ("CN", "network"), 6: ("CN", "network"), 7: ("US", "case"), 8: ("CN", "network"), 9: ("ZZ", "unknown"), 10: ("ZZ", "unknown"),
        11: ("ZZ", "unknown"), 14: ("ZZ", "unknown"), 15: ("CN", "network"), 16: ("ZZ", "unknown")}
    assert all((r.probe_cc, r.probe_asn) == given[int(r.id)] for r in found.collect())
    stored = {int(r.id): r.probe_cc for r in spark.read.parquet(f"{scratch}/facts").collect()}
    assert len(stored) == len(given) and stored[0] == "CN" and stored[7] == "US" and stored[12] == "US"


def test_lookup_faults(spark):
    population = spark.createDataFrame(
        [("AAA", 2019, 1.0), ("BBB", 2019, None), ("CCC", 2019, 1.0), ("CCC", 2019, 1.0), ("DDD", 2019, None), ("DDD", 2019, 2.0), ("WLD", 2019, 9.0),
         ("WLD", 2019, 9.0), ("EEE", 2018, 1.0), ("FFF", 2019, 1.0)], "iso_code_3 string, year int, value double")
    codes = spark.createDataFrame(
        [("A", "AA", "AAA"), ("A", "AA", "AAA"), ("B", "BB", "BBB"), ("C", "CC", "CCC"), ("C2", None, "CCC"), ("D", "DD", "DDD"), ("E", "EE", "EEE"),
         ("F", None, "FFF"), ("none", "NN", None)], "name string, alpha_2 string, alpha_3 string")
    assert sorted(map(tuple, report.lookup_faults(population, codes).collect())) == [
        ("no_alpha_2", "CCC", 1), ("no_alpha_2", "FFF", 1), ("no_country", "WLD", 1), ("no_population", "EEE", 1), ("no_value", "BBB", 1),
        ("several_places", "CCC", 4), ("several_places", "DDD", 2)]
    assert report.lookup_faults(population.limit(0), codes.limit(0)).collect() == []


def test_compared_tools_match_brute_force(spark):
    # Repeats, nulls and an unknown network, spread over a few networks and days.
    pick = random.Random(5).choice
    rows = [(pick(("a", "b", "b/x", None)), pick((True, False, None)), pick(("CN", "IN", None)), pick(("AS1", "AS2", "AS0", None)),
             pick((dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 2, 5), None))) for _ in range(400)]
    rates = defaultdict(lambda: defaultdict(list))
    for tool, worked, country, network, at in rows:
        if None not in (tool, worked, country, network, at) and network != "AS0":
            rates[country, network, at.date()][tool].append(worked)
    want = defaultdict(Counter)
    for (country, _, _), tools in rates.items():
        for a in tools:
            for b in (b for b in tools if a < b):
                one, other = (Fraction(sum(tools[t]), len(tools[t])) for t in (a, b))
                want[country, a, b].update(compared=1, better=one > other, worse=one < other)
    found = compare_tools(spark.createDataFrame(rows, "tool string, worked boolean, probe_cc string, probe_asn string, measurement_start_time timestamp"))
    assert len(want) > 3
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {k: (n["compared"], n["better"], n["worse"]) for k, n in want.items()}


def test_facts_with_results(tables, scratch):
    lake = Lake(tables.spark, f"{scratch}/lake")
    # A listed file of this test that was never stored is left out of the repaired lists.
    tables.spark.createDataFrame([("2020-01", GONE_KEY)], "batch string, key string").write.mode("append").parquet(f"{tables.folder}/key_manifest.parquet")
    found = corrections.run_load_web_connectivity(tables.spark, tables.folder).collect()
    assert sorted((r.batch, r.id, str(r.accessible), str(r.blocking)) for r in found) == [
        ("2020-01", "w1", "False", "dns"), ("2020-01", "w1", "None", "None"), ("2020-01", "w1", "True", "false")]

    load.load_history(tables, lake)
    others = contents(lake)
    listed = tables.spark.createDataFrame([("2020-01", WEB_KEY)], "batch string, key string")
    write_key_lists(listed, f"{scratch}/lists")
    for _ in range(2):
        load.load_with_results(replace(tables, key_lists=f"{scratch}/lists"), lake)
        now = contents(lake)
        assert {t: [r for r in rows if "web_connectivity" not in r] for t, rows in now.items()} == others
        assert len(now["test_table"]) == len(others["test_table"]) + 3
    # A full load of the other tests keeps it.
    load.load_history(tables, lake)
    assert contents(lake) == now
