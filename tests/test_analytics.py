"""Analytics on small made-up measurement rows with ties, gaps and NULLs."""

from __future__ import annotations

import datetime as dt

import pytest

from probelake.config import prepare_session
from probelake.operators import analytics as A

T = dt.datetime


@pytest.fixture()
def facts(spark):
    prepare_session(spark)
    rows = [
        ("http_requests", "a", T(2019, 1, 1, 10), "AA", "AS2"),
        ("http_requests", "b", T(2019, 1, 1, 11), "AA", "AS1"),
        ("http_requests", "c", T(2019, 1, 2, 11), "AA", "AS1"),
        ("http_requests", "d", T(2019, 1, 3, 11), "AA", "AS2"),
        ("http_requests", "e", T(2019, 1, 29, 0), "AA", "AS3"),
        ("tor", "f", T(2020, 5, 1, 0), None, "AS9"),
        ("tor", "g", None, "BB", "AS9"),
    ]
    return spark.createDataFrame(
        rows, "test_name string, id string, measurement_start_time timestamp, probe_cc string, probe_asn string")


def test_top_asns_break_ties_by_network(facts):
    got = [(r["rank"], r["probe_asn"], r["facts"]) for r in A.top_asns_per_country(facts, 5).orderBy("rank").collect()]
    assert got == [(1, "AS1", 2), (2, "AS2", 2), (3, "AS3", 1)]


def test_rolling_window_counts_calendar_days(facts):
    got = {r["day"]: (r["facts"], r["rolling_28"]) for r in A.rolling_28day_counts(facts).collect()}
    assert got[dt.date(2019, 1, 3)] == (1, 4)
    assert got[dt.date(2019, 1, 29)] == (1, 3)


def test_test_mix_and_rollup(facts):
    mix = {(r["probe_cc"], r["year"]): tuple(r)[2:] for r in A.test_mix_by_country(facts).collect()}
    assert mix[("AA", 2019)] == (5, 0, 0, 0, 0, 5)
    assert mix[(None, 2020)] == (0, 0, 0, 1, 0, 1)
    levels = {(r["level"], r["test_name"], r["year"], r["probe_cc"]): r["facts"]
              for r in A.country_year_rollup(facts).collect()}
    assert levels[(0, None, None, None)] == 6
    assert levels[(3, "tor", 2020, None)] == 1 and levels[(2, "tor", 2020, None)] == 1


def test_year_over_year(spark):
    rows = [("t", "AA", 2018, 2), ("t", "AA", 2019, 3), ("t", "AA", 2021, 1)]
    df = spark.createDataFrame(rows, "test_name string, probe_cc string, year int, count bigint")
    got = {r["year"]: (r["previous"], r["growth"]) for r in A.year_over_year_growth(df).collect()}
    assert got == {2018: (0, None), 2019: (2, 0.5), 2021: (0, None)}


def test_histogram_clamps(spark):
    rows = [("x", T(2019, 1, 1), f) for f in (1.0, -0.5, 0.05, 0.95, None)]
    df = spark.createDataFrame(rows, "id string, measurement_start_time timestamp, factor double")
    got = {r["bucket"]: r["measurements"] for r in A.http_factor_histogram(df).collect()}
    assert got == {9: 2, 0: 2}


def test_coverage_gaps_and_blocking(spark):
    prepare_session(spark)
    days = [d for d in range(1, 32) if d not in (5, 6)]
    rows = [("m", "http_requests", T(2019, 1, d, 12), "AA", "AS1") for d in days]
    df = spark.createDataFrame(rows, "id string, test_name string, measurement_start_time timestamp, "
                                     "probe_cc string, probe_asn string")
    got = [tuple(r) for r in A.daily_coverage_gaps(df).collect()]
    assert got == [("AA", dt.date(2019, 1, 1), 31, 29, 2, dt.date(2019, 1, 5))]
    months = [dt.date(2019, m, 1) for m in range(1, 8)]
    rates = [0.10, 0.11, 0.09, 0.10, 0.10, 0.12, 0.60]
    tam = spark.createDataFrame([("AA", m, 100, 100, int(r * 100), r) for m, r in zip(months, rates)],
                                "probe_cc string, month date, measurements long, with_result long, "
                                "mismatches long, mismatch_rate double")
    flagged = [r["month"] for r in A.blocking_anomalies(tam).collect()]
    assert flagged == [dt.date(2019, 7, 1)]
