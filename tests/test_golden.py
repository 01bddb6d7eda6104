"""Hand-checked results on the small fixture: parsing, batch loads, the report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixture
from probelake.config import prepare_session
from probelake.operators import measurements
from probelake.operators.measurements import batch_records
from probelake.plans import load as L
from probelake.plans import report as R
from probelake.sources.lake import Lake
from probelake.sources.tables import InputTables


@pytest.fixture()
def tables(spark, scratch):
    prepare_session(spark)
    fixture.write_tables(spark, f"{scratch}/in")
    return InputTables(spark, f"{scratch}/in")


def test_records_per_batch(tables):
    recs = batch_records(tables, ["http_requests"])
    counts = {r["batch"]: r["count"] for r in recs.groupBy("batch").count().collect()}
    assert counts == {fixture.BATCH_A: 6, fixture.BATCH_B: 3}


def test_load_batch_tables(tables, scratch):
    lake = Lake(tables.spark, f"{scratch}/lake")
    facts = L.load_batch(tables, lake, "http_requests", fixture.BATCH_A)
    assert facts.count() == 5
    times = lake.read("start_time_table", "http_requests", [fixture.BATCH_A])
    assert times.count() == 4
    reports = lake.read("report_table", "http_requests", [fixture.BATCH_A])
    assert reports.count() == 3
    row = times.where(F.col("start_time") == dt.datetime(2019, 12, 31, 23, 59, 59)).first()
    assert (row["hour"], row["day"], row["weekday"], row["week"], row["month"], row["year"]) == (23, 31, 3, 1, 12, 2019)
    nulls = times.where(F.col("start_time").isNull()).first()
    assert nulls is not None and nulls["year"] is None and nulls["hour"] is None


def test_history_and_consolidation(tables, scratch):
    lake = Lake(tables.spark, f"{scratch}/lake")
    L.load_history(tables, lake, tests=["http_requests"])
    per_batch = {r["batch"]: r["count"] for r in lake.read("test_table").groupBy("batch").count().collect()}
    assert per_batch == {fixture.BATCH_A: 5, fixture.BATCH_B: 3}
    facts = L.consolidate_lake(lake, "http_requests")
    assert facts.count() == 7
    times = tables.spark.read.parquet(f"{lake.root}/consolidated/http_requests/start_time_table")
    assert times.count() == 5


def test_population_report(tables, scratch):
    lake = Lake(tables.spark, f"{scratch}/lake")
    L.load_history(tables, lake, tests=["http_requests"])
    facts = L.consolidate_lake(lake, "http_requests")
    codes = R.report_codes(tables.population, tables.country_codes, 2019, 2)
    assert sorted(r["alpha_2"] for r in codes.collect()) == ["CN", "IN", "ZZ"]
    report = sorted(tuple(r) for r in R.population_report(facts, codes).collect())
    assert report == [("CN", 2019, 2), ("CN", 2020, 1), ("IN", 2020, 1), ("ZZ", 2019, 1)]


def test_top_countries_skip_aggregates_and_break_ties(tables):
    spark = tables.spark
    pop = spark.createDataFrame(
        [("A", "AAA", "POP.TOTAL", 2019, 5.0), ("B", "BBB", "POP.TOTAL", 2019, 5.0), ("W", "WLD", "POP.TOTAL", 2019, 9.0)],
        "country_name string, iso_code_3 string, indicator_code string, year int, value double",
    )
    codes = spark.createDataFrame([("A", "AA", "AAA"), ("B", "BB", "BBB")], "name string, alpha_2 string, alpha_3 string")
    assert [r["alpha_2"] for r in R.top_countries(pop, codes, 2019, 1).collect()] == ["AA"]


def test_rerun_is_idempotent_and_leaves_other_batches(tables, scratch):
    lake = Lake(tables.spark, f"{scratch}/lake")
    L.load_history(tables, lake)
    before = sorted(map(tuple, lake.read("start_time_table").collect()), key=str)
    L.rerun_batch(tables, lake, [("http_requests", fixture.BATCH_A)])
    L.rerun_batch(tables, lake, [("http_requests", fixture.BATCH_A)])
    after = sorted(map(tuple, lake.read("start_time_table").collect()), key=str)
    assert before == after


def test_reload_removes_stale_months_and_empty_batches(spark, scratch):
    prepare_session(spark)
    folder = f"{scratch}/in"
    fixture.write_tables(spark, folder)
    lake = Lake(spark, f"{scratch}/lake")
    L.load_history(InputTables(spark, folder), lake)
    months = {(r["year"], r["month"]) for r in lake.read("start_time_table", "http_requests", [fixture.BATCH_B]).collect()}
    assert (2020, 1) in months and (2019, 12) in months
    # the manifest of the second batch now lists nothing for the test
    spark.createDataFrame([(fixture.BATCH_A, fixture.KEY_A)], "batch string, key string").write.mode(
        "overwrite").parquet(f"{folder}/key_manifest.parquet")
    L.rerun_batch(InputTables(spark, folder), lake, [("http_requests", fixture.BATCH_B)])
    assert lake.read("start_time_table", "http_requests", [fixture.BATCH_B]).count() == 0
    assert lake.read("test_table", "http_requests", [fixture.BATCH_B]).count() == 0
    assert lake.read("test_table", "http_requests", [fixture.BATCH_A]).count() == 5


def test_missing_object_fails(spark, scratch):
    prepare_session(spark)
    folder = f"{scratch}/in"
    fixture.write_tables(spark, folder)
    spark.createDataFrame([(fixture.KEY_A, dt.datetime(2020, 1, 1))], "key string, uploaded_at timestamp").write.mode(
        "overwrite").parquet(f"{folder}/source_objects.parquet")
    with pytest.raises(FileNotFoundError):
        L.load_history(InputTables(spark, folder), Lake(spark, f"{scratch}/lake"), tests=["http_requests"])


def test_only_lines_of_the_files_asked_for_are_parsed(tables, scratch, monkeypatch):
    parsed, parse = [], measurements.records
    monkeypatch.setattr(measurements, "records", lambda lines, *more: parsed.append(lines) or parse(lines, *more))
    lake = Lake(tables.spark, f"{scratch}/lake")
    L.load_history(tables, lake, keys=tables.objects.where(F.col("key") == fixture.KEY_B).select("key"))
    assert {r.key for lines in parsed for r in lines.select("key").distinct().collect()} == {fixture.KEY_B}
    assert {r.batch for r in lake.read("test_table").collect()} == {fixture.BATCH_B}
