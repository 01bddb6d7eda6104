"""Repaired manifests, audits, moves and reports of stored lakes, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest

import fixture
from probelake.config import prepare_session
from probelake.plans import load, report, upkeep
from probelake.sources.lake import TABLES, Lake, write_legacy_batches
from probelake.sources.manifest import read_manifest_files, repaired_manifest, write_key_lists
from probelake.sources.tables import InputTables

EMPTY_BATCH = "2020-02"


@pytest.fixture()
def tables(spark, scratch):
    """The fixture's files, one of them in two batches, and a batch whose only file has no record."""
    prepare_session(spark)
    empty = "2020-02-01/r9-CN-AS1-http_requests-z.json"
    fixture.write_tables(spark, f"{scratch}/tables", extra_lines=[(empty, b"")],
                         extra_manifest=[(EMPTY_BATCH, empty), (fixture.BATCH_B, fixture.KEY_A)])
    return InputTables(spark, f"{scratch}/tables")


def contents(lake: Lake) -> dict[str, list[str]]:
    return {table: sorted(map(str, lake.read(table).collect())) for table in TABLES}


def files(folder: str) -> dict[str, float]:
    return {f"{at}/{name}": os.path.getmtime(f"{at}/{name}") for at, _, names in os.walk(folder) for name in names}


def test_repaired_manifest(spark, scratch):
    listed = spark.createDataFrame([("2020-02", "a"), ("2020-01", "a"), ("2020-01", "a"), ("2020-01", "gone"), ("2020-03", " b ")], "batch string, key string")
    at = dt.datetime(2019, 12, 31, 23, 59)
    objects = spark.createDataFrame([(key, at) for key in ("a", "A", " b ", "é+%20 c\r")], "key string, uploaded_at timestamp")
    want = {("2020-01", "a"), ("2019-12", "A"), ("2020-03", " b "), ("2019-12", "é+%20 c\r")}
    repaired = repaired_manifest(listed, objects)
    assert sorted(map(tuple, repaired.collect())) == sorted(want)
    write_key_lists(repaired, f"{scratch}/lists")
    assert sorted(n for n in os.listdir(f"{scratch}/lists") if not n.startswith(".")) == ["2019-12.txt", "2020-01.txt", "2020-03.txt"]
    again = repaired_manifest(read_manifest_files(spark, [f"{scratch}/lists"]), objects)
    assert sorted(map(tuple, again.collect())) == sorted(want)


def test_full_load_from_repaired_lists_reads_every_file_once(tables, scratch):
    # Its file is listed but was never stored.
    listed = tables.manifest.union(tables.spark.createDataFrame([("2020-01", "x-http_requests-gone.json")], "batch string, key string"))
    write_key_lists(repaired_manifest(listed, tables.objects), f"{scratch}/lists")
    facts = load.load_history(replace(tables, key_lists=f"{scratch}/lists"), Lake(tables.spark, f"{scratch}/lake")).collect()
    assert len({r.batch for r in facts}) == 2 and len([r for r in facts if r.id == "m1"]) == 2


def test_audit_finds_what_to_rerun_and_changes_nothing(tables, scratch):
    lake, old = Lake(tables.spark, f"{scratch}/lake"), f"{scratch}/old"
    tables.manifest.where("key like '%x.json' and batch = '2020-01' or batch = '2019-12'").createOrReplaceTempView("known")
    write_key_lists(tables.spark.table("known"), old)
    load.load_history(replace(tables, key_lists=old), lake)
    # A fact that no input gives.
    load.tables_of(tables.spark.createDataFrame(
        [("tor", "2011-01", "x", None, None, None, None, None, None)],
        "test_name string, batch string, id string, measurement_start_time timestamp, test_start_time timestamp, "
        "probe_cc string, probe_asn string, report_id string, report_filename string"))["test_table"].write.partitionBy(
        "test_name", "batch").mode("append").parquet(lake.path("test_table"))
    before = files(f"{scratch}/lake")
    found = {tuple(r)[:3]: (r.missing, r.surplus) for r in upkeep.audit_lake(tables, lake).collect()}
    assert files(f"{scratch}/lake") == before
    assert found == {("http_requests", "2020-01", table): n for table, n in (("test_table", (2, 0)), ("start_time_table", (1, 0)), ("report_table", (1, 0)))} | {
        ("tor", "2011-01", "test_table"): (0, 1)}
    load.rerun_batch(tables, lake, sorted({pair[:2] for pair in found}))
    assert upkeep.audit_lake(tables, lake).collect() == []


def test_audit_compares_facts_in_one_exchange(tables, scratch):
    lake = Lake(tables.spark, f"{scratch}/lake")
    load.load_history(tables, lake)
    plan = upkeep.audit_lake(tables, lake)._jdf.queryExecution().executedPlan().toString()
    # One exchange of rows and one of counts for each table, and one more that makes times distinct.
    assert plan.count("Exchange hashpartitioning") == 7


@pytest.fixture()
def old_lake(tables, scratch):
    """The lake of a full load, and a copy of it with one folder per batch."""
    lake = Lake(tables.spark, f"{scratch}/lake")
    load.load_history(tables, lake)
    for test_name in ("http_requests", "tor"):
        write_legacy_batches(lake, f"{scratch}/legacy", test_name, [fixture.BATCH_A, fixture.BATCH_B, EMPTY_BATCH])
    return lake


def test_moved_lake_keeps_every_row_and_batch(tables, old_lake, scratch, monkeypatch):
    spark, before = tables.spark, files(f"{scratch}/legacy")
    new = Lake(spark, f"{scratch}/new")
    for _ in range(2):
        facts = upkeep.migrate_legacy_lake(spark, f"{scratch}/legacy", new)
        assert sorted(map(str, facts.collect())) == sorted(map(str, old_lake.read("test_table").select(facts.columns).collect()))
        assert contents(new) == contents(old_lake)
    assert files(f"{scratch}/legacy") == before
    for table in TABLES:
        assert spark.read.schema(new.read(table).schema).parquet(new.pair_path(table, "http_requests", EMPTY_BATCH)).count() == 0
    assert ("tor", EMPTY_BATCH) in {(r.test_name, r.batch) for r in new.read_log().collect()}

    lossy = load.replace_tables
    monkeypatch.setattr(load, "replace_tables", lambda lake, rows, pairs: lossy(lake, {t: df.limit(2) for t, df in rows.items()}, pairs))
    with pytest.raises(RuntimeError, match="fewer after the move"):
        upkeep.migrate_legacy_lake(spark, f"{scratch}/legacy", Lake(spark, f"{scratch}/lossy"))


def test_report_on_the_old_layout(tables, old_lake, scratch):
    args = (tables.spark, f"{scratch}/legacy", tables.population, tables.country_codes)
    want = report.population_report(load.facts_with_year(*load.consolidated(old_lake, "http_requests")),
                                    report.report_codes(tables.population, tables.country_codes))
    assert sorted(upkeep.legacy_population_report(*args, f"{scratch}/all").collect()) == sorted(want.collect())
    # The first batch has the times of two files' facts, each of which counts once.
    some = upkeep.legacy_population_report(*args, f"{scratch}/some", [fixture.BATCH_A, EMPTY_BATCH]).collect()
    assert sorted(map(tuple, some)) == [("CN", 2019, 2), ("NA", 2019, 1), ("ZZ", 2019, 1)]
    assert upkeep.legacy_population_report(*args, f"{scratch}/none", [EMPTY_BATCH]).collect() == []
