"""Resumed and empty loads leave the lake as a full load does."""

from __future__ import annotations

import os
from threading import Barrier

from probelake.plans import jobs, load, report
from probelake.sources.lake import TABLES, Lake, read_legacy_batches, write_legacy_batches
from probelake.sources.tables import InputTables


def rows(lake: Lake, table: str) -> list:
    return sorted(map(str, lake.read(table).collect()))


def test_resumed_load_equals_full_load(spark, data_dir, monkeypatch):
    folder, lakes = f"{data_dir}/sf0.001", []
    make = jobs._lake
    monkeypatch.setattr(jobs, "_lake", lambda session: lakes.append(make(session)) or lakes[-1])
    jobs.run_load_history(spark, folder)
    jobs.run_resume_load(spark, folder)
    for table in TABLES:
        assert rows(lakes[0], table) == rows(lakes[1], table)


def test_per_batch_layout_gives_the_same_report(spark, data_dir):
    tables, lake = InputTables(spark, f"{data_dir}/sf0.001"), jobs._lake(spark)
    load.load_history(tables, lake, tests=["http_requests"])
    assert not os.listdir(f"{lake.root.removeprefix('file:')}/_staging")
    old = f"{lake.root}/old"
    write_legacy_batches(lake, old, "http_requests")
    facts, times, reports = (read_legacy_batches(spark, old, "http_requests", table=t) for t in TABLES)
    codes = report.report_codes(tables.population, tables.country_codes)
    got = report.population_report(load.facts_with_year(facts, times), codes)
    want = report.population_report(load.facts_with_year(*load.consolidated(lake, "http_requests")), codes)
    assert want.count() > 0 and sorted(got.collect()) == sorted(want.collect())
    assert reports.count() == lake.read("report_table", "http_requests").drop("test_name", "batch").distinct().count()


def test_nothing_to_load(spark, data_dir):
    tables, lake = InputTables(spark, f"{data_dir}/sf0.001"), jobs._lake(spark)
    assert load.load_pairs(tables, lake, []).count() == 0
    assert load.incremental_load(tables, lake, "2999-01-01 00:00:00").count() == 0


def test_table_jobs_cover_every_test_and_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    records = jobs.run_parse_measurements(spark, folder).collect()
    pairs = {(r.report_id, r.report_filename) for r in records}
    times = {t for r in records for t in (r.measurement_start_time, r.test_start_time)}
    assert len({r.test_name for r in records}) > 1
    assert sorted(map(str, jobs.run_report_table(spark, folder).collect())) == sorted(f"Row(report_id={a!r}, report_filename={b!r})" for a, b in pairs)
    found = [r.start_time for r in jobs.run_start_time_table(spark, folder).collect()]
    assert len(found) == len(times) and set(found) == times
    key = InputTables(spark, folder).manifest.where("key like '%-tor-%'").first()
    one = jobs.run_report_table(spark, folder, "tor", key.batch).collect()
    own = jobs.run_parse_measurements(spark, folder, "tor", key.batch).collect()
    assert own and {tuple(r) for r in one} == {(r.report_id, r.report_filename) for r in own} and {r.test_name for r in own} == {"tor"}


def test_tables_are_written_at_the_same_time(spark, data_dir, monkeypatch):
    tables, lake, write, order = InputTables(spark, f"{data_dir}/sf0.001"), jobs._lake(spark), load.write_partitioned, []

    def meeting(n: int):
        """A writer that waits until ``n`` tables are being written."""
        barrier = Barrier(n)

        def writer(df, path, *args, **options):
            if not path.endswith("report_table") or n == len(TABLES):
                barrier.wait(60)
            write(df, path, *args, **options)
            order.append(path.rpartition("/")[2])

        return writer

    monkeypatch.setattr(load, "write_partitioned", meeting(3))
    load.load_history(tables, lake)
    kept = {table: lake.read(table).where("test_name = 'tor'").checkpoint() for table in TABLES}
    before = {table: rows(lake, table) for table in TABLES}
    monkeypatch.setattr(load, "write_partitioned", meeting(2))
    load.replace_tables(lake, kept, kept["test_table"].select(*load.BY).distinct())
    assert {table: rows(lake, table) for table in TABLES} == before
    assert order[-1] == "report_table" and len(order) == 6
