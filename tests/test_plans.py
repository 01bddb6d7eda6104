"""Plan shape: parsing stays JVM-side, parses once, and never pairs all rows."""

from __future__ import annotations

import pytest

from probelake.config import prepare_session
from probelake.operators.approx import SAMPLE_COLUMNS
from probelake.operators.measurements import distinct_measurements, narrow_records
from probelake.plans import jobs
from probelake.sources.tables import InputTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_plan(spark, data_dir):
    prepare_session(spark)
    plan = _plan(distinct_measurements(InputTables(spark, f"{data_dir}/sf0.001")))
    assert "EvalPython" not in plan and "Cartesian" not in plan
    # one parse of the line, and the typed and string views of test_keys
    assert plan.count("from_json(StructField(id,StringType") == 1
    # the line selection is a semi join, broadcast after its size check
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.run_measurements_by_country_year(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<key:string,line:binary>" in plan
    assert "EvalPython" not in plan and "Cartesian" not in plan


def test_report_plan(spark, data_dir):
    df = jobs.run_population_top_n_by_year(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "Cartesian" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("job", [jobs.run_report_summary, jobs.run_probe_activity_trend, jobs.run_year_over_year_growth])
def test_summaries_parse_once(spark, data_dir, job):
    assert _plan(job(spark, f"{data_dir}/sf0.001")).count("from_json(StructField(id,StringType") == 1


def test_narrow_records_are_the_distinct_measurements(spark, data_dir):
    prepare_session(spark)
    tables = InputTables(spark, f"{data_dir}/odd")
    narrow, whole = narrow_records(tables, SAMPLE_COLUMNS), distinct_measurements(tables)
    assert not {"report_filename", "report_id", "test_keys_json"} & set(narrow.columns)
    assert sorted(map(str, narrow.select(SAMPLE_COLUMNS).collect())) == sorted(map(str, whole.select(SAMPLE_COLUMNS).collect()))
