"""Keeping a stored lake right: what differs, what to move, and reports on old layouts.

- ``repair_manifest``: key lists that name every stored file exactly once;
- ``audit_lake``: the batch tables of a lake that its inputs no longer give;
- ``migrate_legacy_lake``: move a lake from one folder per batch to the current layout;
- ``legacy_population_report``: the population report on a lake that has not moved.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.config import TESTS, new_run_folder, prepare_session, work_root
from probelake.operators.measurements import batch_records
from probelake.operators.sinks import write_single_csv
from probelake.operators.star import start_time_table
from probelake.plans import load, report
from probelake.schemas import FACT_COLUMNS
from probelake.sources.lake import TABLES, Lake, legacy_pairs, make_folders, read_legacy_batches, scan_legacy
from probelake.sources.manifest import read_manifest_files, repaired_manifest, write_key_lists
from probelake.sources.tables import InputTables

BY = list(load.BY)


def repair_manifest(tables: InputTables, folder: str) -> DataFrame:
    """Write the repaired key lists below ``folder`` and return them as ``batch, key``."""
    write_key_lists(repaired_manifest(tables.manifest, tables.objects), folder)
    return read_manifest_files(tables.spark, [folder])


def run_repair_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One key list per batch that together name every stored file once."""
    prepare_session(spark)
    return repair_manifest(InputTables(spark, tables_dir), new_run_folder(spark, "manifest"))


def _differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows per (test, batch) that only one side has, compared whole.

    A load writes each expected row once, however often it is given; stored repeats count.
    """
    columns = expected.columns
    both = expected.withColumn("_stored", F.lit(0)).unionByName(stored.select(*columns).withColumn("_stored", F.lit(1)))
    given = F.max(1 - F.col("_stored"))
    off = both.groupBy(*columns).agg((given - F.sum("_stored")).alias("_n")).where("_n != 0")
    return off.groupBy(*BY).agg(F.sum(F.greatest("_n", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("surplus"))


def audit_lake(tables: InputTables, lake: Lake, tests: Sequence[str] = TESTS) -> DataFrame:
    """Batch tables of ``lake`` that differ from what a full load of ``tables`` would write.

    One row per (test_name, batch, table_name): ``missing`` rows that the inputs give but
    the lake lacks, and ``surplus`` ones that it holds without cause.  Rerunning the
    pairs returned mends the lake; the audit itself only reads it.
    """
    work_root(tables.spark)
    records = batch_records(tables, tests).select(*BY, *FACT_COLUMNS, "report_filename").checkpoint()
    # Facts and reports are made distinct by the comparison itself.
    given = {"test_table": records.select(*BY, *FACT_COLUMNS), "start_time_table": start_time_table(records, BY),
             "report_table": records.select(*BY, "report_id", "report_filename")}
    found = [_differences(expected, lake.read(table).where(F.col("test_name").isin(list(tests)))).select(
        *BY, F.lit(table).alias("table_name"), "missing", "surplus") for table, expected in given.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def _rows_per_pair(rows: DataFrame, table: str, sign: int) -> DataFrame:
    return rows.groupBy(*BY).agg((sign * F.count("*")).alias("n")).withColumn("table_name", F.lit(table))


def migrate_legacy_lake(spark: SparkSession, root: str, lake: Lake, tests: Sequence[str] = TESTS) -> DataFrame:
    """Copy a lake with one folder per batch into ``lake``; returns the facts moved.

    Every table of every (test, batch) keeps exactly its rows, and pairs that ``lake``
    holds already are replaced whole.  Pairs without rows, which only their folders'
    names tell of, arrive as empty tables.  Raises if a table's row count then differs.
    """
    pairs = legacy_pairs(spark, root, tests)
    wanted = spark.createDataFrame(pairs, "test_name string, batch string")
    old = {table: scan_legacy(spark, root, table, tests) for table in TABLES}
    load.replace_tables(lake, old, wanted)
    make_folders(spark, [lake.pair_path(table, *pair) for table in TABLES for pair in pairs])

    counts = None
    for table in TABLES:
        moved = lake.read(table).join(wanted, BY, "left_semi")
        both = _rows_per_pair(old[table], table, 1).union(_rows_per_pair(moved, table, -1))
        counts = both if counts is None else counts.union(both)
    off = counts.groupBy("table_name", *BY).agg(F.sum("n").alias("n")).where("n != 0").first()
    if off:
        raise RuntimeError(f"{off['table_name']} of {off['test_name']} {off['batch']} has {abs(off['n'])} rows "
                           f"{'fewer' if off['n'] > 0 else 'more'} after the move")
    load.log_pairs(lake, wanted, f"moved-{uuid.uuid4().hex}")
    return lake.read("test_table").join(wanted, BY, "left_semi").select(*BY, *FACT_COLUMNS)


def legacy_population_report(spark: SparkSession, root: str, population: DataFrame, country_codes: DataFrame, csv: str,
                             batches: Sequence[str] | None = None, test_name: str = "http_requests", year: int = 2019,
                             n: int = 10) -> DataFrame:
    """The population report on a lake with one folder per batch, as one CSV file at ``csv``.

    Counts each distinct fact once if its measurement start time is in the time dimension
    of the listed ``batches`` (default: all), which also gives its year.
    """
    facts = read_legacy_batches(spark, root, test_name, table="test_table")
    times = read_legacy_batches(spark, root, test_name, batches)
    # A time has the same year in every batch; one row for each keeps facts from multiplying.
    times = times.groupBy("start_time").agg(F.min("year").alias("year"))
    found = report.population_report(load.facts_with_year(facts, times), report.report_codes(population, country_codes, year, n))
    write_single_csv(found, csv, ["probe_cc", "year"])
    return spark.read.schema("probe_cc string, year int, count bigint").option("header", True).csv(csv)
