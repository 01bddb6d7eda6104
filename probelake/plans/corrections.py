"""Corrections of measurement data: erased reports, restored countries, faults of lookup tables.

Also the load of web_connectivity, the test whose facts hold their results.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.config import TESTS, UNKNOWN_COUNTRY, UNKNOWN_NETWORK, new_run_folder, prepare_session, work_root
from probelake.operators.joins import join_checked
from probelake.operators.measurements import facts, selection
from probelake.operators.parse import test_token
from probelake.operators.sinks import write_partitioned
from probelake.operators.star import distinct_start_times
from probelake.plans import load, report
from probelake.schemas import FACT_COLUMNS
from probelake.sources.lake import TABLES, Lake
from probelake.sources.manifest import repaired_manifest, require_objects, write_key_lists
from probelake.sources.tables import InputTables

BY = list(load.BY)


def erase_reports(lake: Lake, withdrawn: DataFrame) -> DataFrame:
    """Erase all rows of the ``withdrawn`` reports (``report_id``) from the lake's tables.

    A time that no remaining fact of its (test, batch) has goes too.  Only pairs that hold
    a withdrawn report are written again, and their old files are removed.  Returns the
    number of rows that each of them lost, per table.  A null id withdraws nothing.  The
    report table is written last, so a run that was stopped finds its pairs again.
    """
    spark = lake.spark
    work_root(spark)
    withdrawn = withdrawn.select("report_id").where("report_id is not null").distinct().checkpoint()
    holding = [join_checked(lake.read(table), withdrawn, "report_id", "left_semi").select(*BY) for table in ("test_table", "report_table")]
    # A few rows: tests times batches.
    pairs = holding[0].union(holding[1]).distinct().checkpoint()
    old = {table: lake.read(table).join(F.broadcast(pairs), BY, "left_semi") for table in TABLES}
    # What stays is stored elsewhere first, as the files it is read from are replaced.
    kept = {table: join_checked(old[table], withdrawn, "report_id", "left_anti").select(old[table].columns).checkpoint()
            for table in ("test_table", "report_table")}
    used, times = distinct_start_times(kept["test_table"], BY).alias("used"), old["start_time_table"].alias("times")
    same = [F.col(f"used.{name}").eqNullSafe(F.col(f"times.{name}")) for name in (*BY, "start_time")]
    kept["start_time_table"] = times.join(used, same, "left_semi").checkpoint()

    names = {"test_table": "facts", "start_time_table": "times", "report_table": "reports"}
    counts = None
    for table in TABLES:
        for rows, sign in ((old[table], 1), (kept[table], -1)):
            found = rows.groupBy(*BY).agg(F.count("*").alias("n")).select(*BY, *((sign * F.col("n") if t == table else F.lit(0)).cast("long").alias(name) for t, name in names.items()))
            counts = found if counts is None else counts.union(found)
    removed = counts.groupBy(*BY).agg(*(F.sum(name).alias(name) for name in names.values())).checkpoint()
    load.replace_tables(lake, {table: kept[table] for table in TABLES}, pairs)
    return removed


def restore_countries(found: DataFrame, path: str) -> DataFrame:
    """Write ``found``, facts of all tests, to ``path`` with a sound country in ``probe_cc``.

    A country is sound if it is two letters A-Z other than ZZ.  Any other one is replaced,
    by the first of these that there is: its own code in upper case (``source`` is
    ``case``); the country that most sound facts of its network have, over all tests, ties
    to the smaller code (``network``); ZZ (``unknown``).  The table also keeps what was
    reported.  Returns the facts with a replaced country: their columns as they were,
    ``country`` and ``source``.
    """
    spark = found.sparkSession
    work_root(spark)
    found = found.select("test_name", *FACT_COLUMNS).checkpoint()

    def sound(code):
        return F.coalesce(code.rlike(r"\A[A-Z]{2}\z") & (code != UNKNOWN_COUNTRY), F.lit(False))

    code, network = F.col("probe_cc"), F.trim("probe_asn")
    network = F.when(~network.isin("", UNKNOWN_NETWORK), network).alias("network")
    seen = found.where(sound(code)).groupBy(network, "probe_cc").agg(F.count("*").alias("n")).where("network is not null")
    usual = seen.groupBy("network").agg(F.min(F.struct(-F.col("n"), F.col("probe_cc").alias("code")))["code"].alias("usual"))
    # Facts that need no network skip the join, so that those without one are in no join partition.
    upper = F.when(code.rlike(r"\A[A-Za-z]{2}\z") & sound(F.upper(code)), F.upper(code))
    facts_ = found.select("*", network, upper.alias("upper"))
    asks = F.col("upper").isNull() & F.col("network").isNotNull()
    asking = join_checked(facts_.where(asks), usual, "network", "left")
    others = facts_.where(~asks).withColumn("usual", F.lit(None).cast("string"))
    source = F.when(~sound(code), F.when(F.col("upper").isNotNull(), "case").when(F.col("usual").isNotNull(), "network").otherwise("unknown"))
    restored = asking.unionByName(others).select(
        "test_name", *(c for c in FACT_COLUMNS if c != "probe_cc"), code.alias("reported_cc"),
        F.coalesce("upper", "usual", F.lit(UNKNOWN_COUNTRY)).alias("probe_cc"), source.alias("source"))
    write_partitioned(restored, path, ["test_name"], mode="errorifexists")
    stored = spark.read.schema(restored.schema).parquet(path).where("source is not null")
    return stored.select("test_name", *(F.col("reported_cc").alias(c) if c == "probe_cc" else F.col(c) for c in FACT_COLUMNS),
                         F.col("probe_cc").alias("country"), "source")


def run_restore_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of all five tests whose country was missing, misspelt or unknown, with the restored one."""
    tables = InputTables(prepare_session(spark), tables_dir)
    require_objects(selection(tables), tables.objects)
    return restore_countries(facts(tables, TESTS), f"{new_run_folder(spark, 'facts')}/test_table")


def run_validate_report_lookups(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Faults of the population and country tables that change the population report."""
    tables = InputTables(prepare_session(spark), tables_dir)
    return report.lookup_faults(tables.population, tables.country_codes, year)


def run_load_web_connectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every stored file of web_connectivity, by repaired key lists, into a new lake."""
    tables, lake = InputTables(prepare_session(spark), tables_dir), Lake(spark, new_run_folder(spark, "lake"))
    keys = repaired_manifest(tables.manifest, tables.objects).where(F.col("key").contains(test_token("web_connectivity")))
    write_key_lists(keys, f"{lake.root}/manifest")
    return load.load_with_results(replace(tables, key_lists=f"{lake.root}/manifest"), lake)
