"""Ready-to-run jobs on blocking incidents; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.config import prepare_session
from probelake.operators import incidents
from probelake.operators.measurements import distinct_records, key_records
from probelake.operators.parse import typed_test_keys, union_test_keys
from probelake.schemas import BASE_NAMES
from probelake.sources.tables import InputTables


def _tables(spark: SparkSession, tables_dir: str) -> InputTables:
    return InputTables(prepare_session(spark), tables_dir)


def run_blocking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated blocking events per country, over all five tests."""
    return incidents.blocking_events(distinct_records(_tables(spark, tables_dir), results=[incidents.outcome()]))


def run_tor_failure_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed tor bootstraps with the latest earlier reachability test of their network."""
    tables = _tables(spark, tables_dir)
    keys = typed_test_keys("vanilla_tor")
    failures = distinct_records(tables, ["vanilla_tor"], results=[keys["error"].alias("error"), keys["success"].alias("success")])
    reachability = distinct_records(tables, ["tor"], results=[*incidents.targets()])
    return incidents.tor_failure_context(failures, reachability)


def run_compare_circumvention_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of psiphon, meek and the tor transports works better in each country."""
    keys = F.from_json("test_keys_json", T.StructType([f for f in union_test_keys().fields if f.name in ("failure", "success", "transport_name")]))
    tests = ["psiphon", "meek_fronted_requests_test", "vanilla_tor"]
    found = distinct_records(_tables(spark, tables_dir), tests, results=[keys.alias("keys")])
    tool = F.when(F.col("test_name") == "vanilla_tor", F.concat(F.lit("vanilla_tor/"), "keys.transport_name")).otherwise(F.col("test_name"))
    worked = F.when(F.col("test_name") == "psiphon", F.col("keys.failure").isNull()).otherwise(F.col("keys.success"))
    return incidents.compare_tools(found.withColumn("tool", tool).withColumn("worked", worked))


def run_site_tampering_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of altered answers per web site and country, next to the same site elsewhere."""
    records = key_records(_tables(spark, tables_dir), ["http_requests"], more=[incidents.site_hosts()])
    distinct = records.where(F.size("hosts") > 0).select(*BASE_NAMES, "test_keys_json", "hosts").distinct()
    matched = typed_test_keys("http_requests")["body_length_match"]
    return incidents.site_tampering_by_country(distinct.select("hosts", "probe_cc", matched.alias("matched")))
