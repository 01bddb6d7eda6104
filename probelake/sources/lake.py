"""Layout of the Parquet lake and its readers.

Every table lives under ``{root}/{table}/test_name={t}/batch={b}/``; the
time dimension adds ``year={Y}/month={M}/`` below that.  One scan of a table
therefore reads every batch, and filters on ``test_name`` and ``batch``
prune folders.  Tables are always read with their schema, so a batch that
holds no rows reads as empty instead of failing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probelake.operators.sinks import write_partitioned
from probelake.schemas import LOAD_LOG, lake_schema
from probelake.sources.paths import hadoop_path

TABLES = ("test_table", "start_time_table", "report_table")


@dataclass(frozen=True)
class Lake:
    """A lake rooted at ``root`` on any Hadoop-compatible file system."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def pair_path(self, table: str, test_name: str, batch: str) -> str:
        return f"{self.path(table)}/test_name={test_name}/batch={batch}"

    def read(self, table: str, test_name: str | None = None, batches: list[str] | None = None) -> DataFrame:
        """One table over all batches, optionally of one test and some batches."""
        df = (
            self.spark.read.schema(lake_schema(table))
            .option("basePath", self.path(table))
            .parquet(self.path(table))
        )
        if test_name is not None:
            df = df.where(F.col("test_name") == test_name)
        if batches is not None:
            df = df.where(F.col("batch").isin(batches))
        return df

    def stored_tests(self) -> set[str]:
        """Tests that have a folder in the fact table."""
        store, pattern = hadoop_path(self.spark, f"{self.path('test_table')}/test_name=*")
        return {entry.getPath().getName().removeprefix("test_name=") for entry in store.globStatus(pattern) or []}

    def read_log(self) -> DataFrame:
        return self.spark.read.schema(LOAD_LOG).parquet(f"{self.root.rstrip('/')}/_load_log")

    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_load_log"

    def summary_path(self) -> str:
        return f"{self.root.rstrip('/')}/_load_summary"

    def staging_path(self, run_id: str) -> str:
        """Folder of the records that the load ``run_id`` has parsed."""
        return f"{self.root.rstrip('/')}/_staging/{run_id}"

    def remove_staging(self, run_id: str) -> None:
        """Delete what the load ``run_id`` has staged, once its tables are written."""
        store, folder = hadoop_path(self.spark, self.staging_path(run_id))
        store.delete(folder, True)


def _exists(spark: SparkSession, pattern: str) -> bool:
    store, path = hadoop_path(spark, pattern)
    return bool(store.globStatus(path))


def make_folders(spark: SparkSession, paths: Iterable[str]) -> None:
    """Create folders that do not exist yet; read with a schema, an empty one is an empty table."""
    for path in paths:
        store, folder = hadoop_path(spark, path)
        store.mkdirs(folder)


def write_legacy_batches(lake: Lake, root: str, test_name: str, batches: Iterable[str] = ()) -> None:
    """Copy a test's three tables to one folder per batch: ``{root}/{t}/{table}/{batch}.parquet/``.

    Each table is written in one job, split by batch; the batches' folders are then
    given their names.  The tables' folders must not exist yet.  Those of ``batches``
    that have no rows get empty folders.
    """
    for table in TABLES:
        path = f"{root.rstrip('/')}/{test_name}/{table}"
        parts = ["batch", "year", "month"] if table == "start_time_table" else ["batch"]
        write_partitioned(lake.read(table, test_name).drop("test_name"), path, parts, mode="errorifexists")
        store, folder = hadoop_path(lake.spark, path)
        for entry in store.listStatus(folder):
            name = entry.getPath().getName()
            if name.startswith("batch="):
                store.rename(entry.getPath(), hadoop_path(lake.spark, f"{path}/{name.removeprefix('batch=')}.parquet")[1])
        make_folders(lake.spark, [f"{path}/{batch}.parquet" for batch in batches])


def legacy_pairs(spark: SparkSession, root: str, tests: Iterable[str]) -> list[tuple[str, str]]:
    """Every (test, batch) that has a folder in the per-batch layout, with rows or without."""
    pairs = set()
    for test_name in tests:
        for table in TABLES:
            store, pattern = hadoop_path(spark, f"{root.rstrip('/')}/{test_name}/{table}/*.parquet")
            pairs |= {(test_name, entry.getPath().getName().removesuffix(".parquet")) for entry in store.globStatus(pattern) or []}
    return sorted(pairs)


def scan_legacy(spark: SparkSession, root: str, table: str, tests: Sequence[str]) -> DataFrame:
    """All rows of a table in the per-batch layout, with the lake's columns.

    Each batch folder of the time dimension holds ``year=Y/month=M/`` sub-folders, which
    Spark's partition discovery cannot read in one scan across batches.  Instead one glob
    scan reads every batch's leaf folders, and ``test_name``, ``batch``, ``year`` and
    ``month`` are recovered from each file's path (NULL for the default partition).
    """
    timed, schema = table == "start_time_table", lake_schema(table)
    in_path = ("test_name", "batch", "year", "month") if timed else ("test_name", "batch")
    body = StructType([f for f in schema.fields if f.name not in in_path])
    leaves = f"/{table}/*.parquet" + ("/year=*/month=*" if timed else "")
    found = [path for path in (f"{root.rstrip('/')}/{t}{leaves}" for t in tests) if _exists(spark, path)]
    if not found:
        return spark.createDataFrame([], schema)
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))

    def part(name: str) -> Column:
        value = F.regexp_extract(path, rf"/{name}=([^/]*)/", 1)
        return F.when(value != "__HIVE_DEFAULT_PARTITION__", value).cast("int")

    names = {"test_name": F.regexp_extract(path, rf"/([^/]*)/{table}/[^/]*\.parquet/", 1),
             "batch": F.regexp_extract(path, rf"/{table}/([^/]*)\.parquet/", 1), "year": part("year"), "month": part("month")}
    rows = spark.read.schema(body).parquet(*found)
    return rows.select(*(names[c].alias(c) if c in in_path else F.col(c) for c in schema.fieldNames()))


def read_legacy_batches(
    spark: SparkSession, root: str, test_name: str, batches: list[str] | None = None, table: str = "start_time_table"
) -> DataFrame:
    """Distinct rows of a test's table in the per-batch layout, over all or the listed batches.

    A batch without rows contributes nothing.
    """
    rows = scan_legacy(spark, root, table, [test_name])
    if batches is not None:
        rows = rows.where(F.col("batch").isin(list(batches)))
    return rows.drop("test_name", "batch").distinct()
