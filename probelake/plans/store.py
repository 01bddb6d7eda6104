"""A typed store of all measurements, split by test and month of measurement.

Analyses that look at some months of a test read those folders only, whichever batch or
late upload brought the measurements, and never parse raw lines again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.config import TESTS, new_run_folder, prepare_session
from probelake.operators.measurements import distinct_measurements
from probelake.operators.parse import union_test_keys
from probelake.operators.sinks import write_partitioned
from probelake.schemas import BASE_FIELDS, BASE_NAMES, TEST_KEYS
from probelake.sources.tables import InputTables


def store_schema() -> T.StructType:
    """Base fields and the results of every test; a test's rows fill their own results only."""
    return T.StructType([*BASE_FIELDS.fields, T.StructField("test_keys", union_test_keys()), T.StructField("month", T.DateType())])


def build_store(tables: InputTables, path: str, tests: Sequence[str] = TESTS) -> None:
    """Write the distinct measurements of ``tests`` to ``path``, replacing what is there.

    ``month`` is the first day of the UTC month of the measurement's start time, null
    where that is unknown.
    """
    rows = distinct_measurements(tables, tests)
    month = F.trunc(F.col("measurement_start_time").cast("date"), "month")
    write_partitioned(rows.select(*BASE_NAMES, F.from_json("test_keys_json", union_test_keys()).alias("test_keys"), month.alias("month")),
                      path, ["test_name", "month"])


def read_store(spark: SparkSession, path: str, test_name: str | None = None) -> DataFrame:
    """The stored measurements, with typed ``test_keys`` if one test is asked for.

    A filter on ``month`` reads the folders of those months only.
    """
    rows = spark.read.schema(store_schema()).parquet(path)
    if test_name is None:
        return rows.select("month", *BASE_NAMES)
    keys = F.struct(*(F.col("test_keys")[field.name].alias(field.name) for field in TEST_KEYS[test_name].fields))
    return rows.where(F.col("test_name") == test_name).select("month", *BASE_NAMES, keys.alias("test_keys"))


def run_build_measurement_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the store of all five tests and read every row back, without its results."""
    prepare_session(spark)
    path = new_run_folder(spark, "store")
    build_store(InputTables(spark, tables_dir), path)
    return read_store(spark, path)
