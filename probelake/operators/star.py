"""The star schema a batch load writes: facts, time dimension, reports.

Each builder takes parsed records and optional grouping columns (such as
``test_name`` and ``batch``) so that one plan builds the tables of many
batches at once.  Distinct compares whole rows with NULLs equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.functions.timeparts import calendar_parts
from probelake.schemas import FACT_COLUMNS


def fact_table(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (id, both start times, country, network, report id) per group."""
    return records.select(*by, *FACT_COLUMNS).distinct()


def distinct_start_times(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values of both start times per group, NULL included.

    One ``explode`` over both columns and one ``distinct``, instead of two
    distinct passes and a union.
    """
    both = F.explode(F.array("measurement_start_time", "test_start_time")).alias("start_time")
    return records.select(*by, both).distinct()


def with_calendar_parts(times: DataFrame, column: str = "start_time") -> DataFrame:
    """Add hour, day, weekday, week, month and year of ``column``."""
    return times.select(*times.columns, *calendar_parts(F.col(column)))


def start_time_table(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The time dimension: each distinct start time with its calendar parts."""
    return with_calendar_parts(distinct_start_times(records, by))


def report_table(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (report_id, report_filename) pairs per group."""
    return records.select(*by, "report_id", "report_filename").distinct()
