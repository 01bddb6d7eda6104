"""Typed schemas of measurements and of the lake tables.

A measurement has eleven base fields shared by all tests plus a
``test_keys`` object whose fields depend on the test.  The registry
``TEST_KEYS`` maps a test name to the schema of its ``test_keys``; callers may
add tests to it before parsing.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# The eleven base fields of every measurement, in their documented order.
BASE_FIELDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("bucket_date", T.DateType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("measurement_start_time", T.TimestampType()),
        T.StructField("test_start_time", T.TimestampType()),
        T.StructField("test_runtime", T.DoubleType()),
        T.StructField("test_version", T.StringType()),
        T.StructField("probe_cc", T.StringType()),
        T.StructField("probe_asn", T.StringType()),
        T.StructField("report_filename", T.StringType()),
        T.StructField("report_id", T.StringType()),
    ]
)
BASE_NAMES = tuple(f.name for f in BASE_FIELDS.fields)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


# Fields of test_keys per network test.
TEST_KEYS: dict[str, T.StructType] = {
    "http_requests": _fields(
        ("body_length_match", T.BooleanType()),
        ("body_proportion", T.DoubleType()),
        ("factor", T.DoubleType()),
    ),
    "meek_fronted_requests_test": _fields(("success", T.BooleanType())),
    "psiphon": _fields(("failure", T.StringType())),
    "tor": _fields(
        ("dir_port_total", T.IntegerType()),
        ("dir_port_accessible", T.IntegerType()),
        ("obfs4_total", T.IntegerType()),
        ("obfs4_accessible", T.IntegerType()),
        ("or_port_dirauth_total", T.IntegerType()),
        ("or_port_dirauth_accessible", T.IntegerType()),
        ("or_port_total", T.IntegerType()),
        ("or_port_accessible", T.IntegerType()),
    ),
    "vanilla_tor": _fields(
        ("error", T.StringType()),
        ("success", T.BooleanType()),
        ("timeout", T.LongType()),
        ("tor_log", T.StringType()),
        ("tor_progress", T.LongType()),
        ("tor_progress_summary", T.StringType()),
        ("tor_progress_tag", T.StringType()),
        ("tor_version", T.StringType()),
        ("transport_name", T.StringType()),
    ),
    "web_connectivity": _fields(
        ("accessible", T.BooleanType()),
        ("blocking", T.StringType()),
    ),
}


def with_corrupt(schema: T.StructType) -> T.StructType:
    """The schema plus the column where the JSON parser reports bad records."""
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def measurement_schema(test_name: str) -> T.StructType:
    """Full typed schema of one test: base fields and its test_keys struct."""
    return T.StructType(BASE_FIELDS.fields + [T.StructField("test_keys", TEST_KEYS[test_name])])


# Base fields whose text must have a stated form, which the JSON parser does not check.
STATED = ("bucket_date", "measurement_start_time", "test_start_time")

# First parse pass: base fields typed, but for times, dates and test_keys kept as text.
BASE_WITH_RAW_KEYS = with_corrupt(
    T.StructType([T.StructField(f.name, T.StringType()) if f.name in STATED else f for f in BASE_FIELDS.fields]
                 + [T.StructField("test_keys", T.StringType())])
)

FACT_COLUMNS = (
    "id",
    "measurement_start_time",
    "test_start_time",
    "probe_cc",
    "probe_asn",
    "report_id",
)

FACT = _fields(
    ("id", T.StringType()),
    ("measurement_start_time", T.TimestampType()),
    ("test_start_time", T.TimestampType()),
    ("probe_cc", T.StringType()),
    ("probe_asn", T.StringType()),
    ("report_id", T.StringType()),
)

START_TIME = _fields(
    ("start_time", T.TimestampType()),
    ("hour", T.IntegerType()),
    ("day", T.IntegerType()),
    ("weekday", T.IntegerType()),
    ("week", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
)

REPORT = _fields(("report_id", T.StringType()), ("report_filename", T.StringType()))

BATCH_COLUMNS = _fields(("test_name", T.StringType()), ("batch", T.StringType()))

LOAD_LOG = _fields(
    ("run_id", T.StringType()),
    ("test_name", T.StringType()),
    ("batch", T.StringType()),
    ("table_name", T.StringType()),
    ("finished_at", T.TimestampType()),
    ("status", T.StringType()),
)


def lake_schema(table: str) -> T.StructType:
    """Schema of a lake table as read back, partition columns included."""
    body = {"test_table": FACT, "start_time_table": START_TIME, "report_table": REPORT}[table]
    return T.StructType(BATCH_COLUMNS.fields + body.fields)
