"""Measurement records of the input tables, per batch or across batches.

These are the two views every job starts from:

- ``batch_records``: what a load of (test, batch) pairs reads.  A key listed
  twice in a batch is read twice, and a key in two batches feeds both.
- ``distinct_measurements``: one row per distinct valid record of a test
  across all batches, comparing every parsed field with NULLs equal.

Each stored file is parsed once even when several batches list it: lines are
semi-joined with the distinct selected keys, parsed, and only then joined
back to the manifest rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from probelake.config import DEFAULT_ENCODING, TESTS
from probelake.operators.joins import join_checked
from probelake.operators.parse import records, typed_test_keys
from probelake.schemas import BASE_FIELDS, BASE_NAMES
from probelake.sources.manifest import lines_of_keys, select_pairs
from probelake.sources.tables import InputTables


def selection(tables: InputTables, tests: Iterable[str] = TESTS, batches: Iterable[str] | None = None,
              wanted: DataFrame | None = None) -> DataFrame:
    """Selected manifest rows ``batch, key, test`` (repeats kept).

    ``wanted`` (``test_name``, ``batch``) leaves only the rows of those pairs.
    """
    pairs = select_pairs(tables.manifest, tests)
    if batches is not None:
        pairs = pairs.where(F.col("batch").isin(list(batches)))
    if wanted is not None:
        pairs = pairs.join(wanted.withColumnRenamed("test_name", "test"), ["test", "batch"], "left_semi")
    return pairs


def key_records(
    tables: InputTables,
    tests: Iterable[str] = TESTS,
    keys: DataFrame | None = None,
    encoding: str = DEFAULT_ENCODING,
    more: Iterable[Column] = (),
) -> DataFrame:
    """Valid records of each selected stored file, each file read once.

    ``keys`` restricts the files (a ``key`` column); by default every key any
    batch lists for ``tests``.  Columns: ``key``, ``test``, base fields,
    ``test_keys_json``, and ``more`` as in ``records``.
    """
    tests = tuple(tests)
    if keys is None:
        keys = select_pairs(tables.manifest, tests).select("key").distinct()
    lines = lines_of_keys(tables.lines.select("key", "line"), keys)
    return records(lines, tests, encoding, more)


def batch_records(
    tables: InputTables,
    tests: Iterable[str] = TESTS,
    batches: Iterable[str] | None = None,
    encoding: str = DEFAULT_ENCODING,
    wanted: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Records as a batch load reads them, tagged with ``batch``.

    Only the files of the selected pairs are read; see ``selection`` for ``wanted``.
    ``stored`` (a ``key`` column) limits them to the files it names.
    Columns: ``batch``, ``key``, base fields (``test_name`` is the test the
    record was loaded for) and ``test_keys_json``.
    """
    tests = tuple(tests)
    pairs = selection(tables, tests, batches, wanted)
    if stored is not None:
        pairs = pairs.join(stored.select("key"), "key", "left_semi")
    keys = pairs.select("key").distinct()
    recs = key_records(tables, tests, keys, encoding)
    joined = join_checked(recs, pairs, ["key", "test"])
    return joined.select("batch", "key", *BASE_NAMES, "test_keys_json")


def distinct_measurements(
    tables: InputTables,
    tests: Iterable[str] = TESTS,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Distinct valid records of ``tests`` across all batches.

    Columns: the eleven base fields and ``test_keys_json``, the canonical
    JSON text of the record's test_keys fields.
    """
    recs = key_records(tables, tests, None, encoding)
    return recs.select(*BASE_NAMES, "test_keys_json").distinct()


def distinct_records(
    tables: InputTables,
    tests: Iterable[str] = TESTS,
    encoding: str = DEFAULT_ENCODING,
    results: Iterable[Column] = (),
) -> DataFrame:
    """The rows of ``distinct_measurements`` for jobs that read few or no test results.

    ``test_keys_digest`` takes the place of ``test_keys_json``, so long results such
    as logs are compared without being shuffled.  ``results`` are the columns to keep
    of them, computed from ``test_keys_json``.
    """
    recs = key_records(tables, tests, None, encoding)
    return recs.select(*BASE_NAMES, F.unhex(F.sha2("test_keys_json", 256)).alias("test_keys_digest"), *results).distinct()


def narrow_records(
    tables: InputTables,
    columns: Iterable[str],
    results: Iterable[Column] = (),
    tests: Iterable[str] = TESTS,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """The rows of ``distinct_measurements`` for jobs that read few of the base fields.

    Of the texts only those in ``columns`` are kept; ``digest`` stands for the others and
    the test results, so that tasks compare rows without holding their long names and ids.
    ``results`` are further columns, computed from the whole record.
    """
    columns = set(columns)
    texts = [f.name for f in BASE_FIELDS.fields if isinstance(f.dataType, StringType) and f.name not in columns]
    # As JSON, a missing text differs from an empty one.
    others = F.to_json(F.struct(*texts, F.sha2("test_keys_json", 256).alias("test_keys")))
    recs = key_records(tables, tests, None, encoding)
    kept = [name for name in BASE_NAMES if name not in texts]
    return recs.select(*kept, F.unhex(F.sha2(others, 256)).alias("digest"), *results).distinct()


def measurements_of(tables: InputTables, test_name: str, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Distinct measurements of one test with its typed ``test_keys`` struct."""
    df = distinct_measurements(tables, [test_name], encoding)
    return df.select(*BASE_NAMES, typed_test_keys(test_name).alias("test_keys"))


def facts(tables: InputTables, tests: Iterable[str] = TESTS, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Distinct facts per test across all batches: what the consolidated lake holds.

    Equal to the distinct fact rows of every loaded batch with ``batch``
    dropped, computed straight from the records.
    """
    recs = key_records(tables, tests, None, encoding)
    return recs.select(
        "test_name",
        "id",
        "measurement_start_time",
        "test_start_time",
        "probe_cc",
        "probe_asn",
        "report_id",
    ).distinct()
