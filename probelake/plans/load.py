"""Loading the lake: batches of raw report files into the star schema.

A batch is one (test, manifest batch) pair.  Loading it writes three
tables - facts, time dimension (split by year and month) and reports - and
replaces whatever the pair held before, stale months included.  Other pairs
are never touched.

The records of all requested pairs are parsed in one pass and staged once as
a narrow Parquet table in the lake folder; the three tables are then derived
from that staged table.  Staging cuts the lineage, so a lost executor
re-reads staged files instead of re-parsing raw JSON, and it replaces the
in-memory cache the three writes would otherwise share.  A load that succeeds
removes its staged table.

Entry points:

- ``load_history``: every test and batch (or a subset);
- ``load_batch``: one pair; ``load_month``: the five tests of one batch;
- ``rerun_batch``: reload listed pairs;
- ``resume_load``: finish a stopped full load from its log;
- ``incremental_load``: merge files uploaded after a watermark;
- ``load_with_results``: a test whose facts also hold its result fields;
- ``consolidate_lake``: one deduplicated fact table and time dimension of a test.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from probelake.config import DEFAULT_ENCODING, TESTS, work_root
from probelake.operators.measurements import batch_records, selection
from probelake.operators.parse import typed_test_keys
from probelake.operators.sinks import write_batch, write_partitioned
from probelake.operators.star import fact_table, report_table, start_time_table
from probelake.schemas import FACT, FACT_COLUMNS, START_TIME, TEST_KEYS, lake_schema
from probelake.sources.lake import TABLES, Lake
from probelake.sources.manifest import require_objects
from probelake.sources.tables import InputTables

log = logging.getLogger(__name__)

BY = ("test_name", "batch")
TIME_PARTS = ("year", "month")


def tables_of(staged: DataFrame) -> dict[str, DataFrame]:
    return {
        "test_table": fact_table(staged, BY),
        "start_time_table": start_time_table(staged, BY),
        "report_table": report_table(staged, BY),
    }


def _partitions(table: str) -> tuple[str, ...]:
    return BY + TIME_PARTS if table == "start_time_table" else BY


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], lake_schema(table))


def stage(
    tables: InputTables,
    lake: Lake,
    run_id: str,
    tests: Sequence[str],
    batches: Sequence[str] | None,
    keys: DataFrame | None = None,
    encoding: str = DEFAULT_ENCODING,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Parse the requested pairs once and keep the columns the tables need.

    ``keys`` (a ``key`` column) limits the stored files that are read, such
    as to those uploaded before a watermark; ``wanted`` limits the pairs.
    """
    recs = batch_records(tables, tests, batches, encoding, wanted, keys)
    staged = recs.select(*BY, *FACT_COLUMNS, "report_filename")
    path = lake.staging_path(run_id)
    staged.write.mode("errorifexists").parquet(path)
    return tables.spark.read.parquet(path)


def configured_pairs(tables: InputTables, tests: Sequence[str], batches: Sequence[str] | None) -> DataFrame:
    """Every (test_name, batch) pair a load covers: tests times manifest batches."""
    if batches is None:
        batch_df = tables.manifest.select("batch").distinct()
    else:
        batch_df = tables.spark.createDataFrame([(b,) for b in batches], "batch string")
    return batch_df.select(F.explode(F.array(*[F.lit(t) for t in tests])).alias("test_name"), "batch")


def log_pairs(lake: Lake, pairs: DataFrame, run_id: str, tables: Sequence[str] = TABLES, status: str = "ok") -> None:
    """Record that ``tables`` of every pair were written, after the writes finished.

    A load that stops before this leaves its pairs unrecorded, so a resumed
    load writes them again.
    """
    rows = pairs.select(
        F.lit(run_id).alias("run_id"),
        "test_name",
        "batch",
        F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"),
        F.current_timestamp().alias("finished_at"),
        F.lit(status).alias("status"),
    )
    rows.coalesce(1).write.mode("append").parquet(lake.log_path())


def _write_summary(lake: Lake, tables: InputTables, staged: DataFrame, pairs: DataFrame, run_id: str,
                   tests: Sequence[str], batches: Sequence[str] | None) -> None:
    """Keys and records per pair, appended to the lake's load summary."""
    keys = (
        selection(tables, tests, batches)
        .groupBy(F.col("test").alias("test_name"), "batch")
        .agg(F.count("*").alias("keys"))
    )
    recs = staged.groupBy(*BY).agg(F.count("*").alias("records"))
    summary = (
        pairs.join(keys, list(BY), "left")
        .join(recs, list(BY), "left")
        .select(
            F.lit(run_id).alias("run_id"),
            *BY,
            F.coalesce("keys", F.lit(0)).alias("keys"),
            F.coalesce("records", F.lit(0)).alias("records"),
        )
    )
    summary.coalesce(1).write.mode("append").parquet(lake.summary_path())
    log.info("load %s: keys and records per batch appended to %s", run_id, lake.summary_path())


def _lake_leaves(lake: Lake, table: str, wanted: DataFrame) -> set[tuple]:
    """Partition folders a lake table holds for the wanted pairs (bounded: pairs x months)."""
    cols = list(_partitions(table))
    try:
        df = lake.read(table).join(wanted, list(BY), "left_semi").select(*cols).distinct()
        return {tuple(r) for r in df.collect()}
    except AnalysisException:
        return set()


def _leaf_path(lake: Lake, table: str, leaf: tuple) -> str:
    path = lake.pair_path(table, leaf[0], leaf[1])
    for name, value in zip(TIME_PARTS, leaf[2:]):
        path += f"/{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
    return path


def _write_all(writes: Iterable[tuple[DataFrame, str, Sequence[str]]], **options) -> None:
    """Write several tables (rows, path, partition columns) at the same time.

    A table with many small folders keeps few tasks busy for long; the others use the
    remaining cores meanwhile.  Returns when all have ended, and raises if one failed.
    """
    writes = list(writes)
    in_session = inheritable_thread_target(writes[0][0].sparkSession)
    with ThreadPoolExecutor(len(writes)) as pool:
        running = [pool.submit(in_session(write_partitioned), *write, **options) for write in writes]
    for write in running:
        write.result()


def replace_pairs(lake: Lake, staged: DataFrame, pairs: Iterable[tuple[str, str]]) -> None:
    """Make the three tables of each pair exactly what ``staged`` gives.

    One dynamic-overwrite write per table replaces every partition folder
    that receives rows.  Folders of the listed pairs that receive none now
    (a pair without records, or a time dimension month no longer present)
    are overwritten with an empty file first, so nothing stale survives.
    On an unchanged rerun there are no such folders.
    """
    pairs = sorted(set(pairs))
    wanted = staged.sparkSession.createDataFrame(pairs, "test_name string, batch string")
    replace_tables(lake, tables_of(staged.join(wanted, list(BY), "left_semi")), wanted)


def replace_tables(lake: Lake, new_tables: dict[str, DataFrame], wanted: DataFrame) -> None:
    """Make the lake's tables of the ``wanted`` pairs exactly ``new_tables``, as ``replace_pairs`` does.

    The last table is written when the others are complete.
    """
    spark = lake.spark
    for table, df in new_tables.items():
        cols = list(_partitions(table))
        old = _lake_leaves(lake, table, wanted)
        if not old:
            write_partitioned(_empty(spark, table), lake.path(table), _partitions(table), mode="append")
            continue
        fresh = {tuple(r) for r in df.select(*cols).distinct().collect()}
        body = _empty(spark, table).drop(*cols)
        for leaf in sorted(old - fresh, key=str):
            write_batch(body, _leaf_path(lake, table, leaf))
    *first, last = [(df, lake.path(table), _partitions(table)) for table, df in new_tables.items()]
    for writes in (first, [last]):
        _write_all(writes, mode="overwrite", dynamic=True)


def _replace_tests(lake: Lake, staged: DataFrame, tests: Sequence[str]) -> None:
    """Replace every batch of the given tests: one write per table (per test for a subset).

    Tests that the lake holds besides the given ones stay as they are.
    """
    if tuple(tests) == TESTS and lake.stored_tests() <= set(TESTS):
        _write_all(((df, lake.path(table), _partitions(table)) for table, df in tables_of(staged).items()), mode="overwrite")
        return
    for test_name in tests:
        _replace_test(lake, test_name, tables_of(staged.where(F.col("test_name") == test_name)))


def _replace_test(lake: Lake, test_name: str, new_tables: dict[str, DataFrame]) -> None:
    """Replace every batch of one test, and nothing else."""
    _write_all(((df.drop("test_name"), f"{lake.path(table)}/test_name={test_name}", _partitions(table)[1:])
                for table, df in new_tables.items()), mode="overwrite")


def load_history(
    tables: InputTables,
    lake: Lake,
    tests: Sequence[str] = TESTS,
    batches: Sequence[str] | None = None,
    keys: DataFrame | None = None,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Load every requested test and batch; returns the fact rows written.

    Over all manifest batches each table is written in one job (one per test
    when only some tests are loaded) and replaced whole.  For a subset of
    batches, only the requested pairs are replaced.  Fails when a selected key has no stored object.
    """
    tests = tuple(tests)
    require_objects(selection(tables, tests, batches), tables.objects)
    run_id = uuid.uuid4().hex
    staged = stage(tables, lake, run_id, tests, batches, keys, encoding)
    pairs = configured_pairs(tables, tests, batches)
    if batches is None:
        _replace_tests(lake, staged, tests)
    else:
        replace_pairs(lake, staged, [(r[0], r[1]) for r in pairs.collect()])
    log_pairs(lake, pairs, run_id)
    _write_summary(lake, tables, staged, pairs, run_id, tests, batches)
    lake.remove_staging(run_id)
    out = lake.read("test_table").join(pairs, list(BY), "left_semi")
    return out.select(*BY, *FACT_COLUMNS)


def load_with_results(tables: InputTables, lake: Lake, test_name: str = "web_connectivity",
                      encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Load every batch of one test, with its result fields as further columns of the facts.

    Two results under one measurement id are two facts.  Readers that know only the six
    usual columns can read these facts too.  Tables of other tests are not touched.
    Fails when a selected key has no stored object.  Returns the facts written.
    """
    require_objects(selection(tables, [test_name]), tables.objects)
    run_id, results = uuid.uuid4().hex, TEST_KEYS[test_name]
    records = batch_records(tables, [test_name], encoding=encoding)
    records = records.select(*BY, *FACT_COLUMNS, "report_filename", typed_test_keys(test_name).alias("results"))
    records.select("*", "results.*").drop("results").write.mode("errorifexists").parquet(lake.staging_path(run_id))
    staged = tables.spark.read.parquet(lake.staging_path(run_id))
    facts = staged.select(*BY, *FACT_COLUMNS, *results.fieldNames()).distinct()
    _replace_test(lake, test_name, tables_of(staged) | {"test_table": facts})
    log_pairs(lake, configured_pairs(tables, [test_name], None), run_id)
    lake.remove_staging(run_id)
    schema = StructType(lake_schema("test_table").fields + results.fields)
    stored = tables.spark.read.schema(schema).option("basePath", lake.path("test_table"))
    return stored.parquet(f"{lake.path('test_table')}/test_name={test_name}").select("batch", *FACT_COLUMNS, *results.fieldNames())


def load_pairs(
    tables: InputTables,
    lake: Lake,
    pairs: Sequence[tuple[str, str]],
    keys: DataFrame | None = None,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Load a list of (test_name, batch) pairs, each replaced whole.

    Returns the fact rows of the listed pairs with ``test_name`` and ``batch``.
    """
    pairs = sorted(set(pairs))
    tests = sorted({t for t, _ in pairs})
    batches = sorted({b for _, b in pairs})
    spark = tables.spark
    if not pairs:
        return spark.createDataFrame([], lake_schema("test_table")).select(*BY, *FACT_COLUMNS)
    wanted = spark.createDataFrame(pairs, "test_name string, batch string")
    require_objects(selection(tables, tests, batches, wanted), tables.objects)
    run_id = uuid.uuid4().hex
    staged = stage(tables, lake, run_id, tests, batches, keys, encoding, wanted)
    replace_pairs(lake, staged, pairs)
    log_pairs(lake, wanted, run_id)
    _write_summary(lake, tables, staged, wanted, run_id, tests, batches)
    lake.remove_staging(run_id)
    return lake.read("test_table").join(wanted, list(BY), "left_semi").select(*BY, *FACT_COLUMNS)


def load_batch(tables: InputTables, lake: Lake, test_name: str, batch: str,
               encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Load one test for one manifest batch; returns its fact rows."""
    load_pairs(tables, lake, [(test_name, batch)], encoding=encoding)
    return lake.read("test_table", test_name, [batch]).select(*FACT_COLUMNS)


def load_month(tables: InputTables, lake: Lake, batch: str, tests: Sequence[str] = TESTS,
               encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Scheduled monthly load: every test for one manifest batch."""
    facts = load_pairs(tables, lake, [(t, batch) for t in tests], encoding=encoding)
    return facts.select("test_name", *FACT_COLUMNS)


def rerun_batch(tables: InputTables, lake: Lake, pairs: Sequence[tuple[str, str]],
                encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Reload listed pairs so they match the current manifest and files."""
    return load_pairs(tables, lake, pairs, encoding=encoding)


def finished_pairs(load_log: DataFrame) -> DataFrame:
    """Pairs with an 'ok' log row for each of the three tables, any run."""
    ok = load_log.where((F.col("status") == "ok") & F.col("table_name").isin(*TABLES))
    return (
        ok.select(*BY, "table_name").distinct()
        .groupBy(*BY).agg(F.count("*").alias("tables"))
        .where(F.col("tables") == len(TABLES))
        .select(*BY)
    )


def resume_load(tables: InputTables, lake: Lake, load_log: DataFrame, tests: Sequence[str] = TESTS,
                encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Finish a stopped full load: load every pair the log does not show finished.

    Returns one row per pair loaded.  Finished pairs are recorded in this
    lake's log without being rewritten.
    """
    configured = configured_pairs(tables, tests, None)
    done = finished_pairs(load_log)
    todo = configured.join(done, list(BY), "left_anti")
    todo_list = [(r["test_name"], r["batch"]) for r in todo.collect()]
    load_pairs(tables, lake, todo_list, encoding=encoding)
    skipped = configured.join(done, list(BY), "left_semi")
    log_pairs(lake, skipped, "resumed")
    return tables.spark.createDataFrame(todo_list, "test_name string, batch string")


def incremental_load(tables: InputTables, lake: Lake, watermark: str, tests: Sequence[str] = TESTS,
                     encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Merge files uploaded after ``watermark`` into the batches that list them.

    Each affected pair is reloaded over all its keys, old and new, so facts
    never repeat.  Returns the facts each pair gained.  New files and the watermark
    stored in the lake come from one listing taken at the start, so a file uploaded
    while the load runs is left to the next one.
    """
    spark = tables.spark
    work_root(spark)
    listing = tables.objects.select("key", "uploaded_at").checkpoint()
    new_keys = listing.where(F.col("uploaded_at") > F.to_timestamp(F.lit(watermark))).select("key")
    affected = (
        selection(tables, tests, None)
        .join(new_keys, "key", "left_semi")
        .select(F.col("test").alias("test_name"), "batch")
        .distinct()
    )
    pairs = [(r["test_name"], r["batch"]) for r in affected.collect()]
    wanted = spark.createDataFrame(pairs, "test_name string, batch string")
    try:
        before = lake.read("test_table").join(wanted, list(BY), "left_semi")
    except AnalysisException:
        before = _empty(spark, "test_table")
    before = before.select(*BY, *FACT_COLUMNS).checkpoint()
    added = load_pairs(tables, lake, pairs, encoding=encoding).subtract(before)
    newest = listing.agg(F.max("uploaded_at").alias("watermark"))
    newest.write.mode("overwrite").parquet(f"{lake.root.rstrip('/')}/_watermark")
    return added


def facts_with_year(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Facts joined to a time dimension on the measurement start time, adding ``year``.

    Facts without a start time keep a NULL year.  They skip the join, so the
    NULL group (which can be large) never lands in one join partition; the
    rest is an equi-join the planner chooses for the sizes at hand.
    """
    years = times.where(F.col("start_time").isNotNull()).select(F.col("start_time"), F.col("year"))
    timed = fact.where(F.col("measurement_start_time").isNotNull())
    joined = timed.join(years, timed["measurement_start_time"] == years["start_time"], "left")
    untimed = fact.where(F.col("measurement_start_time").isNull()).withColumn("year", F.lit(None).cast("int"))
    return joined.select(*FACT_COLUMNS, "year").unionByName(untimed.select(*FACT_COLUMNS, "year"))


def consolidated(lake: Lake, test_name: str) -> tuple[DataFrame, DataFrame]:
    """Distinct facts and distinct time dimension rows of a test over all batches."""
    fact = lake.read("test_table", test_name).select(*FACT_COLUMNS).distinct()
    times = lake.read("start_time_table", test_name).select(*START_TIME.fieldNames()).distinct()
    return fact, times


def consolidate_lake(lake: Lake, test_name: str = "http_requests", out: str | None = None) -> DataFrame:
    """One deduplicated fact table and time dimension of a test, for reporting.

    Facts are distinct across batches (``batch`` dropped).  Both tables are
    written below ``out`` (default ``{lake}/consolidated/{test}``).  Returns
    the facts joined to the time dimension on the measurement start time,
    with its ``year``; facts without a start time keep a NULL year.
    """
    spark = lake.spark
    out = out or f"{lake.root.rstrip('/')}/consolidated/{test_name}"
    fact, times = consolidated(lake, test_name)
    fact.write.mode("overwrite").parquet(f"{out}/test_table")
    write_partitioned(times, f"{out}/start_time_table", TIME_PARTS)
    fact = spark.read.schema(FACT).parquet(f"{out}/test_table")
    times = spark.read.schema(START_TIME).parquet(f"{out}/start_time_table")
    return facts_with_year(fact, times)


# The pairs a resumed load writes, in SQL over the tables key_manifest and load_log.
RESUME_PAIRS_SQL = """
WITH pairs AS (
  SELECT unnest(['http_requests', 'meek_fronted_requests_test', 'psiphon', 'tor', 'vanilla_tor']) AS test_name, batch
  FROM (SELECT DISTINCT batch FROM key_manifest)
), done AS (
  SELECT test_name, batch
  FROM (SELECT DISTINCT test_name, batch, table_name FROM load_log
        WHERE status = 'ok' AND table_name IN ('test_table', 'start_time_table', 'report_table'))
  GROUP BY test_name, batch HAVING COUNT(*) = 3
)
SELECT test_name, batch FROM pairs
EXCEPT
SELECT test_name, batch FROM done
"""
