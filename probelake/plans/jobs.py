"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``measurement_lines``, ``key_manifest``, ``source_objects``, ...), runs
with the documented default parameters, and returns a DataFrame.  Jobs that
build a lake write it to a fresh folder below the session's shared working
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.config import TESTS, new_run_folder, prepare_session, work_root
from probelake.operators import analytics as A
from probelake.operators import approx as X
from probelake.operators import graph as G
from probelake.operators import models as Mo
from probelake.operators import quality as Q
from probelake.operators.measurements import (
    batch_records,
    distinct_records,
    facts,
    key_records,
    measurements_of,
    narrow_records,
    selection,
)
from probelake.operators.parse import union_test_keys
from probelake.operators.sinks import write_single_csv
from probelake.operators.star import fact_table, report_table, start_time_table
from probelake.plans import load as L
from probelake.plans import report as R
from probelake.schemas import BASE_NAMES, FACT_COLUMNS, START_TIME, TEST_KEYS
from probelake.sources.lake import Lake, read_legacy_batches, write_legacy_batches
from probelake.sources.manifest import lines_of_keys, require_objects
from probelake.sources.tables import InputTables
from probelake.streaming import arrivals as S
from probelake.streaming import jobs as SJ

# Pair the single-batch jobs load when run without arguments.
DEFAULT_TEST = "http_requests"
DEFAULT_BATCH = "2019-03"


def _setup(spark: SparkSession, tables_dir: str) -> InputTables:
    prepare_session(spark)
    work_root(spark)  # some jobs keep intermediate tables in the checkpoint folder
    return InputTables(spark, tables_dir)


def _lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_run_folder(spark, "lake"))


def run_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of every test and manifest batch; the fact rows written."""
    tables = _setup(spark, tables_dir)
    return L.load_history(tables, _lake(spark))


def run_load_batch(spark: SparkSession, tables_dir: str, test_name: str = DEFAULT_TEST,
                   batch: str = DEFAULT_BATCH) -> DataFrame:
    """Load one (test, batch) pair; its fact rows."""
    tables = _setup(spark, tables_dir)
    return L.load_batch(tables, _lake(spark), test_name, batch)


def _loaded(spark: SparkSession, tables_dir: str, test_name: str | None, batch: str | None) -> Lake:
    """A new lake with one test or all of them, for one batch or the whole manifest."""
    tables, lake = _setup(spark, tables_dir), _lake(spark)
    tests = TESTS if test_name is None else [test_name]
    if batch is None:
        L.load_history(tables, lake, tests)
    else:
        L.load_pairs(tables, lake, [(test, batch) for test in tests])
    return lake


def run_start_time_table(spark: SparkSession, tables_dir: str, test_name: str | None = None,
                         batch: str | None = None) -> DataFrame:
    """The distinct rows of the time dimension that a load writes (default: every test and batch)."""
    return _loaded(spark, tables_dir, test_name, batch).read("start_time_table").select(*START_TIME.fieldNames()).distinct()


def run_report_table(spark: SparkSession, tables_dir: str, test_name: str | None = None,
                     batch: str | None = None) -> DataFrame:
    """The distinct rows of the report dimension that a load writes (default: every test and batch)."""
    return _loaded(spark, tables_dir, test_name, batch).read("report_table").select("report_id", "report_filename").distinct()


def run_load_month(spark: SparkSession, tables_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Scheduled monthly load of all five tests for one batch."""
    tables = _setup(spark, tables_dir)
    return L.load_month(tables, _lake(spark), batch)


def run_rerun_batch(spark: SparkSession, tables_dir: str, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Reload listed pairs (default: every test of every manifest batch) twice.

    Loading twice shows the rerun leaves the tables as one load does.
    """
    tables = _setup(spark, tables_dir)
    lake = _lake(spark)
    if pairs is None:
        pairs = [(r["test_name"], r["batch"]) for r in L.configured_pairs(tables, TESTS, None).collect()]
    L.rerun_batch(tables, lake, pairs)
    return L.rerun_batch(tables, lake, pairs)


def run_resume_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish the stopped load recorded in ``load_log``; the pairs it loaded.

    The lake first gets the pairs that the log shows finished, as the stopped load
    left them.
    """
    tables = _setup(spark, tables_dir)
    lake = _lake(spark)
    finished = L.configured_pairs(tables, TESTS, None).join(L.finished_pairs(tables.load_log), ["test_name", "batch"], "left_semi")
    L.load_pairs(tables, lake, [(r["test_name"], r["batch"]) for r in finished.collect()])
    return L.resume_load(tables, lake, tables.load_log)


def default_watermark(tables: InputTables) -> str:
    """Upload time splitting the stored objects in two halves (a median)."""
    value = tables.objects.select(F.percentile_approx("uploaded_at", 0.5).alias("w")).first()["w"]
    return value.strftime("%Y-%m-%d %H:%M:%S")


def run_incremental_load(spark: SparkSession, tables_dir: str, watermark: str | None = None) -> DataFrame:
    """Load files known at ``watermark``, then merge everything uploaded later.

    Returns the facts the merge added to the affected batches.
    """
    tables = _setup(spark, tables_dir)
    lake = _lake(spark)
    watermark = watermark or default_watermark(tables)
    early = tables.objects.where(F.col("uploaded_at") <= F.to_timestamp(F.lit(watermark))).select("key")
    L.load_history(tables, lake, keys=early)
    return L.incremental_load(tables, lake, watermark)


def run_consolidate_lake(spark: SparkSession, tables_dir: str, test_name: str = DEFAULT_TEST) -> DataFrame:
    """Load one test's history, then consolidate it into one fact table with years."""
    tables = _setup(spark, tables_dir)
    lake = _lake(spark)
    L.load_history(tables, lake, tests=[test_name])
    return L.consolidate_lake(lake, test_name)


def run_population_report(spark: SparkSession, tables_dir: str, year: int = 2019, n: int = 10) -> DataFrame:
    """http_requests measurements per year of the n most populous countries and ZZ.

    Counts the facts that a full load would hold, straight from the records, and
    writes the report as one sorted CSV file below the working folder.
    """
    tables = _setup(spark, tables_dir)
    lake = _lake(spark)
    facts = A.with_year(_facts(spark, tables_dir, ["http_requests"]))
    codes = R.report_codes(tables.population, tables.country_codes, year, n)
    report = R.population_report(facts, codes)
    path = f"{lake.root}/csv/population_http_requests.csv"
    write_single_csv(report, path, ["probe_cc", "year"])
    return spark.read.schema("probe_cc string, year int, count bigint").option("header", True).csv(path)


def run_population_report_by_test(spark: SparkSession, tables_dir: str, year: int = 2019,
                                  n: int = 10) -> DataFrame:
    """The population report's counts for all five tests, to compare tests on the same countries."""
    tables = _setup(spark, tables_dir)
    codes = R.report_codes(tables.population, tables.country_codes, year, n)
    return R.population_report_by_test(A.with_year(_facts(spark, tables_dir)), codes)


def run_legacy_lake_scan(spark: SparkSession, tables_dir: str, test_name: str = DEFAULT_TEST,
                         batches: list[str] | None = None) -> DataFrame:
    """Store a test's tables in the per-batch folder layout and read the time dimension back."""
    tables = _setup(spark, tables_dir)
    lake = _lake(spark)
    L.load_history(tables, lake, tests=[test_name])
    legacy_root = f"{lake.root}/legacy"
    write_legacy_batches(lake, legacy_root, test_name)
    return read_legacy_batches(spark, legacy_root, test_name, batches)


def run_parse_measurements(spark: SparkSession, tables_dir: str, test_name: str | None = None,
                           batch: str | None = None) -> DataFrame:
    """Typed records of each test in each manifest batch (or of the given ones), repeats kept."""
    tables = _setup(spark, tables_dir)
    recs = batch_records(tables, TESTS if test_name is None else [test_name], None if batch is None else [batch])
    return recs.select("key", *BASE_NAMES)


def run_distinct_measurements(spark: SparkSession, tables_dir: str, test_name: str = DEFAULT_TEST) -> DataFrame:
    """Distinct measurements of one test across all batches."""
    tables = _setup(spark, tables_dir)
    return measurements_of(tables, test_name)


def _flat_keys(spark: SparkSession, tables_dir: str, test_name: str, front: list[str]) -> DataFrame:
    tables = _setup(spark, tables_dir)
    df = measurements_of(tables, test_name)
    return df.select(*front, "test_keys.*")


def run_http_requests_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat http_requests results: body length match, body proportion, factor."""
    return _flat_keys(spark, tables_dir, "http_requests", ["id", "probe_cc", "measurement_start_time"])


def run_meek_fronted_requests_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat meek_fronted_requests_test result: success."""
    return _flat_keys(spark, tables_dir, "meek_fronted_requests_test",
                      ["id", "probe_cc", "probe_asn", "measurement_start_time"])


def run_psiphon_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat psiphon result: failure text."""
    return _flat_keys(spark, tables_dir, "psiphon", ["id", "probe_cc", "measurement_start_time"])


def run_tor_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat tor results: totals and accessible counts of four target kinds."""
    return _flat_keys(spark, tables_dir, "tor", ["id", "probe_cc", "measurement_start_time"])


def run_vanilla_tor_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat vanilla_tor results: bootstrap outcome, progress, version, transport, log."""
    return _flat_keys(spark, tables_dir, "vanilla_tor", ["id", "probe_cc", "probe_asn", "measurement_start_time"])


# --- analytics over distinct measurements -------------------------------------



def _without_logs(fields: list[T.StructField]) -> T.StructType:
    """Test results that analyses read; logs are long and only compared, by digest."""
    return T.StructType([field for field in fields if field.name != "tor_log"])


def _keys_of(tables: InputTables, test_name: str) -> DataFrame:
    keys = F.from_json("test_keys_json", _without_logs(TEST_KEYS[test_name].fields)).alias("test_keys")
    return distinct_records(tables, [test_name], results=[keys]).select(*BASE_NAMES, "test_keys.*")


def _all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(_setup(spark, tables_dir))


def _facts(spark: SparkSession, tables_dir: str, tests=TESTS) -> DataFrame:
    """Consolidated lake facts of ``tests``, computed from the records.

    Equal to loading every batch and deduplicating the fact tables across
    batches; like the load it fails when a selected key is not stored.
    """
    tables = _setup(spark, tables_dir)
    require_objects(selection(tables, tests), tables.objects)
    return facts(tables, tests)


def run_http_tampering_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body-length mismatch share of http_requests by country and month."""
    return A.http_tampering_by_country_month(_keys_of(_setup(spark, tables_dir), "http_requests"))


def run_tor_reachability_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reachable share of tor targets by country, year and target kind."""
    return A.tor_reachability_by_country_year(_keys_of(_setup(spark, tables_dir), "tor"))


def run_vanilla_tor_success_by_transport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vanilla_tor bootstrap success by country, year and transport."""
    return A.vanilla_tor_success_by_transport(_keys_of(_setup(spark, tables_dir), "vanilla_tor"))


def run_vanilla_tor_bootstrap_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last bootstrap stage and error of bootstraps that did not succeed."""
    return A.vanilla_tor_bootstrap_stages(_keys_of(_setup(spark, tables_dir), "vanilla_tor"))


def run_psiphon_failures_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Psiphon failure kinds and shares by country and year."""
    return A.psiphon_failures_by_country(_keys_of(_setup(spark, tables_dir), "psiphon"))


def run_meek_success_by_asn(spark: SparkSession, tables_dir: str, min_measurements: int = 20) -> DataFrame:
    """Meek success rate per network with enough measurements."""
    return A.meek_success_by_asn(_keys_of(_setup(spark, tables_dir), "meek_fronted_requests_test"), min_measurements)


def run_tor_version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tor versions among vanilla_tor measurements per month."""
    return A.tor_version_adoption(_keys_of(_setup(spark, tables_dir), "vanilla_tor"))


def run_http_factor_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """http_requests factor histogram per year."""
    return A.http_factor_histogram(_keys_of(_setup(spark, tables_dir), "http_requests"))


def run_blocking_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-months whose mismatch rate jumps above the trailing six months."""
    tampering = A.http_tampering_by_country_month(_keys_of(_setup(spark, tables_dir), "http_requests"))
    return A.blocking_anomalies(tampering)


def run_measurements_by_test_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement volume per test and month."""
    return A.measurements_by_test_month(_all(spark, tables_dir))


def run_conflicting_measurement_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with different content in different records."""
    return A.conflicting_measurement_ids(_all(spark, tables_dir))


def run_test_start_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between test start and measurement start per test."""
    return A.test_start_gap_stats(_all(spark, tables_dir))


def run_unknown_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown and missing country share per test and year."""
    return A.unknown_country_share(_all(spark, tables_dir))


def run_probe_activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active networks per country and month, with the monthly change."""
    return A.probe_activity_trend(_all(spark, tables_dir))


def run_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per report and test."""
    return A.report_summary(_all(spark, tables_dir))


def run_first_last_seen_per_asn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last measurement per network and country."""
    return A.first_last_seen_per_asn(_all(spark, tables_dir))


def run_network_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement sessions per network split at 30-minute gaps."""
    return A.network_sessions(_all(spark, tables_dir))


def run_runtime_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements with runtimes far above their test-month mean."""
    return A.runtime_outliers(_all(spark, tables_dir))


def run_asn_country_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks seen in more than one country."""
    return A.asn_country_moves(_all(spark, tables_dir))


def run_new_networks_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks measuring for the first time per country and month."""
    return A.new_networks_per_month(_all(spark, tables_dir))


def run_daily_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmeasured days of regularly measuring countries per month."""
    return A.daily_coverage_gaps(_all(spark, tables_dir))


def run_network_country_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of networks and countries."""
    return G.network_country_components(_all(spark, tables_dir))


def run_approx_distinct_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct networks per country and month."""
    return X.approx_distinct_networks(_all(spark, tables_dir))


def run_approx_runtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate runtime percentiles per test and year."""
    return X.approx_runtime_quantiles(_all(spark, tables_dir))


def run_approx_heavy_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks producing a large share of all measurements."""
    return X.heavy_networks(_all(spark, tables_dir))


def run_sample_by_country(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified sample: one percent of each country, at least one row."""
    dm = narrow_records(_setup(spark, tables_dir), X.SAMPLE_COLUMNS, [X.sample_key(seed)])
    return X.stratified_sample(dm, fraction)


def run_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's volume per test and country from the recent trend."""
    return Mo.volume_forecast(_all(spark, tables_dir))


def run_country_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """k-means clusters of countries by their interference profile."""
    tables = _setup(spark, tables_dir)
    keys = F.from_json("test_keys_json", _without_logs(union_test_keys().fields)).alias("test_keys")
    dm = distinct_records(tables, results=[keys]).checkpoint(eager=True)

    def of(test_name: str) -> DataFrame:
        return dm.where(F.col("test_name") == test_name).select(*BASE_NAMES, "test_keys.*")

    profiles = Mo.country_profiles(
        of("http_requests"), of("tor"), of("vanilla_tor"), of("psiphon"), of("meek_fronted_requests_test"),
    )
    return Mo.country_profile_clusters(profiles, k)


def run_vanilla_tor_success_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap success probabilities for 2020 onwards from a model trained on earlier rows."""
    return Mo.vanilla_tor_success_model(_keys_of(_setup(spark, tables_dir), "vanilla_tor"))


# --- analytics over consolidated facts -----------------------------------------


def run_measurements_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact counts per test, country and year."""
    return A.measurements_by_country_year(_facts(spark, tables_dir))


def run_top_asns_per_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top networks by http_requests facts per country and year."""
    return A.top_asns_per_country(_facts(spark, tables_dir, ["http_requests"]), k)


def run_rolling_28day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily http_requests facts per country with a trailing 28-day sum."""
    return A.rolling_28day_counts(_facts(spark, tables_dir, ["http_requests"]))


def run_hour_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact counts by test, weekday and hour."""
    return A.hour_weekday_profile(_facts(spark, tables_dir))


def run_test_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-test fact counts pivoted by country and year."""
    return A.test_mix_by_country(_facts(spark, tables_dir))


def run_country_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact counts with subtotals along test, year and country."""
    return A.country_year_rollup(_facts(spark, tables_dir))


def run_year_over_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly growth of fact counts per test and country."""
    return A.year_over_year_growth(A.measurements_by_country_year(_facts(spark, tables_dir)))


def run_measurements_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    """http_requests facts per million inhabitants."""
    tables = _setup(spark, tables_dir)
    return A.measurements_per_million(_facts(spark, tables_dir, ["http_requests"]), tables.population,
                                      tables.country_codes)


def run_country_coverage_gaps(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Listed countries without http_requests facts in ``year``."""
    tables = _setup(spark, tables_dir)
    return A.country_coverage_gaps(_facts(spark, tables_dir, ["http_requests"]), tables.country_codes, year)


def run_population_top_n_by_year(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most populous countries of every year."""
    tables = _setup(spark, tables_dir)
    return R.top_n_by_year(tables.population, tables.country_codes, n)


# --- audits --------------------------------------------------------------------


def run_quarantine_bad_lines(spark: SparkSession, tables_dir: str, test_name: str = DEFAULT_TEST) -> DataFrame:
    """Rejected lines of a test's files with the reason; writes them and per-batch counts."""
    tables = _setup(spark, tables_dir)
    pairs = selection(tables, [test_name])
    keys = pairs.select("key").distinct()
    lines = lines_of_keys(tables.lines.select("key", "line"), keys)
    bad = Q.quarantine(lines, test_name)
    out = new_run_folder(spark, "quarantine")
    bad.write.parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    counts = stored.join(pairs.select("batch", "key").distinct(), "key").groupBy("reason", "batch").count()
    counts.write.parquet(f"{out}/counts")
    return stored


def run_validate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest findings against the object store."""
    tables = _setup(spark, tables_dir)
    return Q.validate_manifest(tables.manifest, tables.objects)


def run_unknown_fields_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names outside each test's schema, with how many records carry them."""
    tables = _setup(spark, tables_dir)
    pairs = selection(tables).select("key", "test").distinct()
    lines = lines_of_keys(tables.lines.select("key", "line"), pairs.select("key").distinct())
    return Q.unknown_fields(lines.join(pairs, "key"))


def run_encoding_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not UTF-8 or hold non-ASCII text, per listed key and batch."""
    tables = _setup(spark, tables_dir)
    return Q.encoding_errors(tables.lines.select("key", "line"), tables.manifest)


def run_duplicate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements stored more than once, with copies, keys and batches."""
    tables = _setup(spark, tables_dir)
    return Q.duplicate_measurements(batch_records(tables))


def run_report_filename_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ids written with more than one file name."""
    tables = _setup(spark, tables_dir)
    require_objects(selection(tables), tables.objects)
    return Q.report_filename_conflicts(key_records(tables).select("report_id", "report_filename"))


def run_late_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records loaded in a batch months after they were measured."""
    tables = _setup(spark, tables_dir)
    return Q.late_measurements(batch_records(tables))


def run_upload_delay_by_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from test start to upload per test and year."""
    tables = _setup(spark, tables_dir)
    return Q.upload_delay_by_test(key_records(tables), tables.objects)




def run_load_log_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest outcome per test, batch and table of the load log, with runs and failures."""
    tables = _setup(spark, tables_dir)
    return Q.load_log_status(tables.load_log)


def run_fact_time_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history, then list fact and time dimension mismatches per batch."""
    tables = _setup(spark, tables_dir)
    lake = _lake(spark)
    L.load_history(tables, lake)
    return Q.fact_time_integrity(lake.read("test_table"), lake.read("start_time_table"))


def run_unlisted_object_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored objects no manifest lists, with their lines and valid records."""
    tables = _setup(spark, tables_dir)
    return Q.unlisted_objects(tables.objects, tables.manifest, tables.lines.select("key", "line"))


def run_batch_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, lines, records, facts, times and reports per test and batch."""
    tables = _setup(spark, tables_dir)
    pairs = selection(tables).withColumnRenamed("test", "test_name")
    by = ["test_name", "batch"]
    line_counts = lines_of_keys(tables.lines.select("key"), pairs.select("key").distinct()).groupBy("key").agg(
        F.count("*").alias("_lines"))
    keys = pairs.join(line_counts, "key", "left").groupBy(*by).agg(
        F.count("*").alias("keys"), F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"))
    recs = batch_records(tables).select(*by, "id", "measurement_start_time", "test_start_time", "probe_cc",
                                        "probe_asn", "report_id", "report_filename")
    staged = recs.checkpoint(eager=True)
    n_recs = staged.groupBy(*by).agg(F.count("*").alias("records"))
    n_facts = fact_table(staged, by).groupBy(*by).agg(F.count("*").alias("facts"))
    n_times = start_time_table(staged, by).groupBy(*by).agg(F.count("*").alias("times"))
    n_reports = report_table(staged, by).groupBy(*by).agg(F.count("*").alias("reports"))
    out = keys
    for part in (n_recs, n_facts, n_times, n_reports):
        out = out.join(part, by, "left")
    return out.select(*by, "keys", "lines", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                for c in ("records", "facts", "times", "reports")])


# --- streaming -----------------------------------------------------------------


def _replay(spark: SparkSession, tables_dir: str, start, slices: int = 4) -> str:
    """Land the listed files in upload order and run the streaming job over them.

    The files land in ``slices`` groups; the queries started by ``start``
    (a function of the arrival stream and an output folder) run after the
    first half has landed, stop, and restart from their checkpoints after
    the rest has landed, as a stopped job would.  Returns the output folder.
    """
    tables = _setup(spark, tables_dir)
    SJ.prefer_rocksdb_state(spark)
    run = new_run_folder(spark, "stream")
    landing, out = f"{run}/landing", f"{run}/out"
    data = S.arrivals(tables)
    edges = [None, *S.slice_bounds(tables, slices), None]
    groups = list(zip(edges[:-1], edges[1:]))
    half = max(1, len(groups) // 2)
    for part in (groups[:half], groups[half:]):
        for lower, upper in part:
            S.land_files(data, landing, lower, upper)
        for query in start(SJ.stream_records(S.arrival_stream(spark, landing)), out):
            query.awaitTermination()
    return out


def run_streaming_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts loaded continuously from arriving files, one row per distinct fact and test."""
    out = _replay(spark, tables_dir, SJ.fact_streams)
    return spark.read.parquet(f"{out}/test_table").select("test_name", *FACT_COLUMNS)


def run_streaming_counts_by_country_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly record counts per test and country, windows closing 48 hours after they end."""
    out = _replay(spark, tables_dir, lambda recs, o: [SJ.hourly_partials(recs, o)])
    return SJ.hourly_counts(spark, out)


def run_streaming_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records arriving after their hourly window closed, per test and upload month."""
    out = _replay(spark, tables_dir, lambda recs, o: [SJ.late_partials(recs, o)])
    return SJ.late_counts(spark, out)


def run_streaming_dedup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measurement id once, from the earliest file holding it."""
    out = _replay(spark, tables_dir, SJ.first_arrivals)
    return SJ.emitted(spark, out)


def run_streaming_bootstrap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-country alerts when most vanilla_tor bootstraps fail."""
    out = _replay(spark, tables_dir, lambda recs, o: [SJ.bootstrap_records(recs, o)])
    return SJ.bootstrap_alerts(spark, out)
