"""Measurement analytics over distinct measurements and lake facts.

Every function takes DataFrames and returns a DataFrame; none collects data
to the driver.  Grouped counts rely on Spark's partial aggregation, so a hot
country or network is pre-aggregated on each task before any shuffle.
Window functions only run over already-aggregated rows whose partitions are
bounded by the calendar (days or months per country), never over raw
measurements of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.config import TESTS, UNKNOWN_COUNTRY, UNKNOWN_NETWORK, work_root
from probelake.functions.timeparts import month_start, weekday, hour, year
from probelake.schemas import BASE_NAMES

def _mst() -> Column:
    return F.col("measurement_start_time")


def _rate(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# --- per-test results -------------------------------------------------------


def http_tampering_by_country_month(http_keys: DataFrame) -> DataFrame:
    """Body-length mismatch share of http_requests per country and month."""
    df = http_keys.where(F.col("probe_cc").isNotNull() & _mst().isNotNull())
    out = df.groupBy("probe_cc", month_start(_mst()).alias("month")).agg(
        F.count("*").alias("measurements"),
        F.count("body_length_match").alias("with_result"),
        _count_if(~F.col("body_length_match")).alias("mismatches"),
    )
    return out.withColumn("mismatch_rate", _rate(F.col("mismatches"), F.col("with_result")))


TOR_TARGETS = ("dir_port", "obfs4", "or_port_dirauth", "or_port")


def tor_reachability_by_country_year(tor_keys: DataFrame) -> DataFrame:
    """Reachable share of tor targets per country, year and target kind."""
    df = tor_keys.where(F.col("probe_cc").isNotNull() & _mst().isNotNull())
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("target"),
                    F.col(f"{t}_total").cast("long").alias("total"),
                    F.col(f"{t}_accessible").cast("long").alias("accessible"),
                )
                for t in TOR_TARGETS
            ]
        )
    ).alias("t")
    long = df.select("probe_cc", year(_mst()).alias("year"), stacked).select("probe_cc", "year", "t.*")
    out = long.groupBy("probe_cc", "year", "target").agg(
        _count_if(F.col("total").isNotNull() & F.col("accessible").isNotNull()).alias("measurements"),
        F.sum("total").alias("total"),
        F.sum("accessible").alias("accessible"),
    )
    return out.select(
        "probe_cc", "year", "target", "measurements", "total", "accessible",
        _rate(F.col("accessible"), F.col("total")).alias("ratio"),
    )


def vanilla_tor_success_by_transport(vt_keys: DataFrame) -> DataFrame:
    """Bootstrap success rate per country, year and transport."""
    df = vt_keys.where(_mst().isNotNull())
    out = df.groupBy("probe_cc", year(_mst()).alias("year"), "transport_name").agg(
        F.count("*").alias("measurements"),
        _count_if(F.col("success")).alias("successes"),
        _count_if(~F.col("success")).alias("failures"),
    )
    return out.withColumn("success_rate", _rate(F.col("successes"), F.col("successes") + F.col("failures")))


def vanilla_tor_bootstrap_stages(vt_keys: DataFrame) -> DataFrame:
    """Where bootstraps that did not succeed stop, per country."""
    df = vt_keys.where(~F.coalesce(F.col("success"), F.lit(False)))
    out = df.groupBy("probe_cc", "tor_progress", "tor_progress_tag", "error").agg(F.count("*").alias("measurements"))
    per_country = Window.partitionBy("probe_cc")
    return out.withColumn("share", F.col("measurements") / F.sum("measurements").over(per_country))


def psiphon_failures_by_country(ps_keys: DataFrame) -> DataFrame:
    """Failure kinds (NULL = success) and their share per country and year."""
    df = ps_keys.where(_mst().isNotNull())
    out = df.groupBy("probe_cc", year(_mst()).alias("year"), "failure").agg(F.count("*").alias("measurements"))
    per_country = Window.partitionBy("probe_cc", "year")
    out = out.withColumn("country_measurements", F.sum("measurements").over(per_country))
    return out.withColumn("share", F.col("measurements") / F.col("country_measurements"))


def meek_success_by_asn(meek_keys: DataFrame, min_measurements: int = 20) -> DataFrame:
    """Meek success rate per network and country, for busy networks."""
    out = meek_keys.groupBy("probe_asn", "probe_cc").agg(
        F.count("*").alias("measurements"),
        F.count("success").alias("known"),
        _count_if(F.col("success")).alias("successes"),
    )
    out = out.where(F.col("measurements") >= min_measurements)
    return out.withColumn("success_rate", _rate(F.col("successes"), F.col("known")))


def tor_version_adoption(vt_keys: DataFrame) -> DataFrame:
    """Share of each tor version among vanilla_tor measurements per month."""
    df = vt_keys.where(_mst().isNotNull())
    out = df.groupBy(month_start(_mst()).alias("month"), "tor_version").agg(F.count("*").alias("measurements"))
    per_month = Window.partitionBy("month")
    return out.withColumn("share", F.col("measurements") / F.sum("measurements").over(per_month))


def http_factor_histogram(http_keys: DataFrame, buckets: int = 10) -> DataFrame:
    """http_requests factor in equal-width buckets over [0, 1] per year."""
    df = http_keys.where(F.col("factor").isNotNull() & _mst().isNotNull())
    raw = F.floor(F.col("factor") * buckets)
    bucket = F.when(raw < 0, 0).when(raw > buckets - 1, buckets - 1).otherwise(raw).cast("int")
    out = df.groupBy(year(_mst()).alias("year"), bucket.alias("bucket")).agg(F.count("*").alias("measurements"))
    return out.select(
        "year", "bucket",
        (F.col("bucket") / F.lit(float(buckets))).alias("lower"),
        ((F.col("bucket") + 1) / F.lit(float(buckets))).alias("upper"),
        "measurements",
    )


def blocking_anomalies(tampering: DataFrame, min_results: int = 30, months: int = 6, min_baseline: int = 3,
                       threshold: float = 3.0, floor: float = 0.01) -> DataFrame:
    """Country-months whose mismatch rate jumps far above the trailing months.

    The baseline is a window over the country's monthly rows (bounded by the
    number of months), ranging over the ``months`` calendar months before.
    """
    df = tampering.where(F.col("with_result") >= min_results)
    index = F.year("month") * 12 + F.month("month")
    df = df.withColumn("_m", index)
    trailing = Window.partitionBy("probe_cc").orderBy("_m").rangeBetween(-months, -1)
    df = df.select(
        "probe_cc", "month", "mismatch_rate",
        F.avg("mismatch_rate").over(trailing).alias("baseline_mean"),
        F.stddev_pop("mismatch_rate").over(trailing).alias("_sd"),
        F.count("mismatch_rate").over(trailing).alias("_n"),
    )
    z = (F.col("mismatch_rate") - F.col("baseline_mean")) / F.greatest(F.col("_sd"), F.lit(floor))
    return (
        df.where(F.col("_n") >= min_baseline)
        .withColumn("z", z)
        .where(F.col("z") >= threshold)
        .select("probe_cc", "month", "mismatch_rate", "baseline_mean", "z")
    )


# --- distinct measurements of all tests --------------------------------------


def measurements_by_test_month(dm: DataFrame) -> DataFrame:
    """Volume per test and month with distinct countries, networks and reports."""
    df = dm.where(_mst().isNotNull())
    return df.groupBy("test_name", month_start(_mst()).alias("month")).agg(
        F.count("*").alias("measurements"),
        F.countDistinct("probe_cc").alias("countries"),
        F.countDistinct("probe_asn").alias("networks"),
        F.countDistinct("report_id").alias("reports"),
    )


def conflicting_measurement_ids(dm: DataFrame) -> DataFrame:
    """Ids carried by more than one distinct record, with the base fields that differ.

    Each record is unpivoted into (id, field, value) rows; the distinct
    values per field are counted with shuffles keyed by the value as well,
    so even an id shared by a large share of all rows is spread over many
    tasks.  Only ids with several records are unpivoted.
    """
    work_root(dm.sparkSession)
    df = dm.where(F.col("id").isNotNull()).select(*BASE_NAMES).checkpoint()
    many = df.groupBy("id").agg(F.count("*").alias("versions")).where(F.col("versions") > 1)
    conflicted = df.join(many.select("id"), "id", "left_semi")
    names = sorted(n for n in BASE_NAMES if n != "id")
    # a value is kept as a one-element array so that NULL counts as a value
    cells = F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.array(F.col(n).cast("string")).alias("value")) for n in names
    ])).alias("c")
    values = conflicted.select("id", cells).select("id", "c.field", "c.value").distinct()
    differing = (
        values.groupBy("id", "field").count().where(F.col("count") > 1)
        .groupBy("id").agg(F.sort_array(F.collect_list("field")).alias("fields"))
    )
    tests = values.where(F.col("field") == "test_name").groupBy("id").agg(
        F.sort_array(F.collect_list(F.col("value")[0])).alias("tests")
    )
    out = many.join(differing, "id", "left").join(tests, "id", "left")
    return out.select(
        "id", "versions",
        F.coalesce(F.col("fields"), F.array().cast("array<string>")).alias("fields"),
        "tests",
    )


def test_start_gap_stats(dm: DataFrame) -> DataFrame:
    """Seconds between test start and measurement start per test."""
    df = dm.where(_mst().isNotNull() & F.col("test_start_time").isNotNull())
    gap = (F.unix_micros(_mst()) - F.unix_micros(F.col("test_start_time"))) / F.lit(1e6)
    df = df.select("test_name", gap.alias("gap"))
    return df.groupBy("test_name").agg(
        F.count("*").alias("measurements"),
        _count_if(F.col("gap") < 0).alias("negative"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
    )


def unknown_country_share(dm: DataFrame) -> DataFrame:
    """Unknown (ZZ), missing and malformed country codes per test and year."""
    df = dm.where(_mst().isNotNull())
    cc = F.col("probe_cc")
    out = df.groupBy("test_name", year(_mst()).alias("year")).agg(
        F.count("*").alias("measurements"),
        _count_if(cc == UNKNOWN_COUNTRY).alias("unknown"),
        _count_if(cc.isNull()).alias("missing"),
        _count_if(cc.isNotNull() & ~cc.rlike("^[A-Z]{2}$")).alias("odd"),
    )
    return out.withColumn("unknown_share", F.col("unknown") / F.col("measurements"))


def _month_networks(dm: DataFrame) -> DataFrame:
    df = dm.where(F.col("probe_cc").isNotNull() & F.col("probe_asn").isNotNull() & _mst().isNotNull())
    return df.groupBy("probe_cc", month_start(_mst()).alias("month")).agg(
        F.countDistinct("probe_asn").alias("networks")
    )


def probe_activity_trend(dm: DataFrame) -> DataFrame:
    """Active networks per country and month, with the change from the month before."""
    by_month = Window.partitionBy("probe_cc").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    previous = F.when(follows, F.lag("networks").over(by_month)).otherwise(0).cast("long")
    out = _month_networks(dm).withColumn("previous", previous)
    return out.select("probe_cc", "month", "networks", "previous", (F.col("networks") - F.col("previous")).alias("change"))


def report_summary(dm: DataFrame) -> DataFrame:
    """One row per report and test: size, time span, runtime, countries, main network.

    Measurements are first reduced to one row per network and country of a report, so
    the window that adds up a network's countries stays small.
    """
    report = ["report_id", "test_name"]
    parts = dm.where(F.col("report_id").isNotNull()).groupBy(*report, "probe_asn", "probe_cc").agg(
        F.count("*").alias("n"), F.min(_mst()).alias("first"), F.max(_mst()).alias("last"), F.sum("test_runtime").alias("runtime")
    )
    parts = parts.withColumn("of_network", F.sum("n").over(Window.partitionBy(*report, "probe_asn")))
    largest = F.when(F.col("probe_asn").isNotNull(), F.struct(-F.col("of_network"), F.col("probe_asn")))
    return parts.groupBy(*report).agg(
        F.sum("n").alias("measurements"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
        F.sum("runtime").alias("runtime"),
        F.countDistinct("probe_cc").alias("countries"),
        F.min_by("probe_asn", largest).alias("probe_asn"),
    )


def first_last_seen_per_asn(dm: DataFrame) -> DataFrame:
    """First and last measurement of every network in every country."""
    df = dm.where(F.col("probe_asn").isNotNull() & _mst().isNotNull())
    return df.groupBy("probe_asn", "probe_cc").agg(
        F.min(_mst()).alias("first_seen"),
        F.max(_mst()).alias("last_seen"),
        F.count("*").alias("measurements"),
        F.countDistinct("test_name").alias("tests"),
    )


def network_sessions(dm: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each network's measurements into sessions at gaps over ``gap_seconds``.

    Two measurements in the same ``gap_seconds``-long clock slot are never
    more than ``gap_seconds`` apart, so a session can only break between
    slots.  Measurements are first reduced to one row per (network, slot)
    with partial aggregation; the ordered window then runs over slots, whose
    number per network is bounded by the time span, not by data volume.
    """
    df = dm.where(F.col("probe_asn").isNotNull() & _mst().isNotNull())
    secs = F.unix_micros(_mst())
    slot = F.floor(secs / F.lit(gap_seconds * 1_000_000))
    slots = df.groupBy("probe_asn", slot.alias("slot")).agg(
        F.min(_mst()).alias("first"),
        F.max(_mst()).alias("last"),
        F.count("*").alias("n"),
        F.collect_set("test_name").alias("tests"),
    )
    order = Window.partitionBy("probe_asn").orderBy("slot")
    prev_last = F.lag("last").over(order)
    starts = prev_last.isNull() | (
        (F.unix_micros(F.col("first")) - F.unix_micros(prev_last)) > F.lit(gap_seconds * 1_000_000)
    )
    slots = slots.withColumn("_start", starts.cast("int"))
    slots = slots.withColumn("_session", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    out = slots.groupBy("probe_asn", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("measurements"),
        F.size(F.array_distinct(F.flatten(F.collect_list("tests")))).cast("long").alias("tests"),
    )
    return out.drop("_session")


def runtime_outliers(dm: DataFrame, z_min: float = 4.0) -> DataFrame:
    """Measurements whose runtime lies more than ``z_min`` deviations above the test-month mean.

    Statistics are an aggregate joined back (one row per test and month,
    bounded by the calendar), not a window over a whole month of rows.
    """
    df = dm.where(F.col("test_runtime").isNotNull() & _mst().isNotNull()).withColumn("month", month_start(_mst()))
    stats = df.groupBy("test_name", "month").agg(
        F.avg("test_runtime").alias("_mean"), F.stddev_pop("test_runtime").alias("_sd")
    )
    out = df.join(F.broadcast(stats), ["test_name", "month"])
    z = (F.col("test_runtime") - F.col("_mean")) / F.col("_sd")
    return (
        out.where(F.col("_sd") > 0)
        .withColumn("z", z)
        .where(F.col("z") > z_min)
        .select("id", "test_name", "month", "test_runtime", "z")
    )


def asn_country_moves(dm: DataFrame) -> DataFrame:
    """Networks seen in more than one country, with their main country."""
    df = dm.where(
        F.col("probe_asn").isNotNull() & F.col("probe_cc").isNotNull()
        & (F.col("probe_asn") != UNKNOWN_NETWORK) & (F.col("probe_cc") != UNKNOWN_COUNTRY)
    )
    per = df.groupBy("probe_asn", "probe_cc").count()
    out = per.groupBy("probe_asn").agg(
        F.sort_array(F.collect_list("probe_cc")).alias("countries"),
        F.sum("count").alias("measurements"),
        F.min_by("probe_cc", F.struct(-F.col("count"), F.col("probe_cc"))).alias("main_cc"),
        F.max("count").alias("_main"),
    )
    return out.where(F.size("countries") > 1).select(
        "probe_asn", "countries", "measurements", "main_cc",
        (F.col("_main") / F.col("measurements")).alias("main_share"),
    )


def new_networks_per_month(dm: DataFrame) -> DataFrame:
    """Networks measuring for the first time in a country, per month, with a running total."""
    df = dm.where(F.col("probe_cc").isNotNull() & F.col("probe_asn").isNotNull() & _mst().isNotNull())
    first = df.groupBy("probe_cc", "probe_asn").agg(F.min(_mst()).alias("_first"))
    out = first.groupBy("probe_cc", month_start(F.col("_first")).alias("month")).agg(
        F.count("*").alias("new_networks")
    )
    running = Window.partitionBy("probe_cc").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("cumulative", F.sum("new_networks").over(running))


def daily_coverage_gaps(dm: DataFrame, min_active: int = 10) -> DataFrame:
    """Country-months with some but not all days measured (at least ``min_active``)."""
    df = dm.where(F.col("probe_cc").isNotNull() & _mst().isNotNull())
    day = F.to_date(_mst())
    per = df.groupBy("probe_cc", F.trunc(day, "month").alias("month")).agg(
        F.collect_set(F.dayofmonth(day)).alias("_days")
    )
    days = F.dayofmonth(F.last_day("month"))
    per = per.select("probe_cc", "month", days.alias("days"), F.size("_days").cast("long").alias("active_days"), "_days")
    per = per.where((F.col("active_days") >= min_active) & (F.col("active_days") < F.col("days")))
    first_gap = F.array_min(F.array_except(F.sequence(F.lit(1), F.col("days")), F.col("_days")))
    return per.select(
        "probe_cc", "month", F.col("days").cast("int").alias("days"), "active_days",
        (F.col("days") - F.col("active_days")).cast("long").alias("missing_days"),
        F.date_add("month", first_gap - 1).alias("first_missing"),
    )


# --- consolidated facts -------------------------------------------------------


def with_year(facts: DataFrame) -> DataFrame:
    """Facts with the calendar year of their measurement start time."""
    return facts.withColumn("year", year(_mst()))


def measurements_by_country_year(facts: DataFrame) -> DataFrame:
    """Fact counts per test, country and year (NULL country its own group)."""
    df = facts.where(_mst().isNotNull())
    return df.groupBy("test_name", "probe_cc", year(_mst()).alias("year")).agg(F.count("*").alias("count"))


def top_asns_per_country(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` networks with most facts per country and year.

    The ranking window runs over per-network counts of one country-year.
    """
    df = facts.where(F.col("probe_cc").isNotNull() & F.col("probe_asn").isNotNull() & _mst().isNotNull())
    per = df.groupBy("probe_cc", year(_mst()).alias("year"), "probe_asn").agg(F.count("*").alias("facts"))
    order = Window.partitionBy("probe_cc", "year").orderBy(F.col("facts").desc(), F.col("probe_asn").asc())
    ranked = per.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("probe_cc", "year", "rank", "probe_asn", "facts")


def rolling_28day_counts(facts: DataFrame, days: int = 28) -> DataFrame:
    """Daily facts per country with the sum over the trailing ``days`` calendar days."""
    df = facts.where(F.col("probe_cc").isNotNull() & _mst().isNotNull())
    daily = df.groupBy("probe_cc", F.to_date(_mst()).alias("day")).agg(F.count("*").alias("facts"))
    trailing = Window.partitionBy("probe_cc").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_28", F.sum("facts").over(trailing))


def hour_weekday_profile(facts: DataFrame) -> DataFrame:
    """Fact counts per test, weekday (1 = Sunday) and hour, with the test's share."""
    df = facts.where(_mst().isNotNull())
    out = df.groupBy("test_name", weekday(_mst()).alias("weekday"), hour(_mst()).alias("hour")).agg(
        F.count("*").alias("facts")
    )
    return out.withColumn("share", F.col("facts") / F.sum("facts").over(Window.partitionBy("test_name")))


def test_mix_by_country(facts: DataFrame, tests: Sequence[str] = TESTS) -> DataFrame:
    """One column of fact counts per test, one row per country and year."""
    df = facts.where(_mst().isNotNull())
    pivot = df.groupBy("probe_cc", year(_mst()).alias("year")).pivot("test_name", list(tests)).count()
    counts = [F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t) for t in tests]
    out = pivot.select("probe_cc", "year", *counts)
    total = sum((F.col(t) for t in tests), F.lit(0).cast("long"))
    return out.withColumn("total", total)


def country_year_rollup(facts: DataFrame) -> DataFrame:
    """Fact counts for (test, year, country), (test, year), (test) and the total."""
    df = facts.where(_mst().isNotNull()).withColumn("year", year(_mst()))
    out = df.rollup("test_name", "year", "probe_cc").agg(
        F.count("*").alias("facts"),
        (F.grouping("test_name") + F.grouping("year") + F.grouping("probe_cc")).alias("_unused"),
    )
    return out.select((F.lit(3) - F.col("_unused")).cast("int").alias("level"), "test_name", "year", "probe_cc", "facts")


def year_over_year_growth(by_country_year: DataFrame) -> DataFrame:
    """Yearly change of fact counts per test and country."""
    by_year = Window.partitionBy("test_name", "probe_cc").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    previous = F.when(follows, F.lag("count").over(by_year)).otherwise(0).cast("long")
    out = by_country_year.where(F.col("probe_cc").isNotNull()).withColumn("previous", previous)
    return out.select(
        "test_name", "probe_cc", "year", "count", "previous",
        _rate(F.col("count") - F.col("previous"), F.col("previous")).alias("growth"),
    )


def measurements_per_million(facts: DataFrame, population: DataFrame, country_codes: DataFrame) -> DataFrame:
    """http_requests facts per million inhabitants by country and year."""
    codes = (
        country_codes.where(F.col("alpha_2").isNotNull() & F.col("alpha_3").isNotNull())
        .select("alpha_2", "alpha_3").distinct()
    )
    pop = (
        population.where(F.col("value").isNotNull())
        .groupBy("iso_code_3", "year").agg(F.max("value").alias("population"))
    )
    counts = facts.where(_mst().isNotNull()).groupBy("probe_cc", year(_mst()).alias("year")).agg(F.count("*").alias("facts"))
    out = counts.join(F.broadcast(codes), counts["probe_cc"] == codes["alpha_2"])
    out = out.join(pop, (out["alpha_3"] == pop["iso_code_3"]) & (out["year"] == pop["year"]))
    return out.select(
        "probe_cc", "alpha_3", counts["year"], "facts", "population",
        (F.col("facts") * F.lit(1e6) / F.col("population")).alias("per_million"),
    )


def country_coverage_gaps(facts: DataFrame, country_codes: DataFrame, year_: int = 2019) -> DataFrame:
    """Listed countries without any http_requests fact in ``year_``."""
    countries = country_codes.where(F.col("alpha_2").isNotNull()).groupBy("alpha_2").agg(F.min("name").alias("name"))
    seen = facts.where(year(_mst()) == year_).select(F.col("probe_cc").alias("alpha_2")).distinct()
    return countries.join(seen, "alpha_2", "left_anti")
