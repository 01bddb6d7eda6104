"""Blocking as an incident report needs it: dated events, failures in context, altered sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.config import UNKNOWN_NETWORK
from probelake.operators.parse import union_test_keys
from probelake.schemas import TEST_KEYS

TARGETS = ("dir_port", "obfs4", "or_port_dirauth", "or_port")


def _total(keys: Column, kind: str) -> Column:
    return sum((F.coalesce(keys[f"{target}_{kind}"], F.lit(0)).cast("long") for target in TARGETS), F.lit(0).cast("long"))


def targets() -> tuple[Column, Column]:
    """``total`` and ``accessible`` targets of all kinds of a tor test, from ``test_keys_json``."""
    keys = F.from_json("test_keys_json", TEST_KEYS["tor"])
    return _total(keys, "total").alias("total"), _total(keys, "accessible").alias("accessible")


def outcome() -> Column:
    """``failed``: whether a measurement shows blocking; null where it tells nothing.

    Computed from ``test_name`` and ``test_keys_json``.  A tor test fails if it reached
    none of its targets and tells nothing if it had none.
    """
    def failed(keys: Column) -> Column:
        reached = F.when(_total(keys, "total") != 0, (_total(keys, "total") > 0) & (_total(keys, "accessible") == 0))
        return (F.when(F.col("test_name") == "http_requests", ~keys["body_length_match"])
                .when(F.col("test_name").isin("meek_fronted_requests_test", "vanilla_tor"), ~keys["success"])
                .when(F.col("test_name") == "psiphon", keys["failure"].isNotNull())
                .when(F.col("test_name") == "tor", reached))

    # The results are parsed once for all branches.
    return F.transform(F.array(F.from_json("test_keys_json", union_test_keys())), failed)[0].alias("failed")


def blocking_events(outcomes: DataFrame, least: int = 5, share: float = 0.5) -> DataFrame:
    """Runs of days on which a country has a bad test, as dated events.

    ``outcomes`` has ``probe_cc``, ``measurement_start_time``, ``test_name`` and
    ``failed``; rows with a null in any are left out.  A test is bad on a UTC day with at
    least ``least`` measurements of which at least ``share`` failed.
    """
    known = outcomes.select("probe_cc", F.to_date("measurement_start_time").alias("day"), "test_name", "failed").dropna()
    days = known.groupBy("probe_cc", "day", "test_name").agg(F.count("*").alias("measurements"), F.count_if("failed").alias("failures"))
    bad = days.where((F.col("measurements") >= least) & (F.col("failures") >= share * F.col("measurements")))
    # A country has a few rows a day here, however many it measured.  Each day's distance
    # from its place in the order of bad days is the same throughout a run.
    place = F.dense_rank().over(Window.partitionBy("probe_cc").orderBy("day"))
    runs = bad.withColumn("run", F.date_sub("day", place)).groupBy("probe_cc", "run")
    return runs.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.array_sort(F.collect_set("test_name")).alias("tests"),
                    F.sum("measurements").alias("measurements"), F.sum("failures").alias("failures")).drop("run")


def latest_before(asked: DataFrame, known: DataFrame, by: list[str]) -> DataFrame:
    """For each distinct ``by`` and ``at`` of ``asked``, the latest row of ``known`` not after it.

    ``known`` has ``by``, ``at`` (distinct within ``by``) and other columns, which come back
    as ``found``, a struct that begins with ``at``.  Rows are put in order within one day
    of one group at a time; from earlier days only the last row is looked at, so that a
    busy group is spread over many tasks.
    """
    day = F.to_date("at").alias("day")
    found = F.struct("at", *(c for c in known.columns if c not in (*by, "at"))).alias("found")
    known = known.select(*by, day, "at", found, F.lit(False).alias("asked"))
    asked = asked.select(*by, day, "at", F.lit(None).cast(known.schema["found"].dataType).alias("found"), F.lit(True).alias("asked"))
    times = known.union(asked).groupBy(*by, "day", "at").agg(F.max("found").alias("found"), F.max("asked").alias("asked"))
    until = Window.partitionBy(*by, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = times.groupBy(*by, "day").agg(F.max("found").alias("last")).select(*by, "day", F.max("last").over(earlier).alias("before"))
    same_day = times.withColumn("found", F.max("found").over(until)).where("asked")
    return same_day.join(before, [*by, "day"]).select(*by, "at", F.coalesce("found", "before").alias("found"))


def tor_failure_context(bootstraps: DataFrame, reachability: DataFrame) -> DataFrame:
    """Failed tor bootstraps with the latest earlier reachability test of the same network.

    ``bootstraps`` has ``error`` and ``success``, ``reachability`` ``total`` and
    ``accessible``, both next to the base fields.  Every failure with a start time gives
    one row; where the country or network is unknown, or was not tested before, its
    context is null.  Tests of one network at the same time are added up.
    """
    by = ["probe_cc", "probe_asn"]
    known_network = F.col("probe_cc").isNotNull() & (F.col("probe_asn") != UNKNOWN_NETWORK)
    at = F.col("measurement_start_time")
    failures = bootstraps.where(~F.col("success") & at.isNotNull()).select("id", *by, "error", at.alias("at"))
    tested = reachability.where(known_network & at.isNotNull()).groupBy(*by, at.alias("at")).agg(
        F.sum("total").alias("total"), F.sum("accessible").alias("accessible"))
    context = latest_before(failures.where(known_network).select(*by, "at").distinct(), tested, by)
    return failures.join(context, [*by, "at"], "left").select(
        "id", *by, "error", F.col("at").alias("failed_at"), F.col("found.at").alias("tested_at"), "found.total", "found.accessible")


def compare_tools(attempts: DataFrame) -> DataFrame:
    """How often one way around blocking beats another where a network tried both on one day.

    ``attempts`` has ``tool``, ``worked``, ``probe_cc``, ``probe_asn`` and
    ``measurement_start_time``; rows with a null in any, or of an unknown network, are left
    out.  Every network and UTC day counts once for a pair of tools, whatever its number of
    measurements; equal success rates are neither better nor worse.
    """
    by = ["probe_cc", "probe_asn", "day"]
    known = attempts.select("probe_cc", "probe_asn", F.to_date("measurement_start_time").alias("day"), "tool", "worked").dropna()
    rates = known.where(F.col("probe_asn") != UNKNOWN_NETWORK).groupBy(*by, "tool").agg(F.count_if("worked").alias("worked"), F.count("*").alias("tried"))
    # One entry per tool is left of a network's day.
    days = rates.groupBy(*by).agg(F.collect_list(F.struct("tool", "worked", "tried")).alias("tools")).where(F.size("tools") > 1)
    one = days.select("probe_cc", "tools", F.explode("tools").alias("one"))
    both = one.select("probe_cc", "one", F.explode(F.filter("tools", lambda other: other["tool"] > F.col("one.tool"))).alias("other"))
    # Fractions are compared by their cross products, which are exact.
    ahead = F.col("one.worked") * F.col("other.tried") - F.col("other.worked") * F.col("one.tried")
    return both.groupBy("probe_cc", F.col("one.tool").alias("tool"), F.col("other.tool").alias("other_tool")).agg(
        F.count("*").alias("compared"), F.count_if(ahead > 0).alias("better"), F.count_if(ahead < 0).alias("worse"))


def site_hosts() -> Column:
    """``hosts``: the hosts a record's requests name, from ``element``, its JSON text.

    Distinct, in order and in lower case.  Addresses that are no text, or have no host,
    are ignored.
    """
    requests = F.try_variant_get(F.try_parse_json("element"), "$.test_keys.requests", "array<variant>")

    def host(request: Column) -> Column:
        url = F.try_variant_get(request, "$.request.url", "variant")
        text = F.when(F.schema_of_variant(url) == "STRING", F.try_variant_get(request, "$.request.url", "string"))
        return F.lower(F.regexp_extract(text, "://([^/:?#]*)", 1))

    return F.array_sort(F.array_distinct(F.filter(F.transform(requests, host), lambda name: name != ""))).alias("hosts")


def site_tampering_by_country(records: DataFrame) -> DataFrame:
    """How often each site came back altered in each country, and elsewhere.

    ``records`` has ``hosts``, ``probe_cc`` and ``matched`` (whether the body had the
    expected length), one row per record.  ``elsewhere_rate`` is that of all other
    countries, null if there are none.
    """
    sites = records.where("probe_cc is not null and matched is not null").select(F.explode("hosts").alias("host"), "probe_cc", "matched")
    rows = sites.groupBy("host", "probe_cc").agg(F.count("*").alias("measurements"), F.count_if(~F.col("matched")).alias("mismatches"))
    # One row per country is left of a host.
    everywhere = Window.partitionBy("host")
    others, altered = (F.sum(c).over(everywhere) - F.col(c) for c in ("measurements", "mismatches"))
    return rows.select("host", "probe_cc", "measurements", "mismatches", (F.col("mismatches") / F.col("measurements")).alias("mismatch_rate"),
                       F.when(others > 0, altered / others).alias("elsewhere_rate"))
