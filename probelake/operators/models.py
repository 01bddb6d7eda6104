"""Models over measurements: volume forecasts, country clusters, bootstrap success.

Features and estimators are DataFrame aggregations; clustering uses Spark
MLlib, which trains on the executors over the distributed feature rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.config import work_root
from probelake.functions.timeparts import month_start
from probelake.operators.incidents import TARGETS

def _mst() -> Column:
    return F.col("measurement_start_time")


def volume_forecast(dm: DataFrame, history: int = 6) -> DataFrame:
    """Next month's measurement count per test and country from a linear trend.

    All series are forecast for the month after the newest one in the data.
    Monthly counts are completed with zero months from a series' first month to
    that newest one, so a country that fell silent shows; a least-squares line through the last ``history`` months
    is extended one month ahead (never below zero).  Each series is at most
    a few hundred months, so the per-series window stays small.
    """
    df = dm.where(_mst().isNotNull())
    # country label that keeps NULL apart from every code, for equi-joins
    label = F.concat(F.col("probe_cc").isNull().cast("string"), F.coalesce(F.col("probe_cc"), F.lit("")))
    monthly = df.groupBy("test_name", label.alias("_cc"), month_start(_mst()).alias("month")).agg(
        F.first("probe_cc").alias("probe_cc"), F.count("*").alias("n")
    )
    work_root(dm.sparkSession)
    monthly = monthly.checkpoint()
    newest = monthly.agg(F.max("month")).first()[0]
    span = monthly.groupBy("test_name", "_cc").agg(
        F.first("probe_cc").alias("probe_cc"), F.min("month").alias("_first"), F.lit(newest).alias("_last")
    )
    grid = span.select(
        "test_name", "_cc", "probe_cc", "_last",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    counts = monthly.select("test_name", "_cc", "month", "n")
    full = grid.join(counts, ["test_name", "_cc", "month"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    x = F.months_between("month", "_last").cast("double")
    recent = full.where(x > -history).withColumn("x", x)
    fit = recent.groupBy("test_name", "_cc", "_last").agg(
        F.first("probe_cc").alias("probe_cc"),
        F.count("*").alias("months"),
        F.sum("x").alias("sx"),
        F.sum("n").alias("sy"),
        F.sum(F.col("x") * F.col("n")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max(F.when(F.col("x") == 0, F.col("n"))).alias("last_count"),
    )
    den = F.col("months") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("months") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("months")
    forecast = F.greatest(F.lit(0.0), intercept + slope)
    return fit.select(
        "test_name", "probe_cc",
        F.add_months("_last", 1).alias("month"),
        forecast.alias("forecast"),
        slope.alias("trend"),
        F.col("last_count").cast("long").alias("last_count"),
        F.col("months").cast("int").alias("months_used"),
    )


def country_profiles(http: DataFrame, tor: DataFrame, vanilla: DataFrame, psiphon: DataFrame,
                     meek: DataFrame) -> DataFrame:
    """Per-country interference profile: one rate per test.

    Rates: http body-length mismatch, tor targets unreachable, vanilla_tor
    bootstrap failure, psiphon failure and meek failure.  A test a country
    never ran gets the mean rate of the other countries.
    """
    def rate(df: DataFrame, bad, known, name: str) -> DataFrame:
        sums = df.where(F.col("probe_cc").isNotNull()).groupBy("probe_cc").agg(
            F.sum(bad).alias("_bad"), F.sum(known).alias("_known")
        )
        return sums.select("probe_cc", F.when(F.col("_known") > 0, F.col("_bad") / F.col("_known")).alias(name))

    def targets(count) -> Column:
        """Sum over the kinds of targets of which both the total and the reached number are known."""
        pairs = [(F.col(f"{kind}_total"), F.col(f"{kind}_accessible")) for kind in TARGETS]
        return sum((F.when(total.isNotNull() & accessible.isNotNull(), count(total, accessible)).otherwise(0) for total, accessible in pairs), F.lit(0))

    one = F.lit(1)
    parts = [
        rate(http, F.when(~F.col("body_length_match"), one).otherwise(0),
             F.when(F.col("body_length_match").isNotNull(), one).otherwise(0), "http_mismatch"),
        rate(tor, targets(lambda total, accessible: total - accessible), targets(lambda total, accessible: total), "tor_unreachable"),
        rate(vanilla, F.when(~F.col("success"), one).otherwise(0),
             F.when(F.col("success").isNotNull(), one).otherwise(0), "vanilla_tor_failure"),
        rate(psiphon, F.when(F.col("failure").isNotNull(), one).otherwise(0), one, "psiphon_failure"),
        rate(meek, F.when(~F.col("success"), one).otherwise(0),
             F.when(F.col("success").isNotNull(), one).otherwise(0), "meek_failure"),
    ]
    names = ["http_mismatch", "tor_unreachable", "vanilla_tor_failure", "psiphon_failure", "meek_failure"]
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, "probe_cc", "full")
    means = out.agg(*[F.coalesce(F.avg(n), F.lit(0.0)).alias(n) for n in names]).first()
    return out.fillna(means.asDict())


PROFILE_COLUMNS = ("http_mismatch", "tor_unreachable", "vanilla_tor_failure", "psiphon_failure", "meek_failure")


def country_profile_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster country profiles with k-means (Spark MLlib) on standardised rates."""
    assembled = VectorAssembler(inputCols=list(PROFILE_COLUMNS), outputCol="_raw").transform(profiles)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    data = scaled.transform(assembled)
    n = data.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=50).fit(data)
    out = model.transform(data)
    return out.select("probe_cc", F.col("prediction").cast("int").alias("cluster"), *PROFILE_COLUMNS)


def vanilla_tor_success_model(vt_keys: DataFrame, split: str = "2020-01-01 00:00:00", strength: float = 5.0,
                              ) -> DataFrame:
    """Learn bootstrap success before ``split`` and score the rows on or after it.

    The model is a hierarchical, smoothed success rate: the rate of the
    row's (country, transport, tor version) in training, shrunk towards its
    (country, transport) rate, which is shrunk towards the transport's rate
    and that towards the overall rate, each with ``strength`` pseudo-rows.
    Unseen combinations fall back to the next level.  Training is a handful
    of grouped aggregates joined back to the scored rows, so it scales with
    the data.  Outcome fields (error, log, progress) are never used.
    """
    df = vt_keys.where(F.col("success").isNotNull() & _mst().isNotNull())
    keys = {
        "cc": F.coalesce(F.col("probe_cc"), F.lit("")),
        "transport": F.coalesce(F.col("transport_name"), F.lit("")),
        "version": F.coalesce(F.col("tor_version"), F.lit("")),
    }
    work_root(vt_keys.sparkSession)
    # read once for every level below and once for scoring
    df = df.select("id", "success", _mst(), *[v.alias(k) for k, v in keys.items()],
                   F.col("success").cast("double").alias("y")).checkpoint()
    cutoff = F.to_timestamp(F.lit(split))
    train = df.where(_mst() < cutoff)
    score = df.where(_mst() >= cutoff)
    overall = train.agg(F.coalesce(F.avg("y"), F.lit(0.5)).alias("p0")).withColumn("_one", F.lit(1))
    levels = [["transport"], ["cc", "transport"], ["cc", "transport", "version"]]
    stats = [train.groupBy(*cols).agg(F.sum("y").alias(f"s{i}"), F.count("*").alias(f"n{i}"))
             for i, cols in enumerate(levels, start=1)]
    out = score.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one")
    for cols, st in zip(levels, stats):
        out = out.join(st, cols, "left")
    prior = F.col("p0")
    for i in range(1, len(levels) + 1):
        s_i = F.coalesce(F.col(f"s{i}"), F.lit(0.0))
        n_i = F.coalesce(F.col(f"n{i}"), F.lit(0))
        prior = (s_i + F.lit(strength) * prior) / (n_i + F.lit(strength))
    return out.select("id", "success", prior.alias("probability"))
