"""Approximate aggregates and stratified sampling over measurements.

Sketches keep the per-group state small and fixed-size, so the cost of the
full history stays one scan with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.config import work_root
from probelake.functions.timeparts import month_start, year
from probelake.schemas import BASE_NAMES

# Columns of a sampled measurement.
SAMPLE_COLUMNS = ["id", "test_name", "probe_cc", "probe_asn", "measurement_start_time"]


def _mst() -> Column:
    return F.col("measurement_start_time")


def approx_distinct_networks(dm: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct networks per country and month."""
    df = dm.where(F.col("probe_cc").isNotNull() & F.col("probe_asn").isNotNull() & _mst().isNotNull())
    return df.groupBy("probe_cc", month_start(_mst()).alias("month")).agg(
        F.approx_count_distinct("probe_asn", rsd).alias("networks_estimate")
    )


def approx_runtime_quantiles(dm: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of runtime per test and year.

    ``percentile_approx`` returns values whose rank error is at most
    ``n / accuracy``; with 1000 that is 0.1% of the group.
    """
    df = dm.where(F.col("test_runtime").isNotNull() & _mst().isNotNull())
    out = df.groupBy("test_name", year(_mst()).alias("year")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("test_runtime", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select("test_name", "year", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def heavy_networks(dm: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Networks with at least ``min_share`` of all measurements, with their counts.

    Per-network counting with partial aggregation sends at most one row per
    network and task through the shuffle, as cheap as a sketch here, and
    its counts are exact.  Networks between 1% and 2% of rows may or may
    not be reported; the 1.5% cut sits between the two.
    """
    work_root(dm.sparkSession)
    counts = dm.groupBy("probe_asn").agg(F.count("*").alias("count_estimate")).checkpoint()
    total = F.lit(counts.agg(F.sum("count_estimate")).first()[0])
    return counts.where(F.col("probe_asn").isNotNull() & (F.col("count_estimate") >= total * min_share)).select(
        "probe_asn", "count_estimate", (F.col("count_estimate") / total).alias("share")
    )


def sample_key(seed: int = 42) -> Column:
    """Pseudo-random 64-bit key of a record, a seeded hash of its whole content."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in BASE_NAMES], F.unhex(F.sha2("test_keys_json", 256))).alias("sample_key")


def stratified_sample(dm: DataFrame, fraction: float = 0.01, strata: str = "probe_cc") -> DataFrame:
    """Exactly ``max(1, ceil(fraction * n))`` rows from each stratum of ``n`` rows.

    ``dm`` has a ``sample_key`` for each row, as the function of that name gives it;
    a stratum keeps its rows with the smallest keys.  To avoid
    ranking a large stratum in one task, rows are first filtered with a
    Bernoulli threshold a little above the target share, then ranked by
    counting rows in 65,536 key ranges (bounded per stratum) and ranking
    within a range.  A stratum that falls short is sampled again with all
    its rows.
    """
    # stratum label that keeps NULL apart from every value
    label = F.concat(F.col(strata).isNull().cast("string"), F.coalesce(F.col(strata), F.lit("")))
    # the rows are read several times below; one reliable checkpoint in the
    # shared folder keeps them from being re-derived for every read
    df = dm.select(*SAMPLE_COLUMNS, F.col("sample_key").alias("_key"), label.alias("_s")).checkpoint(eager=True)
    sizes = df.groupBy("_s").agg(F.count("*").alias("_n"))
    sizes = sizes.withColumn("_k", F.greatest(F.lit(1), F.ceil(F.col("_n") * fraction)).cast("long"))
    # keep probability with head room of 4 standard deviations plus 16 rows
    sizes = sizes.withColumn("_p", F.least(F.lit(1.0), (F.col("_k") + 4 * F.sqrt(F.col("_k")) + 16) / F.col("_n")))
    # the key read as an unsigned number in [0, 1); the same order as (bucket, key) below
    unit = F.col("_key") / F.lit(2.0**64) + F.when(F.col("_key") < 0, 1.0).otherwise(0.0)
    joined = df.join(sizes, "_s")
    kept = joined.where(unit < F.col("_p"))
    got = kept.groupBy("_s").agg(F.count("*").alias("_got"))
    redo = sizes.join(got, "_s", "left").where(F.coalesce(F.col("_got"), F.lit(0)) < F.col("_k")).select("_s")
    pool = kept.join(redo, "_s", "left_anti").unionByName(joined.join(redo, "_s", "left_semi"))
    pool = pool.withColumn("_bucket", F.shiftrightunsigned(F.col("_key"), 48))
    per_bucket = pool.groupBy("_s", "_bucket").agg(F.count("*").alias("_c"))
    before = Window.partitionBy("_s").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    pool = pool.join(per_bucket.drop("_c"), ["_s", "_bucket"])
    within = Window.partitionBy("_s", "_bucket").orderBy("_key", *SAMPLE_COLUMNS)
    pool = pool.withColumn("_rank", F.col("_offset") + F.row_number().over(within))
    return pool.where(F.col("_rank") <= F.col("_k")).select(*SAMPLE_COLUMNS)
