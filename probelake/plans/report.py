"""The population report: measurements of the most populous countries.

Ranking joins population rows of one year with the distinct country codes,
then sorts by population (largest first, NULLs last) with the codes as tie
breakers, and takes the first ``n`` joined rows.  Sorting after the join
matters: Spark drops a sort that precedes a join, and taking rows before
the join would let aggregates such as world totals take slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.config import UNKNOWN_COUNTRY
from probelake.operators.joins import join_checked


def country_population(population: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Population rows joined with the distinct country code rows on alpha-3.

    Codes of aggregates and territories find no country row and drop out.  A
    country joined twice (a repeated population row, or a second spelling
    of its name) yields two rows.
    """
    codes = country_codes.distinct()
    return join_checked(population, codes, population["iso_code_3"] == codes["alpha_3"], "inner")


def lookup_faults(population: DataFrame, country_codes: DataFrame, year: int = 2019) -> DataFrame:
    """Faults in the lookup tables that drop a country from the report or give it two places.

    One row ``issue, code, n`` per fault of a three-letter code:

    - ``no_country``: population rows that join no country, such as those of aggregates;
    - ``no_population``: a country without a population row in ``year``;
    - ``no_value``: a country whose population rows hold no value;
    - ``no_alpha_2``: a joined country without the two-letter code that measurements carry;
    - ``several_places``: a country that takes ``n`` > 1 places in the ranking.

    Sound codes are absent; ``n`` is 1 for the other issues.
    """
    people = population.where(F.col("year") == year).groupBy(F.col("iso_code_3").alias("code")).agg(
        F.count("*").alias("rows"), F.count("value").alias("values"))
    countries = country_codes.distinct().groupBy(F.col("alpha_3").alias("code")).agg(
        F.count("*").alias("countries"), F.count("alpha_2").alias("named"))
    known = people.join(countries, "code", "full").where(F.col("code").isNotNull())
    joined, places = F.col("rows").isNotNull() & F.col("countries").isNotNull(), F.col("rows") * F.col("countries")
    issues = {
        "no_country": F.col("countries").isNull(),
        "no_population": F.col("rows").isNull(),
        "no_value": joined & (F.col("values") == 0),
        "no_alpha_2": joined & (F.col("named") < F.col("countries")),
        "several_places": joined & (places > 1),
    }
    found = F.array(*(F.when(fault, F.struct(F.lit(issue).alias("issue"), "code", (places if issue == "several_places" else F.lit(1).cast("long")).alias("n")))
                      for issue, fault in issues.items()))
    return known.select(F.inline(F.array_compact(found)))


def rank_order() -> list:
    """Population descending (NULLs last), then alpha-3 and alpha-2 codes, then name."""
    return [
        F.col("value").desc_nulls_last(),
        F.col("alpha_3").asc_nulls_last(),
        F.col("alpha_2").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ]


def top_countries(population: DataFrame, country_codes: DataFrame, year: int = 2019, n: int = 10) -> DataFrame:
    """The ``alpha_2`` codes of the first ``n`` joined rows of ``year``.

    Plans as a bounded top-k (``TakeOrderedAndProject``), never a full sort
    on one task.
    """
    joined = country_population(population.where(F.col("year") == year), country_codes)
    return joined.orderBy(*rank_order()).limit(n).select("alpha_2")


def top_n_by_year(population: DataFrame, country_codes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most populous countries of every year, ranked as the report ranks them."""
    joined = country_population(population, country_codes)
    rank = F.row_number().over(Window.partitionBy("year").orderBy(*rank_order()))
    return (
        joined.select(
            F.col("year").cast("int").alias("year"),
            rank.cast("int").alias("rank"),
            "alpha_2",
            "alpha_3",
            "name",
            F.col("value").cast("double").alias("value"),
        )
        .where(F.col("rank") <= n)
    )


def report_codes(population: DataFrame, country_codes: DataFrame, year: int = 2019, n: int = 10,
                 extra: Sequence[str] = (UNKNOWN_COUNTRY,)) -> DataFrame:
    """Codes the report keeps: the top ``n`` plus ``extra`` (the unknown country)."""
    top = top_countries(population, country_codes, year, n)
    spark = population.sparkSession
    if not extra:
        return top
    return top.unionByName(spark.createDataFrame([(c,) for c in extra], "alpha_2 string"))


def population_report(facts_with_year: DataFrame, codes: DataFrame) -> DataFrame:
    """Count facts per (probe_cc, year) for the report's country codes.

    ``facts_with_year`` carries ``probe_cc`` and the ``year`` of the
    measurement start time (NULL when it has none).  The code list holds
    n + len(extra) rows, so it is broadcast.  A NULL or lower-case country
    never matches a code.
    """
    kept = facts_with_year.where(F.col("year").isNotNull()).join(
        F.broadcast(codes.select(F.col("alpha_2").alias("probe_cc")).distinct()), "probe_cc", "left_semi"
    )
    return kept.groupBy("probe_cc", F.col("year").cast("int").alias("year")).agg(F.count("*").alias("count"))


def population_report_by_test(facts_with_year: DataFrame, codes: DataFrame) -> DataFrame:
    """The report's counts for every test: (test_name, probe_cc, year, count)."""
    kept = facts_with_year.where(F.col("year").isNotNull()).join(
        F.broadcast(codes.select(F.col("alpha_2").alias("probe_cc")).distinct()), "probe_cc", "left_semi"
    )
    return kept.groupBy("test_name", "probe_cc", F.col("year").cast("int").alias("year")).agg(
        F.count("*").alias("count"))


# The yearly top-n ranking in SQL over the tables population and country_codes (n = 10).
TOP_N_BY_YEAR_SQL = """
WITH joined AS (
  SELECT p.year, c.alpha_2, c.alpha_3, c.name, p.value
  FROM population p JOIN (SELECT DISTINCT * FROM country_codes) c ON p.iso_code_3 = c.alpha_3
), ranked AS (
  SELECT CAST(year AS INTEGER) AS year,
         CAST(row_number() OVER (PARTITION BY year ORDER BY value DESC NULLS LAST, alpha_3 ASC NULLS LAST,
                                 alpha_2 ASC NULLS LAST, name ASC NULLS LAST) AS INTEGER) AS rank,
         alpha_2, alpha_3, name, CAST(value AS DOUBLE) AS value
  FROM joined
)
SELECT * FROM ranked WHERE rank <= 10
"""
