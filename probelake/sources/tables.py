"""Readers for the input tables of the measurement lake.

The inputs live as Parquet datasets in one folder, ``{folder}/{name}.parquet``:

- ``measurement_lines``: raw lines of the stored report files (key, line bytes);
- ``key_manifest``: which keys each monthly manifest batch lists;
- ``source_objects``: the object store listing with upload times;
- ``population``, ``country_codes``: lookup tables of the report;
- ``load_log``: log of an earlier load, one row per table written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from probelake.sources.manifest import read_manifest_files


@dataclass(frozen=True)
class InputTables:
    """Lazy access to the input tables stored in one folder."""

    spark: SparkSession
    folder: str
    # Folder of key lists, one text file per batch, that takes the place of ``key_manifest``.
    key_lists: str | None = None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def lines(self) -> DataFrame:
        return spread(self.read("measurement_lines"))

    @property
    def manifest(self) -> DataFrame:
        return self.read("key_manifest") if self.key_lists is None else read_manifest_files(self.spark, [self.key_lists])

    @property
    def objects(self) -> DataFrame:
        return self.read("source_objects")

    @property
    def population(self) -> DataFrame:
        return self.read("population")

    @property
    def country_codes(self) -> DataFrame:
        return normalise_country_codes(self.read("country_codes"))

    @property
    def load_log(self) -> DataFrame:
        return self.read("load_log")


SPREAD_MAX_SPLITS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread a small scan over the cores when its files give too few splits.

    Parquet splits only at row-group boundaries, so a small dataset written
    as one row group would be parsed by one task.  Only scans with fewer than
    ``SPREAD_MAX_SPLITS`` splits (so at most a few GB) and fewer splits than
    cores are redistributed; any larger scan is left as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < min(cores, SPREAD_MAX_SPLITS):
        return df.repartition(min(cores, SPREAD_MAX_SPLITS))
    return df


def normalise_country_codes(df: DataFrame) -> DataFrame:
    """Rename ``alpha-2``/``alpha-3`` headers to ``alpha_2``/``alpha_3``.

    Code lists delivered as CSV carry hyphenated headers, which need quoting
    in SQL.  Values are kept as strings, so Namibia's ``NA`` stays a code.
    """
    for old in ("alpha-2", "alpha-3"):
        if old in df.columns:
            df = df.withColumnRenamed(old, old.replace("-", "_"))
    return df


def read_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """Country code list from CSV with a header; every column read as text."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return normalise_country_codes(df)
