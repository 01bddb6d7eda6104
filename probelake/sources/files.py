"""Inputs read from files as an upstream system stores them.

- monthly manifests: text files of object keys, the batch label in the name;
- report files: JSON Lines objects below a bucket root, named by their key;
- the object listing: file paths and modification times of the bucket,
  taken from a ``binaryFile`` scan that reads no file content;
- population as Parquet, country codes as CSV with a header.

``FileInputs`` offers the same tables as ``InputTables``, so every load,
report and audit runs unchanged on files, also on those no manifest lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.sources.manifest import read_manifest_files, read_stored_files
from probelake.sources.tables import read_country_csv, spread


@dataclass
class FileInputs:
    """Tables of a lake's inputs read from files."""

    spark: SparkSession
    manifest_paths: list[str]
    bucket_root: str
    population_path: str | None = None
    country_csv_path: str | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @property
    def manifest(self) -> DataFrame:
        return read_manifest_files(self.spark, self.manifest_paths)

    @property
    def objects(self) -> DataFrame:
        root = self.bucket_root.rstrip("/")
        listing = (
            self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "modificationTime")
        )
        key = F.substring_index(F.url_decode(F.regexp_replace(F.col("path"), r"\+", "%2B")), root + "/", -1)
        return listing.select(key.alias("key"), F.col("modificationTime").alias("uploaded_at"))

    @property
    def lines(self) -> DataFrame:
        if "lines" not in self._cache:
            self._cache["lines"] = spread(read_stored_files(self.spark, self.bucket_root))
        return self._cache["lines"]

    @property
    def population(self) -> DataFrame:
        return self.spark.read.parquet(self.population_path)

    @property
    def country_codes(self) -> DataFrame:
        return read_country_csv(self.spark, self.country_csv_path)
