"""Key manifests and the stored files they point to.

A manifest batch lists object keys; a key belongs to test ``t`` when it
contains ``-t-`` (so ``tor`` never picks up ``vanilla_tor`` keys).  Selection
is a narrow per-row expression over the manifest, not a join, and the files
are read by joining their lines with the selected keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.config import TESTS
from probelake.operators.joins import fits_broadcast, join_checked
from probelake.sources.paths import hadoop_path


def select_pairs(manifest: DataFrame, tests: Iterable[str] = TESTS) -> DataFrame:
    """Manifest rows tagged with each test whose token their key contains.

    Returns ``batch, key, test``; a key listed twice stays twice, and a key
    with two test tokens gives one row per test.
    """
    tagged = F.array(*[F.when(F.col("key").contains(f"-{t}-"), F.lit(t)) for t in tests])
    return (
        manifest.select("batch", "key", F.explode(tagged).alias("test"))
        .where(F.col("test").isNotNull())
    )


def selected_keys(manifest: DataFrame, tests: Iterable[str] = TESTS) -> DataFrame:
    """Distinct keys that any batch lists for any of ``tests``."""
    return select_pairs(manifest, tests).select("key").distinct()


def lines_of_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Lines of the stored files named in ``keys`` (a ``key`` column, distinct).

    The key list is broadcast when its size is checked to be small; otherwise
    the planner shuffles both sides, splitting the hot file's lines.
    """
    return join_checked(lines, keys, "key", "left_semi")


def missing_objects(manifest_pairs: DataFrame, objects: DataFrame) -> DataFrame:
    """Selected manifest rows whose key has no stored object."""
    return manifest_pairs.join(objects.select("key"), "key", "left_anti")


def require_objects(manifest_pairs: DataFrame, objects: DataFrame) -> None:
    """Fail when a selected key has no stored object, naming one such key."""
    missing = missing_objects(manifest_pairs, objects).select("batch", "key").limit(1).collect()
    if missing:
        row = missing[0]
        raise FileNotFoundError(f"manifest batch {row['batch']} lists {row['key']}, which is not stored")


def read_manifest_files(spark: SparkSession, paths: list[str], pattern: str = r"([0-9]{4}-[0-9]{2})") -> DataFrame:
    """Manifest text files, one key per line, as ``batch, key``.

    The batch label is taken from the file name with ``pattern`` (by default
    the ``YYYY-MM`` in names such as ``keys_2020-01.dat``).
    """
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(
        F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).alias("batch"),
        F.col("value").alias("key"),
    ).where(F.length("key") > 0)


def repaired_manifest(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """``batch, key`` with every stored object once, whatever its test.

    A key keeps the first batch (in text order) that lists it; an unlisted one belongs
    to the month of its upload.  Listed keys without an object are left out.
    """
    listed = manifest.groupBy("key").agg(F.min("batch").alias("batch"))
    stored = objects.groupBy("key").agg(F.min("uploaded_at").alias("uploaded_at"))
    month = F.date_format("uploaded_at", "yyyy-MM")
    return stored.join(listed, "key", "left").select(F.coalesce("batch", month).alias("batch"), "key")


def write_key_lists(manifest: DataFrame, folder: str) -> None:
    """Write one text file per batch, ``{folder}/{batch}.txt``, with one key per line.

    This is the form that ``read_manifest_files`` reads.  ``folder`` must not exist yet.
    Each list is written by one task, as a batch has exactly one list.
    """
    spark = manifest.sparkSession
    parts = f"{folder.rstrip('/')}/_parts"
    manifest.select("batch", "key").repartition("batch").write.partitionBy("batch").text(parts)
    store, made = hadoop_path(spark, parts)
    for entry in store.globStatus(hadoop_path(spark, f"{parts}/batch=*/part-*")[1]) or []:
        batch = entry.getPath().getParent().getName().removeprefix("batch=")
        store.rename(entry.getPath(), hadoop_path(spark, f"{folder.rstrip('/')}/{batch}.txt")[1])
    store.delete(made, True)


def read_stored_files(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Lines of the report files below ``root`` as ``key, line`` (bytes).

    All files, or those that ``names`` lists.  Lines split on ``\\n`` alone, so a
    carriage return stays in the line, and bytes are kept undecoded.
    """
    root = root.rstrip("/")
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    df = reader.text(root if names is None else [f"{root}/{k}" for k in names])
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    key = F.regexp_extract(path, r"^(?:file:)?.*?" + re.escape(root) + r"/(.*)$", 1)
    return df.select(key.alias("key"), F.col("value").cast("binary").alias("line"))


def read_listed_files(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """Lines of the listed report files below ``root`` as ``key, line`` (bytes).

    File sources take their paths from the driver, so only a list of checked length
    is opened file by file; beyond it the whole folder is read and joined with the keys.
    """
    keys = keys.select("key").distinct()
    if not fits_broadcast(keys):
        return read_stored_files(spark, root).join(keys, "key", "left_semi")
    names = [r["key"] for r in keys.collect()]
    if not names:
        return spark.createDataFrame([], "key string, line binary")
    return read_stored_files(spark, root, names)
