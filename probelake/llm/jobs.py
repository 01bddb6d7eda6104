"""Ready-to-run corpus jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.llm import (
    bpe,
    filter_audit,
    fingerprints,
    line_dedup,
    near_dup,
    neighbours,
    packing,
    quality,
    simhash_dedup,
    substring_dedup,
    warc,
)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def run_near_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprints.near_fingerprints(_read(spark, tables_dir, "documents"))


def run_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    decoded = bpe.decode(bpe.encode(_read(spark, tables_dir, "documents")))
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def run_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warc.archived_pages(spark, _read(spark, tables_dir, "pages"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_dup.near_duplicate_groups(_read(spark, tables_dir, "documents"))


def run_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbours.neighbours_of_every_twentieth(_read(spark, tables_dir, "embeddings"))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_dedup.documents_without_repeated_lines(_read(spark, tables_dir, "documents"))


def run_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return substring_dedup.documents_without_repeats(_read(spark, tables_dir, "documents"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.scored_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing.packed_documents(_read(spark, tables_dir, "documents"))


def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return filter_audit.audited_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def run_simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits at most."""
    return simhash_dedup.near_duplicate_documents(_read(spark, tables_dir, "documents"))
