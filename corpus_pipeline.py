"""From raw documents to training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps,
with the columns it was given; the last returns packed sequences.  Every stage is
written to the shared working folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.config import new_run_folder
from probelake.llm import line_dedup, near_dup, packing, quality, substring_dedup


def with_text(rows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``row`` with a new text and its length."""
    new = {"text": F.col(text)} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on all labels does not reject."""
    field = quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.keep_good(docs, field)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return with_text(line_dedup.remove_repeated_lines(docs), docs, "kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    groups = near_dup.group_near_duplicates(docs)
    own = F.coalesce(F.col("row.doc_id"), F.lit(2**63 - 1))
    return with_text(groups.where(own == F.col("component_id")), docs, "text")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one has."""
    found = substring_dedup.remove_repeats(docs, keep_spaces=True)
    return with_text(found, docs, "kept")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return packing.pack(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sequences."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
