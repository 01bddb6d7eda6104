"""Writers of the lake: batch tables, partitioned tables and one-file CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False) -> None:
    """Write ``df`` split into folders by ``partition_by``.

    Rows are rebalanced on the partition columns first, so each folder gets
    few, evenly sized files even when one batch holds most rows.  With
    ``dynamic`` an overwrite replaces only the folders that receive rows.
    """
    writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_batch(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write one table of one batch to its own folder, replacing it whole.

    Other batches live in other folders and are not touched; with an
    overwrite, folders of the batch that receive no rows now (stale months)
    disappear.  Supported modes are ``overwrite`` and ``append``.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported save mode {mode}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_csv(df: DataFrame, path: str, sort_by: Sequence[str], mode: str = "overwrite") -> None:
    """Write ``df`` as one CSV file with a header, rows sorted by ``sort_by``.

    Only for bounded results such as reports: all rows go to one task.  The
    sort runs after the single-partition shuffle so the file order holds.
    """
    df.repartition(1).sortWithinPartitions(*sort_by).write.mode(mode).option("header", True).csv(path)
