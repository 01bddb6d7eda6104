"""Merkle manifest of a table: one hash that vouches for every row.

Rows are the leaves of one tree for each group (such as a language); the trees' roots
are the leaves of a last tree.  Runs of up to ``FAN_OUT`` neighbours are hashed into
their parent until one node remains.  Every level is stored with the names of its
parents, so that whoever has a row, the digests beside its path and the root can tell
whether the row is still the one that was hashed.

``verify`` does this for all rows in one recursive query: each step climbs one level,
appends the siblings found there and folds the rows' digests with them.  The leaves of a
run share all siblings above it and climb in one row.

A digest is SHA-256 over the concatenated inputs; digests enter as lower-case
hexadecimal text.  They are stored as 32 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelake.llm.text import settled

FAN_OUT = 8

# Tree over the groups' roots.  A group's own tree is named "=" and the group, or "" for null.
TOP = "top"

# Recursive queries stop at a number of rows unless this is -1.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def digest_of(*values: Column) -> Column:
    """Digest of a row: each value as its number of bytes, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def hexadecimal(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def combined(*digests: Column) -> Column:
    """Digest of digests, which may come concatenated."""
    return F.unhex(F.sha2(hexadecimal(F.concat(*digests)), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda before, digest: F.concat(before, digest))


def _beside(digests: Column, at: Column) -> tuple[Column, Column]:
    """The digests before and after position ``at``, each side concatenated."""
    return _joined(F.slice(digests, F.lit(1), at)), _joined(F.slice(digests, at + 2, F.lit(FAN_OUT)))


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``place`` within the tree, by ``id``, and the tree's ``width``.

    All tasks together sort the rows by tree and id, so none has to hold a tree; places
    follow from the numbers of rows in earlier tasks.
    """
    kept, order = rows.columns, ("tree", "id", "digest")
    # Sorting reads its input twice, first for the ranges.
    rows = settled(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = settled(rows.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")))
    parts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tasks = Window.partitionBy("tree").orderBy("task")
    parts = parts.select("tree", "task", (F.sum("n").over(tasks) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("width"))
    return rows.join(parts, ["tree", "task"]).select(*kept, "width", (F.col("at") + F.col("shift")).alias("place"))


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """Runs of neighbours (``members``) with their parent's place, width, name and digest.

    The only node of a tree is its own parent and is not hashed again.  A tree's last
    node is named level -1, however high it stands.
    """
    members = F.array_sort(F.collect_list(F.struct("place", *(c for c in nodes.columns if c not in ("tree", "place", "width")))))
    runs = nodes.groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("run")).agg(members.alias("members"), F.max("width").alias("below"))
    width = F.ceil(F.col("below") / FAN_OUT)
    return runs.select(
        "tree", F.col("run").alias("place"), width.alias("width"), "members",
        F.struct("tree", F.when(width == 1, -1).otherwise(level).alias("level"), F.col("run").alias("place")).alias("node"),
        F.when(F.col("below") == 1, F.col("members")[0]["digest"]).otherwise(combined(_joined(F.col("members.digest")))).alias("digest"))


def _grow(level: DataFrame, folder: str) -> DataFrame:
    """Store the runs above ``level`` until every tree has one node left; returns these nodes."""
    columns, number = ("tree", "place", "width", "node", "digest"), 1
    level = level.select(*columns)
    last = level.where("width = 1")
    while not level.where("width > 1").isEmpty() or number == 1:
        path = f"{folder}/level={number}"
        _runs(level.where("width > 1"), number).write.parquet(path)
        level = level.sparkSession.read.parquet(path).select(*columns)
        last, number = last.union(level.where("width = 1")), number + 1
    return last


def build(rows: DataFrame, folder: str) -> None:
    """Hash ``rows`` into trees and store all their nodes below ``folder``.

    ``rows`` has ``group``, ``id`` (the order within the group: null first, equal ids by
    digest), ``digest`` and ``found``, the digest that ``verify`` finds in the row's place.
    Repeated rows are leaves of their own.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree")
    _runs(_placed(rows.select(tree, "id", "digest", "found")), 0).write.parquet(f"{folder}/leaves")
    subroots = _grow(spark.read.parquet(f"{folder}/leaves"), f"{folder}/nodes/tier=0")
    above = _placed(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("id"), "digest", "node")).drop("id")
    _grow(above, f"{folder}/nodes/tier=1").select("digest").write.parquet(f"{folder}/root")


# Digests have 32 bytes, so those before and after a place are parts of the run's.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT tree, place, folded, siblings, subroot, up, at FROM {runs}
  UNION ALL
  SELECT c.tree, c.place,
         transform(c.folded, f -> unhex(sha2(lower(hex(concat(left(r.digests, 32 * c.at), f, substring(r.digests, 32 * c.at + 33)))), 256))),
         concat(c.siblings, left(r.digests, 32 * c.at), substring(r.digests, 32 * c.at + 33)),
         coalesce(c.subroot, if(r.node.tree = {top}, substring(r.digests, 32 * c.at + 1, 32), NULL)), r.up, r.at
  FROM climb c JOIN {above} r ON c.up = r.node
)
SELECT tree, place, folded, siblings, subroot FROM climb WHERE up IS NULL
"""


def _linked(runs: DataFrame, tops: DataFrame) -> DataFrame:
    """Runs with the place ``at`` that their parent has in its own run, and that run's name, ``up``.

    A tree's last node goes on in the run of ``tops`` that holds it; the root has none.
    """
    last, level = F.col("width") == 1, F.when(F.col("width") <= FAN_OUT, -1).otherwise(F.col("node.level") + 1)
    up = F.struct("tree", level.alias("level"), F.expr(f"place div {FAN_OUT}").alias("place"))
    return runs.join(tops, "node", "left").select(
        "tree", "place", "node", "members", "width", F.when(last, F.col("top")).otherwise(up).alias("up"),
        F.when(last, F.col("top_at")).otherwise(F.col("place") % FAN_OUT).cast("int").alias("at"))


def verify(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the digest found in each row's place with the row's siblings up to the root.

    Returns ``id``, ``digest``, ``found``, ``subroot`` (of the row's group), ``root``,
    ``proof`` (the digest of all siblings from the leaf upwards) and ``folded``, which
    equals ``root`` if and only if ``found`` equals ``digest``.
    """
    leaves, nodes = spark.read.parquet(f"{folder}/leaves"), spark.read.parquet(f"{folder}/nodes")
    tops = nodes.where("tier = 1 and level = 1").select(F.col("node").alias("top"), F.explode("members").alias("member"))
    tops = tops.select("member.node", "top", (F.col("member.place") % FAN_OUT).alias("top_at"))
    above = _linked(nodes, tops).select("node", _joined(F.col("members.digest")).alias("digests"), "up", "at")

    members, digests = F.col("members"), F.col("members.digest")
    alone = (F.size(members) == 1) & (F.col("width") == 1)
    first = F.transform(members, lambda leaf, at: combined(_beside(digests, at)[0], leaf["found"], _beside(digests, at)[1]))
    runs = _linked(leaves, tops).select("tree", "place", F.when(alone, F.col("members.found")).otherwise(first).alias("folded"),
                                        F.lit(b"").alias("siblings"), F.lit(None).cast("binary").alias("subroot"), "up", "at")

    root = spark.read.parquet(f"{folder}/root").first()
    root = F.lit(root["digest"] if root else None).cast("binary")
    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, -1)
    try:
        climbed = spark.sql(CLIMB, runs=runs, above=above, top=TOP)
        each = climbed.join(leaves.select("tree", "place", "members"), ["tree", "place"]).select("*", F.posexplode("members").alias("at", "leaf"))
        before, after = _beside(F.col("members.digest"), F.col("at"))
        return settled(each.select("leaf.id", "leaf.digest", "leaf.found", F.coalesce("subroot", root).alias("subroot"), root.alias("root"),
                                   combined(before, after, F.col("siblings")).alias("proof"), F.col("folded")[F.col("at")].alias("folded")))
    finally:
        spark.conf.unset(ROW_LIMIT) if limit is None else spark.conf.set(ROW_LIMIT, limit)
