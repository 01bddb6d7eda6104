"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

A bounded sample is halved again and again until its parts are small; their means are
the centroids of equally filled posting lists.  Every vector joins the list of its
nearest centroid and, near a boundary, those of others almost as near; these are looked
up by walking a graph of the centroids' neighbours, which fits each worker's memory.

A query reads the lists with the nearest centroids.  How many depends on the vectors and
grows with the table, so each search measures it: a sample of the queries is compared
with every vector, and as many lists are read as hold the wanted share of what was found.

Lists are joined with queries in blocks of bounded size.  Equal vectors are searched
once, with as many of their ids as a result can hold, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.text import settled

# Most vectors that centroids are fitted on, and the vectors that a list should hold.
SAMPLE = 100_000
LIST_SIZE = 250

# Vectors and queries that meet in one task at a time.
BLOCK = 5_000

# A vector joins up to REPLICAS lists whose squared distance is within this ratio of the least.
REPLICAS, BOUNDARY = 4, 1.15

# Nearest lists that a query reads first.  The others then give only what is better than
# the best found there.
FIRST_LISTS = 8

# Queries that are compared with every vector, and the share of their true neighbours
# that the lists read must hold.
TRIALS, RECALL = 256, 0.97


@dataclass
class CentroidGraph:
    """Centroids, and for each of them its nearest others."""

    centroids: np.ndarray
    near: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 24) -> CentroidGraph:
        degree = min(degree, len(centroids))
        near = [np.argpartition(squared_distances(centroids[i:i + 512], centroids), degree - 1, axis=1)[:, :degree]
                for i in range(0, len(centroids), 512)]
        near = np.vstack(near)
        # One far link each keeps separate regions connected.
        far = np.random.default_rng(0).permutation(len(centroids))
        return cls(centroids, np.column_stack([near, far, np.roll(np.arange(len(centroids)), 1)]))

    def search(self, points: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroids found for each point with their squared distances, nearest first.

        All points walk together: each expands the nearest centroid it has not yet
        expanded and keeps the best ones, until nothing is left to expand.
        """
        width = min(max(2 * wanted, 16), len(self.centroids))
        rows = np.arange(len(points))[:, None]
        ids = np.tile(np.linspace(0, len(self.centroids) - 1, width).astype(int), (len(points), 1))
        dist = squared_distances(points, self.centroids[ids[0]]) if len(points) else np.empty((0, width))
        order = np.argsort(dist, axis=1)
        ids, dist, done = ids[rows, order], dist[rows, order], np.zeros(ids.shape, bool)
        while True:
            open_rows = np.flatnonzero(~done.all(axis=1))
            if not len(open_rows):
                return ids[:, :wanted], dist[:, :wanted]
            at = np.argmin(done[open_rows], axis=1)
            done[open_rows, at] = True
            fresh = np.sort(self.near[ids[open_rows, at]], axis=1)
            gap = self.centroids[fresh] - points[open_rows][:, None, :]
            new = np.einsum("ijk,ijk->ij", gap, gap)
            known = (fresh[:, :, None] == ids[open_rows][:, None, :]).any(axis=2)
            known[:, 1:] |= fresh[:, 1:] == fresh[:, :-1]
            new[known] = np.inf
            all_dist = np.hstack([dist[open_rows], new])
            order = np.argsort(all_dist, axis=1, kind="stable")[:, :width]
            pick = np.arange(len(open_rows))[:, None]
            ids[open_rows] = np.hstack([ids[open_rows], fresh])[pick, order]
            dist[open_rows] = all_dist[pick, order]
            done[open_rows] = np.hstack([done[open_rows], known])[pick, order]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of equal parts of the sample: each part is cut at the median along the line
    between two far points until there are enough."""
    parts = [np.arange(len(sample))]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            points = sample[part]
            a = points[np.argmax(((points - points.mean(0)) ** 2).sum(1))]
            b = points[np.argmax(((points - a) ** 2).sum(1))]
            for _ in range(4):
                order = np.argsort(points @ (b - a), kind="stable")
                cut = len(order) // 2
                a, b = points[order[:max(cut, 1)]].mean(0), points[order[cut:]].mean(0)
            halves += [part[order[:cut]], part[order[cut:]]]
        parts = [half for half in halves if len(half)]
    return np.array([sample[part].mean(0) for part in parts])


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more coordinate gives all vectors the same length, so that the nearest by
    distance is the one with the largest inner product."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def looking(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Queries among lifted vectors: scaled to the same length, which changes no order."""
    size = np.sqrt((vectors**2).sum(1, keepdims=True))
    return np.column_stack([vectors * (longest / size), np.zeros(len(vectors))])


def nearest_lists(points: np.ndarray, centroids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of all centroids for each point with their squared distances, nearest first."""
    dist = squared_distances(points, centroids)
    lists = np.argsort(dist, axis=1, kind="stable")[:, :wanted]
    return lists, np.take_along_axis(dist, lists, axis=1)


def reach(graph: CentroidGraph, longest: float, queries: np.ndarray, found: np.ndarray) -> tuple[int, float]:
    """How many lists a query must read, and up to which ratio of the least squared distance.

    ``found`` has a true neighbour of the query in the same row of ``queries``.
    """
    needed, ratio = [], []
    for start in range(0, len(queries), 256):
        order, dist = nearest_lists(looking(queries[start:start + 256], longest), graph.centroids, len(graph.centroids))
        lists, near = graph.search(lifted(found[start:start + 256], longest), REPLICAS)
        held = near <= BOUNDARY * near[:, :1] + 1e-12
        at = np.where(held, np.take_along_axis(np.argsort(order, axis=1), lists, axis=1), len(graph.centroids)).min(axis=1)
        needed.append(at + 1)
        ratio.append(dist[np.arange(len(at)), at] / np.maximum(dist[:, 0], 1e-12))
    needed, ratio = np.concatenate(needed), np.concatenate(ratio)
    most = int(np.quantile(needed, RECALL, method="higher"))
    return most, float(ratio[needed <= most].max())


def _placed(graph: CentroidGraph, longest: float, most: int, ratio: float, query: bool):
    """Task that gives each vector the lists it belongs to or looks into."""
    step = min(max(100_000 // most, 1), 2000)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.iloc[start:start + step]
                vectors = np.array(part["vector"].tolist(), float)
                if query:
                    lists, dist = nearest_lists(looking(vectors, longest), graph.centroids, most)
                else:
                    lists, dist = graph.search(lifted(vectors, longest), most)
                row, col = np.nonzero(dist <= ratio * dist[:, :1] + 1e-12)
                yield pd.DataFrame({"list": lists[row, col], "order": col, "point": part["point"].to_numpy()[row], "vector": part["vector"].to_numpy()[row]})

    return rows


def _best(k: int):
    """Task that scores a block of queries against a block of a list.

    A query with a ``floor`` gets no vector that scores less.
    Products are added coordinate by coordinate in double precision, so equal vectors
    have equal scores wherever they stand.
    """
    def rows(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            ids = vectors["point"].to_numpy()
            columns = np.array(vectors["vector"].tolist(), float).T.copy()
            for start in range(0, len(queries), 256):
                part = queries.iloc[start:start + 256]
                wanted = np.array(part["vector"].tolist(), float)
                scores = np.zeros((len(part), len(ids)))
                for i, column in enumerate(columns):
                    scores += wanted[:, i:i + 1] * column
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
                if "floor" in part:
                    least = np.maximum(least, part["floor"].to_numpy())
                for query, row, floor in zip(part["point"], scores, least):
                    at = np.flatnonzero(row >= floor)
                    at = at[np.lexsort((ids[at], -row[at]))][:k]
                    out.append((np.full(len(at), query), ids[at], row[at]))
        return pd.DataFrame(dict(zip(("query", "point", "score"), map(np.concatenate, zip(*out)) if out else ([], [], []))))

    return rows


def _tried(points: DataFrame, searched: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A sample of the queries, each next to one of its ``k`` true nearest other vectors."""
    trials = searched.orderBy(F.xxhash64("point"), "point").limit(TRIALS).select("point", "vector").toPandas()
    score = _best(k + 1)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield score(trials, batch)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    best = points.select("point", "vector").mapInPandas(rows, "query long, point long, score double")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    best = points.join(F.broadcast(best), "point").select("query", "vector").toPandas()
    asked = dict(zip(trials["point"], trials["vector"]))
    queries, found = (np.array([list(v) for v in side], float) for side in (best["query"].map(asked), best["vector"]))
    other = (queries != found).any(axis=1)
    return queries[other], found[other]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can take part."""
    found = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return found.where(F.col("id").isNotNull() & ~broken & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id, rank, vec_id, score``.

    Nearness is the inner product in double precision; ties go to the smaller id, and a
    row with the query's own id is left out.  Vectors that are null or zero or hold null
    or non-finite components take no part.  All usable vectors must have one length.
    """
    every, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = every.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    members = members.withColumn("point", F.min("id").over(Window.partitionBy("vector")))
    members = settled(members.select("point", "id", "copy", "vector"))
    points = members.where("copy = 1").select("point", "vector")
    searched = settled(asked.groupBy("vector").agg(F.min("id").alias("point")))
    size, longest = points.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    if not size or searched.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    sample = points.orderBy(F.xxhash64("point"), "point").limit(SAMPLE).select("vector").toPandas()["vector"]
    fitted = lifted(np.array(sample.tolist(), float), longest)
    graph = CentroidGraph.build(balanced_centroids(fitted, min(-(-size // LIST_SIZE), max(len(fitted) // 8, 1))))

    tried = _tried(points, searched, k)
    most, ratio = reach(graph, longest, *tried) if len(tried[0]) else (1, 1.0)

    placed = "list long, order int, point long, vector array<double>"
    lists = settled(points.mapInPandas(_placed(graph, longest, REPLICAS, BOUNDARY, False), placed).drop("order"))
    looks = settled(searched.select("point", "vector").mapInPandas(_placed(graph, longest, most, ratio, True), placed))

    # Both sides of a list are cut into blocks, and every block meets every other.
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    def read(looks: DataFrame) -> DataFrame:
        counts = settled(blocks(lists, "of_list").join(blocks(looks, "of_looks"), "list"))

        def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
            return (rows.join(counts, "list").withColumn(own, F.pmod(F.xxhash64("point"), F.col(own)).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

        keys = ["list", "of_list", "of_looks"]
        return (spread(looks, "of_looks", "of_list").groupBy(*keys).cogroup(spread(lists, "of_list", "of_looks").groupBy(*keys))
                .applyInPandas(_best(k + 1), "query long, point long, score double"))

    def first(rows: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    def best_points(found: DataFrame) -> DataFrame:
        # A point found in several lists has the same score and so the same place in each.
        place = F.dense_rank().over(Window.partitionBy("query").orderBy(F.desc("score"), "point"))
        return found.withColumn("place", place).where(F.col("place") <= k + 1).dropDuplicates(["query", "point"])

    near = settled(best_points(read(looks.where(F.col("order") < FIRST_LISTS).drop("order"))))
    floors = near.where(F.col("place") == k + 1).select(F.col("query").alias("point"), F.col("score").alias("floor"))
    far = looks.where(F.col("order") >= FIRST_LISTS).drop("order").join(floors, "point", "left").fillna(float("-inf"), "floor")
    points = best_points(near.drop("place").union(read(far)))
    # No id of a later point can be among the best, as a point is named by its smallest id.
    best = first(points.join(members.select("point", "id"), "point").select("query", "id", "score"), k + 1)
    askers = asked.join(searched.withColumnRenamed("point", "query"), "vector").select("query", F.col("id").alias("query_id"))
    each = best.select("query", "id", "score").join(askers, "query").where("id != query_id")
    each = first(each.select(F.col("query_id").alias("query"), "id", "score"), k)
    return each.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def neighbours_of_every_twentieth(vectors: DataFrame) -> DataFrame:
    """The 20 nearest of every row whose id is divisible by 20, among all other rows."""
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
