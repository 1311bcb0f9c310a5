"""Approximate nearest neighbours by balanced posting lists.

Vectors are clustered around centroids, one posting list each. A vector near a
boundary is replicated to the lists of several centroids. A query walks a
graph over the centroids, held in memory, to the nearest ones, keeps the lists
whose centroid is not much farther than the nearest, and compares itself with
every vector in them. How many lists that takes depends on the vectors: a few
queries are compared with the whole table first, and the search is widened
until it finds enough of their true neighbours.

The measure is the inner product. Vectors get one more component that makes
them all equally long, which turns the largest inner product into the smallest
distance and lets clustering, boundaries and pruning work on distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopworks.llm.common import bound_batches, stage


@dataclass
class Centroids:
    """Centres of the posting lists and, for each, its nearest other centres."""

    points: np.ndarray
    graph: np.ndarray
    longest: float

    def extended(self, vectors: np.ndarray, is_query: bool) -> np.ndarray:
        """Vectors with the component that makes inner products follow distances."""
        rest = np.zeros(len(vectors)) if is_query else self.longest ** 2 - (vectors ** 2).sum(1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def nearest(self, vectors: np.ndarray, count: int, beam: int = 48) -> tuple[np.ndarray, np.ndarray]:
        """(distances, centres) of the ``count`` centres found nearest, by walking the graph.

        All vectors walk together: each keeps its best ``beam`` centres and
        looks at the neighbours of those not yet looked at until none is left.
        Where that would lead past most centres, all are compared at once.
        """
        n, k = len(vectors), len(self.points)
        beam, rows = min(max(beam, count), k), np.arange(n)[:, None]
        squares = (self.points ** 2).sum(1)
        if beam * self.graph.shape[1] >= k:
            distance = squares - 2 * vectors @ self.points.T
        else:
            distance = self._walk(vectors, squares, beam)
        best = np.argsort(distance, axis=1, kind="stable")[:, :count]
        squared = distance[rows, best] + (vectors ** 2).sum(1)[:, None]
        return np.sqrt(np.maximum(squared, 0)), best

    def _walk(self, vectors: np.ndarray, squares: np.ndarray, beam: int) -> np.ndarray:
        """Squared distances, less the vectors' own squares, to the centres met; infinite to the others."""
        n, k = len(vectors), len(self.points)
        rows = np.arange(n)[:, None]
        seen = np.zeros((n, k), bool)
        done = np.zeros((n, k), bool)
        distance = np.full((n, k), np.inf)
        fresh = np.broadcast_to(np.linspace(0, k - 1, min(k, 16)).astype(int), (n, min(k, 16)))
        while True:
            new = ~seen[rows, fresh]
            at, column = np.nonzero(new)
            centre = fresh[at, column]
            distance[at, centre] = squares[centre] - 2 * np.einsum("ij,ij->i", vectors[at], self.points[centre])
            seen[rows, fresh] = True
            best = np.argpartition(distance, beam - 1, axis=1)[:, :beam]
            open_ = np.where(done[rows, best] | np.isinf(distance[rows, best]), np.inf, distance[rows, best])
            pick = np.argsort(open_, axis=1)[:, :4]
            if np.isinf(np.take_along_axis(open_, pick, 1)).all():
                break
            chosen = np.take_along_axis(best, pick, 1)
            done[rows, chosen] = True
            fresh = self.graph[chosen].reshape(n, -1)
        return distance

    def lists_within(self, vectors: np.ndarray, most: int, ratio: float, sizes: np.ndarray | None = None,
                     least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(vector, centre) places of the at most ``most`` centres within ``ratio`` of each vector's nearest.

        Given the ``sizes`` of the lists, as many more of the nearest follow as
        it takes to reach ``least`` entries in all.
        """
        enough = most if sizes is None else int(np.searchsorted(np.cumsum(np.sort(sizes)), least)) + 1
        distance, centre = self.nearest(vectors, min(max(most, enough), len(self.points)))
        # a vector on its centre still has a distance to multiply
        wanted = distance <= ratio * np.maximum(distance[:, :1], self.longest / 1000)
        wanted[:, most:] = False
        if sizes is not None:
            wanted |= np.cumsum(sizes[centre], axis=1) - sizes[centre] < least
        at, place = np.nonzero(wanted)
        return at, centre[at, place]


def cluster(sample: np.ndarray, lists: int, longest: float, neighbours: int = 16, rounds: int = 8) -> Centroids:
    """Centres by k-means on a sample, overfull ones split so that lists stay balanced."""
    random = np.random.default_rng(3)
    frame = Centroids(np.zeros((0, 0)), np.zeros((0, 0), int), longest)
    points = frame.extended(sample, is_query=False)
    distinct = np.unique(points, axis=0)
    centres = distinct[random.permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        nearest = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        full, thin = np.argsort(-sizes), np.flatnonzero(sizes * 8 < len(points) / len(centres))
        for weak, strong in zip(thin, full, strict=False):
            if sizes[strong] * len(centres) > 2 * len(points):
                centres[weak] = points[random.choice(np.flatnonzero(nearest == strong))]
    gaps = (centres ** 2).sum(1) - 2 * centres @ centres.T
    np.fill_diagonal(gaps, np.inf)
    near = np.argsort(gaps, axis=1)[:, :min(neighbours, max(len(centres) - 1, 1))]
    ring = (np.arange(len(centres))[:, None] + 1) % len(centres)
    return Centroids(centres, np.hstack([near, ring]), longest)


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(len(column), width)


def _to_lists(rows: DataFrame, centroids: Centroids, width: int, most: int, ratio: float, is_query: bool,
              sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """Each vector once per posting list that ``Centroids.lists_within`` names."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                vectors = centroids.extended(_vectors(part.column("vector"), width), is_query)
                at, centre = centroids.lists_within(vectors, most, ratio, sizes, least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(centre.astype(np.int32)), *part.take(pa.array(at)).columns],
                    ["list", "id", "vector"])

    return rows.mapInArrow(run, f"list int, id {rows.schema['id'].dataType.simpleString()}, vector array<double>")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by id."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _true_neighbours(indexed: DataFrame, ids: list, asked: np.ndarray, k: int) -> DataFrame:
    """(query, id) of the ``k`` nearest of all vectors for a few queries, ``query`` being the place in ``ids``."""
    width = asked.shape[1]

    def run(batches):
        best = [(np.zeros(0, object), np.zeros(0))] * len(ids)
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                others = np.array(part.column("id").to_pylist(), object)
                scores = asked @ _vectors(part.column("vector"), width).T
                for q, own in enumerate(ids):
                    near = np.argpartition(-scores[q], k)[:k + 1] if len(others) > k + 1 else np.arange(len(others))
                    near = near[others[near] != own]
                    found = np.r_[best[q][0], others[near]], np.r_[best[q][1], scores[q][near]]
                    top = np.argsort(-found[1], kind="stable")[:k]
                    best[q] = found[0][top], found[1][top]
        for q, (found, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), q, np.int32)), pa.array(found.tolist(), id_type), pa.array(scores)],
                ["query", "id", "score"])

    id_type = to_arrow_type(indexed.schema["id"].dataType)
    found = indexed.mapInArrow(run, f"query int, id {indexed.schema['id'].dataType.simpleString()}, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k).select("query", "id")


def search_width(centroids: Centroids, postings: DataFrame, indexed: DataFrame, asked: DataFrame, k: int,
                 recall: float, probes: int, pruning: float, trials: int = 200) -> tuple[int, float]:
    """``probes`` and ``pruning``, widened until the lists they reach hold the share ``recall`` of the true neighbours.

    The share is measured on ``trials`` of the queries, each compared with every vector.
    """
    lists = len(centroids.points)
    tried = asked.orderBy(F.xxhash64("id", F.lit(2)), "id").limit(trials).collect()
    if not tried:
        return probes, pruning
    vectors = np.array([r.vector for r in tried])
    true = stage(_true_neighbours(indexed, [r.id for r in tried], vectors, k), "true-neighbours")
    held = postings.select("id", "list").join(F.broadcast(true), "id").distinct().toPandas()
    if held.empty:
        return probes, pruning
    pair = held.groupby(["query", "id"]).ngroup().to_numpy()
    queries = centroids.extended(vectors, is_query=True)
    while True:
        reached = np.zeros((len(tried), lists), bool)
        reached[centroids.lists_within(queries, probes, pruning)] = True
        found = np.bincount(pair, reached[held["query"], held["list"]]) > 0
        if found.mean() >= recall:
            return probes, pruning
        probes, pruning = min(-(-probes * 5 // 4), lists), 1 + 1.25 * (pruning - 1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", sample_rows: int = 20_000, rows_per_list: int = 250,
                       max_lists: int = 4_096, replicas: int = 4, boundary: float = 1.1,
                       recall: float = 0.95, probes: int = 40, pruning: float = 1.25, block_rows: int = 4_000) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, by largest inner product.

    Returns (``query_id``, ``rank`` from 1, id, ``score``), ties to the smaller
    id; a query never finds a row of its own id. Centres are fitted on at most
    ``sample_rows`` vectors, but every vector is indexed. Their number follows
    the number of vectors up to ``max_lists``. A query searches ``probes`` lists
    within ``pruning`` of its nearest centre, or as many more as it takes to find
    the share ``recall`` of the true neighbours of a sample of queries, and in any
    case lists that hold ``k`` candidates. Posting lists are searched in
    blocks of about ``block_rows`` vectors, and queries of one list in blocks
    too, so neither a frequent vector nor a frequent query fills a task.

    Vectors that are null, zero, of another width than most, or hold null or
    non-finite components take no part on either side. Repeated vectors are all
    candidates. Without candidates or queries the result is empty.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    ok = (F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
          & F.exists("vector", lambda x: x != 0))
    clean = [df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).filter(ok)
             for df in (vectors, queries)]
    widths = (clean[0].groupBy(F.size("vector").alias("width"))
              .agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("longest"))
              .orderBy(F.desc("n"), "width").first())
    out = f"query_id {clean[1].schema['id'].dataType.simpleString()}, rank int, {id_column} {clean[0].schema['id'].dataType.simpleString()}, score double"
    if widths is None:
        return spark.createDataFrame([], out)
    width, rows = widths.width, widths.n
    indexed, asked = (df.filter(F.size("vector") == width) for df in clean)
    sample = indexed.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(sample_rows).select("vector").collect()
    lists = int(min(max(rows // rows_per_list, 1), max_lists, len(sample)))
    centroids = cluster(np.array([r.vector for r in sample]), lists, float(np.sqrt(widths.longest)))

    postings = stage(_to_lists(indexed, centroids, width, replicas, boundary, False), "postings")
    probes, pruning = search_width(centroids, postings, indexed, asked, k, recall, probes, pruning)
    sizes = np.zeros(len(centroids.points), int)
    for r in postings.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    # a vector is in no more than ``replicas`` lists, so these entries hold k others beside the query itself
    searches = stage(_to_lists(asked, centroids, width, probes, pruning, True, sizes, replicas * (k + 1)), "searches")
    blocks = [df.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
              for df, size, name in ((postings, block_rows, "vector_blocks"), (searches, block_rows // 4, "query_blocks"))]
    grid = stage(blocks[0].join(blocks[1], "list"), "list-blocks")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, facing every block of the other."""
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        return (df.join(F.broadcast(grid), "list")
                .select("list", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "id", "vector"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        ids, base = left["id"].to_numpy(), np.stack(left["vector"].to_numpy())
        found = []
        for query, vector in zip(right["id"], right["vector"], strict=True):
            others = np.flatnonzero(ids != query)
            # the same order of additions for every row, so equal vectors get equal scores
            scores = np.einsum("ij,j->i", base, vector)[others]
            top = _best(ids[others], scores, k)
            found.append(pd.DataFrame({"query_id": query, "id": ids[others][top], "score": scores[top]}))
        return pd.concat(found)

    by = ["list", "vector_blocks", "query_blocks"]
    found = (dealt(postings, "vector_blocks", "query_blocks").groupBy(*by)
             .cogroup(dealt(searches, "query_blocks", "vector_blocks").groupBy(*by))
             .applyInPandas(search, f"query_id {clean[1].schema['id'].dataType.simpleString()}, "
                                    f"id {clean[0].schema['id'].dataType.simpleString()}, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
