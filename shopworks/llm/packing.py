"""Packing into optimal length buckets.

Every batch is padded to the longest length its bucket allows. Dynamic
programming over the length histogram of the whole corpus chooses the bucket
bounds that leave the least padding; batches of a fixed token budget are then
filled inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.llm.common import preceding_sums, stage


def best_bounds(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` are ascending candidate bounds, ``counts`` the documents whose
    length lies above the previous candidate and at most at this one, and
    ``totals`` the tokens in them.
    """
    n = len(lengths)
    if n == 0:
        return []
    lengths = np.asarray(lengths, np.int64)
    c = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    t = np.concatenate([[0], np.cumsum(totals, dtype=np.int64)])
    best = np.concatenate([[0], lengths * c[1:] - t[1:]])
    choices = [np.zeros(n + 1, np.int64)]
    for _ in range(min(buckets, n) - 1):
        best, choice = _one_more_bucket(best, lengths, c, t)
        choices.append(choice)
    bounds, j = [], n
    for choice in reversed(choices):
        if j == 0:
            break
        bounds.append(int(lengths[j - 1]))
        j = choice[j]
    return bounds[::-1]


def _one_more_bucket(best: np.ndarray, lengths: np.ndarray, c: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least padding of the first j lengths with one bucket more than in ``best``, and where that bucket begins.

    The best beginning never moves back as j grows. So each j is searched only
    between the beginnings found for its neighbours, in ever smaller steps,
    and the work grows with n log n instead of the square of n.
    """
    n = len(lengths)
    new, choice = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    step = 1 << (n.bit_length() - 1)
    while step:
        j = np.arange(step, n + 1, 2 * step)
        low = choice[j - step]
        high = np.where(j + step <= n, np.minimum(choice[np.minimum(j + step, n)], j - 1), j - 1)
        sizes = high - low + 1
        first = np.cumsum(sizes) - sizes
        i = np.arange(sizes.sum()) + np.repeat(low - first, sizes)
        end = np.repeat(j, sizes)
        cost = best[i] + lengths[end - 1] * (c[end] - c[i]) - (t[end] - t[i])
        new[j] = np.minimum.reduceat(cost, first)
        lowest = np.flatnonzero(cost == np.repeat(new[j], sizes))
        choice[j] = i[lowest[np.searchsorted(lowest, first)]]
        step //= 2
    return new, choice


def length_bounds(lengths: DataFrame, buckets: int) -> list[int]:
    """Bucket bounds with the least padding for a table with one column ``length``.

    The driver receives one row per distinct length.
    """
    table = (lengths.groupBy("length").agg(F.count("*").alias("n"), F.sum("length").alias("total"))
             .orderBy("length").toArrow())
    return best_bounds(*[table.column(c).to_numpy() for c in ("length", "n", "total")], buckets)


def pack(docs: DataFrame, length: Column, buckets: int = 16, token_budget: int = 65_536,
         id_column: str = "doc_id") -> DataFrame:
    """Assign every document to a batch.

    Returns the id, ``length``, ``bucket``, ``padded_length`` (the bucket's
    bound), ``batch`` (numbered within the bucket) and ``slot`` (place in the
    batch). A batch holds as many documents of padded length as fit the token
    budget; a document longer than the budget is alone in its batch, whole.
    Documents are dealt to batches in a random order that every run repeats.
    Texts of length 0 (also null) fill slots like any other. Repeated rows take
    a slot each. An empty table gives an empty table.
    """
    rows = stage(docs.select(F.col(id_column), length.cast("long").alias("length")), "packing-lengths")
    bounds = length_bounds(rows.select("length"), buckets)
    edges = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array(F.lit(0).cast("long"))
    fits = F.filter(edges, lambda b: b >= F.col("length"))
    placed = (rows.withColumn("padded_length", F.array_min(fits))
              .withColumn("bucket", (F.size(edges) - F.size(fits)).cast("int"))
              .withColumn("_key", F.xxhash64(F.col(id_column).cast("string"), F.lit(5)))
              .withColumn("_one", F.lit(1).cast("long")))
    numbered = preceding_sums(placed, ["bucket"], "_key", "_one", "_n")
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.greatest(F.col("padded_length"), F.lit(1))), F.lit(1))
    return numbered.select(
        id_column, "length", "bucket", "padded_length",
        F.floor(F.col("_n") / per_batch).cast("long").alias("batch"),
        (F.col("_n") % per_batch).cast("int").alias("slot"))
