"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.llm.common import stage


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, the root being the smallest node of its component.

    ``links`` has two columns of node ids in any direction; repeated links and
    links of a node with itself change nothing. Alternates between hanging a
    node's larger neighbours and its smaller neighbours under the smallest one
    until nothing moves, which takes a number of steps that grows with the
    logarithm of the component size. Neighbourhoods are only ever reduced to
    their minimum, so a node with very many links needs no memory for them.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter("u <> v").distinct())
    edges, seen = stage(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
        either = edges.union(edges.select("v", "u"))
        lowest = either.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = (either.filter("v > u").join(lowest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(smaller.union(lowest).distinct(), "links")
