"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.sources.files import remove_path
from shopworks.sources.stages import cut_lineage, materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is the smallest node of its group.

    ``links`` has two columns of node ids; direction, repeats and links of a
    node with itself do not matter. Each step hangs the larger and then the
    smaller neighbours of every node under its smallest neighbour, so even a
    long chain folds up in few steps. Neighbours are only ever reduced to their
    minimum: a node with very many links costs no memory. Steps are written to
    the shared folder, and each is removed once the next one is complete.
    """
    spark = links.sparkSession
    a, b = links.columns
    first = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node > root").distinct()
    edges, folder = materialize(first, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            groups = cut_lineage(edges, "groups")
            remove_path(spark, folder)
            return groups
        before = state
        following, written = materialize(_fold(edges), "links")
        remove_path(spark, folder)
        edges, folder = following, written


def _fold(edges: DataFrame) -> DataFrame:
    """One step of ``linked_groups``; nothing changes once every node hangs under its root."""
    both = edges.union(edges.select("root", "node"))
    smallest = both.groupBy("node").agg(F.min("root").alias("_m")).select("node", F.least("node", "_m").alias("_m"))
    larger = (edges.select(F.col("root").alias("node"), F.col("node").alias("_n")).join(smallest, "node")
              .select(F.col("_n").alias("node"), F.col("_m").alias("root")).distinct())
    smallest = larger.groupBy("node").agg(F.min("root").alias("_m"))
    smaller = larger.join(smallest, "node").filter("root > _m").select(F.col("root").alias("node"), F.col("_m").alias("root"))
    return smaller.union(smallest.select("node", F.col("_m").alias("root"))).distinct()
