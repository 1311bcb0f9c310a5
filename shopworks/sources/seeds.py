"""Static lookup tables shipped with the package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEGMENTS_PATH = os.path.join(os.path.dirname(__file__), "segments.csv")
SEGMENTS_SCHEMA = T.StructType([
    T.StructField("segment_id", T.LongType(), False),
    T.StructField("customer_segment", T.StringType(), False),
])


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV lookup, read with a declared schema."""
    return spark.read.csv(path, header=True, schema=schema)


def segments(spark: SparkSession) -> DataFrame:
    """Customer segment lookup: Bronze 1, Silver 2, Gold 3, Platinum 4.

    Built in memory from the shipped CSV (four rows), so it is a literal
    relation Spark can always broadcast.
    """
    rows = []
    with open(SEGMENTS_PATH, encoding="utf-8") as fh:
        next(fh)
        for line in fh:
            seg_id, name = line.strip().split(",")
            rows.append((int(seg_id), name))
    return spark.createDataFrame(rows, SEGMENTS_SCHEMA)
