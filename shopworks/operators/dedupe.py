"""Row deduplication.

Both forms are aggregations, so Spark combines map-side before the shuffle:
a key (or a group of exact copies) holding a large share of the rows is
reduced to one row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` (ties: the greatest row).

    Written as ``max_by`` inside a grouped aggregate rather than a
    ``row_number`` window, so a hot key is pre-aggregated on each partition
    instead of being sorted whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*others)
    picked = (df.groupBy(*keys)
              .agg(F.max_by(row, F.struct(F.col(order_by), row)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
