"""Gap-free calendars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_spine(df: DataFrame, keys: Sequence[str], date: str, out: str = "calendar_date") -> DataFrame:
    """One row per key and calendar day from the key's first to last ``date``, both included.

    Each key expands to at most its own span of days, so the output is
    bounded by keys times calendar length, never by pairs of rows.
    """
    span = df.filter(F.col(date).isNotNull()).groupBy(*keys).agg(
        F.min(date).alias("_first"), F.max(date).alias("_last"))
    return span.select(*keys, F.explode(F.sequence("_first", "_last")).alias(out))
