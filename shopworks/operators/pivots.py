"""Pivots and column-wise aggregates with a fixed value list.

Listing the values up front makes every pivot a single aggregation with
one conditional aggregate per value: no extra pass to discover the values,
and partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _name(value: str) -> str:
    return str(value).replace(" ", "_")


def pivot_count_columns(column: str, values: Sequence[str]) -> list[Column]:
    """One ``<value>_count`` aggregate per value: rows equal to it, 0 when none."""
    return [F.count_if(F.col(column) == F.lit(v)).alias(f"{_name(v)}_count") for v in values]


def pivot_count(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str]) -> DataFrame:
    """Per key: one ``<value>_count`` column per listed value."""
    return df.groupBy(*keys).agg(*pivot_count_columns(column, values))


def pivot_sum(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str],
              amount: str) -> DataFrame:
    """Per key: one ``<value>_total`` column per value; NULL, not 0, when absent."""
    return df.groupBy(*keys).agg(*[
        F.sum(F.when(F.col(column) == F.lit(v), F.col(amount))).cast("decimal(38,2)")
        .alias(f"{_name(v)}_total") for v in values])


def sum_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``sum_<column>`` for each column (exact decimal sums)."""
    out = []
    for c in columns:
        dtype = df.schema[c].dataType.simpleString()
        s = F.sum(c)
        out.append((s.cast("decimal(38,2)") if dtype.startswith("decimal") else s).alias(f"sum_{c}"))
    return df.agg(*out)


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(column).asc()))
