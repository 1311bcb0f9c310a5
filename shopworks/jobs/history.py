"""Change-history jobs.

A stored history keeps closed versions by the month in which they ended, and
open ones in buckets of customers. A run reads and writes only the buckets of
the customers in its extracts and adds the versions that they close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs.common import raw, table_path
from shopworks.plans import history as P
from shopworks.sources.sinks import partitioned_table

#: Buckets of customers for open versions.
BUCKETS = 64


def open_bucket(buckets: int = BUCKETS) -> Column:
    return F.concat(F.lit("open-"), F.pmod(F.xxhash64("customer_id"), F.lit(buckets)))


def history_part() -> Column:
    """Where a version is kept: by customer while it is open, then by the month of its end."""
    return F.when(F.col("valid_to").isNull(), open_bucket()).otherwise(F.date_format("valid_to", "'closed-'yyyy-MM"))


def apply_extracts(spark: SparkSession, history_path: str, extracts: DataFrame,
                   strategy: str = "check") -> DataFrame:
    """Apply ``extracts`` to the history at ``history_path`` (created if absent) and return it."""
    table = partitioned_table(spark, history_path, history_part())
    buckets = [r[0] for r in extracts.select(open_bucket()).distinct().collect()] if table.exists() else None
    still_open = table.read(buckets)
    if strategy == "check":
        new = P.customer_snapshot(still_open, extracts)
    elif strategy == "all columns":
        new = P.customer_snapshot(still_open, extracts, P.CUSTOMER_DATA_COLUMNS)
    elif strategy == "timestamp":
        new = P.customer_snapshot_timestamp(still_open, extracts)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return table.replace(new, buckets)


def customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer history (segment and country changes) in the warehouse."""
    extracts = raw(spark, source_dir).customer_extracts
    return apply_extracts(spark, table_path(spark, source_dir, "customer_snapshot"), extracts, "check")


def customer_snapshot_all_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer history in the warehouse where a change of any column opens a new version."""
    extracts = raw(spark, source_dir).customer_extracts
    return apply_extracts(spark, table_path(spark, source_dir, "customer_snapshot_all_columns"),
                          extracts, "all columns")


def customer_snapshot_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer history keyed on the source update time, in the warehouse."""
    extracts = raw(spark, source_dir).customer_extracts
    return apply_extracts(spark, table_path(spark, source_dir, "customer_snapshot_timestamp"),
                          extracts, "timestamp")


def customer_history_as_of(spark: SparkSession, source_dir: str,
                           at: str = "2024-06-01 00:00:00") -> DataFrame:
    """Customer history as it stood at ``at``."""
    history = P.customer_snapshot(None, raw(spark, source_dir).customer_extracts)
    return P.customer_history_as_of(history, at)
