"""Incremental load jobs.

Jobs named after a table keep that warehouse table current: they read it
(if it exists), compute what changes from it and the sources, and write that.
Path-based jobs (``*_into``) do the same for any table location and batch the
caller supplies. Order tables are split by month and line items by ranges of
order ids; only parts with changes are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.functions.columns import to_day
from shopworks.jobs.common import publish, raw, table_path
from shopworks.operators.incremental import evolve_schema, incremental_append, incremental_new_keys, is_empty
from shopworks.plans import incremental as P
from shopworks.sources.partitioned import changed_rows, month_of
from shopworks.sources.sinks import append_table, cut_lineage, partitioned_table, read_table, replace_table

#: Orders whose line items share a part of a table.
ORDERS_PER_PART = 5_000_000


def order_range(orders: int = ORDERS_PER_PART) -> Column:
    """The range of order ids that a line item belongs to, as a part label."""
    return F.floor(F.col("order_id") / orders).cast("string")


def orders_incremental_into(spark: SparkSession, target_path: str, source_dir: str) -> DataFrame:
    """Upsert orders newer than the hub table at ``target_path``; return the new hub."""
    r = raw(spark, source_dir)
    hub = partitioned_table(spark, target_path, month_of("order_date"))
    target = hub.read()
    new = P.newer_hub_rows(target, r.shop_orders, r.order_items, r.shipping, r.payments)
    return hub.replace(new) if is_empty(target) else hub.replace_keys(new, ["order_id"])


def orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the warehouse order hub current (a first run builds it whole)."""
    return orders_incremental_into(spark, table_path(spark, source_dir, "orders_enriched"), source_dir)


def orders_lookback_refresh_into(spark: SparkSession, target_path: str, source_dir: str, days: int = 7,
                                 full_refresh: bool = False) -> DataFrame:
    """Refresh the hub table at ``target_path`` from current orders, change feed included."""
    r = raw(spark, source_dir)
    orders = P.orders_merge(r.shop_orders, r.order_updates)
    hub = partitioned_table(spark, target_path, month_of("order_date"))
    target = hub.read()
    if full_refresh or is_empty(target):
        return hub.replace(P.hub_rows(orders, r.order_items, r.shipping, r.payments))
    recent = P.recent_hub_rows(target, orders, r.order_items, r.shipping, r.payments, days)
    return hub.replace_keys(changed_rows(target, recent), ["order_id"])


def orders_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the change feed merged in, published as the merged orders table."""
    r = raw(spark, source_dir)
    return publish(P.orders_merge(r.shop_orders, r.order_updates), spark, source_dir, "orders_merged")


def orders_schema_evolution(spark: SparkSession, source_dir: str, policy: str = "ignore") -> DataFrame:
    """Orders with the change feed appended under a schema-change policy, published."""
    r = raw(spark, source_dir)
    out = evolve_schema(r.shop_orders, r.order_updates, policy)
    return publish(out, spark, source_dir, "orders_schema_evolution")


def append_with_policy_into(spark: SparkSession, target_path: str, batch: DataFrame,
                            policy: str = "ignore") -> DataFrame:
    """Append ``batch`` to the table at ``target_path`` under a schema-change policy; stored rows are not rewritten."""
    table = partitioned_table(spark, target_path)
    target = table.read()
    if target is None:
        return table.replace(batch)
    rows = evolve_schema(target.limit(0), batch, policy)
    return table.append(rows, rows.schema)


def order_items_delete_insert_into(spark: SparkSession, target_path: str, batch: DataFrame) -> DataFrame:
    """Replace the lines of the batch's orders in the table at ``target_path``."""
    return partitioned_table(spark, target_path, order_range()).replace_keys(batch, ["order_id"])


def daily_sessions_incremental_into(spark: SparkSession, target_path: str, sessions: DataFrame,
                                    full_refresh: bool = False) -> DataFrame:
    """Upsert days past the latest loaded day into the daily table at ``target_path``."""
    new = P.daily_sessions_incremental(read_table(spark, target_path), sessions, full_refresh)
    return replace_table(new, target_path).orderBy("session_day")


def daily_sessions_incremental(spark: SparkSession, source_dir: str,
                               full_refresh: bool = False) -> DataFrame:
    """Keep the warehouse daily sessions table current."""
    return daily_sessions_incremental_into(spark, table_path(spark, source_dir, "daily_sessions"),
                                           raw(spark, source_dir).website_sessions, full_refresh)


def sessions_lookback_refresh_into(spark: SparkSession, target_path: str, sessions: DataFrame,
                                   days: int = 7) -> DataFrame:
    """Recompute the last ``days`` loaded days (and newer) of the daily table at ``target_path``."""
    new = P.sessions_lookback_refresh(read_table(spark, target_path), sessions, days)
    return replace_table(new, target_path).orderBy("session_day")


def sessions_lookback_refresh(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Refresh the warehouse daily sessions table with a look-back."""
    return sessions_lookback_refresh_into(spark, table_path(spark, source_dir, "daily_sessions"),
                                          raw(spark, source_dir).website_sessions, days)


def append_sessions_into(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Append a session batch to the table at ``table``; report latest day and row count."""
    landed = append_table(batch, table)
    return landed.agg(F.max(to_day("session_date")).alias("max_session_day"),
                      F.count(F.lit(1)).alias("total_rows"))


def sessions_new_keys_into(spark: SparkSession, table: str, source: DataFrame) -> DataFrame:
    """Append source sessions whose id the table at ``table`` lacks; return the table."""
    target = read_table(spark, table)
    if target is None:
        return replace_table(source.dropDuplicates(), table)
    # the new rows are materialised before the append, since they are
    # computed from the table being appended to
    fresh = cut_lineage(incremental_new_keys(target, source, "session_id"))
    return append_table(fresh, table)


def sessions_incremental_append_into(spark: SparkSession, table: str, source: DataFrame) -> DataFrame:
    """Append source rows past the table's greatest ``session_date``; return the table."""
    target = read_table(spark, table)
    fresh = incremental_append(target, source, "session_date")
    if target is None:
        return replace_table(fresh, table)
    return append_table(fresh.select(*target.columns), table)
