"""Incremental forms of the order hub and the daily sessions report."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.functions.columns import to_day, to_ts
from shopworks.operators.dedupe import latest_per_key
from shopworks.operators.incremental import (evolve_schema, high_water_mark, incremental_merge,
                                             is_empty)
from shopworks.plans import orders as O
from shopworks.plans.traffic import DAILY_COLUMNS, daily_sessions


def orders_incremental(target: DataFrame | None, orders: DataFrame, items: DataFrame,
                       shipping: DataFrame, payments: DataFrame) -> DataFrame:
    """The hub after upserting orders newer than its latest ``order_date``.

    With no or an empty target the whole hub is built.
    """
    batch = newer_hub_rows(target, orders, items, shipping, payments)
    return batch if is_empty(target) else incremental_merge(target, batch, ["order_id"], check_unique=False)


def newer_hub_rows(target: DataFrame | None, orders: DataFrame, items: DataFrame,
                   shipping: DataFrame, payments: DataFrame) -> DataFrame:
    """Hub rows of the orders dated after the latest one in ``target``; of all orders if it has no rows."""
    if is_empty(target):
        return O.orders_enriched(orders, items, shipping, payments)
    mark = high_water_mark(target, "order_date")
    return hub_rows(orders.filter(F.col("order_date") > F.lit(mark)), items, shipping, payments)


def hub_rows(fresh: DataFrame, items: DataFrame, shipping: DataFrame, payments: DataFrame) -> DataFrame:
    """Hub rows of the fresh orders; lines, shipments and payments of others drop out before they are summed up."""
    ids = fresh.select("order_id")
    mine = [df.join(ids, "order_id", "left_semi") for df in (items, shipping, payments)]
    return O.orders_enriched(fresh, *mine)


def orders_lookback_refresh(target: DataFrame | None, orders: DataFrame, items: DataFrame, shipping: DataFrame,
                            payments: DataFrame, days: int = 7, full_refresh: bool = False) -> DataFrame:
    """The hub after computing anew every order dated later than its latest ``order_date`` less ``days``.

    Late and changed orders inside the look-back are taken in; all other rows
    stay. ``full_refresh``, or no or an empty target, builds the whole hub.
    """
    if full_refresh or is_empty(target):
        return O.orders_enriched(orders, items, shipping, payments)
    return incremental_merge(target, recent_hub_rows(target, orders, items, shipping, payments, days), ["order_id"],
                             check_unique=False)


def recent_hub_rows(target: DataFrame, orders: DataFrame, items: DataFrame, shipping: DataFrame,
                    payments: DataFrame, days: int) -> DataFrame:
    """Hub rows of the orders dated later than the latest one in ``target`` less ``days``."""
    latest = target.agg(F.max(to_ts("order_date"))).first()[0]
    since = F.lit(None) if latest is None else F.lit(latest - datetime.timedelta(days=days))
    return hub_rows(orders.filter(to_ts("order_date") > since), items, shipping, payments)


def latest_order_versions(updates: DataFrame) -> DataFrame:
    """One row per order from the change feed: the greatest ``updated_at`` wins."""
    return latest_per_key(updates, ["order_id"], "updated_at").drop("updated_at")


def orders_merge(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders with their latest feed version applied (update matched, insert unseen)."""
    return incremental_merge(orders, latest_order_versions(updates).select(*orders.columns),
                             ["order_id"], check_unique=False)


def daily_sessions_incremental(target: DataFrame | None, sessions: DataFrame,
                               full_refresh: bool = False) -> DataFrame:
    """Daily sessions after aggregating only days past the target's latest day.

    Target columns not produced are kept (NULL for new days); produced
    columns missing from the target are added.
    """
    if full_refresh or is_empty(target):
        return daily_sessions(sessions)
    mark = high_water_mark(target, "session_day")
    start = mark + datetime.timedelta(days=1)
    fresh = sessions.filter((F.col("session_date") >= F.lit(start.isoformat()))
                            & (to_day("session_date") > F.lit(mark)))
    return _upsert_days(target, daily_sessions(fresh))


def sessions_lookback_refresh(target: DataFrame | None, sessions: DataFrame, days: int = 7) -> DataFrame:
    """Recompute every day after ``latest day - days`` from all sessions and upsert it."""
    if is_empty(target):
        return daily_sessions(sessions)
    mark = high_water_mark(target, "session_day")
    start = mark - datetime.timedelta(days=days) + datetime.timedelta(days=1)
    recent = sessions.filter((F.col("session_date") >= F.lit(start.isoformat()))
                             & (to_day("session_date") >= F.lit(start)))
    return _upsert_days(target, daily_sessions(recent))


def _upsert_days(target: DataFrame, fresh: DataFrame) -> DataFrame:
    kept = target.join(fresh.select("session_day"), "session_day", "left_anti")
    combined = evolve_schema(kept, fresh, "append_new_columns")
    ordered = DAILY_COLUMNS + [c for c in combined.columns if c not in DAILY_COLUMNS]
    return combined.select(*ordered)
