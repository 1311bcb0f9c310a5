"""Incremental loads: equal to a full rebuild on whole-day batches, and reruns change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import canonical_rows, make
from shopworks.operators.incremental import (SchemaChangeError, evolve_schema, incremental_append,
                                             incremental_delete_insert, incremental_merge,
                                             incremental_new_keys)
from shopworks.plans import incremental as P
from shopworks.plans import orders as O
from shopworks.plans.traffic import daily_sessions


# Sessions and keys built below are made up for the tests.

def rows(df):
    return canonical_rows(df.collect())


def _sessions(spark, sf_small):
    from shopworks.sources.raw import read_raw
    return read_raw(spark, sf_small, "website_sessions")


def test_daily_incremental_equals_full_refresh_on_whole_days(spark, sf_small):
    s = _sessions(spark, sf_small)
    day = F.to_date(F.substring("session_date", 1, 10))
    first = daily_sessions(s.filter(day < F.lit("2024-07-01")))
    step = P.daily_sessions_incremental(first, s)
    assert rows(step) == rows(daily_sessions(s))
    # rerun with no new sessions changes nothing
    assert rows(P.daily_sessions_incremental(step, s)) == rows(step)


def test_daily_incremental_ignores_late_rows_but_lookback_counts_them(spark):
    base = [{"session_id": f"s{i}", "session_date": f"2024-01-0{d} 10:00:00", "is_bounce": False,
             "session_duration_seconds": 1, "source": "email"} for i, d in enumerate([1, 2, 3])]
    late = {"session_id": "late", "session_date": "2024-01-03 11:00:00", "is_bounce": False,
            "session_duration_seconds": 1, "source": "google"}
    target = daily_sessions(make(spark, "website_sessions", base))
    everything = make(spark, "website_sessions", base + [late])
    inc = {r.session_day.isoformat(): r.sessions for r in P.daily_sessions_incremental(target, everything).collect()}
    assert inc["2024-01-03"] == 1
    back = {r.session_day.isoformat(): r for r in P.sessions_lookback_refresh(target, everything, 7).collect()}
    assert back["2024-01-03"].sessions == 2 and back["2024-01-03"].unique_sources == 2
    full = P.daily_sessions_incremental(target, everything, full_refresh=True)
    assert rows(full) == rows(daily_sessions(everything))


def test_daily_incremental_keeps_extra_target_columns(spark):
    base = [{"session_id": "a", "session_date": "2024-01-01 10:00:00", "is_bounce": False,
             "session_duration_seconds": 1}]
    target = daily_sessions(make(spark, "website_sessions", base)).withColumn("note", F.lit("old"))
    new = base + [{"session_id": "b", "session_date": "2024-01-02 10:00:00", "is_bounce": False,
                   "session_duration_seconds": 1}]
    out = {r.session_day.day: r.note for r in P.daily_sessions_incremental(target, make(spark, "website_sessions", new)).collect()}
    assert out == {1: "old", 2: None}


def test_orders_incremental_upserts_newer_orders(spark, sf_small):
    from shopworks.sources.raw import Raw
    r = Raw(spark, sf_small)
    early = r.shop_orders.filter(F.col("order_date") < "2024-07-01")
    target = O.orders_enriched(early, r.order_items, r.shipping, r.payments)
    out = P.orders_incremental(target, r.shop_orders, r.order_items, r.shipping, r.payments)
    full = O.orders_enriched(r.shop_orders, r.order_items, r.shipping, r.payments)
    mark = early.agg(F.max("order_date")).first()[0]
    expected = full.filter((F.col("order_date") < "2024-07-01") | (F.col("order_date") > mark))
    assert rows(out) == rows(expected)
    assert out.select("order_id").distinct().count() == out.count()


def test_merge_is_idempotent_and_piecewise(spark, sf_small):
    from shopworks.sources.raw import Raw
    r = Raw(spark, sf_small)
    once = P.orders_merge(r.shop_orders, r.order_updates)
    assert rows(P.orders_merge(once, r.order_updates)) == rows(once)
    cut = r.order_updates.agg(F.expr("percentile_approx(updated_at, 0.5)")).first()[0]
    first = r.order_updates.filter(F.col("updated_at") <= F.lit(cut))
    second = r.order_updates.filter(F.col("updated_at") > F.lit(cut))
    assert rows(P.orders_merge(P.orders_merge(r.shop_orders, first), second)) == rows(once)
    assert once.count() == once.select("order_id").distinct().count()


def test_merge_rejects_repeated_batch_keys(spark):
    t = spark.createDataFrame([(1, "a")], "k bigint, v string")
    b = spark.createDataFrame([(2, "b"), (2, "c")], "k bigint, v string")
    with pytest.raises(ValueError):
        incremental_merge(t, b, ["k"])


def test_delete_insert(spark):
    t = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "order_id bigint, v string")
    b = spark.createDataFrame([(1, "x"), (1, "x"), (None, "m")], "order_id bigint, v string")
    once = incremental_delete_insert(t, b, ["order_id"])
    assert rows(once) == canonical_rows([(1, "x"), (1, "x"), (2, "c"), (None, "n"), (None, "m")])
    again = incremental_delete_insert(once, b, ["order_id"])
    # NULL batch keys delete nothing, so only the NULL row is added again
    assert len(again.collect()) == 6


def test_new_keys_and_high_water_append(spark):
    t = spark.createDataFrame([("a", "2024-01-01")], "session_id string, session_date string")
    s = spark.createDataFrame([("a", "2024-01-01"), ("b", "2024-01-02"), ("b", "2024-01-02"), ("c", "2023-12-31")],
                              "session_id string, session_date string")
    fresh = incremental_new_keys(t, s, "session_id")
    assert sorted(r.session_id for r in fresh.collect()) == ["b", "c"]
    after = t.unionByName(fresh)
    assert incremental_new_keys(after, s, "session_id").count() == 0
    with pytest.raises(ValueError):
        incremental_new_keys(t, s.union(spark.createDataFrame([(None, "x")], s.schema)), "session_id")
    newer = incremental_append(t, s, "session_date")
    assert sorted(r.session_id for r in newer.collect()) == ["b", "b"]
    assert incremental_append(None, s, "session_date").count() == 4


def test_schema_policies(spark):
    t = spark.createDataFrame([(1, "a")], "id bigint, old string")
    b = spark.createDataFrame([(2, "n")], "id bigint, new string")
    assert evolve_schema(t, b, "ignore").columns == ["id", "old"]
    grown = evolve_schema(t, b, "append_new_columns")
    assert grown.columns == ["id", "old", "new"] and grown.count() == 2
    assert evolve_schema(t, b, "sync_all_columns").columns == ["id", "new"]
    with pytest.raises(SchemaChangeError):
        evolve_schema(t, b, "fail")
