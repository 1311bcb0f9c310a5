"""General-purpose operators."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopworks.operators.basic import filter_rows, map_column, sorted_rows, union_relations, update_where
from shopworks.operators.pivots import pivot_count, pivot_sum, sum_columns, value_counts


def test_basic_operators(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, None, 7), (3, "a", None)], "id bigint, s string, v int")
    assert [r.id for r in filter_rows(df, "v > 5").collect()] == [2]
    assert [r.id for r in sorted_rows(df, ["s", F.col("id").desc()], n=2).collect()] == [3, 1]
    assert union_relations([df, df]).count() == 6
    upd = update_where(df, F.col("s").isNull(), {"s": "none", "v": 0})
    assert upd.filter("id = 2").first().asDict() == {"id": 2, "s": "none", "v": 0}
    mapped = map_column(df, "s", lambda x: x.upper(), "string", "u")
    assert [r.u for r in mapped.orderBy("id").collect()] == ["A", None, "A"]


def test_pivots(spark):
    df = spark.createDataFrame([(1, "paid", 5), (1, "paid", None), (2, "due", 3)], "k bigint, st string, amt int")
    c = {r.k: r for r in pivot_count(df, ["k"], "st", ["paid", "due", "lost"]).collect()}
    assert (c[1].paid_count, c[1].due_count, c[1].lost_count) == (2, 0, 0)
    s = {r.k: r for r in pivot_sum(df, ["k"], "st", ["paid", "due"], "amt").collect()}
    assert s[1].paid_total == 5 and s[1].due_total is None
    assert sum_columns(df, ["amt"]).first().sum_amt == 8
    assert [tuple(r) for r in value_counts(df, "st").collect()] == [("paid", 2), ("due", 1)]


def test_load_raw_tables_leaves_existing_tables(spark, sf_tiny):
    from shopworks.jobs.catalog import load_raw_tables, stage_sources
    first = {r.table_name: r for r in load_raw_tables(spark, sf_tiny).collect()}
    files = {f.removesuffix(".parquet") for f in os.listdir(sf_tiny) if f.endswith(".parquet")}
    assert set(first) == files and all(r.loaded for r in first.values())
    again = {r.table_name: r for r in load_raw_tables(spark, sf_tiny).collect()}
    assert not any(r.loaded for r in again.values())
    assert {k: r.row_count for k, r in again.items()} == {k: r.row_count for k, r in first.items()}
    views = {r.view_name: r for r in stage_sources(spark, sf_tiny).collect()}
    assert views["stg_orders"].column_count == 14 and views["stg_orders"].row_count == first["shop_orders"].row_count


def test_load_raw_tables_rejects_empty_folder(spark, tmp_path):
    import pytest
    from shopworks.jobs.catalog import load_raw_tables
    with pytest.raises(FileNotFoundError):
        load_raw_tables(spark, str(tmp_path))


def test_staging_views_see_appends(spark, sf_tiny, tmp_path):
    import os
    from shopworks.sources.raw import read_raw
    from shopworks.sources.schemas import RAW_SCHEMAS
    from shopworks.sources.staging import register_staging_views
    folder = str(tmp_path)
    for name in RAW_SCHEMAS:
        read_raw(spark, sf_tiny, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    register_staging_views(spark, folder)
    before = spark.table("stg_orders").count()
    read_raw(spark, sf_tiny, "shop_orders").limit(5).write.mode("append").parquet(
        os.path.join(folder, "shop_orders.parquet"))
    assert spark.table("stg_orders").count() == before + 5
    assert spark.table("stg_website_sessions").columns[-1] == "ip_address"


def test_optional_tables_are_staged_when_present(spark, tmp_path):
    import datetime as dt
    import os
    from decimal import Decimal
    from shopworks.sources.raw import read_raw
    from shopworks.sources.schemas import OPTIONAL_SCHEMAS, RAW_SCHEMAS
    from shopworks.sources.staging import register_staging_views
    folder = str(tmp_path)
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    # one made-up return row for the test
    row = (1, 2, 201, 3, 4, "2024-01-05", "damaged", 1, Decimal("9.99"), "approved", Decimal("0.00"))
    spark.createDataFrame([row], OPTIONAL_SCHEMAS["returns"]).write.parquet(os.path.join(folder, "returns.parquet"))
    views = register_staging_views(spark, folder, include_optional=True)
    assert "stg_returns" in views and "stg_suppliers" not in views
    assert spark.table("stg_returns").first().return_reason == "damaged"
    assert read_raw(spark, folder, "returns").schema == OPTIONAL_SCHEMAS["returns"]
    assert dt.date(2024, 1, 5).isoformat() == spark.table("stg_returns").first().return_date
