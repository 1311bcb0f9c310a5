"""Checks pass clean data, catch planted faults, and the build holds back writes on a failure."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from helpers import make
from shopworks.jobs import quality as JQ
from shopworks.jobs.common import table_path
from shopworks.operators.checks import (check_accepted_values, check_between, check_regex, check_relationships,
                                        check_unique, source_freshness)
from shopworks.plans import quality as Q
from shopworks.sources.raw import read_raw
from shopworks.sources.schemas import RAW_SCHEMAS
from shopworks.sources.sinks import read_table, table_exists


# Faults below (repeated keys, unknown statuses, orphans) are planted on purpose for the tests.

def test_generic_checks_fire(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "zz")], "id bigint, v string")
    assert check_unique(df, ["id"]).collect()[0].n_records == 2
    assert [r.v for r in check_accepted_values(df, "v", ["a", "b"]).collect()] == ["zz"]
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert [r.id for r in check_relationships(df, "id", parent, "id").collect()] == [3]
    assert check_regex(df, "v", "^[ab]$").count() == 1


def _clean_folder(spark, sf_small) -> str:
    """A copy of the raw tables with every declared test's faults removed."""
    out = tempfile.mkdtemp(prefix="clean-")
    t = {name: read_raw(spark, sf_small, name) for name in RAW_SCHEMAS}
    cust = t["shop_customers"].filter(F.col("customer_segment").isin("Bronze", "Silver", "Gold", "Platinum"))
    orders = (t["shop_orders"].join(cust.select("customer_id"), "customer_id", "left_semi")
              .filter(F.col("status").isin("pending", "shipped", "completed", "cancelled", "refunded")
                      & (F.col("total_amount") > 0)))
    products = t["products"].filter(F.col("status").isin("active", "discontinued", "out_of_stock"))
    items = (t["order_items"].dropDuplicates(["order_item_id"])
             .join(orders.select("order_id"), "order_id", "left_semi")
             .join(products.select("product_id"), "product_id", "left_semi"))
    # every completed order is marked paid, so only those with a completed payment are kept
    paid = t["payments"].filter(F.col("status") == "completed").select("order_id").distinct()
    orders = orders.filter(F.col("status") != "completed").unionByName(
        orders.filter(F.col("status") == "completed").join(paid, "order_id", "left_semi"))
    items = items.join(orders.select("order_id"), "order_id", "left_semi")
    payments = t["payments"].join(orders.select("order_id"), "order_id", "left_semi")
    shipping = t["shipping"].join(orders.select("order_id"), "order_id", "left_semi")
    reviews = (t["reviews"].filter(F.col("rating").between(1, 5))
               .join(cust.select("customer_id"), "customer_id", "left_semi"))
    sessions = (t["website_sessions"].dropDuplicates(["session_id"])
                .filter(F.col("source").isin("direct", "email", "facebook", "google", "instagram", "referral")
                        & F.col("device_type").isin("desktop", "mobile", "tablet")))
    clean = dict(t, shop_customers=cust, shop_orders=orders, order_items=items, payments=payments,
                 shipping=shipping, products=products, reviews=reviews, website_sessions=sessions)
    for name, df in clean.items():
        df.select(*RAW_SCHEMAS[name].fieldNames()).coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_gate_blocks_writes_on_failed_checks(spark, sf_small):
    report = JQ.quality_report(spark, sf_small)
    assert report.filter("status = 'fail'").count() > 0
    assert report.filter("check_name = 'check_revenue_variance'").first().status == "warn"
    built = JQ.build_all_marts(spark, sf_small).collect()
    assert len(built) == 22 and not any(r.written for r in built)
    assert {r.table_name: r.row_count for r in built}["orders_enriched"] == read_raw(spark, sf_small, "shop_orders").count()


def test_clean_data_passes_and_publishes(spark, sf_small):
    clean = _clean_folder(spark, sf_small)
    report = JQ.quality_report(spark, clean)
    failing = [r.check_name for r in report.collect() if r.status == "fail"]
    assert failing == []
    built = JQ.build_all_marts(spark, clean).collect()
    assert all(r.written for r in built)
    again = JQ.build_all_marts(spark, clean).collect()
    assert sorted(again) == sorted(built)


def test_source_tests_count_planted_faults(spark):
    tables = {name: make(spark, name, []) for name in Q.FIRST_COLUMNS}
    tables["shop_orders"] = make(spark, "shop_orders", [
        {"order_id": 1, "customer_id": None, "status": "Completed", "total_amount": 0},
        {"order_id": 1, "customer_id": 5, "status": "completed", "total_amount": 3}])
    tables["order_items"] = make(spark, "order_items", [{"order_item_id": 1, "order_id": 9, "product_id": 4}])
    got = {r.test_name: r.failures for r in Q.source_tests(tables).collect()}
    assert got["unique_shop_orders_order_id"] == 1
    assert got["not_null_shop_orders_customer_id"] == 1
    assert got["accepted_values_shop_orders_status"] == 1
    assert got["is_positive_shop_orders_total_amount"] == 1
    assert got["relationships_order_items_order_id"] == 1
    assert got["relationships_order_items_product_id"] == 1
    assert got["unique_payments_payment_id"] == 0


def test_failed_tables_are_not_published(spark, sf_small):
    clean = _clean_folder(spark, sf_small)
    first = {r.test_name: r for r in JQ.built_table_tests(spark, clean).collect()}
    assert len(first) == 84
    failed = {r.table_name for r in first.values() if not r.passed}
    published = {name for name in Q.BUILT_KEYS | Q.BUILT_FILLED if table_exists(spark, table_path(spark, clean, name))}
    assert {"order_items_summary", "payments_by_order", "daily_sessions"} <= published
    assert not published & failed

    # an order whose status nobody knows, made up for the test, breaks the hub and so all that is built from it
    before = read_table(spark, table_path(spark, clean, "orders_enriched")).count()
    orders = read_raw(spark, clean, "shop_orders")
    odd = orders.limit(1).withColumns({"order_id": F.lit(-5).cast("long"), "status": F.lit("lost")})
    path = os.path.join(clean, "shop_orders.parquet")
    odd.coalesce(1).write.mode("append").parquet(path)
    again = {r.test_name: r.failures for r in JQ.built_table_tests(spark, clean).collect()}
    assert again["accepted_values_orders_enriched_status"] == 1
    assert again["unique_orders_enriched_order_id"] == 0
    assert read_table(spark, table_path(spark, clean, "orders_enriched")).count() == before
    assert read_table(spark, table_path(spark, clean, "orders_with_items")).count() == before + 1
    assert read_table(spark, table_path(spark, clean, "mart_orders")).count() == before


def test_built_table_tests_count_each_fault(spark):
    customers = make(spark, "shop_customers", [{"customer_id": 1}])
    hub = spark.createDataFrame(
        [(1, 1, "completed", True, "paid"), (1, 2, "Completed", None, "paid"), (None, None, None, False, "late")],
        "order_id long, customer_id long, status string, is_completed_order boolean, payment_status_summary string"
    ).withColumns({"is_cancelled_order": F.lit(False), "is_refunded_order": F.lit(False)})
    got = {r.test_name: r.failures for r in Q.built_table_tests("orders_enriched", hub, customers).collect()}
    assert {name.replace("_orders_enriched", ""): n for name, n in got.items() if n} == {
        "unique_order_id": 1, "not_null_order_id": 1, "not_null_customer_id": 1, "not_null_status": 1,
        "not_null_is_completed_order": 1, "accepted_values_status": 1, "accepted_values_payment_status_summary": 1,
        "relationships_customer_id": 1}


def test_single_checks_fire(spark):
    one, two = spark.range(1), spark.range(2)
    assert [tuple(r) for r in Q.check_row_count_match(one, two).collect()] == [(1, 2)]
    assert Q.check_row_count_match(two, two).collect() == []
    rates = spark.createDataFrame([("a", "x", 100.0), ("b", "x", 100.5), ("c", "x", -1.0), ("d", "x", None)],
                                  "source string, device_type string, conversion_rate double")
    assert {r.source for r in Q.check_conversion_rate(rates).collect()} == {"b", "c"}
    reviews = spark.createDataFrame([(0,), (1,), (5,), (6,), (None,)], "rating long")
    assert sorted(r.rating for r in check_between(reviews, "rating", 1, 5).collect()) == [0, 6]


def test_freshness_levels(spark):
    landed = spark.createDataFrame([("2024-05-01 00:00:00",)], "t string").select(F.to_timestamp("t").alias("received_at"))
    for as_of, status in (("2024-05-01 12:00:00", "pass"), ("2024-05-01 13:00:00", "warn"), ("2024-05-03 00:00:00", "error")):
        assert source_freshness(landed, "received_at", as_of, 12, 24, "sessions").first().status == status
    assert source_freshness(landed.limit(0), "received_at", as_of, 12, 24, "sessions").first().status == "error"
