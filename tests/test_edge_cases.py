"""Hand-made rows for the tricky rules of the order, customer and traffic models."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import make
from shopworks.functions.columns import classify_revenue, email_provider, period_label, surrogate_key
from shopworks.plans import customers as C
from shopworks.plans import orders as O
from shopworks.plans import products as PR
from shopworks.plans import quality as Q
from shopworks.plans import revenue as R
from shopworks.plans import traffic as T
from shopworks.sources.seeds import segments


# Every customer, email, order and amount below is made up for the tests.

def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_customers_enriched_keeps_unmatched(spark):
    cust = make(spark, "shop_customers", [
        {"customer_id": 1, "first_name": "Ann", "last_name": None, "email": "abc", "customer_segment": "enterprise"},
        {"customer_id": 2, "first_name": "Bo", "last_name": "Li", "email": "b@x@y", "customer_segment": "Gold"},
        {"customer_id": 3, "first_name": "Cy", "last_name": "Ng", "email": None, "customer_segment": "gold"},
    ])
    out = by_key(C.customers_enriched(cust, segments(spark)), "customer_id")
    assert out[1]["full_name"] is None and out[1]["email_domain"] == ""
    assert out[1]["segment_id"] is None and out[1]["is_segment_matched"] is False
    assert out[2]["full_name"] == "Bo Li" and out[2]["email_domain"] == "x" and out[2]["segment_id"] == 3
    assert out[3]["email_domain"] is None and out[3]["is_segment_matched"] is False


def test_items_summary_zero_quantity_and_repeats(spark):
    items = make(spark, "order_items", [
        {"order_item_id": 101, "order_id": 1, "quantity": 1, "unit_price": 5, "total_price": 5},
        {"order_item_id": 102, "order_id": 1, "quantity": -1, "unit_price": 5, "total_price": -5},
        # exact repeat: counted once
        {"order_item_id": 201, "order_id": 2, "quantity": 2, "unit_price": 3, "total_price": 6},
        {"order_item_id": 201, "order_id": 2, "quantity": 2, "unit_price": 3, "total_price": 6},
    ])
    out = by_key(O.order_items_summary(items), "order_id")
    assert out[1]["total_quantity"] == 0 and out[1]["avg_unit_price"] is None
    assert out[2]["order_item_count"] == 1 and out[2]["net_item_revenue"] == Decimal("6.00")


def test_variance_without_items_and_tolerance(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "subtotal": 40, "discount_amount": 0, "tax_amount": 0},
        {"order_id": 2, "subtotal": "10.05", "discount_amount": 0, "tax_amount": 0},
        {"order_id": 3, "subtotal": "10.06", "discount_amount": 0, "tax_amount": 0},
    ])
    items = make(spark, "order_items", [
        {"order_item_id": 201, "order_id": 2, "quantity": 1, "total_price": 10},
        {"order_item_id": 301, "order_id": 3, "quantity": 1, "total_price": 10},
    ])
    wi = O.orders_with_items(orders, O.order_items_summary(items))
    rows = by_key(wi, "order_id")
    assert rows[1]["revenue_variance"] == Decimal("40.00") and rows[1]["has_order_items"] is False
    flagged = [r.order_id for r in Q.check_revenue_variance(wi).collect()]
    assert flagged == [3]


def test_shipping_status_text_lateness(spark):
    orders = make(spark, "shop_orders", [{"order_id": i, "order_date": "2024-01-01 09:00:00"} for i in (1, 2, 3)])
    ship = make(spark, "shipping", [
        {"order_id": 1, "carrier": "UPS", "ship_date": "2024-01-02 08:00:00",
         "estimated_delivery": "2024-01-05 10:00:00", "actual_delivery": "2024-01-05 11:00:00"},
        {"order_id": 3, "carrier": "UPS", "ship_date": "2024-01-02 08:00:00",
         "estimated_delivery": "2024-01-05 10:00:00", "actual_delivery": None},
    ])
    st = O.order_shipping_status(orders, ship)
    rows = by_key(st, "order_id")
    assert rows[1]["is_late"] is True and rows[1]["days_late"] == 0
    assert rows[1]["shipping_performance_bucket"] == "late" and rows[1]["days_to_ship"] == 1
    assert rows[2]["shipping_performance_bucket"] == "not_shipped" and rows[2]["is_late"] is False
    assert rows[3]["shipping_performance_bucket"] == "unknown" and rows[3]["is_delivered"] is False
    perf = O.shipping_performance(st).collect()
    assert len(perf) == 1 and perf[0].total_shipments == 2 and perf[0].on_time_count == 1


def test_payments_failed_then_completed(spark):
    pays = make(spark, "payments", [
        {"payment_id": 1, "order_id": 1, "payment_method": "paypal", "amount": 30, "status": "failed"},
        {"payment_id": 2, "order_id": 1, "payment_method": "credit_card", "amount": 30, "status": "completed"},
        {"payment_id": None, "order_id": 2, "payment_method": "paypal", "amount": 5, "status": "pending"},
    ])
    rows = by_key(O.payments_by_order(pays), "order_id")
    r = rows[1]
    assert r["total_paid_amount"] == Decimal("30.00") and r["primary_payment_method"] == "paypal"
    assert r["payment_status_summary"] == "partially_paid"
    assert r["has_successful_payment"] and r["has_payment_issue"]
    assert rows[2]["payment_count"] == 0 and rows[2]["payment_status_summary"] == "unknown"


def test_completed_order_without_payment_is_not_reported(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "status": "completed", "total_amount": 10},
        {"order_id": 2, "status": "completed", "total_amount": 10},
    ])
    pays = make(spark, "payments", [{"payment_id": 9, "order_id": 2, "status": "failed", "amount": 10}])
    hub = O.orders_enriched(orders, make(spark, "order_items", []), make(spark, "shipping", []), pays)
    rows = by_key(hub, "order_id")
    assert rows[1]["is_paid"] is None and rows[2]["is_paid"] is False
    assert [r.order_id for r in Q.check_completed_orders_paid(O.mart_orders(hub)).collect()] == [2]


def test_dim_customers_defaults(spark):
    cust = make(spark, "shop_customers", [{"customer_id": 1, "first_name": "A"},
                                          {"customer_id": 2, "first_name": "B"}])
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "customer_id": 2, "status": "cancelled", "total_amount": 5, "order_date": "2024-01-01"},
        {"order_id": 2, "customer_id": 2, "status": "cancelled", "total_amount": 5, "order_date": "2024-01-02"},
    ])
    rows = by_key(C.dim_customers(C.customers_enriched(cust, segments(spark)), orders), "customer_id")
    assert rows[1]["total_orders"] == 0 and rows[1]["total_spent"] == 0 and rows[1]["first_order_date"] is None
    assert rows[1]["average_order_value"] == 0.0 and rows[1]["is_repeat_customer"] is False
    assert rows[2]["is_repeat_customer"] is True and rows[2]["total_spent"] == 0


def test_leap_day_month_and_periods(spark):
    orders = make(spark, "shop_orders", [{"order_id": 1, "order_date": "2024-02-29 10:00:00", "total_amount": 1}])
    assert R.monthly_revenue(orders).collect()[0].order_month == "2024-02"
    days = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 1, 1),), (dt.date(2024, 12, 31),)], "d date")
    weeks = [r[0] for r in days.select(period_label("d", "week")).collect()]
    assert weeks == ["2023-W00", "2024-W01", "2024-W53"]
    labels = [r[0] for r in days.select(period_label("d", "quarter")).collect()]
    assert labels == ["Q1-2023", "Q1-2024", "Q4-2024"]
    with pytest.raises(ValueError):
        period_label("d", "fortnight")


def test_revenue_bands(spark):
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in ["99.99", "100", "499.99", "500", None]],
                               "x decimal(18,2)")
    assert [r[0] for r in df.select(classify_revenue("x")).collect()] == ["low", "medium", "medium", "high", "high"]


def test_unknown_products_form_one_group(spark):
    items = make(spark, "order_items", [
        {"order_item_id": 1, "order_id": 1, "product_id": 998, "quantity": 1, "total_price": 1},
        {"order_item_id": 2, "order_id": 1, "product_id": 999, "quantity": 2, "total_price": 2},
        {"order_item_id": 3, "order_id": 1, "product_id": 1, "quantity": 3, "total_price": 3},
    ])
    prods = make(spark, "products", [{"product_id": 1, "product_name": "P", "category_id": 5}])
    cats = make(spark, "categories", [{"category_id": 5, "category_name": "C"}])
    rows = by_key(PR.product_performance(items, PR.dim_products(prods, cats)), "product_id")
    assert rows[None]["total_quantity_sold"] == 3 and rows[1]["category_name"] == "C"


def test_channel_quality_labels(spark):
    rows = []
    for src, n, conv in (("email", 10, 1), ("google", 20, 1), ("direct", 5, 0)):
        for i in range(n):
            rows.append({"session_id": f"{src}{i}", "source": src, "device_type": "mobile",
                         "session_date": "2024-01-01 10:00:00", "converted": i < conv, "is_bounce": False,
                         "session_duration_seconds": 10})
    rows.append({"session_id": "x", "source": None, "device_type": "mobile", "session_date": "2024-01-01",
                 "is_bounce": False, "session_duration_seconds": 1})
    out = by_key(T.channel_performance(make(spark, "website_sessions", rows)), "source")
    assert set(out) == {"email", "google", "direct"}
    assert out["email"]["channel_quality"] == "high_performing"
    assert out["google"]["channel_quality"] == "average"
    assert out["direct"]["channel_quality"] == "low_performing"


def test_same_date_orders_share_running_total(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 2, "customer_id": 1, "order_date": "2024-01-01 10:00:00", "total_amount": 20},
        {"order_id": 1, "customer_id": 1, "order_date": "2024-01-01 10:00:00", "total_amount": 10},
    ])
    rt = by_key(C.customer_running_total(orders), "order_id")
    assert rt[1]["order_rank"] == 1 and rt[2]["order_rank"] == 2
    assert rt[1]["running_total"] == rt[2]["running_total"] == Decimal("30.00")
    seq = by_key(C.customer_order_sequence(orders), "order_id")
    assert seq[2]["days_since_previous_order"] == 0 and seq[1]["is_first_order"] is True


def test_rfm_quintiles_of_ties_and_recency(spark):
    rows = [{"order_id": i, "customer_id": i, "status": "completed", "total_amount": 10,
             "order_date": "2024-12-31 12:00:00"} for i in range(1, 8)]
    out = C.customer_rfm(make(spark, "shop_orders", rows), as_of="2025-01-01")
    got = {r.customer_id: r for r in out.collect()}
    assert [got[i].f_score for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]
    assert all(r.recency_days == 0 for r in got.values())


def test_email_provider_labels(spark):
    df = spark.createDataFrame([("a@notgmail.org",), ("a@GMAIL.com",), ("a@",), ("abc",), (None,), ("",)], "email string")
    assert [r[0] for r in df.select(email_provider()).collect()] == [
        "Gmail", "Other", "Other", "Unknown", None, "Unknown"]


def test_positive_check_rejects_zero(spark):
    from shopworks.operators.checks import check_positive
    df = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "x int")
    assert sorted(r.x for r in check_positive(df, "x").collect()) == [-1, 0]


def test_unsold_product_ranks_last(spark):
    prods = make(spark, "products", [{"product_id": 1, "product_name": "A"}, {"product_id": 2, "product_name": "B"}])
    items = make(spark, "order_items", [{"order_item_id": 1, "order_id": 1, "product_id": 2, "quantity": 1,
                                         "total_price": 1}])
    rows = PR.top_products(prods, items).collect()
    assert [r.product_id for r in rows] == [2, 1]
    assert rows[1].times_ordered == 0 and rows[1].total_revenue is None


def test_clean_customers_is_idempotent(spark):
    cust = make(spark, "shop_customers", [
        {"customer_id": 1, "first_name": "élodie  mARIE", "last_name": None, "email": "  Mixed@Case.COM ", "country": None},
    ])
    once = C.clean_customers(cust)
    r = once.collect()[0]
    assert r.email == "mixed@case.com" and r.first_name == "Élodie  Marie" and r.country == "unknown"
    twice = C.clean_customers(once.select("customer_id", "first_name", "last_name", "email", "country",
                                          "customer_segment"))
    assert twice.collect() == once.collect()


def test_surrogate_key_format(spark):
    import hashlib
    df = spark.createDataFrame([(5, 12), (None, 12)], "order_id bigint, product_id bigint")
    keys = [r[0] for r in df.select(surrogate_key(["order_id", "product_id"])).collect()]
    assert keys[0] == hashlib.md5(b"1:5|2:12").hexdigest()
    assert keys[1] == hashlib.md5(b"~|2:12").hexdigest()


def test_daily_calendar_has_no_gaps(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "customer_id": 1, "order_date": "2024-01-01 10:00:00", "total_amount": 5},
        {"order_id": 2, "customer_id": 1, "order_date": "2024-01-04 10:00:00", "total_amount": None},
    ])
    rows = R.daily_order_calendar(orders).orderBy("calendar_date").collect()
    assert [r.orders for r in rows] == [1, 0, 0, 1]
    assert [r.revenue for r in rows] == [Decimal("5.00"), 0, 0, 0]


def test_contract_rules(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "customer_id": None, "order_date": "2024-01-01", "total_amount": -1},
        {"order_id": 1, "customer_id": 3, "order_date": None, "total_amount": None},
        {"order_id": None, "customer_id": 3, "order_date": "2024-01-01", "total_amount": 1},
    ])
    got = {(r.rule, r.column_name): r.failures for r in Q.check_orders_contract(orders).collect()}
    assert got == {("not_null", "customer_id"): 1, ("not_null", "order_date"): 1, ("check", "total_amount"): 1,
                   ("primary_key", "order_id"): 2}
    renamed = orders.withColumnRenamed("status", "state").withColumn("total_amount", F.col("total_amount").cast("double"))
    got = {(r.rule, r.column_name) for r in Q.check_orders_contract(renamed).collect()}
    assert ("missing_column", "status") in got and ("type", "total_amount") in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_order_stats_within_stated_error(spark, data_root, folder):
    import os
    from shopworks.sources.raw import read_raw
    orders = read_raw(spark, os.path.join(data_root, folder), "shop_orders")
    got = R.approx_order_stats(orders).first()
    assert got.total_orders == orders.count()
    exact = orders.select("customer_id").distinct().filter("customer_id IS NOT NULL").count()
    assert abs(got.unique_customers - exact) <= 0.05 * exact
    totals = sorted(float(r[0]) for r in orders.filter("total_amount IS NOT NULL").select("total_amount").collect())
    n = len(totals)
    for value, q in ((got.median_order_value, 0.5), (got.p95_order_value, 0.95)):
        # some rank holding this value lies within 1% of the row count of the exact rank
        ranks = [i for i, t in enumerate(totals, start=1) if t == value]
        assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n
