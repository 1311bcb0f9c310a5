"""Plan shape: no Python evaluation, filters and projections reach the scans,
and per-customer orderings never gather all orders into one partition."""

from __future__ import annotations

from shopworks.plans import customers as C
from shopworks.plans import orders as O
from shopworks.plans import products as PR
from shopworks.plans import revenue as R
from shopworks.plans import traffic as T
from shopworks.plans import weather as W
from shopworks.sources.raw import Raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_model_plans(spark, sf_small):
    r = Raw(spark, sf_small)
    frames = [
        O.orders_enriched(r.shop_orders, r.order_items, r.shipping, r.payments),
        C.customer_order_sequence(r.shop_orders),
        C.customer_running_total(r.shop_orders),
        C.clean_customers(r.shop_customers),
        PR.product_performance(r.order_items, PR.dim_products(r.products, r.categories)),
        T.daily_sessions(r.website_sessions),
        T.channel_performance(r.website_sessions),
        W.parse_daily(r.weather_responses, W.dim_location(W.parse_locations(r.weather_responses)[0]))[0],
    ]
    for df in frames:
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    r = Raw(spark, sf_small)
    tiers = plan(R.revenue_tiers(r.shop_orders))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in tiers
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:string,status:string," \
           "total_amount:decimal(18" in tiers
    above = plan(PR.products_above_price(r.products))
    assert "GreaterThan(price,50" in above
    monthly = plan(R.monthly_revenue(r.shop_orders))
    assert "ReadSchema: struct<order_date:string,status:string,total_amount:decimal(18,2)>" in monthly


def test_customer_orderings_are_partitioned(spark, sf_small):
    r = Raw(spark, sf_small)
    for df in (C.customer_order_sequence(r.shop_orders), C.customer_running_total(r.shop_orders)):
        text = plan(df)
        assert "SinglePartition" not in text
        assert "Window" in text
