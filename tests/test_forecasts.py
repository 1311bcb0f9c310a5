"""Forecasts against what happened after the cut-off, and without anything to learn from."""

from pyspark.sql import functions as F

from helpers import make
from shopworks.functions.columns import to_ts
from shopworks.plans.forecasts import product_demand_forecast, repurchase_prediction
from shopworks.sources.raw import Raw


def test_demand_beats_repeating_the_last_period(spark, sf_small):
    r = Raw(spark, sf_small)
    at = to_ts("order_date")
    followed = (r.order_items.distinct().join(r.shop_orders.filter((at >= "2024-12-03") & (at < "2024-12-31")), "order_id")
                .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    earlier = r.shop_orders.filter(at < "2024-12-03")
    forecast = product_demand_forecast(r.products, r.shop_orders, r.order_items)
    rows = forecast.join(followed, "product_id", "left").fillna(0, "units").collect()
    assert len(rows) == r.products.count() and all(row.forecast_units >= 0 for row in rows)
    assert sum(abs(row.forecast_units - row.units) for row in rows) <= sum(abs(row.recent_units - row.units) for row in rows)
    total = sum(row.units for row in rows)
    assert abs(sum(row.forecast_units for row in rows) - total) <= 0.3 * total
    blind = {row.product_id: row for row in product_demand_forecast(r.products, earlier, r.order_items).collect()}
    assert all(abs(blind[row.product_id].forecast_units - row.forecast_units) < 1e-6 for row in rows)


def test_units_on_the_edges_of_the_period(spark):
    days = ["2024-12-03 00:00:00", "2024-12-02 23:59:59", "2024-11-05 00:00:00", "2024-11-04 23:59:59", None]
    orders = make(spark, "shop_orders", [{"order_id": i, "order_date": d} for i, d in enumerate(days)])
    items = make(spark, "order_items", [{"order_item_id": i, "order_id": i, "product_id": 1, "quantity": 10 ** i} for i in range(5)] * 2)
    products = make(spark, "products", [{"product_id": 1}, {"product_id": 2}])
    found = {r.product_id: r.recent_units for r in product_demand_forecast(products, orders, items).collect()}
    assert found == {1: 110, 2: 0}
    nothing = product_demand_forecast(products, orders.limit(0), items).collect()
    assert [(r.recent_units, r.forecast_units) for r in nothing] == [(0, 0.0)] * 2
    assert product_demand_forecast(products.limit(0), orders, items).collect() == []


def test_repurchase_ranks_customers_who_return_higher(spark, sf_small):
    orders = Raw(spark, sf_small).shop_orders
    at = to_ts("order_date")
    later = {r[0] for r in orders.filter((at >= "2024-10-01") & (at < "2024-12-30")).select("customer_id").distinct().collect()}
    scores = {r.customer_id: r.score for r in repurchase_prediction(orders).collect()}
    came = [s for c, s in scores.items() if c in later]
    stayed_away = [s for c, s in scores.items() if c not in later]
    wins = sum((a > b) + (a == b) / 2 for a in came for b in stayed_away)
    assert wins / (len(came) * len(stayed_away)) > 0.75
    assert abs(sum(scores.values()) / len(scores) - len(came) / len(scores)) < 0.1
    blind = {r.customer_id: r.score for r in repurchase_prediction(orders.filter(at < "2024-10-01")).collect()}
    assert blind.keys() == scores.keys() and all(abs(blind[c] - scores[c]) < 1e-6 for c in scores)


def test_repurchase_without_lessons(spark):
    orders = make(spark, "shop_orders", [
        {"order_id": 1, "customer_id": 1, "order_date": "2024-09-30 10:00:00"}, {"order_id": 2, "customer_id": 2, "order_date": None},
        {"order_id": 3, "customer_id": None, "order_date": "2024-09-01 10:00:00"}, {"order_id": 4, "customer_id": 3, "order_date": "2024-10-01"}])
    assert [tuple(r) for r in repurchase_prediction(orders).collect()] == [(1, 0.5)]
    assert repurchase_prediction(orders.limit(0)).collect() == []
