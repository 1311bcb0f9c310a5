"""Jobs over orders, line items, shipping and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs.common import publish, raw, table_path
from shopworks.operators.pivots import pivot_count, pivot_sum
from shopworks.plans import history
from shopworks.plans import orders as P
from shopworks.sources.raw import table_path as raw_path
from shopworks.sources.sinks import read_table
from shopworks.streaming import balances


def order_items_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-item summary per order, published as a table."""
    r = raw(spark, source_dir)
    return publish(P.order_items_summary(r.order_items), spark, source_dir, "order_items_summary")


def payments_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-attempt summary per order, published as a table."""
    r = raw(spark, source_dir)
    return publish(P.payments_by_order(r.payments), spark, source_dir, "payments_by_order")


def orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers with their line summary and revenue variance, published."""
    r = raw(spark, source_dir)
    df = P.orders_with_items(r.shop_orders, P.order_items_summary(r.order_items))
    return publish(df, spark, source_dir, "orders_with_items")


def order_shipping_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping status and lateness per order, published."""
    r = raw(spark, source_dir)
    return publish(P.order_shipping_status(r.shop_orders, r.shipping), spark, source_dir,
                   "order_shipping_status")


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    r = raw(spark, source_dir)
    return P.orders_enriched(r.shop_orders, r.order_items, r.shipping, r.payments)


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order hub, published for the marts."""
    return publish(_enriched(spark, source_dir), spark, source_dir, "orders_enriched")


def mart_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact table, published."""
    return publish(P.mart_orders(_enriched(spark, source_dir)), spark, source_dir, "mart_orders")


def problem_orders(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    """First orders with a payment issue or a late delivery."""
    return P.problem_orders(_enriched(spark, source_dir), n)


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time and late delivery per carrier and method."""
    r = raw(spark, source_dir)
    return P.shipping_performance(P.order_shipping_status(r.shop_orders, r.shipping))


def recent_orders(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Latest orders of known customers."""
    r = raw(spark, source_dir)
    return P.recent_orders(r.shop_orders, r.shop_customers, n)


def order_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer, line value, carrier and delivery days per fulfilled order."""
    r = raw(spark, source_dir)
    return P.order_fulfilment(r.shop_orders, r.shop_customers, r.order_items, r.shipping)


def orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its customer's attributes."""
    r = raw(spark, source_dir)
    return P.orders_with_customers(r.shop_orders, r.shop_customers)


def cast_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders: date order date and decimal(10,2) total."""
    return P.cast_orders(raw(spark, source_dir).shop_orders)


def payment_method_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payments per customer with one count per method, published."""
    df = P.payment_method_breakdown(raw(spark, source_dir).payments)
    return publish(df, spark, source_dir, "payment_method_breakdown")


def order_status_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per customer and status, one column per status."""
    return pivot_count(raw(spark, source_dir).shop_orders, ["customer_id"], "status", P.ORDER_STATUSES)


def payment_amount_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payment amounts per customer and method, one column per method."""
    p = raw(spark, source_dir).payments.filter(F.col("status") == "completed")
    return pivot_sum(p, ["customer_id"], "payment_method", P.PAYMENT_METHODS, "amount")


def order_status_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """One boolean flag per known status on each order."""
    from shopworks.functions.columns import status_flags
    o = raw(spark, source_dir).shop_orders.select("order_id", "status")
    return status_flags(o, "status", P.ORDER_STATUSES)


def order_item_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hashed line key from (order_id, product_id) per distinct line."""
    from shopworks.functions.columns import surrogate_key
    items = raw(spark, source_dir).order_items.dropDuplicates()
    return items.select("order_item_id", "order_id", "product_id",
                        surrogate_key(["order_id", "product_id"]).alias("line_key"))


def payment_retry_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recovery of failed payments by a later completed attempt, per method."""
    return P.payment_retry_recovery(raw(spark, source_dir).payments)


def order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and their change feed stacked into one table of versions, published."""
    r = raw(spark, source_dir)
    return publish(P.order_versions(r.shop_orders, r.order_updates), spark, source_dir, "order_versions")


def orders_with_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the segment and country that their customers had then, published."""
    r = raw(spark, source_dir)
    df = P.orders_with_customer_history(r.shop_orders, history.customer_snapshot(None, r.customer_extracts))
    return publish(df, spark, source_dir, "orders_with_customer_history")


def stream_open_balances(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders not fully paid, kept current from the order and payment files that arrived since the last run."""
    table = table_path(spark, source_dir, "open_balances")
    # as patterns, so that a raw table may be a single file: a stream takes a plain path for a folder
    orders, payments = (raw_path(source_dir, f"{{{name}}}") for name in ("shop_orders", "payments"))
    balances.stream_open_balances(spark, orders, payments, table, f"{table}_checkpoint", max_files_per_trigger)
    return read_table(spark, table)
