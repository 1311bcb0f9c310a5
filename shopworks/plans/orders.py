"""Order models: line-item and payment summaries, shipping status, the order hub.

Every summary is aggregated to one row per ``order_id`` before it meets the
order headers, so all joins of the hub are one-to-one on ``order_id``;
Spark can keep one hash partitioning on ``order_id`` through the three joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopworks.functions.columns import (classify, days_between, full_name, mean, money_sum, ratio,
                                         round_half_up, to_day, to_ts)
from shopworks.operators.basic import union_relations
from shopworks.operators.dedupe import distinct_rows

HEADER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "subtotal", "tax_amount",
                  "shipping_cost", "discount_amount", "total_amount", "currency", "payment_method"]

ORDER_STATUSES = ["pending", "shipped", "completed", "cancelled", "refunded"]
PAYMENT_METHODS = ["credit_card", "paypal", "bank_transfer", "apple_pay", "google_pay"]


def order_items_summary(items: DataFrame) -> DataFrame:
    """Per order: line count, quantity, gross and net revenue, discounts, mean unit price.

    Exact repeated lines count once.
    """
    lines = distinct_rows(items)
    summary = lines.groupBy("order_id").agg(
        F.count("order_item_id").alias("order_item_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum(F.col("unit_price") * F.col("quantity")).alias("gross_item_revenue"),
        money_sum("discount_amount").alias("total_item_discount_amount"),
        money_sum("total_price").alias("net_item_revenue"),
    )
    return summary.withColumn(
        "avg_unit_price",
        F.when(F.col("total_quantity") == 0, F.lit(None).cast("double"))
        .otherwise(ratio("gross_item_revenue", "total_quantity")))


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Per order: attempts, successes, amount paid, primary method, issue flag, status."""
    completed = F.col("status") == "completed"
    agg = payments.groupBy("order_id").agg(
        F.count("payment_id").alias("payment_count"),
        F.count_if(completed).alias("successful_payment_count"),
        F.coalesce(F.sum(F.when(completed, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
        .alias("total_paid_amount"),
        F.max("payment_method").alias("primary_payment_method"),
    )
    n, ok = F.col("payment_count"), F.col("successful_payment_count")
    return agg.select(
        "order_id", "payment_count", "successful_payment_count", "total_paid_amount",
        "primary_payment_method",
        (ok > 0).alias("has_successful_payment"),
        (n > ok).alias("has_payment_issue"),
        F.when(n == 0, "unknown").when(ok == n, "paid").when(ok > 0, "partially_paid")
        .otherwise("unpaid").alias("payment_status_summary"),
    )


def orders_with_items(orders: DataFrame, items_summary: DataFrame) -> DataFrame:
    """Order headers with their line summary and subtotal-minus-lines variance."""
    s = items_summary.select("order_id", "order_item_count", "total_quantity", "gross_item_revenue",
                             "total_item_discount_amount", "net_item_revenue",
                             F.lit(True).alias("_has"))
    j = orders.select(*HEADER_COLUMNS).join(s, "order_id", "left")
    return j.select(
        *HEADER_COLUMNS,
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_order_items"),
        "order_item_count", "total_quantity", "gross_item_revenue", "total_item_discount_amount",
        "net_item_revenue",
        (F.col("subtotal") - F.coalesce(F.col("net_item_revenue"), F.lit(0)))
        .cast("decimal(38,2)").alias("revenue_variance"),
    )


def shipping_columns() -> dict:
    """Derived shipping measures over columns ship_date, estimated/actual delivery."""
    est, act = F.col("estimated_delivery"), F.col("actual_delivery")
    return {
        "days_to_ship": days_between("order_date", "ship_date"),
        "days_late": days_between("estimated_delivery", "actual_delivery"),
        "is_late": F.coalesce(act > est, F.lit(False)),
        "is_delivered": act.isNotNull(),
        "shipping_performance_bucket": (
            F.when(F.col("ship_date").isNull(), "not_shipped")
            .when(act < est, "early").when(act == est, "on_time").when(act > est, "late")
            .otherwise("unknown")),
    }


def order_shipping_status(orders: DataFrame, shipping: DataFrame) -> DataFrame:
    """Each order with its shipment dates, lateness, delivery flags and bucket.

    Lateness compares the delivery texts (so an hour late on the same day is
    late), while ``days_late`` counts calendar days.
    """
    ship = shipping.select("order_id", "carrier", "shipping_method", "shipping_status", "ship_date",
                           "estimated_delivery", "actual_delivery")
    j = orders.select("order_id", "order_date").join(ship, "order_id", "left")
    return j.withColumns(shipping_columns()).select(
        "order_id", "order_date", "carrier", "shipping_method", "shipping_status", "ship_date",
        "estimated_delivery", "actual_delivery", "days_to_ship", "days_late", "is_late",
        "is_delivered", "shipping_performance_bucket")


ENRICHED_COLUMNS = [
    *HEADER_COLUMNS, "has_order_items", "order_item_count", "total_quantity", "gross_item_revenue",
    "net_item_revenue", "carrier", "shipping_method", "shipping_status", "days_to_ship", "days_late",
    "is_late", "is_delivered", "shipping_performance_bucket", "total_paid_amount",
    "primary_payment_method", "has_payment_issue", "payment_status_summary", "is_completed_order",
    "is_cancelled_order", "is_refunded_order", "is_paid", "order_value_tier",
]


def orders_enriched(orders: DataFrame, items: DataFrame, shipping: DataFrame,
                    payments: DataFrame) -> DataFrame:
    """The order hub: headers, line totals, shipping status and payment summary.

    One row per order row. Payment columns are all NULL for an order without
    payments (``is_paid`` included).
    """
    return order_hub(orders_with_items(orders, order_items_summary(items)), shipping, payments_by_order(payments))


def order_hub(with_items: DataFrame, shipping: DataFrame, payments_summary: DataFrame) -> DataFrame:
    """``orders_enriched`` from line and payment summaries that are already there."""
    ship = shipping.select("order_id", "carrier", "shipping_method", "shipping_status", "ship_date",
                           "estimated_delivery", "actual_delivery")
    pay = payments_summary.select(
        "order_id", "total_paid_amount", "primary_payment_method", "has_payment_issue",
        "payment_status_summary", F.col("has_successful_payment").alias("is_paid"))
    hub = with_items.join(ship, "order_id", "left").join(pay, "order_id", "left")
    status = F.col("status")
    hub = hub.withColumns(shipping_columns()).withColumns({
        "is_completed_order": F.coalesce(status == "completed", F.lit(False)),
        "is_cancelled_order": F.coalesce(status == "cancelled", F.lit(False)),
        "is_refunded_order": F.coalesce(status == "refunded", F.lit(False)),
        "order_value_tier": classify("total_amount", [50, 200], ["low", "medium", "high"]),
    })
    return hub.select(*ENRICHED_COLUMNS)


MART_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "subtotal", "tax_amount", "shipping_cost",
    "discount_amount", "total_amount", "currency", "order_item_count", "total_quantity",
    "gross_item_revenue", "net_item_revenue", "carrier", "shipping_method", "shipping_status",
    "days_to_ship", "days_late", "is_late", "shipping_performance_bucket", "total_paid_amount",
    "primary_payment_method", "payment_status_summary", "is_completed_order", "is_cancelled_order",
    "is_refunded_order", "is_paid",
]


def mart_orders(enriched: DataFrame) -> DataFrame:
    """The published order fact: the hub without its helper columns."""
    return enriched.select(*MART_ORDER_COLUMNS)


def problem_orders(enriched: DataFrame, n: int = 15) -> DataFrame:
    """First ``n`` orders (by id) with a payment issue or a late delivery."""
    flagged = enriched.filter(F.col("has_payment_issue") | F.col("is_late"))
    return (flagged.select("order_id", "status", "total_amount", "has_payment_issue",
                           "payment_status_summary", "is_late", "shipping_performance_bucket")
            .orderBy("order_id").limit(n))


def shipping_performance(shipping_status: DataFrame) -> DataFrame:
    """On-time and late delivery per carrier and shipping method.

    Undelivered shipments count as on time; lateness compares delivery texts.
    """
    s = shipping_status.filter(F.col("carrier").isNotNull())
    late = F.col("is_late")
    agg = s.groupBy("carrier", "shipping_method").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(~late).alias("on_time_count"),
        F.count_if(late).alias("late_count"),
        mean("days_to_ship").alias("_ship"),
        mean(F.when(late, F.col("days_late"))).alias("_late"),
    )
    return agg.select(
        "carrier", "shipping_method", "total_shipments", "on_time_count", "late_count",
        round_half_up(F.col("on_time_count") * 100.0 / F.col("total_shipments"), 2).alias("on_time_rate"),
        round_half_up("_ship", 2).alias("avg_days_to_ship"),
        round_half_up("_late", 2).alias("avg_days_late"),
    )


def recent_orders(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Latest ``n`` orders of known customers, with name and email."""
    c = customers.select("customer_id", full_name().alias("customer_name"), "email")
    j = orders.select("order_id", "customer_id", "order_date", "total_amount").join(c, "customer_id")
    return (j.select("order_id", "order_date", "total_amount", "customer_name", "email")
            .orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").asc()).limit(n))


def order_fulfilment(orders: DataFrame, customers: DataFrame, items: DataFrame,
                     shipping: DataFrame) -> DataFrame:
    """Per order with a customer, lines and a shipment: customer, value, carrier, delivery days."""
    value = (distinct_rows(items).groupBy("order_id")
             .agg(F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(38,2)").alias("items_value")))
    c = customers.select("customer_id", full_name().alias("customer_name"))
    s = shipping.select("order_id", "carrier", "actual_delivery")
    j = (orders.select("order_id", "customer_id", "order_date")
         .join(c, "customer_id").join(value, "order_id").join(s, "order_id"))
    return j.select("order_id", "customer_id", "customer_name", "items_value", "carrier",
                    days_between("order_date", "actual_delivery").alias("days_to_delivery"))


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with its customer's attributes (NULL when the customer is unknown)."""
    c = customers.select("customer_id", "first_name", "last_name", "email", "country",
                         "customer_segment")
    j = orders.select("order_id", "customer_id", "order_date", "status", "total_amount").join(
        c, "customer_id", "left")
    return j.select("order_id", "customer_id", "order_date", "status", "total_amount", "first_name",
                    "last_name", "email", "country", "customer_segment")


def cast_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``order_date`` as a date and ``total_amount`` as decimal(10,2).

    A date part that is not a valid date, or an amount that does not fit,
    becomes NULL.
    """
    return orders.withColumns({
        "order_date": to_day("order_date"),
        "total_amount": F.col("total_amount").try_cast("decimal(10,2)"),
    })


def payment_method_breakdown(payments: DataFrame) -> DataFrame:
    """Completed payments per customer: count, total and one count per payment method."""
    from shopworks.operators.pivots import pivot_count_columns
    done = payments.filter(F.col("status") == "completed")
    return done.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.sum("amount").cast("decimal(38,2)").alias("total_paid"),
        *pivot_count_columns("payment_method", PAYMENT_METHODS))


def payment_retry_recovery(payments: DataFrame) -> DataFrame:
    """How often a failed payment is followed by a completed one, per method of the first failure.

    Attempts of an order are ordered by (payment_date, payment_id). An order
    with a failed attempt is recovered when a completed attempt comes after
    its first failure. Per method of that first failure: orders with a
    failure, recovered orders, their ratio, and the mean number of attempts
    of those orders. Attempts are reduced per order in one grouped
    aggregation (map-side combined), then per method.
    """
    at = F.struct(F.col("payment_date"), F.col("payment_id"))
    failed, completed = F.col("status") == "failed", F.col("status") == "completed"
    per_order = payments.groupBy("order_id").agg(
        F.min(F.when(failed, at)).alias("_first_fail"),
        F.max(F.when(completed, at)).alias("_last_ok"),
        F.min_by(F.col("payment_method"), F.when(failed, at)).alias("failed_method"),
        F.count(F.lit(1)).alias("_attempts"))
    with_failure = per_order.filter(F.col("_first_fail").isNotNull())
    recovered = F.coalesce(F.col("_last_ok") > F.col("_first_fail"), F.lit(False))
    return with_failure.groupBy("failed_method").agg(
        F.count(F.lit(1)).alias("orders_with_failure"),
        F.count_if(recovered).alias("recovered_orders"),
        F.avg("_attempts").alias("avg_attempts")).select(
        "failed_method", "orders_with_failure", "recovered_orders",
        (F.col("recovered_orders") / F.col("orders_with_failure")).alias("recovery_rate"), "avg_attempts")


def order_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """All versions of every order: the row of ``orders`` first, then the change feed by ``updated_at``."""
    stacked = union_relations([
        orders.withColumns({"source_table": F.lit("shop_orders"), "changed_at": to_ts("order_date")}),
        updates.dropDuplicates().withColumns({"source_table": F.lit("order_updates"), "changed_at": F.col("updated_at")}).drop("updated_at")])
    in_time = Window.partitionBy("order_id").orderBy(F.col("source_table").desc(), "changed_at")
    return stacked.select(*orders.columns, "source_table", F.row_number().over(in_time).cast("bigint").alias("version"),
                          "changed_at", F.lag("status").over(in_time).alias("previous_status"))


def orders_with_customer_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with its customer's segment and country at the time of the order, and as they are now.

    ``history`` holds few versions per customer, so they join as one array and
    no order is repeated.
    """
    version = F.struct("valid_from", "valid_to", F.col("customer_segment").alias("segment"), "country")
    versions = history.groupBy("customer_id").agg(F.collect_list(version).alias("versions"))
    at = to_ts("order_date")
    then = F.get(F.filter("versions", lambda v: (v["valid_from"] <= at) & (v["valid_to"].isNull() | (at < v["valid_to"]))), F.lit(0))
    now = F.get(F.filter("versions", lambda v: v["valid_to"].isNull()), F.lit(0))
    return (orders.join(versions, "customer_id", "left").withColumns({"then": then, "now": now})
            .select("order_id", "customer_id", "order_date", "total_amount", F.col("then.segment").alias("segment_at_order"),
                    F.col("then.country").alias("country_at_order"), "then.valid_from",
                    F.col("now.segment").alias("current_segment"), F.col("now.country").alias("current_country")))
