"""Revenue reports over orders.

The hub's order columns are copies of the order headers, so reports that
need only header columns read the orders directly and skip the hub's joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.functions.columns import (cents_to_dollars, classify_revenue, days_between, mean, money_sum, period_label,
                                         to_day, to_ts)


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Per 'YYYY-MM' of order date: orders, gross, completed and cancelled-or-refunded revenue."""
    status, amount = F.col("status"), F.col("total_amount")
    return (orders.groupBy(F.date_format(to_day("order_date"), "yyyy-MM").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 money_sum(amount).alias("gross_revenue"),
                 F.coalesce(F.sum(F.when(status == "completed", amount)), F.lit(0))
                 .cast("decimal(38,2)").alias("completed_revenue"),
                 F.coalesce(F.sum(F.when(status.isin("cancelled", "refunded"), amount)), F.lit(0))
                 .cast("decimal(38,2)").alias("cancelled_or_refunded_revenue"),
                 mean(amount).alias("average_order_value"))
            .orderBy(F.col("order_month").asc_nulls_last()))


def revenue_tiers(orders: DataFrame) -> DataFrame:
    """Completed orders labelled under the (100, 500) and (50, 200) tier thresholds."""
    c = orders.filter(F.col("status") == "completed")
    return c.select("order_id", "customer_id", "order_date", "total_amount",
                    classify_revenue("total_amount").alias("revenue_tier"),
                    classify_revenue("total_amount", 50, 200).alias("revenue_tier_strict"))


def revenue_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per customer segment (unknown customers in the NULL group).

    Orders are first reduced to one row per customer, so the join to the
    customers and the final grouping work on customer-sized data.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s"),
        F.count("total_amount").alias("_c"))
    seg = customers.select("customer_id", "customer_segment")
    j = per_customer.join(seg, "customer_id", "left")
    agg = j.groupBy("customer_segment").agg(
        F.sum("_n").cast("bigint").alias("number_of_orders"),
        F.sum("_s").cast("decimal(38,2)").alias("total_revenue"),
        F.try_divide(F.sum("_s").cast("double"), F.sum("_c").cast("double")).alias("avg_order_value"))
    return agg


def segment_monthly_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per customer segment and first day of the order month."""
    seg = customers.select("customer_id", "customer_segment")
    o = orders.select("customer_id", F.trunc(to_day("order_date"), "month").alias("order_month"),
                      "total_amount")
    # pre-aggregate per (customer, month) before the join: the join and the
    # final grouping then see at most one row per customer-month
    pre = o.groupBy("customer_id", "order_month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s"),
        F.count("total_amount").alias("_c"))
    j = pre.join(seg, "customer_id", "left")
    return j.groupBy("customer_segment", "order_month").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        F.sum("_s").cast("decimal(38,2)").alias("revenue"),
        F.try_divide(F.sum("_s").cast("double"), F.sum("_c").cast("double")).alias("avg_order_value"))


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Per first day of month: orders, revenue, mean value and exact distinct customers."""
    month = F.trunc(to_day("order_date"), "month")
    return (orders.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        money_sum("total_amount").alias("total_revenue"),
        mean("total_amount").alias("avg_order_value"),
        F.countDistinct("customer_id").alias("unique_customers"))
        .orderBy(F.col("month").asc_nulls_last()))


def recent_daily_orders(orders: DataFrame, as_of: str = "2025-01-01", days: int = 30) -> DataFrame:
    """Daily orders and revenue from ``as_of - days`` onward (no upper bound)."""
    day = to_day("order_date")
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    return (orders.filter(day >= start).groupBy(day.alias("order_day"))
            .agg(F.count(F.lit(1)).alias("daily_orders"),
                 money_sum("total_amount").alias("daily_revenue"))
            .orderBy("order_day"))


def approx_order_stats(orders: DataFrame) -> DataFrame:
    """Exact order count; sketched distinct customers, median and p95 of order total."""
    amount = F.col("total_amount").cast("double")
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.approx_count_distinct("customer_id", 0.01).alias("unique_customers"),
        F.percentile_approx(amount, 0.5, 10000).alias("median_order_value"),
        F.percentile_approx(amount, 0.95, 10000).alias("p95_order_value"),
    )


def revenue_by_period(orders: DataFrame, period: str = "month") -> DataFrame:
    """Orders and revenue per period label (day, week, month, quarter or year)."""
    label = period_label(to_day("order_date"), period)
    return orders.groupBy(label.alias("period_label")).agg(
        F.count(F.lit(1)).alias("order_count"), money_sum("total_amount").alias("revenue"))


def revenue_variance_diagnosis(with_items: DataFrame, n: int = 20) -> DataFrame:
    """Largest subtotal-versus-lines gaps above 0.05 and whether the discount explains them."""
    v = with_items.filter(F.col("has_order_items")).withColumn(
        "variance", (F.col("subtotal") - F.col("net_item_revenue")).cast("decimal(38,2)"))
    v = v.filter(F.abs("variance") > F.lit(0.05))
    diag = F.when(F.abs(F.col("variance") - F.col("discount_amount")) < F.lit(0.05),
                  "Discount Discrepancy").otherwise("Other Issue")
    return (v.select("order_id", "subtotal", "net_item_revenue", "discount_amount", "variance",
                     diag.alias("diagnosis"))
            .orderBy(F.abs("variance").desc(), F.col("order_id").asc()).limit(n))


def order_money_totals(orders: DataFrame) -> DataFrame:
    """Exact sum of every money column in one row."""
    from shopworks.operators.pivots import sum_columns
    return sum_columns(orders, ["subtotal", "tax_amount", "shipping_cost", "discount_amount",
                                "total_amount"])


def daily_order_calendar(orders: DataFrame) -> DataFrame:
    """Per customer, every day from first to last order date with that day's orders and revenue."""
    from shopworks.operators.calendar import date_spine
    dated = orders.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", to_day("order_date").alias("d"), "total_amount").filter(F.col("d").isNotNull())
    per_day = dated.groupBy("customer_id", F.col("d").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_r"))
    spine = date_spine(dated, ["customer_id"], "d")
    j = spine.join(per_day, ["customer_id", "calendar_date"], "left")
    return j.select("customer_id", "calendar_date",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.col("_r"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def _completed(amount: Column, status: str = "completed") -> Column:
    return F.coalesce(F.sum(F.when(F.col("status") == status, amount)), F.lit(0)).cast("decimal(38,2)")


def coupon_performance(orders: DataFrame) -> DataFrame:
    """Orders, customers, revenue and discount per coupon; orders without one are a row of their own.

    A coupon brings a new customer if it was used on the customer's first dated order.
    """
    first = (orders.filter(F.col("customer_id").isNotNull() & to_ts("order_date").isNotNull()).groupBy("customer_id")
             .agg(F.min(F.struct(to_ts("order_date"), "order_id", "coupon_code"))["coupon_code"].alias("_coupon"))
             .groupBy("_coupon").agg(F.count("*").alias("_new")))
    used = orders.groupBy("coupon_code").agg(
        F.count("*").alias("order_count"), F.count_distinct("customer_id").alias("customer_count"),
        _completed(F.col("total_amount")).alias("completed_revenue"), money_sum("discount_amount").alias("discount_total"),
        mean("total_amount").alias("average_order_value"))
    return used.join(first, used.coupon_code.eqNullSafe(first["_coupon"]), "left").select(
        "coupon_code", "order_count", "customer_count", F.coalesce("_new", F.lit(0)).cast("bigint").alias("new_customers"),
        "completed_revenue", "discount_total", "average_order_value")


def sales_by_destination(orders: DataFrame, customers: DataFrame, shipping: DataFrame) -> DataFrame:
    """Orders, completed revenue and delivery time per country of the ordering customer."""
    country = F.regexp_replace(F.lower("country"), r"^\s+|\s+$", "")
    days = days_between("order_date", "actual_delivery")
    return (orders.join(customers.select("customer_id", country.alias("country")), "customer_id", "left")
            .join(shipping.select("order_id", "actual_delivery"), "order_id", "left")
            .groupBy("country").agg(F.count("*").alias("order_count"), _completed(F.col("total_amount")).alias("completed_revenue"),
                                    F.count(days).alias("delivered_orders"), mean(days).alias("avg_delivery_days")))


def payment_processor_report(payments: DataFrame) -> DataFrame:
    """Attempts, failures and money moved per month, processor and currency, from amounts in whole cents."""
    amount = cents_to_dollars("amount")
    failed = F.count_if(F.col("status") == "failed")
    return (payments.groupBy(F.date_format(to_day("payment_date"), "yyyy-MM").alias("payment_month"), "payment_processor", "currency")
            .agg(F.count("*").alias("attempts"), failed.alias("failed_attempts"), (100 * failed / F.count("*")).alias("failure_rate"),
                 _completed(amount).alias("settled_amount"), _completed(amount, "refunded").alias("refunded_amount")))
