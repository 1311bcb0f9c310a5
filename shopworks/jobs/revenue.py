"""Revenue report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.jobs.common import publish, raw
from shopworks.plans import orders as O
from shopworks.plans import revenue as P


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly order count and revenue split by outcome, published."""
    df = P.monthly_revenue(raw(spark, source_dir).shop_orders)
    return publish(df, spark, source_dir, "monthly_revenue").orderBy("order_month")


def revenue_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders with their revenue tiers."""
    return P.revenue_tiers(raw(spark, source_dir).shop_orders)


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per customer segment, published."""
    r = raw(spark, source_dir)
    return publish(P.revenue_by_segment(r.shop_orders, r.shop_customers), spark, source_dir,
                   "revenue_by_segment")


def segment_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per segment and month."""
    r = raw(spark, source_dir)
    return P.segment_monthly_revenue(r.shop_orders, r.shop_customers)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, revenue, mean value and distinct customers."""
    return P.monthly_sales(raw(spark, source_dir).shop_orders)


def recent_daily_orders(spark: SparkSession, source_dir: str, as_of: str = "2025-01-01",
                        days: int = 30) -> DataFrame:
    """Daily orders and revenue from a look-back start onward."""
    return P.recent_daily_orders(raw(spark, source_dir).shop_orders, as_of, days)


def approx_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quick sketched order statistics."""
    return P.approx_order_stats(raw(spark, source_dir).shop_orders)


def revenue_by_period(spark: SparkSession, source_dir: str, period: str = "month") -> DataFrame:
    """Orders and revenue per period label."""
    from shopworks.functions.columns import period_label
    period_label("order_date", period)  # reject an unknown grain before reading data
    return P.revenue_by_period(raw(spark, source_dir).shop_orders, period)


def revenue_variance_diagnosis(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """Largest subtotal gaps and their diagnosis."""
    r = raw(spark, source_dir)
    return P.revenue_variance_diagnosis(
        O.orders_with_items(r.shop_orders, O.order_items_summary(r.order_items)), n)


def order_money_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of every money column of the orders."""
    return P.order_money_totals(raw(spark, source_dir).shop_orders)


def daily_order_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free daily order calendar per customer."""
    return P.daily_order_calendar(raw(spark, source_dir).shop_orders)


def coupon_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each coupon brings in, published."""
    return publish(P.coupon_performance(raw(spark, source_dir).shop_orders), spark, source_dir, "coupon_performance")


def sales_by_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and delivery time per country, published."""
    r = raw(spark, source_dir)
    return publish(P.sales_by_destination(r.shop_orders, r.shop_customers, r.shipping), spark, source_dir, "sales_by_destination")


def payment_processor_report(payments: DataFrame, spark: SparkSession, source_dir: str) -> DataFrame:
    """Processors by month from ``payments`` with amounts in whole cents, published for ``source_dir``."""
    return publish(P.payment_processor_report(payments), spark, source_dir, "payment_processor_report")
