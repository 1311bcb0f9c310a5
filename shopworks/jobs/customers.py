"""Customer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.jobs.common import publish, raw
from shopworks.plans import customers as P
from shopworks.plans import forecasts, households
from shopworks.sources.seeds import segments
from shopworks.sources.sinks import temporary_stages


def customers_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with full name, email domain and segment id, published."""
    df = P.customers_enriched(raw(spark, source_dir).shop_customers, segments(spark))
    return publish(df, spark, source_dir, "customers_enriched")


def _dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    r = raw(spark, source_dir)
    return P.dim_customers(P.customers_enriched(r.shop_customers, segments(spark)), r.shop_orders)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, published."""
    return publish(_dim_customers(spark, source_dir), spark, source_dir, "dim_customers")


def customer_email_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email provider label per customer, published."""
    df = P.customer_email_provider(_dim_customers(spark, source_dir))
    return publish(df, spark, source_dir, "customer_email_provider")


def email_provider_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per email provider label."""
    return P.email_provider_counts(raw(spark, source_dir).shop_customers)


def customer_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order sequence and lifecycle stage per order, published."""
    with temporary_stages(spark):
        df = P.customer_order_sequence(raw(spark, source_dir).shop_orders)
        return publish(df, spark, source_dir, "customer_order_sequence")


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-gap statistics of repeat customers, published."""
    with temporary_stages(spark):
        df = P.repeat_customers(P.customer_order_sequence(raw(spark, source_dir).shop_orders))
        return publish(df, spark, source_dir, "repeat_customers")


def customer_rfm(spark: SparkSession, source_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """RFM quintile scores and segments, published."""
    with temporary_stages(spark):
        df = P.customer_rfm(raw(spark, source_dir).shop_orders, as_of)
        return publish(df, spark, source_dir, "customer_rfm")


def customer_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running spend and order rank per customer order."""
    return P.customer_running_total(raw(spark, source_dir).shop_orders)


def customer_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per customer, zero included."""
    r = raw(spark, source_dir)
    return P.customer_order_counts(r.shop_customers, r.shop_orders)


def lapsed_customers(spark: SparkSession, source_dir: str, as_of: str = "2025-01-01",
                     days: int = 90) -> DataFrame:
    """Customers whose last order is older than the cut-off."""
    r = raw(spark, source_dir)
    return P.lapsed_customers(r.shop_customers, r.shop_orders, as_of, days)


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised customer contact fields."""
    return P.clean_customers(raw(spark, source_dir).shop_customers)


def top_customers_by_amount(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Customers with the highest order amount."""
    return P.top_customers_by_amount(raw(spark, source_dir).shop_orders, n)


def top_customers_by_orders(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Customers with the most orders."""
    return P.top_customers_by_orders(raw(spark, source_dir).shop_orders, n)


def top_spenders(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Named customers with the highest spend."""
    r = raw(spark, source_dir)
    return P.top_spenders(r.shop_customers, r.shop_orders, n)


def customers_by_email_pattern(spark: SparkSession, source_dir: str, pattern: str = "%gmail.example",
                               n: int = 10) -> DataFrame:
    """First customers by name whose email matches a LIKE pattern."""
    return P.customers_by_email_pattern(raw(spark, source_dir).shop_customers, pattern, n)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort retention of ordering customers."""
    return P.cohort_retention(raw(spark, source_dir).shop_orders)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue and cohort month per customer, published."""
    r = raw(spark, source_dir)
    return publish(P.customer_lifetime_value(r.shop_customers, r.shop_orders), spark, source_dir,
                   "customer_lifetime_value")


def customer_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who share a phone number or email, grouped into households, published."""
    r = raw(spark, source_dir)
    with temporary_stages(spark):
        df = households.customer_households(r.shop_customers, r.shop_orders)
        return publish(df, spark, source_dir, "customer_households")


def repurchase_prediction(spark: SparkSession, source_dir: str, cut_off: str = "2024-10-01 00:00:00") -> DataFrame:
    """How likely each customer is to order within 90 days of the cut-off, published."""
    df = forecasts.repurchase_prediction(raw(spark, source_dir).shop_orders, cut_off)
    return publish(df, spark, source_dir, "repurchase_prediction")
