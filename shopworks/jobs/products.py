"""Product jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.jobs.common import publish, raw
from shopworks.plans import forecasts
from shopworks.plans import products as P
from shopworks.sources.sinks import temporary_stages


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with category names, published."""
    r = raw(spark, source_dir)
    return publish(P.dim_products(r.products, r.categories), spark, source_dir, "dim_products")


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per product, published."""
    r = raw(spark, source_dir)
    df = P.product_performance(r.order_items, P.dim_products(r.products, r.categories))
    return publish(df, spark, source_dir, "product_performance")


def product_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating summary and tier per reviewed product, published."""
    r = raw(spark, source_dir)
    return publish(P.product_review_summary(r.reviews, r.products), spark, source_dir,
                   "product_review_summary")


def top_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Products with the highest line revenue."""
    r = raw(spark, source_dir)
    return P.top_products(r.products, r.order_items, n)


def products_above_price(spark: SparkSession, source_dir: str, price: float = 50) -> DataFrame:
    """Products above a price, most expensive first."""
    return P.products_above_price(raw(spark, source_dir).products, price)


def category_monthly_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rating statistics per product category."""
    r = raw(spark, source_dir)
    return P.category_monthly_ratings(r.reviews, P.dim_products(r.products, r.categories))


def product_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate per product and category, published."""
    r = raw(spark, source_dir)
    return publish(P.product_return_rate(r.products, r.categories, r.order_items, r.returns), spark, source_dir,
                   "product_return_rate")


def inventory_reorder_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to reorder per product and warehouse, published."""
    r = raw(spark, source_dir)
    return publish(P.inventory_reorder_plan(r.inventory, r.products, r.suppliers), spark, source_dir,
                   "inventory_reorder_plan")


def monthly_category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly margin per product category, published."""
    r = raw(spark, source_dir)
    df = P.monthly_category_margin(r.shop_orders, r.order_items, r.products, r.categories, r.returns)
    return publish(df, spark, source_dir, "monthly_category_margin")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two products are bought in the same order."""
    r = raw(spark, source_dir)
    return P.products_bought_together(r.order_items, r.products)


def category_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per category with all its subcategories, published."""
    r = raw(spark, source_dir)
    with temporary_stages(spark):
        df = P.category_sales_rollup(r.categories, r.products, r.order_items)
        return publish(df, spark, source_dir, "category_sales_rollup")


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, returns and ratings per supplier, published."""
    r = raw(spark, source_dir)
    df = P.supplier_scorecard(r.suppliers, r.products, r.order_items, r.returns, r.reviews)
    return publish(df, spark, source_dir, "supplier_scorecard")


def review_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that mark the bad reviews of each category, published."""
    r = raw(spark, source_dir)
    return publish(P.review_complaint_words(r.reviews, r.products), spark, source_dir, "review_complaint_words")


def product_demand_forecast(spark: SparkSession, source_dir: str, cut_off: str = "2024-12-03 00:00:00") -> DataFrame:
    """Units of each product expected in the 28 days from the cut-off, published."""
    r = raw(spark, source_dir)
    df = forecasts.product_demand_forecast(r.products, r.shop_orders, r.order_items, cut_off)
    return publish(df, spark, source_dir, "product_demand_forecast")
