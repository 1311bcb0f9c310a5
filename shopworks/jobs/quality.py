"""Data-quality jobs and the gated build of all marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs.common import publish, raw, table_path
from shopworks.operators.checks import check_between, check_column_type, check_regex, source_freshness
from shopworks.plans import customers as C
from shopworks.plans import orders as O
from shopworks.plans import products as PR
from shopworks.plans import quality as Q
from shopworks.plans import revenue as R
from shopworks.plans import traffic as T
from shopworks.sources.seeds import segments
from shopworks.sources.sinks import cut_lineage, temporary_stages, write_table

TESTED_TABLES = ["shop_customers", "shop_orders", "order_items", "payments", "shipping", "products",
                 "categories", "reviews", "website_sessions"]

EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"

# text date columns and the form each must parse as
DATE_COLUMNS = [
    ("shop_orders", "order_date", "timestamp"), ("payments", "payment_date", "timestamp"),
    ("shipping", "ship_date", "timestamp"), ("shipping", "estimated_delivery", "timestamp"),
    ("shipping", "actual_delivery", "timestamp"), ("website_sessions", "session_date", "timestamp"),
    ("reviews", "review_date", "date"), ("products", "created_date", "date"),
]


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    r = raw(spark, source_dir)
    return {t: getattr(r, t) for t in TESTED_TABLES}


def source_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared generic tests on the raw tables with failure counts."""
    return Q.source_tests(_tables(spark, source_dir))


def _singular_checks(spark: SparkSession, source_dir: str,
                     enriched: DataFrame | None = None) -> dict[str, DataFrame]:
    r = raw(spark, source_dir)
    if enriched is None:
        enriched = O.orders_enriched(r.shop_orders, r.order_items, r.shipping, r.payments)
    return {
        "check_completed_orders_paid": Q.check_completed_orders_paid(O.mart_orders(enriched)),
        # the hub carries the subtotal and the line summary the variance check needs
        "check_revenue_variance": Q.check_revenue_variance(enriched),
        "check_row_count_match": Q.check_row_count_match(r.shop_orders, O.mart_orders(enriched)),
        "check_conversion_rate": Q.check_conversion_rate(T.channel_performance(r.website_sessions)),
    }


def _quality_report(spark: SparkSession, source_dir: str,
                        enriched: DataFrame | None = None) -> DataFrame:
    return Q.quality_report(Q.source_tests(_tables(spark, source_dir)),
                            _singular_checks(spark, source_dir, enriched))


def quality_report(spark: SparkSession, source_dir: str, enriched: DataFrame | None = None) -> DataFrame:
    """Every data test with pass / warn / fail, published as a table."""
    with temporary_stages(spark):
        if enriched is None:
            # the order hub, written once for the checks that read it twice
            r = raw(spark, source_dir)
            enriched = cut_lineage(O.orders_enriched(r.shop_orders, r.order_items, r.shipping, r.payments), "hub")
        return publish(_quality_report(spark, source_dir, enriched), spark, source_dir, "quality_report")


def check_completed_orders_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders marked as not paid."""
    return _singular_checks(spark, source_dir)["check_completed_orders_paid"]


def check_revenue_variance(spark: SparkSession, source_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Orders whose subtotal differs from their line total (warning severity)."""
    r = raw(spark, source_dir)
    with_items = O.orders_with_items(r.shop_orders, O.order_items_summary(r.order_items))
    return Q.check_revenue_variance(with_items, tolerance)


def check_row_count_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count versus order fact count; a row only when they differ."""
    return _singular_checks(spark, source_dir)["check_row_count_match"]


def check_conversion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel rows with a conversion rate outside 0..100."""
    return _singular_checks(spark, source_dir)["check_conversion_rate"]


def check_review_rating_range(spark: SparkSession, source_dir: str, min_value: int | None = 1,
                              max_value: int | None = 5) -> DataFrame:
    """Reviews whose rating is outside the inclusive range."""
    reviews = raw(spark, source_dir).reviews
    return check_between(reviews, "rating", min_value, max_value).select("review_id", "product_id", "rating")


def check_email_format(spark: SparkSession, source_dir: str, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Customer emails that do not match the address pattern."""
    customers = raw(spark, source_dir).shop_customers
    return check_regex(customers, "email", pattern).select("customer_id", "email")


def check_date_columns_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text date values that are not valid ISO dates or timestamps."""
    r = raw(spark, source_dir)
    out = None
    for table, column, kind in DATE_COLUMNS:
        bad = check_column_type(getattr(r, table).select(column), column, kind).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).alias("value"))
        out = bad if out is None else out.unionByName(bad)
    return out


def check_orders_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken rules of the orders contract."""
    return Q.check_orders_contract(raw(spark, source_dir).shop_orders)


def session_source_freshness(spark: SparkSession, source_dir: str,
                             as_of: str = "2025-01-01 00:00:00", warn_after: float = 12,
                             error_after: float = 24) -> DataFrame:
    """Age of the newest landed session and pass / warn / error."""
    return source_freshness(raw(spark, source_dir).website_sessions, "received_at", as_of,
                            warn_after, error_after, "website_sessions")


MART_BUILD_ORDER = [
    "order_items_summary", "payments_by_order", "orders_with_items", "order_shipping_status",
    "orders_enriched", "customers_enriched", "dim_customers", "dim_products",
    "customer_order_sequence", "mart_orders", "monthly_revenue", "revenue_tiers",
    "revenue_by_segment", "product_performance", "shipping_performance", "repeat_customers",
    "daily_sessions", "channel_performance", "customer_rfm", "customer_email_provider",
    "payment_method_breakdown", "product_review_summary",
]


# marts that others read and that are more than a selection of columns: computed once
STAGED_MARTS = {"order_items_summary", "payments_by_order", "orders_enriched", "order_shipping_status",
                "dim_customers", "customer_order_sequence"}


def _mart_builders(r, spark):
    """Per mart, the marts it is built from and the function that builds it from them."""
    return {
        "order_items_summary": ([], lambda: O.order_items_summary(r.order_items)),
        "payments_by_order": ([], lambda: O.payments_by_order(r.payments)),
        "orders_with_items": (["order_items_summary"], lambda items: O.orders_with_items(r.shop_orders, items)),
        "order_shipping_status": ([], lambda: O.order_shipping_status(r.shop_orders, r.shipping)),
        "orders_enriched": (["orders_with_items", "payments_by_order"],
                            lambda with_items, paid: O.order_hub(with_items, r.shipping, paid)),
        "customers_enriched": ([], lambda: C.customers_enriched(r.shop_customers, segments(spark))),
        "dim_customers": (["customers_enriched"], lambda customers: C.dim_customers(customers, r.shop_orders)),
        "dim_products": ([], lambda: PR.dim_products(r.products, r.categories)),
        "customer_order_sequence": ([], lambda: C.customer_order_sequence(r.shop_orders)),
        "mart_orders": (["orders_enriched"], O.mart_orders),
        "monthly_revenue": (["orders_enriched"], R.monthly_revenue),
        "revenue_tiers": (["orders_enriched"], R.revenue_tiers),
        "revenue_by_segment": (["mart_orders"], lambda orders: R.revenue_by_segment(orders, r.shop_customers)),
        "product_performance": (["dim_products"], lambda products: PR.product_performance(r.order_items, products)),
        "shipping_performance": (["order_shipping_status"], O.shipping_performance),
        "repeat_customers": (["customer_order_sequence"], C.repeat_customers),
        "daily_sessions": ([], lambda: T.daily_sessions(r.website_sessions)),
        "channel_performance": ([], lambda: T.channel_performance(r.website_sessions)),
        "customer_rfm": (["orders_enriched"], C.customer_rfm),
        "customer_email_provider": (["dim_customers"], C.customer_email_provider),
        "payment_method_breakdown": ([], lambda: O.payment_method_breakdown(r.payments)),
        "product_review_summary": ([], lambda: PR.product_review_summary(r.reviews, r.products)),
    }


def build_all_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every mart in dependency order behind the quality gate.

    The order hub and what it is built from are computed once and shared by
    the checks and the marts. The quality report is computed (and published)
    first. If no check has status 'fail', each mart is written in order and
    later marts read the written tables of earlier ones. Otherwise nothing is
    published; each mart's row count is still reported, with the marts that
    others read staged once in the shared folder (and removed afterwards).
    Rerunning rewrites the same tables.
    """
    builders = _mart_builders(raw(spark, source_dir), spark)
    built: dict[str, DataFrame] = {}
    rows = []

    def build(name: str) -> DataFrame:
        inputs, function = builders[name]
        return function(*[built[i] for i in inputs])

    with temporary_stages(spark):
        for name in ("order_items_summary", "payments_by_order", "orders_with_items", "orders_enriched"):
            built[name] = cut_lineage(build(name), name) if name in STAGED_MARTS else build(name)
        passed = Q.gate_passed(quality_report(spark, source_dir, built["orders_enriched"]))
        for name in MART_BUILD_ORDER:
            df = built[name] if name in built else build(name)
            if passed:
                df = write_table(df, table_path(spark, source_dir, name))
            elif name in STAGED_MARTS and name not in built:
                df = cut_lineage(df, name)
            built[name] = df
            rows.append((name, df.count(), passed))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, written boolean")


def built_table_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test every built table that has declared tests, and publish those that pass.

    All tables are built aside and tested before any is published. One that
    fails is not published, nor is any table built from it, so their earlier
    versions stay. One row per test.
    """
    r = raw(spark, source_dir)
    builders = _mart_builders(r, spark)
    tested = [name for name in MART_BUILD_ORDER if name in Q.BUILT_KEYS | Q.BUILT_FILLED]
    built: dict[str, DataFrame] = {}
    with temporary_stages(spark):
        for name in tested:
            inputs, function = builders[name]
            built[name] = cut_lineage(function(*[built[i] for i in inputs]), name)
        # one row per test
        results = reduce(DataFrame.unionByName, [
            Q.built_table_tests(name, built[name], r.shop_customers) for name in tested]).collect()
        held_back = {t.table_name for t in results if not t.passed}
        for name in tested:
            if held_back.intersection(builders[name][0]):
                held_back.add(name)
            if name not in held_back:
                write_table(built[name], table_path(spark, source_dir, name))
    return spark.createDataFrame(results, Q.TEST_SCHEMA + ", passed boolean")
