"""Declared data tests over the raw tables and the report that gates publishing.

All counts are computed by Spark; each table is scanned once for its
row-level tests (one aggregation of ``count_if`` expressions), once per
uniqueness test and once per relationship test (an anti join against the
parent's distinct keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.operators.checks import Contract, check_contract, check_relationships, check_unique
from shopworks.plans.orders import ORDER_STATUSES
from shopworks.plans.products import REVIEW_TIERS

FIRST_COLUMNS = {
    "shop_customers": "customer_id", "shop_orders": "order_id", "order_items": "order_item_id",
    "payments": "payment_id", "shipping": "order_id", "products": "product_id",
    "categories": "category_id", "reviews": "review_id", "website_sessions": "session_id",
}
EXTRA_NOT_NULL = [("shop_orders", "customer_id"), ("order_items", "order_id"), ("payments", "order_id")]
# accepted values of the declared tests, per (table, column)
ACCEPTED_VALUES = {
    ("shop_orders", "status"): ORDER_STATUSES,
    ("payments", "status"): ["completed", "pending", "failed", "refunded"],
    ("shipping", "shipping_status"): ["pending", "shipped", "in_transit", "delivered", "returned"],
    ("products", "status"): ["active", "discontinued", "out_of_stock"],
    ("shop_customers", "customer_segment"): ["Bronze", "Silver", "Gold", "Platinum"],
    ("reviews", "rating"): [1, 2, 3, 4, 5],
    ("website_sessions", "source"): ["direct", "email", "facebook", "google", "instagram", "referral"],
    ("website_sessions", "device_type"): ["desktop", "mobile", "tablet"],
}
RELATIONSHIPS = [
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipping", "order_id", "shop_orders", "order_id"),
    ("reviews", "customer_id", "shop_customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
]
POSITIVE = [("shop_orders", "total_amount")]

TEST_SCHEMA = "test_name string, table_name string, column_name string, failures bigint"


def _row(name: str, table: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(name).alias("test_name"), F.lit(table).alias("table_name"),
                           F.lit(column).alias("column_name"),
                           F.col("failures").cast("bigint").alias("failures"))


def source_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared generic test with its failure count and pass flag."""
    row_tests: dict[str, list[tuple[str, str, object]]] = {}
    for t, c in FIRST_COLUMNS.items():
        row_tests.setdefault(t, []).append((f"not_null_{t}_{c}", c, F.col(c).isNull()))
    for t, c in EXTRA_NOT_NULL:
        row_tests.setdefault(t, []).append((f"not_null_{t}_{c}", c, F.col(c).isNull()))
    for (t, c), values in ACCEPTED_VALUES.items():
        row_tests.setdefault(t, []).append(
            (f"accepted_values_{t}_{c}", c, F.col(c).isNotNull() & ~F.col(c).isin(*values)))
    for t, c in POSITIVE:
        row_tests.setdefault(t, []).append((f"is_positive_{t}_{c}", c, F.col(c) <= 0))

    parts: list[DataFrame] = []
    for t, tests in row_tests.items():
        # one pass per table: group on the first column (for uniqueness) while
        # counting the row-level tests per group, then add the groups up
        key = FIRST_COLUMNS[t]
        per_key = tables[t].groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(tests)])
        counts = per_key.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("_dups"),
            *[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(len(tests))])
        named = [*tests, (f"unique_{t}_{key}", key, None)]
        cols = [f"_c{i}" for i in range(len(tests))] + ["_dups"]
        stack = ", ".join(f"'{name}', '{t}', '{c}', {col}" for (name, c, _), col in zip(named, cols))
        parts.append(counts.selectExpr(
            f"stack({len(named)}, {stack}) as (test_name, table_name, column_name, failures)"))
    for child, c, parent, field_name in RELATIONSHIPS:
        orphans = check_relationships(tables[child].select(c), c, tables[parent], field_name)
        parts.append(_row(f"relationships_{child}_{c}", child, c,
                          orphans.agg(F.count(F.lit(1)).alias("failures"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0)


# tests of the built tables: columns that identify a row (unique and filled) ...
BUILT_KEYS = {
    "order_items_summary": ["order_id"], "payments_by_order": ["order_id"], "orders_with_items": ["order_id"],
    "order_shipping_status": ["order_id"], "orders_enriched": ["order_id"], "customer_order_sequence": ["order_id"],
    "revenue_tiers": ["order_id"], "mart_orders": ["order_id"], "customers_enriched": ["customer_id", "email"],
    "dim_customers": ["customer_id", "email"], "customer_rfm": ["customer_id"], "repeat_customers": ["customer_id"],
    "payment_method_breakdown": ["customer_id"], "product_review_summary": ["product_id"],
    "daily_sessions": ["session_day"], "monthly_revenue": ["order_month"],
}
# ... other columns that must be filled ...
BUILT_FILLED = {
    "orders_with_items": ["customer_id"], "mart_orders": ["customer_id"],
    "orders_enriched": ["customer_id", "status", "is_completed_order", "is_cancelled_order", "is_refunded_order"],
    "customer_order_sequence": ["customer_id", "customer_order_number", "is_first_order"],
    "shipping_performance": ["carrier", "on_time_rate"],
    "product_review_summary": ["avg_rating", "review_tier"],
    "customer_rfm": ["frequency", "recency_days", "rfm_score", "segment"],
    "daily_sessions": ["sessions", "conversions", "conversion_rate", "unique_sources"],
    "channel_performance": ["conversion_rate", "source", "device_type", "channel_quality"],
    "revenue_tiers": ["revenue_tier", "revenue_tier_strict"],
}
# ... amounts above zero ...
BUILT_POSITIVE = {
    "revenue_tiers": ["total_amount"], "channel_performance": ["conversion_rate"],
    "customer_rfm": ["monetary", "recency_days", "rfm_score"],
}
# ... accepted values ...
PAYMENT_SUMMARIES = ["paid", "partially_paid", "unpaid", "unknown"]
REVENUE_TIERS = ["low", "medium", "high"]
BUILT_VALUES = {
    "orders_enriched": {"status": ORDER_STATUSES, "payment_status_summary": PAYMENT_SUMMARIES},
    "mart_orders": {"status": ORDER_STATUSES},
    "payments_by_order": {"payment_status_summary": PAYMENT_SUMMARIES},
    "order_shipping_status": {"shipping_performance_bucket": ["not_shipped", "early", "on_time", "late", "unknown"]},
    "dim_customers": {"customer_segment": ACCEPTED_VALUES["shop_customers", "customer_segment"]},
    "channel_performance": {"source": ACCEPTED_VALUES["website_sessions", "source"],
                            "device_type": ACCEPTED_VALUES["website_sessions", "device_type"],
                            "channel_quality": ["high_performing", "average", "low_performing"]},
    "revenue_tiers": {"revenue_tier": REVENUE_TIERS, "revenue_tier_strict": REVENUE_TIERS},
    "customer_rfm": {"segment": ["champion", "loyal", "at_risk", "lost"]},
    "product_review_summary": {"review_tier": list(REVIEW_TIERS)},
}
# ... and tables whose customers must be known
BUILT_WITH_CUSTOMERS = ["orders_enriched", "mart_orders"]


def built_table_tests(name: str, table: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per declared test of the built table ``name``, like ``source_tests``.

    The tests of single rows share one pass; each key takes one grouping.
    """
    rows = [("not_null", c, F.col(c).isNull()) for c in BUILT_KEYS.get(name, []) + BUILT_FILLED.get(name, [])]
    rows += [("is_positive", c, F.col(c) <= 0) for c in BUILT_POSITIVE.get(name, [])]
    rows += [("accepted_values", c, ~F.col(c).isin(*values)) for c, values in BUILT_VALUES.get(name, {}).items()]
    counts = table.agg(*[F.count_if(broken).alias(f"_c{i}") for i, (_, _, broken) in enumerate(rows)])
    stack = ", ".join(f"'{kind}_{name}_{c}', '{name}', '{c}', _c{i}" for i, (kind, c, _) in enumerate(rows))
    out = counts.selectExpr(f"stack({len(rows)}, {stack}) as (test_name, table_name, column_name, failures)")
    found = [("unique", c, check_unique(table.filter(F.col(c).isNotNull()), [c])) for c in BUILT_KEYS.get(name, [])]
    if name in BUILT_WITH_CUSTOMERS:
        found.append(("relationships", "customer_id",
                      check_relationships(table.select("customer_id"), "customer_id", customers, "customer_id")))
    for kind, c, broken in found:
        out = out.unionByName(_row(f"{kind}_{name}_{c}", name, c, broken.agg(F.count(F.lit(1)).alias("failures"))))
    return out.withColumn("passed", F.col("failures") == 0)


def check_completed_orders_paid(mart: DataFrame) -> DataFrame:
    """Completed orders marked as not paid (orders without payments have NULL and pass)."""
    return (mart.filter(F.col("is_completed_order") & (F.col("is_paid") == F.lit(False)))
            .select("order_id", "status", "total_amount", "payment_status_summary"))


def check_revenue_variance(with_items: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Orders with lines whose subtotal differs from the line total by more than ``tolerance``."""
    v = with_items.filter(F.col("has_order_items")).withColumn(
        "variance", (F.col("subtotal") - F.col("net_item_revenue")).cast("decimal(38,2)"))
    return (v.filter(F.abs("variance") > F.lit(tolerance))
            .select("order_id", "subtotal", "net_item_revenue", "variance"))


def check_row_count_match(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row with both counts when they differ; none when equal."""
    lc = left.agg(F.count(F.lit(1)).alias("left_count"))
    rc = right.agg(F.count(F.lit(1)).alias("right_count"))
    # both sides are single-row aggregates, so the cross join pairs two rows
    return lc.crossJoin(rc).filter(F.col("left_count") != F.col("right_count"))


def check_conversion_rate(channels: DataFrame) -> DataFrame:
    """Channel rows whose conversion rate is outside 0..100."""
    r = F.col("conversion_rate")
    return channels.filter((r < 0) | (r > 100)).select("source", "device_type", "conversion_rate")


ORDERS_CONTRACT = Contract(
    columns={"order_id": "bigint", "customer_id": "bigint", "order_date": "string",
             "status": "string", "total_amount": "decimal(18,2)"},
    not_null=["customer_id", "order_date"],
    unique=[],
    primary_key=["order_id"],
    checks={"total_amount": "total_amount >= 0"},
)


def check_orders_contract(orders: DataFrame, contract: Contract = ORDERS_CONTRACT) -> DataFrame:
    """Broken rules of the orders table's contract."""
    return check_contract(orders, contract)


SINGULAR_SEVERITY = {
    "check_completed_orders_paid": "error",
    "check_revenue_variance": "warn",
    "check_row_count_match": "error",
    "check_conversion_rate": "error",
}


def quality_report(tests: DataFrame, singular: dict[str, DataFrame]) -> DataFrame:
    """One row per check: severity, failures and pass / warn / fail."""
    rows = tests.select(F.col("test_name").alias("check_name"), F.lit("error").alias("severity"),
                        "failures")
    for name, df in singular.items():
        rows = rows.unionByName(df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), F.lit(SINGULAR_SEVERITY[name]).alias("severity"),
            F.col("failures").cast("bigint").alias("failures")))
    return rows.withColumn(
        "status", F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == "warn", "warn").otherwise("fail"))


def gate_passed(report: DataFrame) -> bool:
    """True when no check of the (small, one row per check) report has status 'fail'."""
    return report.filter(F.col("status") == "fail").limit(1).count() == 0
