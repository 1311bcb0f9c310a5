"""Customer models: enrichment, dimension, order sequence, RFM and rankings.

Per-customer orderings use ``sequence_within`` with the order day as the
bucket, so a customer with a very large share of all orders (a reseller
account, or the NULL-customer group) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.functions.columns import (days_between, email_domain, email_provider, full_name,
                                         mean, money_sum, round_half_up, title_case, to_day, to_ts)
from shopworks.operators.sequence import global_rank, sequence_within


def customers_enriched(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers with full name, email domain and the matched segment id.

    The segment lookup is a four-row seed, so it is broadcast.
    """
    j = customers.join(F.broadcast(segments), "customer_segment", "left")
    return j.select(
        "customer_id", "first_name", "last_name", full_name().alias("full_name"), "email",
        email_domain().alias("email_domain"), "country", "customer_segment", "segment_id",
        F.col("segment_id").isNotNull().alias("is_segment_matched"))


def customer_order_metrics(orders: DataFrame) -> DataFrame:
    """Lifetime order metrics per customer id (aggregated before any join)."""
    completed = F.col("status") == "completed"
    amount = F.when(completed, F.col("total_amount"))
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(amount).alias("_spent"),
        F.count(amount).alias("_n_completed"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def dim_customers(enriched_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer dimension: profile, segment and lifetime order metrics."""
    m = customer_order_metrics(orders)
    j = enriched_customers.join(m, "customer_id", "left")
    total = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    return j.select(
        "customer_id", "full_name", "email", "email_domain", "country", "customer_segment",
        "segment_id", total.alias("total_orders"),
        F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(38,2)").alias("total_spent"),
        "first_order_date", "last_order_date",
        F.coalesce(F.try_divide(F.col("_spent").cast("double"), F.col("_n_completed").cast("double")),
                   F.lit(0.0)).alias("average_order_value"),
        (total > 1).alias("is_repeat_customer"))


def customer_email_provider(dim: DataFrame) -> DataFrame:
    """Email provider label per customer of the dimension."""
    return dim.select("customer_id", "email", "email_domain", email_provider().alias("email_provider"))


def email_provider_counts(customers: DataFrame) -> DataFrame:
    """Customers per non-NULL email provider label."""
    labelled = customers.select(email_provider().alias("email_provider"))
    return (labelled.filter(F.col("email_provider").isNotNull()).groupBy("email_provider")
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.col("customer_count").desc(), F.col("email_provider").asc()))


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    """Each order's position in its customer's history and the lifecycle stage."""
    o = orders.select("order_id", "customer_id", "order_date", "status")
    s = sequence_within(o, ["customer_id"], ["order_date", "order_id"],
                        number="customer_order_number",
                        lag=("order_date", "previous_order_date"))
    n = F.col("customer_order_number")
    return s.select(
        "order_id", "customer_id", "order_date", "status", "customer_order_number",
        (n == 1).alias("is_first_order"), "previous_order_date",
        days_between("previous_order_date", "order_date").alias("days_since_previous_order"),
        F.when(n == 1, "new").when(n <= 3, "returning").otherwise("loyal")
        .alias("customer_lifecycle_stage"))


def repeat_customers(sequence: DataFrame) -> DataFrame:
    """Gap statistics for customers with more than one dated order."""
    agg = sequence.groupBy("customer_id").agg(
        F.count("order_date").alias("total_orders"),
        F.sum("days_since_previous_order").alias("_gap_sum"),
        F.count("days_since_previous_order").alias("_gap_n"),
        F.min("days_since_previous_order").alias("min_days_between_orders"),
        F.max("days_since_previous_order").alias("max_days_between_orders"),
        F.max("order_date").alias("last_order_date"))
    return agg.filter(F.col("total_orders") > 1).select(
        "customer_id", "total_orders",
        round_half_up(F.try_divide(F.col("_gap_sum").cast("double"), F.col("_gap_n").cast("double")), 1)
        .alias("avg_days_between_orders"),
        "min_days_between_orders", "max_days_between_orders", "last_order_date")


def customer_running_total(orders: DataFrame) -> DataFrame:
    """Running spend (equal dates share one total) and order rank per customer."""
    o = orders.select("customer_id", "order_id", "order_date", "total_amount")
    s = sequence_within(o, ["customer_id"], ["order_date", "order_id"],
                        number="order_rank", running=("total_amount", "order_date", "running_total"))
    return s.select("customer_id", "order_id", "order_date", "total_amount",
                    F.col("running_total").cast("decimal(38,2)").alias("running_total"), "order_rank")


def _quintile_bin(rank: Column, n: Column) -> Column:
    # max(1, ceil(5 (rank - 1) / (n - 1))) in integers; 1 when n = 1
    num = (rank - 1) * 5
    den = n - 1
    return F.when(den <= 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor((num + den - 1) / den).cast("int"))).cast("int")


def customer_rfm(orders: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores and a segment per customer.

    Quintiles bin each customer's exact rank (ties broken by customer id)
    into five equal-width rank ranges. ``global_rank`` computes the ranks
    without sorting all customers in one task.
    """
    done = orders.filter((F.col("status") == "completed") & F.col("customer_id").isNotNull()
                         & F.col("order_date").isNotNull())
    as_of_ts = F.lit(as_of).cast("date").cast("timestamp")
    base = done.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        F.max(to_ts("order_date")).alias("_last"))
    secs = F.unix_timestamp(as_of_ts) - F.unix_timestamp(F.col("_last"))
    base = base.withColumn("recency_days", F.floor(secs / 86400).cast("bigint"))
    ranked = base.drop("_last")
    for metric, out in (("recency_days", "_rr"), ("frequency", "_fr"), ("monetary", "_mr")):
        ranked = global_rank(ranked, [metric, "customer_id"], out)
    n = F.lit(ranked.count())
    r = (6 - _quintile_bin(F.col("_rr"), n)).cast("int")
    f = _quintile_bin(F.col("_fr"), n)
    m = _quintile_bin(F.col("_mr"), n)
    scored = ranked.select("customer_id", "recency_days", "frequency", "monetary",
                           r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.withColumn("rfm_score", total.cast("int")).withColumn(
        "segment", F.when(total >= 13, "champion").when(total >= 10, "loyal")
        .when(total >= 7, "at_risk").otherwise("lost"))


def customer_order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per customer, customers without orders included with 0."""
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    j = customers.select("customer_id", "first_name", "last_name").join(counts, "customer_id", "left")
    return j.select("customer_id", "first_name", "last_name",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_orders"))


def lapsed_customers(customers: DataFrame, orders: DataFrame, as_of: str = "2025-01-01",
                     days: int = 90) -> DataFrame:
    """Known customers whose latest order date is before ``as_of - days``."""
    as_of_d = F.lit(as_of).cast("date")
    last = orders.groupBy("customer_id").agg(F.max(to_day("order_date")).alias("last_order_date"))
    last = last.filter(F.col("last_order_date") < F.date_sub(as_of_d, days))
    j = customers.select("customer_id", "first_name", "last_name", "email").join(last, "customer_id")
    return (j.select("customer_id", "first_name", "last_name", "email", "last_order_date",
                     F.datediff(as_of_d, F.col("last_order_date")).cast("bigint")
                     .alias("days_since_last_order"))
            .orderBy(F.col("days_since_last_order").desc(), F.col("customer_id").asc()))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trimmed lower-case email, title-case names, 'unknown' for a missing country."""
    return customers.select(
        "customer_id", F.lower(F.trim(F.col("email"))).alias("email"),
        title_case("first_name").alias("first_name"), title_case("last_name").alias("last_name"),
        F.coalesce(F.col("country"), F.lit("unknown")).alias("country"), "customer_segment")


def top_customers_by_amount(orders: DataFrame, n: int = 10) -> DataFrame:
    """Customers with the highest total order amount."""
    agg = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), money_sum("total_amount").alias("total_amount"),
        mean("total_amount").alias("avg_order_value"), F.max("order_date").alias("last_order_date"))
    return agg.orderBy(F.col("total_amount").desc_nulls_last(),
                       F.col("customer_id").asc_nulls_last()).limit(n)


def top_customers_by_orders(orders: DataFrame, n: int = 5) -> DataFrame:
    """Customers with the most orders."""
    agg = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return agg.orderBy(F.col("order_count").desc(), F.col("customer_id").asc_nulls_last()).limit(n)


def top_spenders(customers: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """Named customers with the highest total spend among those who ordered."""
    agg = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), money_sum("total_amount").alias("total_spent"),
        mean("total_amount").alias("avg_order_value"))
    c = customers.select("customer_id", full_name().alias("customer_name"))
    j = c.join(agg, "customer_id")
    return (j.select("customer_id", "customer_name", "order_count", "total_spent", "avg_order_value")
            .orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()).limit(n))


def customers_by_email_pattern(customers: DataFrame, pattern: str = "%gmail.example",
                               n: int = 10) -> DataFrame:
    """First ``n`` customers by name whose email matches a SQL LIKE pattern."""
    m = customers.filter(F.col("email").like(pattern))
    return (m.select("customer_id", full_name().alias("customer_name"), "email")
            .orderBy(F.col("customer_name").asc_nulls_last(), F.col("customer_id").asc()).limit(n))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again N months later.

    Orders of every status with a known customer and order date. A
    customer's cohort is the month of their first order; for every month in
    which they order, ``months_since_first`` counts calendar months from the
    cohort month. Each (cohort, offset) row gives the customers ordering in
    that month, the cohort's size and their ratio. Orders are first reduced
    to one row per customer and month, so the joins and groupings work on
    customer-month data.
    """
    month = F.trunc(to_day("order_date"), "month")
    active = (orders.filter(F.col("customer_id").isNotNull())
              .select("customer_id", month.alias("order_month"))
              .filter(F.col("order_month").isNotNull()).distinct())
    first = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    joined = active.join(first, "customer_id")
    offset = (F.months_between("order_month", "cohort_month")).cast("int")
    per = joined.groupBy("cohort_month", offset.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = per.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since_first", "customers", "cohort_size",
                      (F.col("customers") / F.col("cohort_size")).alias("retention_rate"))


def customer_lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed revenue to date and the month of the first order of every customer."""
    done = F.col("status") == "completed"
    per_customer = orders.groupBy("customer_id").agg(
        F.date_format(F.min(to_day("order_date")), "yyyy-MM").alias("cohort_month"),
        F.count_if(done).alias("_orders"), F.sum(F.when(done, F.col("total_amount"))).alias("_revenue"))
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id", "cohort_month", F.coalesce("_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(38,2)").alias("completed_revenue"))
