"""Erasing the personal data of customers from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.operators.basic import update_where
from shopworks.sources.sinks import cut_lineage, read_table, replace_table, temporary_stages

#: Columns with personal data, by table.
PERSONAL = {
    "shop_customers": ["first_name", "last_name", "email", "phone"],
    "customer_extracts": ["first_name", "last_name", "email"],
    "website_sessions": ["ip_address"],
}


def departed_customers(extracts: DataFrame) -> DataFrame:
    """Ids of customers who are missing from the latest extract."""
    last_seen = extracts.groupBy("customer_id").agg(F.max("extract_date").alias("last_seen"))
    latest = extracts.agg(F.max("extract_date")).first()[0]
    return last_seen.filter(F.col("last_seen") < F.lit(latest)).select("customer_id")


def mark_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``rows`` with ``_gone``: true where the customer is one of ``customers`` (distinct ids), else null.

    Rows without a customer stay out of the join, which would bring them all
    together in one task.
    """
    known = rows.filter("customer_id is not null").join(customers.withColumn("_gone", F.lit(True)), "customer_id", "left")
    return known.unionByName(rows.filter("customer_id is null").withColumn("_gone", F.lit(None).cast("boolean")))


def erase_customers(spark: SparkSession, folder: str, customer_ids: DataFrame | None = None) -> DataFrame:
    """Clear the personal columns of these customers in the tables below ``folder``; count what was erased and what remains.

    By default those go who are missing from the latest customer extract. Rows
    without a customer stay as they are.
    """
    ids = departed_customers(read_table(spark, f"{folder}/customer_extracts")) if customer_ids is None else customer_ids
    reports = []
    with temporary_stages(spark):
        gone = cut_lineage(ids.select("customer_id").dropna().distinct(), "departed")
        for table, columns in PERSONAL.items():
            rows = read_table(spark, f"{folder}/{table}")
            marked = mark_customers(rows, gone)
            erased = marked.agg(*[F.count(F.when(F.col("_gone"), F.col(c))).alias(c) for c in columns]).first()
            new = replace_table(update_where(marked, "_gone", dict.fromkeys(columns)).select(*rows.columns), f"{folder}/{table}")
            reports.append(new.agg(*[F.count(c).alias(c) for c in columns]).select(F.explode(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(erased[c]).cast("bigint").alias("erased_values"),
                         F.col(c).alias("remaining_values")) for c in columns])).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, reports)
