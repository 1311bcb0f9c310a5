"""Open balances kept current while orders and payments arrive.

Spark keeps running totals per order in its state, in the checkpoint folder.
Each micro-batch hands over the orders whose totals changed, complete as they
now stand, and these take the place of their earlier rows. A batch that runs
again after a failure therefore counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs.incremental import order_range
from shopworks.session import ensure_utc
from shopworks.sources.schemas import RAW_SCHEMAS
from shopworks.sources.sinks import cut_lineage, partitioned_table, temporary_stages
from shopworks.streaming.common import run_to_completion

ORDER_COLUMNS = ["customer_id", "order_date", "status", "total_amount"]


def order_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: the order itself (null until it arrives), what was paid, and failed attempts.

    Works on streams and on tables. Either side may come first.
    """
    amount, failed = F.col("amount"), F.col("status") == "failed"
    ordered = orders.select("order_id", F.struct(*ORDER_COLUMNS).alias("ordered"),
                            F.lit(None).cast("decimal(18,2)").alias("paid"), F.lit(0).alias("failed"))
    paid = payments.select("order_id", F.lit(None).cast(ordered.schema["ordered"].dataType).alias("ordered"),
                           F.when(F.col("status") == "completed", amount).alias("paid"), F.when(failed, 1).otherwise(0).alias("failed"))
    return ordered.union(paid).groupBy("order_id").agg(
        F.max("ordered").alias("ordered"), F.sum("paid").alias("paid"), F.sum("failed").alias("failed"))


def open_orders(balances: DataFrame) -> DataFrame:
    """The orders of ``order_balances`` that still have an open amount and were neither cancelled nor refunded."""
    paid = F.coalesce("paid", F.lit(0)).cast("decimal(38,2)")
    return balances.select("order_id", "ordered.*", paid.alias("paid_amount"), F.col("failed").alias("failed_attempts")).select(
        "order_id", "customer_id", "order_date", "paid_amount",
        (F.col("total_amount") - F.col("paid_amount")).cast("decimal(38,2)").alias("open_amount"), "failed_attempts",
    ).where("open_amount > 0 and coalesce(status, '') not in ('cancelled', 'refunded')")


def stream_open_balances(spark: SparkSession, orders_inbox: str, payments_inbox: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Bring the list of open orders at ``table`` up to date with the files that arrived in both inboxes."""
    ensure_utc(spark)

    def arriving(name: str, inbox: str) -> DataFrame:
        reader = spark.readStream.schema(RAW_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(inbox)

    def apply(batch: DataFrame, _: int) -> None:
        with temporary_stages(spark):
            changed = cut_lineage(batch, "balances")
            still_open = open_orders(changed)
            stored = partitioned_table(spark, table, order_range())
            parts = stored.labels(changed) if stored.exists() else None
            if parts:
                kept = stored.read(parts).join(changed.select("order_id"), "order_id", "left_anti")
                still_open = kept.unionByName(still_open)
            if parts != set():
                stored.replace(still_open, parts)

    balances = order_balances(arriving("shop_orders", orders_inbox), arriving("payments", payments_inbox))
    run_to_completion(balances.writeStream.outputMode("update").foreachBatch(apply)
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
