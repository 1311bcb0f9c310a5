"""The nightly run: changed orders reach every published order and customer table.

The tables live side by side in one folder, together with the orders as they
stand after all runs so far. Order tables are split by month, and months
without changes are not written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopworks.jobs.common import raw
from shopworks.operators.dedupe import latest_per_key
from shopworks.operators.incremental import incremental_merge
from shopworks.plans import customers, incremental, orders, revenue
from shopworks.sources.partitioned import PartitionedTable, changed_rows, month_of
from shopworks.sources.raw import Raw
from shopworks.sources.seeds import segments
from shopworks.sources.stages import cut_lineage, temporary_stages

#: The tables kept current and their keys.
KEYS = {"orders_enriched": "order_id", "mart_orders": "order_id", "dim_customers": "customer_id",
        "monthly_revenue": "order_month", "customer_rfm": "customer_id"}
BY_MONTH = ("orders", "orders_enriched", "mart_orders")


def open_tables(spark: SparkSession, folder: str) -> dict[str, PartitionedTable]:
    """The published tables below ``folder``, and the ``orders`` behind them."""
    return {name: PartitionedTable(spark, f"{folder}/{name}", month_of("order_date") if name in BY_MONTH else None)
            for name in ("orders", *KEYS)}


def _summaries(r: Raw, current: DataFrame) -> dict[str, DataFrame]:
    """The tables that look at all orders at once."""
    enriched = customers.customers_enriched(r.shop_customers, segments(current.sparkSession))
    return {"dim_customers": customers.dim_customers(enriched, current), "monthly_revenue": revenue.monthly_revenue(current),
            "customer_rfm": customers.customer_rfm(current)}


def publish_order_tables(spark: SparkSession, folder: str, source_dir: str) -> None:
    """Build all tables below ``folder`` from the orders of ``source_dir``."""
    r, tables = raw(spark, source_dir), open_tables(spark, folder)
    tables["orders"].replace(r.shop_orders.withColumn("updated_at", F.lit(None).cast("timestamp")))
    hub = tables["orders_enriched"].replace(orders.orders_enriched(r.shop_orders, r.order_items, r.shipping, r.payments))
    tables["mart_orders"].replace(orders.mart_orders(hub))
    with temporary_stages(spark):
        for name, df in _summaries(r, r.shop_orders).items():
            tables[name].replace(df)


def count_changes(old: DataFrame, new: DataFrame, key: str) -> tuple[int, int, int]:
    """Keys only in ``new``, keys only in ``old``, and keys whose rows differ in a column that is no double."""
    compared = [f.name for f in new.schema.fields if not isinstance(f.dataType, DoubleType)]
    before, after = (df.select(F.struct(key).alias(f"{side}_key"), F.struct(*compared).alias(side)) for df, side in ((old, "old"), (new, "new")))
    both = before.join(after, F.col("old_key") == F.col("new_key"), "full_outer")
    return tuple(both.agg(F.count_if(F.col("old").isNull()), F.count_if(F.col("new").isNull()),
                          F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))).first())


def nightly_order_update(spark: SparkSession, folder: str, source_dir: str, updates: DataFrame) -> DataFrame:
    """Take a piece of the order change feed into the tables below ``folder``; one row per table says what changed.

    Of several versions of an order the latest counts, and versions older than
    the stored one change nothing, so a piece may be run again. A table whose
    key repeats is not published. If that is an order table, the stored orders
    do not move on either, and running the same piece again mends it.
    """
    r, tables = raw(spark, source_dir), open_tables(spark, folder)
    report: dict[str, tuple[int, int, int]] = {}
    refused = set()

    def accept(name: str):
        def decide(old: DataFrame, new: DataFrame) -> bool:
            if new.groupBy(KEYS[name]).count().filter("count > 1").limit(1).count():
                refused.add(name)
                return False
            report[name] = count_changes(old, new, KEYS[name])
            return any(report[name])
        return decide

    with temporary_stages(spark):
        stored = tables["orders"].read()
        known = stored.select("order_id", F.col("updated_at").alias("_stored_at"))
        newer = cut_lineage(latest_per_key(updates, ["order_id"], "updated_at").join(known, "order_id", "left")
                            .filter(F.col("_stored_at").isNull() | (F.col("updated_at") > F.col("_stored_at")))
                            .select(*stored.columns), "newer-orders")
        hub = cut_lineage(incremental.hub_rows(newer.drop("updated_at"), r.order_items, r.shipping, r.payments), "newer-hub-rows")
        for name, rows in (("orders_enriched", hub), ("mart_orders", orders.mart_orders(hub))):
            tables[name].replace_keys(changed_rows(tables[name].read(), rows), ["order_id"], accept(name))
        current = cut_lineage(incremental_merge(stored, newer, ["order_id"], check_unique=False).drop("updated_at"), "current-orders")
        for name, df in _summaries(r, current).items():
            tables[name].replace(df, accept=accept(name))
        if not refused.intersection(BY_MONTH):
            tables["orders"].replace_keys(newer, ["order_id"])
    counts = [tables[name].read().agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                                      *[F.lit(n).cast("long").alias(c) for n, c in zip(
                                          report.get(name, (0, 0, 0)), ("added_rows", "removed_rows", "changed_rows"), strict=True)])
              for name in KEYS]
    return reduce(DataFrame.unionByName, counts)
