"""Catalog jobs: loading raw files as tables, staging views, row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs.common import raw
from shopworks.session import ensure_utc, warehouse_dir
from shopworks.sources.raw import list_parquet_stems, read_raw
from shopworks.sources.sinks import table_exists
from shopworks.sources.staging import STAGING_VIEWS, register_staging_views


def raw_database(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Catalog database (created if absent) and folder holding the raw tables of ``source_dir``."""
    loc = warehouse_dir(spark, source_dir) + "/raw_db"
    name = "raw_" + loc.rstrip("/").split("/")[-2]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{loc}'")
    return name, loc


def load_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each Parquet file of ``source_dir`` as a catalog table named by its stem.

    Files of tables with a declared schema are read with it, others with
    their own; all are stored as read. A table that already exists is left
    untouched. A folder without Parquet files is an error and creates nothing.
    """
    ensure_utc(spark)
    stems = list_parquet_stems(spark, source_dir)
    if not stems:
        raise FileNotFoundError(f"no Parquet files in {source_dir}")
    db, loc = raw_database(spark, source_dir)
    rows = []
    for stem in stems:
        name, path = f"{db}.{stem}", f"{loc}/{stem}"
        created = False
        if not spark.catalog.tableExists(name):
            # the data folder outlives a session's catalog: an earlier load is
            # registered again as it is; only a load that never finished is redone
            if not table_exists(spark, path):
                read_raw(spark, source_dir, stem).write.mode("overwrite").parquet(path)
                created = True
            spark.catalog.createTable(name, path=path, source="parquet")
        rows.append((stem, created, spark.table(name).count()))
    return spark.createDataFrame(rows, "table_name string, loaded boolean, row_count bigint")


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the nine staging views and report each view's columns and rows."""
    ensure_utc(spark)
    views = register_staging_views(spark, source_dir)
    parts = []
    for v in views:
        table, cols = STAGING_VIEWS[v]
        parts.append(spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(v).alias("view_name"), F.lit(table).alias("source_table"),
            F.lit(len(cols)).cast("bigint").alias("column_count"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNTED_VIEWS = ["stg_customers", "stg_orders", "stg_order_items", "stg_payments", "stg_shipping",
                 "stg_products"]


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each staged source table, stacked."""
    r = raw(spark, source_dir)
    parts = []
    for v in COUNTED_VIEWS:
        table = STAGING_VIEWS[v][0]
        parts.append(getattr(r, table).agg(F.count(F.lit(1)).alias("total_rows"))
                     .select(F.lit(v).alias("table_name"), "total_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
