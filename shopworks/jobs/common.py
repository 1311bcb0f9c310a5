"""Shared plumbing of the jobs: raw tables and the publishing location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.session import ensure_utc, warehouse_dir
from shopworks.sources.raw import Raw
from shopworks.sources.sinks import write_table


def raw(spark: SparkSession, source_dir: str) -> Raw:
    ensure_utc(spark)
    return Raw(spark, source_dir)


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, source_dir)}/{name}"


def publish(df: DataFrame, spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of the warehouse for ``source_dir``; return it as written."""
    return write_table(df, table_path(spark, source_dir, name))
