"""Reading raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.sources.schemas import OPTIONAL_SCHEMAS, RAW_SCHEMAS
from shopworks.sources.sinks import list_children


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, read lazily with its declared schema.

    The scan is columnar: later projections and filters reach the Parquet
    reader (column pruning, pushed filters).
    """
    schema = RAW_SCHEMAS.get(name) or OPTIONAL_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


class Raw:
    """Lazy accessor for the raw tables of one folder: ``Raw(spark, d).shop_orders``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.source_dir, name)
        return self._cache[name]


def list_parquet_stems(spark: SparkSession, source_dir: str) -> list[str]:
    """File stems of the ``*.parquet`` entries of a folder on any file system Spark reads."""
    return sorted(name.removesuffix(".parquet") for name in list_children(spark, source_dir)
                  if name.endswith(".parquet"))
