"""Writing results: whole-table replacement, appends, CSV exports.

Tables are Parquet folders. A job that reads a table and writes it back
(incremental loads, change history) writes the new content once, beside the
old one, and readers turn to it when it is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shopworks.sources.files import list_children, modified_at, path_exists, remove_path
from shopworks.sources.partitioned import PartitionedTable
from shopworks.sources.stages import cut_lineage, materialize, temporary_stages

__all__ = [
    "IncompleteTableError", "append_table", "current_folder", "cut_lineage", "export_csv", "list_children", "materialize",
    "materialize_view", "partitioned_table", "path_exists", "read_table", "remove_path", "replace_table", "table_exists",
    "temporary_stages", "write_table",
]

#: Endings of the two folders that take turns in holding a replaced table.
SLOTS = ("__a", "__b")

class IncompleteTableError(RuntimeError):
    """A table's folder holds data whose write never finished."""


def table_exists(spark: SparkSession, path: str) -> bool:
    """A published table exists when a folder of it holds a commit marker, or it has a published version."""
    return any(path_exists(spark, f"{folder}/_SUCCESS") for folder in _folders(path)) or PartitionedTable(spark, path).exists()


def _folders(path: str) -> list[str]:
    path = path.rstrip("/")
    return [path, *(path + suffix for suffix in SLOTS)]


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder with the latest complete content of the table at ``path``, None if there is no plain table.

    That is ``path`` itself or one of the folders that ``replace_table`` writes
    beside it. Data without a commit marker is an error: taken for a missing
    table, it would be overwritten.
    """
    written = {folder: modified_at(spark, f"{folder}/_SUCCESS") for folder in _folders(path)}
    latest = max(written, key=written.get)
    if written[latest]:
        return latest
    if any(not name.startswith(("_", ".")) for name in list_children(spark, path)):
        raise IncompleteTableError(f"{path} holds data but no complete table: restore it or move it away")
    return None


def partitioned_table(spark: SparkSession, path: str, part: Column | None = None) -> PartitionedTable:
    """The table at ``path`` as one of which only changed parts are written; ``part`` gives a row's part.

    Content that was last written as a whole is taken in first.
    """
    table = PartitionedTable(spark, path.rstrip("/"), part)
    folder = current_folder(spark, path)
    if folder and modified_at(spark, f"{folder}/_SUCCESS") > table.published_at():
        table.replace(spark.read.parquet(folder))
    return table


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete content of the table at ``path``, or None when there is none yet."""
    folder, table = current_folder(spark, path), PartitionedTable(spark, path.rstrip("/"))
    if table.published_at() > (modified_at(spark, f"{folder}/_SUCCESS") if folder else 0):
        return table.read()
    return spark.read.parquet(folder) if folder else None


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a named view, recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the table at ``path`` and return it as written; a run that stops leaves an earlier table as it was."""
    if table_exists(df.sparkSession, path):
        return replace_table(df, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table whose new content may be computed from its old content.

    The new content is written once, to the one of two folders beside the
    table that is not current, and counts from the moment its commit marker
    appears. A run that stops before that leaves the old content current.
    """
    first, second = (path.rstrip("/") + suffix for suffix in SLOTS)
    folder = second if current_folder(df.sparkSession, path) == first else first
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` (created if absent)."""
    folder = current_folder(df.sparkSession, path) or path
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def export_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV folder, replacing an earlier export at ``path``.

    An empty input still gives a header-only file.
    """
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .csv(path))
