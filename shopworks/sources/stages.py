"""Intermediate results written once to the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shopworks.session import scratch_dir
from shopworks.sources.files import remove_path

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def materialize(df: DataFrame, name: str = "stage") -> tuple[DataFrame, str]:
    """Write ``df`` once to a new folder in the shared checkpoint folder and read it back.

    The result no longer depends on ``df``'s inputs (its lineage is cut), is
    computed exactly once, and survives the loss of any executor. Returns the
    re-read frame and the folder, which the caller may remove when done.
    """
    spark = df.sparkSession
    folder = scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(folder + "/data")
    # the schema is known, so no file is opened to find it
    return spark.read.schema(df.schema).parquet(folder + "/data"), folder


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The copy stays until that folder is cleared, or until the end of a
    ``temporary_stages`` block.
    """
    staged, folder = materialize(df, name)
    folders = _temporary.get()
    if folders is not None:
        folders.append(folder)
    return staged


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the copies that ``cut_lineage`` makes inside the block when it ends.

    For jobs that write their result before the block ends.
    """
    folders: list[str] = []
    outer = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for folder in folders:
            remove_path(spark, folder)
