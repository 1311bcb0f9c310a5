"""Shared parts of the training-data operators."""

from __future__ import annotations

import gc
import sys
import time
import uuid

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.session import shared_dir

# Functions of this package travel with the jobs, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules["shopworks.llm"])

#: A word: a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def bound_batches(spark: SparkSession, megabytes: int = 8) -> None:
    """Cut the batches handed to Python by bytes, so that very long texts stay within memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def release_shuffles(spark: SparkSession, pause: float = 0.0) -> None:
    """Let Spark delete the shuffle files of finished jobs.

    It does so once the driver has collected the plans that made them, which
    otherwise may not happen before much later stages need the disk. The files
    go in the background; ``pause`` seconds, twice, leave it time for many.
    """
    for _ in range(2 if pause else 1):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(pause)


def stage_in(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written once to a new folder in the shared folder and read back; and that folder.

    Cuts the lineage: what follows neither repeats the work nor depends on
    files that only one executor holds.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/training/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    release_shuffles(spark)
    return staged, path


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` as ``stage_in`` leaves it, for a folder that stays until the shared folder is cleared."""
    return stage_in(df, name)[0]


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition that also matches nulls with each other."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def preceding_sums(df: DataFrame, group: list[str], key: str, value: str, out: str,
                   slices_log2: int = 10) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group with a smaller ``key``.

    ``key`` is a 64-bit hash. A group is cut into ranges of the key, each range
    is summed on its own and starts from the total of the ranges before it, so
    a group that holds a large share of all rows is spread over many tasks.
    Rows with equal keys follow each other in the order of their value.
    """
    part = F.shiftrightunsigned(F.col(key), 64 - slices_log2)
    rows = df.withColumn("_slice", part)
    by = [*group, "_slice"]
    ranges = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.withColumn("_slice", part).groupBy(*by).agg(F.sum(value).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(ranges), F.lit(0)))
              .select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)], "_start"))
    inside = Window.partitionBy(*by).orderBy(key, value).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    match = F.lit(True)
    for i, c in enumerate(by):
        match = match & rows[c].eqNullSafe(starts[f"_g{i}"])
    return (rows.join(starts, match, "left").withColumn(out, F.col("_start") + F.col("_inside"))
            .select(*df.columns, out))
