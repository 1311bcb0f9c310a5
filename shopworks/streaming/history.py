"""Customer history maintained as customer extract files arrive.

Each micro-batch applies its extracts to the stored history and writes only
the buckets of customers that it holds. Applying an extract again changes
nothing, so a replayed batch is harmless, and readers always see a complete
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.jobs.history import apply_extracts
from shopworks.session import ensure_utc
from shopworks.sources.schemas import RAW_SCHEMAS
from shopworks.sources.sinks import read_table
from shopworks.streaming.common import run_to_completion

EXTRACT_SCHEMA = RAW_SCHEMAS["customer_extracts"]


def stream_customer_history(spark: SparkSession, inbox: str, history: str, checkpoint: str,
                            max_files_per_trigger: int | None = 1) -> None:
    """Apply arriving extract files (in arrival order) to the history under ``history``."""
    ensure_utc(spark)
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(inbox)

    def apply(batch: DataFrame, _: int) -> None:
        apply_extracts(spark, history, batch)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_completion(q)


def read_history(spark: SparkSession, history: str) -> DataFrame | None:
    """The history as of the latest batch, or None before the first one."""
    return read_table(spark, history)
