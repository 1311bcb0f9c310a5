"""Streaming session jobs: landing files once, and the daily report with late data.

Both read a folder into which Parquet files of session rows arrive, with
the declared schema, and write through ``foreachBatch``. Each micro-batch
writes to a folder named by its batch id with overwrite, so a batch that is
replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.functions.columns import to_day, to_ts
from shopworks.plans.traffic import DAILY_COLUMNS, daily_sessions
from shopworks.sources.schemas import RAW_SCHEMAS
from shopworks.session import ensure_utc
from shopworks.sources.sinks import path_exists
from shopworks.streaming.common import committed_versions, drop_superseded, run_to_completion

SESSION_SCHEMA = RAW_SCHEMAS["website_sessions"]


def session_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The arriving session files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(SESSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def _schema_matches(spark: SparkSession, path: str) -> bool:
    """True when the file's own (footer) schema has exactly the declared columns and types.

    A file that cannot be read raises: the micro-batch fails and is tried again.
    """
    found = spark.read.parquet(path).schema
    want = {f.name: f.dataType.simpleString() for f in SESSION_SCHEMA.fields}
    have = {f.name: f.dataType.simpleString() for f in found.fields}
    return want == have


def land_sessions(spark: SparkSession, inbox: str, table: str, checkpoint: str,
                  quarantine: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Land every new file of ``inbox`` once into ``table`` (one folder per micro-batch).

    The stream tracks which files arrived (it reads only their paths). Each
    micro-batch checks every new file's own (footer) schema against the
    declared one and reads the matching files with the declared schema;
    files that differ are not landed and their paths go to ``quarantine``
    (by default a folder beside the table). A file that cannot be read stops
    the job, and the next run tries its micro-batch again.
    Runs until the files present now are processed (``availableNow``);
    progress is kept in ``checkpoint``.
    """
    ensure_utc(spark)
    quarantine = quarantine or table.rstrip("/") + "_rejected"
    arrivals = session_stream(spark, inbox, max_files_per_trigger).select(
        F.col("_metadata.file_path").alias("_file"))

    def land(batch: DataFrame, batch_id: int) -> None:
        # only the list of this batch's files comes to the driver
        files = sorted(r[0] for r in batch.distinct().collect())
        good = [f for f in files if _schema_matches(spark, f)]
        bad = [f for f in files if f not in good]
        if good:
            rows = spark.read.schema(SESSION_SCHEMA).parquet(*good)
        else:
            rows = spark.createDataFrame([], SESSION_SCHEMA)
        rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        if bad:
            spark.createDataFrame([(f, "schema mismatch") for f in bad], "file string, reason string") \
                .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    q = (arrivals.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_completion(q)


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed session rows (13 declared columns)."""
    return spark.read.schema(SESSION_SCHEMA).parquet(table).select(*SESSION_SCHEMA.fieldNames())


def _parse_lateness(lateness: str) -> int:
    """Seconds in a bound such as '7 days' or '12 hours'."""
    amount, unit = lateness.split()
    scale = {"day": 86400, "days": 86400, "hour": 3600, "hours": 3600, "minute": 60, "minutes": 60}
    return int(float(amount) * scale[unit])


def stream_daily_sessions(spark: SparkSession, inbox: str, target: str, store: str, checkpoint: str,
                          lateness: str = "7 days", max_files_per_trigger: int | None = None) -> None:
    """Keep the daily sessions report at ``target`` current from the session stream.

    Event-time watermark: before each micro-batch, the watermark is the
    greatest session time of all earlier micro-batches minus ``lateness``;
    rows older than it are dropped as too late. (The running maximum is kept
    per micro-batch under ``store/_progress``, so a replayed batch sees the
    same watermark.) Accepted rows are kept in ``store``, partitioned by day
    and batch; each micro-batch recomputes only the days it touched, from
    those days' folders, counting each session id once. The report itself is
    one row per day, so each micro-batch writes it whole as version
    ``v=<batch id>`` (the previous version with the touched days replaced);
    readers take the latest complete version.
    """
    ensure_utc(spark)
    delay = _parse_lateness(lateness)
    progress = f"{store}/_progress"
    s = session_stream(spark, inbox, max_files_per_trigger)
    s = (s.withColumn("session_ts", to_ts("session_date"))
         .withColumn("session_day", to_day("session_date"))
         .select("session_id", "session_date", "session_day", "session_ts", "converted", "source"))

    written: list[int] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        seen = None
        if path_exists(spark, progress):
            seen = (spark.read.parquet(progress).filter(F.col("batch_id") < batch_id)
                    .agg(F.max("max_ts")).first()[0])
        batch = batch.persist()
        kept = batch
        if seen is not None:
            watermark = F.lit(seen).cast("timestamp") - F.expr(f"INTERVAL {delay} SECONDS")
            kept = batch.filter(F.col("session_ts").isNull() | (F.col("session_ts") >= watermark))
        # store layout session_day=<d>/batch_id=<k>: a replayed batch overwrites
        # only its own partitions, and a day is read back from its own folder
        (kept.drop("session_ts").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("session_day", "batch_id")
         .parquet(store))
        newest_in_batch = batch.agg(F.max("session_ts")).first()[0]
        # only days that received accepted rows change (each was just written)
        days = [r[0] for r in kept.select("session_day").distinct().collect()]
        batch.unpersist()
        newest = max([t for t in (seen, newest_in_batch) if t is not None], default=None)
        (spark.createDataFrame([(batch_id, newest)], "batch_id bigint, max_ts timestamp")
         .write.mode("overwrite").parquet(f"{progress}/batch_id={batch_id}"))
        paths = [f"{store}/session_day={d.isoformat() if d else '__HIVE_DEFAULT_PARTITION__'}"
                 for d in days]
        earlier = [v for v in committed_versions(spark, target) if v < batch_id]
        previous = spark.read.parquet(f"{target}/v={earlier[-1]}") if earlier else None
        if paths:
            rows = spark.read.option("basePath", store).parquet(*paths)
            fresh = daily_sessions(rows.select("session_id", "session_date", "converted", "source"))
            report = fresh
            if previous is not None:
                days = fresh.select(F.col("session_day").alias("_day"))
                report = previous.join(days, previous["session_day"].eqNullSafe(days["_day"]),
                                       "left_anti").unionByName(fresh)
        elif previous is not None:
            report = previous
        else:
            report = daily_sessions(spark.createDataFrame([], SESSION_SCHEMA))
        report.coalesce(1).write.mode("overwrite").parquet(f"{target}/v={batch_id}")
        written.append(batch_id)
        drop_superseded(spark, target, written)

    q = (s.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_completion(q)


def read_daily_report(spark: SparkSession, target: str) -> DataFrame:
    """The latest complete version of the streamed daily sessions report, ordered by day."""
    versions = committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no report version under {target}")
    return (spark.read.parquet(f"{target}/v={versions[-1]}").select(*DAILY_COLUMNS)
            .orderBy("session_day"))
