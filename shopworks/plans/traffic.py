"""Web traffic models: daily sessions and channel performance.

Session rows may be delivered more than once (exact copies); each session
id counts once. Deduplication is an aggregate on ``session_id`` with map-side
combining, so even a very large group of copies is reduced before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.functions.columns import mean, ratio, round_half_up, to_day, to_ts
from shopworks.operators.sequence import sequence_within

DAILY_COLUMNS = ["session_day", "sessions", "conversions", "conversion_rate", "unique_sources"]


def unique_sessions(sessions: DataFrame, columns: list[str]) -> DataFrame:
    """One row per session id with the listed columns.

    Rows repeated with the same session id are exact copies, so distinct
    rows of the listed columns are distinct sessions. As a grouping on plain
    columns with no aggregate buffer this stays a hash aggregation.
    """
    return sessions.select(*columns).dropDuplicates()


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Per session day: sessions, conversions, conversion rate and distinct sources."""
    s = unique_sessions(sessions, ["session_id", "session_date", "converted", "source"])
    day = s.withColumn("session_day", to_day("session_date"))
    agg = day.groupBy("session_day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce(F.col("converted"), F.lit(False))).alias("conversions"),
        F.countDistinct("source").alias("unique_sources"))
    return agg.select(
        "session_day", "sessions", "conversions",
        round_half_up(ratio(F.col("conversions") * 100, "sessions"), 2).alias("conversion_rate"),
        "unique_sources")


def channel_performance(sessions: DataFrame) -> DataFrame:
    """Sessions, conversions, engagement and rates per (source, device) with a quality label."""
    s = unique_sessions(sessions, ["session_id", "source", "device_type", "converted", "page_views",
                                   "session_duration_seconds", "is_bounce"])
    s = s.filter(F.col("source").isNotNull() & F.col("device_type").isNotNull())
    agg = s.groupBy("source", "device_type").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(F.coalesce(F.col("converted"), F.lit(False))).alias("conversions"),
        mean("page_views").alias("avg_page_views"),
        mean("session_duration_seconds").alias("avg_duration_seconds"),
        F.count_if(F.coalesce(F.col("is_bounce"), F.lit(False))).alias("_bounces"))
    conv = ratio("conversions", "total_sessions") * 100
    return agg.select(
        "source", "device_type", "total_sessions", "conversions", "avg_page_views",
        "avg_duration_seconds", (ratio("_bounces", "total_sessions") * 100).alias("bounce_rate"),
        conv.alias("conversion_rate"),
        F.when(conv >= 10, "high_performing").when(conv >= 5, "average").otherwise("low_performing")
        .alias("channel_quality"))


def order_channel_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each order with the customer's latest session at or before it (the greatest id among equal times).

    Orders and sessions of a customer are put in one time order, in which each
    order takes the last session seen: one pass, with no order compared with
    all earlier sessions. Orders without a customer or a date take none.
    """
    o = orders.select("order_id", "customer_id", "order_date", "total_amount", to_ts("order_date").alias("_at"))
    able = F.col("customer_id").isNotNull() & F.col("_at").isNotNull()
    credit = F.struct("session_id", "source", "device_type")
    s = (unique_sessions(sessions, ["session_id", "customer_id", "session_date", "source", "device_type"])
         .select("customer_id", to_ts("session_date").alias("_at"), F.lit(0).alias("_kind"),
                 F.col("session_id").alias("_id"), credit.alias("_session")).filter(able))
    dated = o.filter(able).withColumns({"_kind": F.lit(1), "_id": F.col("order_id").cast("string")})
    seen = sequence_within(dated.unionByName(s, allowMissingColumns=True), ["customer_id"], ["_at", "_kind", "_id"],
                           latest=("_session", "_credited")).filter("_kind = 1")
    columns = ["order_id", "customer_id", "order_date", "total_amount"]
    credited = seen.select(*columns, *[F.col(f"_credited.{c}").alias(c) for c in ("session_id", "source", "device_type")])
    return credited.unionByName(o.filter(~able).select(*columns), allowMissingColumns=True)


def campaign_performance(campaigns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each campaign's rates and costs, with the sessions of its channel on the days it ran.

    Sessions are first counted per source and day, so a campaign meets one row
    per day, not every session.
    """
    days = (unique_sessions(sessions, ["session_id", "session_date", "source", "converted"])
            .groupBy("source", to_day("session_date").alias("_day"))
            .agg(F.count(F.lit(1)).alias("_sessions"), F.count_if("converted").alias("_conversions")))
    runs = campaigns.select("campaign_id", "channel", to_day("start_date").alias("_start"), to_day("end_date").alias("_end"))
    ran = (F.col("channel") == F.col("source")) & (F.col("_day") >= F.col("_start")) & (
        F.col("_end").isNull() | (F.col("_day") <= F.col("_end")))
    site = runs.join(days, ran).groupBy("campaign_id").agg(
        F.sum("_sessions").alias("_sessions"), F.sum("_conversions").alias("_conversions"))
    return campaigns.join(site, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "channel", "budget",
        ratio(F.col("clicks") * 100, "actual_impressions").alias("click_rate"),
        ratio(F.col("conversions") * 100, "clicks").alias("conversion_rate"),
        ratio("budget", "conversions").alias("cost_per_conversion"),
        F.coalesce("_sessions", F.lit(0)).cast("bigint").alias("site_sessions"),
        F.coalesce("_conversions", F.lit(0)).cast("bigint").alias("site_conversions"))
