"""Web traffic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.jobs.common import publish, raw
from shopworks.plans import traffic as P
from shopworks.sources.sinks import temporary_stages


def daily_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sessions report, published."""
    df = P.daily_sessions(raw(spark, source_dir).website_sessions)
    return publish(df, spark, source_dir, "daily_sessions").orderBy("session_day")


def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel comparison by source and device, published."""
    df = P.channel_performance(raw(spark, source_dir).website_sessions)
    return publish(df, spark, source_dir, "channel_performance")


def deduplicate_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per session id, the latest landed copy winning."""
    from shopworks.operators.dedupe import latest_per_key
    return latest_per_key(raw(spark, source_dir).website_sessions, ["session_id"], "received_at")


def order_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders credited to the customer's latest session before them, published."""
    r = raw(spark, source_dir)
    with temporary_stages(spark):
        df = P.order_channel_attribution(r.shop_orders, r.website_sessions)
        return publish(df, spark, source_dir, "order_channel_attribution")


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign figures beside the site traffic of their channel, published."""
    r = raw(spark, source_dir)
    df = P.campaign_performance(r.marketing_campaigns, r.website_sessions)
    return publish(df, spark, source_dir, "campaign_performance")
