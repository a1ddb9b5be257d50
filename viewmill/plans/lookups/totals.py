"""Aggregations over a single input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from viewmill.operators.keyed import last_per_key
from viewmill.plans.usage.activity import visitor_id
from viewmill.plans.viewing.engagement import is_live
from viewmill.sources.inputs import read_input


def views_per_screen(spark: SparkSession, location: str) -> DataFrame:
    """Count screen views per market and screen."""
    views = read_input(spark, location, "screen_views")
    return views.groupBy("market", "screen_name").agg(count("*").alias("view_count"))


def daily_screen_views(spark: SparkSession, location: str) -> DataFrame:
    """Count screen views per day, sorted by date with nulls last."""
    views = read_input(spark, location, "screen_views")
    daily_counts = views.groupBy("base_date").agg(count("*").alias("view_count"))
    return daily_counts.orderBy(asc_nulls_last("base_date"))


def visitors_per_market(spark: SparkSession, location: str) -> DataFrame:
    """Count all-time distinct visitors per market by user id, falling back to installation id."""
    views = read_input(spark, location, "screen_views")
    return views.groupBy("market").agg(count_distinct(visitor_id()).alias("visitors"))


def bought_installations(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct installations with paid traffic and with organic traffic per market."""
    is_paid = col("is_arbitrage_traffic")
    installation_id = col("session_installation_id")
    return (
        read_input(spark, location, "screen_views")
        .groupBy("market")
        .agg(
            count_distinct(when(is_paid, installation_id)).alias("bought"),
            count_distinct(when(~is_paid, installation_id)).alias("organic"),
        )
    )


def last_screen_per_user(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest screen view for each user."""
    order_by = ["ingestion_ntz", "event_seq"]
    views = read_input(spark, location, "screen_views").dropna(
        subset=["user_id", "ingestion_ntz"]
    )
    return last_per_key(
        views.select("user_id", "screen_name", *order_by), ["user_id"], order_by
    )


def viewing_record_count(spark: SparkSession, location: str) -> DataFrame:
    """Return a single row with the number of viewing records."""
    return read_input(spark, location, "video_views").agg(count("*").alias("view_rows"))


def platform_reach(spark: SparkSession, location: str) -> DataFrame:
    """Return exact all-time distinct counts of viewers and playbacks per platform."""
    return (
        read_input(spark, location, "video_views")
        .groupBy("device_platform")
        .agg(
            count_distinct("user_id").alias("viewers"),
            count_distinct("entitlement_id").alias("playbacks"),
        )
    )


def watch_time_per_owner(spark: SparkSession, location: str) -> DataFrame:
    """Sum watch time in seconds per content owner."""
    views = read_input(spark, location, "video_views")
    return views.groupBy("content_owner").agg(
        F.sum("total_duration_sec").alias("watch_seconds")
    )


def ads_per_user(spark: SparkSession, location: str) -> DataFrame:
    """Sum all-time ad starts per user; null if all preroll or all midroll counts are null."""
    ads = F.sum("started_ads_preroll") + F.sum("started_ads_midroll")
    return (
        read_input(spark, location, "video_views")
        .groupBy("user_id")
        .agg(ads.alias("ads"))
    )


def daily_viewing_mix(spark: SparkSession, location: str) -> DataFrame:
    """Count live, on-demand and anonymous viewing records per day."""
    return (
        read_input(spark, location, "video_views")
        .groupBy("base_date")
        .agg(
            count_if(is_live()).alias("live"),
            count_if(col("media_id").isNotNull()).alias("on_demand"),
            count_if(col("user_id").isNull()).alias("anonymous"),
        )
    )


def platforms_per_user(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's distinct viewing platforms as a sorted, comma-separated string."""
    platforms = expr(
        "listagg(DISTINCT device_platform, ', ') WITHIN GROUP (ORDER BY device_platform)"
    )
    views = read_input(spark, location, "video_views")
    return views.groupBy("user_id").agg(platforms.alias("platforms"))


def channel_platforms(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct combinations of sales channel and platform."""
    views = read_input(spark, location, "video_views")
    return views.select("distribution_tenant", "device_platform").distinct()


def live_viewers(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct users with a live view, flagged ``watches_live`` for downstream joins."""
    users = (
        read_input(spark, location, "video_views")
        .filter(is_live())
        .select("user_id")
        .distinct()
    )
    return users.withColumn("watches_live", lit(True))


def device_first_seen(spark: SparkSession, location: str) -> DataFrame:
    """Return the earliest tracker event time per market and device."""
    events = read_input(spark, location, "tracker_views")
    return events.groupBy("market", "device_id").agg(
        F.min("event_time").alias("first_seen")
    )


def accounts_on_many_devices(
    spark: SparkSession, location: str, min_devices: int = 3
) -> DataFrame:
    """Return the accounts that have signed in on at least ``min_devices`` devices."""
    return (
        read_input(spark, location, "tracker_views")
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count_distinct("device_id").alias("devices"))
        .filter(col("devices") >= min_devices)
    )
