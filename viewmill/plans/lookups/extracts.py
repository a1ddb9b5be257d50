"""Filters and projections over a single input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, datediff, desc, lit, lower, when

from viewmill.functions.dates import days_before
from viewmill.functions.text import contains_any
from viewmill.operators.frames import union_by_name
from viewmill.plans.audiences.selection import DEFAULT_HEAVY_VIEWER_RULE
from viewmill.plans.catalog.dimensions import GENRES
from viewmill.plans.consent.messages import is_profile_eligible, read_messages
from viewmill.plans.viewing.engagement import is_live
from viewmill.settings import HISTORY_CUTOFF_DATE, MAIN_ACCOUNT_PREFIX, REPORT_DATE
from viewmill.sources.inputs import read_input, read_inputs

_PLAYBACK_COLUMNS = ("user_id", "entitlement_id", "base_date", "total_duration_sec")


def playbacks(spark: SparkSession, location: str) -> DataFrame:
    """Read only the user, entitlement, date and duration columns of the viewing records."""
    return read_input(spark, location, "video_views").select(*_PLAYBACK_COLUMNS)


def playbacks_after_floor(
    spark: SparkSession, location: str, floor: date = HISTORY_CUTOFF_DATE
) -> DataFrame:
    """Return playbacks after the history cutoff date that applies to all metrics."""
    return playbacks(spark, location).filter(col("base_date") > floor)


def fortnight_playbacks(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE, days: int = 14
) -> DataFrame:
    """Return playbacks in the 14-day profile window, flagging those in the audience week."""
    recent = playbacks(spark, location).filter(
        col("base_date") >= days_before(as_of, days)
    )
    return recent.withColumn(
        "in_audience_week", DEFAULT_HEAVY_VIEWER_RULE.is_recent("base_date", as_of)
    )


def longest_playbacks(spark: SparkSession, location: str, top: int = 100) -> DataFrame:
    """Return the longest viewing records, to help detect players left running."""
    tiebreakers = [
        asc_nulls_last(name) for name in ("user_id", "entitlement_id", "base_date")
    ]
    return (
        playbacks(spark, location)
        .orderBy(desc("total_duration_sec"), *tiebreakers)
        .limit(top)
    )


def late_playbacks(spark: SparkSession, location: str, min_days: int = 2) -> DataFrame:
    """Return late-arriving viewing records, loaded at least ``min_days`` days after the view."""
    days_late = datediff(col("loaded_at").cast("date"), "base_date").alias("days_late")
    views = read_input(spark, location, "video_views").select(
        *_PLAYBACK_COLUMNS, days_late
    )
    return views.filter(col("days_late") >= min_days)


def long_live_views_without_ads(
    spark: SparkSession, location: str, min_seconds: int = 1_800
) -> DataFrame:
    """Return live views of at least ``min_seconds`` that started no preroll or no midroll."""
    lacks_ads = (col("started_ads_preroll") == 0) | (col("started_ads_midroll") == 0)
    is_long = col("total_duration_sec") >= min_seconds
    views = read_input(spark, location, "video_views").filter(
        is_live() & is_long & lacks_ads
    )
    return views.select(
        *_PLAYBACK_COLUMNS,
        "livestream_type",
        "started_ads_preroll",
        "started_ads_midroll",
    )


def playback_kinds(spark: SparkSession, location: str) -> DataFrame:
    """Classify playbacks as live, on demand, both or neither (null), as the profile metrics do."""
    is_vod = col("media_id").isNotNull()
    kind = when(is_live() & is_vod, "both").when(is_live(), "live").when(is_vod, "vod")
    return read_input(spark, location, "video_views").select(
        *_PLAYBACK_COLUMNS, kind.alias("kind")
    )


def anonymous_device_events(spark: SparkSession, location: str) -> DataFrame:
    """Return the identity stitching candidates: tracker events with a device but no user."""
    events = read_input(spark, location, "tracker_views")
    return events.filter(col("user_id").isNull() & col("device_id").isNotNull()).drop(
        "user_id"
    )


def combined_screen_log(spark: SparkSession, location: str) -> DataFrame:
    """Union the baseline and tracker screen view logs. Tracker rows have no screen name."""
    baseline, tracker = read_inputs(spark, location, "screen_views", "tracker_views")
    baseline = baseline.select(
        "market", "user_id", col("ingestion_ntz").alias("event_time"), "screen_name"
    )
    logs = {
        "baseline": baseline,
        "tracker": tracker.select("market", "user_id", "event_time"),
    }
    return union_by_name(
        log.withColumn("source", lit(source)) for source, log in logs.items()
    )


def factsheet_in_hours(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Add the watch time in hours and the extraction date to the factsheet."""
    hours = (col("total_watchtime_sec") / 3600).alias("total_watch_hours")
    factsheet = read_input(spark, location, "user_factsheet")
    return factsheet.select("*", hours, lit(as_of).alias("extracted_on"))


def main_market_factsheet(spark: SparkSession, location: str) -> DataFrame:
    """Filter the factsheet to accounts in the main market."""
    factsheet = read_input(spark, location, "user_factsheet")
    return factsheet.filter(col("user_id").like(f"{MAIN_ACCOUNT_PREFIX}%"))


def measured_genre_entries(spark: SparkSession, location: str) -> DataFrame:
    """Return the genre entries that count towards one of the profile's genre metrics."""
    entries = read_input(spark, location, "asset_genres")
    return entries.filter(contains_any(lower("genre_name"), GENRES))


def counted_consent_messages(spark: SparkSession, location: str) -> DataFrame:
    """Return the profile-eligible consent messages: recent and not from the excluded URL."""
    messages = read_messages(read_input(spark, location, "consent_events"))
    return messages.filter(is_profile_eligible()).select(
        "event_seq", "user_id", "consent_date", "url"
    )
