"""Extracts that join multiple inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from viewmill.operators.lookups import join_lookups
from viewmill.operators.skew import salted_join
from viewmill.plans.audiences.queries import heavy_viewers
from viewmill.plans.catalog.dimensions import build_show_titles, with_catalog_value
from viewmill.plans.catalog.queries import genre_lists
from viewmill.plans.consent.messages import AD_DESTINATION, read_messages
from viewmill.plans.consent.queries import latest_consent
from viewmill.plans.identity.stitching import DEVICE_KEY, build_device_user_map
from viewmill.plans.profiles.accounts import ALL_VIEWS_COUNTING_RULE
from viewmill.plans.profiles.queries import active_days, email_hashes, new_users
from viewmill.sources.inputs import read_input, read_inputs


def hash_consents(spark: SparkSession, location: str) -> DataFrame:
    """Inner join email hashes to each account's latest ad consent."""
    consent = latest_consent(spark, location).select(
        "user_id", AD_DESTINATION, "consent_date"
    )
    return email_hashes(spark, location).join(consent, "user_id")


def heavy_viewer_lifetimes(spark: SparkSession, location: str) -> DataFrame:
    """Return the weekly and lifetime watch time of heavy viewers."""
    viewers = heavy_viewers(spark, location)
    factsheet = read_input(spark, location, "user_factsheet")
    join_condition = (viewers.user_id == factsheet.user_id) & (
        factsheet.take_seconds_rule == ALL_VIEWS_COUNTING_RULE
    )
    return viewers.join(factsheet, join_condition).select(
        viewers.user_id, "duration", "total_watchtime_sec"
    )


def heavy_viewer_messages(spark: SparkSession, location: str) -> DataFrame:
    """Count consent messages per heavy viewer, joining on the untrimmed user id."""
    messages = read_messages(read_input(spark, location, "consent_events"))
    counts = messages.groupBy("raw_user_id").count().toDF("user_id", "messages")
    return heavy_viewers(spark, location).join(counts, "user_id")


def account_overview(spark: SparkSession, location: str) -> DataFrame:
    """Return every factsheet account, reachable or not, with its recent activity."""
    accounts = (
        read_input(spark, location, "user_factsheet")
        .select("user_id")
        .dropna()
        .distinct()
    )
    for query in (active_days, new_users, heavy_viewers):
        accounts = accounts.join(query(spark, location), "user_id", "left")
    return accounts


def playback_genres(spark: SparkSession, location: str) -> DataFrame:
    """Enrich each viewing record with its asset's genres, if any."""
    views = read_input(spark, location, "video_views").select(
        "asset_id", "entitlement_id"
    )
    return join_lookups(views, genre_lists(spark, location))


def playback_shows(spark: SparkSession, location: str) -> DataFrame:
    """Look up each viewing record's show title by on-demand id, falling back to TV guide id."""
    views, assets = read_inputs(spark, location, "video_views", "assets")
    views = views.select("entitlement_id", "media_id", "gracenote_id")
    return with_catalog_value(views, build_show_titles(assets), "show_title")


def anonymous_events_per_sign_in(spark: SparkSession, location: str) -> DataFrame:
    """Count the anonymous events that stitching would attribute to each account and device pair."""
    events = read_input(spark, location, "tracker_views")
    anonymous_by_device = events.filter(col("user_id").isNull()).groupBy(*DEVICE_KEY)
    counts = anonymous_by_device.agg(count("*").alias("anonymous_events"))
    joined = salted_join(build_device_user_map(events), counts, DEVICE_KEY, "left")
    return joined.select(*DEVICE_KEY, "user_id", "anonymous_events").fillna(
        {"anonymous_events": 0}
    )
