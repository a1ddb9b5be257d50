"""Queries on JSON fields, string variants and dates in the inputs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lit,
    lower,
    trim,
    try_variant_get,
)

from viewmill.functions.dates import start_of_day, month_end
from viewmill.functions.json_values import extract_json_boolean, parse_iso_timestamp
from viewmill.plans.catalog.dimensions import catalog_id
from viewmill.plans.consent.messages import AD_DESTINATION
from viewmill.plans.profiles.accounts import account_field
from viewmill.settings import LOOKBACK_WINDOWS, REPORT_DATE
from viewmill.sources.inputs import read_input
from viewmill.sources.json_messages import parse_json_objects


def account_versions(spark: SparkSession, location: str) -> DataFrame:
    """Return a typed row for each parseable version of an account record."""
    schema = "accountId string, updatedAt string, accountData variant"
    return parse_json_objects(
        read_input(spark, location, "user_snapshots"), schema
    ).select(
        trim("message.accountId").alias("user_id"),
        parse_iso_timestamp(col("message.updatedAt")).alias("updated_at"),
        account_field("emailHash").alias("email_hash"),
        account_field("country").alias("country"),
        account_field("plan").alias("plan"),
    )


def accounts_by_plan(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct accounts by country and plan across all account versions."""
    versions = account_versions(spark, location)
    return versions.groupBy("country", "plan").agg(
        count_distinct("user_id").alias("accounts")
    )


def email_hash_lengths(spark: SparkSession, location: str) -> DataFrame:
    """Count account versions by email hash length to detect empty and truncated hashes."""
    length = F.length("email_hash").alias("hash_length")
    return _count_by(account_versions(spark, location), length, "versions")


def consent_platforms(spark: SparkSession, location: str) -> DataFrame:
    """Count parseable consent messages by device platform."""
    messages = parse_json_objects(
        read_input(spark, location, "consent_events"), "device_platform string"
    )
    return _count_by(messages, col("message.device_platform"), "messages")


def consent_by_banner(spark: SparkSession, location: str) -> DataFrame:
    """Count messages and granted ad consents by day and consent banner version."""
    schema = f"ingestion_time string, {AD_DESTINATION} string, context variant"
    is_granted = extract_json_boolean(
        col("message"), col("parsed_text"), AD_DESTINATION
    )
    return (
        parse_json_objects(
            read_input(spark, location, "consent_events"),
            schema,
            flags=[AD_DESTINATION],
        )
        .groupBy(
            parse_iso_timestamp(col("message.ingestion_time"))
            .cast("date")
            .alias("consent_date"),
            try_variant_get("message.context", "$.banner", "int").alias("banner"),
        )
        .agg(count("*").alias("messages"), count_if(is_granted).alias("granted"))
    )


def genre_spellings(spark: SparkSession, location: str) -> DataFrame:
    """Count entries and distinct case variants for each lowercased genre name."""
    return (
        read_input(spark, location, "asset_genres")
        .groupBy(lower("genre_name").alias("genre"))
        .agg(
            count("*").alias("entries"), count_distinct("genre_name").alias("spellings")
        )
    )


def padded_viewer_ids(spark: SparkSession, location: str) -> DataFrame:
    """Return space-padded user ids, which match no profile, with trimmed ids and view counts."""
    return (
        read_input(spark, location, "video_views")
        .filter(col("user_id") != trim("user_id"))
        .groupBy("user_id", trim("user_id").alias("trimmed_id"))
        .agg(count("*").alias("view_rows"))
    )


def catalog_ids(spark: SparkSession, location: str) -> DataFrame:
    """Count catalog entries by the id used to join them to views."""
    assets = read_input(spark, location, "assets")
    return _count_by(assets, catalog_id().alias("catalog_id"), "entries")


def sign_ups_by_window(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the start date and sign-up event count of each non-empty lookback window."""
    return (
        daily_sign_ups(spark, location)
        .withColumn("window_days", explode(lit(list(LOOKBACK_WINDOWS))))
        .withColumn("first_day", date_sub(lit(as_of), "window_days"))
        .filter(col("day_start") >= start_of_day(col("first_day")))
        .groupBy("window_days", "first_day")
        .agg(F.sum("sign_ups").alias("sign_ups"))
    )


def monthly_sign_ups(spark: SparkSession, location: str) -> DataFrame:
    """Count sign-up events per month."""
    month = month_end("created_at").alias("month_end")
    return _count_by(read_input(spark, location, "account_created"), month, "sign_ups")


def daily_sign_ups(spark: SparkSession, location: str) -> DataFrame:
    """Count sign-up events per day, with the day as a timestamp for charting."""
    day = start_of_day(col("created_at").cast("date")).alias("day_start")
    return _count_by(read_input(spark, location, "account_created"), day, "sign_ups")


def _count_by(rows: DataFrame, by: Column, name: str) -> DataFrame:
    return rows.groupBy(by).agg(count("*").alias(name))
