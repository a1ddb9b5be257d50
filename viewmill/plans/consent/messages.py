"""Parse consent messages into typed rows and select each user's latest consent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, trim, when

from viewmill.functions.json_values import (
    extract_json_boolean,
    parse_iso_timestamp,
    parse_json_variant,
)
from viewmill.operators.frames import with_column_computed_once
from viewmill.operators.keyed import last_per_key
from viewmill.settings import HISTORY_CUTOFF_DATE
from viewmill.sources.json_messages import parse_messages
from viewmill.sources.scratch import materialize
from viewmill.sources.tables import replace_table

# Flags collected by the consent prompt, named as in the message payload.
CONSENT_FLAGS = (
    "amazon_audiences",
    "braze",
    "google_ads_audiences",
    "google_enhanced_audiences",
    "hightouch",
    "meta_custom_audiences",
)

# Flags that allow delivery to a marketing destination, in profile table column order.
DESTINATIONS = (
    "amazon_audiences",
    "google_ads_audiences",
    "google_enhanced_audiences",
    "meta_custom_audiences",
    "braze",
)
AD_DESTINATION = "amazon_audiences"

# Messages whose URL contains this substring are excluded from profiles.
LOGIN_GATEWAY = "ssogate"

# Sort key for messages; the highest value is the latest.
MESSAGE_ORDER = ("ingestion_time", "event_seq")

FLAGS_SCHEMA = ", ".join(f"{flag} boolean" for flag in CONSENT_FLAGS)
QUARANTINE_SCHEMA = "event_seq bigint, record_content string, reason string"

_MESSAGE_FIELDS = (
    "user_id",
    *CONSENT_FLAGS,
    "ingestion_time",
    "device_platform",
    "url",
)


def read_messages(consent_events: DataFrame) -> DataFrame:
    """Parse messages into typed rows, dropping any that are not JSON objects."""
    valid_messages = _parse_consent_events(consent_events).filter("is_object")
    return valid_messages.drop("is_object", "record_content", "parsed_text")


def parse_and_validate_messages(
    consent_events: DataFrame, required: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse messages once and split them into valid and rejected DataFrames.

    A message is rejected if it is not a JSON object or is missing a ``required`` field. Rejected
    rows keep their raw payload and include a ``reason``.
    """
    payload = col("record_content")
    parse_error = (
        when(payload.isNull() | (trim(payload) == ""), "empty")
        .when(col("parsed_text").isNull(), "nested_too_deeply")
        .when(parse_json_variant(col("parsed_text")).isNull(), "malformed_json")
        .otherwise("not_an_object")
    )
    reason = when(~col("is_object"), parse_error)
    for name in required:
        reason = reason.when(col(name).isNull(), f"no_{name}")
    is_rejected = col("reason").isNotNull()
    parsed = materialize(
        _parse_consent_events(consent_events)
        .withColumn("reason", reason)
        .withColumn("record_content", when(is_rejected, payload))
        .drop("parsed_text")
    )
    valid_messages = parsed.filter(~is_rejected).drop(
        "is_object", "record_content", "reason"
    )
    return valid_messages, parsed.filter(is_rejected).select(
        "event_seq", "record_content", "reason"
    )


def load_messages(
    consent_events: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Overwrite ``table_path`` with valid messages and ``quarantine_path`` with rejected ones."""
    valid_messages, rejected_messages = parse_and_validate_messages(consent_events)
    replace_table(rejected_messages, quarantine_path)
    replace_table(valid_messages, table_path)


def is_profile_eligible(
    cutoff_date: date = HISTORY_CUTOFF_DATE, excluded_url: str | None = LOGIN_GATEWAY
) -> Column:
    """Return whether a message passes the date and URL filters for inclusion in a profile."""
    is_recent = col("consent_date") > cutoff_date
    if excluded_url is None:
        return is_recent
    return is_recent & (col("url").isNull() | ~col("url").contains(excluded_url))


def latest_where(condition: Column, *fields: str) -> Column:
    """Aggregate to a struct of ``fields`` from the latest matching message, or null if none."""
    return max_by(struct(*fields), when(condition, struct(*MESSAGE_ORDER)))


def latest_consent(
    messages: DataFrame,
    cutoff_date: date = HISTORY_CUTOFF_DATE,
    excluded_url: str | None = LOGIN_GATEWAY,
) -> DataFrame:
    """Return the latest profile-eligible message for each user.

    Filters run before deduplication, so a later opt-out on the excluded URL is ignored; pass
    ``excluded_url=None`` to honour it. All flags come from the same message, including nulls.
    """
    eligible_messages = messages.filter(is_profile_eligible(cutoff_date, excluded_url))
    fields = [*CONSENT_FLAGS, "consent_date", "device_platform"]
    latest = last_per_key(
        eligible_messages.select("user_id", *fields, *MESSAGE_ORDER),
        ["user_id"],
        MESSAGE_ORDER,
    )
    return latest.select(
        "user_id", *fields, col("device_platform").alias("device_type")
    )


def _parse_consent_events(consent_events: DataFrame) -> DataFrame:
    json_text = col("parsed_text")
    message = col("message")
    schema = ", ".join(f"{key} string" for key in _MESSAGE_FIELDS)
    parsed = parse_messages(consent_events, schema, flags=CONSENT_FLAGS)
    return with_column_computed_once(
        parsed, "ingestion_time", parse_iso_timestamp(message["ingestion_time"])
    ).select(
        "event_seq",
        message["user_id"].alias("raw_user_id"),
        trim(message["user_id"]).alias("user_id"),
        *[
            extract_json_boolean(message, json_text, flag).alias(flag)
            for flag in CONSENT_FLAGS
        ],
        "ingestion_time",
        col("ingestion_time").cast("date").alias("consent_date"),
        "message.device_platform",
        "message.url",
        message.isNotNull().alias("is_object"),
        "record_content",
        json_text,
    )
