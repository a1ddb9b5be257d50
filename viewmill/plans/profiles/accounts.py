"""Account-level attributes used to build profiles."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, trim

from viewmill.functions.dates import days_before, start_of_day
from viewmill.functions.json_values import extract_raw_json_text
from viewmill.plans.consent.messages import DESTINATIONS
from viewmill.settings import MAIN_ACCOUNT_PREFIX, MAIN_MARKET
from viewmill.sources.json_messages import parse_json_objects

# The factsheet counting rule that includes every view, regardless of duration.
ALL_VIEWS_COUNTING_RULE = "all"

# Lookback window, in days, for the new-user flag and the active-day count.
ACTIVITY_DAYS = 14

LIFETIME_TOTALS = ("total_video_views", "total_watchtime_sec")


def account_field(name: str) -> Column:
    """Extract an ``accountData`` field from a parsed record; non-string values become JSON text."""
    account_data = col("message.accountData")
    json_text = col("parsed_text")
    return extract_raw_json_text(account_data, json_text, "accountData", name)


def email_hashes(user_snapshots: DataFrame) -> DataFrame:
    """Return the distinct account and email hash pairs across all account record versions."""
    pairs = parse_json_objects(
        user_snapshots, "accountId string, accountData variant"
    ).select(
        trim("message.accountId").alias("user_id"),
        account_field("emailHash").alias("email_hash"),
    )
    return pairs.dropna(subset="email_hash").distinct()


def get_valid_email_hashes(user_snapshots: DataFrame) -> DataFrame:
    """Return :func:`email_hashes` without the empty hashes, which no destination can match."""
    return email_hashes(user_snapshots).filter(col("email_hash") != "")


def new_users(
    account_created: DataFrame, as_of: date, days: int = ACTIVITY_DAYS
) -> DataFrame:
    """Return one flagged row per account with a sign-up since ``days`` days before ``as_of``."""
    recent = account_created.filter(
        col("created_at") >= start_of_day(days_before(as_of, days))
    )
    users = recent.select(col("distinct_id").alias("user_id")).distinct()
    return users.withColumn(f"new_user_last_{days}d", lit(True))


def active_days(
    screen_views: DataFrame,
    as_of: date,
    days: int = ACTIVITY_DAYS,
    market: str = MAIN_MARKET,
) -> DataFrame:
    """Count each user's days with a paid or organic screen view since ``days`` before ``as_of``."""
    return (
        screen_views.filter(col("market") == market)
        .filter(col("base_date") >= days_before(as_of, days))
        .groupBy("user_id")
        .agg(count_distinct("base_date").alias(f"active_days_last_{days}d"))
    )


def get_addressable_accounts(
    user_factsheet: DataFrame,
    user_snapshots: DataFrame,
    counting_rule: str = ALL_VIEWS_COUNTING_RULE,
    id_prefix: str = MAIN_ACCOUNT_PREFIX,
) -> DataFrame:
    """Return one row per account, email hash and version of its lifetime totals.

    Both sides are deduplicated before the join, so duplicate records cannot cause fan-out.
    """
    totals = (
        user_factsheet.filter(col("take_seconds_rule") == counting_rule)
        .filter(col("user_id").startswith(id_prefix))
        .select("user_id", *LIFETIME_TOTALS)
        .distinct()
    )
    return get_valid_email_hashes(user_snapshots).join(totals, "user_id")


def get_reachable_accounts(accounts: DataFrame, consent: DataFrame) -> DataFrame:
    """Return accounts that have a consent record, granted or refused, with its destination flags.

    The result is the profile table without its viewing metrics, which is sufficient for deliveries
    and most audits.
    """
    return accounts.join(consent.select("user_id", *DESTINATIONS), "user_id")
