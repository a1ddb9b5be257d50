"""Audits of the profile table for missing accounts, duplicates and incorrect consent flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from viewmill.functions.text import any_of
from viewmill.plans.consent.messages import (
    AD_DESTINATION,
    DESTINATIONS,
    MESSAGE_ORDER,
    latest_where,
    is_profile_eligible,
)
from viewmill.plans.profiles.accounts import ALL_VIEWS_COUNTING_RULE, LIFETIME_TOTALS
from viewmill.settings import MAIN_ACCOUNT_PREFIX


def find_duplicate_users(profiles: DataFrame) -> DataFrame:
    """Find users with multiple profile rows and count their email hashes and factsheet versions."""
    return (
        profiles.groupBy("user_id")
        .agg(
            count("*").alias("profile_rows"),
            count_distinct("email_hash").alias("email_hashes"),
            count_distinct(struct(*LIFETIME_TOTALS)).alias("factsheet_versions"),
        )
        .filter(col("profile_rows") > 1)
    )


def compute_reach_funnel(
    user_factsheet: DataFrame,
    hashes: DataFrame,
    consent: DataFrame,
    counting_rule: str = ALL_VIEWS_COUNTING_RULE,
    id_prefix: str = MAIN_ACCOUNT_PREFIX,
) -> DataFrame:
    """Count the accounts retained and dropped at each funnel stage up to a consenting profile."""
    with_hash = hashes.select("user_id", lit(True).alias("has_hash")).distinct()
    consent_records = consent.select(
        "user_id", lit(True).alias("has_record"), *DESTINATIONS
    )
    users = (
        user_factsheet.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(bool_or(col("take_seconds_rule") == counting_rule).alias("has_rule"))
        .join(with_hash, "user_id", "left")
        .join(consent_records, "user_id", "left")
    )
    conditions = {
        "factsheet": lit(True),
        f"rule_{counting_rule}": col("has_rule"),
        "id_prefix": col("user_id").startswith(id_prefix),
        "email_hash": col("has_hash"),
        "consent_record": col("has_record"),
        "any_consent": any_of(map(col, DESTINATIONS)),
    }
    stages, reached = [], lit(True)
    for stage_no, (name, condition) in enumerate(conditions.items(), start=1):
        passed = reached & condition
        stages.append(
            struct(
                lit(stage_no).alias("stage_no"),
                lit(name).alias("stage"),
                count_if(passed).alias("users"),
                (count_if(reached) - count_if(passed)).alias("lost"),
            )
        )
        reached = passed
    return users.agg(array(*stages).alias("stages")).select(inline("stages"))


def find_consent_conflicts(accounts: DataFrame, messages: DataFrame) -> DataFrame:
    """Find destinations that a profile allows but the user's latest consent message refuses.

    This happens when the refusal came from a page whose messages are excluded from profiles.
    """
    has_timestamp = col("ingestion_time").isNotNull()
    user_consent = messages.groupBy("user_id").agg(
        latest_where(is_profile_eligible(), *DESTINATIONS).alias("shown"),
        latest_where(has_timestamp, *DESTINATIONS, *MESSAGE_ORDER, "url").alias(
            "last_word"
        ),
    )
    profile_flags = col("shown")
    latest_message = col("last_word")
    withdrawn = [
        when(profile_flags[name] & ~latest_message[name], name) for name in DESTINATIONS
    ]
    return user_consent.join(
        accounts.select("user_id").distinct(), "user_id", "left_semi"
    ).select(
        "user_id",
        explode(array_compact(array(*withdrawn))).alias("destination"),
        latest_message["ingestion_time"].alias("refused_at"),
        "last_word.event_seq",
        "last_word.url",
    )


def shared_email_hashes(
    hashes: DataFrame, consent: DataFrame, flag: str = AD_DESTINATION
) -> DataFrame:
    """Find hashes shared by multiple accounts and mark those with conflicting ``flag`` values."""
    return (
        hashes.filter(col("user_id") != "")
        .join(consent.select("user_id", flag), "user_id", "left")
        .groupBy("email_hash")
        .agg(
            count("*").alias("users"),
            F.min("user_id").alias("first_user_id"),
            count_if(col(flag)).alias("granted_users"),
            count_if(~col(flag)).alias("refused_users"),
        )
        .filter(col("users") > 1)
        .withColumn("is_disputed", least("granted_users", "refused_users") > 0)
    )
