"""Named profile queries. Queries that need the published table write it to a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmill.functions.dates import days_before
from viewmill.operators.statistics import describe_numeric, check_key_uniqueness
from viewmill.plans.consent.messages import read_messages
from viewmill.plans.consent.queries import latest_consent
from viewmill.plans.profiles import accounts, audits
from viewmill.plans.profiles.publishing import merge_profiles, refresh_profiles
from viewmill.plans.profiles.table import (
    PROFILE_KEY,
    POINT_IN_TIME_PROFILE_RULES,
    ProfileInputs,
    build_profiles,
    pack_window_metrics,
)
from viewmill.settings import REPORT_DATE
from viewmill.sources.inputs import read_input, read_inputs
from viewmill.sources.scratch import create_scratch_database, create_scratch_folder
from viewmill.sources.tables import (
    PREVIEW_ROWS,
    preview_table,
    read_table,
    replace_table,
)


def user_profiles(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the flat, 70-column profile table without publishing it."""
    return build_profiles(ProfileInputs.read(spark, location), as_of)


def user_profiles_refresh(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rebuild and publish the profile table, then return it with viewing metrics as one array."""
    report = refresh_profiles(
        spark, location, f"{create_scratch_database(spark)}.user_profiles", as_of
    )
    return pack_window_metrics(read_table(spark, report.table))


def profile_key_check(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the rows and distinct users in the published profile table."""
    return check_key_uniqueness(
        read_table(spark, publish_to_scratch(spark, location, as_of)), "user_id"
    )


def flat_profile_preview(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Preview the published profile table using its stored schema."""
    return preview_table(spark, publish_to_scratch(spark, location, as_of), rows)


def profile_preview(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Preview the published profile table with the viewing metrics packed into one array."""
    return pack_window_metrics(flat_profile_preview(spark, location, as_of, rows))


def profile_describe(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute exact summary statistics for each numeric column of the published profile table."""
    return describe_numeric(
        read_table(spark, publish_to_scratch(spark, location, as_of))
    )


def profile_change_merge(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE, days: int = 7
) -> DataFrame:
    """Merge the ``as_of`` profiles into a snapshot from ``days`` earlier and return the changes."""
    folder = create_scratch_folder(spark, "profile-merge")
    inputs = ProfileInputs.read(spark, location)
    previous_profiles = build_profiles(
        inputs, days_before(as_of, days), POINT_IN_TIME_PROFILE_RULES
    )
    replace_table(previous_profiles, f"{folder}/profiles")
    current_profiles = build_profiles(inputs, as_of, POINT_IN_TIME_PROFILE_RULES)
    changes = merge_profiles(
        current_profiles, f"{folder}/profiles", f"{folder}/changes"
    )
    return changes.select(*PROFILE_KEY, "change_type", "changed_columns")


def email_hashes(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct (account, email hash) pairs in the JSON account records."""
    return accounts.email_hashes(read_input(spark, location, "user_snapshots"))


def new_users(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the users who signed up in the last 14 days."""
    return accounts.new_users(read_input(spark, location, "account_created"), as_of)


def active_days(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count each user's days with a screen view in the last 14 days."""
    return accounts.active_days(read_input(spark, location, "screen_views"), as_of)


def reachable_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Return profile rows with only their email hashes, lifetime totals and consent flags."""
    addressable = _load_addressable_accounts(spark, location)
    return accounts.get_reachable_accounts(addressable, latest_consent(spark, location))


def profile_duplicate_users(spark: SparkSession, location: str) -> DataFrame:
    """Find users with multiple profile rows and report the cause."""
    return audits.find_duplicate_users(reachable_accounts(spark, location))


def profile_reach_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count the accounts dropped by each filter between the factsheet and a consenting profile."""
    factsheet, snapshots = read_inputs(
        spark, location, "user_factsheet", "user_snapshots"
    )
    hashes = accounts.get_valid_email_hashes(snapshots)
    return audits.compute_reach_funnel(
        factsheet, hashes, latest_consent(spark, location)
    )


def audience_consent_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find profiles that still show consent after it was withdrawn on an excluded page."""
    messages = read_messages(read_input(spark, location, "consent_events"))
    return audits.find_consent_conflicts(
        _load_addressable_accounts(spark, location), messages
    )


def shared_email_hashes(spark: SparkSession, location: str) -> DataFrame:
    """Find email hashes shared by multiple accounts and flag conflicting ad consent."""
    hashes = accounts.get_valid_email_hashes(
        read_input(spark, location, "user_snapshots")
    )
    return audits.shared_email_hashes(hashes, latest_consent(spark, location))


def publish_to_scratch(spark: SparkSession, location: str, as_of: date) -> str:
    """Publish the profile table for the lifetime of the Spark application and return its path."""
    table_path = f"{create_scratch_folder(spark, 'profiles')}/user_profiles"
    return refresh_profiles(spark, location, table_path, as_of).table


def _load_addressable_accounts(spark: SparkSession, location: str) -> DataFrame:
    tables = read_inputs(spark, location, "user_factsheet", "user_snapshots")
    return accounts.get_addressable_accounts(*tables)
