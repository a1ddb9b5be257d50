"""Inputs, rules and transformations for building the profile table."""

import re
from dataclasses import dataclass, fields
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from viewmill.functions.dates import start_of_day
from viewmill.plans.consent.messages import (
    DESTINATIONS,
    LOGIN_GATEWAY,
    latest_consent,
    read_messages,
)
from viewmill.plans.profiles import accounts
from viewmill.plans.viewing.engagement import (
    DEFAULT_ENGAGEMENT_RULES,
    EngagementRules,
    compute_engagement_per_user,
    window_column_name,
)
from viewmill.session import run_in_parallel
from viewmill.settings import HISTORY_CUTOFF_DATE, MAIN_ACCOUNT_PREFIX, MAIN_MARKET
from viewmill.sources.inputs import read_inputs

# A user has one row per email hash and version of their lifetime totals.
PROFILE_KEY = ("user_id", "email_hash", *accounts.LIFETIME_TOTALS)

_WINDOW_METRIC = re.compile(r"(vv_\w+|wt_last|ads)_\d+d")


@dataclass(frozen=True)
class ProfileInputs:
    """The eight source tables used to build profiles."""

    user_factsheet: DataFrame
    user_snapshots: DataFrame
    consent_events: DataFrame
    screen_views: DataFrame
    account_created: DataFrame
    video_views: DataFrame
    assets: DataFrame
    asset_genres: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "ProfileInputs":
        """Read all source tables with their declared schemas."""
        return cls(
            *read_inputs(spark, location, *[field.name for field in fields(cls)])
        )


@dataclass(frozen=True)
class ProfileRules:
    """Profile eligibility and metric rules. ``engagement.cap_at_as_of`` filters all dated inputs."""

    engagement: EngagementRules = DEFAULT_ENGAGEMENT_RULES
    counting_rule: str = accounts.ALL_VIEWS_COUNTING_RULE
    id_prefix: str = MAIN_ACCOUNT_PREFIX
    market: str = MAIN_MARKET
    activity_days: int = accounts.ACTIVITY_DAYS
    consent_floor: date = HISTORY_CUTOFF_DATE
    excluded_url: str | None = LOGIN_GATEWAY


CURRENT_PROFILE_RULES = ProfileRules()
POINT_IN_TIME_PROFILE_RULES = ProfileRules(EngagementRules(cap_at_as_of=True))


def build_profiles(
    inputs: ProfileInputs, as_of: date, rules: ProfileRules = CURRENT_PROFILE_RULES
) -> DataFrame:
    """Build the profile table, with one row per :data:`PROFILE_KEY` and 70 columns by default.

    A profile requires an email hash and a consent record, but consent need not be granted, so the
    table is not a contact list. Activity and viewing columns are null, not 0, for users with no
    matching rows. Each log is aggregated to one row per user before joining, so highly active
    accounts do not cause join skew.
    """
    views = inputs.video_views.filter(col("user_id").startswith(rules.id_prefix))
    catalog_tables = inputs.assets, inputs.asset_genres
    account_tables = inputs.user_factsheet, inputs.user_snapshots
    # Opening a JSON table triggers an initial scan, so prepare these inputs in parallel.
    messages, addressable, metrics = run_in_parallel(
        views.sparkSession,
        [
            lambda: read_messages(inputs.consent_events),
            lambda: accounts.get_addressable_accounts(
                *account_tables, rules.counting_rule, rules.id_prefix
            ),
            lambda: compute_engagement_per_user(
                views, *catalog_tables, as_of, rules.engagement
            ),
        ],
    )
    screen_views = inputs.screen_views
    sign_ups = inputs.account_created
    if rules.engagement.cap_at_as_of:
        messages = messages.filter(col("consent_date") <= as_of)
        screen_views = screen_views.filter(col("base_date") <= as_of)
        sign_ups = sign_ups.filter(
            col("created_at") < start_of_day(as_of + timedelta(days=1))
        )

    consent = latest_consent(messages, rules.consent_floor, rules.excluded_url)
    active_days = accounts.active_days(
        screen_views, as_of, rules.activity_days, rules.market
    )
    new_users = accounts.new_users(sign_ups, as_of, rules.activity_days)
    return (
        accounts.get_reachable_accounts(addressable, consent)
        .join(active_days, "user_id", "left")
        .join(new_users, "user_id", "left")
        .join(metrics, "user_id", "left")
        .select(
            *PROFILE_KEY,
            f"active_days_last_{rules.activity_days}d",
            f"new_user_last_{rules.activity_days}d",
            *metric_columns(rules.engagement),
            *DESTINATIONS,
        )
    )


def metric_columns(rules: EngagementRules = DEFAULT_ENGAGEMENT_RULES) -> list[str]:
    """Return the viewing metric column names in the order downstream consumers depend on.

    Unless ``rules.uniform_metrics`` is set, the 14-day window omits ``vv_anime`` and the 45- and
    90-day windows put ``ads`` last.
    """
    columns = []
    for days in rules.windows:
        metrics = rules.metrics
        if not rules.uniform_metrics and days == 14:
            metrics = [name for name in metrics if name != "vv_anime"]
        if not rules.uniform_metrics and days in (45, 90):
            metrics = [name for name in metrics if name != "ads"] + ["ads"]
        columns += [window_column_name(name, days) for name in metrics]
    return columns


def pack_window_metrics(profiles: DataFrame) -> DataFrame:
    """Replace the viewing metric columns with a ``window_metrics`` array ordered by column name."""
    metrics = [name for name in profiles.columns if _WINDOW_METRIC.fullmatch(name)]
    columns = [col(name) for name in profiles.columns if name not in metrics]
    metrics_array = array(*sorted(metrics)).alias("window_metrics")
    columns.insert(profiles.columns.index(metrics[0]), metrics_array)
    return profiles.select(*columns)
