"""Heavy viewer selection and consent filtering for ad destination audiences."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from viewmill.functions.dates import days_before
from viewmill.plans.consent.messages import DESTINATIONS
from viewmill.settings import MAIN_ACCOUNT_PREFIX

# Flags from recent consent messages, included alongside the profile for manual review.
RECENT_FLAGS = (
    "amazon_audiences",
    "google_enhanced_audiences",
    "meta_custom_audiences",
    "google_ads_audiences",
)

# Watch time thresholds for sizing candidate audiences: one, two, four and eight hours.
WATCH_TIME_THRESHOLDS_SEC = (3_600, 7_200, 14_400, 28_800)


@dataclass(frozen=True)
class HeavyViewing:
    """Heavy viewer criteria. Defaults to four hours of OTT viewing within a week."""

    platform: str = "ott"
    days: int = 7
    min_seconds: int = 14_400
    id_prefix: str = MAIN_ACCOUNT_PREFIX

    def is_recent(self, date_col: str, as_of: date) -> Column:
        """Return whether a date is in or after the lookback window ending on ``as_of``."""
        return col(date_col) > days_before(as_of, self.days)

    def counts(self, as_of: date) -> Column:
        """Return whether a viewing record counts towards the threshold."""
        return (
            (col("device_platform") == self.platform)
            & col("user_id").startswith(self.id_prefix)
            & self.is_recent("base_date", as_of)
        )


DEFAULT_HEAVY_VIEWER_RULE = HeavyViewing()


def heavy_viewers(
    video_views: DataFrame, as_of: date, rule: HeavyViewing = DEFAULT_HEAVY_VIEWER_RULE
) -> DataFrame:
    """Return users whose recent watch time on the platform (``duration``) meets the threshold."""
    return (
        video_views.filter(rule.counts(as_of))
        .groupBy("user_id")
        .agg(F.sum("total_duration_sec").alias("duration"))
        .filter(col("duration") >= rule.min_seconds)
    )


def get_recent_consent(
    messages: DataFrame, as_of: date, rule: HeavyViewing = DEFAULT_HEAVY_VIEWER_RULE
) -> DataFrame:
    """Return all recent consent messages from the platform, keyed by the raw user id."""
    return (
        messages.filter(rule.is_recent("consent_date", as_of))
        .filter(col("device_platform") == rule.platform)
        .select(
            col("raw_user_id").alias("user_id"),
            *[
                col(name).alias(f"recent_{name}")
                for name in (*RECENT_FLAGS, "device_platform")
            ],
        )
    )


def build_consented_audience(
    video_views: DataFrame,
    messages: DataFrame,
    profiles: DataFrame,
    as_of: date,
    flag: str,
    rule: HeavyViewing = DEFAULT_HEAVY_VIEWER_RULE,
) -> DataFrame:
    """Join heavy viewers to their recent consent messages and to profiles that grant ``flag``.

    Returns one row per user, profile row and distinct recent message; users with no recent message
    are dropped. Only the profile's flag is filtered on, so conflicting messages remain visible.
    """
    if flag not in DESTINATIONS:
        raise ValueError(
            f"{flag!r} is not one of the destinations {', '.join(DESTINATIONS)}"
        )
    return (
        heavy_viewers(video_views, as_of, rule)
        .join(get_recent_consent(messages, as_of, rule).distinct(), "user_id")
        .join(profiles.filter(col(flag)), "user_id")
    )


def compute_audience_sizes(
    video_views: DataFrame,
    profiles: DataFrame,
    as_of: date,
    thresholds: Sequence[int] = WATCH_TIME_THRESHOLDS_SEC,
    rule: HeavyViewing = DEFAULT_HEAVY_VIEWER_RULE,
) -> DataFrame:
    """Count total and reachable heavy viewers per platform, threshold and destination."""
    # Map ineligible user ids to null so that platforms with only ineligible users still get rows.
    eligible_user_id = when(col("user_id").startswith(rule.id_prefix), col("user_id"))
    watch_time = (
        video_views.filter(rule.is_recent("base_date", as_of))
        .dropna(subset="device_platform")
        .groupBy(eligible_user_id.alias("user_id"), "device_platform")
        .agg(F.sum("total_duration_sec").alias("duration"))
    )
    is_heavy_viewer = col("user_id").isNotNull() & (
        col("duration") >= col("min_seconds")
    )
    group_cols = ["device_platform", "min_seconds"]
    return (
        watch_time.join(
            profiles.select("user_id", *DESTINATIONS).distinct(), "user_id", "left"
        )
        .withColumn("min_seconds", explode(lit(sorted(set(thresholds)))))
        .groupBy(*group_cols)
        .agg(
            count_if(is_heavy_viewer).alias("viewers"),
            *[
                count_if(is_heavy_viewer & col(name)).alias(name)
                for name in DESTINATIONS
            ],
        )
        .unpivot(
            [*group_cols, "viewers"],
            list(DESTINATIONS),
            "destination",
            "reachable_users",
        )
        .select(*group_cols, "destination", "viewers", "reachable_users")
    )
