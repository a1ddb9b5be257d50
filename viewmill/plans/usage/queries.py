"""Named queries on installations, sessions and active users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.usage import activity, installations, journeys, sessions
from viewmill.sources.inputs import read_input, read_inputs
from viewmill.sources.sql_files import register_temp_view


def users_per_installation(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct signed-in users per app installation."""
    return installations.count_users_per_installation(
        read_input(spark, location, "screen_views")
    )


def single_user_installations(spark: SparkSession, location: str) -> DataFrame:
    """Count the installations on which exactly one account has signed in."""
    return installations.single_user_installations(
        read_input(spark, location, "screen_views")
    )


def installation_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Count installations with zero, one or multiple signed-in users."""
    return installations.installation_histogram(
        read_input(spark, location, "screen_views")
    )


def landing_sessions(
    spark: SparkSession, location: str, view: str = "landing_sessions"
) -> DataFrame:
    """Count daily sessions that start on the home screen and register the result as a temp view."""
    daily_counts = sessions.landing_sessions(
        read_input(spark, location, "screen_views")
    )
    return register_temp_view(daily_counts, view)


def session_screen_index(spark: SparkSession, location: str) -> DataFrame:
    """Number the screen views within each session."""
    return sessions.screen_index(read_input(spark, location, "screen_views"))


def session_summaries(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per session with its entry and exit screens, length and signed-in user."""
    return sessions.session_summaries(read_input(spark, location, "screen_views"))


def screen_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Count screen-to-screen transitions and session exits."""
    return sessions.count_screen_transitions(
        read_input(spark, location, "screen_views")
    )


def rolling_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact daily, 14-day and 30-day active user counts per day and market."""
    return activity.count_rolling_active_users(
        read_input(spark, location, "screen_views")
    )


def signup_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute retention by month for each monthly sign-up cohort."""
    tables = read_inputs(spark, location, "account_created", "screen_views")
    return activity.compute_cohort_retention(*tables)


def session_playback_funnel(
    spark: SparkSession,
    location: str,
    steps: Sequence[str] = journeys.PLAYBACK_FUNNEL_STEPS,
) -> DataFrame:
    """Compute funnel conversion and timing from the home screen to the player, by traffic type."""
    return journeys.compute_screen_funnel(
        read_input(spark, location, "screen_views"), steps
    )


def signup_traffic_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each new account's paid and organic touchpoints in the 14 days before sign-up."""
    tables = read_inputs(spark, location, "account_created", "screen_views")
    return journeys.get_sign_up_touchpoints(*tables)
