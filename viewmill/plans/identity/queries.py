"""Named identity queries."""

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.consent.queries import latest_consent
from viewmill.plans.identity import clusters, conversion, monthly, stitching
from viewmill.sources.inputs import read_input, read_inputs


def device_user_map(spark: SparkSession, location: str) -> DataFrame:
    """Return each signed-in account and device pair with its first event time."""
    return stitching.build_device_user_map(read_input(spark, location, "tracker_views"))


def stitched_events(spark: SparkSession, location: str) -> DataFrame:
    """Join each tracker event to every account seen on its device."""
    events = read_input(spark, location, "tracker_views")
    return stitching.stitch_identities(events, stitching.build_device_user_map(events))


def stitched_event_credits(spark: SparkSession, location: str) -> DataFrame:
    """Count the own, anonymous and other-user events attributed to each resolved identity."""
    return stitching.count_attributed_events(
        read_input(spark, location, "tracker_views")
    )


def point_in_time_identity(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each tracker event to a single identity as of its event time."""
    return stitching.resolve_point_in_time_identity(
        read_input(spark, location, "tracker_views")
    )


def device_map_user_count(spark: SparkSession, location: str) -> DataFrame:
    """Count all-time users in the main market using an unfiltered device-to-account mapping."""
    return stitching.device_map_user_count(read_input(spark, location, "tracker_views"))


def monthly_users_stitched(spark: SparkSession, location: str) -> DataFrame:
    """Count the tracker's monthly users before and after identity stitching."""
    return monthly.count_tracker_monthly_users(
        read_input(spark, location, "tracker_views")
    )


def monthly_users_approx(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the tracker's monthly users before and after identity stitching."""
    return monthly.estimate_monthly_users(read_input(spark, location, "tracker_views"))


def monthly_users_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Count monthly users in the service's own log."""
    return monthly.count_baseline_monthly_users(
        read_input(spark, location, "screen_views")
    )


def identity_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Compare monthly users per market between the tracker and the service's own log."""
    logs = read_inputs(spark, location, "tracker_views", "screen_views")
    return monthly.identity_comparison(*logs)


def source_user_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each month's signed-in users by whether they appear in both logs or only one."""
    logs = read_inputs(spark, location, "tracker_views", "screen_views")
    return monthly.reconcile_sources(*logs)


def device_sign_in_conversion(spark: SparkSession, location: str) -> DataFrame:
    """Compute sign-in conversion and time to sign-in for initially anonymous devices."""
    return conversion.compute_sign_in_conversion(
        read_input(spark, location, "tracker_views")
    )


def identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Group accounts and devices into connected components of the sign-in graph."""
    return clusters.build_identity_clusters(
        read_input(spark, location, "tracker_views")
    )


def monthly_users_clustered(spark: SparkSession, location: str) -> DataFrame:
    """Count monthly households (linked accounts and installations) alongside monthly users."""
    return clusters.count_monthly_households(
        read_input(spark, location, "screen_views")
    )


def opt_out_link_distance(spark: SparkSession, location: str) -> DataFrame:
    """Compute each account's graph distance, via shared devices, to one that opted out of ads."""
    events = read_input(spark, location, "tracker_views")
    return clusters.compute_opt_out_distance(events, latest_consent(spark, location))
