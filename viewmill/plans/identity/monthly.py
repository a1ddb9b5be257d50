"""Monthly user counts from the tracker and from the service's own log (the baseline)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from viewmill.functions.dates import start_of_day, month_end
from viewmill.functions.sketches import (
    distinct_sketch,
    estimate_distinct,
    estimate_distinct_from_sketches,
)
from viewmill.operators.frames import union_by_name
from viewmill.operators.skew import salted_join
from viewmill.plans.identity.stitching import DEVICE_KEY
from viewmill.plans.usage.activity import filter_organic_views, visitor_id
from viewmill.settings import ACTIVITY_CUTOFF_DATE
from viewmill.sources.scratch import materialize

MONTH_KEY = ("market", "month_end")


def count_tracker_monthly_users(tracker_views: DataFrame) -> DataFrame:
    """Count distinct tracker users per market and month, before and after identity stitching.

    Events with a null timestamp are grouped under a null month.
    """
    events = tracker_views.withColumn("month_end", month_end("event_time"))
    return _combine_user_counts(
        events.groupBy(*MONTH_KEY).agg(count_distinct("distinct_id").alias("raw")),
        _get_resolved_ids(events)
        .groupBy(*MONTH_KEY)
        .agg(count_distinct("user_id").alias("resolved")),
    )


def estimate_monthly_users(tracker_views: DataFrame) -> DataFrame:
    """Approximate :func:`count_tracker_monthly_users` for non-null months, without joins.

    Builds one identity sketch per device, then merges the sketches of each month's active devices.
    """
    events = tracker_views.withColumn("month_end", month_end("event_time"))
    # Group events with no device id by month so that their users are not counted in other months.
    null_device_month = when(col("device_id").isNull(), col("month_end"))
    user_sketch = when(count("user_id") > 0, distinct_sketch("user_id"))
    device_sketches = events.groupBy(*DEVICE_KEY, null_device_month).agg(
        user_sketch.otherwise(distinct_sketch("device_id")).alias("identities"),
        collect_set("month_end").alias("months"),
    )
    device_months = device_sketches.withColumn("month_end", explode("months"))
    dated_events = events.dropna(subset="month_end")
    return _combine_user_counts(
        dated_events.groupBy(*MONTH_KEY).agg(
            estimate_distinct("distinct_id").alias("raw")
        ),
        device_months.groupBy(*MONTH_KEY).agg(
            estimate_distinct_from_sketches("identities").alias("resolved")
        ),
    )


def count_baseline_monthly_users(
    screen_views: DataFrame, cutoff_date: date = ACTIVITY_CUTOFF_DATE
) -> DataFrame:
    """Count organic visitors per market and month by user id, falling back to installation id."""
    return (
        filter_organic_views(screen_views, cutoff_date)
        .groupBy("market", month_end("base_date").alias("month_end"))
        .agg(count_distinct(visitor_id()).alias("users_with_identity_resolve"))
    )


def identity_comparison(
    tracker_views: DataFrame,
    screen_views: DataFrame,
    cutoff_date: date = ACTIVITY_CUTOFF_DATE,
) -> DataFrame:
    """Union both sources' monthly users, labelled by ``source`` and sorted by market and month."""
    tracker = count_tracker_monthly_users(tracker_views).withColumn(
        "source", lit("tracker")
    )
    baseline = count_baseline_monthly_users(screen_views, cutoff_date).withColumn(
        "source", lit("baseline")
    )
    count_cols = ["users_without_identity_resolve", "users_with_identity_resolve"]
    return (
        union_by_name([tracker, baseline])
        .select("market", "source", "month_end", *count_cols)
        .orderBy("market", asc_nulls_last("month_end"), "source")
    )


def reconcile_sources(
    tracker_views: DataFrame,
    screen_views: DataFrame,
    cutoff_date: date = ACTIVITY_CUTOFF_DATE,
) -> DataFrame:
    """Count signed-in users present in both sources or in only one, per market and month."""
    tracker = tracker_views.filter(
        col("event_time") >= start_of_day(cutoff_date + timedelta(days=1))
    )

    def tag_source(events: DataFrame, time_col: str, is_tracker: bool) -> DataFrame:
        month = month_end(time_col).alias("month_end")
        return events.select(
            "market", month, "user_id", lit(is_tracker).alias("is_tracker")
        )

    baseline = filter_organic_views(screen_views, cutoff_date)
    in_tracker = col("in_tracker")
    in_baseline = col("in_baseline")
    return (
        union_by_name(
            [
                tag_source(tracker, "event_time", True),
                tag_source(baseline, "base_date", False),
            ]
        )
        .filter(col("user_id").isNotNull())
        .groupBy(*MONTH_KEY, "user_id")
        .agg(
            bool_or("is_tracker").alias("in_tracker"),
            bool_or(~col("is_tracker")).alias("in_baseline"),
        )
        .groupBy(*MONTH_KEY)
        .agg(
            count_if(in_tracker & in_baseline).alias("in_both"),
            count_if(~in_baseline).alias("tracker_only"),
            count_if(~in_tracker).alias("baseline_only"),
            (count_if(in_tracker & in_baseline) / count("*")).alias("agreement"),
        )
    )


def _combine_user_counts(
    raw_counts: DataFrame, resolved_counts: DataFrame
) -> DataFrame:
    return (
        union_by_name([raw_counts, resolved_counts])
        .groupBy(*MONTH_KEY)
        .agg(
            F.max("raw").alias("users_without_identity_resolve"),
            coalesce(F.max("resolved"), lit(0)).alias("users_with_identity_resolve"),
        )
    )


def _get_resolved_ids(events: DataFrame) -> DataFrame:
    """Return each month's resolved ids (as ``user_id``) without stitching individual events.

    A device's identities are joined to its active months instead of its events, so the join size is
    bounded by the number of months rather than by event volume.
    """
    activity = materialize(
        events.select(*DEVICE_KEY, "user_id", "month_end").distinct()
    )
    device_activity = activity.filter(col("device_id").isNotNull())
    device_users = (
        device_activity.filter(col("user_id").isNotNull())
        .select(*DEVICE_KEY, "user_id")
        .distinct()
    )
    anonymous_devices = (
        device_activity.groupBy(*DEVICE_KEY)
        .agg(count("user_id").alias("sign_ins"))
        .filter(col("sign_ins") == 0)
        .select(*DEVICE_KEY, col("device_id").alias("user_id"))
    )
    device_months = device_activity.select(*DEVICE_KEY, "month_end").distinct()
    resolved_ids = salted_join(
        materialize(union_by_name([device_users, anonymous_devices])),
        device_months,
        DEVICE_KEY,
    )
    return union_by_name([resolved_ids, activity.filter(col("device_id").isNull())])
