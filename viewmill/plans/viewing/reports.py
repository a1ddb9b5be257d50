"""Viewing reports aggregated across users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from viewmill.operators.periods import LookbackPeriod, aggregate_by_period
from viewmill.settings import HISTORY_CUTOFF_DATE, LOOKBACK_WINDOWS

AD_DIMENSIONS = {"content_owner": 4, "device_platform": 2, "distribution_tenant": 1}
PERCENTILES = (25, 50, 75, 90, 99)


def ad_load_cube(
    video_views: DataFrame, cutoff_date: date = HISTORY_CUTOFF_DATE
) -> DataFrame:
    """Compute a cube of viewers, watch time and ads per hour by owner, platform and channel.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which
    distinguishes subtotals from null dimension values. Each user's few pre-aggregated rows are
    co-located and rolled up within their partition; the built-in ``cube`` would shuffle eight
    copies of them to count distinct users.
    """
    measures = ["total_duration_sec", "started_ads_preroll", "started_ads_midroll"]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    masked_dimensions = [
        when(col("rolled_up").bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in AD_DIMENSIONS.items()
    ]
    cube = (
        video_views.filter(col("base_date") > cutoff_date)
        .groupBy("user_id", *AD_DIMENSIONS)
        .agg(*sum_exprs)
        .repartition("user_id")
        .withColumn("rolled_up", explode(lit(list(range(2 ** len(AD_DIMENSIONS))))))
        .groupBy("user_id", "rolled_up", *masked_dimensions)
        .agg(*sum_exprs)
        .groupBy("rolled_up", *AD_DIMENSIONS)
        .agg(
            count("user_id").alias("users"),
            F.sum("total_duration_sec").alias("watch_seconds"),
            (F.sum("started_ads_preroll") + F.sum("started_ads_midroll")).alias("ads"),
        )
    )
    seconds = col("watch_seconds")
    return cube.withColumn(
        "ads_per_hour", when(seconds > 0, 3600.0 * col("ads") / seconds)
    )


def estimate_watch_time_percentiles(
    video_views: DataFrame,
    as_of: date,
    windows: Sequence[int] = LOOKBACK_WINDOWS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of users' total watch time per platform and window.

    Each estimate is an observed total with a relative rank error of at most ``1 / accuracy``.
    """
    group_keys = ["user_id", "device_platform"]
    views = video_views.dropna(subset=[*group_keys, "total_duration_sec"])
    periods = [LookbackPeriod(as_of, days) for days in windows]
    totals = aggregate_by_period(
        views, group_keys, periods, {"seconds": col("total_duration_sec")}
    )
    estimates = percentile_approx(
        "seconds", [pct / 100 for pct in PERCENTILES], accuracy
    )
    return totals.groupBy("device_platform", "window_days").agg(
        count("*").alias("users"),
        *[estimates[index].alias(f"p{pct}") for index, pct in enumerate(PERCENTILES)],
    )


def compute_arrival_delay_distribution(video_views: DataFrame) -> DataFrame:
    """Count records by platform and arrival delay in days, with the cumulative share loaded.

    This shows how long a day's metrics keep changing, and thus how far back a backfill must go.
    """
    days_late = datediff(col("loaded_at").cast("date"), "base_date").alias("days_late")
    platform_window = Window.partitionBy("device_platform")
    row_count = F.sum("view_rows")
    cumulative_share = row_count.over(
        platform_window.orderBy("days_late")
    ) / row_count.over(platform_window)
    return (
        video_views.filter(col("base_date").isNotNull())
        .groupBy("device_platform", days_late)
        .agg(count("*").alias("view_rows"))
        .withColumn("share_loaded", cumulative_share)
    )


def compare_metrics(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Compare engagement metrics under the current and proposed rules, per window and metric.

    Both inputs are ``compute_engagement_metrics`` results for signed-in users on a single date.
    ``changed_users`` counts the users whose value differs.
    """
    join_keys = ["as_of", "window_days", "user_id"]

    def compare_metric(metric: str) -> Column:
        before = col(f"current.{metric}")
        after = col(f"proposed.{metric}")
        return struct(
            lit(metric).alias("metric"),
            count_if(~before.eqNullSafe(after)).alias("changed_users"),
            F.sum(before).alias("current_total"),
            F.sum(after).alias("proposed_total"),
        )

    return (
        current.alias("current")
        .join(proposed.alias("proposed"), join_keys, "full")
        .groupBy("window_days")
        .agg(
            array(*map(compare_metric, current.drop(*join_keys).columns)).alias(
                "metrics"
            )
        )
        .select("window_days", inline("metrics"))
    )
