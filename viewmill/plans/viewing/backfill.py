"""Point-in-time backfill of viewing metrics."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmill.operators.periods import MAX_PERIODS
from viewmill.plans.viewing.engagement import (
    CORRECTED_ENGAGEMENT_RULES,
    EngagementRules,
    compute_engagement_metrics,
)
from viewmill.sources import filesystem
from viewmill.sources.tables import read_table, replace_partitions


def backfill_engagement(
    video_views: DataFrame,
    assets: DataFrame,
    asset_genres: DataFrame,
    dates: Iterable[date],
    folder: str,
    only_missing: bool = False,
    rules: EngagementRules = CORRECTED_ENGAGEMENT_RULES,
) -> list[date]:
    """Write signed-in users' metrics for each date to ``folder`` and return the dates written.

    Each date is a partition that is written atomically, and rerunning a date overwrites only that
    partition. Set ``only_missing`` to skip existing partitions when resuming an interrupted run.
    Dates are processed in batches (12 with the default rules) that share one scan of the views.
    """
    spark = video_views.sparkSession
    dates_to_write = [
        day
        for day in sorted(set(dates))
        if not (only_missing and filesystem.exists(spark, f"{folder}/as_of={day}"))
    ]
    views = video_views.dropna(subset="user_id")
    batch_size = MAX_PERIODS // len(rules.windows)
    for start in range(0, len(dates_to_write), batch_size):
        batch_dates = dates_to_write[start : start + batch_size]
        metrics = compute_engagement_metrics(
            views, assets, asset_genres, batch_dates, rules
        )
        replace_partitions(metrics, folder, "as_of", covered=batch_dates)
    return dates_to_write


def read_backfill(
    spark: SparkSession,
    folder: str,
    rules: EngagementRules = CORRECTED_ENGAGEMENT_RULES,
) -> DataFrame:
    """Read the metrics for all backfilled dates in ``folder``."""
    return read_table(spark, folder).select(
        "as_of", "window_days", "user_id", *rules.metrics
    )
