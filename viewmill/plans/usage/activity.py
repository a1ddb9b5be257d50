"""Active users and retention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from viewmill.functions.dates import month_end, calendar_months_between
from viewmill.operators.frames import union_by_name
from viewmill.settings import ACTIVITY_CUTOFF_DATE


def filter_organic_views(screen_views: DataFrame, cutoff_date: date) -> DataFrame:
    """Return organic views after ``cutoff_date``, excluding paid and unclassified traffic."""
    return screen_views.filter(
        (col("base_date") > cutoff_date) & ~col("is_arbitrage_traffic")
    )


def visitor_id() -> Column:
    """Return a screen view's user ID, falling back to its app installation ID."""
    return coalesce("user_id", "session_installation_id")


def count_rolling_active_users(
    screen_views: DataFrame,
    windows: Sequence[int] = (14, 30),
    cutoff_date: date = ACTIVITY_CUTOFF_DATE,
) -> DataFrame:
    """Count exact distinct visitors per market for each day and its rolling windows.

    An N-day window covers the day itself and the N days before it. A visitor is counted once per
    window, by their latest active day, so each active day starts an interval that lasts until the
    next one. Intervals are counted by start date and length, and only this small aggregate, rather
    than the raw visits, is exploded over the following days.
    """
    max_interval_days = max(windows) + 1
    active_days = (
        filter_organic_views(screen_views, cutoff_date)
        .filter(visitor_id().isNotNull())
        .select(visitor_id().alias("visitor"), "market", "base_date")
        .distinct()
    )
    visitor_window = Window.partitionBy("visitor", "market").orderBy("base_date")
    interval_days = least(
        datediff(lead("base_date").over(visitor_window), "base_date"),
        lit(max_interval_days),
    )

    def count_visitors_within(days: int) -> Column:
        return F.sum(when(col("age") <= days, col("count")))

    return (
        active_days.withColumn("stretch", interval_days)
        .groupBy("market", "base_date", "stretch")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("stretch") - 1)))
        .groupBy("market", date_add("base_date", "age").alias("base_date"))
        .agg(
            count_visitors_within(0).alias("users_day"),
            *[count_visitors_within(days).alias(f"users_{days}d") for days in windows],
        )
        .filter(col("users_day").isNotNull())
    )


def compute_cohort_retention(
    account_created: DataFrame, screen_views: DataFrame
) -> DataFrame:
    """Compute the share of each monthly cohort active in its sign-up month and each later month."""
    sign_ups = account_created.select(
        col("distinct_id").alias("user_id"), month_end("created_at").alias("signed_up")
    )
    visits = screen_views.select("user_id", month_end("base_date").alias("visited"))
    # collect_set stays small: it holds at most one entry per calendar month for each account.
    accounts = (
        union_by_name([sign_ups, visits])
        .filter(col("user_id").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(
            F.min("signed_up").alias("cohort_month_end"),
            collect_set("visited").alias("months"),
        )
        .filter(col("cohort_month_end").isNotNull())
    )
    # Append a null sentinel month to every account; its count gives the cohort size.
    months = explode(array_append("months", lit(None).cast("date")))
    months_since = col("months_since")
    cohort_window = Window.partitionBy("cohort_month_end")
    cohort_size = F.max(when(months_since.isNull(), col("count"))).over(cohort_window)
    return (
        accounts.withColumn("month", months)
        .withColumn(
            "months_since", calendar_months_between("cohort_month_end", "month")
        )
        .groupBy("cohort_month_end", months_since)
        .count()
        .select(
            "cohort_month_end",
            months_since,
            cohort_size.alias("cohort_users"),
            col("count").alias("active_users"),
            (col("count") / cohort_size).alias("retention"),
        )
        .filter(months_since >= 0)
    )
