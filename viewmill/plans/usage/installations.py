"""Metrics on whether an app installation identifies a single user."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, least, lit

from viewmill.plans.usage.activity import filter_organic_views
from viewmill.settings import MAIN_MARKET

# Exclusive lower bounds on the view date for the sharing and single-user metrics, respectively.
SHARING_CUTOFF_DATE = date(2022, 12, 31)
SINGLE_USE_CUTOFF_DATE = date(2023, 12, 31)


def count_users_per_installation(
    screen_views: DataFrame,
    cutoff_date: date = SHARING_CUTOFF_DATE,
    market: str = MAIN_MARKET,
) -> DataFrame:
    """Count distinct signed-in users per installation. Null installation IDs form one group."""
    return (
        filter_organic_views(screen_views, cutoff_date)
        .filter(col("market") == market)
        .groupBy("session_installation_id")
        .agg(count_distinct("user_id").alias("users"))
    )


def single_user_installations(
    screen_views: DataFrame,
    cutoff_date: date = SINGLE_USE_CUTOFF_DATE,
    market: str = MAIN_MARKET,
) -> DataFrame:
    """Count the installations on which exactly one account has signed in."""
    user_counts = count_users_per_installation(screen_views, cutoff_date, market)
    return user_counts.agg(count_if(col("users") == 1).alias("installations"))


def installation_histogram(
    screen_views: DataFrame,
    cutoff_date: date = SHARING_CUTOFF_DATE,
    market: str = MAIN_MARKET,
) -> DataFrame:
    """Count installations with zero (labelled ``'weird'``), one or multiple signed-in users."""
    # Report labels for zero, one and multiple users.
    labels = lit(["weird", "equal to 1", "greater than 1"])
    category = labels[least("users", lit(2)).cast("int")].alias("category")
    user_counts = count_users_per_installation(screen_views, cutoff_date, market)
    return user_counts.groupBy(category).agg(count("*").alias("installations"))
