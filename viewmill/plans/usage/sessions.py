"""Session summaries and screen navigation.

A session is one launch of an app installation. It has no inactivity timeout and can span midnight.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    first,
    max_by,
    min_by,
    struct,
    when,
)

from viewmill.functions.dates import start_of_day
from viewmill.operators.keyed import first_per_key, nulls_last
from viewmill.operators.running import (
    min_after,
    with_row_number,
    with_running_aggregates,
)
from viewmill.operators.skew import estimate_salt_buckets, get_shuffle_partitions

SESSION_KEY = ("market", "session_installation_id", "session_instance_id")
VIEW_FIELDS = ("event_seq", "screen_name", "ingestion_ntz", "base_date")

# The personalised home screen and the market in which landing sessions are tracked.
LANDING_SCREEN = "For You"
LANDING_MARKET = "CH"


def view_order() -> list[Column]:
    """Return the sort keys for a session's views: timestamp (nulls last), then arrival order."""
    return [*nulls_last("ingestion_ntz"), col("event_seq")]


def get_first_views(screen_views: DataFrame) -> DataFrame:
    """Return the first view of each session."""
    return first_per_key(
        screen_views.select(*SESSION_KEY, *VIEW_FIELDS), SESSION_KEY, view_order()
    )


def landing_sessions(
    screen_views: DataFrame, screen: str = LANDING_SCREEN, market: str = LANDING_MARKET
) -> DataFrame:
    """Count daily sessions that start on ``screen``, ordered by date."""
    return (
        get_first_views(screen_views.filter(col("market") == market))
        .filter(col("screen_name") == screen)
        .groupBy("base_date", start_of_day(col("base_date")).alias("day_start"))
        .agg(count("*").alias("screen_views"))
        .orderBy(asc_nulls_last("base_date"))
    )


def screen_index(screen_views: DataFrame) -> DataFrame:
    """Number the views within each session. Redelivered views are not deduplicated."""
    views = screen_views.select(*SESSION_KEY, *VIEW_FIELDS)
    numbered_views = with_row_number(views, SESSION_KEY, view_order(), "screen_index")
    return numbered_views.select(*SESSION_KEY, "screen_index", *VIEW_FIELDS)


def session_summaries(screen_views: DataFrame) -> DataFrame:
    """Summarise each valid session: time range, entry and exit screens, view count and first user.

    Most sessions are aggregated after a single shuffle on the session key. Only skewed sessions
    are distributed across all tasks and need a second shuffle to merge their partial aggregates.
    """
    views = filter_valid_session_views(screen_views, "screen_name", "user_id")
    salt_buckets = estimate_salt_buckets(views, SESSION_KEY)
    non_skewed_views = (
        views if salt_buckets is None else views.filter(salt_buckets == 1)
    )
    grouped_views = non_skewed_views.repartition(
        get_shuffle_partitions(views), *SESSION_KEY
    ).groupBy(*views.columns)
    # Aggregating a struct forces a sort-based aggregation, with the session key first. One sort
    # then serves both deduplication and the summary, whereas distinct() would add two hash tables.
    position = struct("ingestion_ntz", "event_seq")
    summaries = _summarise_sessions(
        grouped_views.agg(first(position).alias("position"))
    )
    if salt_buckets is None:
        return summaries
    skewed_views = (
        views.filter(salt_buckets > 1).distinct().withColumn("position", position)
    )
    return summaries.unionByName(_summarise_sessions(skewed_views))


def count_screen_transitions(screen_views: DataFrame) -> DataFrame:
    """Count transitions between consecutive screens. A null ``to_screen`` marks a session exit."""
    views = filter_valid_session_views(screen_views, "screen_name").filter(
        col("screen_name").isNotNull()
    )
    order_by = ["ingestion_ntz", "event_seq"]
    next_view = min_after(struct(*order_by, "screen_name"))
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("market", "from_screen")
    )
    return (
        with_running_aggregates(views, SESSION_KEY, order_by, following=next_view)
        # Duplicate views are adjacent after sorting, so keeping the last needs no extra shuffle.
        .filter(~col("event_seq").eqNullSafe(col("following.event_seq")))
        .groupBy(
            "market",
            col("screen_name").alias("from_screen"),
            col("following.screen_name").alias("to_screen"),
        )
        .agg(count("*").alias("transitions"))
        .withColumn("share", col("transitions") / total_outgoing)
    )


def filter_valid_session_views(
    screen_views: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return views with a non-null session key and timestamp."""
    required_columns = [*SESSION_KEY, "ingestion_ntz"]
    return screen_views.dropna(subset=required_columns).select(
        *required_columns, "event_seq", *extra_columns
    )


def _summarise_sessions(views: DataFrame) -> DataFrame:
    """Aggregate deduplicated views per session, using ``position`` to order them."""
    position = col("position")
    first_user = min_by("user_id", when(col("user_id").isNotNull(), position))
    starts_anonymous = min_by("user_id", position).isNull()
    return views.groupBy(*SESSION_KEY).agg(
        F.min("ingestion_ntz").alias("started_at"),
        F.max("ingestion_ntz").alias("ended_at"),
        min_by("screen_name", position).alias("entry_screen"),
        max_by("screen_name", position).alias("exit_screen"),
        count("*").alias("view_count"),
        first_user.alias("user_id"),
        (starts_anonymous & first_user.isNotNull()).alias("signed_in_midway"),
    )
