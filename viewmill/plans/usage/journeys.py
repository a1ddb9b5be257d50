"""User journeys: in-session screen funnels and sign-up attribution."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from viewmill.functions.dates import month_end, seconds_between
from viewmill.operators.frames import union_by_name
from viewmill.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from viewmill.operators.skew import salted_join
from viewmill.operators.statistics import exact_quantiles, value_counts
from viewmill.plans.usage.sessions import (
    LANDING_SCREEN,
    SESSION_KEY,
    filter_valid_session_views,
)
from viewmill.sources.scratch import materialize

PLAYBACK_FUNNEL_STEPS = (LANDING_SCREEN, "Series Detail", "Player")

_INSTALLATION_KEY = ("market", "session_installation_id")


def compute_screen_funnel(
    screen_views: DataFrame, steps: Sequence[str] = PLAYBACK_FUNNEL_STEPS
) -> DataFrame:
    """Count the sessions that reach each funnel step in order, with the median time to each step.

    Steps need not be consecutive views. Sessions are grouped into cohorts by the market, traffic
    type and month of their first view. ``conversion`` is relative to the previous step, or to the
    cohort size for the first step. Each step is an aggregation, which avoids sorting or collecting
    a session's views.
    """
    position = struct("ingestion_ntz", "event_seq")
    views = filter_valid_session_views(
        screen_views, "screen_name", "is_arbitrage_traffic"
    )
    cohort = struct(
        "market", "is_arbitrage_traffic", month_end("ingestion_ntz").alias("month_end")
    )
    sessions = views.groupBy(*SESSION_KEY).agg(
        min_by(cohort, position).alias("cohort"),
        F.min("ingestion_ntz").alias("started_at"),
    )
    sessions_by_step = [materialize(sessions.withColumn("step_no", lit(0)))]
    for step_no, screen in enumerate(steps, start=1):
        step_views = salted_join(
            views.filter(col("screen_name") == screen),
            sessions_by_step[-1],
            SESSION_KEY,
        )
        if step_no > 1:
            step_views = step_views.filter(position > col("reached"))
        first_views = step_views.groupBy(*sessions.columns).agg(
            F.min(position).alias("reached")
        )
        sessions_by_step.append(
            materialize(first_views.withColumn("step_no", lit(step_no)))
        )

    seconds = seconds_between(col("started_at"), col("reached.ingestion_ntz"))
    keys = ["cohort", "step_no"]
    duration_counts = value_counts(
        union_by_name(sessions_by_step).withColumn("seconds", seconds), keys, "seconds"
    )

    def count_sessions_at(step_no: int) -> Column:
        return F.sum(when(col("step_no") == step_no, col("occurrences")).otherwise(0))

    step_metrics = [
        struct(
            lit(step_no).alias("step_no"),
            lit(screen).alias("screen_name"),
            count_sessions_at(step_no).alias("sessions"),
            try_divide(
                count_sessions_at(step_no), count_sessions_at(step_no - 1)
            ).alias("conversion"),
        )
        for step_no, screen in enumerate(steps, start=1)
    ]
    return (
        duration_counts.groupBy("cohort")
        .agg(array(*step_metrics).alias("lines"))
        .select("cohort", inline("lines"))
        .join(
            exact_quantiles(duration_counts, keys, {"median_seconds": 0.5}),
            keys,
            "left",
        )
        .select(
            "cohort.*",
            "step_no",
            "screen_name",
            "sessions",
            "conversion",
            "median_seconds",
        )
    )


def get_sign_up_touchpoints(
    account_created: DataFrame,
    screen_views: DataFrame,
    lookback: timedelta = timedelta(days=14),
) -> DataFrame:
    """Summarise anonymous views on each account's installations in the lookback before sign-up.

    A view is attributed to every account on its installation. To avoid a range join between views
    and accounts, the boundaries of each lookback window are unioned with the views and sorted by
    time. Counts are the difference between the running totals at the two boundaries.
    """
    sign_ups = account_created.dropna().groupBy(col("distinct_id").alias("user_id"))
    sign_ups = materialize(sign_ups.agg(F.min("created_at").alias("signed_up_at")))
    views = screen_views.dropna(subset="session_installation_id")
    installations = (
        views.dropna(subset="user_id").select(*_INSTALLATION_KEY, "user_id").distinct()
    )

    start = col("signed_up_at") - lookback
    end = col("signed_up_at")
    boundaries = [
        struct(ts.alias("time"), lit(sign).alias("sign"))
        for ts, sign in ((start, -1), (end, 1))
    ]
    installation_sign_ups = materialize(installations).join(sign_ups, "user_id")
    anonymous_views = views.filter(col("user_id").isNull()).dropna(
        subset="ingestion_ntz"
    )
    touch = struct("ingestion_ntz", "event_seq", "is_arbitrage_traffic").alias("touch")
    touches = anonymous_views.select(
        *_INSTALLATION_KEY, col("ingestion_ntz").alias("time"), touch
    )
    # Boundary rows have a null touch, so they sort before touches with the same timestamp.
    timeline = with_running_aggregates(
        materialize(
            union_by_name(
                [
                    installation_sign_ups.select("*", inline(array(*boundaries))),
                    touches.distinct(),
                ]
            )
        ),
        _INSTALLATION_KEY,
        ["time", "touch"],
        seen=sum_before(col("touch").isNotNull().cast("long")),
        bought=sum_before(col("touch.is_arbitrage_traffic").cast("long")),
        previous=max_before(col("touch")),
        following=min_after(col("touch")),
    )

    def get_touch_in_window(name: str) -> Column:
        touch_time = col(f"{name}.ingestion_ntz")
        return when((touch_time >= start) & (touch_time < end), col(name))

    totals = timeline.dropna(subset="user_id").groupBy("user_id")
    totals = totals.agg(
        F.sum(col("sign") * col("seen")).alias("touches"),
        F.sum(col("sign") * col("bought")).alias("bought_touches"),
        F.min(get_touch_in_window("following")).alias("first"),
        F.max(get_touch_in_window("previous")).alias("last"),
    )
    return sign_ups.join(totals, "user_id", "left").select(
        *sign_ups.columns,
        *[coalesce(name, lit(0)).alias(name) for name in ("touches", "bought_touches")],
        col("first.ingestion_ntz").alias("first_touch_at"),
        *[_channel(col(name)).alias(f"{name}_channel") for name in ("first", "last")],
    )


def _channel(touch: Column) -> Column:
    is_paid = touch["is_arbitrage_traffic"]
    channel = (
        when(touch.isNull(), "none").when(is_paid, "bought").when(~is_paid, "organic")
    )
    return channel.otherwise("unknown")
