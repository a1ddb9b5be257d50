"""Consent history, built from all messages regardless of date or URL."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
)

from viewmill.functions.dates import days_before
from viewmill.operators.frames import listed, union_by_name
from viewmill.operators.keyed import last_per_key
from viewmill.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from viewmill.plans.consent.messages import AD_DESTINATION, CONSENT_FLAGS, MESSAGE_ORDER
from viewmill.settings import HISTORY_CUTOFF_DATE
from viewmill.sources.scratch import materialize


def build_consent_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's flags, with ``valid_from`` and ``valid_to``.

    Validity intervals are contiguous and the last is open-ended. Messages with the same timestamp
    are deduplicated per user, keeping the highest ``event_seq``.
    """
    flags = struct(*CONSENT_FLAGS).alias("flags")
    valid_messages = messages.dropna(subset=["user_id", "ingestion_time"])
    states = valid_messages.select("user_id", *MESSAGE_ORDER, flags)
    states = materialize(
        last_per_key(states, ["user_id", "ingestion_time"], ["event_seq"])
    )

    previous_state = max_before(struct("ingestion_time", "flags"))
    changes = (
        with_running_aggregates(
            states, ["user_id"], ["ingestion_time"], previous=previous_state
        )
        .filter(~col("flags").eqNullSafe(col("previous.flags")))
        .select("user_id", col("ingestion_time").alias("valid_from"), "flags.*")
    )
    versions = with_running_aggregates(
        materialize(changes),
        ["user_id"],
        ["valid_from"],
        earlier=sum_before(lit(1)),
        valid_to=min_after(col("valid_from")),
    )
    version_no = (col("earlier") + 1).cast("int").alias("version_no")
    return versions.select(
        "user_id", version_no, "valid_from", "valid_to", *CONSENT_FLAGS
    )


def compute_daily_totals(
    messages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count consenting users at end of day, and users gained and lost, per day and flag."""
    baseline_date = days_before(first_day, 1)
    states = _get_end_of_day_states(messages, baseline_date, *CONSENT_FLAGS).filter(
        col("day") <= last_day
    )

    user_window = Window.partitionBy("user_id").orderBy("day")
    indicators = {
        flag: col(flag).eqNullSafe(True).cast("int") for flag in CONSENT_FLAGS
    }
    deltas = states.select(
        "day",
        *[
            (value - lag(value, 1, 0).over(user_window)).alias(flag)
            for flag, value in indicators.items()
        ]
    ).unpivot("day", list(CONSENT_FLAGS), "flag_name", "step")

    date_spine = listed(messages.sparkSession, "flag_name", CONSENT_FLAGS).withColumn(
        "day", explode(sequence(lit(first_day), lit(last_day)))
    )
    daily_changes = (
        union_by_name([deltas, date_spine])
        .groupBy(col("day").alias("report_date"), "flag_name")
        .agg(
            count_if(col("step") > 0).alias("gained"),
            count_if(col("step") < 0).alias("lost"),
        )
    )
    cumulative_window = Window.partitionBy("flag_name").orderBy("report_date")
    granted_users = (
        F.sum(col("gained") - col("lost"))
        .over(cumulative_window)
        .alias("granted_users")
    )
    totals = daily_changes.select(
        "report_date", "flag_name", granted_users, "gained", "lost"
    )
    return totals.filter(col("report_date").between(first_day, last_day))


def aggregate_viewing_by_consent_state(
    video_views: DataFrame,
    messages: DataFrame,
    flag: str = AD_DESTINATION,
    cutoff_date: date = HISTORY_CUTOFF_DATE,
) -> DataFrame:
    """Aggregate daily viewing by the viewer's end-of-day consent state for ``flag``."""
    state_label = (
        when(col(flag), "granted").when(~col(flag), "refused").otherwise("unanswered")
    )
    daily_states = _get_end_of_day_states(messages, cutoff_date, flag).select(
        "user_id", col("day").alias("base_date"), state_label.alias("answer")
    )
    daily_views = (
        video_views.filter(col("base_date") > cutoff_date)
        .groupBy("user_id", "base_date")
        .agg(
            count("*").alias("view_rows"),
            F.sum("total_duration_sec").alias("watch_seconds"),
        )
    )
    # Window partitions are bounded: each user has at most one consent and one viewing row per day.
    is_view_row = col("answer").isNull()
    user_window = Window.partitionBy("user_id").orderBy("base_date", is_view_row)
    effective_state = coalesce(
        last("answer", ignorenulls=True).over(user_window), lit("no_record")
    )
    return (
        union_by_name([daily_views, daily_states])
        .withColumn("consent_state", effective_state)
        .filter(is_view_row)
        .groupBy("base_date", "consent_state")
        .agg(
            F.sum("view_rows").alias("view_rows"),
            count("user_id").alias("users"),
            F.sum("watch_seconds").alias("watch_seconds"),
        )
    )


def _get_end_of_day_states(
    messages: DataFrame, baseline_date: date, *flags: str
) -> DataFrame:
    """Return the latest flags per user and ``day``, clamping older dates to ``baseline_date``."""
    day = greatest("consent_date", lit(baseline_date)).alias("day")
    valid_messages = messages.dropna(subset=["user_id", "ingestion_time"])
    daily_messages = valid_messages.select("user_id", day, *MESSAGE_ORDER, *flags)
    return last_per_key(daily_messages, ["user_id", "day"], MESSAGE_ORDER).drop(
        *MESSAGE_ORDER
    )
