"""Time interval operations that avoid pairwise joins between the rows of a key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from viewmill.operators.frames import union_by_name
from viewmill.operators.running import min_after, sum_before, with_running_aggregates
from viewmill.sources.scratch import materialize

_OPENS, _HAPPENS, _CLOSES = range(3)


def with_chain_start(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Sessionize intervals at most ``max_gap`` apart, adding each chain's start as ``chain_start``.

    Intervals run from ``started_at`` to ``ended_at`` and may overlap. Each key is sorted in one
    task, so first pre-aggregate raw events to one interval per time bucket of length ``max_gap``.
    The date range then bounds the number of rows per key.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    cutoff = (
        F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap
    )
    is_chain_start = cutoff.isNull() | (col("started_at") > cutoff)
    marked = intervals.withColumn(
        "chain_start", when(is_chain_start, col("started_at"))
    )
    return marked.withColumn("chain_start", F.max("chain_start").over(window))


def count_events_in_window(
    starts: DataFrame, events: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Count each key's events from each distinct start ``time`` through ``time + duration``.

    ``events`` has a ``time`` and an ``events`` count. The result has the total count and the
    ``first_time`` in each window. A range join would compare every start with every event of its
    key, so the window bounds are sorted with the events and their running counts are subtracted.
    """
    time = col("time")
    endpoints = array(
        struct(time, lit(_OPENS).alias("kind")),
        struct((time + duration).alias("time"), lit(_CLOSES).alias("kind")),
    )
    bounds = starts.distinct().select(*keys, time.alias("start"), inline(endpoints))
    timeline = with_running_aggregates(
        materialize(union_by_name([bounds, events.withColumn("kind", lit(_HAPPENS))])),
        keys,
        ["time", "kind"],
        so_far=sum_before(col("events")),
        next_time=min_after(when(col("kind") == _HAPPENS, time)),
    )
    is_window_start = col("kind") == _OPENS
    event_count = F.sum(when(is_window_start, -col("so_far")).otherwise(col("so_far")))
    return (
        timeline.filter(col("kind") != _HAPPENS)
        .groupBy(*keys, col("start").alias("time"))
        .agg(
            event_count.alias("events"),
            when(event_count > 0, F.min("next_time")).alias("first_time"),
        )
    )
