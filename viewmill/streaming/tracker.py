"""Streaming jobs that consume client-side tracker events."""

from collections import defaultdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    min_by,
    row_number,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from viewmill.functions.dates import start_of_day, time_bucket
from viewmill.operators.frames import union_by_name
from viewmill.operators.intervals import with_chain_start
from viewmill.plans.identity.stitching import DEVICE_KEY, build_device_user_map
from viewmill.sources.batches import KEY_RANGES, KeyedTable
from viewmill.sources.scratch import materialize, scratch_scope
from viewmill.streaming.job import StreamJob, build_upsert_writer


class SlidingTraffic(StreamJob):
    """Count total and signed-in tracker events per market and sliding event-time window."""

    inputs = ("tracker_views",)
    schema = """
        market string, window_start timestamp_ntz, window_end timestamp_ntz, view_count bigint,
        signed_in_views bigint
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        step: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.length, self.step = length, step
        self.counts = KeyedTable(
            spark, f"{folder}/counts", self.schema, ["market", "window_start"]
        )

    def read(self) -> DataFrame:
        return self.counts.read()

    def writer(self, tracker_views: DataFrame) -> DataStreamWriter:
        counts = (
            tracker_views.groupBy(
                "market", window("event_time", self.length, self.step)
            )
            .agg(
                count("*").alias("view_count"),
                count("user_id").alias("signed_in_views"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        return build_upsert_writer(counts, self.counts)


class SharedDevices(StreamJob):
    """Track multi-user devices with their user count, first user and the time sharing began.

    :attr:`pairs` stores the full device-to-user mapping. Only the devices present in a batch are
    re-aggregated.
    """

    inputs = ("tracker_views",)
    schema = """
        market string, device_id string, users bigint, first_user_id string,
        shared_since timestamp_ntz
    """
    _pair_schema = "market string, device_id string, user_id string, first_event_time timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str, key_ranges: int = KEY_RANGES):
        super().__init__(spark, folder)
        schema_and_keys = self._pair_schema, [*DEVICE_KEY, "user_id"]
        self.pairs = KeyedTable(
            spark,
            f"{folder}/pairs",
            *schema_and_keys,
            ranged_by=DEVICE_KEY,
            ranges=key_ranges,
        )
        self.devices = KeyedTable(spark, f"{folder}/devices", self.schema, DEVICE_KEY)

    def read(self) -> DataFrame:
        return self.devices.read()

    def writer(self, tracker_views: DataFrame) -> DataStreamWriter:
        events = tracker_views.dropna(subset=["user_id", "device_id", "event_time"])
        return events.writeStream.foreachBatch(self._apply)

    @scratch_scope()
    def _apply(self, events: DataFrame, batch_id: int) -> None:
        incoming = materialize(build_device_user_map(events))
        first_seen = col("first_event_time")
        existing = self.pairs.lookup(
            incoming.select(*DEVICE_KEY).distinct(), through=batch_id - 1
        )
        pairs = union_by_name(
            [incoming, existing.withColumn("before", first_seen)]
        ).groupBy(*DEVICE_KEY, "user_id")
        has_changed = ~F.min(first_seen).eqNullSafe(F.min("before"))
        pairs = materialize(
            pairs.agg(
                F.min(first_seen).alias("first_event_time"),
                has_changed.alias("has_changed"),
            )
        )
        self.pairs.upsert(batch_id, pairs.filter("has_changed"))
        self.devices.upsert(batch_id, _summarise_shared_devices(pairs))


class DeviceVisits(StreamJob):
    """Sessionize each device's events into visits, splitting on inactivity longer than ``gap``.

    A late event may extend a stored visit or merge two, in which case their rows are replaced.
    Spark's session windows cannot do this without a watermark.
    """

    inputs = ("tracker_views",)
    schema = """
        market string, device_id string, started_at timestamp_ntz, ended_at timestamp_ntz,
        view_count bigint, signed_in_views bigint
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        key_ranges: int = KEY_RANGES,
    ):
        super().__init__(spark, folder)
        self.gap = gap
        keys = [*DEVICE_KEY, "started_at"]
        self.visits = KeyedTable(
            spark,
            f"{folder}/visits",
            self.schema,
            keys,
            ranged_by=DEVICE_KEY,
            ranges=key_ranges,
        )

    def read(self) -> DataFrame:
        return self.visits.read()

    def writer(self, tracker_views: DataFrame) -> DataStreamWriter:
        events = tracker_views.dropna(subset=["device_id", "event_time"])
        return events.writeStream.foreachBatch(self._apply)

    @scratch_scope()
    def _apply(self, events: DataFrame, batch_id: int) -> None:
        # A device's events in the same gap-sized time bucket always belong to the same visit.
        incoming = materialize(
            events.groupBy(
                *DEVICE_KEY, time_bucket(col("event_time"), self.gap).alias("slot")
            ).agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                count("*").alias("view_count"),
                count("user_id").alias("signed_in_views"),
            )
        )
        intervals = with_chain_start(
            union_by_name([*self._in_reach(incoming), incoming]), DEVICE_KEY, self.gap
        )
        self.visits.upsert(batch_id, _find_changed_visits(intervals), "stands")

    def _in_reach(self, incoming: DataFrame) -> list[DataFrame]:
        """Look up stored visits for the batch's devices, skipping those too old to be merged.

        Key ranges are read in groups of similar lateness, so a very late event scans the history
        of its own range only. Filtering on ``ended_at`` is safe because it never decreases.
        """
        range_expr = self.visits.log.range_of
        min_dates = dict(
            incoming.groupBy(range_expr).agg(F.min("started_at").cast("date")).collect()
        )
        latest_date = max(min_dates.values(), default=None)
        ranges_by_lateness = defaultdict(dict)
        for range_id, min_date in min_dates.items():
            ranges_by_lateness[(latest_date - min_date).days.bit_length() // 2][
                range_id
            ] = min_date
        return [
            self.visits.lookup(
                incoming.filter(range_expr.isin(*dates_by_range)).select(*DEVICE_KEY),
                where=col("ended_at")
                >= start_of_day(min(dates_by_range.values())) - self.gap,
            )
            for dates_by_range in ranges_by_lateness.values()
        ]


def _summarise_shared_devices(pairs: DataFrame) -> DataFrame:
    # Spark applies the top-2 limit before the shuffle, which avoids skew from cloned device IDs.
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy(
        "first_event_time", "user_id"
    )
    first_users = (
        pairs.withColumn("place", row_number().over(device_window))
        .filter(col("place") <= 2)
        .groupBy(*DEVICE_KEY)
        .agg(
            min_by("user_id", "place").alias("first_user_id"),
            F.max("first_event_time").alias("shared_since"),
        )
    )
    user_counts = pairs.groupBy(*DEVICE_KEY).agg(count("*").alias("users"))
    return user_counts.filter(col("users") > 1).join(first_users, list(DEVICE_KEY))


def _find_changed_visits(intervals: DataFrame) -> DataFrame:
    """Return new or updated visits, plus tombstones (``stands`` is false) for superseded ones."""
    is_new = col("slot").isNotNull()
    superseded_start = when(
        ~is_new & (col("started_at") != col("chain_start")), col("started_at")
    )
    visits = intervals.groupBy(*DEVICE_KEY, "chain_start").agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("view_count").alias("view_count"),
        F.sum("signed_in_views").alias("signed_in_views"),
        bool_or(is_new).alias("has_changed"),
        collect_list(superseded_start).alias("swallowed"),
    )
    return (
        visits.filter("has_changed")
        .withColumn(
            "started_at", explode(array_append("swallowed", col("chain_start")))
        )
        .withColumn("stands", col("started_at") == col("chain_start"))
    )
