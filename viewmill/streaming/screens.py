"""Streaming jobs that consume the service's first-party screen view log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from viewmill.operators.frames import union_by_name
from viewmill.plans.usage.sessions import (
    SESSION_KEY,
    VIEW_FIELDS,
    get_first_views,
    view_order,
)
from viewmill.sources.batches import (
    KEY_RANGES,
    KeyedTable,
    RangePartitionedLog,
    get_distinct_ranges,
)
from viewmill.sources.schemas import INPUT_SCHEMAS
from viewmill.sources.scratch import materialize, scratch_scope
from viewmill.streaming.job import StreamJob

_ENTRY_SCREEN_KEY = ("market", "base_date", "screen_name")


class ScreenViewIngest(StreamJob):
    """Ingest screen views, deduplicating on ``event_seq`` however late a duplicate arrives.

    Each batch is anti-joined against the output table. Sequence numbers are assigned on first
    arrival, so a batch reads only that column, and only from the affected ranges. Unlike a
    streaming ``dropDuplicates``, this avoids unbounded state and deduplicates before the shuffle.
    """

    inputs = ("screen_views",)

    def __init__(self, spark: SparkSession, folder: str, range_size: int = 1 << 24):
        super().__init__(spark, folder)
        range_expr = expr(f"event_seq div {range_size}")
        self.views = RangePartitionedLog(
            spark, f"{folder}/views", INPUT_SCHEMAS["screen_views"], range_expr
        )

    def read(self) -> DataFrame:
        return self.views.read()

    def writer(self, screen_views: DataFrame) -> DataStreamWriter:
        return screen_views.writeStream.foreachBatch(self._apply)

    def _apply(self, views: DataFrame, batch_id: int) -> None:
        existing = self.views.read(get_distinct_ranges(views, self.views.range_of))
        new_views = views.dropDuplicates(["event_seq"]).join(
            existing, "event_seq", "left_anti"
        )
        self.views.append(batch_id, new_views)


class LandingSessions(StreamJob):
    """Count sessions per market, day and entry screen.

    When a late view becomes the first view of an existing session, the old group's count is
    decremented and the new group's count is incremented.
    """

    inputs = ("screen_views",)
    schema = "market string, base_date date, screen_name string, sessions bigint"
    _first_view_schema = """
        market string, session_installation_id string, session_instance_id string,
        event_seq bigint, screen_name string, ingestion_ntz timestamp_ntz, base_date date
    """

    def __init__(self, spark: SparkSession, folder: str, key_ranges: int = KEY_RANGES):
        super().__init__(spark, folder)
        schema_and_keys = self._first_view_schema, SESSION_KEY
        self.sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            *schema_and_keys,
            ranged_by=SESSION_KEY,
            ranges=key_ranges,
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", self.schema, _ENTRY_SCREEN_KEY
        )

    def read(self) -> DataFrame:
        return self.counts.read()

    def writer(self, screen_views: DataFrame) -> DataStreamWriter:
        return screen_views.writeStream.foreachBatch(self._apply)

    @scratch_scope()
    def _apply(self, views: DataFrame, batch_id: int) -> None:
        # Read the tables as of the previous batch so that replays are idempotent.
        incoming = materialize(get_first_views(views))
        existing = self.sessions.lookup(
            incoming.select(*SESSION_KEY), through=batch_id - 1
        )
        changes = materialize(_find_changed_sessions(existing, incoming))
        self.sessions.upsert(batch_id, changes.select(*SESSION_KEY, "now.*"))

        increments = changes.select("market", "now.*", lit(1).alias("sessions"))
        updates = changes.filter(col("before").isNotNull())
        decrements = updates.select("market", "before.*", lit(-1).alias("sessions"))
        deltas = union_by_name([increments, decrements]).select(
            *_ENTRY_SCREEN_KEY, "sessions"
        )
        counts = (
            union_by_name(
                [
                    deltas,
                    self.counts.lookup(
                        deltas.select(*_ENTRY_SCREEN_KEY).distinct(),
                        through=batch_id - 1,
                    ),
                ]
            )
            .groupBy(*_ENTRY_SCREEN_KEY)
            .agg(F.sum("sessions").alias("sessions"))
        )
        self.counts.upsert(
            batch_id, counts.withColumn("occurs", col("sessions") > 0), "occurs"
        )


def _find_changed_sessions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return sessions whose first view changed from ``before`` (null if new) to ``now``."""
    view = struct(*VIEW_FIELDS)
    sort_key = struct(*view_order())
    return (
        union_by_name([existing.withColumn("stored", view), incoming])
        .groupBy(*SESSION_KEY)
        .agg(min_by(view, sort_key).alias("now"), F.max("stored").alias("before"))
        .filter(~col("now").eqNullSafe(col("before")))
    )
