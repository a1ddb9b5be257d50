"""Streaming jobs that consume consent messages."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from viewmill.functions.dates import time_bucket
from viewmill.operators.frames import union_by_name
from viewmill.operators.intervals import count_events_in_window
from viewmill.operators.keyed import last_per_key, semi_join
from viewmill.plans.audiences.selection import DEFAULT_HEAVY_VIEWER_RULE, HeavyViewing
from viewmill.plans.consent.messages import (
    AD_DESTINATION,
    FLAGS_SCHEMA,
    MESSAGE_ORDER,
    QUARANTINE_SCHEMA,
    latest_where,
    is_profile_eligible,
    read_messages,
    parse_and_validate_messages,
)
from viewmill.sources.batches import (
    KEY_RANGES,
    BatchLog,
    KeyedTable,
    RangePartitionedLog,
    get_distinct_ranges,
)
from viewmill.sources.scratch import materialize, scratch_scope
from viewmill.streaming.job import StreamJob, build_upsert_writer


class LatestConsent(StreamJob):
    """Maintain the latest profile-eligible consent message for each user.

    Invalid messages go to :attr:`quarantine`. Each batch upserts its latest message per user
    without reading existing rows, because the table resolves conflicts by keeping the newer one.
    """

    inputs = ("consent_events",)
    schema = f"""
        user_id string, {FLAGS_SCHEMA}, device_platform string, ingestion_time timestamp_ntz,
        event_seq bigint
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.users = KeyedTable(
            spark, f"{folder}/users", self.schema, ["user_id"], MESSAGE_ORDER
        )
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def read(self) -> DataFrame:
        return self.users.read()

    def writer(self, consent_events: DataFrame) -> DataStreamWriter:
        return consent_events.writeStream.foreachBatch(self._apply)

    @scratch_scope()
    def _apply(self, events: DataFrame, batch_id: int) -> None:
        messages, rejected = parse_and_validate_messages(events)
        self.quarantine.append(batch_id, rejected)
        eligible = messages.filter(col("user_id").isNotNull() & is_profile_eligible())
        latest = last_per_key(
            eligible.select(*self.users.columns), ["user_id"], MESSAGE_ORDER
        )
        self.users.upsert(batch_id, latest)


class AudienceMembers(StreamJob):
    """Maintain the audience of heavy viewers whose latest consent allows a destination.

    Both streams feed one per-user aggregation, so arrival order does not matter. A user is removed
    when they withdraw consent or a correction lowers their watch time below the threshold.
    Totals are specific to a reporting day, so each day has a subfolder and reprocesses all input.
    """

    inputs = ("video_views", "consent_events")
    schema = "user_id string, duration bigint, consent_date date"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        flag: str = AD_DESTINATION,
        rule: HeavyViewing = DEFAULT_HEAVY_VIEWER_RULE,
    ):
        super().__init__(spark, f"{folder}/{as_of}")
        self.as_of = as_of
        self.flag = flag
        self.rule = rule
        self.members = KeyedTable(
            spark, f"{self.folder}/members", self.schema, ["user_id"]
        )

    def read(self) -> DataFrame:
        return self.members.read()

    def writer(
        self, video_views: DataFrame, consent_events: DataFrame
    ) -> DataStreamWriter:
        views = video_views.filter(self.rule.counts(self.as_of))
        consents = (
            read_messages(consent_events)
            .filter(
                is_profile_eligible() & col("user_id").startswith(self.rule.id_prefix)
            )
            .select("user_id", self.flag, "consent_date", *MESSAGE_ORDER)
        )
        is_consent_event = col("event_seq").isNotNull()
        users = (
            union_by_name([views.select("user_id", "total_duration_sec"), consents])
            .groupBy("user_id")
            .agg(
                F.sum("total_duration_sec").alias("duration"),
                latest_where(is_consent_event, self.flag, "consent_date").alias(
                    "answer"
                ),
            )
            .select("user_id", "duration", "answer.*")
        )
        is_member = (col("duration") >= self.rule.min_seconds) & col(self.flag)
        return build_upsert_writer(
            users.withColumn("is_member", is_member), self.members, "is_member"
        )


class SignUpConsent(StreamJob):
    """Count each account's consent messages within a window after sign-up (24 hours by default).

    A stream-stream outer join would require a watermark. Instead, all message timestamps are stored
    by time bucket, and each batch recomputes its users' sign-ups in the affected buckets.
    """

    inputs = ("account_created", "consent_events")
    schema = """
        user_id string, created_at timestamp_ntz, answers bigint, first_answer_at timestamp_ntz
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = timedelta(hours=24),
        key_ranges: int = KEY_RANGES,
    ):
        super().__init__(spark, folder)
        self.within = within
        keys = ["user_id", "created_at"]
        self.sign_ups = KeyedTable(
            spark,
            f"{folder}/sign_ups",
            self.schema,
            keys,
            ranged_by=["user_id"],
            ranges=key_ranges,
        )
        log_schema = "user_id string, time timestamp_ntz, events bigint"
        self.answers = RangePartitionedLog(
            spark, f"{folder}/answers", log_schema, self._period(col("time"))
        )

    def read(self) -> DataFrame:
        return self.sign_ups.read()

    def writer(
        self, account_created: DataFrame, consent_events: DataFrame
    ) -> DataStreamWriter:
        sign_ups = account_created.select("distinct_id", "created_at", lit(True))
        consents = read_messages(consent_events).select(
            "user_id", "ingestion_time", lit(False)
        )
        events = sign_ups.union(consents).toDF("user_id", "time", "is_sign_up").dropna()
        return events.writeStream.foreachBatch(self._apply)

    @scratch_scope()
    def _apply(self, events: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            events.groupBy(*events.columns).agg(count("*").alias("events"))
        )
        self.answers.append(batch_id, incoming.filter(~col("is_sign_up")))

        users = incoming.select("user_id").distinct()
        window_bounds = col("time"), col("time") - self.within
        buckets = get_distinct_ranges(
            incoming, explode(array(*map(self._period, window_bounds)))
        )
        existing = self.sign_ups.lookup(
            users, where=self._period(col("created_at")).isin(buckets)
        )
        sign_ups = incoming.filter("is_sign_up").select("user_id", "time")
        sign_ups = sign_ups.union(existing.select("user_id", "created_at"))
        consents = semi_join(
            self.answers.read(buckets | {bucket + 1 for bucket in buckets}), users
        )
        consent_counts = count_events_in_window(
            sign_ups, consents, ["user_id"], self.within
        )
        self.sign_ups.upsert(batch_id, consent_counts.toDF(*self.sign_ups.columns))

    def _period(self, timestamp: Column) -> Column:
        """Return the time bucket. A sign-up's consent window spans at most two adjacent buckets."""
        return time_bucket(timestamp, max(self.within, timedelta(weeks=1))).cast("long")
