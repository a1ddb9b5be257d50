"""Current consent state per user, maintained through incremental batch upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from viewmill.plans.consent.messages import (
    CONSENT_FLAGS,
    FLAGS_SCHEMA,
    MESSAGE_ORDER,
    QUARANTINE_SCHEMA,
    parse_and_validate_messages,
)
from viewmill.sources.batches import KEY_RANGES, BatchLog, KeyedTable
from viewmill.sources.scratch import materialize, scratch_scope

STATE_SCHEMA = f"""
    user_id string, {FLAGS_SCHEMA}, ingestion_time timestamp_ntz, event_seq bigint, messages bigint
"""


class ConsentState:
    """Each user's latest consent (from any URL) and message count, stored in ``folder``.

    Batches must arrive in ``event_seq`` order. Each batch's highest ``event_seq`` is recorded as a
    high-water mark, and messages at or below it are then skipped. Batches can therefore be replayed,
    overlap, or be split differently after a restart; passing the full log applies only new messages.
    """

    def __init__(self, spark: SparkSession, folder: str, key_ranges: int = KEY_RANGES):
        keys = ["user_id"]
        self.users = KeyedTable(
            spark,
            f"{folder}/users",
            STATE_SCHEMA,
            keys,
            ranged_by=keys,
            ranges=key_ranges,
        )
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    @scratch_scope()
    def apply(self, consent_events: DataFrame) -> None:
        """Upsert user state from unprocessed messages, quarantining invalid ones."""
        new_events = _filter_unprocessed(self.users.log, consent_events)
        (batch_number,) = new_events.agg(F.max("event_seq")).first()
        if batch_number is None:
            return
        messages, rejected = parse_and_validate_messages(
            new_events, required=["user_id", "ingestion_time"]
        )
        self.quarantine.append(
            batch_number, _filter_unprocessed(self.quarantine, rejected)
        )
        updates = materialize(
            _aggregate_user_state(messages.withColumn("messages", lit(1)))
        )
        existing_state = self.users.lookup(updates.select("user_id"))
        self.users.upsert(
            batch_number, _aggregate_user_state(existing_state.unionByName(updates))
        )

    def applied(self) -> list[int]:
        """Return the highest ``event_seq`` of each applied batch."""
        return self.users.log.applied()

    def read(self) -> DataFrame:
        """Return the current state, one row per user."""
        return self.users.read()


def split_by_event_seq(consent_events: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a message backlog into consecutive, equal-width ``event_seq`` ranges."""
    min_seq, max_seq = consent_events.agg(
        F.min("event_seq"), F.max("event_seq")
    ).first()
    if min_seq is None:
        return []
    bounds = [
        min_seq + (max_seq + 1 - min_seq) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        consent_events.filter(col("event_seq").between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
        if start < end
    ]


def _filter_unprocessed(batch_log: BatchLog, messages: DataFrame) -> DataFrame:
    latest_batch = next(batch_log.newest_first(), None)
    return (
        messages.filter(col("event_seq") > latest_batch.number)
        if latest_batch
        else messages
    )


def _aggregate_user_state(df: DataFrame) -> DataFrame:
    latest = max_by(struct(*CONSENT_FLAGS, *MESSAGE_ORDER), struct(*MESSAGE_ORDER))
    message_count = F.sum("messages").alias("messages")
    user_state = df.groupBy("user_id").agg(latest.alias("latest"), message_count)
    return user_state.select("user_id", "latest.*", "messages")
