"""Viewing totals per user and day, maintained from incremental loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from viewmill.functions.dates import start_of_day
from viewmill.sources.batches import BatchLog
from viewmill.sources.tables import read_table, replace_partitions

_TOTALS_SCHEMA = """
    user_id string, base_date date, view_rows bigint, entitlements bigint, watch_seconds bigint,
    last_loaded_at timestamp_ntz
"""
_PLAYBACKS_SCHEMA = """
    base_date date, user_id string, entitlement_id string, total_duration_sec bigint,
    loaded_at timestamp_ntz
"""


class DailyViewing:
    """Daily viewing totals stored in ``folder`` and partitioned by ``base_date``.

    Distinct counts are not additive, so the five source columns are retained for every batch. Dates
    affected by a new batch are recomputed from all batches that contain them, and only those
    partitions are overwritten. Every step is idempotent, so an interrupted merge can be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.totals = f"{folder}/totals"
        self.playbacks = BatchLog(spark, f"{folder}/playbacks", _PLAYBACKS_SCHEMA)
        self.merged_days = BatchLog(
            spark, f"{folder}/merged_days", "base_date date, load bigint"
        )

    def merge(self, batch_id: int, video_views: DataFrame) -> None:
        """Merge a batch, including any late-arriving rows. Skip it if it was already merged."""
        if self.merged_days.has(batch_id):
            return
        valid_views = video_views.dropna(subset=["user_id", "base_date"])
        self.playbacks.append(batch_id, valid_views.sortWithinPartitions("base_date"))
        batch_dates = (
            self.playbacks.read_batches(batch_id).select("base_date").distinct()
        )

        # Filter on literal dates so that predicate pushdown skips the row groups of other dates.
        is_affected = col("base_date").isin(
            [row.base_date for row in batch_dates.collect()]
        )
        prior_batches = (
            self.merged_days.read()
            .filter(is_affected)
            .select("load")
            .distinct()
            .collect()
        )
        playbacks = self.playbacks.read_batches(
            batch_id, *[row.load for row in prior_batches]
        )
        totals = _compute_daily_totals(playbacks.filter(is_affected)).hint(
            "rebalance", "base_date"
        )
        replace_partitions(totals, self.totals, "base_date")
        self.merged_days.append(
            batch_id, batch_dates.withColumn("load", lit(batch_id).cast("long"))
        )

    def applied(self) -> list[int]:
        """Return the IDs of the batches that have been merged."""
        return self.merged_days.applied()

    def read(self) -> DataFrame:
        """Read the totals, with one row per user and day."""
        return read_table(self.spark, self.totals, _TOTALS_SCHEMA)


def split_by_load_date(
    video_views: DataFrame, split_dates: Sequence[date]
) -> list[DataFrame]:
    """Split viewing records by ``loaded_at``, starting a new batch at midnight on each split date."""
    batches, remaining_views = [], video_views
    for split_date in sorted(split_dates):
        batches.append(
            remaining_views.filter(col("loaded_at") < start_of_day(split_date))
        )
        remaining_views = video_views.filter(
            col("loaded_at") >= start_of_day(split_date)
        )
    return [*batches, remaining_views]


def _compute_daily_totals(playbacks: DataFrame) -> DataFrame:
    return playbacks.groupBy("user_id", "base_date").agg(
        count("*").alias("view_rows"),
        count_distinct("entitlement_id").alias("entitlements"),
        F.sum("total_duration_sec").alias("watch_seconds"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
