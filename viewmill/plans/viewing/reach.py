"""Approximate distinct viewer and playback counts over any window, based on daily sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, explode, lit

from viewmill.functions.sketches import distinct_sketch, estimate_distinct_from_sketches
from viewmill.settings import LOOKBACK_WINDOWS
from viewmill.sources.batches import KeyedTable

_GROUP_KEYS = ["base_date", "device_platform"]
_SKETCH_SCHEMA = (
    "base_date date, device_platform string, viewers binary, playbacks binary"
)


class ReachSketches:
    """Viewer and playback sketches per date and platform, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.sketches = KeyedTable(spark, folder, _SKETCH_SCHEMA, _GROUP_KEYS)

    def summarise(self, video_views: DataFrame) -> None:
        """Upsert sketches for each date and platform in ``video_views``, replacing existing ones."""
        daily_sketches = (
            video_views.dropna(subset=_GROUP_KEYS)
            .groupBy(*_GROUP_KEYS)
            .agg(
                distinct_sketch("user_id").alias("viewers"),
                distinct_sketch("entitlement_id").alias("playbacks"),
            )
        )
        self.sketches.upsert(self.sketches.log.next_number(), daily_sketches)

    def reach(
        self, as_of: date, windows: Sequence[int] = LOOKBACK_WINDOWS
    ) -> DataFrame:
        """Estimate distinct viewers and playbacks per platform and window.

        Rows with a null platform hold the totals across all platforms.
        """
        return (
            self.sketches.read()
            .withColumn("window_days", explode(lit(list(windows))))
            .filter(col("base_date") >= date_sub(lit(as_of), "window_days"))
            .groupingSets(
                [["device_platform", "window_days"], ["window_days"]],
                "device_platform",
                "window_days",
            )
            .agg(
                *[
                    estimate_distinct_from_sketches(name).alias(name)
                    for name in ("viewers", "playbacks")
                ]
            )
        )
