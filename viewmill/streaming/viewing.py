"""Streaming jobs that consume video view records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode_outer, when
from pyspark.sql.streaming import DataStreamWriter

from viewmill.operators.frames import union_by_name
from viewmill.plans.catalog.dimensions import GENRES, build_genre_flags
from viewmill.settings import HISTORY_CUTOFF_DATE
from viewmill.sources.batches import KeyedTable
from viewmill.sources.scratch import materialize, scratch_scope
from viewmill.streaming.job import StreamJob


class GenreWatchTime(StreamJob):
    """Sum daily views and watch time by genre. A view counts in each of its genres, or "other"."""

    inputs = ("video_views",)
    schema = "base_date date, genre string, view_rows bigint, watch_seconds bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        asset_genres: DataFrame,
        floor: date = HISTORY_CUTOFF_DATE,
    ):
        super().__init__(spark, folder)
        self.asset_genres = asset_genres
        self.floor = floor
        self.totals = KeyedTable(
            spark, f"{folder}/totals", self.schema, ["base_date", "genre"]
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def writer(self, video_views: DataFrame) -> DataStreamWriter:
        eligible_views = video_views.filter(col("base_date") > self.floor)
        return eligible_views.writeStream.foreachBatch(self._apply)

    @scratch_scope()
    def _apply(self, views: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day and asset so that popular or unknown assets do not skew the join.
        per_asset = views.groupBy("base_date", "asset_id").agg(
            count("*").alias("view_rows"),
            F.sum("total_duration_sec").alias("watch_seconds"),
        )
        genres = array_compact(
            array(*[when(col(f"is_{name}"), name) for name in GENRES])
        )
        enriched = per_asset.join(
            build_genre_flags(self.asset_genres), "asset_id", "left"
        )
        by_genre = enriched.withColumn("genre", explode_outer(genres)).fillna(
            {"genre": "other"}
        )
        batch_totals = materialize(_sum_by_day_and_genre(by_genre))
        existing = self.totals.lookup(
            batch_totals.select("base_date", "genre"), through=batch_id - 1
        )
        self.totals.upsert(
            batch_id, _sum_by_day_and_genre(union_by_name([existing, batch_totals]))
        )


def _sum_by_day_and_genre(totals: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("view_rows", "watch_seconds")]
    return totals.groupBy("base_date", "genre").agg(*sum_exprs)
