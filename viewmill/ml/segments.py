"""Viewer segmentation by content preference."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from viewmill.functions.dates import days_before
from viewmill.functions.sampling import SEED
from viewmill.operators.lookups import join_lookups
from viewmill.plans.catalog.dimensions import GENRES, build_genre_flags
from viewmill.plans.viewing.engagement import is_live
from viewmill.sources.scratch import materialize


def taste_shares(
    video_views: DataFrame,
    asset_genres: DataFrame,
    as_of: date,
    lookback_days: int = 90,
) -> DataFrame:
    """Compute each user's share of recent views for every genre and for live content."""
    flags = {**{genre: col(f"is_{genre}") for genre in GENRES}, "live": is_live()}
    is_eligible = col("user_id").isNotNull() & (
        col("base_date") >= days_before(as_of, lookback_days)
    )
    views_df = video_views.filter(is_eligible).select(
        "user_id", "asset_id", "livestream_type"
    )
    return (
        join_lookups(views_df, build_genre_flags(asset_genres))
        .groupBy("user_id")
        .agg(
            *[
                (count_if(flags[name]) / count("*")).alias(f"{name}_share")
                for name in flags
            ]
        )
    )


def segment_viewers(
    shares_df: DataFrame, num_segments: int = 6, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``segment`` by running k-means on the unscaled :func:`taste_shares`."""
    shares_df = materialize(shares_df)
    features_df = shares_df.drop("user_id")
    # Spark's k-means fails unless it can find at least two cluster centres.
    if len(features_df.distinct().take(2)) < 2:
        return shares_df.withColumn("segment", lit(0))
    assembled_df = VectorAssembler(
        inputCols=features_df.columns, outputCol="features"
    ).transform(shares_df)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    model = kmeans.fit(assembled_df)
    return model.transform(assembled_df).drop("features")
