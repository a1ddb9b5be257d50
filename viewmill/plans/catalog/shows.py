"""Show rankings and audience overlap between shows and between genres."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from viewmill.functions.dates import days_before
from viewmill.functions.text import normalize_name
from viewmill.operators.cooccurrence import count_cooccurrences
from viewmill.operators.running import with_row_number
from viewmill.operators.skew import salted_join, get_shuffle_partitions
from viewmill.plans.catalog.dimensions import build_show_titles, with_catalog_value
from viewmill.sources.scratch import materialize

_CONTENT_ID_COLUMNS = ("media_id", "gracenote_id")


def top_shows_weekly(
    video_views: DataFrame, assets: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return top shows by viewers per week and platform, breaking ties by watch time, then title."""
    required_cols = ["user_id", "base_date", "device_platform"]
    views = video_views.dropna(subset=required_cols).select(
        *required_cols, *_CONTENT_ID_COLUMNS, "total_duration_sec"
    )
    totals = (
        with_catalog_value(views, build_show_titles(assets), "show_title")
        .dropna(subset="show_title")
        .groupBy(
            trunc("base_date", "week").alias("week_start"),
            "device_platform",
            "show_title",
        )
        .agg(
            count_distinct("user_id").alias("viewers"),
            coalesce(F.sum("total_duration_sec"), lit(0)).alias("watch_seconds"),
        )
    )
    rank_window = Window.partitionBy("week_start", "device_platform").orderBy(
        desc("viewers"), desc("watch_seconds"), "show_title"
    )
    rank = row_number().over(rank_window).alias("show_rank")
    return totals.select(
        "week_start", "device_platform", rank, "show_title", "viewers", "watch_seconds"
    ).filter(col("show_rank") <= top_n)


def build_show_audiences(
    video_views: DataFrame, assets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize distinct user-show pairs and a lookup of each show's title and ``viewers``.

    Titles can be long, so ``show`` is a numeric surrogate key that preserves title sort order.
    """
    views = video_views.dropna(subset="user_id").select("user_id", *_CONTENT_ID_COLUMNS)
    titles = build_show_titles(assets)
    show_keys = with_row_number(
        titles.select("show_title").distinct(), [], ["show_title"], "show"
    )
    show_keys = materialize(show_keys)
    show_views = with_catalog_value(
        views, materialize(titles.join(show_keys, "show_title")), "show"
    )
    audiences = materialize(show_views.select("user_id", "show").dropna().distinct())
    audience_sizes = audiences.groupBy("show").agg(count("*").alias("viewers"))
    return audiences, materialize(show_keys.join(audience_sizes, "show"))


def compute_show_audience_overlap(
    video_views: DataFrame,
    assets: DataFrame,
    as_of: date,
    lookback_days: int = 90,
    top_n: int = 10,
) -> DataFrame:
    """For each show, return the top other shows by exact shared viewer count, without sampling.

    Pairs are ranked as they are counted; titles and audience sizes are joined to the top pairs only.
    """
    views = video_views.filter(col("base_date") >= days_before(as_of, lookback_days))
    audiences, shows = build_show_audiences(views, assets)
    rank_window = Window.partitionBy("item").orderBy(desc("shared"), "other")
    union_size = col("viewers") + col("other_viewers") - col("shared")
    return (
        count_cooccurrences(audiences, "user_id", "show")
        .filter(col("item") != col("other"))
        .withColumn("overlap_rank", row_number().over(rank_window))
        .filter(col("overlap_rank") <= top_n)
        .join(shows.toDF("item", "show_title", "viewers"), "item")
        .join(shows.toDF("other", "other_title", "other_viewers"), "other")
        .select(
            "show_title",
            "overlap_rank",
            "other_title",
            col("shared").alias("shared_viewers"),
            (col("shared") / union_size).alias("jaccard"),
        )
    )


def estimate_genre_audience_overlap(
    video_views: DataFrame,
    asset_genres: DataFrame,
    as_of: date,
    lookback_days: int = 30,
    log_sketch_size: int = 14,
) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of genres with viewers.

    Each genre's audience is aggregated into one theta sketch, and the report uses only those
    sketches. The default size gives a standard error of 0.8% of the combined audience.
    """
    genres = asset_genres.select(
        "asset_id", normalize_name("genre_name").alias("genre")
    ).dropna()
    views = video_views.filter(col("base_date") >= days_before(as_of, lookback_days))
    viewers = views.select("user_id", "asset_id").dropna()
    sketches = (
        salted_join(viewers, materialize(genres.distinct()), ["asset_id"])
        .groupBy("genre")
        .agg(theta_sketch_agg(xxhash64("user_id"), log_sketch_size).alias("sketch"))
    )
    sketches = materialize(with_row_number(sketches, [], ["genre"], "number"))

    # Pair each genre index with every lower index, repartitioning to spread pairs across all tasks.
    lower_index = explode(sequence(lit(1).cast("long"), col("number") - 1)).alias("a")
    indices = sketches.filter(col("number") > 1).select("number")
    pairs = indices.repartition(get_shuffle_partitions(sketches)).select(
        lower_index, col("number").alias("b")
    )

    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", log_sketch_size)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        pairs.join(sketches.toDF("genre_a", "sketch_a", "a"), "a", "left")
        .join(sketches.toDF("genre_b", "sketch_b", "b"), "b", "left")
        .select(
            "genre_a",
            "genre_b",
            union_size.alias("either_users"),
            least(intersection_size, union_size).alias("both_users"),
        )
    )
