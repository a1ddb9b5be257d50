"""Item-based collaborative filtering to recommend unwatched shows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    struct,
)

from viewmill.operators.cooccurrence import count_cooccurrences
from viewmill.operators.frames import union_by_name
from viewmill.operators.running import with_row_number
from viewmill.operators.skew import salted_join, get_shuffle_partitions
from viewmill.plans.catalog.shows import build_show_audiences
from viewmill.sources.scratch import materialize

# Pseudo-count added to a show's viewers to shrink lifts from small audiences towards zero.
_LIFT_SHRINKAGE = 10

# Weight of a show's audience share in the score. Mainly ranks candidates that have no lift.
_POPULARITY_WEIGHT = 0.001

# Target number of (user, show) entries each task aggregates and ranks, to bound its memory use.
_EVIDENCE_PER_TASK = 1_000_000


def recommend_shows(
    video_views: DataFrame,
    assets: DataFrame,
    cut_off: date,
    top: int = 10,
    neighbours: int = 20,
) -> DataFrame:
    """Return each user's ``top`` unwatched shows, based on all views through ``cut_off``.

    The *lift* from show A to show B is how much more likely A's viewers are to watch B than viewers
    overall. The model keeps each show's ``neighbours`` highest lifts. A candidate's ``score`` is
    the sum of lifts from the user's shows plus a small popularity term. Ties are broken by title.

    Avoids a cross join of users and the catalogue: a show with no lift can only be recommended if
    it is among the most popular that the user has not watched. Evidence is repartitioned by user,
    with the partition count scaled to its size, and each task emits only its users' top candidates.
    """
    history, shows = build_show_audiences(
        video_views.filter(col("base_date") <= cut_off), assets
    )
    users = materialize(history.groupBy("user_id").agg(count("*").alias("watched")))
    shows = with_row_number(shows, [], [-col("viewers"), "show"], "popularity_rank")
    num_users, num_watched = users.agg(
        count("*"), coalesce(F.sum("watched"), lit(0))
    ).first()
    shows = materialize(shows.withColumn("share", col("viewers") / max(1, num_users)))

    user_lifts = salted_join(
        history, _compute_top_lifts(history, shows, neighbours), ["show"]
    )
    ranks = explode(sequence(lit(1).cast("long"), col("watched") + top))
    popular = salted_join(
        users.withColumn("popularity_rank", ranks), shows, ["popularity_rank"]
    )
    evidence = [
        user_lifts.select("user_id", "lifts"),
        popular.select("user_id", _zero_lift_entry(col("share"))),
        history.select(
            "user_id", _zero_lift_entry(lit(0.0)), lit(True).alias("is_watched")
        ),
    ]
    # Size partitions by the exploded row count; Spark would use the much smaller stored history.
    num_entries = num_watched * (neighbours + 2) + num_users * top
    num_partitions = max(
        get_shuffle_partitions(history), num_entries // _EVIDENCE_PER_TASK + 1
    )
    score = F.sum("lift") / 1e12 + _POPULARITY_WEIGHT * F.max("share")
    top_candidates = (
        union_by_name(evidence)
        .repartition(num_partitions, "user_id")
        .select("user_id", "is_watched", inline("lifts"))
        .groupBy("user_id", "show")
        .agg(score.alias("score"), count("is_watched").alias("watched"))
        .filter(col("watched") == 0)
        .withColumn("show_rank", _row_number_by("user_id", desc("score"), "show"))
        .filter(col("show_rank") <= top)
    )
    recommendations = salted_join(materialize(top_candidates), shows, ["show"])
    return recommendations.select("user_id", "show_rank", "show_title", "score")


def _compute_top_lifts(
    history: DataFrame, shows: DataFrame, neighbours: int
) -> DataFrame:
    """Compute each show's top ``lifts``, scaled to integers so their sums are order-independent."""
    excess_viewers = col("shared") - col("viewers") * col("share")
    return materialize(
        count_cooccurrences(history, "user_id", "show")
        .filter(col("item") != col("other"))
        .join(shows.select(col("show").alias("other"), "share"), "other")
        .join(shows.select(col("show").alias("item"), "viewers"), "item")
        .withColumn(
            "lift", floor(1e12 * excess_viewers / (col("viewers") + _LIFT_SHRINKAGE))
        )
        .filter(col("lift") > 0)
        .withColumn("place", _row_number_by("item", desc("lift"), "other"))
        .filter(col("place") <= neighbours)
        .groupBy(col("item").alias("show"))
        .agg(
            collect_list(struct(col("other").alias("show"), "lift", "share")).alias(
                "lifts"
            )
        )
    )


def _zero_lift_entry(share: Column) -> Column:
    """Build a single-element ``lifts`` array holding the row's ``show`` with zero lift."""
    entry = struct("show", lit(0).cast("long").alias("lift"), share.alias("share"))
    return array(entry).alias("lifts")


def _row_number_by(key: str, *order_by: Column | str) -> Column:
    return row_number().over(Window.partitionBy(key).orderBy(*order_by))
