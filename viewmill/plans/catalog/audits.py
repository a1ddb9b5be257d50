"""Catalogue data quality audits, with the viewing volume affected by each issue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from viewmill.plans.catalog.dimensions import (
    catalog_id,
    with_catalog_value,
    with_highlight_matches,
)
from viewmill.settings import HISTORY_CUTOFF_DATE


def find_coverage_gaps(
    video_views: DataFrame, assets: DataFrame, asset_genres: DataFrame
) -> DataFrame:
    """Return view counts and watch time for content missing a catalogue entry or a genre."""
    catalog_ids = assets.select(
        catalog_id().alias("catalog_id"), lit(True).alias("in_catalog")
    )
    valid_genres = asset_genres.dropna(subset="genre_name")
    assets_with_genre = valid_genres.select("asset_id", lit(True).alias("has_genre"))
    id_cols = ["asset_id", "media_id", "gracenote_id"]
    return (
        with_catalog_value(
            _aggregate_views(video_views, id_cols), catalog_ids.distinct(), "in_catalog"
        )
        .join(assets_with_genre.distinct(), "asset_id", "left")
        .fillna(False, ["in_catalog", "has_genre"])
        .filter(~(col("in_catalog") & col("has_genre")))
        .select(*id_cols, "in_catalog", "has_genre", "view_rows", "watch_seconds")
    )


def find_highlight_fanout(
    video_views: DataFrame,
    highlights: DataFrame,
    cutoff_date: date = HISTORY_CUTOFF_DATE,
) -> DataFrame:
    """Report the ids whose duplicate highlight entries inflate profile metrics, and by how much."""
    id_cols = ["media_id", "gracenote_id"]
    view_totals = _aggregate_views(
        video_views.filter(col("base_date") > cutoff_date), id_cols
    )
    duplicates_per_view = col("factor") - 1
    return (
        with_highlight_matches(view_totals, highlights)
        .filter(duplicates_per_view > 0)
        .select(
            *id_cols,
            "factor",
            "view_rows",
            (col("view_rows") * duplicates_per_view).alias("extra_rows"),
            (coalesce("watch_seconds", lit(0)) * duplicates_per_view).alias(
                "extra_seconds"
            ),
        )
    )


def _aggregate_views(views: DataFrame, keys: list[str]) -> DataFrame:
    return views.groupBy(*keys).agg(
        count("*").alias("view_rows"),
        F.sum("total_duration_sec").alias("watch_seconds"),
    )
