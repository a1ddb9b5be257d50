"""Lookup tables derived from the catalogue.

None has a broadcast hint. They are joined to views through :func:`join_lookups`, which lets Spark
broadcast tables that pass a size check, and mitigates skew from null and hot keys for the rest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    nullif,
)

from viewmill.functions.text import contains_any, normalize_name
from viewmill.operators.lookups import join_lookups

# Shows highlighted by marketing, as lower-case LIKE patterns matched anywhere in a title.
HIGHLIGHT_PATTERNS = (
    "velmora's finest",
    "quillhaven",
    "zimtrakete",
    "wolkenkegeln",
    "the tin heron",
    "brix & odo",
    "moosball",
    "laternenduell",
    "echo attic kids",
    "echo attic live",
    "das 7% orakel",
    "große nebelgala",
    "the ninth rung",
    "weiße murmel",
    "flöten im föhn",
)

# Genres used in viewing metrics. Each is matched as a substring of the genre name, so
# "docu-reality" counts as reality, but "Non-Fiction" also counts as fiction.
GENRES = ("reality", "comedy", "fiction", "anime")


def catalog_id() -> Column:
    """Return a catalogue entry's on-demand id, falling back to its TV guide id."""
    return coalesce("media_id", "gracenote_id")


def build_genre_lists(asset_genres: DataFrame, separator: str = ", ") -> DataFrame:
    """Return each asset's distinct genres as a sorted, delimited string, or null if it has none."""
    genre_names = nullif(array_sort(collect_set("genre_name")), array())
    return asset_genres.groupBy("asset_id").agg(
        array_join(genre_names, separator).alias("genre_list")
    )


def build_genre_flags(
    asset_genres: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return one row per asset, with an ``is_<genre>`` flag for each genre.

    ``is_lower_case_<genre>`` is the case-sensitive variant of the same flag.
    """
    genre_name = col("genre_name")
    return asset_genres.groupBy("asset_id").agg(
        *[
            bool_or(lower(genre_name).contains(genre)).alias(f"is_{genre}")
            for genre in genres
        ],
        *[
            bool_or(genre_name.contains(genre)).alias(f"is_lower_case_{genre}")
            for genre in genres
        ],
    )


def filter_highlight_shows(
    assets: DataFrame, patterns: Sequence[str] = HIGHLIGHT_PATTERNS
) -> DataFrame:
    """Return catalogue entries whose title matches any pattern. Duplicates are preserved."""
    matched_assets = assets.filter(contains_any(lower("tvshow_title"), patterns))
    return matched_assets.select(catalog_id().alias("media_id"), "tvshow_title")


def with_highlight_matches(
    views: DataFrame, highlights: DataFrame, *lookups: DataFrame
) -> DataFrame:
    """Add ``is_highlight`` and ``factor``, a view's fan-out when joined to highlights on both ids.

    Weighting by the factor reproduces the sums of those joins without duplicating rows. Columns
    from any additional ``lookups`` are added in the same pass.
    """
    media_matches = col("by_media")
    guide_matches = col("by_guide")
    return (
        _join_on_both_ids(views, highlights.groupBy("media_id").count(), *lookups)
        .withColumn(
            "is_highlight", media_matches.isNotNull() | guide_matches.isNotNull()
        )
        .withColumn(
            "factor", coalesce(media_matches, lit(1)) * coalesce(guide_matches, lit(1))
        )
        .drop("by_media", "by_guide")
    )


def build_show_titles(assets: DataFrame) -> DataFrame:
    """Map each ``catalog_id`` to one ``show_title``: the normalized title that sorts first."""
    titles = assets.select(catalog_id(), normalize_name("tvshow_title")).toDF(
        "catalog_id", "title"
    )
    return titles.dropna().groupBy("catalog_id").agg(F.min("title").alias("show_title"))


def with_catalog_value(views: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Add a column from a ``catalog_id`` lookup, trying the on-demand id, then the TV guide id."""
    joined = _join_on_both_ids(views, lookup.select("catalog_id", column))
    return joined.select(*views.columns, coalesce("by_media", "by_guide").alias(column))


def _join_on_both_ids(
    views: DataFrame, lookup: DataFrame, *extra_lookups: DataFrame
) -> DataFrame:
    media_lookup = lookup.toDF("media_id", "by_media")
    return join_lookups(
        views, media_lookup, lookup.toDF("gracenote_id", "by_guide"), *extra_lookups
    )
