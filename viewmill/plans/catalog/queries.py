"""Named catalogue queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.catalog import audits, dimensions, shows
from viewmill.settings import REPORT_DATE
from viewmill.sources.inputs import read_input, read_inputs


def genre_lists(spark: SparkSession, location: str) -> DataFrame:
    """Return a sorted, comma-separated list of genres for each asset."""
    return dimensions.build_genre_lists(read_input(spark, location, "asset_genres"))


def highlight_shows(spark: SparkSession, location: str) -> DataFrame:
    """Return the catalogue entries for shows highlighted by marketing."""
    return dimensions.filter_highlight_shows(read_input(spark, location, "assets"))


def catalog_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Find watched content that is missing a catalogue entry or a genre."""
    tables = read_inputs(spark, location, "video_views", "assets", "asset_genres")
    return audits.find_coverage_gaps(*tables)


def highlight_fanout_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report how much duplicate highlight entries inflate the profile metrics, by id."""
    views = read_input(spark, location, "video_views")
    return audits.find_highlight_fanout(views, highlight_shows(spark, location))


def top_shows_weekly(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten shows by viewer count per week and platform."""
    return shows.top_shows_weekly(
        *read_inputs(spark, location, "video_views", "assets")
    )


def show_audience_overlap(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """For each show, return the top ten other shows by shared viewer count."""
    views, assets = read_inputs(spark, location, "video_views", "assets")
    return shows.compute_show_audience_overlap(views, assets, as_of)


def audience_overlap_approx(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the combined reach and audience overlap for each pair of genres."""
    views, genres = read_inputs(spark, location, "video_views", "asset_genres")
    return shows.estimate_genre_audience_overlap(views, genres, as_of)
