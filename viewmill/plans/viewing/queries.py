"""Named viewing queries. Any tables they create are written to a scratch directory."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewmill.functions.dates import days_before
from viewmill.plans.viewing import engagement, loading, reports
from viewmill.plans.viewing.backfill import backfill_engagement, read_backfill
from viewmill.plans.viewing.daily import DailyViewing, split_by_load_date
from viewmill.plans.viewing.reach import ReachSketches
from viewmill.settings import REPORT_DATE
from viewmill.sources.inputs import read_input, read_inputs
from viewmill.sources.schemas import INPUT_SCHEMAS
from viewmill.sources.scratch import create_scratch_folder
from viewmill.sources.sql_files import SqlFile, register_temp_view, run_sql_files
from viewmill.sources.tables import read_table

_VIEW_AND_CATALOG_TABLES = ("video_views", "assets", "asset_genres")

_STATEMENTS_DIR = Path(__file__).parent / "statements"
_DAILY_WATCH_TIME = SqlFile(
    _STATEMENTS_DIR / "daily_watch_time.sql",
    "daily_watch_time",
    ("platform", "viewing_day", "seconds"),
)
_PLATFORM_PEAKS = SqlFile(_STATEMENTS_DIR / "platform_peaks.sql")


def enriched_views(spark: SparkSession, location: str) -> DataFrame:
    """Return viewing records enriched with genres and all matching highlight entries."""
    return engagement.enrich_views(
        *read_inputs(spark, location, *_VIEW_AND_CATALOG_TABLES)
    )


def engagement_windows(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute twelve engagement metrics per user for each of five lookback windows."""
    tables = read_inputs(spark, location, *_VIEW_AND_CATALOG_TABLES)
    return engagement.engagement_windows(
        engagement.compute_engagement_per_user(*tables, as_of)
    )


def engagement_backfill(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE, weeks: int = 5
) -> DataFrame:
    """Backfill engagement metrics for weekly reporting dates, excluding views after each date."""
    output_dir = f"{create_scratch_folder(spark, 'backfill')}/engagement"
    dates = [days_before(as_of, 7 * week) for week in range(weeks)]
    backfill_engagement(
        *read_inputs(spark, location, *_VIEW_AND_CATALOG_TABLES), dates, output_dir
    )
    return read_backfill(spark, output_dir)


def metric_correction_impact(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare engagement metrics under the default rules and with all corrections enabled."""
    views, *catalog_tables = read_inputs(spark, location, *_VIEW_AND_CATALOG_TABLES)
    current, corrected = (
        engagement.compute_engagement_metrics(
            views.dropna(subset="user_id"), *catalog_tables, [as_of], rules
        )
        for rules in (
            engagement.DEFAULT_ENGAGEMENT_RULES,
            engagement.CORRECTED_ENGAGEMENT_RULES,
        )
    )
    return reports.compare_metrics(current, corrected)


def viewing_arrival_curve(spark: SparkSession, location: str) -> DataFrame:
    """Report arrival delays of viewing records, showing when a day's data is complete."""
    return reports.compute_arrival_delay_distribution(
        read_input(spark, location, "video_views")
    )


def video_views_load(spark: SparkSession, location: str) -> DataFrame:
    """Validate and load viewing records into a date-partitioned table, and return a summary."""
    scratch_dir = create_scratch_folder(spark, "views-load")
    table = f"{scratch_dir}/views"
    quarantine_table = f"{scratch_dir}/quarantine"
    views = read_input(spark, location, "video_views")
    loading.load_views(views, table, quarantine_table)
    loaded = read_table(spark, table, INPUT_SCHEMAS["video_views"])
    return loading.summarise_load(loaded, read_table(spark, quarantine_table))


def daily_viewing_merge(
    spark: SparkSession,
    location: str,
    cuts: Sequence[date] = (date(2024, 10, 1), date(2024, 11, 1)),
) -> DataFrame:
    """Merge incremental loads, including late-arriving rows, into daily viewing totals per user."""
    daily_viewing = DailyViewing(spark, create_scratch_folder(spark, "daily-viewing"))
    for batch_id, batch in enumerate(
        split_by_load_date(read_input(spark, location, "video_views"), cuts)
    ):
        daily_viewing.merge(batch_id, batch)
    return daily_viewing.read()


def ad_load_cube(spark: SparkSession, location: str) -> DataFrame:
    """Compute a cube of viewers, watch time and ads per hour by owner, platform and channel."""
    return reports.ad_load_cube(read_input(spark, location, "video_views"))


def watch_time_quantiles_approx(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate percentiles of per-user watch time for choosing audience thresholds."""
    return reports.estimate_watch_time_percentiles(
        read_input(spark, location, "video_views"), as_of
    )


def window_reach_approx(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct viewers and playbacks per window."""
    sketches = ReachSketches(spark, create_scratch_folder(spark, "reach"))
    sketches.summarise(read_input(spark, location, "video_views"))
    return sketches.reach(as_of)


def daily_watch_time(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Compute seconds watched per platform and day using a parameterized SQL file."""
    return _run_sql_on_views(
        spark, location, [_DAILY_WATCH_TIME], as_of=as_of, days=days
    )


def sql_file_report(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Report each platform's watch time and peak day using two chained SQL files."""
    files = [_DAILY_WATCH_TIME, _PLATFORM_PEAKS]
    return _run_sql_on_views(spark, location, files, as_of=as_of, days=days)


def _run_sql_on_views(
    spark: SparkSession, location: str, files: Sequence[SqlFile], **parameters: object
) -> DataFrame:
    register_temp_view(read_input(spark, location, "video_views"), "video_views")
    return run_sql_files(spark, files, parameters)
