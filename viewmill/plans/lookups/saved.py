"""Extracts that are saved as catalog tables or post-processed in SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.audiences.queries import heavy_viewers
from viewmill.plans.usage.queries import users_per_installation
from viewmill.plans.usage.sessions import landing_sessions
from viewmill.settings import REPORT_DATE
from viewmill.sources.inputs import read_input
from viewmill.sources.scratch import create_scratch_database
from viewmill.sources.sql_files import register_temp_view
from viewmill.sources.tables import create_table, read_table, replace_table


def saved_shared_installations(
    spark: SparkSession, location: str, table: str | None = None
) -> DataFrame:
    """Save installations with multiple users to a new table, in a scratch database by default."""
    table = table or f"{create_scratch_database(spark)}.shared_installations"
    create_table(users_per_installation(spark, location).filter("users > 1"), table)
    return read_table(spark, table)


def refreshed_heavy_viewers(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    table: str | None = None,
) -> DataFrame:
    """Overwrite the heavy viewers table, in a scratch database by default."""
    table = table or f"{create_scratch_database(spark)}.heavy_viewers"
    replace_table(heavy_viewers(spark, location, as_of), table)
    return read_table(spark, table)


def monthly_landing_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate daily landing sessions by month in SQL, using a temp view with renamed columns."""
    daily_sessions = landing_sessions(read_input(spark, location, "screen_views"))
    register_temp_view(daily_sessions, "landings", ("day", "day_start", "sessions"))
    return spark.sql("""
        SELECT last_day(day) AS month_end, sum(sessions) AS sessions, max(sessions) AS best_day
        FROM landings
        GROUP BY month_end
        """)
