"""Named data quality checks on the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewmill.operators.frames import union_by_name
from viewmill.operators.statistics import (
    describe_numeric,
    check_key_uniqueness,
    profile_columns,
)
from viewmill.plans.profiles.accounts import ALL_VIEWS_COUNTING_RULE
from viewmill.plans.quality import checks
from viewmill.sources.inputs import read_input, read_inputs

PROFILED_TABLES = ("video_views", "screen_views", "tracker_views", "user_factsheet")
JSON_TABLES = ("consent_events", "user_snapshots")

# The ID column in each log where shared or cloned values would distort user counts.
MONITORED_ID_COLUMNS = {
    "video_views": "user_id",
    "screen_views": "session_installation_id",
    "tracker_views": "device_id",
}


def source_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each column of the main inputs for nulls, cardinality, skew and formatting issues."""
    parts = {
        name: profile_columns(read_input(spark, location, name))
        for name in PROFILED_TABLES
    }
    return _union_with_labels("table_name", parts)


def json_key_census(spark: SparkSession, location: str) -> DataFrame:
    """Profile the keys and value types observed in the raw JSON."""
    tables = {name: read_input(spark, location, name) for name in JSON_TABLES}
    return _union_with_labels(
        "table_name",
        {name: checks.profile_json_keys(df) for name, df in tables.items()},
    )


def frequent_ids_approx(spark: SparkSession, location: str) -> DataFrame:
    """Find shared accounts and cloned IDs that make up roughly 1% or more of their log."""
    parts = {
        f"{table}.{column}": checks.find_frequent_values(
            read_input(spark, location, table), column
        )
        for table, column in MONITORED_ID_COLUMNS.items()
    }
    return _union_with_labels("id_column", parts)


def factsheet_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each account's lifetime totals in the factsheet with its viewing records."""
    tables = read_inputs(spark, location, "user_factsheet", "video_views")
    return checks.reconcile_factsheet(*tables)


def factsheet_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows and distinct users in the factsheet subset used to build profiles."""
    factsheet = read_input(spark, location, "user_factsheet")
    return check_key_uniqueness(
        factsheet.filter(col("take_seconds_rule") == ALL_VIEWS_COUNTING_RULE), "user_id"
    )


def viewing_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact summary statistics for the durations and ad counts in the viewing records."""
    return describe_numeric(read_input(spark, location, "video_views"))


def _union_with_labels(label_column: str, parts: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(lit(label).alias(label_column), "*") for label, df in parts.items()
    )
