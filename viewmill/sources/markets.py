"""Load the per-country tracker tables and normalize their raw column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from viewmill.functions.dates import month_end
from viewmill.operators.frames import union_by_name
from viewmill.sources.inputs import read_validated_table
from viewmill.sources.tables import replace_table

RAW_TRACKER_SCHEMA = """
    `$user_id` string, `$device_id` string, `$distinct_id` string, event_time timestamp_ntz
"""


def strip_dollar_prefixes(df: DataFrame) -> DataFrame:
    """Rename columns such as ``$user_id`` to ``user_id``."""
    return df.toDF(*[name.removeprefix("$") for name in df.columns])


def read_markets(
    spark: SparkSession, sources: Mapping[str, str], schema: str = RAW_TRACKER_SCHEMA
) -> DataFrame:
    """Union the per-market tables, stripping ``$`` prefixes and adding a ``market`` column."""
    if not sources:
        raise ValueError("name the source of at least one market")
    return strip_dollar_prefixes(
        union_by_name(
            read_validated_table(spark, table, schema).withColumn("market", lit(market))
            for market, table in sources.items()
        )
    )


def load_markets(spark: SparkSession, sources: Mapping[str, str], table: str) -> None:
    """Replace ``table`` with the tracker rows of all markets. The load is idempotent."""
    replace_table(read_markets(spark, sources), table)


def compute_monthly_volume(tracker_views: DataFrame) -> DataFrame:
    """Count rows and distinct IDs per market and month, to reconcile a load with its sources."""
    return tracker_views.groupBy(
        "market", month_end("event_time").alias("month_end")
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("users"),
        count_distinct("device_id").alias("devices"),
        count_distinct("distinct_id").alias("distinct_ids"),
    )
