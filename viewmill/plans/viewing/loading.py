"""Initial load of raw viewing records into a date-partitioned table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from viewmill.operators.frames import union_by_name
from viewmill.sources.tables import create_table, replace_table, require_absent

STATUS_LOADED = "loaded"


def load_status() -> Column:
    """Return ``'no_date'`` or ``'negative_value'`` for invalid records, otherwise ``'loaded'``."""
    min_value = least(
        "total_duration_sec", "started_ads_preroll", "started_ads_midroll"
    )
    return (
        when(col("base_date").isNull(), "no_date")
        .when(min_value < 0, "negative_value")
        .otherwise(STATUS_LOADED)
    )


def load_views(video_views: DataFrame, table: str, quarantine_table: str) -> None:
    """Create ``table`` from valid records and quarantine invalid ones with a ``status`` column.

    Fails without side effects if the table exists. The table is created atomically as the last
    step, so an interrupted run is safe to retry.
    """
    require_absent(video_views.sparkSession, table)
    status = load_status()
    replace_table(
        video_views.filter(status != STATUS_LOADED).withColumn("status", status),
        quarantine_table,
    )
    create_table(
        video_views.filter(status == STATUS_LOADED), table, partition_by=["base_date"]
    )


def summarise_load(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return row counts and watch seconds per status and date for loaded and quarantined rows."""
    return (
        union_by_name([loaded.withColumn("status", lit(STATUS_LOADED)), quarantined])
        .groupBy("status", "base_date")
        .agg(
            count("*").alias("n_rows"),
            F.sum("total_duration_sec").alias("watch_seconds"),
        )
    )
