"""Sign-in conversion metrics for anonymous devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from viewmill.functions.dates import month_end, seconds_between
from viewmill.operators.statistics import exact_quantiles, value_counts
from viewmill.plans.identity.monthly import MONTH_KEY
from viewmill.plans.identity.stitching import DEVICE_KEY


def compute_sign_in_conversion(tracker_views: DataFrame) -> DataFrame:
    """Count initially anonymous devices and their sign-in conversions per market and first-seen month.

    ``median_wait_sec`` is the exact median time from a device's first event to its first sign-in.
    """
    first_seen = col("first_seen")
    first_sign_in = col("first_sign_in")
    devices = (
        tracker_views.dropna(subset=["device_id", "event_time"])
        .groupBy(*DEVICE_KEY)
        .agg(
            F.min("event_time").alias("first_seen"),
            F.min(when(col("user_id").isNotNull(), col("event_time"))).alias(
                "first_sign_in"
            ),
        )
        .filter(~first_seen.eqNullSafe(first_sign_in))
        .select(
            "market",
            month_end("first_seen").alias("month_end"),
            seconds_between(first_seen, first_sign_in).alias("wait"),
        )
    )
    wait_histogram = value_counts(devices, MONTH_KEY, "wait")
    converted_count = when(col("value").isNotNull(), col("occurrences")).otherwise(0)
    totals = wait_histogram.groupBy(*MONTH_KEY).agg(
        F.sum("occurrences").alias("devices"), F.sum(converted_count).alias("converted")
    )
    return totals.join(
        exact_quantiles(wait_histogram, MONTH_KEY, {"median_wait_sec": 0.5}),
        list(MONTH_KEY),
        "left",
    )
