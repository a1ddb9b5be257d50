"""Checks for JSON schema drift, high-frequency IDs and mismatches with upstream totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    first,
    inline,
    lit,
    octet_length,
    schema_of_variant,
    when,
)

from viewmill.functions.json_fallback import SAFE_LENGTH, extract_deep_json_paths
from viewmill.functions.json_values import extract_json_paths, parse_json_variant
from viewmill.plans.profiles.accounts import ALL_VIEWS_COUNTING_RULE


def profile_json_keys(df: DataFrame, column: str = "record_content") -> DataFrame:
    """Count messages by JSON path and value type. The path ``$`` is the document root.

    Messages with the same schema have the same paths, so paths are extracted from one sample per
    schema. Long strings that Spark's parser rejects may still be valid JSON, so they fall back to
    Python's parser.
    """
    raw_json = col(column)
    with_schema = df.select(
        raw_json, schema_of_variant(parse_json_variant(raw_json)).alias("shape")
    )
    fallback_json = when(
        col("shape").isNull() & (octet_length(raw_json) > SAFE_LENGTH), raw_json
    )
    schema_samples = with_schema.groupBy("shape", fallback_json.alias("refused")).agg(
        count("*").alias("messages"), first(column).alias("example")
    )
    paths = coalesce(
        extract_deep_json_paths(col("refused")), extract_json_paths(col("example"))
    )
    path_counts = schema_samples.select(inline(paths), "messages")
    return path_counts.groupBy("json_path", "json_type").agg(
        F.sum("messages").alias("messages")
    )


def find_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, in one pass.

    A fixed-size frequent-items sketch keeps the estimation error well below ``min_share / 4``, so
    the result includes every qualifying value and none with a share below ``min_share / 2``.
    """
    k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    top_k = call_function("approx_top_k", col(column), lit(k), lit(max_items_tracked))
    return (
        df.filter(col(column).isNotNull())
        .agg(top_k.alias("commonest"), count("*").alias("n_rows"))
        .select(inline("commonest").alias("id_value", "estimated_rows"), "n_rows")
        .filter(col("estimated_rows") >= col("n_rows") * (0.75 * min_share))
    )


def reconcile_factsheet(
    user_factsheet: DataFrame,
    video_views: DataFrame,
    counting_rule: str = ALL_VIEWS_COUNTING_RULE,
) -> DataFrame:
    """Compare each account's lifetime totals with its aggregated views and assign a ``status``.

    Lifetime totals may be higher because the viewing records cover a shorter history. Lower
    lifetime totals are flagged as ``'behind'``.
    """
    has_user = col("user_id").isNotNull()
    factsheet_totals = (
        user_factsheet.filter(has_user & (col("take_seconds_rule") == counting_rule))
        .groupBy("user_id")
        .agg(
            F.max("total_video_views").alias("sheet_views"),
            F.max("total_watchtime_sec").alias("sheet_seconds"),
            lit(True).alias("on_sheet"),
        )
    )
    view_totals = (
        video_views.filter(has_user)
        .groupBy("user_id")
        .agg(
            count_distinct("entitlement_id").alias("counted_views"),
            F.sum("total_duration_sec").alias("counted_seconds"),
            lit(True).alias("has_views"),
        )
    )
    sheet_views = col("sheet_views")
    sheet_seconds = col("sheet_seconds")
    is_behind = (sheet_views < col("counted_views")) | (
        sheet_seconds < col("counted_seconds")
    )
    status = (
        when(col("on_sheet").isNull(), "no_factsheet")
        .when(col("has_views").isNull(), "no_views")
        .when(sheet_views.isNull() | sheet_seconds.isNull(), "incomplete")
        .when(is_behind, "behind")
        .otherwise("ok")
    )
    return (
        factsheet_totals.join(view_totals, "user_id", "full")
        .fillna(0, ["counted_views", "counted_seconds"])
        .withColumn("status", status)
        .drop("on_sheet", "has_views")
    )
