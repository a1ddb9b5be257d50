"""Parse a column of raw JSON strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from viewmill.functions.json_fallback import needs_fallback_parser, normalize_json
from viewmill.functions.json_values import parse_json_object
from viewmill.operators.frames import with_column_computed_once


def parse_messages(
    df: DataFrame,
    schema: str,
    column: str = "record_content",
    flags: Sequence[str] = (),
) -> DataFrame:
    """Parse ``column`` into a ``message`` struct, which is null if the text is not a JSON object.

    Also adds ``parsed_text``, the input to Spark's parser: the original text or, in the rare cases
    Spark may misparse, a normalized equivalent (null if nested too deeply for any parser).
    ``flags`` lists the boolean keys. An initial scan checks for text that needs the fallback
    parser, so that tables without any avoid the Python UDF.
    """
    text = col(column)
    needs_fallback = needs_fallback_parser(text)
    if df.isStreaming or not df.filter(needs_fallback).isEmpty():
        text = when(
            needs_fallback, normalize_json(when(needs_fallback, text), schema, flags)
        ).otherwise(text)
    normalized_df = df.withColumn("parsed_text", text)
    return with_column_computed_once(
        normalized_df, "message", parse_json_object(col("parsed_text"), schema)
    )


def parse_json_objects(
    df: DataFrame,
    schema: str,
    column: str = "record_content",
    flags: Sequence[str] = (),
) -> DataFrame:
    """Parse ``column`` into a ``message`` struct and drop rows that are not JSON objects."""
    return parse_messages(df, schema, column, flags).filter(col("message").isNotNull())
