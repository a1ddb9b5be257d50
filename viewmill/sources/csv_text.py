"""CSV readers that either fail fast on malformed lines or flag them with a status."""

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from viewmill.functions.text import any_of
from viewmill.operators.frames import with_column_computed_once
from viewmill.sources.schemas import SchemaError
from viewmill.sources.scratch import materialize

# Quotes inside a quoted field are escaped by doubling. Spark's default escape is a backslash.
DIALECT = {"quote": '"', "escape": '"'}

TYPED, SKIPPED = "typed", "skipped"

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_NUMBER_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header, failing on a malformed line.

    If ``schema`` is omitted it is inferred, which requires an extra pass over the files. With
    ``multi_line``, quoted fields may contain line breaks, but each file is read by a single task;
    use :func:`read_csv_file` for one large file.
    """
    options = {"inferSchema": schema is None, "multiLine": multi_line, **DIALECT}
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST", **options)


def read_csv_file(
    spark: SparkSession, path: str, column_types: Mapping[str, DataType]
) -> DataFrame:
    """Read the given columns of a single CSV file in parallel, supporting multiline quoted fields.

    A line starts a record if an even number of quotes precedes it in the file, so quotes may appear
    only in quoted fields. A missing column or a malformed record fails the read.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    quote_count = regexp_count("line", lit('"'))
    lines = _with_cumulative_sum(materialize(lines), "quotes", quote_count)
    lines = _with_cumulative_sum(lines, "record", 1 - (col("quotes") - quote_count) % 2)
    sorted_lines = sort_array(collect_list(struct("block", "place", "line")))["line"]
    text = regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "").alias("text")
    records = (
        lines.filter(col("record") > 1).groupBy("record").agg(text).filter("text <> ''")
    )

    first_line = (
        lines.filter(col("record") == 1).agg(min_by("line", "place")).first()[0]
    )
    header = next(csv.reader([first_line or ""]))
    if missing := [name for name in column_types if name not in header]:
        raise SchemaError(f"{path}: column {', '.join(missing)} is missing")
    file_schema = StructType()
    for name in header:
        file_schema.add(name, column_types.get(name, "string"))
    fields = from_csv("text", file_schema.toDDL(), {**DIALECT, "mode": "FAILFAST"})
    return (
        with_column_computed_once(records, "fields", fields)
        .select("fields.*")
        .select(*column_types)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``csv_line`` rows, each with a unique but non-consecutive ``line_no``."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_no"), col("value").alias("csv_line")
    )


def parse_lines(lines: DataFrame, schema: str, header_prefix: str) -> DataFrame:
    """Parse each ``csv_line``, adding its typed columns and a ``status``.

    Empty lines and headers at any position are ``'skipped'``. Malformed lines have the status
    ``'unclosed_quote'``, ``'field_count'`` or ``'bad_value'``. All other lines are ``'typed'``.
    """
    fields = StructType.fromDDL(schema).fields
    line, record = col("csv_line"), col("_record")
    string_schema = (
        ", ".join(f"`{field.name}` string" for field in fields) + ", _malformed string"
    )
    options = {**DIALECT, "columnNameOfCorruptRecord": "_malformed"}
    # Check the field count first: a line exceeding the parser's column limit fails the whole job.
    delimiters = regexp_replace(line, r'"[^"]*"|[^",]+', "")
    is_well_formed = delimiters == "," * (len(fields) - 1)
    parsed = with_column_computed_once(
        lines, "_record", when(is_well_formed, from_csv(line, string_schema, options))
    )

    typed_values = {
        field.name: _cast_field(record[field.name], field) for field in fields
    }
    has_cast_error = any_of(
        record[name].isNotNull() & value.isNull()
        for name, value in typed_values.items()
    )
    status = (
        when((line == "") | line.startswith(header_prefix), SKIPPED)
        .when(delimiters.contains('"'), "unclosed_quote")
        .when(record.isNull() | record["_malformed"].isNotNull(), "field_count")
        .when(has_cast_error, "bad_value")
        .otherwise(TYPED)
    )
    return parsed.withColumns({**typed_values, "status": status}).drop("_record")


def _with_cumulative_sum(lines: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` in file order."""
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = lines.groupBy("block").agg(F.sum(value).alias("before"))
    block_offsets = block_totals.withColumn(
        "before", coalesce(F.sum("before").over(preceding_blocks), lit(0))
    )
    block_cumsum = F.sum(value).over(Window.partitionBy("block").orderBy("place"))
    # The offsets are small enough to broadcast: one row per file block.
    joined = lines.join(broadcast(block_offsets), "block")
    return materialize(
        joined.withColumn(name, col("before") + block_cumsum).drop("before")
    )


def _cast_field(text: Column, field: StructField) -> Column:
    value = text.try_cast(field.dataType)
    if not isinstance(field.dataType, NumericType):
        return value
    # A cast alone would also accept strings such as "30d" or "NaN" as numbers.
    pattern = (
        _INTEGER_PATTERN
        if isinstance(field.dataType, IntegralType)
        else _NUMBER_PATTERN
    )
    return when(text.rlike(pattern), value)
