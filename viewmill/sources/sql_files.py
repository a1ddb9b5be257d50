"""Run Spark SQL statements from files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from viewmill.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class SqlFile:
    """A single-statement SQL file, with an optional temp view and column names for its result."""

    path: str | Path
    view: str | None = None
    columns: Sequence[str] = ()


class StatementError(RuntimeError):
    """Raised when a statement cannot be read or executed. The message includes the file path."""


def register_temp_view(
    df: DataFrame, view: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Register a DataFrame as a temp view, optionally renaming its columns."""
    renamed_df = df.toDF(*columns) if columns else df
    renamed_df.createOrReplaceTempView(view)
    return renamed_df


def run_sql_files(
    spark: SparkSession,
    files: Sequence[SqlFile],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run statements in order, binding values to their ``:name`` markers; return the last result.

    Each result is eagerly checkpointed before the next statement starts, so even data-dependent
    errors are attributed to the right file and prevent later statements from running.
    """
    if not files:
        raise ValueError("name at least one SQL file")
    for file in files:
        try:
            statement = Path(file.path).read_text(encoding="utf-8")
            result = _checkpoint(spark.sql(statement, args=dict(parameters or {})))
            if file.view:
                result = register_temp_view(result, file.view, file.columns)
        except (OSError, PySparkException, Py4JJavaError) as error:
            raise StatementError(f"{file.path}: {error}") from error
    return result


def _checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, temporarily using a scratch folder if no checkpoint directory is set."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is not None:
        return df.checkpoint()
    sc.setCheckpointDir(create_scratch_folder(df.sparkSession, "checkpoints"))
    try:
        return df.checkpoint()
    finally:
        sc.setCheckpointDir(None)
