"""Publish tables atomically, so that readers never see a partial write.

A table is identified by a catalog name such as ``marketing.user_profiles`` or, if the identifier
contains a slash, by its folder path. Each table supports one writer at a time.

In the catalog, a published table is a view over its current version, and switching versions is a
single catalog operation. Folder tables need no metastore: versions alternate between two
subfolders, and each is committed by an empty marker file named after its version number. In both
cases a complete table is always readable, and old data is deleted only after the switch.
"""

import re
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmill.sources import filesystem

PREVIEW_ROWS = 10_000

_CATALOG_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)
_EDITION = "table_edition"
_PUBLISHED = "_published"


class TableExistsError(RuntimeError):
    """Raised when the target name or path holds data that must not be overwritten."""


def is_folder(table: str) -> bool:
    """Return whether a table identifier is a folder path rather than a catalog name."""
    return "/" in table


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table or path exists, ignoring an uncommitted first version."""
    if not is_folder(table):
        return spark.catalog.tableExists(table)
    is_versioned = filesystem.exists(spark, f"{table}/{_version_subfolder(0)}")
    return (
        _get_latest_folder_version(spark, table) is not None
        if is_versioned
        else filesystem.exists(spark, table)
    )


def require_absent(spark: SparkSession, table: str) -> None:
    """Raise :class:`TableExistsError` if the table or path already exists."""
    if table_exists(spark, table):
        raise TableExistsError(f"{table} exists already")


def require_only_job_output(spark: SparkSession, folder: str, prefix: str) -> None:
    """Raise :class:`TableExistsError` unless all data entries in a folder start with ``prefix``."""
    for name in filesystem.list_names(spark, folder):
        if not name.startswith((".", "_", prefix)):
            raise TableExistsError(
                f"{folder} holds other data ({name}), so it is not replaced"
            )


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Read a table. Pass ``schema`` to read a partitioned folder that may be empty."""
    if not is_folder(table):
        return spark.table(table)
    if (version := _get_latest_folder_version(spark, table)) is not None:
        table = f"{table}/{_version_subfolder(version)}"
    if schema is None:
        return spark.read.parquet(table).drop(_EDITION)
    return (
        spark.read.schema(schema)
        .parquet(table)
        .select(*StructType.fromDDL(schema).names)
    )


def preview_table(
    spark: SparkSession, table: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of a table, using its stored schema."""
    return read_table(spark, table).limit(rows)


def create_table(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Save rows as a new table, visible only once fully written. Fails if the table exists."""
    spark = rows.sparkSession
    require_absent(spark, table)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    if is_folder(table):
        staging_path = filesystem.TemporaryFolder(
            spark, f"{table.rstrip('/')}.staging-"
        ).path
        rows.write.mode("append").partitionBy(*partition_by).parquet(staging_path)
        filesystem.move(spark, staging_path, table)
    else:
        version_table = _write_version(rows, table, partition_by)
        spark.sql(f"CREATE VIEW {table} AS SELECT * FROM {version_table}")


def replace_table(rows: DataFrame, table: str) -> None:
    """Create or replace a table with ``rows``.

    The new version is fully written before the old one is deleted, so a failed run leaves the
    existing table readable, and ``rows`` may be derived from it. If the target holds unrelated
    data, the call fails without modifying it.
    """
    if is_folder(table):
        _replace_folder(rows, table)
    else:
        _replace_in_catalog(rows, table)


def replace_partitions(
    rows: DataFrame, folder: str, partition_column: str, covered: Iterable = ()
) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others unchanged.

    Partitions whose values are listed in ``covered`` are overwritten even if they get no rows.
    """
    spark = rows.sparkSession
    require_only_job_output(spark, folder, f"{partition_column}=")
    partition_paths = [f"{folder}/{partition_column}={value}" for value in covered]
    previous_files = {
        path: filesystem.list_names(spark, path) for path in partition_paths
    }
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_column).parquet(folder)
    for path, files in previous_files.items():
        if filesystem.list_names(spark, path) == files:
            rows.drop(partition_column).limit(0).write.mode("overwrite").parquet(path)


def _version_subfolder(version: int) -> str:
    return f"{_EDITION}={'ab'[version % 2]}"


def _get_latest_folder_version(spark: SparkSession, folder: str) -> int | None:
    """Return a folder's latest committed version number, or None if there is none."""
    return max(
        map(int, filesystem.list_names(spark, f"{folder}/{_PUBLISHED}")), default=None
    )


def _replace_folder(rows: DataFrame, folder: str) -> None:
    """Overwrite the inactive subfolder, including any uncommitted output, then switch to it."""
    spark = rows.sparkSession
    require_only_job_output(spark, folder, f"{_EDITION}=")
    current_version = _get_latest_folder_version(spark, folder)
    version = 0 if current_version is None else current_version + 1
    rows.write.mode("overwrite").parquet(f"{folder}/{_version_subfolder(version)}")
    filesystem.mark(spark, f"{folder}/{_PUBLISHED}/{version}")
    for name in filesystem.list_names(spark, folder):
        if name.startswith(f"{_EDITION}=") and name != _version_subfolder(version):
            empty_df = (
                spark.read.schema(rows.schema)
                .parquet(f"{folder}/{_version_subfolder(version)}")
                .limit(0)
            )
            empty_df.write.mode("overwrite").parquet(f"{folder}/{name}")


def _replace_in_catalog(rows: DataFrame, table: str) -> None:
    spark = rows.sparkSession
    previous_versions = _list_versions(spark, table)
    if table_exists(spark, table) and not previous_versions:
        raise TableExistsError(f"{table} was not published here, so it is not replaced")
    version_table = _write_version(rows, table)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {version_table}")
    for previous_version in previous_versions:
        spark.sql(f"DROP TABLE IF EXISTS {previous_version}")


def _write_version(
    rows: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> str:
    if not _CATALOG_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"{table!r} is neither a folder nor a catalog name")
    version_table = f"{table}__v{uuid4().hex}"
    rows.write.format("parquet").partitionBy(*partition_by).saveAsTable(version_table)
    return version_table


def _list_versions(spark: SparkSession, table: str) -> set[str]:
    """Return all stored versions of a table, including those left by interrupted runs."""
    database, dot, name = table.lower().rpartition(".")
    candidates = spark.catalog.listTables(database or None, pattern=f"{name}__v*")
    is_version = re.compile(rf"{name}__v[0-9a-f]{{32}}").fullmatch
    return {
        f"{database}{dot}{entry.name}" for entry in candidates if is_version(entry.name)
    }
