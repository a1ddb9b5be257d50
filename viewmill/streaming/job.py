"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewmill.sources.batches import KeyedTable
from viewmill.sources.schemas import INPUT_SCHEMAS

# State never expires, so keep it in RocksDB instead of on the heap unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``landing_dir/name`` using the input's declared schema.

    The job fails if a file is missing a declared column, which Spark would otherwise read as null.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{landing_dir}/{name}"
    )
    return df.filter(_require_file_columns(df.columns))


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under a single ``folder``.

    Restarting with the same folder resumes from the checkpoint. Spark replays the in-flight batch,
    and the tables skip any batch they have already committed.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer from the input streams, given in :attr:`inputs` order."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` or, if unset, process all available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(*streams).trigger(**trigger)
        with _apply_default_settings(self.spark, _STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def follow(
        self, landing_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> None:
        """Process files from a landing folder until the query terminates; see :meth:`start`."""
        streams = [
            read_landing_stream(self.spark, landing_dir, name, files_per_batch)
            for name in self.inputs
        ]
        query = self.start(*streams, interval=interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def build_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable, keep_column: str | None = None
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.log.has(batch_id):
            # Already committed, but Spark saves the aggregation state only if the batch runs.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df, keep_column)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _require_file_columns(columns: list[str]) -> Column:
    """Build a filter that raises if a Parquet footer lacks a column. Only paths go to Python."""

    # Nested so that it is pickled by value and executors do not need the package installed.
    @arrow_udf("boolean")
    def check_footers(files: pa.Array) -> pa.Array:
        for uri in files.drop_null().to_pylist():
            fs, path = FileSystem.from_uri(uri)
            file_columns = {
                name.lower() for name in pq.read_schema(path, filesystem=fs).names
            }
            if missing := [
                name for name in columns if name.lower() not in file_columns
            ]:
                raise ValueError(f"{uri}: column {', '.join(missing)} is missing")
        return pa.repeat(True, len(files))

    # A nondeterministic filter blocks predicate pushdown, so the UDF sees every file's first row.
    is_first_row = col("_metadata.row_index") == 0
    return check_footers.asNondeterministic()(
        when(is_first_row, col("_metadata.file_path"))
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
