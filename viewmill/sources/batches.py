"""Parquet tables written incrementally in numbered batches, each applied exactly once.

Each batch is written to its own directory and is committed once Spark adds the success marker.
Nothing is rewritten, so earlier batches remain readable after an interruption, and the committed
directories serve as the log of applied batches. Each table supports one writer at a time.

Tables that are read during batch processing are partitioned by key or time range, so each batch
scans only the partitions it needs.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from viewmill.operators.keyed import last_per_key, semi_join
from viewmill.sources import filesystem

# Default number of hash partitions for user, device and session tables.
KEY_RANGES = 16

_FOLDER_NAME_PATTERN = re.compile(r"(batch|snapshot)_(-?\d+)_[0-9a-f]{32}")
_RANGE, _ATTEMPT = "key_range", "attempt"

# Number of batch IDs covered by a directory at each nesting level. Nesting keeps listings small.
_DIRECTORY_BUCKET_SIZES = (10**12, 10**9, 10**6, 10**4, 10**2)


class StoredBatch(NamedTuple):
    """A committed batch. A snapshot holds the full table state and supersedes earlier batches."""

    number: int
    is_snapshot: bool
    path: str


class BatchLog:
    """An append-only table. Each batch is partitioned by ``partition_expr``, if given."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.range_of = partition_expr
        self.schema = StructType.fromDDL(schema)
        self._known_complete: set[str] = set()

    def append(self, batch_id: int, df: DataFrame, is_snapshot: bool = False) -> None:
        """Append a batch, skipping it if it is already committed."""
        if self.has(batch_id):
            return
        prefix = "snapshot" if is_snapshot else "batch"
        df, partition_columns = df.to(self.schema), []
        if self.range_of is not None:
            df = _rebalance_by_range(df, self.range_of)
            partition_columns = [_RANGE]
        writer = df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_columns
        )
        writer.parquet(
            f"{self._shelf(batch_id)}/{prefix}_{batch_id:012d}_{uuid4().hex}"
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return bool(self._numbered(batch_id))

    def applied(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(batch.number for batch in self.newest_first())

    def next_number(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if the log is empty."""
        return next((batch.number + 1 for batch in self.newest_first()), 0)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.rows_of(self.newest_first())

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the batches with the given IDs."""
        return self.rows_of(
            batch for batch_id in set(batch_ids) for batch in self._numbered(batch_id)
        )

    def newest_first(self) -> Iterator[StoredBatch]:
        """Iterate over committed batches in descending ID order, listing directories lazily."""
        return self._below(self.folder, len(_DIRECTORY_BUCKET_SIZES))

    def rows_of(
        self, batches: Iterable[StoredBatch], ranges: set[int] | None = None
    ) -> DataFrame:
        """Read the given batches, optionally pruned to the partitions in ``ranges``."""
        paths = [batch.path for batch in batches]
        if self.range_of is not None:
            paths = [
                subdir
                for path in paths
                for subdir in _list_range_folders(self.spark, path, ranges)
            ]
        return _read_parquet(self.spark, self.schema, paths)

    def _shelf(self, batch_id: int) -> str:
        return "/".join(
            [
                self.folder,
                *(
                    f"from_{batch_id - batch_id % size}"
                    for size in _DIRECTORY_BUCKET_SIZES
                ),
            ]
        )

    def _numbered(self, batch_id: int) -> list[StoredBatch]:
        return [
            batch
            for batch in self._below(self._shelf(batch_id), 0)
            if batch.number == batch_id
        ]

    def _below(self, folder: str, depth: int) -> Iterator[StoredBatch]:
        names = filesystem.list_names(self.spark, folder)
        if depth:
            bucket_starts = (
                int(name[5:]) for name in names if name.startswith("from_")
            )
            for start in sorted(bucket_starts, reverse=True):
                yield from self._below(f"{folder}/from_{start}", depth - 1)
        attempts = [
            StoredBatch(int(match[2]), match[1] == "snapshot", f"{folder}/{match[0]}")
            for match in filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, names))
        ]
        yield from (
            batch
            for batch in sorted(attempts, reverse=True)
            if self._is_complete(batch.path)
        )

    def _is_complete(self, path: str) -> bool:
        if path not in self._known_complete and filesystem.is_complete(
            self.spark, path
        ):
            self._known_complete.add(path)
        return path in self._known_complete


class RangePartitionedLog:
    """An append-only, range-partitioned table for mostly increasing timestamps or numbers.

    Reading a partition lists only the batches that wrote to it, regardless of the total batch
    count. Files become visible once their write attempt has a commit marker.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition_expr: Column
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.range_of = partition_expr
        self._known_applied: set[str] = set()

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, skipping it if it is already committed."""
        if filesystem.list_names(self.spark, f"{self.folder}/applied/{batch_id}"):
            return
        attempt_id = f"{batch_id}_{uuid4().hex}"
        rebalanced = _rebalance_by_range(df.to(self.schema), self.range_of).withColumn(
            _ATTEMPT, lit(attempt_id)
        )
        rebalanced.write.mode("append").partitionBy(_RANGE, _ATTEMPT).parquet(
            f"{self.folder}/rows"
        )
        filesystem.mark(self.spark, self._note(attempt_id))

    def read(self, ranges: set[int] | None = None) -> DataFrame:
        """Read all committed rows, optionally pruned to the partitions in ``ranges``."""
        if ranges is None:
            partition_dirs = _list_range_folders(self.spark, f"{self.folder}/rows")
        else:
            partition_dirs = [
                f"{self.folder}/rows/{_RANGE}={range_id}" for range_id in ranges
            ]
        paths = [
            f"{partition_dir}/{name}"
            for partition_dir in partition_dirs
            for name in filesystem.list_names(self.spark, partition_dir)
            if self._is_applied(name.removeprefix(f"{_ATTEMPT}="))
        ]
        return _read_parquet(self.spark, self.schema, paths)

    def _note(self, attempt_id: str) -> str:
        return f"{self.folder}/applied/{attempt_id.replace('_', '/')}"

    def _is_applied(self, attempt_id: str) -> bool:
        if attempt_id in self._known_applied or filesystem.exists(
            self.spark, self._note(attempt_id)
        ):
            self._known_applied.add(attempt_id)
        return attempt_id in self._known_applied


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Each batch writes only changed rows, and readers select the latest version of each key. Every
    ``snapshot_every`` batches a full snapshot is written instead, which bounds the read cost:
    batches older than the latest snapshot are skipped.

    The latest version is determined by batch ID. If ``version_columns`` are given, they take
    precedence, so a late-arriving row never overwrites a more recent one.

    If ``ranged_by`` is set, rows are hash-partitioned on those key columns into ``ranges``
    partitions, and every lookup must include them. The partition count is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        version_columns: Sequence[str] = (),
        snapshot_every: int = 32,
        ranged_by: Sequence[str] = (),
        ranges: int = KEY_RANGES,
    ):
        partition_expr, self._layout = None, None
        if ranged_by:
            ranges = int(
                next(iter(filesystem.list_names(spark, f"{folder}/ranges")), ranges)
            )
            partition_expr = pmod(xxhash64(*ranged_by), ranges)
            self._layout = f"ranges/{ranges}"
        self.log = BatchLog(
            spark, folder, f"{schema}, _batch bigint, _present boolean", partition_expr
        )
        self.columns = self.log.schema.names[:-2]
        self.keys = list(keys)
        self.newest_by = [*version_columns, "_batch"]
        self.snapshot_every = snapshot_every

    def upsert(self, batch_id: int, df: DataFrame, present: str | None = None) -> None:
        """Upsert a batch with at most one row per key, skipping it if it is already committed.

        If ``present`` names a column, rows where it is false or null are treated as deletes.
        """
        active_batches = self._since_snapshot()
        if active_batches and batch_id <= active_batches[0].number:
            if self.log.has(batch_id):
                return
            raise ValueError(
                f"batch {batch_id} comes after later batches of {self.log.folder}"
            )
        if self._layout and not active_batches:
            filesystem.mark(self.log.spark, f"{self.log.folder}/{self._layout}")
        is_present = col(present).eqNullSafe(True) if present else lit(True)
        changes = df.select(
            *self.columns, lit(batch_id).alias("_batch"), is_present.alias("_present")
        )
        if len(active_batches) < self.snapshot_every:
            self.log.append(batch_id, changes)
        else:
            snapshot = self._newest(
                self.log.rows_of(active_batches).unionByName(changes)
            )
            self.log.append(batch_id, snapshot, is_snapshot=True)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table state, or the state as of batch ``through`` (inclusive)."""
        return self._newest(self.log.rows_of(self._since_snapshot(through))).select(
            *self.columns
        )

    def lookup(
        self,
        lookup_keys: DataFrame,
        through: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the rows matching ``lookup_keys``, whose columns are some or all of the keys.

        ``where`` filters the stored versions before deduplication, so once it is true for a key it
        must also be true for all later versions of that key.
        """
        ranges = (
            None
            if self.log.range_of is None
            else get_distinct_ranges(lookup_keys, self.log.range_of)
        )
        versions = self.log.rows_of(self._since_snapshot(through), ranges)
        if where is not None:
            versions = versions.filter(where)
        return self._newest(semi_join(versions, lookup_keys)).select(*self.columns)

    def _since_snapshot(self, through: int | None = None) -> list[StoredBatch]:
        batches = []
        for batch in self.log.newest_first():
            if through is None or batch.number <= through:
                batches.append(batch)
                if batch.is_snapshot:
                    break
        return batches

    def _newest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.keys, self.newest_by).filter("_present")


def get_distinct_ranges(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct values of ``partition_expr`` in ``df``."""
    return {range_id for (range_id,) in df.select(partition_expr).distinct().collect()}


def _rebalance_by_range(df: DataFrame, partition_expr: Column) -> DataFrame:
    return df.withColumn(_RANGE, partition_expr).hint("rebalance", _RANGE)


def _list_range_folders(
    spark: SparkSession, folder: str, ranges: set[int] | None = None
) -> list[str]:
    entries = (name.partition("=") for name in filesystem.list_names(spark, folder))
    range_ids = (int(value) for name, _, value in entries if name == _RANGE)
    return [
        f"{folder}/{_RANGE}={range_id}"
        for range_id in range_ids
        if ranges is None or range_id in ranges
    ]


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        return spark.range(0).to(schema).limit(0)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
