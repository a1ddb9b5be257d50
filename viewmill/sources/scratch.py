"""Store intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewmill.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, deleted when the application or scope ends."""
    folder = TemporaryFolder(spark, f"{_shared_folder(spark)}/viewmill-{label}-")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


def create_scratch_database(spark: SparkSession) -> str:
    """Create a scratch database. Application exit deletes its files but not its catalog entry."""
    name = f"viewmill_scratch_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION '{create_scratch_folder(spark, 'database')}'"
    )
    return name


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's scratch folders on exit, so that streaming jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates the lineage, avoids recomputation when the result is reused, and gives the
    planner accurate size statistics, so that it broadcasts the result only if it is small.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchSlot:
    """A scratch table replaced on each loop iteration, so that old results do not accumulate."""

    def __init__(self):
        self._held = ExitStack()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous table, from which they may be derived."""
        with self._held:
            self._held = ExitStack()
            token = _scope.set(self._held)
            try:
                return materialize(rows)
            finally:
                _scope.reset(token)

    def __enter__(self) -> "ScratchSlot":
        return self

    def __exit__(self, *exc_info) -> None:
        self._held.close()


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
    )
