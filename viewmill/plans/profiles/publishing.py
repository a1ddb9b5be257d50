"""Full refresh and merge jobs for the published profile table."""

import logging
import time
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from viewmill.operators.keyed import diff_by_key, anti_join
from viewmill.plans.profiles.table import (
    CURRENT_PROFILE_RULES,
    PROFILE_KEY,
    ProfileInputs,
    ProfileRules,
    build_profiles,
)
from viewmill.sources.batches import BatchLog
from viewmill.sources.tables import read_table, replace_table, table_exists

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """The result of a successful refresh. A failed refresh logs an error and re-raises instead."""

    status: str
    table: str
    as_of: date
    rows: int
    seconds: float


def refresh_profiles(
    spark: SparkSession,
    location: str,
    table: str,
    as_of: date,
    rules: ProfileRules = CURRENT_PROFILE_RULES,
) -> RefreshReport:
    """Rebuild the profile table from the inputs at ``location`` and publish it as ``table``.

    Readers see the previous version until the new one is complete. A failed run leaves it intact.
    """
    start_time = time.monotonic()
    try:
        replace_table(
            build_profiles(ProfileInputs.read(spark, location), as_of, rules), table
        )
    except Exception:
        _log.error("refresh of %s as of %s failed", table, as_of)
        raise
    row_count = read_table(spark, table).count()
    _log.info("published %d rows as of %s to %s", row_count, as_of, table)
    return RefreshReport(
        "published", table, as_of, row_count, time.monotonic() - start_time
    )


def merge_profiles(snapshot: DataFrame, table: str, changes_folder: str) -> DataFrame:
    """Merge a newer snapshot into the stored profile table and return the changed rows.

    Each change has the row's new values, a ``change_type`` and, for an update, its comma-separated
    ``changed_columns``. Changes are appended to ``changes_folder`` before the table is modified, so
    a restart may log a change twice but never loses one. A missing table is treated as empty.
    """
    spark = snapshot.sparkSession
    existing = (
        read_table(spark, table) if table_exists(spark, table) else snapshot.limit(0)
    )
    diff = diff_by_key(existing, snapshot, PROFILE_KEY)
    diff = diff.withColumn("changed_columns", array_join("changed_columns", ","))

    change_log = BatchLog(spark, changes_folder, diff.schema.toNullable().toDDL())
    batch_number = change_log.next_number()
    change_log.append(batch_number, diff)
    changes = change_log.read_batches(batch_number)
    if not changes.isEmpty():
        unchanged = anti_join(existing, changes.select(*PROFILE_KEY))
        upserts = changes.filter(col("change_type") != "delete").select(
            *existing.columns
        )
        replace_table(unchanged.unionByName(upserts), table)
    return changes
