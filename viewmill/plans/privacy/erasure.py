"""Erase accounts from the stored source tables and write an audit receipt."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    btrim,
    coalesce,
    col,
    count,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from viewmill.operators.frames import union_by_name
from viewmill.operators.lookups import join_lookups_with_totals
from viewmill.session import run_in_parallel
from viewmill.sources.batches import BatchLog
from viewmill.sources.inputs import read_input
from viewmill.sources.json_messages import parse_messages
from viewmill.sources.scratch import materialize, scratch_scope
from viewmill.sources.tables import read_table, replace_table

PII_TABLES = (
    "video_views",
    "screen_views",
    "tracker_views",
    "household_views",
    "account_created",
    "user_factsheet",
    "consent_events",
    "user_snapshots",
)

_JSON_ACCOUNT_KEYS = {"consent_events": "user_id", "user_snapshots": "accountId"}
_DEVICE_COLUMNS = {
    "screen_views": "session_installation_id",
    "tracker_views": "device_id",
    "household_views": "device_id",
}
_COUNTS_SCHEMA = "account_id string, n_rows bigint, unreadable bigint"


@dataclass(frozen=True)
class ErasureReport:
    """The ``receipt`` table path and the count of unparseable, unchecked rows per JSON table."""

    receipt: str
    unreadable_rows: dict[str, int]


def copy_pii_tables(spark: SparkSession, location: str, folder: str) -> dict[str, str]:
    """Publish a copy of each input that contains PII and return the paths by table name."""
    tables = {name: f"{folder}/{name}.parquet" for name in PII_TABLES}

    def copy_table(name: str) -> None:
        replace_table(read_input(spark, location, name), tables[name])

    run_in_parallel(spark, [partial(copy_table, name) for name in tables])
    return tables


@scratch_scope()
def erase_accounts(
    requests: DataFrame, tables: Mapping[str, str], folder: str
) -> ErasureReport:
    """Delete the rows of each requested ``account_id`` from published ``tables``, keyed by name.

    Ids are lowercased and trimmed of spaces and tabs before matching. A row is attributed to its
    ``user_id``, falling back to its ``distinct_id`` if that id is requested, then to its device's
    account if the table has exactly one for that device. Rows with unparseable JSON are retained.

    The receipt counts deleted rows per table and account, with retained rows under a null account.
    Each table's counts are journaled in ``folder`` before the table is modified, so a restart with
    the same folder produces the same receipt. Use a separate folder for each new erasure.
    """
    spark = requests.sparkSession
    accounts = requests.select(
        _normalize_account_id(col("account_id")).alias("account_id")
    )
    accounts = materialize(accounts.filter(col("account_id") != "").distinct())
    n_accounts, digest = accounts.agg(
        count("*"), bit_xor(xxhash64("account_id"))
    ).first()

    def erase_from_table(name: str) -> DataFrame:
        existing = read_table(spark, tables[name])
        marked, row_counts = _with_erased_account(existing, name, accounts)
        account_counts = row_counts.groupBy(col("_erased").alias("account_id")).agg(
            F.sum("count").alias("n_rows"), F.sum("unreadable").alias("unreadable")
        )
        journal = BatchLog(
            spark, f"{folder}/journal/{n_accounts}_{digest}/{name}", _COUNTS_SCHEMA
        )
        journal.append(0, account_counts)
        replace_table(
            marked.filter("_erased IS NULL").select(*existing.columns), tables[name]
        )
        zero_counts = spark.range(1).select(
            lit(0).alias("n_rows"), lit(0).alias("unreadable")
        )
        return union_by_name([journal.read(), zero_counts]).withColumn(
            "table_name", lit(name)
        )

    counts = union_by_name(
        run_in_parallel(spark, [partial(erase_from_table, name) for name in tables])
    )
    receipt = counts.groupBy("table_name", "account_id").agg(
        F.sum("n_rows").alias("n_rows")
    )
    replace_table(receipt, f"{folder}/receipt")
    by_json_table = counts.filter(col("table_name").isin(*_JSON_ACCOUNT_KEYS)).groupBy(
        "table_name"
    )
    return ErasureReport(
        f"{folder}/receipt", dict(by_json_table.sum("unreadable").collect())
    )


def _normalize_account_id(account_id: Column) -> Column:
    return btrim(lower(account_id), lit(" \t"))


def _with_erased_account(
    rows: DataFrame, name: str, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and their counts, both with ``_erased`` set to the account to erase, if any.

    The counts have a total ``count`` and an ``unreadable`` count. For a table with a device column,
    they are computed in the same pass that finds the device owners.
    """
    user = lit(None).cast("string")
    is_malformed = lit(False)
    if json_key := _JSON_ACCOUNT_KEYS.get(name):
        rows = parse_messages(rows, f"{json_key} string")
        user = col("message")[json_key]
        is_malformed = col("message").isNull()
    elif "user_id" in rows.columns:
        user = col("user_id")
    account_id = (
        coalesce(user, "distinct_id") if "distinct_id" in rows.columns else user
    )
    rows = rows.withColumn("_named", _normalize_account_id(account_id))
    lookups = [accounts.select("account_id", "account_id").toDF("_named", "_by_name")]
    malformed_count = is_malformed.cast("int").alias("unreadable")

    if device_col := _DEVICE_COLUMNS.get(name):
        device_key = when(col(device_col).isNotNull(), struct("market", device_col))
        device_usage = rows.groupBy(
            "market", device_col, "_named", user.isNull().alias("is_anonymous")
        )
        device_usage = materialize(device_usage.count())
        is_anonymous = col("is_anonymous")
        sign_ins = device_usage.filter(~is_anonymous).select(
            device_key.alias("_device"), "_named"
        )
        lookups.append(_find_unshared_devices(sign_ins, accounts))
        rows = rows.withColumn("_device", when(user.isNull(), device_key))
        device_usage = device_usage.withColumn(
            "_device", when(is_anonymous, device_key)
        )
        row_counts = device_usage.select("_named", "_device", "count", malformed_count)
    else:
        row_counts = rows.select("_named", lit(1).alias("count"), malformed_count)
    erased_id = coalesce(*(lookup.columns[1] for lookup in lookups))
    rows, row_counts = join_lookups_with_totals(rows, row_counts, *lookups)
    return rows.withColumn("_erased", erased_id), row_counts.withColumn(
        "_erased", erased_id
    )


def _find_unshared_devices(sign_ins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each ``_device`` whose only account is requested, with its id as ``_by_device``."""
    owners = sign_ins.filter(col("_device").isNotNull()).groupBy("_device")
    owners = owners.agg(
        F.min("_named").alias("account_id"), F.max("_named").alias("other")
    )
    matched = owners.filter(col("account_id") == col("other")).join(
        accounts, "account_id"
    )
    return materialize(matched.select("_device", col("account_id").alias("_by_device")))
