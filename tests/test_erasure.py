"""Tests for erasing accounts from stored tables. All accounts and messages are synthetic."""

import json

import pytest

from tests.helpers import (
    make_consent_rows,
    frame,
    sort_rows,
    rows_of,
    setting,
    write_inputs,
)
from viewmill.cli import main
from viewmill.plans.privacy import erasure
from viewmill.sources.tables import read_table

RETAINED_ROWS = [
    ("bob", "shared", "ann", None, "DE"),
    (None, "own", "own", None, "CH"),
    (None, "shared", "shared", None, "DE"),
    (None, None, None, None, "DE"),
]
ERASED_ROWS = [
    (" ANN\t", "own", None, None, "DE"),
    ("ann", "own", None, None, "DE"),
    ("ann", "shared", None, None, "DE"),
    ("ann", None, None, None, "DE"),
    (None, "own", "own", None, "DE"),
    (None, "shared", "Ann", None, "DE"),
]
EXPECTED_RECEIPT = [
    ("consent_events", "ann", 1),
    ("consent_events", None, 2),
    ("tracker_views", "ann", 6),
    ("tracker_views", None, 4),
    ("user_snapshots", "ann", 2),
]


@pytest.fixture
def tables(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        tracker_views=RETAINED_ROWS + ERASED_ROWS,
        consent_events=make_consent_rows(
            [{"user_id": " ann"}, {"user_id": ""}, '{"user_id":"ann"']
        ),
        user_snapshots=[('{"accountId":"ANN"}',)] * 2,
    )
    return erasure.copy_pii_tables(spark, inputs, f"{tmp_path}/stored")


@pytest.fixture
def requests(spark):
    return frame(
        spark, "account_id string", [("Ann ",), ("ann",), ("",), (None,), ("unknown",)]
    )


def test_retry_produces_same_receipt_and_removes_old_versions(
    spark, tables, requests, tmp_path
):
    original_replace_table = erasure.replace_table

    def fail_on_user_snapshots(df, table):
        if "user_snapshots" in table:
            raise RuntimeError("made-up stop")
        original_replace_table(df, table)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(erasure, "replace_table", fail_on_user_snapshots)
        erasure.erase_accounts(requests, tables, f"{tmp_path}/case")
    report = erasure.erase_accounts(requests, tables, f"{tmp_path}/case")
    receipt_df = read_table(spark, report.receipt)
    assert (
        rows_of(receipt_df.filter("n_rows > 0")) == EXPECTED_RECEIPT
        and receipt_df.count() == 11
    )
    assert report.unreadable_rows == {"consent_events": 1, "user_snapshots": 0}
    files = (tmp_path / "stored" / "tracker_views.parquet").rglob("*.parquet")
    assert rows_of(spark.read.parquet(*map(str, files))) == RETAINED_ROWS


def test_erasure_is_idempotent(spark, tables, requests, tmp_path, capsys):
    requests.write.parquet(f"{tmp_path}/requests")
    command = f"erase --requests {tmp_path}/requests --inputs {tmp_path}/stored --folder {tmp_path}"
    for case, expected_count in [("first", 3), ("second", 0)]:
        assert main(f"{command}/{case}".split()) == 0
        receipt_df = read_table(spark, json.loads(capsys.readouterr().out)["receipt"])
        assert receipt_df.dropna().count() == expected_count
        assert rows_of(read_table(spark, tables["tracker_views"])) == RETAINED_ROWS


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def any_join(spark, request):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        yield


def count_rows_read(spark, action):
    """Count the rows an action reads from files, using the local executor's recordsRead metric."""
    source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
    )
    counter = source.head().metricRegistry().counter("recordsRead")
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count


@pytest.mark.parametrize("name", ["tracker_views", "video_views"])
def test_table_is_scanned_once_to_count_and_once_to_rewrite(
    spark, requests, tmp_path, any_join, name
):
    views = [
        {"user_id": user, "device_id": "tv", "market": "DE"} for user in ("ann", None)
    ] * 500
    table = f"{tmp_path}/stored"
    erasure.replace_table(frame(spark, name, views), table)
    rows_read = count_rows_read(
        spark,
        lambda: erasure.erase_accounts(requests, {name: table}, f"{tmp_path}/case"),
    )
    assert rows_read // len(views) == 2


def test_receipt_matches_erased_rows_for_null_empty_and_duplicate_ids(
    spark, requests, tmp_path, any_join
):
    retained = [
        *RETAINED_ROWS,
        ("", "shared with no name", "ann", None, "DE"),
        (None, "shared with no name", None, None, "DE"),
        (None, "never signed in", None, None, "DE"),
        (None, None, None, None, None),
    ] * 2
    erased = [
        *ERASED_ROWS,
        ("ann", "shared with no name", None, None, "DE"),
        (None, "never signed in", "ann", None, "DE"),
        (None, None, "ann", None, "DE"),
        ("ann", "", None, None, None),
        (None, "", None, None, None),
        (None, "own", "bob", None, "DE"),
        (None, "own", "unknown", None, "DE"),
    ] * 2
    snapshots = [(None,), ("",), ("{",), ("{}",), ('{"accountId":"ann"}',)] * 2
    inputs = {
        "tracker_views": retained + erased,
        "user_snapshots": snapshots,
        "screen_views": [],
    }
    tables = {name: f"{tmp_path}/{name}" for name in inputs}
    for name, rows in inputs.items():
        erasure.replace_table(frame(spark, name, rows), tables[name])

    report = erasure.erase_accounts(requests, tables, f"{tmp_path}/case")
    assert rows_of(read_table(spark, report.receipt)) == [
        ("screen_views", None, 0),
        ("tracker_views", "ann", 24),
        ("tracker_views", "unknown", 2),
        ("tracker_views", None, 16),
        ("user_snapshots", "ann", 2),
        ("user_snapshots", None, 8),
    ]
    assert report.unreadable_rows == {"user_snapshots": 6}
    assert rows_of(read_table(spark, tables["tracker_views"])) == sort_rows(retained)


def test_erases_account_with_too_many_devices_to_broadcast(spark, requests, tmp_path):
    views = [
        (user, f"tv {n}", None, None, "DE")
        for n in range(5_000)
        for user in ("ann", None)
    ]
    table = f"{tmp_path}/stored"
    erasure.replace_table(
        frame(spark, "tracker_views", RETAINED_ROWS + ERASED_ROWS + views), table
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "4k"):
        report = erasure.erase_accounts(
            requests, {"tracker_views": table}, f"{tmp_path}/case"
        )
    receipt_df = read_table(spark, report.receipt)
    assert rows_of(receipt_df, "account_id", "n_rows") == [("ann", 10_006), (None, 4)]
    assert rows_of(read_table(spark, table)) == RETAINED_ROWS
