"""Tests for building, publishing and merging the profile table. IDs and hashes are synthetic."""

import json
from dataclasses import fields, replace

import pytest

from tests.helpers import (
    AS_OF,
    assert_same_rows,
    at,
    make_consent_rows,
    day,
    frame,
    rows_of,
    run_duckdb_sql,
)
from viewmill.definitions import definition
from viewmill.operators.statistics import check_key_uniqueness
from viewmill.plans.profiles import queries
from viewmill.plans.profiles.publishing import merge_profiles, refresh_profiles
from viewmill.plans.profiles.table import (
    POINT_IN_TIME_PROFILE_RULES,
    ProfileInputs,
    build_profiles,
    metric_columns,
)
from viewmill.plans.viewing.engagement import CORRECTED_ENGAGEMENT_RULES
from viewmill.sources.schemas import SchemaError
from viewmill.sources.tables import read_table, replace_table


def inputs(spark, hashes, consents):
    """Build profile inputs with one factsheet row per entry in ``hashes`` and no activity."""
    snapshot_rows = [
        (
            json.dumps(
                {"accountId": f" {user}", "accountData": {"emailHash": email_hash}}
            ),
        )
        for user, email_hash in hashes
    ]
    rows_by_table = {
        "user_factsheet": [(user, "all", None, 60) for user, _ in hashes],
        "user_snapshots": snapshot_rows,
        "consent_events": make_consent_rows(
            {"user_id": user, "ingestion_time": f"2024-{time}", "braze": has_consent}
            for user, time, has_consent in consents
        ),
    }
    table_names = [field.name for field in fields(ProfileInputs)]
    return ProfileInputs(
        *[frame(spark, name, rows_by_table.get(name, [])) for name in table_names]
    )


def test_profile_table_has_expected_columns_in_order(spark):
    common = "vv_last wt_last vv_network_content vv_house_content vv_reality vv_comedy vv_vod"
    metrics_by_window = {
        14: "ads vv_show",
        30: "ads vv_anime vv_show",
        45: "vv_anime vv_show ads",
        60: "ads vv_anime vv_show",
        90: "vv_anime vv_show ads",
    }
    expected = "user_id email_hash total_video_views total_watchtime_sec".split()
    expected += ["active_days_last_14d", "new_user_last_14d"]
    for days, metrics in metrics_by_window.items():
        expected += [
            f"{name}_{days}d"
            for name in f"{common} vv_live vv_fiction {metrics}".split()
        ]
    expected += [
        "amazon_audiences",
        "google_ads_audiences",
        "google_enhanced_audiences",
    ]
    expected += ["meta_custom_audiences", "braze"]
    assert len(expected) == 70
    assert build_profiles(inputs(spark, [], []), AS_OF).columns == expected
    assert "vv_anime_14d" in metric_columns(CORRECTED_ENGAGEMENT_RULES)


def test_profile_requires_email_hash_and_consent_record_but_not_opt_in(spark):
    hashes = [("JNDE1", email_hash) for email_hash in ("h1", "h1", "h2", "", None)]
    hashes += [("JNDE-silent", "h3"), ("JNDE-no-hash", ""), ("JNAT1", "h4")]
    consents = [(user, "10-01", False) for user in ("JNDE1", "JNDE-no-hash", "JNAT1")]
    profiles_df = build_profiles(inputs(spark, hashes, consents), AS_OF)
    columns = ["user_id", "email_hash", "braze", "new_user_last_14d", "vv_last_90d"]
    assert rows_of(profiles_df, *columns) == [
        ("JNDE1", "h1", False, None, None),
        ("JNDE1", "h2", False, None, None),
    ]
    assert tuple(check_key_uniqueness(profiles_df, "user_id").first()) == (2, 1)


def test_failed_refresh_preserves_published_table(spark, data_root, tmp_path):
    table = f"{tmp_path}/profiles"
    report = refresh_profiles(spark, str(data_root / "sf0.001"), table, AS_OF)
    published_rows = rows_of(read_table(spark, table))
    assert (report.status, report.rows) == ("published", len(published_rows))

    spark.range(1).write.parquet(f"{tmp_path}/broken/user_factsheet.parquet")
    with pytest.raises(SchemaError, match="user_id is missing"):
        refresh_profiles(spark, f"{tmp_path}/broken", table, AS_OF)
    assert rows_of(read_table(spark, table)) == published_rows

    refresh_profiles(spark, str(data_root / "sf0.001"), table, AS_OF)
    assert rows_of(read_table(spark, table)) == published_rows


def test_preview_returns_subset_of_profile_rows(spark, data_root):
    location = data_root / "sf0.001"
    preview_rows = rows_of(queries.profile_preview(spark, str(location), rows=7))
    all_rows = run_duckdb_sql(definition("user_profiles_refresh"), location).fetchall()
    assert len(preview_rows) == 7
    assert_same_rows(preview_rows, [row for row in all_rows if row in preview_rows])


def test_merge_syncs_table_with_snapshot(spark, tmp_path):
    hashes = [(f"JNDE-{name}", "h") for name in ("same", "changed", "new", "erased")]
    consents = [
        (f"JNDE-{name}", "10-01", True) for name in ("same", "changed", "erased")
    ]
    consents += [("JNDE-changed", "10-30", False), ("JNDE-new", "10-31", True)]
    consents += [("JNDE-same", "11-01", False)]
    sign_ups = [
        ("JNDE-changed", at("10-31 23:59:59")),
        ("JNDE-same", at("11-01 00:00")),
    ]
    initial_inputs = inputs(spark, hashes, consents)
    updated_inputs = replace(
        inputs(spark, hashes[:-1], consents),
        account_created=frame(spark, "account_created", sign_ups),
    )
    table = f"{tmp_path}/profiles"
    change_log = f"{tmp_path}/changes"
    replace_table(
        build_profiles(initial_inputs, day("10-24"), POINT_IN_TIME_PROFILE_RULES), table
    )
    snapshot_df = build_profiles(updated_inputs, AS_OF, POINT_IN_TIME_PROFILE_RULES)

    changes_df = merge_profiles(snapshot_df, table, change_log)
    assert rows_of(read_table(spark, table)) == rows_of(snapshot_df)
    assert merge_profiles(snapshot_df, table, change_log).isEmpty()
    assert rows_of(changes_df, "user_id", "change_type", "changed_columns") == [
        ("JNDE-changed", "update", "braze,new_user_last_14d"),
        ("JNDE-erased", "delete", None),
        ("JNDE-new", "insert", None),
    ]
