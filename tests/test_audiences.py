"""Tests for audience selection and export. All IDs, hashes and messages are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    AS_OF,
    make_consent_rows,
    day,
    inject_task_failure,
    get_file_mtimes,
    frame,
    rows_of,
)
from viewmill.plans.audiences.delivery import export_audiences, compute_audience_delta
from viewmill.plans.audiences.selection import (
    HeavyViewing,
    build_consented_audience,
    heavy_viewers,
)
from viewmill.plans.consent.messages import DESTINATIONS, read_messages
from viewmill.sources.tables import TableExistsError


def views(spark, *records):
    columns = ("user_id", "base_date", "total_duration_sec", "device_platform")
    rows = [
        dict(zip(columns, (user, day(date), seconds, "ott")))
        for user, date, seconds in records
    ]
    return frame(spark, "video_views", rows)


def messages(spark, *records):
    payloads = [
        {
            "user_id": user,
            "ingestion_time": f"2024-{date}",
            "device_platform": "ott",
            **flags,
        }
        for user, date, flags in records
    ]
    return read_messages(frame(spark, "consent_events", make_consent_rows(payloads)))


def profiles(spark, *rows):
    schema = "user_id string, email_hash string, " + ", ".join(
        f"{d} boolean" for d in DESTINATIONS
    )
    return frame(
        spark,
        schema,
        [{"user_id": u, "email_hash": h, **flags} for u, h, flags in rows],
    )


def test_heavy_viewers_uses_seven_day_window_and_inclusive_threshold(spark):
    views_df = views(
        spark,
        ("JNDE-just", "10-25", 14_400),
        ("JNDE-short", "10-25", 14_399),
        ("JNDE-short", "10-24", 1),
        ("JNAT-abroad", "10-30", 99_999),
    )
    assert rows_of(heavy_viewers(views_df, AS_OF)) == [("JNDE-just", 14_400)]
    assert heavy_viewers(views_df, AS_OF, HeavyViewing(days=8)).count() == 2


def test_audience_has_one_row_per_distinct_recent_message(spark):
    users = ("JNDE1", "JNDE-padded", "JNDE-refuses")
    views_df = views(spark, *[(user, "10-30", 20_000) for user in users])
    opt_in = {"amazon_audiences": True}
    opt_out = {"amazon_audiences": False}
    messages_df = messages(
        spark,
        *[("JNDE1", "10-30", flags) for flags in (opt_in, opt_in, opt_out)],
        (" JNDE-padded", "10-30", opt_in),
        ("JNDE-refuses", "10-30", opt_in),
    )
    profiles_df = profiles(spark, *zip(users, "abc", (opt_in, opt_in, opt_out)))
    audience_df = build_consented_audience(
        views_df, messages_df, profiles_df, AS_OF, "amazon_audiences"
    )
    actual = rows_of(audience_df, "user_id", "recent_amazon_audiences")
    assert actual == [("JNDE1", False), ("JNDE1", True)]
    with pytest.raises(ValueError, match="hightouch"):
        build_consented_audience(views_df, messages_df, profiles_df, AS_OF, "hightouch")


def test_audience_delta_reports_change_reason(spark):
    opt_in = {"braze": True}
    opt_out = {"braze": False}
    view_dates = {
        "JNDE-stays": "10-28",
        "JNDE-ages": "10-24",
        "JNDE-quits": "10-28",
        "JNDE-new": "10-31",
    }
    views_df = views(
        spark, *[(user, date, 20_000) for user, date in view_dates.items()]
    )
    messages_df = messages(
        spark,
        *[
            (user, "10-01", opt_in)
            for user in ("JNDE-stays", "JNDE-ages", "JNDE-quits")
        ],
        ("JNDE-stays", "11-01", opt_out),
        ("JNDE-quits", "10-31", opt_out),
        ("JNDE-new", "10-31", opt_in),
    )
    assert rows_of(
        compute_audience_delta(views_df, messages_df, day("10-30"), AS_OF)
    ) == [
        ("braze", "JNDE-ages", "remove", "viewing"),
        ("braze", "JNDE-new", "add", "both"),
        ("braze", "JNDE-quits", "remove", "consent"),
    ]


def read_delivered_hashes(export_dir):
    """Return the sorted email hashes from a completed export."""
    assert (export_dir / "_SUCCESS").exists()
    lines_per_file = [
        file.read_text().splitlines() for file in export_dir.glob("*.csv")
    ]
    assert lines_per_file and all(lines[0] == "email_hash" for lines in lines_per_file)
    return sorted(line for lines in lines_per_file for line in lines[1:])


def test_export_writes_only_hashes_and_overwrites_previous_export(spark, tmp_path):
    both_flags = {"braze": True, "amazon_audiences": True}
    braze_only = {"braze": True}
    profiles_df = profiles(
        spark,
        ("u1", "h1", both_flags),
        ("u2", "h1", braze_only),
        ("u3", " H2", braze_only),
    )
    export_audiences(profiles_df, str(tmp_path))
    assert read_delivered_hashes(tmp_path / "braze") == [" H2", "h1"]
    assert read_delivered_hashes(tmp_path / "amazon_audiences") == ["h1"]

    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        export_audiences(
            inject_task_failure(profiles_df, col("user_id") == "u3"), str(tmp_path)
        )
    assert get_file_mtimes(tmp_path) == mtimes_before

    export_audiences(profiles(spark, ("u1", "h3", braze_only)), str(tmp_path))
    assert read_delivered_hashes(tmp_path / "braze") == ["h3"]
    assert read_delivered_hashes(tmp_path / "amazon_audiences") == []


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "braze").mkdir()
    (tmp_path / "braze" / "notes.txt").write_text("keep me")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(TableExistsError, match="notes.txt"):
        export_audiences(profiles(spark), str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
