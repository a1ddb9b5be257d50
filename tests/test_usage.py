"""Tests for installation, session and active user metrics."""

import pytest

from tests.helpers import at, day, frame, rows_of, setting
from viewmill.operators.skew import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_CONF
from viewmill.plans.usage import queries
from viewmill.plans.usage.activity import count_rolling_active_users
from viewmill.plans.usage.installations import installation_histogram
from viewmill.plans.usage.sessions import (
    landing_sessions,
    count_screen_transitions,
    session_summaries,
)


def screen_views(spark, *views):
    defaults = {
        "market": "CH",
        "session_installation_id": "i",
        "is_arbitrage_traffic": False,
    }
    rows = [{**defaults, "event_seq": seq, **view} for seq, view in enumerate(views)]
    return frame(spark, "screen_views", rows)


def view(session, screen, time):
    ts = time and at(time)
    fields = {
        "session_instance_id": session,
        "screen_name": screen,
        "ingestion_ntz": ts,
    }
    return {**fields, "base_date": ts and ts.date()}


def test_null_installation_ids_count_as_one_installation(spark):
    pairs = [("none", None), ("one", "u"), ("one", None), (None, "u"), (None, "v")]
    defaults = {"base_date": day("05-01")}
    rows = [
        {**defaults, "session_installation_id": app, "user_id": user}
        for app, user in pairs
    ]
    histogram = installation_histogram(screen_views(spark, *rows), market="CH")
    assert dict(histogram.collect()) == {
        "weird": 1,
        "equal to 1": 1,
        "greater than 1": 1,
    }


def test_landing_sessions_are_counted_once_and_sorted_by_date(spark):
    views = screen_views(
        spark,
        view("undated", "For You", None),
        view("overnight", "For You", "05-03 00:01"),
        view("overnight", "For You", "05-02 23:59"),
        view("searching", "For You", None),
        view("searching", "Search", "05-01 10:00"),
        view("tied", "For You", "05-01 10:00"),
        view("tied", "Search", "05-01 10:00"),
    )
    series = [
        (row.base_date, row.screen_views) for row in landing_sessions(views).collect()
    ]
    assert series == [(day("05-01"), 1), (day("05-02"), 1), (None, 1)]


def test_landing_sessions_query_registers_named_view(spark, data_root):
    series = queries.landing_sessions(
        spark, str(data_root / "sf0.001"), view="landings_by_day"
    )
    assert rows_of(spark.sql("SELECT * FROM landings_by_day")) == rows_of(series)


def test_transitions_ignore_duplicate_events_but_count_repeated_screens(spark):
    first = {**view("s", "Home", "05-01 10:00"), "event_seq": -1}
    views = screen_views(spark, first, first, view("s", "Home", "05-01 10:00"))
    transitions = rows_of(count_screen_transitions(views).drop("market"))
    assert transitions == [("Home", "Home", 1, 0.5), ("Home", None, 1, 0.5)]


@pytest.mark.parametrize("hot_key_rows", [DEFAULT_HOT_KEY_ROWS, 4, 1])
def test_summaries_handle_duplicates_and_nulls_at_any_hot_key_threshold(
    spark, hot_key_rows
):
    first = {**view("long", None, "05-01 10:00"), "event_seq": -1}
    null_seq_view = {
        **view("", "Home", "05-01 10:00"),
        "event_seq": None,
        "user_id": "",
    }
    middle = {**view("long", "Search", "05-01 11:00"), "event_seq": -2}
    views = screen_views(
        spark,
        *[first, null_seq_view] * 2,
        {**view("long", "Login", "05-01 10:00"), "user_id": "v"},
        middle,
        {**middle, "screen_name": None},
        {**view("long", "Player", "05-02 10:00"), "user_id": "u"},
        view("long", "Undated", None),
        view(None, "Home", "05-01 10:00"),
        {**first, "market": None},
    )
    start, end = at("05-01 10:00"), at("05-02 10:00")
    with setting(spark, HOT_KEY_ROWS_CONF, hot_key_rows):
        assert rows_of(session_summaries(views)) == [
            ("CH", "i", "", start, start, "Home", "Home", 1, "", False),
            ("CH", "i", "long", start, end, None, "Player", 5, "v", True),
        ]
        assert session_summaries(screen_views(spark)).isEmpty()


def test_rolling_window_bounds_are_inclusive(spark):
    visits = [
        ("a", "05-01"),
        ("b", "05-15"),
        ("b", "05-16"),
        ("c", "05-31"),
        ("c", "06-01"),
    ]
    views = screen_views(
        spark, *[{"user_id": user, "base_date": day(date)} for user, date in visits]
    )
    counts = [row[2:] for row in rows_of(count_rolling_active_users(views))]
    assert counts == [(1, 1, 1), (1, 2, 2), (1, 1, 2), (1, 1, 3), (1, 1, 2)]
