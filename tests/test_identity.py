"""Tests for device-to-account identity resolution."""

from tests.helpers import at, day, frame, rows_of
from viewmill.plans.identity.clusters import build_identity_clusters
from viewmill.plans.identity.conversion import compute_sign_in_conversion
from viewmill.plans.identity.monthly import (
    identity_comparison,
    count_tracker_monthly_users,
)
from viewmill.plans.identity.stitching import (
    device_map_user_count,
    build_device_user_map,
    resolve_point_in_time_identity,
    stitch_identities,
)


def tracker(spark, *events, market="DE"):
    rows = [
        (user, device, user or device, ts and at(ts), market)
        for user, device, ts in events
    ]
    return frame(spark, "tracker_views", rows)


def test_stitching_attributes_events_retroactively_to_all_device_accounts(spark):
    events_df = tracker(
        spark, (None, "d", "05-01"), ("u1", "d", "06-01"), ("u2", "d", "07-01")
    )
    counts = [row[2:] for row in rows_of(count_tracker_monthly_users(events_df))]
    assert counts == [(1, 2)] * 3


def test_stitching_and_device_map_handle_null_ids_differently(spark):
    events_df = tracker(spark, ("u1", "d", None), (None, "d", None), ("u2", None, None))
    stitched_df = stitch_identities(events_df, build_device_user_map(events_df))
    assert rows_of(stitched_df, "resolved_id") == [("u1",), ("u1",), ("u2",)]
    assert (
        device_map_user_count(events_df.filter("user_id IS DISTINCT FROM 'u2'"))
        .first()
        .users
        == 2
    )
    assert device_map_user_count(events_df).first().users == 2


def test_ids_never_link_across_markets(spark):
    events_df = tracker(spark, ("u", "d", None)).union(
        tracker(spark, (None, "d", None), market="CH")
    )
    stitched_df = stitch_identities(events_df, build_device_user_map(events_df))
    assert rows_of(stitched_df, "market", "resolved_id") == [("CH", "d"), ("DE", "u")]


def test_identity_comparison_sorts_null_month_last(spark):
    events_df = tracker(
        spark, ("u", "d", None), ("u", "d", "06-01"), (None, None, "04-01")
    )
    organic_fields = {"market": "DE", "is_arbitrage_traffic": False}
    view = {**organic_fields, "user_id": "u", "base_date": day("05-05")}
    comparison_df = identity_comparison(events_df, frame(spark, "screen_views", [view]))
    assert [tuple(row)[1:] for row in comparison_df.collect()] == [
        ("tracker", day("04-30"), 0, 0),
        ("baseline", day("05-31"), None, 1),
        ("tracker", day("06-30"), 1, 1),
        ("tracker", None, 1, 1),
    ]


def test_point_in_time_identity_ignores_future_sign_ins(spark):
    anonymous_events = [
        (None, "d", time) for time in ("05-01", "05-02", "05-03", "05-05", None)
    ]
    sign_ins = [
        ("u2", "d", "05-02"),
        ("u1", "d", "05-02"),
        ("u3", "d", "05-04"),
        ("u0", "d", None),
    ]
    events_df = tracker(spark, *anonymous_events, *sign_ins)
    resolved_df = resolve_point_in_time_identity(events_df).filter("user_id IS NULL")
    identities = [row[1] for row in rows_of(resolved_df, "event_time", "resolved_id")]
    assert identities == ["d", "u1", "u1", "u3", "d"]


def test_user_and_device_with_same_id_are_distinct_nodes(spark):
    edges = [
        ("b", "d1"),
        ("c", "d1"),
        ("c", "d2"),
        ("a", "d2"),
        (None, "a"),
        ("z", None),
    ]
    clusters_df = build_identity_clusters(
        tracker(spark, *[(*edge, None) for edge in edges])
    )
    assert rows_of(clusters_df.drop("market", "node_type", "node_id").distinct()) == [
        ("d:a", 0, 1),
        ("u:a", 3, 2),
        ("u:z", 1, 0),
    ]


def test_time_to_sign_in_ignores_dst_and_initially_signed_in_devices(spark):
    events_df = tracker(
        spark,
        *[(None, device, "03-31 01:30") for device in ("d1", "d2", "d3", "never")],
        ("u", "d1", "03-31 02:30"),
        ("u", "d2", "03-31 03:30"),
        ("u", "d3", "03-31 01:30"),
    )
    assert rows_of(compute_sign_in_conversion(events_df)) == [
        ("DE", day("03-31"), 3, 2, 5400.0)
    ]
