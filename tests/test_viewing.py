"""Tests for viewing metric rules and the jobs that persist viewing data."""

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    AS_OF,
    at,
    day,
    inject_task_failure,
    get_file_mtimes,
    frame,
    rows_of,
    inject_write_failure,
)
from viewmill.plans.catalog.dimensions import build_genre_lists, filter_highlight_shows
from viewmill.plans.viewing.backfill import backfill_engagement, read_backfill
from viewmill.plans.viewing.daily import DailyViewing
from viewmill.plans.viewing.engagement import (
    EngagementRules,
    compute_engagement_per_user,
    enrich_views,
)
from viewmill.plans.viewing.loading import load_views
from viewmill.sources.tables import TableExistsError, read_table


def views(spark, *records):
    defaults = {"user_id": "u", "base_date": day("10-30"), "loaded_at": at("11-01")}
    return frame(spark, "video_views", [{**defaults, **record} for record in records])


def catalog(spark, assets=(), genres=()):
    return frame(spark, "assets", assets), frame(spark, "asset_genres", genres)


def metrics(spark, records, assets=(), entries=(), **changes):
    rules = EngagementRules(**changes)
    tables = views(spark, *records), *catalog(spark, assets, entries)
    return compute_engagement_per_user(*tables, AS_OF, rules).first()


def test_window_includes_start_date_and_future_dates_unless_capped(spark):
    days = ["10-16", "10-17", "10-31", "11-01"]
    records = [
        {"base_date": day(date), "total_duration_sec": 10**i}
        for i, date in enumerate(days)
    ]
    assert metrics(spark, records).wt_last_14d == 1110
    assert metrics(spark, records, cap_at_as_of=True).wt_last_14d == 110


@pytest.mark.parametrize(("dedupe", "copies"), [(False, 6), (True, 1)])
def test_duplicate_highlights_cause_join_fanout_unless_deduplicated(
    spark, dedupe, copies
):
    ids = {"entitlement_id": "e", "media_id": "m", "gracenote_id": "g"}
    record = {**ids, "total_duration_sec": 100}
    assets = [("m", None, "Moosball")] * 2 + [(None, "g", "QUILLHAVEN 2")] * 3
    row = metrics(spark, [record], assets, dedupe_highlights=dedupe)
    assert (row.vv_last_30d, row.wt_last_30d, row.vv_show_30d) == (
        1,
        100 * copies,
        copies,
    )
    rules = EngagementRules(dedupe_highlights=dedupe)
    assert (
        enrich_views(views(spark, record), *catalog(spark, assets), rules).count()
        == copies
    )


def test_reality_genre_is_case_sensitive_only_in_14_day_window(spark):
    records = [{"asset_id": "a"}]
    genres = [("a", "Reality"), ("a", "Non-Fiction")]
    row = metrics(spark, records, entries=genres)
    assert (row.vv_reality_14d, row.vv_reality_30d, row.vv_fiction_14d) == (0, 1, 1)
    assert (
        metrics(spark, records, entries=genres, uniform_metrics=True).vv_reality_14d
        == 1
    )


def test_playbacks_are_distinct_while_other_metrics_count_records(spark):
    stream_types = [None, "odc", "linear"]
    records = [
        {"entitlement_id": "e", "media_id": "m", "livestream_type": t}
        for t in stream_types
    ]
    row = metrics(spark, records)
    assert (row.vv_last_14d, row.vv_vod_14d, row.vv_live_14d) == (1, 3, 1)


def test_ad_count_is_null_unless_preroll_and_midroll_are_present(spark):
    records = [
        {"started_ads_preroll": 1},
        {"started_ads_midroll": 2, "base_date": day("10-05")},
    ]
    row = metrics(spark, records)
    assert (row.ads_14d, row.ads_30d) == (None, 3)


def test_empty_window_returns_null_not_zero(spark):
    row = metrics(spark, [{"base_date": day("09-21")}])
    assert (row.vv_last_30d, row.vv_vod_30d, row.vv_last_45d, row.vv_vod_45d) == (
        None,
        None,
        0,
        0,
    )


def test_content_owners_genres_and_windows_are_configurable(spark):
    rules = {"windows": (3,), "content_owners": ("STUDIO",), "genres": ("sport",)}
    record = {"content_owner": "STUDIO", "asset_id": "a"}
    row = metrics(spark, [record], entries=[("a", "Sport")], **rules)
    assert (row.vv_studio_content_3d, row.vv_sport_3d) == (1, 1)


def test_highlight_matching_normalizes_only_case(spark):
    matching = ["DAS 700 ORAKEL", "Das 7 Orakel", "FLÖTEN IM FÖHN", "Supermoosballer"]
    non_matching = ["Grosse Nebelgala", "Velmora’s Finest", "The  Tin Heron", None]
    result = filter_highlight_shows(
        frame(spark, "assets", [(None, "g", t) for t in matching + non_matching])
    )
    assert rows_of(result) == [("g", title) for title in matching]


def test_genre_lists_keep_empty_strings_and_are_null_when_all_names_are_null(spark):
    entries = [
        ("a", "b"),
        ("a", "É"),
        ("a", "B"),
        ("a", ""),
        ("a", "b"),
        ("a", None),
        (None, None),
    ]
    genre_lists = build_genre_lists(frame(spark, "asset_genres", entries))
    assert rows_of(genre_lists) == [("a", ", B, b, É"), (None, None)]


def test_backfill_overwrites_only_requested_partitions_and_fills_missing_ones(
    spark, tmp_path
):
    first = day("10-03")
    second = day("10-10")
    third = day("10-17")
    one_view = views(spark, {"base_date": day("10-01")})
    folder = str(tmp_path)
    backfill_engagement(one_view, *catalog(spark), [first, second], folder)
    mtimes_before = get_file_mtimes(tmp_path / f"as_of={first}")

    backfill_engagement(views(spark), *catalog(spark), [second], folder)
    dates = [first, second, third]
    written_dates = backfill_engagement(
        one_view, *catalog(spark), dates, folder, only_missing=True
    )
    assert written_dates == [third]
    assert get_file_mtimes(tmp_path / f"as_of={first}") == mtimes_before
    stored = read_backfill(spark, folder)
    assert rows_of(stored.groupBy("as_of").count()) == [(first, 5), (third, 4)]


def test_load_can_be_retried_after_failure_but_not_after_success(spark, tmp_path):
    views_df = views(spark, {}, {"base_date": None}, {"started_ads_midroll": -1})
    table = f"{tmp_path}/views"
    quarantine = f"{tmp_path}/quarantine"
    with pytest.raises(Exception, match="made-up failure"):
        load_views(
            inject_task_failure(views_df, col("base_date").isNotNull()),
            table,
            quarantine,
        )
    assert not (tmp_path / "views").exists()

    load_views(views_df, table, quarantine)
    assert (tmp_path / "views" / "base_date=2024-10-30").is_dir()
    assert rows_of(read_table(spark, quarantine), "status") == [
        ("negative_value",),
        ("no_date",),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(TableExistsError):
        load_views(views(spark), table, quarantine)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_late_rows_are_merged_into_daily_partition_exactly_once(spark, tmp_path):
    playback = {"entitlement_id": "e", "total_duration_sec": 5}
    late_views = views(
        spark, {**playback, "loaded_at": at("11-20")}, {"entitlement_id": "f"}
    )
    daily = DailyViewing(spark, str(tmp_path))
    daily.merge(
        0, views(spark, playback, {"base_date": day("10-01")}, {"user_id": None})
    )
    mtimes_before = get_file_mtimes(tmp_path / "totals" / "base_date=2024-10-01")

    inject_write_failure(daily.merged_days, "append", at_batch=1)
    with pytest.raises(RuntimeError, match="made-up stop"):
        daily.merge(1, late_views)
    assert daily.applied() == [0]
    for _ in range(2):
        DailyViewing(spark, str(tmp_path)).merge(1, late_views)

    assert daily.applied() == [0, 1]
    assert (
        get_file_mtimes(tmp_path / "totals" / "base_date=2024-10-01") == mtimes_before
    )
    assert rows_of(daily.read()) == [
        ("u", day("10-01"), 1, 0, None, at("11-01")),
        ("u", day("10-30"), 3, 2, 10, at("11-20")),
    ]
