"""Test named queries against small synthetic datasets with hand-computed expected results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.helpers import (
    assert_same_rows,
    at,
    make_consent_rows,
    day,
    rows_of,
    write_inputs,
)
from viewmill.registry import get_named_queries


def rows(columns, *records, **defaults):
    return [{**defaults, **dict(zip(columns.split(), record))} for record in records]


def make_screen_views(columns, *records, **defaults):
    events = rows(columns, *records, **{"market": "DE", **defaults})
    return [{"event_seq": index, **row} for index, row in enumerate(events)]


def account(user_id, email_hash, **fields):
    return (
        json.dumps(
            {"accountId": user_id, "accountData": {"emailHash": email_hash, **fields}}
        ),
    )


def answer(user_id, time, **fields):
    return {"user_id": user_id, "ingestion_time": f"2024-{time}", **fields}


PROFILE_INPUTS = {
    "user_factsheet": [
        *[("JNDE1", "all", 1, 7_200)] * 2,
        ("JNDE1", "all", None, 10),
        ("JNDE2", "all", 9, 3_598),
        ("JNDE3", "all", None, 0),
        ("JNDE4", "all", 0, 0),
        ("JNDE5", "ALL", 0, 0),
        ("jnde6", "all", 0, 0),
        (None, "all", 0, 0),
    ],
    "user_snapshots": [
        account("JNDE1", "h", country="DE", plan="free"),
        account(" JNDE1", "H", country="DE", plan="free"),
        account("JNDE2", "h"),
        account("JNDE3", "h"),
        account("JNDE4", ""),
        account("", "H"),
        ('{"accountId":"x","accountData":{"emailHash":12e3}}',),
        ("{",),
    ],
    "consent_events": make_consent_rows(
        [
            answer(
                "JNDE1",
                "10-01",
                amazon_audiences=True,
                braze=True,
                context={"banner": 2},
            ),
            answer("JNDE1 ", "10-01", amazon_audiences=False, url="/ssogate"),
            answer(
                "JNDE2", "07-01", amazon_audiences=0, hightouch=1, device_platform="web"
            ),
            answer("JNDE3", "06-30", amazon_audiences=True),
        ]
    ),
    "video_views": rows(
        "user_id total_duration_sec base_date entitlement_id",
        ("JNDE1", 14_400, day("10-25"), "p"),
        ("JNDE1", -7_200, day("10-24"), "p"),
        ("JNDE2", 3_599, day("10-25"), None),
        ("JNDE3", 3_600, day("11-02"), None),
        ("JNDE5", None, None, None),
        device_platform="ott",
    ),
}

CATALOGUE_INPUTS = {
    "assets": [
        ("m", "ignored", "Moosball"),
        ("m", None, " MOOSBALL "),
        *[(None, "g", "Quillhaven")] * 3,
        ("n", None, "Alpha"),
        (None, None, "Moosball"),
    ],
    "asset_genres": [("a", "Non-Fiction"), ("a", "non-fiction"), ("b", None)],
    "video_views": rows(
        "user_id asset_id media_id gracenote_id total_duration_sec base_date",
        ("u", "a", "m", "g", 10, day("07-01")),
        ("u", "a", "m", "g", -4, day("07-07")),
        ("v", "b", None, "g", None, day("07-07")),
        ("v", "a", "n", None, 6, day("07-02")),
        ("u", "a", "m", None, 1, day("06-30")),
        (None, "a", None, "ignored", 2, day("07-01")),
        device_platform="web",
    ),
}

VIEW_INPUTS = {
    "video_views": rows(
        """user_id base_date loaded_at total_duration_sec livestream_type media_id
        started_ads_preroll started_ads_midroll content_owner device_platform""",
        (
            "u",
            day("10-17"),
            at("10-19 00:00"),
            1_800,
            "linear",
            "m",
            0,
            3,
            "HOUSE",
            "web",
        ),
        (
            "u",
            day("11-01"),
            at("11-02 23:59"),
            1_800,
            "odc",
            "m",
            1,
            None,
            "HOUSE",
            "ott",
        ),
        (None, day("06-30"), at("06-30 01:00"), None, None, None, 2, None, None, "web"),
        entitlement_id="p",
    )
}
FIRST = ("u", "p", day("10-17"), 1_800)
SECOND = ("u", "p", day("11-01"), 1_800)
ANONYMOUS_ROW = (None, "p", day("06-30"), None)

LOG_INPUTS = {
    "screen_views": make_screen_views(
        "user_id session_installation_id base_date is_arbitrage_traffic",
        ("a", "i", day("04-01"), False),
        ("b", "i", day("10-17"), False),
        ("b", "j", day("10-16"), False),
        (None, "j", day("10-17"), False),
        (None, "a", day("04-30"), False),
        ("b", "k", day("11-02"), True),
        ("c", None, day("03-31"), False),
        ("c", "j", day("04-02"), None),
    ),
    "tracker_views": rows(
        "user_id device_id event_time",
        ("a", "d", at("04-01 00:00")),
        ("c", "d", at("04-30 23:59")),
        ("c", "e", at("03-31 23:59")),
        ("c", "f", None),
        *[(None, "d", None)] * 2,
        market="DE",
    ),
    "account_created": [
        ("b", at("10-17 00:00")),
        ("b", at("11-01 00:00")),
        ("c", at("04-30 12:00")),
        ("z", at("10-16 23:59")),
        (None, None),
    ],
}

SESSION_INPUTS = {
    "screen_views": make_screen_views(
        "event_seq session_instance_id ingestion_ntz screen_name user_id is_arbitrage_traffic",
        (2, "1", at("10-01 10:00"), "For You", None, False),
        *[(1, "1", at("10-01 10:00"), "Series Detail", None, True)] * 2,
        (3, "1", at("10-01 10:00:01.5"), "Series Detail", "u", None),
        (4, "1", at("10-15 10:00"), None, None, None),
        (5, "2", at("10-02 09:00"), "Player", "v", True),
        (6, "2", at("10-02 09:01"), "For You", None, None),
        (7, "2", None, "Series Detail", "v", None),
        session_installation_id="i",
    ),
    "account_created": [
        ("u", at("10-15 10:00")),
        ("v", at("10-15 10:00:01")),
        ("w", at("10-15 10:00")),
        ("w", at("10-20 10:00")),
    ],
}

EDGE_CASE_INPUTS = {
    "user_snapshots": [
        account("a", {"z": 1, "b": [{"y": None, "x": "é"}]}),
        account("b", "{not json"),
        (json.dumps({"accountId": "c", "accountData": '{"emailHash":"quoted"}'}),),
        (
            '{"accountId":" d ","updatedAt":"2024-10-01T10:00:00+02:00","accountData":{"plan":7}}',
        ),
        ("[]",),
    ],
    "video_views": rows(
        "user_id", (" u",), (" u",), ("u ",), ("u",), ("\tu",), (" ",), (None,)
    ),
    "screen_views": make_screen_views(
        "session_instance_id ingestion_ntz base_date screen_name",
        ("1", at("09-30 23:59"), day("09-30"), "For You"),
        ("2", at("10-01 08:00"), day("10-01"), "For You"),
        ("3", at("10-01 09:00"), day("10-01"), "For You"),
        ("4", at("10-02 09:00"), day("10-02"), "For You"),
        ("5", at("10-02 10:00"), day("10-02"), "Player"),
        ("5", at("10-02 10:01"), day("10-02"), "For You"),
        ("6", None, None, None),
        session_installation_id="i",
        user_id="u",
        market="CH",
    ),
    "tracker_views": rows("market event_time", ("AT", at("09-01 00:00"))),
}

TIE_INPUTS = {
    "video_views": rows(
        "user_id total_duration_sec",
        *[("a", 9)] * 99,
        (None, 5),
        ("c", 5),
        ("b", 5),
        ("a", None),
    )
}

# Each entry pairs input tables with a mapping of "query[: filter]" to expected rows.
EXAMPLES = [
    (
        PROFILE_INPUTS,
        {
            "audience_size_grid: destination = 'braze'": [
                ("ott", 3_600, "braze", 2, 1),
                ("ott", 7_200, "braze", 1, 1),
                ("ott", 14_400, "braze", 1, 1),
                ("ott", 28_800, "braze", 0, 0),
            ],
            "audience_consent_conflicts": [
                ("JNDE1", "amazon_audiences", at("10-01"), 2, "/ssogate")
            ],
            "profile_duplicate_users": [("JNDE1", 4, 2, 2)],
            "profile_reach_funnel": [
                (1, "factsheet", 6, 0),
                (2, "rule_all", 5, 1),
                (3, "id_prefix", 4, 1),
                (4, "email_hash", 3, 1),
                (5, "consent_record", 2, 1),
                (6, "any_consent", 1, 1),
            ],
            "shared_email_hashes": [("h", 3, "JNDE1", 1, 1, True)],
            "factsheet_reconciliation": [
                ("JNDE1", 1, 7_200, 1, 7_200, "ok"),
                ("JNDE2", 9, 3_598, 0, 3_599, "behind"),
                ("JNDE3", None, 0, 0, 3_600, "incomplete"),
                ("JNDE4", 0, 0, 0, 0, "no_views"),
                ("JNDE5", None, None, 0, 0, "no_factsheet"),
                ("jnde6", 0, 0, 0, 0, "no_views"),
            ],
            "email_hashes: user_id = 'x'": [("x", "12e3")],
            "factsheet_in_hours: total_video_views = 1": [
                *[("JNDE1", "all", 1, 7_200, 2.0, day("10-31"))] * 2
            ],
            "refreshed_heavy_viewers": [("JNDE1", 14_400)],
            "account_overview: user_id < 'JNDE3'": [
                ("JNDE1", None, None, 14_400),
                ("JNDE2", None, None, None),
            ],
            "accounts_by_plan": [("DE", "free", 1), (None, None, 5)],
            "email_hash_lengths": [(0, 1), (1, 5), (4, 1)],
            "consent_platforms": [("web", 1), (None, 3)],
            "consent_by_banner: consent_date > '2024-07-01'": [
                (day("10-01"), 2, 1, 1),
                (day("10-01"), None, 1, 0),
            ],
            "counted_consent_messages": [
                (1, "JNDE1", day("10-01"), None),
                (3, "JNDE2", day("07-01"), None),
            ],
            "hash_consents: email_hash = 'h'": [
                ("JNDE1", "h", True, day("10-01")),
                ("JNDE2", "h", False, day("07-01")),
            ],
            "heavy_viewer_lifetimes": [
                ("JNDE1", 14_400, total) for total in (10, 7_200, 7_200)
            ],
            "heavy_viewer_messages": [("JNDE1", 14_400, 1)],
            "main_market_factsheet: total_video_views = 0": [
                ("JNDE4", "all", 0, 0),
                ("JNDE5", "ALL", 0, 0),
            ],
        },
    ),
    (
        CATALOGUE_INPUTS,
        {
            "highlight_fanout_audit": [
                ("m", "g", 6, 2, 10, 30),
                (None, "g", 3, 1, 2, 0),
            ],
            "catalog_coverage": [
                ("a", None, "ignored", False, True, 1, 2),
                ("b", None, "g", True, False, 1, None),
            ],
            "top_shows_weekly": [
                (day("06-24"), "web", 1, "moosball", 1, 1),
                (day("07-01"), "web", 1, "alpha", 1, 6),
                (day("07-01"), "web", 2, "moosball", 1, 6),
                (day("07-01"), "web", 3, "quillhaven", 1, 0),
            ],
            "catalog_ids": [("g", 3), ("m", 2), ("n", 1), (None, 1)],
            "genre_spellings": [("non-fiction", 2, 2), (None, 1, 0)],
            "measured_genre_entries": [("a", "Non-Fiction"), ("a", "non-fiction")],
            "playback_genres": [
                *[("a", None, "Non-Fiction, non-fiction")] * 5,
                ("b", None, None),
            ],
            "playback_shows: media_id IS NULL": [
                (None, None, "g", "quillhaven"),
                (None, None, "ignored", None),
            ],
        },
    ),
    (
        VIEW_INPUTS,
        {
            "ad_load_cube: rolled_up IN (3, 7)": [
                (3, "HOUSE", None, None, 1, 3_600, 4, 4.0),
                (7, None, None, None, 1, 3_600, 4, 4.0),
            ],
            "viewing_arrival_curve": [
                ("ott", 1, 1, 1.0),
                ("web", 0, 1, 0.5),
                ("web", 2, 1, 1.0),
            ],
            "metric_correction_impact: window_days = 14 AND metric LIKE '%last'": [
                (14, "vv_last", 0, 1, 1),
                (14, "wt_last", 1, 3_600, 1_800),
            ],
            "playbacks_after_floor": [FIRST, SECOND],
            "fortnight_playbacks": [(*FIRST, False), (*SECOND, True)],
            "late_playbacks": [(*FIRST, 2)],
            "long_live_views_without_ads": [(*FIRST, "linear", 0, 3)],
            "playback_kinds": [
                (*FIRST, "both"),
                (*SECOND, "vod"),
                (*ANONYMOUS_ROW, None),
            ],
            "viewing_record_count": [(3,)],
            "platform_reach": [("ott", 1, 1), ("web", 1, 1)],
            "watch_time_per_owner": [("HOUSE", 3_600), (None, None)],
            "ads_per_user": [("u", 4), (None, None)],
            "daily_viewing_mix": [
                (day("06-30"), 0, 0, 1),
                (day("10-17"), 1, 1, 0),
                (day("11-01"), 0, 1, 0),
            ],
            "platforms_per_user": [("u", "ott, web"), (None, "web")],
            "channel_platforms": [(None, "ott"), (None, "web")],
            "live_viewers": [("u", True)],
        },
    ),
    (
        LOG_INPUTS,
        {
            "source_user_reconciliation": [
                ("DE", day("04-30"), 1, 1, 0, 0.5),
                ("DE", day("10-31"), 0, 0, 1, 0.0),
            ],
            "signup_cohort_retention": [
                (day("04-30"), 0, 1, 1, 1.0),
                (day("10-31"), 0, 2, 1, 0.5),
                (day("10-31"), 1, 2, 1, 0.5),
            ],
            "monthly_users_clustered": [
                ("DE", day("04-30"), 2, 2, 1),
                ("DE", day("10-31"), 2, 1, 1),
            ],
            "active_days": [("b", 2), (None, 1)],
            "single_user_installations": [(2,)],
            "saved_shared_installations": [("i", 2)],
            "stitched_event_credits": [("DE", "a", 1, 2, 1), ("DE", "c", 3, 2, 1)],
            "visitors_per_market": [("DE", 4)],
            "bought_installations": [("DE", 1, 3)],
            "accounts_on_many_devices": [("c", 3)],
            "device_first_seen": [
                ("DE", "d", at("04-01 00:00")),
                ("DE", "e", at("03-31 23:59")),
                ("DE", "f", None),
            ],
            "anonymous_device_events": [("d", None, None, "DE")] * 2,
            "anonymous_events_per_sign_in: user_id = 'c'": [
                ("DE", "d", "c", 2),
                ("DE", "e", "c", 0),
                ("DE", "f", "c", 0),
            ],
            "sign_ups_by_window: window_days < 45": [
                (14, day("10-17"), 2),
                (30, day("10-01"), 3),
            ],
            "monthly_sign_ups: sign_ups = 2 OR month_end IS NULL": [
                (day("10-31"), 2),
                (None, 1),
            ],
            "daily_sign_ups: month(day_start) = 4": [(datetime(2024, 4, 30), 1)],
        },
    ),
    (
        SESSION_INPUTS,
        {
            "session_summaries": [
                (
                    "DE",
                    "i",
                    "1",
                    at("10-01 10:00"),
                    at("10-15 10:00"),
                    "Series Detail",
                    None,
                )
                + (4, "u", True),
                (
                    "DE",
                    "i",
                    "2",
                    at("10-02 09:00"),
                    at("10-02 09:01"),
                    "Player",
                    "For You",
                )
                + (2, "v", False),
            ],
            "session_playback_funnel": [
                ("DE", True, date(2024, 10, 31), 1, "For You", 2, 1.0, 30.0),
                ("DE", True, date(2024, 10, 31), 2, "Series Detail", 1, 0.5, 1.5),
                ("DE", True, date(2024, 10, 31), 3, "Player", 0, 0.0, None),
            ],
            "signup_traffic_attribution": [
                ("u", at("10-15 10:00"), 3, 1, at("10-01 10:00"), "bought", "unknown"),
                (
                    "v",
                    at("10-15 10:00:01"),
                    2,
                    0,
                    at("10-02 09:01"),
                    "unknown",
                    "unknown",
                ),
                ("w", at("10-15 10:00"), 0, 0, None, "none", "none"),
            ],
            "views_per_screen: view_count <> 2": [
                ("DE", "Player", 1),
                ("DE", "Series Detail", 4),
                ("DE", None, 1),
            ],
            "last_screen_per_user": [
                ("u", "Series Detail", at("10-01 10:00:01.5"), 3),
                ("v", "Player", at("10-02 09:00"), 5),
            ],
        },
    ),
    (
        EDGE_CASE_INPUTS,
        {
            "email_hashes": [
                ("a", '{"z":1,"b":[{"y":null,"x":"é"}]}'),
                ("b", "{not json"),
            ],
            "account_versions: user_id > 'b'": [
                ("c", None, None, None, None),
                ("d", at("10-01 10:00"), None, None, "7"),
            ],
            "padded_viewer_ids": [(" ", "", 1), (" u", "u", 2), ("u ", "u", 1)],
            "daily_screen_views": [
                (day("09-30"), 1),
                (day("10-01"), 2),
                (day("10-02"), 3),
                (None, 1),
            ],
            "monthly_landing_sessions": [(day("09-30"), 1, 1), (day("10-31"), 3, 2)],
            "combined_screen_log: month(event_time) = 9": [
                ("AT", None, at("09-01 00:00"), None, "tracker"),
                ("CH", "u", at("09-30 23:59"), "For You", "baseline"),
            ],
        },
    ),
    (
        TIE_INPUTS,
        {"longest_playbacks: NOT total_duration_sec <=> 9": [("b", None, None, 5)]},
    ),
]
EXPECTED = {case: expected for _, cases in EXAMPLES for case, expected in cases.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all example queries concurrently to save time and return a future per case."""

    def run_case(case, location):
        query_name, _, condition = case.partition(": ")
        return rows_of(
            get_named_queries()[query_name](spark, location).filter(condition or "true")
        )

    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for tables, cases in EXAMPLES:
            location = write_inputs(tmp_path_factory.mktemp("example"), **tables)
            futures |= {case: pool.submit(run_case, case, location) for case in cases}
    return futures


@pytest.mark.parametrize("case", EXPECTED)
def test_query_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXPECTED[case])
