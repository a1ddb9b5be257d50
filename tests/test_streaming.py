"""Tests for streaming jobs with late data, failures and restarts. All messages are synthetic.

The job is rerun after every delivery of input rows, so each delivery also exercises a restart.
"""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    AS_OF,
    create_dataframe,
    at,
    make_consent_rows,
    day,
    frame,
    rows_of,
    inject_write_failure,
)
from viewmill.streaming.consent import AudienceMembers, LatestConsent, SignUpConsent
from viewmill.streaming.screens import LandingSessions, ScreenViewIngest
from viewmill.streaming.tracker import DeviceVisits, SharedDevices, SlidingTraffic
from viewmill.streaming.viewing import GenreWatchTime


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes rows to each input, runs a job and returns its result.

    With ``fail_after``, the first attempt fails after that table is written but before Spark
    commits the micro-batch.
    """

    def run(job, fail_after=None, **rows_by_input):
        for name in job.inputs:
            (tmp_path / name).mkdir(exist_ok=True)
        for name, records in rows_by_input.items():
            pq.write_table(
                create_dataframe(name, records),
                tmp_path / name / f"{uuid4().hex}.parquet",
            )
        if fail_after:
            inject_write_failure(fail_after, "upsert", afterwards=True)
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                job.follow(str(tmp_path))
        job.follow(str(tmp_path))
        return job.read()

    return run


def answer(user, time, consents=True, **extra):
    return {
        "user_id": user,
        "ingestion_time": f"2024-{time}",
        "amazon_audiences": consents,
        **extra,
    }


def events(*user_times):
    return [
        (user, "d", None, time and at(f"03-31 {time}"), "DE")
        for user, time in user_times
    ]


def test_older_consent_does_not_overwrite_newer_consent(spark, folder, deliver):
    job = LatestConsent(spark, folder)
    on_time = [answer("u", "10-02"), answer("v", "10-02"), "broken"]
    deliver(job, consent_events=make_consent_rows(on_time))
    late = [answer("u", "10-01", False), answer("u", "10-03", False, url="ssogate")]
    late += [answer("v", "10-02", None), answer(None, "10-02"), "[]"]
    state = deliver(
        job, fail_after=job.users, consent_events=make_consent_rows(late, first_seq=10)
    )
    assert rows_of(state, "user_id", "amazon_audiences", "event_seq") == [
        ("u", True, 1),
        ("v", None, 12),
    ]
    assert rows_of(job.quarantine.read(), "event_seq") == [(3,), (14,)]


def test_audience_members_are_added_and_removed(spark, folder, deliver):
    def make_view(user, seconds):
        defaults = {"device_platform": "ott", "base_date": AS_OF}
        return {**defaults, "user_id": user, "total_duration_sec": seconds}

    job = AudienceMembers(spark, folder, AS_OF)
    users = ["JNDE-corrected", "JNDE-quits", "JNDE-stays"]
    views = [make_view(user, 14_400) for user in users]
    assert deliver(job, fail_after=job.members, video_views=views).isEmpty()
    assert (
        deliver(
            job, consent_events=make_consent_rows(answer(u, "10-01") for u in users)
        ).count()
        == 3
    )
    members = deliver(
        job,
        video_views=[make_view("JNDE-corrected", -1), make_view("JNDE-stays", 1)],
        consent_events=make_consent_rows(
            [answer("JNDE-quits", "10-02", False)], first_seq=10
        ),
    )
    assert rows_of(members) == [("JNDE-stays", 14_401, day("10-01"))]
    assert deliver(AudienceMembers(spark, folder, day("11-07"))).isEmpty()


def test_sign_ups_join_consent_events_in_either_arrival_order(spark, folder, deliver):
    job = SignUpConsent(spark, folder)
    first = deliver(
        job,
        account_created=[("a", at("05-01")), ("silent", at("05-01"))],
        consent_events=make_consent_rows(
            [answer("b", "05-02"), answer("b", "05-02T00:00:01")]
        ),
    )
    assert rows_of(first, "user_id", "answers") == [("a", 0), ("silent", 0)]
    second = deliver(
        job,
        fail_after=job.sign_ups,
        account_created=[("a", at("05-01")), ("b", at("05-01")), (None, at("05-01"))],
        consent_events=make_consent_rows([answer(" a", "05-01")] * 2, first_seq=10),
    )
    assert rows_of(second, "user_id", "answers", "first_answer_at") == [
        ("a", 2, at("05-01")),
        ("b", 1, at("05-02")),
        ("silent", 0, None),
    ]


def test_ingest_deduplicates_events_across_restarts(spark, folder, deliver):
    job = ScreenViewIngest(spark, folder)
    deliver(job, screen_views=[{"event_seq": seq, "market": "DE"} for seq in (1, 1, 2)])
    stored = deliver(
        job, screen_views=[{"event_seq": seq, "market": "DE"} for seq in (1, 3)]
    )
    assert rows_of(stored, "event_seq") == [(1,), (2,), (3,)]


def test_late_first_view_updates_landing_screen_and_date(spark, folder, deliver):
    def make_view(seq, session, screen, time):
        ts = time and at(time)
        return (seq, None, None, session, screen, ts, ts and ts.date(), None, "CH")

    job = LandingSessions(spark, folder)
    initial = [make_view(1, None, "Search", None)]
    initial += [make_view(2, "s", "Home", "05-02"), make_view(3, "t", "Home", "05-02")]
    counts = deliver(job, screen_views=initial)
    assert rows_of(counts, "screen_name", "sessions") == [("Home", 2), ("Search", 1)]
    deliver(
        job,
        fail_after=job.sessions,
        screen_views=[make_view(4, None, None, "05-01"), initial[1]],
    )
    counts = deliver(
        job, fail_after=job.counts, screen_views=[make_view(5, "t", None, "05-01")]
    )
    assert rows_of(counts.drop("market")) == [
        (day("05-01"), None, 2),
        (day("05-02"), "Home", 1),
    ]


def test_late_event_updates_all_four_sliding_windows(spark, folder, deliver):
    job = SlidingTraffic(spark, folder)
    deliver(
        job, fail_after=job.counts, tracker_views=events(("u", "02:15"), ("u", None))
    )
    counts = deliver(job, tracker_views=events((None, "02:14:59")))
    assert rows_of(counts, "window_start", "view_count", "signed_in_views") == [
        (at("03-31 01:15"), 1, 0),
        *[(at(f"03-31 {start}"), 2, 1) for start in ("01:30", "01:45", "02:00")],
        (at("03-31 02:15"), 1, 1),
    ]


def test_late_sign_in_updates_first_user_of_device(spark, folder, deliver):
    job = SharedDevices(spark, folder)
    initial_events = events(("a", "10:00"), ("b", None), (None, "09:00"))
    assert deliver(job, tracker_views=initial_events).isEmpty()
    two_user_events = events(("b", "12:00"), ("a", "13:00"))
    shared_devices = deliver(job, fail_after=job.pairs, tracker_views=two_user_events)
    assert rows_of(shared_devices) == [("DE", "d", 2, "a", at("03-31 12:00"))]
    shared_devices = deliver(job, tracker_views=events(("b", "08:00"), ("c", "08:00")))
    assert rows_of(shared_devices) == [("DE", "d", 3, "b", at("03-31 08:00"))]


def test_late_events_extend_and_merge_visits(spark, folder, deliver):
    job = DeviceVisits(spark, folder)
    initial_events = events(
        ("u", "02:00"), (None, "03:00"), (None, "03:00"), (None, "03:30:01")
    )
    assert deliver(job, tracker_views=initial_events).count() == 3
    late_events = events((None, "02:30"), (None, "01:45"))
    visits = deliver(job, fail_after=job.visits, tracker_views=late_events)
    assert rows_of(visits.drop("market", "device_id")) == [
        (at("03-31 01:45"), at("03-31 03:00"), 5, 1),
        (at("03-31 03:30:01"), at("03-31 03:30:01"), 1, 0),
    ]


def test_view_is_counted_once_per_genre(spark, folder, deliver):
    def make_view(asset, seconds):
        return {"asset_id": asset, "base_date": AS_OF, "total_duration_sec": seconds}

    genres = [
        ("a", "Comedy"),
        ("a", "Romantic Comedy"),
        ("a", "Non-Fiction"),
        ("b", "News"),
    ]
    job = GenreWatchTime(spark, folder, frame(spark, "asset_genres", genres))
    deliver(job, video_views=[make_view("a", 5), make_view("b", None)])
    next_batch = [make_view("a", -1), make_view(None, None)]
    totals = deliver(job, fail_after=job.totals, video_views=next_batch).drop(
        "base_date"
    )
    assert rows_of(totals) == [("comedy", 2, 4), ("fiction", 2, 4), ("other", 2, None)]


def test_input_file_with_missing_column_fails_job(spark, folder, deliver, tmp_path):
    job = SharedDevices(spark, folder)
    rows = [("u", "d", "u", at("10-01"), "DE")]
    deliver(job, tracker_views=rows)
    invalid_table = create_dataframe("tracker_views", rows).drop_columns("device_id")
    pq.write_table(invalid_table, tmp_path / "tracker_views" / "with space.parquet")
    with pytest.raises(StreamingQueryException, match="column device_id is missing"):
        deliver(job)
