"""Tests for consent message parsing, history and state. All messages are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    at,
    make_consent_rows,
    day,
    frame,
    rows_of,
    inject_write_failure,
)
from viewmill.plans.consent.history import (
    build_consent_history,
    compute_daily_totals,
    aggregate_viewing_by_consent_state,
)
from viewmill.plans.consent.messages import latest_consent, load_messages, read_messages
from viewmill.plans.consent.state import ConsentState, split_by_event_seq
from viewmill.plans.quality.checks import profile_json_keys
from viewmill.sources.tables import read_table


def answer(time, consent, user="u", **extra_fields):
    return {
        "user_id": user,
        "ingestion_time": f"2024-{time}",
        "amazon_audiences": consent,
        **extra_fields,
    }


def events(spark, *payloads):
    return frame(spark, "consent_events", make_consent_rows(payloads))


def messages(spark, *payloads):
    return read_messages(events(spark, *payloads))


def parse_field_values(spark, key, column, cases):
    parsed_df = messages(spark, *[{key: raw_value} for raw_value, _ in cases])
    return [value for _, value in rows_of(parsed_df, "event_seq", column)]


def test_parses_all_boolean_flag_formats(spark):
    cases = [(value, True) for value in (True, 1, -2.5, "true", " YES ", "t", "Y", "1")]
    cases += [
        (value, False) for value in (False, 0, 0.0, "False", "no", "F", "n ", "0")
    ]
    cases += [
        (value, None)
        for value in (None, "", "2", "Infinity", "true\t", [True], {"a": 1})
    ]
    assert parse_field_values(spark, "braze", "braze", cases) == [
        expected for _, expected in cases
    ]
    assert messages(spark, '{"braze": 1e400}').first().braze is True


def test_parses_timestamps_without_timezone_conversion(spark):
    cases = [
        ("2024-03-31T02:30:00", at("03-31 02:30")),
        ("2024-10-01T23:59:59.9999999Z", at("10-01 23:59:59.999999")),
        ("2024-10-01T00:30:00+02:00", at("10-01 00:30")),
        ("2024-10-01", at("10-01 00:00")),
        *[
            (invalid, None)
            for invalid in (
                "2024-02-30",
                "2024-10-01T25:00:00",
                "pending",
                "2024",
                2024,
            )
        ],
    ]
    assert parse_field_values(spark, "ingestion_time", "ingestion_time", cases) == [
        expected for _, expected in cases
    ]


def test_trims_only_spaces_from_user_ids(spark):
    cases = [
        ("  u ", "u"),
        ("u\t", "u\t"),
        ("", ""),
        (7, "7"),
        ([1, "a"], '[1,"a"]'),
        (None, None),
    ]
    assert parse_field_values(spark, "user_id", "user_id", cases) == [
        expected for _, expected in cases
    ]
    assert parse_field_values(spark, "User_Id", "user_id", [("u", None)]) == [None]


def test_every_message_is_parsed_or_quarantined(spark, tmp_path):
    expected_reasons = {
        None: "empty",
        " ": "empty",
        '{"user_id": "u': "malformed_json",
        '{"user_id": "u"} trailing': "malformed_json",
        '{"user_id": "u"},{"user_id": "v"}': "malformed_json",
        "{'user_id': 'u'}": "malformed_json",
        '[{"user_id": "u"}]': "not_an_object",
        "null": "not_an_object",
    }
    table = f"{tmp_path}/typed"
    quarantine = f"{tmp_path}/quarantine"
    load_messages(
        events(spark, "{}", '\n {"url": "/"} ', *expected_reasons), table, quarantine
    )
    assert rows_of(read_table(spark, table), "event_seq", "url") == [
        (1, None),
        (2, "/"),
    ]
    assert (
        dict(rows_of(read_table(spark, quarantine), "record_content", "reason"))
        == expected_reasons
    )


def test_latest_consent_takes_all_fields_from_latest_message(spark):
    messages_df = messages(
        spark,
        answer("10-01T18:00:00", False, "evening"),
        answer("10-01T10:00:00", True, "evening"),
        answer("10-01T10:00:00", True, "tie"),
        answer("10-01T10:00:00", None, " tie "),
        answer("06-30T23:59:59", True, "too old"),
    )
    latest = rows_of(latest_consent(messages_df), "user_id", "amazon_audiences")
    assert latest == [("evening", False), ("tie", None)]


def test_opt_out_from_excluded_url_is_ignored_by_default(spark):
    messages_df = messages(
        spark, answer("10-01", True), answer("10-02", False, url="/ssogate/consent")
    )
    assert latest_consent(messages_df).first().amazon_audiences is True
    assert (
        latest_consent(messages_df, excluded_url=None).first().amazon_audiences is False
    )


def test_history_creates_version_only_on_change(spark):
    updates = [
        ("05-01", True),
        ("05-02", True),
        ("05-03", False),
        ("05-03", None),
        ("05-04", True),
    ]
    history_df = build_consent_history(
        messages(spark, *[answer(*update) for update in updates])
    )
    assert rows_of(
        history_df, "version_no", "valid_from", "valid_to", "amazon_audiences"
    ) == [
        (1, at("05-01"), at("05-03"), True),
        (2, at("05-03"), at("05-04"), None),
        (3, at("05-04"), None, True),
    ]


def test_daily_totals_carry_forward_grants_and_ignore_same_day_reversals(spark):
    updates = [
        ("05-01", True),
        ("07-02T09:00:00", False),
        ("07-02T10:00:00", True),
        ("07-03", None),
    ]
    messages_df = messages(spark, *[answer(*update) for update in updates])
    totals_df = compute_daily_totals(messages_df, day("07-01"), day("07-04")).filter(
        "flag_name = 'amazon_audiences'"
    )
    counts = [row[1:] for row in rows_of(totals_df.drop("flag_name"))]
    assert counts == [(1, 0, 0), (1, 0, 0), (0, 0, 1), (0, 0, 0)]


def test_viewing_uses_consent_state_as_of_end_of_day(spark):
    messages_df = messages(spark, answer("07-02T23:59:59", True), answer("07-04", None))
    views = [{"user_id": "u", "base_date": day(f"07-0{n}")} for n in (1, 2, 3, 4)]
    by_state_df = aggregate_viewing_by_consent_state(
        frame(spark, "video_views", views), messages_df
    )
    states = [state for _, state in rows_of(by_state_df, "base_date", "consent_state")]
    assert states == ["no_record", "granted", "granted", "unanswered"]


@pytest.mark.parametrize(("batches", "recorded"), [(4, [1, 2, 3, 4]), (1, [1, 4])])
def test_state_recovers_from_failure_regardless_of_replay_batch_boundaries(
    spark, tmp_path, batches, recorded
):
    events_df = events(
        spark,
        answer("10-02", True),
        "broken",
        answer("10-01", False),
        answer("10-03", False, "v"),
    )
    state = ConsentState(spark, str(tmp_path))
    inject_write_failure(state.users, "upsert", at_batch=2)
    with pytest.raises(RuntimeError, match="made-up stop"):
        for batch in split_by_event_seq(events_df, 4):
            state.apply(batch)

    state = ConsentState(spark, str(tmp_path))
    for batch in split_by_event_seq(events_df, batches) * 2:
        state.apply(batch)
    stored = rows_of(
        state.read(), "user_id", "amazon_audiences", "event_seq", "messages"
    )
    assert stored == [("u", True, 1, 2), ("v", False, 4, 1)]
    assert rows_of(state.quarantine.read()) == [(2, "broken", "malformed_json")]
    assert state.applied() == recorded


def test_json_profile_distinguishes_keys_that_resemble_schema_strings(spark):
    profile_df = profile_json_keys(events(spark, {"a": 1, "b": 1}, {"a: BIGINT, b": 1}))
    assert rows_of(profile_df, "json_path") == [
        ("$",),
        ("$.a",),
        ("$.a: BIGINT, b",),
        ("$.b",),
    ]


def test_json_profile_handles_deep_nesting_and_counts_each_message_once(spark):
    nested_json = '{"k":' * 40 + "[{}]" + "}" * 40
    events_df = events(
        spark,
        '{"a.b": 1, "a": {"b": 2.5, "": null}, "B": "true"}',
        nested_json,
        "null",
        "{",
    )
    profile_df = profile_json_keys(events_df)
    assert rows_of(profile_df.filter(~col("json_path").startswith("$.k"))) == [
        ("$", "invalid", 1),
        ("$", "null", 1),
        ("$", "object", 2),
        ("$.B", "string", 1),
        ("$.a", "object", 1),
        ("$.a.", "null", 1),
        ("$.a.b", "number", 1),
    ]
    assert rows_of(profile_df.filter("json_type = 'array'")) == [
        ("$" + ".k" * 40, "array", 1)
    ]


def test_payload_cannot_spoof_or_corrupt_parser_sentinels(spark):
    payloads = [
        '{"user_id":"kept","message_digest":7,"end_of_message_5f0c":"x"}',
        '{"user_id":"u"},{"end_of_message_5f0c":true}',
        '{"user_id":"u"},{"message_digest":"0"}',
        '{"user_id":"u"}],"values":[{},{"user_id":"v"}',
    ]
    assert rows_of(messages(spark, *payloads), "user_id") == [("kept",)]


def test_preserves_value_and_format_of_numeric_literals(spark):
    literals = ["12345678901234567890.5", "1e3", "1e-400", "-0.0e5", "-0", "9" * 1_500]
    literals.append('{"b":[1.50]}')
    payloads = [
        f'{{"user_id": {value}, "braze":{value}, "url":"ü"}}' for value in literals
    ]
    actual = rows_of(messages(spark, *payloads), "event_seq", "user_id", "braze", "url")
    flags = [True, True, True, False, False, True, None]
    assert [row[1:] for row in actual] == [
        (*pair, "ü") for pair in zip(literals, flags)
    ]


def test_deeply_nested_messages_are_not_silently_dropped(spark, tmp_path):
    def make_nested(depth):
        return f'{{"user_id":"u","braze":"2","deep":{"[" * depth}{"]" * depth}}}'

    payloads = [
        make_nested(998),
        make_nested(1_200),
        make_nested(1_200)[:-1],
        "[" * 1_200 + "]" * 1_200,
    ]
    events_df = events(spark, *payloads, make_nested(200_000))
    load_messages(events_df, f"{tmp_path}/typed", f"{tmp_path}/rejected")
    parsed_df = read_table(spark, f"{tmp_path}/typed")
    assert rows_of(parsed_df, "event_seq", "user_id", "braze") == [
        (1, "u", None),
        (2, "u", None),
    ]
    assert rows_of(
        read_table(spark, f"{tmp_path}/rejected"), "event_seq", "reason"
    ) == [
        (3, "malformed_json"),
        (4, "not_an_object"),
        (5, "nested_too_deeply"),
    ]
    assert rows_of(profile_json_keys(events(spark, *payloads))) == [
        ("$", "array", 1),
        ("$", "invalid", 1),
        ("$", "object", 2),
        ("$.braze", "string", 2),
        ("$.deep", "array", 2),
        ("$.user_id", "string", 2),
    ]
