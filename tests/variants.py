"""Empty, skewed and edge-case variants of the sample inputs. All data defects are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from viewmill.plans.consent.messages import CONSENT_FLAGS
from viewmill.sources.schemas import INPUT_SCHEMAS

HOT_USER = "JNDE-hot"

_NON_NULLABLE_COLUMNS = {
    "loaded_at",
    "event_seq",
    "market",
    "passenger_id",
    "line_no",
    "csv_line",
}
_UNIQUE_KEYS = {
    "consent_events": "event_seq",
    "passengers": "passenger_id",
    "passenger_lines": "line_no",
}
_HOT_VALUES = {
    "video_views": {"user_id": HOT_USER},
    "screen_views": {"session_installation_id": "i-hot", "session_instance_id": "s1"},
    "tracker_views": {"device_id": "d-hot"},
    "account_created": {"distinct_id": HOT_USER},
    "user_factsheet": {
        "user_id": HOT_USER,
        "total_watchtime_sec": 7,
        "total_video_views": None,
    },
    "asset_genres": {"genre_name": "Reality"},
}
_JSON_USER_KEYS = {"consent_events": "user_id", "user_snapshots": "accountId"}

_SMALL_TABLES = {
    "assets",
    "asset_genres",
    "user_snapshots",
    "user_factsheet",
    "account_created",
}
_EDGE_CASE_IDS = [
    "",
    " ",
    "JNDE",
    "JNDE1 ",
    "jnde1",
    "JNDE\uff5e",
    "JNDE😀",
    "u:JNDE1",
    'a,"b"',
    "%",
]
_EDGE_CASE_VALUES = {
    "total_duration_sec": [0, -7_200, 7_200, 14_400],
    "take_seconds_rule": ["all"],
    "tvshow_title": [" Moosball", "moosball", "😀", "\uff5e", " "],
    "genre_name": ["reality", "REALITY ", "😀", "\uff5e", " "],
    "device_platform": ["ott", ""],
    "market": ["DE", ""],
    "age": [float("nan"), -0.0],
    "embarked": ["", "s", "S ", "a.b`"],
}
_BOUNDARY_DATES = [
    date.fromisoformat(day) + timedelta(days=offset)
    for day in (
        "1969-12-31 2022-12-31 2023-12-31 2024-03-31 2024-06-30 2024-08-01 2024-09-30 2024-10-09 "
        "2024-10-16 2024-10-31 2200-01-01"
    ).split()
    for offset in (0, 1)
]


def write_empty_inputs(source_dir, target_dir):
    """Write an empty copy of each input table, preserving its schema."""
    for name in INPUT_SCHEMAS:
        empty_table = pq.read_schema(source_dir / f"{name}.parquet").empty_table()
        pq.write_table(empty_table, target_dir / f"{name}.parquet")
    return target_dir


def write_skewed_inputs(source_dir, target_dir, seed=0):
    """Write shuffled inputs with added nulls, duplicates and a third of the rows on a hot key."""
    rng = random.Random(seed)
    for name in INPUT_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [_inject_nulls(name, row, rng) for row in table.to_pylist()]
        if name == "screen_views":
            # Duplicate deliveries of an event must stay identical, so reuse one modified row.
            rows_by_event_seq = {row["event_seq"]: row for row in rows}
            rows = [rows_by_event_seq[row["event_seq"]] for row in rows]
        duplicates = rng.choices(rows, k=len(rows) // 5) + [rng.choice(rows)] * (
            len(rows) // 5
        )
        if key := _UNIQUE_KEYS.get(name):
            duplicates = [
                {**row, key: -1 - index} for index, row in enumerate(duplicates)
            ]
        rows += duplicates
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir


def write_edge_case_inputs(source_dir, target_dir, seed=0, size=1_500):
    """Write inputs with edge-case values, ID collisions and tied or boundary timestamps."""
    rng = random.Random(seed)
    for name in INPUT_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = rng.choices(
            table.to_pylist(), k=size // 25 if name in _SMALL_TABLES else size
        )
        rows = [
            _make_edge_case_row(name, row, index, rng) for index, row in enumerate(rows)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir


def _make_edge_case_row(table_name, row, row_index, rng):
    def generate_id():
        return rng.choice([*_EDGE_CASE_IDS, *[f"JNDE{rng.randrange(25)}"] * 15])

    def generate_timestamp():
        day = rng.choice([*_BOUNDARY_DATES, *[date(2024, 10, rng.randint(23, 31))] * 8])
        seconds = rng.choice([0, 1, 1_800, 3_600, 3_601, 9_000, 86_399.999999])
        return datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)

    def generate_payload():
        if table_name == "user_snapshots":
            return json.dumps(
                {
                    "accountId": generate_id(),
                    "accountData": {"emailHash": generate_id()},
                }
            )
        consents = {
            flag: rng.choice([True, True, False, None, "y", 0, 2, "2"])
            for flag in CONSENT_FLAGS
        }
        url = rng.choice([None, "/", "/", "ssogate"])
        metadata = {"user_id": generate_id(), "device_platform": "ott", "url": url}
        return json.dumps(
            {**metadata, **consents, "ingestion_time": generate_timestamp().isoformat()}
        )

    def generate_value(column):
        if column in ("event_seq", "line_no", "passenger_id"):
            return 10**10 + row_index
        if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.1:
            return None
        if column.endswith("_id"):
            return generate_id()
        if column in (
            "loaded_at",
            "ingestion_ntz",
            "event_time",
            "created_at",
            "base_date",
        ):
            return (
                generate_timestamp().date()
                if column == "base_date"
                else generate_timestamp()
            )
        if column == "record_content":
            return generate_payload()
        return rng.choice([row[column], *_EDGE_CASE_VALUES.get(column, [])])

    return {column: generate_value(column) for column in row}


def _inject_nulls(table_name, row, rng):
    if rng.random() < 1 / 3:
        row.update(_HOT_VALUES.get(table_name, {}))
        if table_name in _JSON_USER_KEYS:
            row["record_content"] = _with_hot_user(
                row["record_content"], _JSON_USER_KEYS[table_name]
            )
    return {
        column: (
            None
            if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.08
            else value
        )
        for column, value in row.items()
    }


def _with_hot_user(payload, key):
    try:
        return json.dumps({**json.loads(payload), key: HOT_USER})
    except (TypeError, ValueError):
        return payload
