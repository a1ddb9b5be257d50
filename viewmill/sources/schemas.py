"""The declared schemas of the input tables."""

from pyspark.sql.types import StructType

INPUT_SCHEMAS = {
    "video_views": """
        user_id string, entitlement_id string, total_duration_sec bigint, content_owner string,
        media_id string, livestream_type string, started_ads_preroll bigint,
        started_ads_midroll bigint, asset_id string, base_date date, gracenote_id string,
        distribution_tenant string, device_platform string, loaded_at timestamp_ntz
    """,
    "screen_views": """
        event_seq bigint, user_id string, session_installation_id string,
        session_instance_id string, screen_name string, ingestion_ntz timestamp_ntz,
        base_date date, is_arbitrage_traffic boolean, market string
    """,
    "tracker_views": """
        user_id string, device_id string, distinct_id string, event_time timestamp_ntz,
        market string
    """,
    "account_created": "distinct_id string, created_at timestamp_ntz",
    "consent_events": "event_seq bigint, record_content string",
    "user_snapshots": "record_content string",
    "user_factsheet": """
        user_id string, take_seconds_rule string, total_video_views bigint,
        total_watchtime_sec bigint
    """,
    "assets": "media_id string, gracenote_id string, tvshow_title string",
    "asset_genres": "asset_id string, genre_name string",
    "passengers": """
        passenger_id bigint, survived int, pclass int, full_name string, sex string, age double,
        sibsp int, parch int, ticket string, fare double, cabin string, embarked string
    """,
    "passenger_lines": "line_no bigint, csv_line string",
}
INPUT_SCHEMAS["household_views"] = INPUT_SCHEMAS["tracker_views"]


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def check_schema(source: str, actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaError` listing every missing or mistyped column. Extras are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif actual_type != field.dataType:
            expected_type = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
