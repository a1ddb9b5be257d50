"""Named consent queries. Any tables they write are stored in a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.consent import history, messages
from viewmill.plans.consent.state import ConsentState, split_by_event_seq
from viewmill.settings import REPORT_DATE
from viewmill.sources.inputs import read_input
from viewmill.sources.scratch import create_scratch_folder
from viewmill.sources.tables import read_table


def consent_messages(spark: SparkSession, location: str) -> DataFrame:
    """Load raw consent messages into a typed table, quarantining those that fail to parse."""
    folder = create_scratch_folder(spark, "consent-messages")
    events = read_input(spark, location, "consent_events")
    messages.load_messages(events, f"{folder}/messages", f"{folder}/quarantine")
    return read_table(spark, f"{folder}/messages")


def latest_consent(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest profile-eligible consent message for each user."""
    return messages.latest_consent(_load_consent_messages(spark, location))


def consent_history(spark: SparkSession, location: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's consent flags."""
    return history.build_consent_history(_load_consent_messages(spark, location))


def consent_daily_totals(
    spark: SparkSession,
    location: str,
    first_day: date = date(2024, 7, 1),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Count consenting users per day and flag, with daily gains and losses."""
    return history.compute_daily_totals(
        _load_consent_messages(spark, location), first_day, as_of
    )


def viewing_by_consent_state(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate daily viewing by the viewer's end-of-day ad consent state."""
    views = read_input(spark, location, "video_views")
    return history.aggregate_viewing_by_consent_state(
        views, _load_consent_messages(spark, location)
    )


def consent_state_upsert(
    spark: SparkSession, location: str, batches: int = 3
) -> DataFrame:
    """Upsert the consent log in batches into a table of each user's current state."""
    state = ConsentState(spark, create_scratch_folder(spark, "consent-state"))
    events = read_input(spark, location, "consent_events")
    for batch in split_by_event_seq(events, batches):
        state.apply(batch)
    return state.read()


def _load_consent_messages(spark: SparkSession, location: str) -> DataFrame:
    return messages.read_messages(read_input(spark, location, "consent_events"))
