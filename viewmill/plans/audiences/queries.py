"""Named audience queries. Any output files are written to a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from viewmill.functions.dates import days_before
from viewmill.plans.audiences import delivery, selection
from viewmill.plans.consent.messages import AD_DESTINATION, DESTINATIONS, read_messages
from viewmill.plans.profiles.queries import publish_to_scratch, reachable_accounts
from viewmill.plans.profiles.table import pack_window_metrics
from viewmill.settings import REPORT_DATE
from viewmill.sources.inputs import read_input, read_inputs
from viewmill.sources.scratch import create_scratch_folder
from viewmill.sources.tables import read_table


def heavy_viewers(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the users who watched at least four hours on television in the last week."""
    return selection.heavy_viewers(read_input(spark, location, "video_views"), as_of)


def recent_consent(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return all consent messages sent from a television in the last week."""
    messages = read_messages(read_input(spark, location, "consent_events"))
    return selection.get_recent_consent(messages, as_of)


def consented_audience(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    flag: str = AD_DESTINATION,
) -> DataFrame:
    """Return heavy viewers whose published profile consents to the destination ``flag``.

    Each row includes the profile's metrics and consent flags.
    """
    views, events = read_inputs(spark, location, "video_views", "consent_events")
    profiles = read_table(spark, publish_to_scratch(spark, location, as_of))
    audience = selection.build_consented_audience(
        views, read_messages(events), profiles, as_of, flag
    )
    packed = pack_window_metrics(audience).withColumn(
        "profile_flags", array(*DESTINATIONS)
    )
    return packed.drop(*DESTINATIONS)


def audience_size_grid(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute candidate audience sizes by platform, watch-time threshold and destination."""
    views = read_input(spark, location, "video_views")
    return selection.compute_audience_sizes(
        views, reachable_accounts(spark, location), as_of
    )


def audience_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the email hashes of consenting profiles for each destination."""
    profiles = reachable_accounts(spark, location)
    return delivery.export_audiences(
        profiles, create_scratch_folder(spark, "deliveries")
    )


def audience_sync_delta(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the additions and removals for each heavy-viewer audience since the previous day."""
    views, events = read_inputs(spark, location, "video_views", "consent_events")
    return delivery.compute_audience_delta(
        views, read_messages(events), days_before(as_of, 1), as_of
    )
