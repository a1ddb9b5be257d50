"""Audience exports and sync deltas for marketing destinations."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from viewmill.plans.audiences.selection import DEFAULT_HEAVY_VIEWER_RULE, HeavyViewing
from viewmill.plans.consent.messages import (
    DESTINATIONS,
    latest_where,
    is_profile_eligible,
)
from viewmill.sources.csv_text import DIALECT
from viewmill.sources.filesystem import SUCCESS_MARKER_OPTIONS
from viewmill.sources.scratch import materialize
from viewmill.sources.tables import require_only_job_output


def get_consented_hashes(profiles: DataFrame) -> DataFrame:
    """Return each destination's consented email hashes, with the consenting user count per hash."""
    return (
        profiles.select("user_id", "email_hash", *DESTINATIONS)
        .distinct()
        .groupBy("email_hash")
        .agg(*[count_if(col(name)).alias(name) for name in DESTINATIONS])
        .unpivot("email_hash", list(DESTINATIONS), "destination", "consenting_users")
        .filter(col("consenting_users") > 0)
        .select("destination", "email_hash", "consenting_users")
    )


def export_audiences(profiles: DataFrame, output_dir: str) -> DataFrame:
    """Write only the email hashes for each destination as CSV to ``output_dir/<destination>``.

    All audiences are materialized before any previous export is overwritten. An export is complete
    once its directory contains ``_SUCCESS``; a destination with no consenting users gets a
    header-only file. Returns the exported audiences, as in :func:`get_consented_hashes`.
    """
    for destination in DESTINATIONS:
        require_only_job_output(
            profiles.sparkSession, f"{output_dir}/{destination}", "part-"
        )
    audiences = materialize(get_consented_hashes(profiles))
    for destination in DESTINATIONS:
        hashes = audiences.filter(col("destination") == destination).select(
            "email_hash"
        )
        hashes.write.options(**SUCCESS_MARKER_OPTIONS).csv(
            f"{output_dir}/{destination}",
            mode="overwrite",
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **DIALECT,
        )
    return audiences


def compute_audience_delta(
    video_views: DataFrame,
    messages: DataFrame,
    start_date: date,
    end_date: date,
    rule: HeavyViewing = DEFAULT_HEAVY_VIEWER_RULE,
) -> DataFrame:
    """Return each destination's audience additions and removals between two dates, with reasons.

    An audience member is a heavy viewer who consents, evaluated as of the end of each date.
    """
    snapshots = {"before": start_date, "after": end_date}

    def is_heavy_viewer(as_of: date) -> Column:
        is_qualifying = rule.counts(as_of) & (col("base_date") <= as_of)
        watch_seconds = F.sum(when(is_qualifying, col("total_duration_sec")))
        return (watch_seconds >= rule.min_seconds).eqNullSafe(True)

    def get_latest_consent(as_of: date) -> Column:
        return latest_where(col("consent_date") <= as_of, *DESTINATIONS)

    def build_consent_struct(destination: str) -> Column:
        flags = [
            col(label)[destination].eqNullSafe(True).alias(f"consents_{label}")
            for label in snapshots
        ]
        return struct(lit(destination).alias("destination"), *flags)

    heavy_viewers = (
        video_views.filter(rule.counts(start_date) & (col("base_date") <= end_date))
        .groupBy("user_id")
        .agg(
            *[
                is_heavy_viewer(as_of).alias(f"heavy_{label}")
                for label, as_of in snapshots.items()
            ]
        )
        .filter("heavy_before OR heavy_after")
    )
    consent = (
        messages.filter(is_profile_eligible())
        .groupBy("user_id")
        .agg(
            *[
                get_latest_consent(as_of).alias(label)
                for label, as_of in snapshots.items()
            ]
        )
    )
    was_member, is_member = (
        col(f"heavy_{label}") & col(f"consents_{label}") for label in snapshots
    )
    reason = (
        when(col("consents_before") == col("consents_after"), "viewing")
        .when(col("heavy_before") == col("heavy_after"), "consent")
        .otherwise("both")
    )
    return (
        heavy_viewers.join(consent, "user_id")
        .select("*", inline(array(*map(build_consent_struct, DESTINATIONS))))
        .filter(was_member != is_member)
        .select(
            "destination",
            "user_id",
            when(is_member, "add").otherwise("remove").alias("sync_action"),
            reason.alias("reason"),
        )
    )
