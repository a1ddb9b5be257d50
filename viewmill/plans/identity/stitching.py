"""Identity stitching: attribute tracker events to the accounts seen on their device."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, struct, when

from viewmill.functions.dates import start_of_day
from viewmill.operators.frames import union_by_name
from viewmill.operators.running import min_before, with_running_aggregates
from viewmill.operators.skew import salted_join
from viewmill.settings import MAIN_MARKET
from viewmill.sources.scratch import materialize

DEVICE_KEY = ("market", "device_id")


def build_device_user_map(tracker_views: DataFrame) -> DataFrame:
    """Return each signed-in account and device pair with its first event time."""
    return (
        tracker_views.filter(col("user_id").isNotNull())
        .groupBy("market", "user_id", "device_id")
        .agg(F.min("event_time").alias("first_event_time"))
    )


def stitch_identities(
    tracker_views: DataFrame, device_user_map: DataFrame
) -> DataFrame:
    """Return each event once per account seen on its device, with that account as ``resolved_id``.

    This includes events before the sign-in and events with a different user id. An event on a
    device without accounts resolves to its own user id, falling back to the device id.
    """
    owners = materialize(
        device_user_map.select(*DEVICE_KEY, col("user_id").alias("owner"))
    )
    joined = salted_join(tracker_views, owners, DEVICE_KEY, "left", fans_out=True)
    resolved_id = coalesce("owner", "user_id", "device_id").alias("resolved_id")
    return joined.select(*_event_columns(tracker_views), resolved_id)


def count_attributed_events(tracker_views: DataFrame) -> DataFrame:
    """Count each identity's own, anonymous and other-user events under :func:`stitch_identities`.

    Events are pre-aggregated by device and user. Anonymous and other-user counts are derived from
    the device totals, which avoids a fan-out join between events and accounts.
    """
    user = col("user_id")
    device = col("device_id")
    event_count = col("count")
    counts = materialize(tracker_views.groupBy(*DEVICE_KEY, user).count())
    own_count = when(user.isNotNull(), event_count).otherwise(0)
    device_totals = counts.groupBy(*DEVICE_KEY).agg(
        F.sum(own_count).alias("signed_in"),
        F.sum(event_count - own_count).alias("anonymous"),
    )
    signed_in_count = coalesce("signed_in", own_count)
    return (
        salted_join(counts, materialize(device_totals), DEVICE_KEY, "left")
        .filter(user.isNotNull() | (signed_in_count == 0))
        .groupBy("market", coalesce(user, device).alias("resolved_id"))
        .agg(
            F.sum(own_count).alias("own_events"),
            F.sum(coalesce("anonymous", event_count - own_count)).alias(
                "anonymous_events"
            ),
            F.sum(signed_in_count - own_count).alias("foreign_events"),
        )
    )


def resolve_point_in_time_identity(tracker_views: DataFrame) -> DataFrame:
    """Resolve each event to a single identity as of its event time and record the ``basis``.

    In order of precedence: the event's ``'own'`` user, the device's ``'last_sign_in'`` (ties go to
    the smallest user id), the ``'device'``, or ``'none'``.
    """
    user = col("user_id")
    device = col("device_id")
    event_time = col("event_time")
    has_device_and_time = device.isNotNull() & event_time.isNotNull()
    # Negate the time so that the minimum struct is the latest sign-in with the smallest user id.
    negated_time = start_of_day(date(1970, 1, 1)) - event_time
    sign_in = min_before(when(user.isNotNull(), struct(negated_time, user)))
    with_sign_in = with_running_aggregates(
        tracker_views.filter(has_device_and_time),
        DEVICE_KEY,
        [event_time, user.isNull()],
        sign_in=sign_in,
    )
    last_user = col("sign_in.user_id")
    basis = (
        when(user.isNotNull(), "own")
        .when(last_user.isNotNull(), "last_sign_in")
        .when(device.isNotNull(), "device")
        .otherwise("none")
    )
    return union_by_name(
        [with_sign_in, tracker_views.filter(~has_device_and_time)]
    ).select(
        *_event_columns(tracker_views),
        coalesce(user, last_user, device).alias("resolved_id"),
        basis.alias("basis"),
    )


def device_map_user_count(
    tracker_views: DataFrame, market: str = MAIN_MARKET
) -> DataFrame:
    """Count all-time users, attributing each event to every identity seen on its device.

    A device with both anonymous and signed-in events is counted in addition to its users. Every
    event with a device would match itself, so no self-join is needed to list the identities.
    """
    events = tracker_views.filter(
        (col("market") == market) & col("device_id").isNotNull()
    )
    return events.agg(count_distinct(coalesce("user_id", "device_id")).alias("users"))


def _event_columns(tracker_views: DataFrame) -> list[str]:
    return ["market", *tracker_views.drop("market").columns]
