"""Attribute anonymous events on shared devices to the most likely account.

The model counts sessions, where a session is an account signed in during one four-hour slot of one
day. Each timestamp falls in five nested time blocks: all time, its quarter, its month, its time slot
across that month, and that slot on its day. An account's probability in a block is its share of the
device's sessions there, smoothed towards its probability in the parent block (hierarchical Dirichlet
smoothing; MacKay and Peto, 1995). Smoothing is fitted, so uninformative blocks get little weight.

The most likely account in a block either has a session in it or is the most likely in the parent
block. Only the top account per block is therefore kept, and events are never joined to all accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    hour,
    inline,
    log,
    min_by,
    month,
    size,
    struct,
    when,
    year,
)

from viewmill.operators.skew import salted_join
from viewmill.plans.identity.stitching import DEVICE_KEY
from viewmill.sources.scratch import materialize

_HOURS_PER_SLOT = 4
_LEVELS = range(5)

# Candidate weights for the parent block's prior, as session pseudocounts.
_SMOOTHING_STRENGTHS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 64.0)

# Leave-one-out cannot fit the session level, so its weight is fixed to prefer the signed-in account.
_SESSION_SMOOTHING_STRENGTH = 0.25


def fit_usage_profiles(tracker_views: DataFrame) -> DataFrame:
    """Compute the most likely account and its probability per shared device and time block."""
    counts = materialize(_count_sessions(tracker_views))
    probability, blocks = 1 / col("candidates"), []
    for level, strength in zip(_LEVELS, _fit_smoothing_strengths(counts)):
        probability = _smoothed_probability(level, strength, probability)
        prior_weight = strength / (col(f"all_{level}") + strength)
        blocks.append(
            struct(
                _time_block(level),
                probability.alias("chance"),
                prior_weight.alias("inherited"),
            )
        )
    return (
        counts.select(*DEVICE_KEY, "candidates", "account", inline(array(*blocks)))
        .groupBy(*DEVICE_KEY, "block", "candidates", "inherited")
        .agg(
            min_by("account", struct(-col("chance"), "account")).alias("account"),
            F.max("chance").alias("chance"),
        )
    )


def attribute_events(events: DataFrame, usage_profiles: DataFrame) -> DataFrame:
    """Return events on shared devices, each attributed to the most likely of its ``candidates``.

    Adds that account as ``attributed_user_id``, along with its ``probability``. Events without a
    timestamp are attributed to the account with the most sessions.
    """

    def select_most_likely(parent: Column, block: Column) -> Column:
        scaled_parent = parent.withField(
            "chance", parent["chance"] * block["inherited"]
        )
        return when(scaled_parent["chance"] > block["chance"], scaled_parent).otherwise(
            block
        )

    keyed_events = events.withColumn("moment", _time_hierarchy())
    top_account = struct(size("block").alias("level"), "account", "chance", "inherited")
    predictions = (
        keyed_events.select(*DEVICE_KEY, "moment")
        .distinct()
        .withColumn("block", explode(array_distinct(array(*map(_time_block, _LEVELS)))))
        .join(usage_profiles, [*DEVICE_KEY, "block"])
        .groupBy(*DEVICE_KEY, "moment", "candidates")
        .agg(array_sort(collect_list(top_account)).alias("leaders"))
        .withColumn(
            "choice", aggregate("leaders", col("leaders")[0], select_most_likely)
        )
    )
    return salted_join(keyed_events, predictions, [*DEVICE_KEY, "moment"]).select(
        *events.columns,
        col("choice.account").alias("attributed_user_id"),
        col("choice.chance").alias("probability"),
        "candidates",
    )


def attribute_anonymous_events(tracker_views: DataFrame) -> DataFrame:
    """Fit usage profiles on signed-in events and attribute anonymous events on shared devices."""
    anonymous = tracker_views.filter(col("user_id").isNull())
    events = anonymous.select(*DEVICE_KEY, "distinct_id", "event_time")
    return attribute_events(events, fit_usage_profiles(tracker_views))


def _time_hierarchy() -> Column:
    """Return an event's [quarter, month, slot, day], or an empty array if its time is null."""
    day = col("event_time").cast("date")
    slot = floor(hour("event_time") / _HOURS_PER_SLOT)
    quarter = year(day) * 4 + F.quarter(day)
    return array_compact(array(quarter, month(day), slot, F.day(day)))


def _time_block(level: int) -> Column:
    return F.slice("moment", 1, level).alias("block")


def _count_sessions(tracker_views: DataFrame) -> DataFrame:
    """Return each shared-device session with account and device session counts at all five levels."""
    signed_in = tracker_views.dropna(subset=["user_id", "device_id"])
    sessions = signed_in.select(*DEVICE_KEY, "user_id", _time_hierarchy()).toDF(
        *DEVICE_KEY, "account", "moment"
    )
    accounts_per_device = sessions.groupBy(*DEVICE_KEY).agg(
        count_distinct("account").alias("candidates")
    )
    shared_devices = accounts_per_device.filter(col("candidates") > 1)
    sessions = materialize(salted_join(sessions.distinct(), shared_devices, DEVICE_KEY))

    # Both account and device window partitions contain at most one row per calendar slot.
    def aggregate_by_block(
        prefix: str, agg_expr: Column, *keys: str
    ) -> dict[str, Column]:
        windows = [
            Window.partitionBy(*keys, F.slice("moment", 1, level)) for level in _LEVELS
        ]
        return {
            f"{prefix}_{level}": agg_expr.over(window)
            for level, window in enumerate(windows)
        }

    account_sessions = sessions.repartition(*DEVICE_KEY, "account")
    device_totals = (
        sessions.groupBy(*DEVICE_KEY, "moment").count().repartition(*DEVICE_KEY)
    )
    return account_sessions.withColumns(
        aggregate_by_block("own", count("*"), *DEVICE_KEY, "account")
    ).join(
        device_totals.withColumns(
            aggregate_by_block("all", F.sum("count"), *DEVICE_KEY)
        ),
        [*DEVICE_KEY, "moment"],
    )


def _smoothed_probability(
    level: int, strength: float, prior: Column, left_out: int = 0
) -> Column:
    account_sessions, total_sessions = (
        col(f"{prefix}_{level}") - left_out for prefix in ("own", "all")
    )
    return (account_sessions + strength * prior) / (total_sessions + strength)


def _fit_smoothing_strengths(counts: DataFrame) -> list[float]:
    """Select smoothing strengths by leave-one-out log-likelihood, from coarsest level to finest."""
    prior, fitted_strengths = 1 / col("candidates"), []
    for level in _LEVELS[:-1]:
        probabilities = [
            _smoothed_probability(level, strength, prior, left_out=1)
            for strength in _SMOOTHING_STRENGTHS
        ]
        log_likelihoods = counts.agg(
            *[F.sum(log(probability)) for probability in probabilities]
        ).first()
        best_index = max(
            range(len(probabilities)),
            key=lambda index: (log_likelihoods[index] or 0.0, index),
        )
        prior = probabilities[best_index]
        fitted_strengths.append(_SMOOTHING_STRENGTHS[best_index])
    return [*fitted_strengths, _SESSION_SMOOTHING_STRENGTH]
