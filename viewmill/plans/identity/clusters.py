"""Identity clusters: connected components of accounts and devices linked by sign-ins."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from viewmill.functions.dates import month_end
from viewmill.operators.graph import connected_components, find_nearest_sources
from viewmill.operators.skew import salted_join
from viewmill.plans.consent.messages import AD_DESTINATION
from viewmill.plans.usage.activity import filter_organic_views, visitor_id
from viewmill.settings import ACTIVITY_CUTOFF_DATE, MAIN_MARKET
from viewmill.sources.scratch import materialize

NODE_KEY = ("market", "node_type", "node_id")


def build_identity_clusters(events: DataFrame) -> DataFrame:
    """Return one row per market and user or device, with its cluster id and cluster size.

    ``cluster_id`` is ``u:`` followed by the cluster's minimum user id, or ``d:`` followed by the
    device id for a device with no sign-ins.
    """
    user_devices = materialize(
        events.select("market", "user_id", "device_id").distinct()
    )
    edges = user_devices.dropna().select(
        struct("market", "user_id").alias("member"),
        struct("market", "device_id").alias("group"),
    )
    components = connected_components(edges).select(
        "member.*", col("component.user_id").alias("leader")
    )

    def build_node(node_type: str) -> Column:
        return struct(
            lit(node_type).alias("node_type"), col(f"{node_type}_id").alias("node_id")
        )

    cluster_id = coalesce(
        concat(lit("u:"), F.min(coalesce("leader", "user_id"))),
        concat(lit("d:"), "node_id"),
    )
    nodes = materialize(
        salted_join(user_devices, components, ["market", "user_id"], "left")
        .select("*", inline(array(build_node("user"), build_node("device"))))
        .filter(col("node_id").isNotNull())
        .groupBy(*NODE_KEY)
        .agg(cluster_id.alias("cluster_id"))
    )
    cluster_sizes = nodes.groupBy("market", "cluster_id").agg(
        count_if(col("node_type") == "user").alias("cluster_users"),
        count_if(col("node_type") == "device").alias("cluster_devices"),
    )
    nodes_with_sizes = salted_join(nodes, cluster_sizes, ["market", "cluster_id"])
    return nodes_with_sizes.select(
        *NODE_KEY, "cluster_id", "cluster_users", "cluster_devices"
    )


def count_monthly_households(
    screen_views: DataFrame, cutoff_date: date = ACTIVITY_CUTOFF_DATE
) -> DataFrame:
    """Count users and households (linked accounts and installations) per market and month."""
    activity = materialize(
        filter_organic_views(screen_views, cutoff_date)
        .filter(visitor_id().isNotNull())
        .select(
            "market",
            month_end("base_date").alias("month_end"),
            "user_id",
            col("session_installation_id").alias("device_id"),
        )
        .distinct()
    )
    visitors = activity.select(
        "market",
        "month_end",
        when(col("user_id").isNull(), "device").otherwise("user").alias("node_type"),
        coalesce("user_id", "device_id").alias("node_id"),
    ).distinct()
    return (
        visitors.join(build_identity_clusters(activity), list(NODE_KEY))
        .groupBy("market", "month_end", "cluster_id", "cluster_users")
        .count()
        .groupBy("market", "month_end")
        .agg(
            F.sum("count").alias("users"),
            count("*").alias("households"),
            count_if(col("cluster_users") > 1).alias("multi_user_households"),
        )
    )


def compute_opt_out_distance(
    tracker_views: DataFrame,
    consent: DataFrame,
    flag: str = AD_DESTINATION,
    market: str = MAIN_MARKET,
) -> DataFrame:
    """Compute each user's shared-device ``hops`` to the nearest user who opted out of ``flag``.

    Opted-out users have 0 hops. ``hops`` and ``nearest_refuser`` are null if none is reachable.
    """
    signed_in_views = tracker_views.filter(
        (col("market") == market) & col("user_id").isNotNull()
    )
    edges = materialize(
        signed_in_views.select("user_id", "device_id")
        .toDF("member", "group")
        .distinct()
    )
    users = edges.select("member").distinct()
    opted_out_users = consent.filter(~col(flag)).select(col("user_id").alias("member"))
    return users.join(
        find_nearest_sources(edges.dropna(), opted_out_users), "member", "left"
    ).select(
        col("member").alias("user_id"), "hops", col("source").alias("nearest_refuser")
    )
