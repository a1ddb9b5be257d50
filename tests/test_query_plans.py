"""Tests for physical plan properties that cannot be verified from results on small inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, spark_partition_id

from tests.helpers import frame, rows_of, count_rows_per_task, setting
from viewmill.operators.cooccurrence import build_basket_block_pairs
from viewmill.operators.running import with_row_number
from viewmill.plans.usage.sessions import session_summaries
from viewmill.plans.viewing.engagement import enrich_views
from viewmill.registry import get_named_queries


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_query(name):
        get_named_queries()[name](spark, str(data_root / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain_query


def find_table_scans(plan, table):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.mark.parametrize(
    "name",
    [
        "user_profiles",
        "audience_size_grid",
        "audience_sync_delta",
        "identity_comparison",
        "landing_sessions",
        "session_summaries",
        "device_map_user_count",
    ],
)
def test_plan_avoids_expensive_joins_python_udfs_and_windows(plan_of, name):
    assert not re.search(
        r"Cartesian|NestedLoop|Python|InArrow|\) Window", plan_of(name)
    )


def test_lookback_windows_share_one_sum_scan_and_one_pruned_playback_scan(plan_of):
    plan = plan_of("user_profiles")
    sum_scan, playback_scan = find_table_scans(plan, "video_views")
    for scan in (sum_scan, playback_scan):
        assert "GreaterThanOrEqual(base_date,2024-08-02)" in scan
        assert "StringStartsWith(user_id,JNDE)" in scan
    assert "entitlement_id" not in sum_scan and "loaded_at" not in sum_scan
    assert (
        "struct<user_id:string,entitlement_id:string,base_date:date>" in playback_scan
    )
    assert "Expand" not in plan


def test_consent_json_and_timestamp_are_parsed_once(plan_of):
    plan = plan_of("latest_consent")
    assert (plan.count("from_json("), plan.count("regexp_extract(")) == (1, 1)


def test_session_aggregation_uses_one_shuffle_and_one_sort(plan_of):
    nodes = re.findall(
        r"\(\d+\) (Exchange|Sort|HashAggregate)\b", plan_of("session_summaries")
    )
    assert nodes == ["Exchange", "Sort"]


def test_filters_are_pushed_down_to_scan(plan_of):
    (scan,) = find_table_scans(plan_of("heavy_viewers"), "video_views")
    assert (
        "EqualTo(device_platform,ott)" in scan
        and "GreaterThan(base_date,2024-10-24)" in scan
    )


@pytest.mark.parametrize("name", ["user_profiles", "enriched_views", "stitched_events"])
def test_unbounded_tables_are_not_force_broadcast(spark, plan_of, name):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1):
        assert "Broadcast" not in plan_of(name)


def test_row_number_distributes_duplicate_rows_across_tasks(spark):
    df = spark.range(2_000_000).select(lit("one").alias("key"), lit(0).alias("time"))
    numbered_df = with_row_number(df, ["key"], ["time"], "number")
    task_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("number"))
        .collect()
    )
    assert max(stats[1] for stats in task_stats) <= 1_000_000
    assert sum(stats[2] for stats in task_stats) == sum(range(2_000_001))


@pytest.fixture
def bare(spark):
    """Create a session without auto-broadcast or AQE, so partitions are not split or coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def test_skewed_session_is_partially_aggregated_before_shuffle(bare):
    views_df = bare.range(200_000).selectExpr(
        "id AS event_seq",
        "'DE' AS market",
        "if(id < 100, string(id), 'hot') AS session_installation_id",
        "'1' AS session_instance_id",
        "timestamp_ntz '2024-10-01 10:00:00' AS ingestion_ntz",
        "'Home' AS screen_name",
        "'u' AS user_id",
    )
    summaries_df = session_summaries(views_df)
    assert sorted(row.view_count for row in summaries_df.collect()) == [1] * 100 + [
        199_900
    ]

    def count_shuffled_rows(node):
        if node.nodeName() == "Exchange":
            return node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        return sum(
            count_shuffled_rows(children.apply(n)) for n in range(children.size())
        )

    assert (
        100
        < count_shuffled_rows(summaries_df._jdf.queryExecution().executedPlan())
        <= 116
    )


def test_null_and_hot_catalogue_ids_do_not_cause_skew(spark, bare):
    def build_enriched_views(session):
        views_df = session.range(30_000).selectExpr(
            "string(id) AS entitlement_id",
            "date '2024-10-01' AS base_date",
            "if(id % 3 = 0, 'hot', string(id % 499)) AS asset_id",
            "if(id % 10 < 6, NULL, string(id % 503)) AS media_id",
            "if(id % 10 < 6, NULL, string(id % 7)) AS gracenote_id",
        )
        assets_df = frame(
            session, "assets", [(str(n % 90), None, "Moosball") for n in range(100)]
        )
        genres_df = frame(
            session, "asset_genres", [(str(n), "News") for n in ("hot", *range(300))]
        )
        return enrich_views(views_df, assets_df, genres_df)

    rows_per_task = count_rows_per_task(enriched_df := build_enriched_views(bare))
    assert max(rows_per_task) < sum(rows_per_task) / 8
    assert rows_of(enriched_df) == rows_of(build_enriched_views(spark))


@pytest.mark.parametrize(
    "name", ["engagement_windows", "top_shows_weekly", "playback_genres"]
)
def test_results_are_the_same_without_broadcasts(spark, bare, hostile, name):
    query = get_named_queries()[name]
    assert rows_of(query(bare, str(hostile))) == rows_of(query(spark, str(hostile)))


def test_large_basket_pairs_are_distributed_across_tasks(bare):
    views_df = bare.range(10_000).selectExpr("'viewer' AS owner", "id")
    block_pairs_df = build_basket_block_pairs(views_df, "owner", "id", block_items=512)
    counts_df = block_pairs_df.groupBy(spark_partition_id()).agg(
        F.sum(size("left") * size("right"))
    )
    pairs_per_task = [count for _, count in counts_df.collect()]
    assert (
        sum(pairs_per_task) == 10_000**2
        and max(pairs_per_task) < sum(pairs_per_task) / 12
    )


def test_genre_pairs_are_distributed_across_tasks(spark, data_root):
    pairs_df = get_named_queries()["audience_overlap_approx"](
        spark, str(data_root / "sf0.001")
    )
    assert len(count_rows_per_task(pairs_df)) > 1


def test_approx_monthly_users_plan_has_no_join(plan_of):
    assert "Join" not in plan_of("monthly_users_approx")
