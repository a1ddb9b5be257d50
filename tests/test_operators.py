"""Verify the generic operators against plain Python implementations on small random inputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.helpers import AS_OF, assert_same_rows, at, frame, sort_rows, rows_of
from viewmill.operators.cooccurrence import count_cooccurrences
from viewmill.operators.intervals import count_events_in_window, with_chain_start
from viewmill.operators.keyed import diff_by_key, first_per_key, semi_join, nulls_last
from viewmill.operators.periods import MAX_PERIODS, LookbackPeriod, aggregate_by_period
from viewmill.operators.running import (
    max_before,
    min_after,
    min_before,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from viewmill.operators.skew import estimate_salt_buckets, salted_join
from viewmill.operators.statistics import (
    describe_numeric,
    check_key_uniqueness,
    profile_columns,
)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_path(request):
    """Run a test with the default hot key threshold, then a low one that triggers skew handling."""
    if request.param == "hot keys":
        request.getfixturevalue("low_hot_key_threshold")


def test_running_aggregates_match_python_reference(spark, either_path):
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{index // 2}" for index in range(40)]
    rows = [
        (key, index, rng.choice([None, *range(-50, 50)]))
        for index, key in enumerate(keys)
    ]
    value = col("value")
    result_df = with_running_aggregates(
        frame(spark, "key string, position int, value int", rows).repartition(3),
        ["key"],
        ["position"],
        total=sum_before(value),
        high=max_before(value),
        low=min_before(value),
        next_low=min_after(value),
    )
    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0] and other[2] is not None]
        before = [other[2] for other in group if other[1] < row[1]]
        after = [other[2] for other in group if other[1] > row[1]]
        extremes = (
            max(before, default=None),
            min(before, default=None),
            min(after, default=None),
        )
        expected.append((*row, sum(before), *extremes))
    assert rows_of(result_df) == sort_rows(expected)


def test_duplicate_rows_get_consecutive_row_numbers(spark, either_path):
    df = frame(spark, "key string, time int", [("a", None)] * 30 + [("a", 1)] * 70)
    numbered_df = with_row_number(df, ["key"], nulls_last("time"), "number")
    expected = [(number, 1 if number <= 70 else None) for number in range(1, 101)]
    assert rows_of(numbered_df, "number", "time") == expected


def test_row_number_without_partition_key(spark):
    numbered_df = with_row_number(spark.range(500), [], [-col("id")], "number")
    assert rows_of(numbered_df) == [(index, 500 - index) for index in range(500)]


def test_sampling_detects_hot_key(spark):
    key = when(col("id") % 3 != 0, col("id") % 1000).alias("key")
    df = spark.range(900_000).select(key)
    assert rows_of(df.where(estimate_salt_buckets(df, ["key"]) > 1).distinct()) == [
        (None,)
    ]
    assert estimate_salt_buckets(df.dropna(), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("fans_out", [False, True])
def test_salted_join_matches_unsalted_join(spark, low_hot_key_threshold, how, fans_out):
    keys = ["hot"] * 40 + [None] * 10 + ["unmatched"] * 10 + ["rare"]
    left_df = frame(
        spark, "key string, a int", [(key, i % 30) for i, key in enumerate(keys)]
    )
    right_df = frame(
        spark, "key string, b int", [("hot", 1), ("hot", 2), ("rare", 3), (None, 4)]
    )
    salted_df = salted_join(left_df, right_df, ["key"], how, fans_out)
    assert rows_of(salted_df) == rows_of(left_df.join(right_df, "key", how))


def test_salted_join_distributes_fan_out_key_across_tasks(spark):
    key = lit("cloned").alias("key")
    left_df = spark.range(20_000).select(key)
    right_df = spark.range(200).select(key, "id")
    joined_df = salted_join(left_df.repartition(32), right_df, ["key"], fans_out=True)
    rows_per_task = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 4_000_000 and max(rows_per_task) <= 2_000_000


def test_period_totals_match_separate_aggregations(spark):
    rng = random.Random(2)
    days = [None, *(AS_OF - timedelta(days=offset) for offset in range(-3, 40))]
    choices = (["a", "b", None], days, [None, *"pqrstuvw"], [None, -5, 10])
    rows = [tuple(map(rng.choice, choices)) for _ in range(150)]
    periods = [
        LookbackPeriod(
            AS_OF - timedelta(days=index // 3), 1 + index % 3 * 7, index % 2 == 0
        )
        for index in range(MAX_PERIODS)
    ]
    df = frame(spark, "key string, base_date date, item string, amount int", rows)
    result_df = aggregate_by_period(
        df, ["key"], periods, {"total": col("amount")}, {"n": "item"}
    )

    expected = []
    for period, key in product(periods, choices[0]):
        candidates = [
            row
            for row in rows
            if row[0] == key and row[1] and row[1] >= period.first_day
        ]
        period_rows = [
            row
            for row in candidates
            if row[1] <= period.as_of or not period.ends_at_as_of
        ]
        if period_rows:
            amounts = [row[3] for row in period_rows if row[3] is not None]
            items = {row[2] for row in period_rows} - {None}
            expected.append(
                (*period[:2], key, sum(amounts) if amounts else None, len(items))
            )
    assert rows_of(result_df) == sort_rows(expected)


def test_summary_statistics_match_pandas(spark, either_path):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, *range(9)]), 1e9 + rng.random(), None, None, "text")
        for _ in range(101)
    ] + [(None, float("nan"), 5, None, None)]
    schema = "tied int, large double, single int, unknown int, name string"
    pandas_df = pd.DataFrame(
        rows, columns=["tied", "large", "single", "unknown", "name"]
    )
    pandas_stats = pandas_df.drop(columns="name").astype(float).describe().T
    for name, *stats in describe_numeric(frame(spark, schema, rows)).collect():
        expected = pandas_stats.loc[name].dropna().to_dict()
        actual = {
            key: value for key, value in zip(pandas_stats, stats) if value is not None
        }
        assert actual == pytest.approx(expected, rel=1e-6)


def test_quartiles_are_interpolated(spark):
    stats_df = describe_numeric(frame(spark, "x int", [(1,), (2,), (3,), (4,)]))
    assert_same_rows(
        rows_of(stats_df), [("x", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0)]
    )


def test_key_uniqueness_and_column_profile(spark):
    df = frame(
        spark,
        "id string, n int",
        [("a", 1), ("a", 1), (" a", None), ("", 1), (None, 2)],
    )
    assert check_key_uniqueness(df, "id").first().asDict() == {
        "total_rows": 5,
        "distinct_id": 3,
    }
    assert rows_of(profile_columns(df)) == [
        ("id", 5, 1, 3, 2, 2),
        ("n", 5, 1, 2, 3, None),
    ]


def test_keyed_operators_are_null_safe(spark):
    df = frame(
        spark, "key string, time int", [(None, None), (None, 2), ("a", None), ("b", 1)]
    )
    deduplicated_df = first_per_key(df, ["key"], nulls_last("time"))
    assert rows_of(deduplicated_df) == [("a", None), ("b", 1), (None, 2)]
    keys_df = frame(spark, "key string", [(None,), (None,), ("b",)])
    assert rows_of(semi_join(df, keys_df)) == [("b", 1), (None, 2), (None, None)]


def test_diff_distinguishes_null_from_zero(spark):
    schema = "key string, b int, a int"
    old_df = frame(spark, schema, [("same", None, 1), (None, None, 1), ("gone", 1, 1)])
    new_df = frame(spark, schema, [("same", None, 1), (None, 0, 2), ("new", 1, None)])
    assert rows_of(diff_by_key(old_df, new_df, ["key"])) == [
        ("gone", None, None, "delete", None),
        ("new", 1, None, "insert", None),
        (None, 0, 2, "update", ["a", "b"]),
    ]


@pytest.mark.parametrize("block_items", [4, 512])
def test_cooccurrence_counts_match_python_reference(spark, block_items):
    rng = random.Random(4)
    items = ["", "ü", *map(str, range(25))]
    rows = [(rng.randrange(60), rng.choice(items)) for _ in range(400)]
    rows += [(-1, item) for item in items]
    baskets = defaultdict(set)
    for owner, item in rows:
        baskets[owner].add(item)
    expected = Counter(
        pair for basket in baskets.values() for pair in product(basket, basket)
    )
    df = frame(spark, "owner int, name string", rows)
    result_df = count_cooccurrences(df, "owner", "name", block_items)
    assert {
        (item, other): count for item, other, count in result_df.collect()
    } == expected


def test_event_window_bounds_are_inclusive(spark, either_path):
    rng = random.Random(5)
    duration = timedelta(hours=3)
    hours = [at("03-30 20:00") + timedelta(hours=hour) for hour in range(30)]
    starts = [(rng.choice("abc"), rng.choice(hours)) for _ in range(40)]
    events = [
        (rng.choice("abd"), rng.choice(hours), rng.randint(1, 3)) for _ in range(25)
    ]
    result_df = count_events_in_window(
        frame(spark, "key string, time timestamp_ntz", starts),
        frame(spark, "key string, time timestamp_ntz, events bigint", events),
        ["key"],
        duration,
    )
    expected = []
    for key, start in set(starts):
        window_rows = [
            row
            for row in events
            if row[0] == key and start <= row[1] <= start + duration
        ]
        first_event_time = min((row[1] for row in window_rows), default=None)
        expected.append(
            (key, start, sum(row[2] for row in window_rows), first_event_time)
        )
    assert rows_of(result_df) == sort_rows(expected)


def test_long_interval_bridges_gaps_between_shorter_intervals(spark):
    times = [
        ("10:00", "14:00"),
        ("10:00", "10:05"),
        ("11:00", "11:10"),
        ("14:30", "14:30"),
    ]
    intervals = [
        ("a", at(f"05-01 {start}"), at(f"05-01 {end}")) for start, end in times
    ]
    intervals.append(("a", at("05-01 15:00:01"), at("05-01 15:10")))
    df = frame(
        spark, "key string, started_at timestamp_ntz, ended_at timestamp_ntz", intervals
    )
    chains_df = (
        with_chain_start(df, ["key"], timedelta(minutes=30))
        .groupBy("chain_start")
        .count()
    )
    assert rows_of(chains_df) == [(at("05-01 10:00"), 4), (at("05-01 15:00:01"), 1)]
