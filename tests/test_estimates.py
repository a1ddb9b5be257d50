"""Verify that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from tests.helpers import AS_OF, day, frame, rows_of, run_duckdb_sql
from viewmill.definitions import definition
from viewmill.plans.quality.checks import find_frequent_values
from viewmill.plans.viewing.reach import ReachSketches
from viewmill.plans.viewing.reports import PERCENTILES
from viewmill.registry import get_named_queries


@pytest.fixture(params=["largest sample", "hostile", "empty"])
def location(request, data_root):
    if request.param == "largest sample":
        return data_root / "sf0.1"
    return request.getfixturevalue(request.param)


def collect_estimated_and_exact(spark, location, query_name, definition_name):
    """Return the estimated and exact results as dicts keyed by their first two columns."""
    estimated_rows = rows_of(get_named_queries()[query_name](spark, str(location)))
    exact_rows = run_duckdb_sql(definition(definition_name), location).fetchall()
    return [{row[:2]: row[2:] for row in rows} for rows in (estimated_rows, exact_rows)]


def test_window_reach(spark, location):
    approx, exact = collect_estimated_and_exact(
        spark, location, "window_reach_approx", "exact_window_reach"
    )
    assert approx == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }


def test_monthly_users(spark, location):
    approx, exact = collect_estimated_and_exact(
        spark, location, "monthly_users_approx", "monthly_users_stitched"
    )
    expected = {key: counts for key, counts in exact.items() if key[1] is not None}
    assert approx == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in expected.items()
    }


def test_genre_overlap(spark, location):
    approx, exact = collect_estimated_and_exact(
        spark, location, "audience_overlap_approx", "exact_genre_overlap"
    )
    expected = {
        key: pytest.approx(pair, abs=max(2, pair[0] * 0.05))
        for key, pair in exact.items()
    }
    assert approx == expected
    assert all(0 <= intersection <= union for union, intersection in approx.values())


def test_watch_time_percentiles(spark, location):
    approx, exact = collect_estimated_and_exact(
        spark, location, "watch_time_quantiles_approx", "sorted_watch_times"
    )
    assert approx.keys() == exact.keys()
    for key, (n_users, *estimates) in approx.items():
        (totals,) = exact[key]
        assert n_users == len(totals) and estimates == sorted(estimates)
        for percentile, estimate in zip(PERCENTILES, estimates):
            min_rank = bisect_left(totals, estimate) + 1
            max_rank = bisect_right(totals, estimate)
            tolerance = 0.005 * n_users + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= n_users * percentile / 100
                <= max_rank + tolerance
            )


def test_frequent_ids(spark, location):
    approx, exact = collect_estimated_and_exact(
        spark, location, "frequent_ids_approx", "exact_id_counts"
    )
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= approx.keys()
    for key, (estimate, total) in approx.items():
        assert total == exact[key][1] and exact[key][0] >= 0.005 * total
        assert abs(estimate - exact[key][0]) <= 0.005 * total


def test_finds_value_at_frequency_threshold_in_high_cardinality_column(spark):
    row_id = col("id")
    value = when(row_id % 100 == 0, "at 1%").when(row_id % 201 == 1, "below 0.5%")
    df = spark.range(600_000).select(
        value.otherwise(row_id.cast("string")).alias("value")
    )
    assert rows_of(find_frequent_values(df, "value"), "id_value") == [("at 1%",)]


def test_reprocessing_a_day_overwrites_only_that_day(spark, tmp_path):
    def create_views_df(*views):
        rows = [
            {"user_id": u, "base_date": day(d), "device_platform": "web"}
            for u, d in views
        ]
        return frame(spark, "video_views", rows)

    sketches = ReachSketches(spark, str(tmp_path))
    sketches.summarise(
        create_views_df(("a", "10-05"), ("b", "10-30"), ("c", "10-30"), ("d", "10-30"))
    )
    sketches.summarise(create_views_df(("", "10-30"), (None, "10-30")))
    reach_df = sketches.reach(AS_OF, [14, 30]).filter("device_platform IS NULL")
    assert rows_of(reach_df, "window_days", "viewers", "playbacks") == [
        (14, 1, 0),
        (30, 2, 0),
    ]
