"""Tests for viewer models, evaluated on held-out users and events."""

from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count_if, floor, lag, mode

from tests.helpers import (
    AS_OF,
    assert_matches_sql,
    at,
    day,
    frame,
    rows_of,
    run_duckdb_sql,
)
from viewmill.definitions import definition
from viewmill.functions.sampling import assign_split, hash_to_uniform
from viewmill.ml import queries, recommendations
from viewmill.ml.attribution import (
    attribute_anonymous_events,
    attribute_events,
    fit_usage_profiles,
)
from viewmill.ml.propensity import train_lapse_model, build_viewing_features
from viewmill.ml.recommendations import recommend_shows
from viewmill.ml.runs import read_run_records
from viewmill.ml.segments import segment_viewers, taste_shares
from viewmill.session import run_in_parallel
from viewmill.sources.inputs import read_input
from viewmill.sources.scratch import materialize


@pytest.fixture(scope="module")
def location(data_root):
    return data_root / "sf0.1"


def brute_force_roc_auc(scores, labels):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def test_lapse_model_meets_auc_threshold_on_held_out_viewers(spark, location, tmp_path):
    views = read_input(spark, location, "video_views")
    result = train_lapse_model(views, day("10-17"), str(tmp_path))
    labels_sql = """
        SELECT user_id, if(bool_or(base_date BETWEEN '2024-10-18' AND '2024-10-31'), 0, 1) AS lapsed
        FROM video_views WHERE user_id IS NOT NULL GROUP BY ALL
        HAVING bool_or(base_date BETWEEN '2024-09-17' AND '2024-10-17')
    """
    assert_matches_sql(result.scores.select("user_id", "lapsed"), labels_sql, location)
    test_scores = result.scores.where("split = 'test'").toPandas()
    auc = brute_force_roc_auc(test_scores.score, test_scores.lapsed == 1)
    assert auc >= 0.7 and result.test_auc == pytest.approx(auc, abs=0.005)
    (record,) = read_run_records(spark, str(tmp_path)).collect()
    assert record.metrics == {"test_auc": result.test_auc}
    assert PipelineModel.load(record.model_location).stages


def test_features_exclude_views_after_cutoff(spark, data_root):
    views = read_input(spark, data_root / "sf0.001", "video_views")
    cutoff = day("10-17")
    history = views.where(F.col("base_date") <= cutoff)
    assert rows_of(build_viewing_features(views, cutoff)) == rows_of(
        build_viewing_features(history, cutoff)
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    views = read_input(spark, sample, "video_views")
    cutoff = day("10-17")
    truncated = views.where(
        (F.col("base_date") <= cutoff) | (assign_split("user_id") == "train")
    )
    original, modified = (
        train_lapse_model(df, cutoff, str(tmp_path)) for df in (views, truncated)
    )
    assert modified.test_auc is None
    assert rows_of(original.scores, "user_id", "score") == rows_of(
        modified.scores, "user_id", "score"
    )


def test_lookalike_audience_selects_top_scoring_consenting_users(spark, location):
    users = queries.lookalike_audience(spark, str(location)).toPandas()
    heavy_viewer_ids = (
        run_duckdb_sql(definition("heavy_viewers"), location).df().user_id
    )
    consenting = (
        run_duckdb_sql(definition("latest_consent"), location)
        .filter("amazon_audiences")
        .df()
    )
    assert users.user_id.is_unique and users.score.between(0, 1).all()
    assert users.is_seed.equals(users.user_id.isin(heavy_viewer_ids))
    assert users.consents.equals(users.user_id.isin(consenting.user_id))

    candidates = users[users.consents & ~users.is_seed]
    ranked = candidates.sort_values(["score", "user_id"], ascending=[False, True])
    assert set(users.user_id[users.selected]) == set(
        ranked.user_id[: users.is_seed.sum()]
    )
    test_users = users[users.split == "test"]
    assert brute_force_roc_auc(test_users.score, test_users.is_seed) >= 0.7


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, location):
    segmented = queries.viewer_segments(spark, str(location))
    assert_matches_sql(segmented.drop("segment"), definition("taste_shares"), location)
    users = segmented.drop("user_id").toPandas()
    points = users.drop(columns="segment").to_numpy()
    centroids = users.groupby("segment").mean()
    assert centroids.index.tolist() == list(range(6))
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), users.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("users", ["", "abc"])
def test_segmentation_handles_fewer_distinct_points_than_segments(spark, users):
    views = frame(
        spark, "video_views", [{"user_id": user, "base_date": AS_OF} for user in users]
    )
    segmented = segment_viewers(
        taste_shares(views, frame(spark, "asset_genres", []), AS_OF)
    )
    assert rows_of(segmented, "segment") == [(0,)] * len(users)


@pytest.mark.parametrize(
    "query", [queries.viewer_lapse_model, queries.lookalike_audience]
)
def test_scoring_handles_nulls_and_hot_keys(spark, hostile, query):
    scores = query(spark, str(hostile)).toPandas().score
    assert len(scores) > 0 and scores.between(0, 1).all()


def test_anonymous_events_are_attributed_by_usage_profile(spark, low_hot_key_threshold):
    signed_in = [("lark", "shared", f"05-{day_num} 06:00") for day_num in range(10, 16)]
    signed_in += [("owl", "shared", f"05-{day_num} 22:00") for day_num in range(10, 20)]
    signed_in += [
        ("heir", "shared", f"09-{day_num} 06:00") for day_num in range(10, 13)
    ]
    signed_in += [("lark", "own", "05-01 06:00")]
    anonymous = [
        (None, "shared", t) for t in ("05-02 07:00", "05-02 23:00", "09-03 22:00", None)
    ]
    anonymous += [(None, "own", "05-02 07:00"), (None, None, "05-02 07:00")]
    events = [
        (user, device, None, t and at(t), "DE")
        for user, device, t in signed_in + anonymous
    ]
    attributed = attribute_anonymous_events(frame(spark, "tracker_views", events))
    rows = rows_of(
        attributed, "event_time", "attributed_user_id", "candidates", "probability"
    )
    assert [row[1:3] for row in rows] == [
        ("lark", 3),
        ("owl", 3),
        ("heir", 3),
        ("owl", 3),
    ]
    assert all(1 / 3 <= row[3] <= 1 for row in rows)


def cross_validated_attribution(spark, location, group_col, input_name="tracker_views"):
    """Return model accuracy, baseline accuracy and mean confidence from 5-fold cross-validation.

    Signed-in events are assigned to folds by device and ``group_col``. The baseline predicts each
    device's most frequent user in the training folds.
    """
    fold_key = concat_ws(" ", "device_id", group_col)
    device_keys = ["market", "device_id"]
    signed_in = (
        read_input(spark, location, input_name).dropna().withColumn("key", fold_key)
    )
    fold = floor(hash_to_uniform("key", "fold-42") * 5)

    def predict_fold(fold_id):
        train = signed_in.where(fold != fold_id)
        test = signed_in.where(fold == fold_id)
        baseline = train.groupBy(device_keys).agg(
            mode("user_id", deterministic=True).alias("busiest")
        )
        return (
            attribute_events(test, fit_usage_profiles(train))
            .join(baseline, device_keys)
            .toPandas()
        )

    preds = pd.concat(
        run_in_parallel(spark, [partial(predict_fold, i) for i in range(5)])
    )
    accuracies = [
        (preds[col] == preds.user_id).mean()
        for col in ("attributed_user_id", "busiest")
    ]
    return *accuracies, preds.probability.mean()


def test_attribution_is_accurate_and_calibrated_on_held_out_events(spark, location):
    accuracy, baseline, confidence = cross_validated_attribution(
        spark, location, F.col("event_time")
    )
    assert accuracy >= baseline + 0.05 and confidence == pytest.approx(
        accuracy, abs=0.1
    )


def test_attribution_beats_baseline_on_held_out_days(spark, location):
    accuracy, baseline, _ = cross_validated_attribution(
        spark, location, F.col("event_time").cast("date")
    )
    assert accuracy > baseline


@pytest.mark.parametrize(
    "name, lead", [("tracker_views", 0), ("household_views", 0.15)]
)
def test_attribution_is_accurate_and_calibrated_on_held_out_sessions(
    spark, location, name, lead
):
    event_time = F.col("event_time")
    window = Window.partitionBy("device_id").orderBy("event_time")
    is_new_session = event_time > lag(event_time).over(window) + timedelta(minutes=30)
    session_id = count_if(is_new_session).over(window)
    accuracy, baseline, confidence = cross_validated_attribution(
        spark, location, session_id, name
    )
    assert accuracy > baseline + lead and confidence == pytest.approx(accuracy, abs=0.1)


def test_recommendations_beat_popularity_baseline(spark, location):
    views = (
        run_duckdb_sql(definition("show_views"), location)
        .df()
        .dropna(subset=["user_id", "base_date"])
    )
    keys = ["user_id", "show_title"]
    is_holdout = views.base_date > "2024-10-17"
    history, holdout = (
        views[mask][keys].drop_duplicates() for mask in (~is_holdout, is_holdout)
    )
    ranked = (
        history.groupby("show_title")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = history.groupby("user_id").show_title.agg(
        lambda seen: [*ranked[~ranked.isin(seen)][:10]]
    )
    baseline = baseline.explode().dropna().reset_index()

    recommended = queries.show_recommendations(spark, str(location)).toPandas()
    assert len(recommended) == len(baseline) and recommended.merge(history).empty
    assert len(recommended.merge(holdout)) >= 1.2 * len(baseline.merge(holdout))


def test_recommendations_rank_by_affinity_then_popularity_then_title(spark):
    watched = {
        "fan": "a",
        "peer": "ab",
        "all": "abcde",
        "x": "c",
        "y": "c",
        "z": "c",
        None: "e",
    }
    views = [
        {"user_id": user, "media_id": show, "base_date": AS_OF}
        for user, shows in watched.items()
        for show in shows
    ]
    views.append({"user_id": "fan", "media_id": "f", "base_date": day("11-01")})
    assets = frame(spark, "assets", [(show, None, show.upper()) for show in "abcdef"])
    recommended = recommend_shows(
        frame(spark, "video_views", views), assets, AS_OF, top=4
    )
    assert rows_of(
        recommended.where("user_id IN ('fan', 'all')"), "show_rank", "show_title"
    ) == [*enumerate("bdec", start=1)]


def test_ranking_tasks_scale_with_viewers_and_materialize_only_top_n(
    spark, monkeypatch
):
    materialized, max_rows_per_file = [], []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    monkeypatch.setattr(recommendations, "_EVIDENCE_PER_TASK", 2_000, raising=False)
    assets = frame(
        spark, "assets", [(f"m{show}", None, f"Show {show}") for show in range(30)]
    )
    for num_users in (200, 1_000):
        views = [
            {
                "user_id": f"u{user}",
                "media_id": f"m{(user + offset) % 30}",
                "base_date": AS_OF,
            }
            for user in range(num_users)
            for offset in (0, 1, 5)
        ]
        recommended = recommend_shows(
            frame(spark, "video_views", views), assets, AS_OF, top=2
        )
        row_counts = [
            n
            for _, n in materialized[-1]
            .groupBy("_metadata.file_name")
            .count()
            .collect()
        ]
        assert recommended.count() == sum(row_counts) == 2 * num_users
        max_rows_per_file.append(max(row_counts))
    assert max_rows_per_file[1] < 2 * max_rows_per_file[0]
