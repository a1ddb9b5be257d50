"""Tests for feature preparation, splitting, training, tuning and scoring on synthetic passengers."""

import math
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import avg, coalesce, col, floor, when

from tests.helpers import frame, rows_of
from viewmill.functions.sampling import assign_split
from viewmill.ml import queries, steps
from viewmill.ml.features import Preparation, build_feature_table
from viewmill.ml.forest import (
    ForestSettings,
    TrainingData,
    fit_forest,
    fit_forests,
    score,
)
from viewmill.ml.passengers import (
    CSV_HEADER,
    PASSENGER_FEATURE_SPEC,
    score_with_saved_model,
    train_classifier,
    train_from_folder,
)
from viewmill.ml.runs import read_run_records
from viewmill.ml.tuning import tune_depth
from viewmill.session import run_in_parallel
from viewmill.sources.inputs import read_input
from viewmill.sources.tables import read_table

SMALL_FOREST = ForestSettings(trees=10, max_depth=4)


@pytest.fixture(scope="module")
def location(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def passengers(spark, location):
    return read_input(spark, location, "passengers")


def accuracy_gain_over_baseline(labels, predictions):
    positive_rate = labels.mean()
    return (labels == predictions).mean() - max(positive_rate, 1 - positive_rate)


def test_features_impute_mean_and_accept_any_category_string(spark):
    special_chars = "o'k \\ ${x} __THIS__ 😀"
    rows = [
        {
            "passenger_id": 1,
            "survived": 0,
            "pclass": 1,
            "age": 4.0,
            "sex": special_chars,
        },
        {"passenger_id": 2, "survived": 1, "pclass": 2, "age": math.nan, "sex": ""},
        {"passenger_id": 3, "survived": 1},
        {"passenger_id": 4, "survived": 2, "pclass": 99, "sex": "unlabelled"},
    ]
    source_df = frame(spark, "passengers", rows)
    features_pdf = build_feature_table(source_df, PASSENGER_FEATURE_SPEC).toPandas()
    features = features_pdf.pivot(
        index="passenger_id", columns="feature", values="value"
    ).to_dict("list")
    assert features == {
        "pclass": [1, 2, 1.5],
        "age": [4, 4, 4],
        **dict.fromkeys(["sibsp", "parch", "fare"], [0, 0, 0]),
        f"sex_{special_chars}": [1, 0, 0],
        "sex_": [0, 1, 0],
    }
    settings = replace(SMALL_FOREST, test_share=0)
    model = fit_forest(
        TrainingData.of(source_df, PASSENGER_FEATURE_SPEC, settings), settings
    )
    assert score(model, source_df).where("probability BETWEEN 0 AND 1").count() == 4


def test_one_hot_encoding_and_feature_vectors_match_pandas(spark, location, passengers):
    labelled_pdf = (
        passengers.where("survived IN (0, 1)")
        .toPandas()
        .set_index("passenger_id")
        .sort_index()
    )
    one_hot_pdf = pd.get_dummies(
        labelled_pdf[list(PASSENGER_FEATURE_SPEC.categorical)], dtype=float
    )
    numeric_pdf = labelled_pdf[list(PASSENGER_FEATURE_SPEC.numeric)].astype(float)
    expected_pdf = numeric_pdf.fillna(numeric_pdf.mean()).join(one_hot_pdf)

    encoded_pdf = steps.category_indicators(spark, location).toPandas()
    pd.testing.assert_frame_equal(
        encoded_pdf.set_index("passenger_id").sort_index(), one_hot_pdf
    )
    vectors = [row[-1] for row in rows_of(steps.feature_vectors(spark, location))]
    assert vectors == pytest.approx(expected_pdf.to_numpy())


def test_split_holds_out_20_percent_of_each_id_range(spark):
    test_ids_df = spark.range(0, 3_000_000, 100).where(assign_split("id") == "test")
    counts = rows_of(test_ids_df.groupBy(floor(col("id") / 1_000_000)).count(), "count")
    assert [count for (count,) in counts] == pytest.approx([2_000] * 3, abs=200)


def test_forest_is_independent_of_test_labels_and_partitioning(spark, passengers):
    flipped_label = when(assign_split("passenger_id") == "test", 1 - col("survived"))
    flipped_df = passengers.withColumn("survived", coalesce(flipped_label, "survived"))
    original = TrainingData.of(passengers, PASSENGER_FEATURE_SPEC, SMALL_FOREST)
    perturbed = TrainingData.of(flipped_df, PASSENGER_FEATURE_SPEC, SMALL_FOREST)
    perturbed = replace(perturbed, rows=perturbed.rows.repartition(7))
    scores = [
        rows_of(score(fit_forest(data, SMALL_FOREST), passengers))
        for data in (original, perturbed)
    ]
    assert scores[0] == scores[1]


def test_prepare_on_train_excludes_test_rows(passengers):
    settings = ForestSettings(prepare_on_train=True)
    data = TrainingData.of(passengers, PASSENGER_FEATURE_SPEC, settings)
    train_mean = data.side("train").agg(avg("age")).first()[0]
    assert data.preparation.means["age"] == pytest.approx(train_mean)


def test_training_run_beats_majority_baseline_and_is_recorded(
    spark, location, passengers, tmp_path
):
    lines_df = read_input(spark, location, "passenger_lines")
    registry = f"{tmp_path}/runs"
    result = train_classifier(lines_df, registry)
    test_pdf = result.predictions.where("split = 'test'").toPandas()
    assert result.accuracy == pytest.approx(
        (test_pdf.survived == test_pdf.prediction).mean()
    )
    assert accuracy_gain_over_baseline(test_pdf.survived, test_pdf.prediction) >= 0.1

    train_classifier(lines_df, registry, SMALL_FOREST)
    first_run, second_run = (
        read_run_records(spark, registry).orderBy("started_at").collect()
    )
    assert (first_run.parameters["trees"], second_run.parameters["trees"]) == (
        "100",
        "10",
    )
    assert first_run.metrics["accuracy"] == result.accuracy
    counts = {
        name: count
        for name, count in first_run.metrics.items()
        if name.startswith("lines_")
    }
    rejected_count = read_table(
        spark, f"{registry}/{first_run.run_id}/rejected"
    ).count()
    assert sum(counts.values()) == lines_df.count()
    assert (
        counts["lines_typed"] + counts["lines_skipped"] + rejected_count
        == lines_df.count()
    )

    score_with_saved_model(first_run.model_location, passengers, f"{tmp_path}/scores")
    scored_pdf = (
        read_table(spark, f"{tmp_path}/scores")
        .join(passengers, "passenger_id")
        .toPandas()
    )
    assert len(scored_pdf) == passengers.count()
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    labelled_pdf = scored_pdf.dropna(subset="survived")
    assert (
        accuracy_gain_over_baseline(labelled_pdf.survived, labelled_pdf.prediction)
        >= 0.1
    )


def test_reloaded_model_produces_same_scores(spark, passengers, tmp_path):
    model = fit_forest(
        TrainingData.of(passengers, PASSENGER_FEATURE_SPEC, SMALL_FOREST), SMALL_FOREST
    )
    model.save(f"{tmp_path}/model")
    edge_cases = [
        {"passenger_id": -1},
        {"passenger_id": -2, "age": math.nan, "embarked": "unseen"},
    ]
    source_df = passengers.union(frame(spark, "passengers", edge_cases))
    score_with_saved_model(f"{tmp_path}/model", source_df, f"{tmp_path}/scores")
    reloaded_scores = rows_of(read_table(spark, f"{tmp_path}/scores"))
    assert reloaded_scores == rows_of(
        score(model, source_df), "passenger_id", "probability", "prediction"
    )
    assert reloaded_scores[0][1:] == reloaded_scores[1][1:]


def test_training_accepts_single_class_but_rejects_empty_input(passengers):
    negatives_df = passengers.where("survived = 0")
    model = fit_forest(
        TrainingData.of(negatives_df, PASSENGER_FEATURE_SPEC, SMALL_FOREST),
        SMALL_FOREST,
    )
    assert rows_of(score(model, passengers).select("probability").distinct()) == [
        (0.0,)
    ]
    with pytest.raises(ValueError, match="no labelled training rows"):
        fit_forest(
            TrainingData.of(passengers.limit(0), PASSENGER_FEATURE_SPEC, SMALL_FOREST)
        )


def test_training_handles_infinite_values(spark, passengers):
    inf_rows = [{"passenger_id": -n, "survived": 1, "fare": math.inf} for n in range(5)]
    source_df = passengers.union(frame(spark, "passengers", inf_rows))
    model = fit_forest(
        TrainingData.of(source_df, PASSENGER_FEATURE_SPEC, SMALL_FOREST), SMALL_FOREST
    )
    assert (
        score(model, source_df).where("probability BETWEEN 0 AND 1").count()
        == source_df.count()
    )


def test_feature_importance_ranks_sex_above_embarked(spark, location):
    importance_pdf = queries.classifier_feature_importance(spark, location).toPandas()
    by_prefix = importance_pdf.groupby(
        importance_pdf.feature.str.split("_").str[0]
    ).importance.sum()
    assert importance_pdf.importance.sum() == pytest.approx(1)
    assert importance_pdf.sort_values(
        "importance_rank"
    ).importance.is_monotonic_decreasing
    assert by_prefix["sex"] >= 0.15 and by_prefix["sex"] > by_prefix["embarked"]


def test_step_queries_report_forest_that_beats_baseline(spark, location):
    assert (
        steps.forest_trees(spark, location).where("depth > 1 AND nodes > 3").count()
        == 100
    )
    held_out_pdf = steps.held_out_predictions(spark, location).toPandas()
    assert (
        accuracy_gain_over_baseline(held_out_pdf.survived, held_out_pdf.prediction)
        >= 0.1
    )
    record = steps.training_record(spark, location).first()
    assert record.n_trees == 100 and record.accuracy > 0.65


def test_tuning_refits_and_tests_only_the_best_depth(spark, passengers, tmp_path):
    report_df = tune_depth(
        passengers, PASSENGER_FEATURE_SPEC, str(tmp_path), (0, 4), settings=SMALL_FOREST
    )
    report_pdf = report_df.toPandas()
    train_count = (
        TrainingData.of(passengers, PASSENGER_FEATURE_SPEC, SMALL_FOREST)
        .side("train")
        .count()
    )
    for depth, trials in report_pdf.groupby("max_depth"):
        assert (
            trials.fold.tolist() == [1, 2, 3] and trials.fold_rows.sum() == train_count
        )
        assert trials.fold_rows.max() - trials.fold_rows.min() <= 1
        assert trials.mean_accuracy.tolist() == pytest.approx(
            [trials.accuracy.mean()] * 3
        )
        assert set(trials.is_best) == set(trials.test_accuracy.notna()) == {depth == 4}
    assert report_pdf.test_accuracy.max() > 0.65

    runs_df = read_run_records(spark, str(tmp_path))
    model_paths = dict(rows_of(runs_df, "parameters.max_depth", "model_location"))
    assert (
        model_paths["0"] is None
        and PipelineModel.load(model_paths["4"]).stages[-1].getMaxDepth() == 4
    )


def test_tuning_fits_once_per_fold_at_max_depth(passengers, tmp_path, monkeypatch):
    original_fit = RandomForestClassifier.fit
    fitted_depths = []

    def spy_fit(classifier, df):
        fitted_depths.append(classifier.getMaxDepth())
        return original_fit(classifier, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    report_df = tune_depth(
        passengers, PASSENGER_FEATURE_SPEC, str(tmp_path), (1, 3), settings=SMALL_FOREST
    )
    assert report_df.count() == 6 and fitted_depths == [
        3,
        3,
        3,
        report_df.where("is_best").first().max_depth,
    ]


def test_fit_forests_matches_individually_fitted_forests(passengers):
    data = TrainingData.of(passengers, PASSENGER_FEATURE_SPEC, SMALL_FOREST)
    models_by_depth = fit_forests(data, (0, 2, 5, 9), SMALL_FOREST)
    for depth in (0, 2, 5):
        models = models_by_depth[depth], fit_forest(
            data, replace(SMALL_FOREST, max_depth=depth)
        )
        truncated, reference = (model.stages[-1] for model in models)
        assert (
            truncated.getMaxDepth() == depth
            and truncated.totalNumNodes == reference.totalNumNodes
        )
        assert rows_of(score(models[0], passengers)) == rows_of(
            score(models[1], passengers)
        )


def test_encodes_high_cardinality_categories(spark):
    rows = [
        {
            "passenger_id": n,
            "survived": n % 2,
            "sex": f"s{n}",
            "embarked": f"e{n}",
            "age": n % 2,
        }
        for n in range(5_050)
    ]
    source_df = frame(spark, "passengers", rows)
    features_pdf = (
        build_feature_table(source_df, PASSENGER_FEATURE_SPEC)
        .where("passenger_id = 6")
        .toPandas()
    )
    assert len(features_pdf) == 10_105
    assert sorted(features_pdf.feature[features_pdf.value == 1]) == [
        "embarked_e6",
        "sex_s6",
    ]

    settings = replace(SMALL_FOREST, test_share=0.95)
    model = fit_forest(
        TrainingData.of(source_df, PASSENGER_FEATURE_SPEC, settings), settings
    )
    assert model.stages[-1].numFeatures == 10_105
    assert score(model, source_df).where("probability BETWEEN 0 AND 1").count() == len(
        rows
    )


def test_categories_over_limit_use_feature_hashing(spark):
    source_df = frame(spark, "passengers", [{"sex": value} for value in "aaabbcd"])
    preparation = Preparation.learn(source_df, categorical=["sex"], named=2)
    assert preparation.names == ["sex_a", "sex_b", "hashed_0", "hashed_1"]
    encoded = PipelineModel(preparation.stages()).transform(source_df).collect()
    assert {row.sex: sum(row.features) for row in encoded} == {
        "a": 2,
        "b": 2,
        "c": 1,
        "d": 1,
    }


def test_train_from_folder_preserves_all_records(spark, tmp_path):
    records = [
        f'{n},{n % 2},3,"Doe,\n""J""",{"fm"[n % 2]},,0,0,007,7.5,"",S'
        for n in range(40)
    ]
    (tmp_path / "test.csv").write_text("not,read")
    with pytest.raises(FileNotFoundError, match="train.csv"):
        train_from_folder(spark, str(tmp_path), f"{tmp_path}/runs")
    unlabelled = "99" + "," * 11
    (tmp_path / "train.csv").write_text(
        "\n".join([",".join(CSV_HEADER), *records, unlabelled])
    )
    result = train_from_folder(spark, str(tmp_path), f"{tmp_path}/runs", SMALL_FOREST)
    first, *_, last = rows = rows_of(result.predictions)
    assert first[:12] == (0, 0, 3, 'Doe,\n"J"', "f", None, 0, 0, "007", 7.5, None, "S")
    assert last == (99, *[None] * 13) and len(rows) == 41 and result.accuracy == 1
    assert (
        read_run_records(spark, f"{tmp_path}/runs").first().model_location
        == result.model_location
    )


def test_named_model_queries_with_default_settings(spark, location, passengers):
    query_fns = [
        queries.classifier_training_run,
        queries.saved_model_scoring,
        queries.passenger_split,
    ]
    tasks = [
        lambda query=query: query(spark, location).toPandas() for query in query_fns
    ]
    run_pdf, scored_pdf, split_pdf = run_in_parallel(spark, tasks)
    test_pdf = run_pdf[run_pdf.split == "test"]
    assert set(run_pdf.n_trees) == {100}
    assert set(run_pdf.accuracy) == {(test_pdf.survived == test_pdf.prediction).mean()}
    assert accuracy_gain_over_baseline(test_pdf.survived, test_pdf.prediction) >= 0.1

    assert len(scored_pdf) == passengers.count()
    labelled_pdf = scored_pdf.merge(split_pdf)
    assert (
        accuracy_gain_over_baseline(labelled_pdf.survived, labelled_pdf.prediction)
        >= 0.1
    )

    tuning_pdf = queries.classifier_tuning(spark, location).toPandas()
    positive_rate = split_pdf[split_pdf.split == "test"].survived.mean()
    assert (
        tuning_pdf.max_depth.tolist() == [4, 4, 4, 8, 8, 8, 12, 12, 12]
        and tuning_pdf.is_best.sum() == 3
    )
    assert tuning_pdf.test_accuracy.max() >= max(positive_rate, 1 - positive_rate) + 0.1
