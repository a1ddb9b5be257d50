"""Tuning of a random forest's maximum depth with k-fold cross-validation."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from fractions import Fraction
from functools import partial
from statistics import mean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from viewmill.functions.sampling import hash_to_uniform
from viewmill.ml.features import FeatureSpec
from viewmill.ml.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    TrainingData,
    compute_accuracy,
    fit_forest,
    fit_forests,
    score,
)
from viewmill.ml.runs import TrainingRun
from viewmill.operators.frames import create_literal_df
from viewmill.operators.running import with_row_number
from viewmill.session import run_in_parallel
from viewmill.sources.scratch import materialize

DEPTHS = (4, 8, 12)

_REPORT_SCHEMA = """
    max_depth int, fold int, fold_rows bigint, accuracy double, mean_accuracy double,
    is_best boolean, test_accuracy double
"""


class _Trial(NamedTuple):
    max_depth: int
    fold: int
    fold_rows: int
    accuracy: Fraction


def tune_depth(
    df: DataFrame,
    spec: FeatureSpec,
    registry: str,
    depths: Sequence[int] = DEPTHS,
    num_folds: int = 3,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    parallelism: int = 4,
) -> DataFrame:
    """Cross-validate each depth on the training split, then refit the best and test it once.

    Returns one row per depth and fold. Ties go to the smallest depth. The run in ``registry``
    stores a record per depth and the refitted model. Up to ``parallelism`` folds run concurrently.
    """
    spark = df.sparkSession
    run = TrainingRun(spark, registry, "tune_depth")
    data = TrainingData.of(df, spec, settings)
    cv_data = replace(
        data, rows=_assign_folds(data.side("train"), spec.key, num_folds, settings.seed)
    )
    fold = col("fold")

    def run_fold(validation_fold: int) -> list[_Trial]:
        train_data = replace(cv_data, rows=cv_data.rows.filter(fold != validation_fold))
        models = fit_forests(train_data, depths, settings)
        return [
            evaluate_model(models[depth], depth, validation_fold) for depth in depths
        ]

    def evaluate_model(
        model: PipelineModel, depth: int, validation_fold: int
    ) -> _Trial:
        scored_df = score(model, cv_data.rows.filter(fold == validation_fold))
        is_correct = col("prediction") == col(spec.label)
        row_count, correct_count = scored_df.agg(
            count("*"), count_if(is_correct)
        ).first()
        if row_count == 0:
            raise ValueError(f"there are too few training rows for {num_folds} folds")
        return _Trial(
            depth, validation_fold, row_count, Fraction(correct_count, row_count)
        )

    tasks = [partial(run_fold, index + 1) for index in range(num_folds)]
    trials = sorted(
        trial
        for fold_trials in run_in_parallel(spark, tasks, parallelism)
        for trial in fold_trials
    )
    # Fractions avoid floating-point error, so tied means compare exactly equal.
    mean_accuracies = {
        d: mean(t.accuracy for t in trials if t.max_depth == d) for d in sorted(depths)
    }
    best_depth = max(mean_accuracies, key=mean_accuracies.get)

    model = fit_forest(data, replace(settings, max_depth=best_depth))
    test_accuracies = {
        best_depth: compute_accuracy(model, data.side("test"), spec.label)
    }
    model_locations = {best_depth: run.save_model(model)}
    for depth in mean_accuracies:
        parameters = {**asdict(settings), "max_depth": depth, "folds": num_folds}
        metrics = {
            "mean_accuracy": float(mean_accuracies[depth]),
            "test_accuracy": test_accuracies.get(depth),
        }
        run.record(parameters, metrics, model_locations.get(depth))
    report_rows = [
        (
            depth,
            fold_no,
            row_count,
            float(accuracy),
            float(mean_accuracies[depth]),
            depth == best_depth,
            test_accuracies.get(depth),
        )
        for depth, fold_no, row_count, accuracy in trials
    ]
    return create_literal_df(spark, report_rows, _REPORT_SCHEMA)


def _assign_folds(df: DataFrame, key_col: str, num_folds: int, seed: int) -> DataFrame:
    """Assign folds round-robin in pseudo-random order, so fold sizes differ by at most one row."""
    numbered_df = with_row_number(
        df, [], [hash_to_uniform(key_col, f"fold-{seed}"), key_col], "fold"
    )
    return materialize(numbered_df.withColumn("fold", col("fold") % num_folds + 1))
