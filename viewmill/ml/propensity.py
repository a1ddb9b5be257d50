"""Propensity models based on viewing history: lapse (churn) and heavy-viewer lookalikes."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    when,
)

from viewmill.functions.dates import days_before
from viewmill.functions.sampling import SEED, TEST_FRACTION, assign_split
from viewmill.ml.forest import positive_class_probability
from viewmill.ml.runs import TrainingRun
from viewmill.operators.frames import union_by_name
from viewmill.operators.running import with_row_number
from viewmill.plans.audiences.selection import (
    DEFAULT_HEAVY_VIEWER_RULE,
    HeavyViewing,
    heavy_viewers,
)
from viewmill.plans.consent.messages import AD_DESTINATION
from viewmill.sources.scratch import materialize

FEATURE_WINDOWS = (7, 14, 30, 90)
REGULARISATION = 0.01


@dataclass(frozen=True)
class LapseResult:
    """Lapse scores for all recent viewers, the test AUC, and the saved model's location."""

    scores: DataFrame
    test_auc: float | None
    model_location: str


def build_viewing_features(
    video_views: DataFrame,
    cut_off: date,
    platform: str = DEFAULT_HEAVY_VIEWER_RULE.platform,
) -> DataFrame:
    """Build one feature row per user active in the longest lookback window, as of ``cut_off``.

    ``idle_days`` is the number of days since the last view. The ``log_`` columns are log1p of that
    value and, per window, of active days, views, seconds watched, and seconds on ``platform``.
    """
    seconds = greatest("total_duration_sec", lit(0))
    age_days = datediff(lit(cut_off), "base_date").alias("age")
    daily_df = (
        video_views.filter(col("user_id").isNotNull())
        .filter(
            col("base_date").between(
                days_before(cut_off, max(FEATURE_WINDOWS)), cut_off
            )
        )
        .groupBy("user_id", age_days)
        .agg(
            lit(1).alias("days"),
            count("*").alias("views"),
            F.sum(seconds).alias("seconds"),
            F.sum(when(col("device_platform") == platform, seconds)).alias(
                "platform_seconds"
            ),
        )
    )

    def build_log_feature(measure: str, window_days: int) -> Column:
        total = F.sum(when(col("age") <= window_days, col(measure)))
        return log1p(coalesce(total, lit(0))).alias(f"log_{measure}_{window_days}d")

    measures = ("days", "views", "seconds", "platform_seconds")
    return daily_df.groupBy("user_id").agg(
        F.min("age").alias("idle_days"),
        log1p(F.min("age")).alias("log_idle_days"),
        *[
            build_log_feature(measure, days)
            for measure in measures
            for days in FEATURE_WINDOWS
        ],
    )


def train_lapse_model(
    video_views: DataFrame,
    cut_off: date,
    registry: str,
    recent_days: int = 30,
    horizon_days: int = 14,
) -> LapseResult:
    """Predict each recent viewer's probability of no views for ``horizon_days`` after ``cut_off``.

    The trained model and its test AUC are logged as a new run in ``registry``.
    """
    run = TrainingRun(video_views.sparkSession, registry, "train_lapse_model")
    view_date = col("base_date")
    horizon_views_df = video_views.filter(
        (view_date > cut_off) & (view_date <= cut_off + timedelta(days=horizon_days))
    )
    retained_users_df = horizon_views_df.select(
        "user_id", lit(0).alias("lapsed")
    ).distinct()
    users_df = (
        build_viewing_features(video_views, cut_off)
        .filter(col("idle_days") <= recent_days)
        .join(retained_users_df, "user_id", "left")
        .fillna({"lapsed": 1})
    )
    model, scored_df = _fit_and_score(users_df, "lapsed")
    test_auc = compute_roc_auc(scored_df.filter(col("split") == "test"), "lapsed")

    model_location = run.save_model(model)
    parameters = {
        "cut_off": cut_off,
        "recent_days": recent_days,
        "horizon_days": horizon_days,
        "feature_windows": FEATURE_WINDOWS,
        "regularisation": REGULARISATION,
        "test_share": TEST_FRACTION,
        "seed": SEED,
    }
    run.record(parameters, {"test_auc": test_auc}, model_location)
    return LapseResult(
        scored_df.select("user_id", "lapsed", "split", "score"),
        test_auc,
        model_location,
    )


def build_lookalike_audience(
    video_views: DataFrame,
    consent: DataFrame,
    as_of: date,
    consent_col: str = AD_DESTINATION,
    rule: HeavyViewing = DEFAULT_HEAVY_VIEWER_RULE,
) -> DataFrame:
    """Score users by how closely their earlier viewing resembles that of current heavy viewers.

    Features exclude the heavy-viewer window to avoid label leakage. The top-scoring non-seed users
    with ``consent_col`` set are ``selected``, up to the number of heavy viewers (``is_seed``).
    """
    views_df = video_views.filter(col("user_id").startswith(rule.id_prefix))
    seeds_df = heavy_viewers(views_df, as_of, rule).select(
        "user_id", lit(True).alias("is_seed")
    )
    users_df = (
        build_viewing_features(views_df, days_before(as_of, rule.days), rule.platform)
        .join(seeds_df, "user_id", "left")
        .join(
            consent.select("user_id", col(consent_col).alias("consents")),
            "user_id",
            "left",
        )
        .fillna(False, ["is_seed", "consents"])
    )
    _, scored_df = _fit_and_score(users_df, "is_seed")
    scored_df = scored_df.select("user_id", "is_seed", "consents", "split", "score")

    audience_size = scored_df.filter("is_seed").count()
    is_candidate = col("consents") & ~col("is_seed")
    ranked_df = with_row_number(
        scored_df.filter(is_candidate), [], [-col("score"), "user_id"], "place"
    )
    is_selected = (col("place") <= audience_size).eqNullSafe(True).alias("selected")
    return union_by_name([ranked_df, scored_df.filter(~is_candidate)]).select(
        *scored_df.columns, is_selected
    )


def compute_roc_auc(scored_df: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of ``score``, or ``None`` unless both classes are present."""
    if scored_df.select(label_col).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=label_col
    ).evaluate(scored_df)


def _fit_and_score(
    users_df: DataFrame, label_col: str
) -> tuple[PipelineModel, DataFrame]:
    """Fit a logistic regression on the training split and add a ``score`` for every user."""
    users_df = materialize(
        users_df.withColumns(
            {"split": assign_split("user_id"), "label": col(label_col).cast("double")}
        )
    )
    train_df = users_df.filter(col("split") == "train")
    if train_df.isEmpty():
        raise ValueError("there are no viewers to learn from")
    feature_cols = [name for name in users_df.columns if name.startswith("log_")]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(family="binomial", regParam=REGULARISATION, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    # Round off floating-point noise from task completion order, which would reorder near ties.
    return model, model.transform(users_df).withColumn(
        "score", F.round(positive_class_probability(), 6)
    )
