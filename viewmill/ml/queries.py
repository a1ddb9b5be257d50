"""Named ML queries. Run records, models and tables are written to a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewmill.functions.dates import days_before
from viewmill.ml import attribution, forest, passengers, propensity, segments
from viewmill.ml.features import build_feature_table
from viewmill.ml.forest import DEFAULT_FOREST_SETTINGS, TrainingData
from viewmill.ml.passengers import PASSENGER_FEATURE_SPEC
from viewmill.ml.recommendations import recommend_shows
from viewmill.ml.tuning import tune_depth
from viewmill.plans.consent.queries import latest_consent
from viewmill.settings import REPORT_DATE
from viewmill.sources.inputs import read_input, read_inputs
from viewmill.sources.scratch import create_scratch_folder
from viewmill.sources.tables import read_table, replace_table


def passenger_csv_load(spark: SparkSession, location: str) -> DataFrame:
    """Parse the raw training CSV into typed rows and quarantine malformed lines."""
    lines_df = read_input(spark, location, "passenger_lines")
    return passengers.load_csv(
        lines_df, f"{create_scratch_folder(spark, 'csv-load')}/quarantine"
    ).rows


def passenger_features(spark: SparkSession, location: str) -> DataFrame:
    """Build the classifier's imputed numeric and one-hot encoded categorical features."""
    return build_feature_table(
        read_input(spark, location, "passengers"), PASSENGER_FEATURE_SPEC
    )


def passenger_split(spark: SparkSession, location: str) -> DataFrame:
    """Assign labelled rows to an 80/20 train/test split that is deterministic across clusters."""
    split_df = forest.with_split(
        read_input(spark, location, "passengers"), PASSENGER_FEATURE_SPEC
    )
    return split_df.select(
        PASSENGER_FEATURE_SPEC.key, PASSENGER_FEATURE_SPEC.label, "split"
    )


def classifier_training_run(spark: SparkSession, location: str) -> DataFrame:
    """Train and log a random forest from the raw CSV; return predictions and test accuracy."""
    result = _train_from_csv(spark, location)
    return result.predictions.withColumns(
        {
            "n_trees": lit(DEFAULT_FOREST_SETTINGS.trees),
            "accuracy": lit(result.accuracy).cast("double"),
        }
    )


def saved_model_scoring(
    spark: SparkSession, location: str, model_location: str | None = None
) -> DataFrame:
    """Score the passengers table with a saved model, training one first if none is given."""
    model_location = model_location or _train_from_csv(spark, location).model_location
    table_path = f"{create_scratch_folder(spark, 'scoring')}/scores"
    passengers_df = read_input(spark, location, "passengers")
    passengers.score_with_saved_model(model_location, passengers_df, table_path)
    return read_table(spark, table_path)


def classifier_feature_importance(spark: SparkSession, location: str) -> DataFrame:
    """Return the feature importances of a random forest trained on the passengers table."""
    data = TrainingData.of(
        read_input(spark, location, "passengers"),
        PASSENGER_FEATURE_SPEC,
        DEFAULT_FOREST_SETTINGS,
    )
    return forest.compute_feature_importance(forest.fit_forest(data), data)


def classifier_tuning(spark: SparkSession, location: str) -> DataFrame:
    """Tune the forest's maximum depth by cross-validation and evaluate it on the test split."""
    passengers_df = read_input(spark, location, "passengers")
    return tune_depth(
        passengers_df, PASSENGER_FEATURE_SPEC, create_scratch_folder(spark, "runs")
    )


def viewer_lapse_model(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict each recent viewer's lapse probability for the ``horizon_days`` through ``as_of``."""
    views_df = read_input(spark, location, "video_views")
    cut_off = days_before(as_of, horizon_days)
    registry = create_scratch_folder(spark, "runs")
    return propensity.train_lapse_model(
        views_df, cut_off, registry, horizon_days=horizon_days
    ).scores


def lookalike_audience(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Identify consenting users whose earlier viewing resembles that of heavy viewers."""
    views_df = read_input(spark, location, "video_views")
    return propensity.build_lookalike_audience(
        views_df, latest_consent(spark, location), as_of
    )


def viewer_segments(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster viewers into six segments by their genre and live viewing shares."""
    views_df, genres_df = read_inputs(spark, location, "video_views", "asset_genres")
    return segments.segment_viewers(segments.taste_shares(views_df, genres_df, as_of))


def show_recommendations(
    spark: SparkSession,
    location: str,
    as_of: date = days_before(REPORT_DATE, 14),
    top: int = 10,
) -> DataFrame:
    """Recommend unwatched shows to each viewer, based on viewing history through ``as_of``."""
    table_path = f"{create_scratch_folder(spark, 'recommendations')}/shows"
    views_df, assets_df = read_inputs(spark, location, "video_views", "assets")
    replace_table(recommend_shows(views_df, assets_df, as_of, top), table_path)
    return read_table(spark, table_path)


def shared_device_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Attribute each anonymous event on a shared device to the most likely account."""
    return attribution.attribute_anonymous_events(
        read_input(spark, location, "tracker_views")
    )


def _train_from_csv(spark: SparkSession, location: str) -> passengers.TrainingResult:
    lines_df = read_input(spark, location, "passenger_lines")
    return passengers.train_classifier(lines_df, create_scratch_folder(spark, "runs"))
