"""Passenger classifier jobs: CSV ingestion, training, and batch scoring with a saved model."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from viewmill.ml.features import FeatureSpec
from viewmill.ml.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    TrainingData,
    accuracy,
    fit_forest,
    score,
)
from viewmill.ml.runs import TrainingRun
from viewmill.operators.frames import union_by_name
from viewmill.session import run_in_parallel
from viewmill.sources import filesystem
from viewmill.sources.csv_text import SKIPPED, TYPED, parse_lines, read_csv_file
from viewmill.sources.schemas import INPUT_SCHEMAS
from viewmill.sources.scratch import materialize
from viewmill.sources.tables import replace_table

PASSENGER_FEATURE_SPEC = FeatureSpec(
    key="passenger_id",
    label="survived",
    numeric=("pclass", "age", "sibsp", "parch", "fare"),
    categorical=("sex", "embarked"),
)

# Training CSV column names, in schema order, and the prefix that identifies the header line.
CSV_HEADER = tuple(
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked".split(
        ","
    )
)
HEADER_PREFIX = "PassengerId,"
TRAINING_FILE = "train.csv"


@dataclass(frozen=True)
class CsvLoadResult:
    """Parsed CSV rows and line counts by parse status."""

    rows: DataFrame
    line_counts: dict[str, int]


@dataclass(frozen=True)
class TrainingResult:
    """Training run output. ``accuracy`` is the test accuracy, or ``None`` for an empty test set."""

    predictions: DataFrame
    accuracy: float | None
    model_location: str


def load_csv(
    lines_df: DataFrame, quarantine_path: str, require_label: bool = False
) -> CsvLoadResult:
    """Parse the training CSV lines and overwrite ``quarantine_path`` with the rejected ones."""
    parsed_df = parse_lines(lines_df, INPUT_SCHEMAS["passengers"], HEADER_PREFIX)
    status = col("status")
    if require_label:
        is_unlabelled = (status == TYPED) & ~PASSENGER_FEATURE_SPEC.has_label()
        parsed_df = parsed_df.withColumn(
            "status", when(is_unlabelled, "no_label").otherwise(status)
        )
    parsed_df = materialize(parsed_df)
    rejected_df = parsed_df.filter(~status.isin(TYPED, SKIPPED))
    replace_table(
        rejected_df.select("line_no", "csv_line", status.alias("reason")),
        quarantine_path,
    )
    line_counts = dict(parsed_df.groupBy(status).count().collect())
    return CsvLoadResult(
        parsed_df.filter(status == TYPED).drop("csv_line", "status"), line_counts
    )


def train_classifier(
    lines_df: DataFrame,
    registry: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> TrainingResult:
    """Train a random forest on raw CSV lines and log it as a new run in ``registry``.

    The run stores the rejected lines, the model with its preprocessing stages, and a record of the
    settings, test accuracy and line counts by status.
    """
    run = TrainingRun(lines_df.sparkSession, registry, "train_classifier")
    load_result = load_csv(lines_df, f"{run.folder}/rejected", require_label=True)
    metrics = {
        f"lines_{status}": count for status, count in load_result.line_counts.items()
    }
    return _train(
        run,
        load_result.rows,
        ["line_no", PASSENGER_FEATURE_SPEC.key, PASSENGER_FEATURE_SPEC.label],
        settings,
        metrics,
    )


def train_from_folder(
    spark: SparkSession,
    data_dir: str,
    registry: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> TrainingResult:
    """Train a random forest as a new run on ``train.csv``, a standard CSV file in ``data_dir``.

    Other files are ignored. The predictions include every input row and column; ``split`` and
    ``prediction`` are null for rows without a valid label.
    """
    path = f"{data_dir}/{TRAINING_FILE}"
    schema = StructType.fromDDL(INPUT_SCHEMAS["passengers"])
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{data_dir} holds no {TRAINING_FILE}")
    column_types = {name: field.dataType for name, field in zip(CSV_HEADER, schema)}
    df = materialize(read_csv_file(spark, path, column_types).toDF(*schema.names))
    result = _train(
        TrainingRun(spark, registry, "train_classifier"), df, df.columns, settings, {}
    )
    all_passengers_df = union_by_name(
        [result.predictions, df.filter(~PASSENGER_FEATURE_SPEC.has_label())]
    )
    return replace(result, predictions=all_passengers_df)


def score_with_saved_model(model_location: str, df: DataFrame, table_path: str) -> None:
    """Score rows with a saved model and overwrite ``table_path``. Labels are not required."""
    features_df = df.select(
        PASSENGER_FEATURE_SPEC.key,
        *PASSENGER_FEATURE_SPEC.numeric,
        *PASSENGER_FEATURE_SPEC.categorical,
    )
    scored_df = score(PipelineModel.load(model_location), features_df)
    replace_table(
        scored_df.select(PASSENGER_FEATURE_SPEC.key, "probability", "prediction"),
        table_path,
    )


def _train(
    run: TrainingRun,
    df: DataFrame,
    output_cols: list[str],
    settings: ForestSettings,
    extra_metrics: dict[str, int],
) -> TrainingResult:
    data = TrainingData.of(df, PASSENGER_FEATURE_SPEC, settings)
    model = fit_forest(data, settings)

    def predict_and_evaluate() -> tuple[DataFrame, float | None]:
        predictions_df = materialize(
            score(model, data.rows).select(*output_cols, "split", "prediction")
        )
        test_df = predictions_df.filter(col("split") == "test")
        return (
            predictions_df,
            test_df.agg(accuracy(PASSENGER_FEATURE_SPEC.label)).first()[0],
        )

    tasks = [predict_and_evaluate, lambda: run.save_model(model)]
    (predictions_df, test_accuracy), model_location = run_in_parallel(run.spark, tasks)
    run.record(
        asdict(settings), {"accuracy": test_accuracy, **extra_metrics}, model_location
    )
    return TrainingResult(predictions_df, test_accuracy, model_location)
