"""Named queries that expose each step of the classifier pipeline for debugging a training run."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from viewmill.ml.features import Preparation
from viewmill.ml.forest import (
    DEFAULT_FOREST_SETTINGS,
    TrainingData,
    accuracy,
    fit_forest,
    score,
    with_split,
)
from viewmill.ml.passengers import PASSENGER_FEATURE_SPEC, train_classifier
from viewmill.ml.runs import read_run_records
from viewmill.operators.frames import with_column_computed_once, create_literal_df
from viewmill.sources.inputs import read_input
from viewmill.sources.scratch import create_scratch_folder


def anonymised_passengers(spark: SparkSession, location: str) -> DataFrame:
    """Drop the columns that identify a passenger, keeping the label and raw features."""
    passengers_df = read_input(spark, location, "passengers")
    return passengers_df.drop("passenger_id", "full_name", "ticket", "cabin")


def category_indicators(spark: SparkSession, location: str) -> DataFrame:
    """One-hot encode the categorical features of each labelled row."""
    labelled_df = _read_labelled_passengers(spark, location)
    preparation = Preparation.learn(
        labelled_df, categorical=PASSENGER_FEATURE_SPEC.categorical
    )
    feature_array = vector_to_array(col("features"))
    encoded_df = with_column_computed_once(
        PipelineModel(preparation.stages()).transform(labelled_df),
        "values",
        feature_array,
    )
    indicator_exprs = [f"values[{index}]" for index in range(len(preparation.names))]
    return encoded_df.selectExpr(PASSENGER_FEATURE_SPEC.key, *indicator_exprs).toDF(
        PASSENGER_FEATURE_SPEC.key, *preparation.names
    )


def filled_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Return each labelled row's numeric features, imputing missing values with the column mean."""
    labelled_df = _read_labelled_passengers(spark, location)
    imputed_df = labelled_df.withColumns(
        Preparation.learn(labelled_df, PASSENGER_FEATURE_SPEC.numeric).numbers()
    )
    return imputed_df.select(
        PASSENGER_FEATURE_SPEC.key, *PASSENGER_FEATURE_SPEC.numeric
    )


def feature_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Return each labelled row's label and its assembled feature vector as an array."""
    data = _load_training_data(spark, location)
    assembled_df = PipelineModel(data.preparation.stages()).transform(data.rows)
    feature_array = vector_to_array(col("features")).alias("features")
    return assembled_df.select(
        PASSENGER_FEATURE_SPEC.key, PASSENGER_FEATURE_SPEC.label, feature_array
    )


def split_balance(spark: SparkSession, location: str) -> DataFrame:
    """Count rows by split and label to show the class balance."""
    grouped = _read_labelled_passengers(spark, location).groupBy(
        "split", PASSENGER_FEATURE_SPEC.label
    )
    return grouped.agg(count("*").alias("n_rows"))


def rule_accuracy(spark: SparkSession, location: str) -> DataFrame:
    """Compute the accuracy per split of a baseline that predicts from sex alone."""
    baseline_prediction = col("sex").eqNullSafe("female").cast("int")
    grouped = (
        _read_labelled_passengers(spark, location)
        .withColumn("prediction", baseline_prediction)
        .groupBy("split")
    )
    return grouped.agg(accuracy(PASSENGER_FEATURE_SPEC.label).alias("accuracy"))


def forest_trees(spark: SparkSession, location: str) -> DataFrame:
    """Fit the random forest and return each tree's depth and node count."""
    trees = fit_forest(_load_training_data(spark, location)).stages[-1].trees
    tree_stats = [
        (tree_no, tree.depth, tree.numNodes)
        for tree_no, tree in enumerate(trees, start=1)
    ]
    return create_literal_df(spark, tree_stats, "tree_no int, depth int, nodes int")


def held_out_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Fit the random forest and score the test split."""
    data = _load_training_data(spark, location)
    scored_df = score(fit_forest(data), data.side("test"))
    return scored_df.select(
        PASSENGER_FEATURE_SPEC.key,
        PASSENGER_FEATURE_SPEC.label,
        "probability",
        "prediction",
    )


def training_record(spark: SparkSession, location: str) -> DataFrame:
    """Train from the raw CSV and read the key parameters and metrics from the run record."""
    registry = create_scratch_folder(spark, "runs")
    train_classifier(read_input(spark, location, "passenger_lines"), registry)
    return read_run_records(spark, registry).select(
        "job",
        col("parameters.trees").cast("int").alias("n_trees"),
        col("metrics.lines_typed").cast("long").alias("n_rows"),
        col("metrics.accuracy").alias("accuracy"),
    )


def _read_labelled_passengers(spark: SparkSession, location: str) -> DataFrame:
    return with_split(read_input(spark, location, "passengers"), PASSENGER_FEATURE_SPEC)


def _load_training_data(spark: SparkSession, location: str) -> TrainingData:
    return TrainingData.of(
        read_input(spark, location, "passengers"),
        PASSENGER_FEATURE_SPEC,
        DEFAULT_FOREST_SETTINGS,
    )
