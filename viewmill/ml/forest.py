"""Random forest training, scoring and evaluation, including feature preprocessing."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, get, lit, regexp_replace

from viewmill.functions.sampling import SEED, TEST_FRACTION, assign_split
from viewmill.ml.features import MAX_NAMED_INDICATORS, Preparation, FeatureSpec
from viewmill.sources.scratch import create_scratch_folder, scratch_scope

# Each partition shuffles statistics for every node being split, so keep the partition count low.
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training settings.

    By default, preprocessing is fitted on all labelled rows, without using their labels. Set
    ``prepare_on_train`` to fit it on the training split only. ``named_indicators`` is the number of
    category values that get a dedicated one-hot indicator; see :class:`Preparation`.
    """

    trees: int = 100
    max_depth: int = 8
    seed: int = SEED
    test_share: float = TEST_FRACTION
    prepare_on_train: bool = False
    named_indicators: int = MAX_NAMED_INDICATORS


DEFAULT_FOREST_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class TrainingData:
    """Labelled rows with a ``split`` column, and their fitted feature preprocessing."""

    rows: DataFrame
    layout: FeatureSpec
    preparation: Preparation

    @classmethod
    def of(
        cls, df: DataFrame, spec: FeatureSpec, settings: ForestSettings
    ) -> "TrainingData":
        """Filter to labelled rows, split them by key, and fit the feature preprocessing."""
        df = with_split(df, spec, settings)
        fit_df = df.filter(col("split") == "train") if settings.prepare_on_train else df
        feature_args = spec.numeric, spec.categorical, settings.named_indicators
        return cls(df, spec, Preparation.learn(fit_df, *feature_args))

    def side(self, split: str) -> DataFrame:
        """Return the rows in the ``'train'`` or ``'test'`` split."""
        return self.rows.filter(col("split") == split)


def with_split(
    df: DataFrame, spec: FeatureSpec, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Filter to labelled rows and add ``split``. Rows with the same key get the same split."""
    split = assign_split(spec.key, settings.test_share, settings.seed)
    return df.filter(spec.has_label()).withColumn("split", split)


def fit_forest(
    data: TrainingData, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> PipelineModel:
    """Fit a random forest on the training split. The returned pipeline includes preprocessing.

    Spark draws bootstrap samples per partition, so the rows are first repartitioned and sorted by
    all columns. This makes training deterministic across clusters and task retries.
    """
    train_df = data.side("train")
    row_count = train_df.count()
    if row_count == 0:
        raise ValueError("there are no labelled training rows")
    num_partitions = max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION)
    sorted_df = train_df.repartition(
        num_partitions, *train_df.columns
    ).sortWithinPartitions(*train_df.columns)
    stages = data.preparation.stages()
    classifier = RandomForestClassifier(
        labelCol=data.layout.label,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
    )
    return PipelineModel(
        [*stages, classifier.fit(PipelineModel(stages).transform(sorted_df))]
    )


def fit_forests(
    data: TrainingData,
    depths: Sequence[int],
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> dict[int, PipelineModel]:
    """Return a model per maximum depth by fitting the deepest forest once and truncating it.

    Trees grow level by level, so a shallower forest is the top levels of a deeper one. Each model
    matches the result of :func:`fit_forest`, unless there are so many features that Spark needs
    several passes for one level. In that case, nodes sample different random feature subsets.
    """
    spark = data.rows.sparkSession
    max_depth = max(depths)
    models = {max_depth: fit_forest(data, replace(settings, max_depth=max_depth))}
    *stages, forest = models[max_depth].stages
    if shallower_depths := set(depths) - {max_depth}:
        with scratch_scope():
            forest.save(model_path := f"{create_scratch_folder(spark, 'forest')}/model")
            for depth in shallower_depths:
                models[depth] = PipelineModel(
                    [*stages, _load_truncated_forest(spark, model_path, depth)]
                )
    return models


def _load_truncated_forest(
    spark: SparkSession, model_path: str, depth: int
) -> RandomForestClassificationModel:
    """Load a forest truncated to ``depth``, merging same-prediction sibling leaves as in training."""

    # Nested so that it is pickled by value and executors do not need the package installed.
    def truncate_tree(tree: pa.Table) -> pa.Table:
        nodes = tree["nodeData"].combine_chunks().sort(by="id")

        def build_subtree(old_id: int, new_id: int, remaining_depth: int) -> list[dict]:
            node = {**nodes[old_id].as_py(), "id": new_id}
            if remaining_depth and node["leftChild"] >= 0:
                left = build_subtree(node["leftChild"], new_id + 1, remaining_depth - 1)
                right = build_subtree(
                    node["rightChild"], new_id + 1 + len(left), remaining_depth - 1
                )
                if (
                    len(left + right) > 2
                    or left[0]["prediction"] != right[0]["prediction"]
                ):
                    children = {
                        "leftChild": left[0]["id"],
                        "rightChild": right[0]["id"],
                    }
                    return [{**node, **children}, *left, *right]
            return [{**node, "leftChild": -1, "rightChild": -1}]

        truncated_nodes = pa.array(build_subtree(0, 0, depth), nodes.type)
        return pa.table(
            {
                "treeID": tree["treeID"][: len(truncated_nodes)],
                "nodeData": truncated_nodes,
            }
        )

    output_path = create_scratch_folder(spark, "forest")
    nodes_df = spark.read.parquet(f"{model_path}/data")
    nodes_df.groupBy("treeID").applyInArrow(
        truncate_tree, nodes_df.schema
    ).write.parquet(f"{output_path}/data")
    updated_metadata = regexp_replace("value", r'"maxDepth":\d+', f'"maxDepth":{depth}')
    spark.read.text(f"{model_path}/metadata").select(updated_metadata).write.text(
        f"{output_path}/metadata"
    )
    spark.read.parquet(f"{model_path}/treesMetadata").write.parquet(
        f"{output_path}/treesMetadata"
    )
    return RandomForestClassificationModel.load(output_path)


def positive_class_probability(probability_col: str = "probability") -> Column:
    """Extract the class 1 probability from a vector, or 0 if that class was absent in training."""
    return coalesce(get(vector_to_array(col(probability_col)), 1), lit(0.0))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the class 1 ``probability`` and a ``prediction`` that is 1 when it exceeds 0.5."""
    probability = positive_class_probability()
    scored_df = model.transform(df).select(
        *df.columns, probability.alias("probability")
    )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def accuracy(label_col: str) -> Column:
    """Return an aggregate expression for the accuracy of ``prediction``; null for empty input."""
    return avg((col("prediction") == col(label_col)).cast("double"))


def compute_accuracy(
    model: PipelineModel, df: DataFrame, label_col: str
) -> float | None:
    """Return the fraction of rows that the model classifies correctly."""
    return score(model, df).agg(accuracy(label_col)).first()[0]


def compute_feature_importance(model: PipelineModel, data: TrainingData) -> DataFrame:
    """Return each feature's normalised impurity-based importance and its 1-based rank."""
    importances = zip(
        data.preparation.names, model.stages[-1].featureImportances.toArray().tolist()
    )
    names, importances = zip(*sorted(importances, key=lambda pair: (-pair[1], pair[0])))
    ranks = pa.array(range(1, len(names) + 1), pa.int32())
    importance_table = pa.table(
        {"feature": names, "importance": importances, "importance_rank": ranks}
    )
    return data.rows.sparkSession.createDataFrame(importance_table)
