"""Feature preprocessing of numeric and categorical columns for classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, concat_ws, desc, expr

from viewmill.operators.skew import salted_join
from viewmill.session import run_in_parallel
from viewmill.sources.scratch import materialize

MAX_NAMED_INDICATORS = 1 << 18


@dataclass(frozen=True)
class FeatureSpec:
    """The key, binary (0/1) label and feature columns of a table."""

    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def has_label(self) -> Column:
        """Check whether a row has a valid training label. Missing labels are never imputed."""
        return col(self.label).isin(0, 1).eqNullSafe(True)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: numeric column means and the categorical vocabulary.

    Null and NaN numeric values are mean-imputed. Categorical values such as ``embarked_S`` are
    one-hot encoded in a sparse vector, where null or unseen values set no indicator. The model is
    serialized to every task, so the vocabulary is capped at the most frequent values. Above the cap,
    an equal number of ``hashed`` features shared by all values is added to support any cardinality.
    """

    means: Mapping[str, float]
    categorical: Sequence[str]
    indicators: Sequence[str]
    hashed: int

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
        named: int = MAX_NAMED_INDICATORS,
    ) -> "Preparation":
        """Fit the means and vocabulary. The mean defaults to 0 for a column with no values."""

        def get_top_categories() -> list[Row]:
            if not categorical:
                return []
            value_counts = _count_category_values(df, categorical)
            return value_counts.orderBy(desc("count"), "name", "value").take(named + 1)

        top_categories, means = run_in_parallel(
            df.sparkSession, [get_top_categories, lambda: _compute_means(df, numeric)]
        )
        vocabulary = sorted(
            top_categories[:named],
            key=lambda row: (categorical.index(row.name), row.value),
        )
        indicators = list(
            dict.fromkeys(f"{row.name}_{row.value}" for row in vocabulary)
        )
        return cls(
            means, categorical, indicators, named * (len(top_categories) > named)
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in feature vector order."""
        return [
            *self.means,
            *self.indicators,
            *(f"hashed_{index}" for index in range(self.hashed)),
        ]

    def numbers(self) -> dict[str, Column]:
        """Return each numeric feature as a mean-imputed ``double`` column."""
        return {name: expr(self._filled(name)) for name in self.means}

    def stages(self) -> list[Transformer]:
        """Build the pipeline stages that add the ``features`` vector.

        Only built-in Spark stages are used, so a saved model loads without this library. ``Imputer``
        and ``OneHotEncoder`` would reject all-null columns and empty category names, respectively.
        """
        # Vectors cannot contain infinities, so clip them; trees treat very large values the same way.
        clipped_exprs = [
            f"least(greatest({self._filled(name)}, -1e300), 1e300)"
            for name in self.means
        ]
        numeric_cols = [f"_number_{index}" for index in range(len(clipped_exprs))]
        columns, encoders = [
            f"{sql} AS {alias}" for sql, alias in zip(clipped_exprs, numeric_cols)
        ], []
        if self.indicators:
            values_sql = ", ".join(
                f"concat('{name}_', `{name}`)" for name in self.categorical
            )
            columns.append(f"array_compact(array({values_sql})) AS _values")
            encoders += [
                CountVectorizerModel.from_vocabulary(self.indicators, "_values", "_own")
            ]
        if self.hashed:
            encoders += [
                HashingTF(numFeatures=self.hashed, inputCol="_values", outputCol="_any")
            ]
        input_cols = [*numeric_cols, *(encoder.getOutputCol() for encoder in encoders)]
        return [
            SQLTransformer(
                statement=f"SELECT {', '.join(['*', *columns])} FROM __THIS__"
            ),
            *encoders,
            VectorAssembler(inputCols=input_cols, outputCol="features"),
        ]

    def _filled(self, name: str) -> str:
        return f"coalesce({_nan_to_null_sql(name)}, double('{self.means[name]!r}'))"


def build_feature_table(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return preprocessed features of labelled rows in long format, one row per key and ``feature``.

    Category values stay in a DataFrame, so there is no cardinality limit.
    """
    labelled = df.filter(spec.has_label())
    id_cols = [spec.key, spec.label]
    imputed = labelled.withColumns(Preparation.learn(labelled, spec.numeric).numbers())
    numeric_features = imputed.unpivot(id_cols, list(spec.numeric), "feature", "value")

    value_counts = materialize(_count_category_values(labelled, spec.categorical))
    row_categories = labelled.unpivot(id_cols, list(spec.categorical), "name", "own")
    indicators = salted_join(
        row_categories, value_counts, ["name"], fans_out=True
    ).select(*id_cols, concat_ws("_", "name", "value"), expr("double(own <=> value)"))
    return numeric_features.union(indicators).select(
        spec.key, "feature", "value", spec.label
    )


def _nan_to_null_sql(name: str) -> str:
    return f"nanvl(double(`{name}`), NULL)"


def _compute_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    if not columns:
        return {}
    means = df.agg(*[avg(expr(_nan_to_null_sql(name))) for name in columns]).first()
    return {name: mean or 0.0 for name, mean in zip(columns, means)}


def _count_category_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.unpivot([], list(columns), "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
    )
