"""Classification and clustering with Spark MLlib. Features are SQL expressions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.runtime import measure


def _feature_array(features: Sequence[str]) -> str:
    return f"array({', '.join(f'coalesce(CAST({feature} AS double), 0)' for feature in features)})"


def train_classifier(
    examples: DataFrame, features: Sequence[str], label: str, folder: str
) -> str | None:
    """Fit a logistic regression, save it under ``folder`` and return its path, or None if either class is missing.

    Identical examples are aggregated into weighted rows first, so training iterations do not scan the full input.
    """
    example_counts = examples.groupBy(
        *to_aliased_columns(
            features=_feature_array(features), label=f"CAST({label} AS double)"
        )
    ).count()
    training_df, stats = measure(
        example_counts, lowest="min(label)", highest="max(label)", examples="sum(count)"
    )
    if stats["lowest"] == stats["highest"]:
        return None
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / stats["examples"], maxIter=40, tol=1e-4
    )
    path = f"{folder}/{uuid.uuid4().hex}"
    estimator.fit(
        training_df.withColumn("features", array_to_vector(F.col("features")))
    ).save(path)
    return path


def predict_probability(
    df: DataFrame, features: Sequence[str], model_path: str | None
) -> DataFrame:
    """Add the positive-class ``probability`` predicted by a saved model, or 0.5 if there is no model."""
    if model_path is None:
        return with_columns(df, probability="0.5D")
    features_df = df.withColumn(
        "features", array_to_vector(F.expr(_feature_array(features)))
    )
    predictions = LogisticRegressionModel.load(model_path).transform(features_df)
    return predictions.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def assign_clusters(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    output_column: str,
    seed: int = 1,
) -> DataFrame:
    """Add each row's k-means cluster id. Features are standardised first; constant features have no effect."""
    aggregations = {
        f"mean_{i}": f"avg({feature})" for i, feature in enumerate(features)
    }
    aggregations |= {
        f"spread_{i}": f"stddev_pop({feature})" for i, feature in enumerate(features)
    }
    df, stats = measure(df, **aggregations)
    standardised = [
        f"({feature} - ({stats[f'mean_{i}']!r}D)) / {stats[f'spread_{i}']!r}D"
        for i, feature in enumerate(features)
        if stats[f"spread_{i}"]
    ]
    if not standardised:
        return with_columns(df, **{output_column: "0"})
    features_df = df.withColumn(
        "features", array_to_vector(F.expr(_feature_array(standardised)))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=30, tol=0.01, predictionCol=output_column
    ).fit(features_df)
    return model.transform(features_df).drop("features")
