"""Regularised linear models on sparse categorical features and a few numeric features.

Each example has ``tokens``, an array of categorical features such as ``state=KE``, and ``numbers``,
an array of numeric features at roughly unit scale. Weights have a Gaussian prior, so estimates for
low-volume sellers shrink towards the mean while those for high-volume sellers follow the data.
Tokens are hashed, so none are dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseMatrix, SparseVector, Vector, Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat_ws,
    lit,
    log,
    when,
    zeroifnull,
)

from martwright.functions import ColumnOrName, as_column
from martwright.models.hashing import (
    choose_bucket_count,
    hashed_vector,
    collect_occupied_buckets,
    packed_vector,
)
from martwright.models.training import coalesce_for_training

_OPTIMISER_PARAMS = {"standardization": False, "maxIter": 100, "tol": 1e-3}


def token(name: str, value: ColumnOrName) -> Column:
    """Build a ``name=value`` feature token. Null values form their own category."""
    return concat_ws("=", lit(name), value)


def numbers(*cols: ColumnOrName) -> Column:
    """Build the ``numbers`` column. Features should be centred, because nulls are imputed as 0."""
    values = array(*(zeroifnull(as_column(col).cast("double")) for col in cols))
    return values.alias("numbers", metadata={"size": len(cols)})


def log_ratio(value: ColumnOrName, baseline: float) -> Column:
    """Log-transform ``value`` so that ``baseline`` maps to 0. Negative inputs return null."""
    return when(as_column(value) >= 0, log((as_column(value) + 1) / (baseline + 1)))


def fit_classifier(
    examples: DataFrame, label: str, weight_scale: float
) -> PipelineModel:
    """Fit a binary logistic regression. ``weight_scale`` is the prior's standard deviation."""
    return _fit(LogisticRegression(**_OPTIMISER_PARAMS), examples, label, weight_scale)


def fit_regressor(
    examples: DataFrame, label: str, weight_scale: float
) -> PipelineModel:
    """Fit a ridge regression. ``weight_scale`` is the prior-to-noise standard deviation ratio."""
    return _fit(
        LinearRegression(solver="l-bfgs", **_OPTIMISER_PARAMS),
        examples,
        label,
        weight_scale,
    )


def with_probability(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a classifier's positive-class ``probability``."""
    scored = _score_examples(examples, model)
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def with_prediction(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a regressor's ``prediction``."""
    return _score_examples(examples, model).select(*examples.columns, "prediction")


def _fit(
    estimator: Estimator, examples: DataFrame, label: str, weight_scale: float
) -> PipelineModel:
    # Add an all-zero example for labels 0 and 1 so fitting works on small or single-class data.
    pseudo_examples = examples.sparkSession.range(0, 2, numPartitions=1).select(
        array().cast("array<string>"), array_repeat(lit(0.0), _size(examples)), "id"
    )
    train_df = examples.select(
        "tokens", "numbers", F.col(label).cast("double").alias("label")
    )
    train_df = train_df.union(pseudo_examples)
    row_count = train_df.count()
    train_df = coalesce_for_training(train_df, row_count)
    estimator.setRegParam(1 / (row_count * weight_scale**2))
    # Each iteration sends a dense gradient to the driver. Most buckets are empty and their weights
    # stay at 0, so exclude them from training.
    num_buckets = choose_bucket_count(train_df, "tokens")
    occupied = collect_occupied_buckets(train_df, "tokens", num_buckets)
    features = packed_vector(
        "tokens", num_buckets, occupied, *_numeric_features(train_df)
    )
    model = estimator.fit(train_df.withColumn("features", features))
    # Omit empty buckets from the model too, since loading it fetches every stored weight.
    indices = np.concatenate([occupied, num_buckets + np.arange(_size(train_df))])
    weights = SparseVector(
        num_buckets + _size(train_df), indices, model.coefficients.toArray()
    )
    return PipelineModel([_with_weights(model, weights)])


def _with_weights(model: Model, weights: Vector) -> Model:
    """Copy a linear model with new coefficients, which only its JVM constructor can set."""
    class_name = model._java_obj.getClass().getName()
    args = weights, model.intercept
    if isinstance(model, LogisticRegressionModel) and isinstance(weights, SparseVector):
        # A classifier's weights stay sparse only when passed as a single-row matrix.
        row_ptrs = [0, len(weights.indices)]
        matrix = SparseMatrix(
            1, weights.size, row_ptrs, weights.indices, weights.values, True
        )
        args = matrix, model.interceptVector, model.numClasses, False
    java_model = model._new_java_obj(class_name, model.uid, *args)
    return type(model)(java_model).copy(model.extractParamMap())


def _score_examples(examples: DataFrame, model: PipelineModel) -> DataFrame:
    *preprocessors, predictor = model.stages
    features = hashed_vector(
        "tokens", predictor.numFeatures - _size(examples), *_numeric_features(examples)
    )
    # Dense weights allow lookup by index; sparse weights would be scanned for every row.
    dense_model = _with_weights(
        predictor, Vectors.dense(predictor.coefficients.toArray())
    )
    return PipelineModel([*preprocessors, dense_model]).transform(
        examples.withColumn("features", features)
    )


def _size(examples: DataFrame) -> int:
    return examples.schema["numbers"].metadata["size"]


def _numeric_features(examples: DataFrame) -> list[Column]:
    return [F.col("numbers")[i] for i in range(_size(examples))]
