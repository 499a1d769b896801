"""MLlib model training on the full dataset, without sampling or binning.

Rows with identical features are first aggregated into one weighted row. This does not change the fit, and the
optimizer's iterations then read the materialized aggregate instead of recomputing the upstream joins.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from pawledger.functions.core import ColumnOrName
from pawledger.session import run_concurrently
from pawledger.storage import materialize

_ESTIMATOR_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": "count",
    "regParam": 1e-3,
    "tol": 1e-4,
}

# Floating-point summation order varies between runs, so predictions are rounded well above that noise.
_PREDICTION_DIGITS = 6

# Default number of buckets for feature hashing. Use several times the number of distinct categories.
NUM_FEATURE_BUCKETS = 2**13


def _materialize_sorted(df: DataFrame) -> DataFrame:
    return materialize(df.sortWithinPartitions(df.columns))


def _fit_and_score(
    estimator: Estimator,
    weighted_df: DataFrame,
    predict_df: DataFrame,
    features: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Fit and score with feature hashing, which needs no vocabulary and accepts null and unseen categories."""
    array_cols = [
        name
        for name, dtype in weighted_df.dtypes
        if name in features and dtype.startswith("array")
    ]
    scalar_cols = [name for name in features if name not in array_cols]
    stages = [
        FeatureHasher(
            inputCols=scalar_cols, outputCol="_plain", numFeatures=num_buckets
        )
    ]
    for name in array_cols:
        stages.append(
            HashingTF(
                inputCol=name, outputCol=f"_{name}_counts", numFeatures=num_buckets
            )
        )
        stages.append(
            Normalizer(inputCol=f"_{name}_counts", outputCol=f"_{name}_shares", p=1)
        )
    stages.append(
        VectorAssembler(
            inputCols=["_plain", *(f"_{name}_shares" for name in array_cols)],
            outputCol="_features",
        )
    )
    encoder = PipelineModel(stages)
    return estimator.fit(encoder.transform(weighted_df)).transform(
        encoder.transform(predict_df)
    )


def predict_probability(
    train_df: DataFrame,
    predict_df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
    num_buckets: int = NUM_FEATURE_BUCKETS,
) -> DataFrame:
    """Add the probability of a boolean ``label`` to ``predict_df``, using logistic regression fit on ``train_df``.

    String features are categorical and hashed into ``num_buckets``. A non-null string array is encoded as the relative
    frequency of each category. Unless both classes occur in training, every row gets the smoothed positive rate.
    """
    numeric_label = col(label).cast("double").alias("_label")
    weighted_df = _materialize_sorted(
        train_df.groupBy(*features, numeric_label).count()
    )
    positive_count, total_count = weighted_df.agg(
        F.sum(col("_label") * col("count")), F.sum("count")
    ).first()
    if not positive_count or positive_count == total_count:
        return predict_df.withColumn(
            output_col, lit(((positive_count or 0) + 1) / ((total_count or 0) + 2))
        )
    scored_df = _fit_and_score(
        LogisticRegression(**_ESTIMATOR_PARAMS),
        weighted_df,
        predict_df,
        features,
        num_buckets,
    )
    probability = vector_to_array(col("probability"))[1]
    return scored_df.select(
        *predict_df.columns, F.round(probability, _PREDICTION_DIGITS).alias(output_col)
    )


def predict_value(
    train_df: DataFrame,
    predict_df: DataFrame,
    features: Sequence[str],
    label: ColumnOrName,
    output_col: str,
    num_buckets: int = NUM_FEATURE_BUCKETS,
) -> DataFrame:
    """Add the predicted numeric ``label`` to ``predict_df``, using ridge regression fit on ``train_df``.

    Predicts 0 if there is no training data. See :func:`predict_probability` for ``features`` and ``num_buckets``.
    """
    weighted_df = _materialize_sorted(
        train_df.groupBy(*features).agg(
            avg(label).alias("_label"), count("*").alias("count")
        )
    )
    min_label, max_label = weighted_df.agg(F.min("_label"), F.max("_label")).first()
    if min_label == max_label:
        return predict_df.withColumn(output_col, lit(min_label or 0.0))
    scored_df = _fit_and_score(
        LinearRegression(**_ESTIMATOR_PARAMS),
        weighted_df,
        predict_df,
        features,
        num_buckets,
    )
    return scored_df.select(
        *predict_df.columns, F.round("prediction", _PREDICTION_DIGITS).alias(output_col)
    )


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    stats = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def assign_clusters(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    output_col: str,
    restarts: int = 3,
) -> DataFrame:
    """Add a k-means cluster id from 0 to ``k - 1``, using non-null numeric features scaled to unit variance.

    Keeps the lowest-cost model of several restarts, since a single initialization can get stuck on an
    outlier. ``df`` is read three times.
    """
    scaled_df = df.withColumn("_point", array(*_standardize_features(df, features)))
    weighted_df = _materialize_sorted(scaled_df.groupBy("_point").count())
    if weighted_df.count() < 2:
        return df.withColumn(output_col, lit(0))

    vector = array_to_vector(col("_point"))
    estimators = [
        KMeans(k=k, seed=seed, weightCol="count", predictionCol=output_col, tol=0.01)
        for seed in range(restarts)
    ]
    fit_tasks = [
        partial(estimator.fit, weighted_df.withColumn("features", vector))
        for estimator in estimators
    ]
    best_model = min(
        run_concurrently(df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled_df.withColumn("features", vector)).select(
        *df.columns, output_col
    )
