"""Quality classifier using a support vector machine with naive Bayes features (NBSVM).

Following Wang and Manning, "Baselines and Bigrams" (2012), each n-gram indicator is scaled by its log-count ratio
between the two classes. The hinge loss is minimised with dual coordinate descent (Hsieh et al., 2008), and
Platt scaling, fitted on cross-validated margins, converts margins to probabilities.

Class counts are aggregated in Spark over all labelled rows. Only the SVM is fitted on a bounded sample.
Scoring takes a single pass with no shuffle.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from pawledger.llm.frames import clean_text, with_struct_fields
from pawledger.llm.ragged import (
    IS_SPACE,
    IS_WORDLIKE,
    RaggedArray,
    byte_mask,
    hash_spans,
    find_byte_runs,
    mix64,
)
from pawledger.llm.workers import Columns, map_batches, map_texts, slice_texts

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS

_NUM_FOLDS = 4
_TOKEN_CLASSES = np.where(IS_SPACE, 0, np.where(IS_WORDLIKE, 1, 2)).astype(np.uint8)
_BYTE_SHAPES = np.where(
    IS_WORDLIKE,
    1 + byte_mask(string.ascii_uppercase) + 2 * byte_mask(string.digits),
    np.arange(256),
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model scoring ``sigmoid(weights @ x + bias)``, where ``x`` is the L2-normalised feature ``ratios``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the margin (the input to the sigmoid) for each text's features."""
        dot_products = [
            self.weights.take(row) @ _unit_vector(self.ratios.take(row))
            for row in features
        ]
        return np.array(dot_products, float) + self.bias


def fit_quality_model(
    labelled_df: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    max_example_bytes: int = 2**25,
    cost: float = 1.0,
    smoothing: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on the ``text`` of rows whose ``label_col`` is 0 or 1. No other column is read.

    Log-count ratios use all of those rows. The SVM, with its hinge loss weighted by ``cost``, is trained on a seeded
    sample of at most ``max_examples`` full texts, which exceeds ``max_example_bytes`` by at most one text.

    Rows with a null or any other label are ignored, null texts are treated as empty, and duplicate rows all count.
    With a single class or empty input, every text scores the smoothed proportion of label 1.
    """
    examples_df = labelled_df.filter(col(label_col).isin(0, 1)).select(
        col(label_col).cast("int").alias("label"), "text"
    )
    examples_df = examples_df.withColumn("text", clean_text())
    counts = _count_features_by_class(examples_df)
    features, labels = _sample_examples(
        examples_df, max_examples, max_example_bytes, seed
    )
    num_negatives, num_positives = np.bincount(labels, minlength=2)
    if not num_negatives or not num_positives:
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, float(np.log((num_positives + 1) / (num_negatives + 1)))
        )

    def fit_svm(is_held_out: np.ndarray) -> QualityModel:
        train_counts = counts.copy()
        for row, label in zip(compress(features, is_held_out), labels[is_held_out]):
            train_counts[label, row] -= 1
        ratios = log_count_ratios(train_counts, smoothing)
        vectors = [_unit_vector(ratios.take(row)) for row in features]
        weights, bias = dual_coordinate_descent(
            features, vectors, 2 * labels - 1, cost * ~is_held_out, seed
        )
        return QualityModel(ratios, weights.astype(np.float32), bias)

    margins = np.zeros(len(labels))
    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    for is_held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        margins[is_held_out] = fit_svm(is_held_out).margins(
            compress(features, is_held_out)
        )
    slope, intercept = _platt_scaling(margins, labels)
    svm = fit_svm(np.zeros(len(labels), bool))
    return QualityModel(svm.ratios, slope * svm.weights, slope * svm.bias + intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from each row's full text.

    Null and empty texts have no features, so their score depends only on the bias. Rows are scored independently:
    ids may be null or duplicated, identical texts get the same score, and empty input gives empty output.
    Other columns pass through; an existing ``score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        return {
            "score": _sigmoid(
                broadcast_model.value.margins(extract_features(texts).rows())
            )
        }

    return with_struct_fields(
        docs, map_texts(docs.sparkSession, score_batch, "score double")
    )


def extract_features(texts: pa.Array) -> RaggedArray:
    """Return each text's distinct hashed features: token unigrams, token bigrams and token shape bigrams.

    A token is a run of letters and digits, or of other visible characters. Its shape encodes the class of its first
    and last characters and whether it repeats the previous token. Shapes let the model generalise to unseen words.
    """
    text_bytes = RaggedArray.of_utf8(texts)
    starts, ends = find_byte_runs(text_bytes, _TOKEN_CLASSES)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.insert(values, 0, 0)
        shifted[starts.offsets] = 0
        return shifted[:-1]

    tokens = hash_spans(text_bytes.values, starts.values, ends)
    endpoint_shapes = _BYTE_SHAPES.take(
        text_bytes.values[starts.values]
    ) * 256 + _BYTE_SHAPES.take(text_bytes.values[ends - 1])
    shapes = (2 * endpoint_shapes + (tokens == lag(tokens))).view(np.uint64)
    ngrams = [
        tokens,
        mix64(3 * lag(tokens) + tokens),
        mix64((lag(shapes) << 32) + shapes),
    ]
    buckets = np.stack(
        [(ngram >> (64 - FEATURE_BITS)).astype(np.int32) for ngram in ngrams], axis=1
    )
    return RaggedArray(buckets.ravel(), len(ngrams) * starts.offsets).sets()


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute log(frequency in class 1 / frequency in class 0) per feature, given one row of counts per class.

    Smoothing is proportional to class size, so a feature unseen in both classes gets a log ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = (counts + 2 * smoothing * totals / totals.sum()) / totals
    return np.log(frequencies[1] / frequencies[0]).round(6).astype(np.float32)


def dual_coordinate_descent(
    features: Sequence[np.ndarray],
    vectors: Sequence[np.ndarray],
    signs: np.ndarray,
    costs: np.ndarray,
    seed: int = 0,
    tolerance: float = 0.1,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise (|weights|^2 + bias^2) / 2 plus the cost-weighted hinge loss.

    Each step solves exactly for one example's dual variable. Converges when no projected gradient exceeds
    ``tolerance`` during a full pass.
    """
    curvatures = [float(vector @ vector) + 1 for vector in vectors]
    examples = list(zip(features, vectors, signs.tolist(), costs.tolist(), curvatures))
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(seed)
    for _ in range(max_passes):
        max_gradient = 0.0
        for i in rng.permutation(np.flatnonzero(costs)).tolist():
            feature_indices, vector, sign, cost, curvature = examples[i]
            gradient = sign * (float(weights.take(feature_indices) @ vector) + bias) - 1
            dual = min(max(duals[i] - gradient / curvature, 0.0), cost)
            if step := sign * (dual - duals[i]):
                weights[feature_indices] += step * vector
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= tolerance:
            break
    return weights, bias


def _unit_vector(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to the smoothed labels with damped Newton steps and return its slope and intercept."""
    num_negatives, num_positives = np.bincount(labels)
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.stack([margins, np.ones_like(margins)])
    params = np.zeros(2)
    for _ in range(100):
        scores = _sigmoid(params @ inputs)
        hessian = (inputs * scores * (1 - scores)) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (targets - scores))
        params += step / max(1.0, np.abs(step).max())
    # With very few examples, cross-validation can give a non-positive slope. Fall back to the raw SVM margins.
    return (float(params[0]), float(params[1])) if params[0] > 0 else (1.0, 0.0)


def _count_features_by_class(examples_df: DataFrame) -> np.ndarray:
    """Count the examples of each class that contain each feature. Each task emits one row per feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((2, NUM_FEATURES), np.int64)
        for batch in batches:
            for label, class_counts in enumerate(counts):
                for texts in slice_texts(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    np.add.at(class_counts, extract_features(texts).values, 1)
        feature_indices = np.flatnonzero(counts.any(axis=0))
        yield {
            "feature": feature_indices,
            "negatives": counts[0, feature_indices],
            "positives": counts[1, feature_indices],
        }

    partial_counts_df = map_batches(
        examples_df,
        count_partition,
        "feature bigint, negatives bigint, positives bigint",
    )
    feature_indices, *totals = (
        partial_counts_df.groupBy("feature")
        .sum("negatives", "positives")
        .toArrow()
        .columns
    )
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    counts[:, feature_indices.to_numpy()] = [total.to_numpy() for total in totals]
    return counts


def _sample_examples(
    examples_df: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the features and labels of the distinct examples with the lowest hashes. Only the hashes are sorted."""
    hashed_df = examples_df.withColumn("draw", xxhash64(lit(seed), "label", "text"))
    candidates_df = (
        hashed_df.groupBy("draw")
        .agg(F.max(octet_length("text")).alias("bytes"))
        .orderBy("draw")
        .limit(max_examples)
    )
    bytes_before = F.sum("bytes").over(Window.orderBy("draw")) - col("bytes")
    sample_keys_df = candidates_df.withColumn("bytes_before", bytes_before).filter(
        col("bytes_before") < max_bytes
    )
    sampled_df = hashed_df.join(
        broadcast(sample_keys_df), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    features = map_texts(
        examples_df.sparkSession,
        lambda texts: {"row": extract_features(texts).to_lists()},
        "row array<int>",
    )
    sample = with_struct_fields(sampled_df, features).drop("text").toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    return [sample["row"][i].values.to_numpy() for i in order], sample[
        "label"
    ].to_numpy()[order]
