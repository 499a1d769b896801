"""Schema matching: suggest the column mapping for a new source.

Spark reduces each column to histograms of its values, prefixes, suffixes and lengths, and compares the
new columns' histograms with those of the mapped sources. The result is a small matrix with one score per
column pair, which is combined with name similarity on the driver to select the matches.
"""

from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    posexplode,
    sqrt,
    substring,
    xxhash64,
)

from pawledger.functions.core import quoted
from pawledger.sources.exports import ColumnMaps
from pawledger.storage import materialize

_NAME_WEIGHT = 0.5
_SUBJECT_WEIGHT = 0.3
# Softmax temperature: the score difference that makes one candidate e times as likely as another.
_TEMPERATURE = 0.05

_SUGGESTION_SCHEMA = pa.schema(
    {
        "source_column": pa.string(),
        "suggested_column": pa.string(),
        "confidence": pa.float64(),
    }
)


def _value_features(value: Column) -> list[Column]:
    """Return the full value, its prefix, its suffix and its length in bytes."""
    return [value, substring(value, 1, 3), substring(value, -3, 3), octet_length(value)]


def _feature_histograms(df: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
    """Count occurrences of each hashed feature (``trait``) per column index. The 64-bit hash makes collisions negligible."""
    feature_hashes = [
        xxhash64(lit(index), feature)
        for index, feature in enumerate(_value_features(col("value")))
    ]
    return (
        df.select(posexplode(array(*map(quoted, columns))).alias("column_no", "value"))
        .filter("value <> ''")
        .select("column_no", explode(array(*feature_hashes)).alias("trait"))
        .groupBy("column_no", "trait")
        .agg(F.count("*").cast("double").alias("uses"), lit(side).alias("side"))
    )


def compute_value_similarity(
    new_df: DataFrame,
    columns: Sequence[str],
    known_df: DataFrame,
    targets: Sequence[str],
) -> np.ndarray:
    """Compute the histogram overlap (Bhattacharyya coefficient) between each new column and each target column."""
    histograms = materialize(
        _feature_histograms(new_df, columns, "new").union(
            _feature_histograms(known_df, targets, "known")
        )
    )
    totals = {
        (side, index): count
        for side, index, count in histograms.groupBy("side", "column_no")
        .sum("uses")
        .collect()
    }
    target_histograms = (
        histograms.filter("side = 'known'")
        .drop("side")
        .toDF("target_no", "trait", "target_uses")
    )
    overlaps = (
        histograms.filter("side = 'new'")
        .join(target_histograms, "trait")
        .groupBy("column_no", "target_no")
        .agg(F.sum(sqrt(col("uses") * col("target_uses"))))
    )
    similarity = np.zeros((len(columns), len(targets)))
    for column_no, target_no, overlap in overlaps.collect():
        similarity[column_no, target_no] = overlap / np.sqrt(
            totals["new", column_no] * totals["known", target_no]
        )
    return similarity.round(9)


def _compute_name_similarity(
    columns: Sequence[str], aliases: Mapping[str, set[str]]
) -> np.ndarray:
    """Compute the similarity between each new column name and the closest known alias of each target."""
    return np.array(
        [
            [
                max(
                    SequenceMatcher(None, column.lower(), alias).ratio()
                    for alias in names
                )
                for names in aliases.values()
            ]
            for column in columns
        ]
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp((scores - scores.max(axis=1, keepdims=True)) / _TEMPERATURE)
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_prefix_agreement(
    scores: np.ndarray, columns: Sequence[str], targets: Sequence[str]
) -> np.ndarray:
    """Compute the mean probability that columns sharing a name prefix map to targets sharing a name prefix.

    Owner and doctor city columns have similar values; the ID columns with the same prefixes disambiguate them.
    """

    def same_prefix_mask(names: Sequence[str]) -> np.ndarray:
        prefixes = np.array([name.partition("_")[0] for name in names])
        return np.equal.outer(prefixes, prefixes)

    column_mask = same_prefix_mask(columns)
    return (
        column_mask
        @ _softmax(scores)
        @ same_prefix_mask(targets)
        / column_mask.sum(axis=1, keepdims=True)
    )


def suggest_map(
    new_df: DataFrame, known_df: DataFrame, known_maps: ColumnMaps
) -> DataFrame:
    """Suggest a unique canonical name for each string column of ``new_df``, with a confidence from 0 to 1.

    ``known_df`` holds the export rows of the sources in ``known_maps``. Pairs are matched greedily by score,
    regardless of column order. If there are more new columns than targets, the unmatched columns get a null
    suggestion with confidence 0.
    """
    aliases: dict[str, set[str]] = {}
    for column_map in known_maps.values():
        for name, canonical_name in column_map.items():
            aliases.setdefault(canonical_name, {canonical_name}).add(name.lower())
    columns = sorted(new_df.columns)
    targets = list(aliases)

    scores = compute_value_similarity(
        new_df, columns, known_df, targets
    ) + _NAME_WEIGHT * _compute_name_similarity(columns, aliases)
    scores += _SUBJECT_WEIGHT * _compute_prefix_agreement(scores, columns, targets)
    confidence = _softmax(scores)
    matches = {
        columns[column]: (targets[target], confidence[column, target])
        for column, target in _match_greedily(scores)
    }
    suggestions = [
        dict(zip(_SUGGESTION_SCHEMA.names, (name, *matches.get(name, (None, 0.0)))))
        for name in columns
    ]
    return new_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(suggestions, _SUGGESTION_SCHEMA)
    )


def _match_greedily(scores: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield (row, column) indices in descending score order, using each row and column at most once."""
    remaining = scores.copy()
    for _ in range(min(scores.shape)):
        row, column = np.unravel_index(remaining.argmax(), remaining.shape)
        remaining[row, :] = remaining[:, column] = -np.inf
        yield row, column
