"""Data profiling for string columns. Each profile takes one scan and shuffles only a few rows per task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from pawledger.functions.core import ColumnOrName, explode_structs, make_struct
from pawledger.functions.values import folded, matches_type_format, parse_as_type
from pawledger.operators.joins import look_up

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14

_TYPE_INFERENCE_ORDER = ("bigint", "double", "date", "timestamp", "boolean")
_NUMERIC_TYPES = ("bigint", "double")


def distinct_sketch(value_hash: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of distinct values from their 64-bit hashes. Nulls are ignored."""
    return hll_sketch_agg(value_hash, SKETCH_PRECISION)


def profile_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row count, null count, min/max length and approximate distinct count per group and string column."""
    # Sketch aggregation runs outside whole-stage codegen, so reduce each string to its length and hash first.
    return (
        df.select(*group_cols, posexplode(array(*columns)).alias("column_no", "value"))
        .withColumns(
            {
                "length": length("value"),
                "value_hash": when(isnotnull("value"), xxhash64("value")),
            }
        )
        .groupBy(*group_cols, "column_no")
        .agg(
            get(lit(list(columns)), "column_no").alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count("length")).alias("null_count"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
            hll_sketch_estimate(distinct_sketch("value_hash")).alias("approx_distinct"),
        )
        .drop("column_no")
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find categorical values that differ from a more frequent value only in case or leading/trailing spaces."""
    join_keys = ["column_name", "folded"]
    value_counts_df = (
        df.select(
            explode_structs(
                make_struct(column_name=lit(name), value=name) for name in columns
            )
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"), folded("value").alias("folded"))
    )
    canonical_df = value_counts_df.groupBy(join_keys).agg(
        F.min(struct(-col("row_count"), "value"))["value"].alias("standard_value"),
        F.max("row_count").alias("standard_count"),
    )
    variants_df = look_up(value_counts_df, canonical_df, join_keys, "inner").filter(
        "value <> standard_value"
    )
    return variants_df.select(
        "column_name", "value", "row_count", "standard_value", "standard_count"
    )


def _weighted_count_if(condition: Column) -> Column:
    """Sum ``count`` over the pre-aggregated rows that match the condition."""
    return F.sum(when(condition, col("count")).otherwise(0))


def _cast_outcome(column: str, data_type: str) -> Column:
    outcome = when(isnull(column), "null").when(
        parse_as_type(column, data_type).isNotNull(), "typed"
    )
    if data_type.startswith("decimal"):
        outcome = outcome.when(matches_type_format(column, data_type), "overflow")
    return outcome.otherwise("malformed")


def count_cast_failures(
    df: DataFrame, group_cols: Sequence[str], column_types: Mapping[str, str]
) -> DataFrame:
    """Count null, castable, overflowing and malformed values per group and string column."""
    cast_results = explode_structs(
        make_struct(
            column_name=lit(name), text=name, outcome=_cast_outcome(name, data_type)
        )
        for name, data_type in column_types.items()
    )
    outcome = col("outcome")
    counts = [
        _weighted_count_if(outcome == kind).alias(f"{kind}_count")
        for kind in ("null", "typed", "overflow", "malformed")
    ]
    # min() on strings forces a sort-based aggregation, so pre-aggregate down to the few invalid values first.
    return (
        df.select(*group_cols, cast_results)
        .groupBy(
            *group_cols,
            "column_name",
            "outcome",
            when(outcome != "typed", col("text")).alias("lost_text"),
        )
        .count()
        .groupBy(*group_cols, "column_name")
        .agg(*counts, F.min("lost_text").alias("example_value"))
    )


def infer_types(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Infer the narrowest type that fits each group's non-null strings, and whether it would drop leading zeros."""
    narrowest_type = when(isnull(value_col), None)
    for data_type in _TYPE_INFERENCE_ORDER:
        narrowest_type = narrowest_type.when(
            parse_as_type(value_col, data_type).isNotNull(), data_type
        )
    value_type = col("kind")
    is_numeric = value_type.isin(*_NUMERIC_TYPES)
    inferred_type = (
        when(F.min(value_type) == F.max(value_type), F.min(value_type))
        .when(bool_and(is_numeric), "double")
        .otherwise("string")
    )
    return (
        df.withColumn("kind", narrowest_type.otherwise("string"))
        .groupBy(
            *group_cols,
            "kind",
            (is_numeric & col(value_col).rlike(r"\A *0[0-9]")).alias("is_zero_padded"),
        )
        .count()
        .groupBy(*group_cols)
        .agg(
            inferred_type.alias("inferred_type"),
            _weighted_count_if(value_type.isNotNull()).alias("value_count"),
            _weighted_count_if(is_numeric).alias("number_count"),
            _weighted_count_if(value_type == "date").alias("date_count"),
            _weighted_count_if(value_type == "timestamp").alias("timestamp_count"),
            (inferred_type.isin(*_NUMERIC_TYPES) & bool_or("is_zero_padded")).alias(
                "loses_zeros"
            ),
        )
    )
