"""Column expressions and DataFrame helpers shared by the corpus operators. None of them run Python on executors."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    replace,
    split,
)

from pawledger.functions.core import quoted
from pawledger.operators.joins import likely_with_keys_of, look_up

_INPUT_PREFIX = "input_"


def clean_text(column_name: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to the replacement character."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a literal space is much faster than using a regex."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns, prefixing the original columns to avoid name collisions."""
    return df.select("*", *working_cols.values()).toDF(
        *(_INPUT_PREFIX + name for name in df.columns), *working_cols
    )


def unpack_columns(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Restore the columns prefixed by ``pack_columns`` and append ``result_cols``, replacing any with the same name."""
    result_names = df.select(*result_cols).columns
    replaced = {(_INPUT_PREFIX + name).lower() for name in result_names}
    input_cols = [
        name
        for name in df.columns
        if name.startswith(_INPUT_PREFIX) and name.lower() not in replaced
    ]
    return df.select(*map(quoted, input_cols), *result_cols).toDF(
        *(name.removeprefix(_INPUT_PREFIX) for name in input_cols), *result_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing any existing columns with the same name."""
    return unpack_columns(pack_columns(df, results=struct_col), "results.*")


def join_lookup_table(
    docs: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    max_broadcast_rows: int = 2**22,
) -> DataFrame:
    """Join documents to a narrow, materialized lookup table, shuffling as few documents as possible.

    A table with at most ``max_broadcast_rows`` rows is broadcast to avoid a shuffle. Larger tables require a shuffle;
    except for left joins, an approximate filter on the join keys first drops most unmatched documents.
    """
    if lookup_df.count() <= max_broadcast_rows:
        return docs.join(broadcast(lookup_df), list(on), how)
    return look_up(
        docs if how == "left" else likely_with_keys_of(docs, lookup_df, on),
        lookup_df,
        on,
        how,
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so no Python worker has to unpickle the rows."""
    json_literal = lit(json.dumps(list(rows), separators=(",", ":")))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(json_literal, f"array<struct<{schema}>>"))
    )
