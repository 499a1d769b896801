"""DataFrame reshaping: mapping between source and canonical names, conforming to a schema, unions and role unpivots.

All of these are projections. None triggers a shuffle, and all support streaming DataFrames.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pawledger.functions.core import ColumnOrName, explode_structs, quoted, make_struct
from pawledger.functions.values import parse_as_type


def rename_columns(rows: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name, leaving unmapped ones unchanged. If names collide, keep the leftmost column."""
    index_by_name: dict[str, int] = {}
    for index, name in enumerate(rows.columns):
        index_by_name.setdefault(column_map.get(name, name), index)
    if len(index_by_name) < len(rows.columns):
        positional_df = rows.toDF(*(f"c{index}" for index in range(len(rows.columns))))
        rows = positional_df.select(*(f"c{index}" for index in index_by_name.values()))
    return rows.toDF(*index_by_name)


def drop_duplicate_columns(rows: DataFrame) -> DataFrame:
    """Keep the leftmost column of each name. Names are compared case-sensitively."""
    return rename_columns(rows, {})


def to_source_columns(rows: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Invert :func:`rename_columns`, mapping canonical column names back to the source's names."""
    return rename_columns(
        rows, {canonical: source for source, canonical in column_map.items()}
    )


def lead_with(rows: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the front."""
    return rows.select(*names, *(name for name in rows.columns if name not in names))


def conform_to_schema(rows: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select exactly the given ``{name: type}`` columns, in order.

    Strings are parsed strictly, other types are cast, and values that fail to convert become null.
    Missing columns are added as typed nulls.
    """
    input_types = dict(rows.dtypes)

    def conform_column(name: str, data_type: str) -> ColumnOrName:
        if name not in input_types:
            return lit(None).cast(data_type).alias(name)
        if input_types[name] == data_type:
            return quoted(name)
        if input_types[name] == "string":
            return parse_as_type(quoted(name), data_type).alias(name)
        return col(quoted(name)).try_cast(data_type).alias(name)

    return rows.select(
        *(conform_column(name, data_type) for name, data_type in fields.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to union")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_roles(
    rows: DataFrame,
    role_column: str,
    roles: Mapping[str, Mapping[str, str]],
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per input row and role, in a single pass over the input.

    ``roles`` maps each role name to its ``{output column: input column}``. Output columns that a role
    does not define are null. The ``keep`` columns are repeated for every role.
    """
    null_defaults = dict.fromkeys(
        (name for columns in roles.values() for name in columns), lit(None)
    )

    def make_role_struct(role: str, columns: Mapping[str, str]) -> Column:
        return make_struct(**{role_column: lit(role), **null_defaults, **columns})

    return rows.select(
        explode_structs(
            make_role_struct(role, columns) for role, columns in roles.items()
        ),
        *keep,
    )
