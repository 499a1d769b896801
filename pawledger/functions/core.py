"""Helpers for composing column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, inline, isnotnull, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(isnotnull(name) for name in column_names)


def filled_count(columns: Iterable[ColumnOrName]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return reduce(operator.add, (isnotnull(column).cast("int") for column in columns))


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with named fields. Structs compare field by field; nulls sort first and compare equal."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one output row per struct, in a single pass."""
    return inline(array(*structs))


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown, which would otherwise copy an expensive expression into each downstream filter."""
    return explode(array(column))
