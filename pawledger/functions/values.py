"""Strict parsing of typed values from raw strings.

Spark's casts are lenient: they accept ``2024`` as a date and ``1e3`` as an amount. Here a value must match
the expected format, ignoring leading and trailing spaces. Anything else is invalid and becomes null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    size,
    sort_array,
    trim,
    when,
)

from pawledger.functions.core import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r"-?[0-9]+",
    "double": _NUMBER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN
    + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
}


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return when(text != "", text)


def matches_type_format(text: ColumnOrName, data_type: str) -> Column:
    """Check whether a string matches a type's format. It may still overflow or be an invalid calendar date."""
    base_type = data_type.partition("(")[0]
    if base_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"Text cannot be read as {data_type!r}; choose from {sorted(_TYPE_PATTERNS)}"
        )
    return as_column(text).rlike(rf"\A *{_TYPE_PATTERNS[base_type]} *\z")


def parse_as_type(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as ``data_type``, or null if invalid. Timestamps are UTC; decimals round half away from zero."""
    text = as_column(text)
    castable = concat(trim(text), lit("Z")) if data_type == "timestamp" else text
    return when(matches_type_format(text, data_type), castable.try_cast(data_type))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the first and last name with a space, skipping nulls. Return null if both are null."""
    return coalesce(concat(first_name, lit(" "), last_name), first_name, last_name)


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase a string to normalize it for comparison."""
    return lower(trim(text))


def join_sorted(array_col: Column, separator: str = ",") -> Column:
    """Join an array of strings in code point order. Return null for an empty array."""
    return when(size(array_col) > 0, array_join(sort_array(array_col), separator))
