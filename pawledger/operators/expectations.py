"""Named row-level data quality rules and referential integrity checks."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, explode, expr, lit, when

from pawledger.functions.core import all_of, make_struct
from pawledger.operators.columns import union_by_name
from pawledger.storage import materialize


@dataclass(frozen=True, order=True)
class Rule:
    """A SQL condition that valid rows satisfy, named after the violation. A null result counts as a failure."""

    name: str
    condition: str

    @property
    def holds(self) -> Column:
        """The condition as a boolean column, with null treated as false."""
        return expr(f"({self.condition}) IS TRUE")


def passes_all_rules(rules: Iterable[Rule]) -> Column:
    """Return a boolean column that is true for rows that pass every rule."""
    return all_of(rule.holds for rule in rules)


def failed_rule_names(rules: Iterable[Rule]) -> Column:
    """Return the sorted, comma-separated names of the rules that a row fails, or an empty string if none."""
    return concat_ws(",", *(when(~rule.holds, rule.name) for rule in sorted(rules)))


def get_failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, with ``failed_rules`` and ``failed_count`` columns added."""
    failed_count = sum(((~rule.holds).cast("int") for rule in rules), lit(0))
    return df.filter(~passes_all_rules(rules)).withColumns(
        {"failed_rules": failed_rule_names(rules), "failed_count": failed_count}
    )


@dataclass(frozen=True)
class ExistenceRule:
    """Requires the values of a string ``column`` to exist in the same-named column of the reference table ``register``.

    If ``scope`` is set, that column must be present on both sides, and values only match within the same scope.
    """

    name: str
    column: str
    register: DataFrame
    scope: str | None = None

    @property
    def entry(self) -> Column:
        """The join key, wrapped in a struct so that nulls compare equal."""
        return make_struct(
            rule_name=lit(self.name),
            scope=self.scope or lit(""),
            missing_value=self.column,
        )


def find_missing_references(
    df: DataFrame, rules: Sequence[ExistenceRule], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``rule_name`` and ``missing_value`` for each row and each rule it fails.

    Null values always count as missing. Only distinct values are joined to the reference tables. The rows are
    then semi-joined to the missing values, which are usually few enough to broadcast and avoid a shuffle.
    """
    entries_df = df.select(
        *keep, explode(array(*(rule.entry for rule in rules))).alias("entry")
    )
    reference_df = union_by_name(
        rule.register.dropna(subset=rule.column).select(rule.entry.alias("entry"))
        for rule in rules
    )
    missing_df = materialize(
        entries_df.select("entry")
        .distinct()
        .join(reference_df.distinct(), "entry", "left_anti")
    )
    return entries_df.join(missing_df, "entry", "left_semi").select(
        *keep, "entry.rule_name", "entry.missing_value"
    )
