"""Fault injection into a reproducible random sample of rows, for testing downstream data quality checks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from pawledger.functions.hashing import in_sample


@dataclass(frozen=True)
class Defect:
    """Overwrites ``column`` with the SQL expression ``spoiled``. The ``flag`` column marks the affected rows."""

    flag: str
    column: str
    spoiled: str


def inject_defects(
    df: DataFrame,
    keys: Sequence[str],
    defects: Sequence[Defect],
    rate: float,
    seed: int,
) -> DataFrame:
    """Apply each defect to an independent sample of about ``rate`` of the rows, and add its flag column."""
    flag_columns = {
        defect.flag: in_sample(keys, rate, seed, defect.flag) for defect in defects
    }
    corrupted_columns = {
        defect.column: when(col(defect.flag), expr(defect.spoiled)).otherwise(
            col(defect.column)
        )
        for defect in defects
    }
    return df.withColumns(flag_columns).withColumns(corrupted_columns)


def inject_duplicates(
    df: DataFrame, keys: Sequence[str], rate: float, seed: int
) -> DataFrame:
    """Return all rows with about ``rate`` of them duplicated, in a single pass."""
    num_copies = when(in_sample(keys, rate, seed, "copy"), 2).otherwise(1)
    return df.withColumn("_copy", explode(sequence(lit(1), num_copies))).drop("_copy")
