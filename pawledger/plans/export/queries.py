"""Predefined export jobs over a directory containing the hospitals' ``practice_`` tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.operators.columns import to_source_columns
from pawledger.operators.faults import inject_duplicates, inject_defects
from pawledger.plans.export import drill
from pawledger.plans.export.flatten import flatten_visits
from pawledger.sources.dialects import COLUMN_MAPS
from pawledger.sources.registers import read_table
from pawledger.storage import Lakehouse, scratch_folder

EXPORT_DAY = date(2026, 1, 1)


def denormalize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to its hospital, pet, owner and doctor to produce one typed export row."""
    tables = {
        name: read_table(spark, data_dir, f"practice_{name}")
        for name in ("visits", "pets", "people", "sites")
    }
    return flatten_visits(**tables)


def to_source_dialect(
    spark: SparkSession, data_dir: str, source: str = "hospital_b"
) -> DataFrame:
    """Return all export rows with columns renamed to match the given source system's import schema."""
    return to_source_columns(denormalize_export(spark, data_dir), COLUMN_MAPS[source])


def defect_drill_workflow(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Export with injected defects and duplicates, load bronze and silver, and report each record's outcome."""
    lakehouse = Lakehouse.fresh(spark)
    exports = denormalize_export(spark, data_dir)
    drill.run_drill(lakehouse, scratch_folder(spark, "landing"), exports, day)
    return drill.get_drill_outcomes(lakehouse, exports)
