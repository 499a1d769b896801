"""Predefined data quality reports over a directory of export feeds."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.operators import profiling
from pawledger.operators.expectations import get_failing_rows
from pawledger.plans.quality import consistency, deliveries
from pawledger.plans.silver.derived import DerivedSilver, read_silver
from pawledger.plans.silver.model import COLUMN_TYPES, DOCTORS, cast_exports
from pawledger.plans.silver.rules import CORE_ROW_RULES
from pawledger.sources.dialects import CANONICAL_COLUMNS
from pawledger.sources.exports import read_exports
from pawledger.sources.registers import read_table
from pawledger.storage import Lakehouse

CATEGORICAL_COLUMNS = (
    "species",
    "appointment_type",
    "treatment_name",
    "medication_name",
    "payment_method",
    "payment_status",
)


def row_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export rows that fail any core row rule, listing all failed rules for each."""
    return get_failing_rows(
        cast_exports(read_exports(spark, data_dir)), CORE_ROW_RULES
    ).select(
        "source_system",
        "file_path",
        "visit_id",
        "treatment_id",
        "invoice_id",
        "failed_rules",
        "failed_count",
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export values that fail to cast to their silver types, per source and column."""
    return profiling.count_cast_failures(
        read_exports(spark, data_dir), ["source_system"], COLUMN_TYPES
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths and approximate distinct counts for every export column, per source."""
    return profiling.profile_columns(
        read_exports(spark, data_dir), ["source_system"], CANONICAL_COLUMNS
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants in categorical columns that reports would count as separate values."""
    return profiling.find_spelling_variants(
        read_exports(spark, data_dir), CATEGORICAL_COLUMNS
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate and previously delivered rows in each file."""
    return deliveries.count_new_and_duplicate_rows(read_exports(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery gaps and late-arriving rows for each source."""
    return deliveries.compute_freshness(read_exports(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source invoice amounts with the invoice fact table, accounting for the full difference."""
    return consistency.build_invoice_funnel(read_exports(spark, data_dir))


def tax_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current invoices whose tax is not 18% of their amount."""
    return consistency.find_tax_mismatches(read_silver(spark, data_dir))


def misdated_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that pass silver validation but have an implausible date, such as a mistyped year."""
    return consistency.find_misdated_visits(read_silver(spark, data_dir))


def pet_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pets with conflicting species, gender, birth date or microchip number, with the majority value."""
    return consistency.find_attribute_conflicts(read_exports(spark, data_dir))
