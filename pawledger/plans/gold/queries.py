"""Predefined reports over a directory of export feeds, as of the reporting date."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.operators.columns import lead_with
from pawledger.plans.gold import retention
from pawledger.plans.periods import (
    LAST_HALF_YEAR_START,
    REPORTING_DATE,
    REPORTING_START,
)
from pawledger.plans.silver.derived import read_silver
from pawledger.plans.silver.model import VISITS
from pawledger.plans.silver.store import SilverStore
from pawledger.sources.exports import split_by_landing_period, read_exports
from pawledger.sources.registers import read_table
from pawledger.storage import Lakehouse


def monthly_active_pets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, gained and lapsed pets per hospital and month."""
    return retention.compute_monthly_active_pets(
        read_silver(spark, data_dir), REPORTING_START, REPORTING_DATE
    )


def pet_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly pet retention for each first-visit month cohort."""
    return retention.compute_retention_cohorts(
        read_silver(spark, data_dir), REPORTING_DATE
    )
