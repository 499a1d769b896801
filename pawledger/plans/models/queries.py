"""Predefined models over a directory of export feeds. Predictive models score the latest period as a holdout."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pawledger.plans.models import column_matching, customers, demand, invoices
from pawledger.plans.periods import (
    LAST_HALF_YEAR_START,
    REPORTING_DATE,
    REPORTING_START,
)
from pawledger.plans.silver.derived import read_silver
from pawledger.sources.dialects import COLUMN_MAPS
from pawledger.sources.exports import read_exports, read_feed
from pawledger.sources.registers import read_table


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a payment failure classifier and score the settled invoices from the last six months."""
    return invoices.predict_payment_failures(
        read_silver(spark, data_dir), LAST_HALF_YEAR_START, REPORTING_DATE
    )


def invoice_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an invoice amount regression model and flag anomalous invoices from the last six months."""
    return invoices.predict_invoice_amounts(
        read_silver(spark, data_dir), LAST_HALF_YEAR_START, REPORTING_DATE
    )


def pet_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which pets will return in time to stay active, as of the day before the six-month holdout."""
    return customers.predict_return_visits(
        read_silver(spark, data_dir), cutoff=LAST_HALF_YEAR_START - timedelta(days=1)
    )


def owner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners into five segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_owners(read_silver(spark, data_dir), REPORTING_DATE)


def visit_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hospital's daily visits for the last four weeks, training on all earlier days."""
    calendar = read_table(spark, data_dir, "holiday_calendar")
    train_end = REPORTING_DATE - timedelta(days=demand.HORIZON_DAYS)
    return demand.forecast_visits(
        read_silver(spark, data_dir), calendar, REPORTING_START, train_end
    )


def suggest_column_map(
    spark: SparkSession, data_dir: str, new_source: str = "hospital_e"
) -> DataFrame:
    """Suggest a source's column mapping from the other sources' names and values, ignoring its existing mapping."""
    known_maps = {
        source: column_map
        for source, column_map in COLUMN_MAPS.items()
        if source != new_source
    }
    new_source_df = read_feed(spark, data_dir, new_source).drop(
        "file_path", "landed_at"
    )
    return column_matching.suggest_map(
        new_source_df, read_exports(spark, data_dir, known_maps), known_maps
    )
