"""Predefined streaming jobs over a directory of export feeds. Each writes its tables to a new lakehouse.

The stateful jobs backfill the feeds' history in three steps, resuming from the checkpoint each time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.operators.columns import union_by_name
from pawledger.plans.bronze.archive import read_archive, with_lineage
from pawledger.plans.bronze.entities import ENTITIES
from pawledger.plans.periods import LOAD_CUTOFFS, REPORTING_DATE
from pawledger.plans.silver.records import record_table
from pawledger.sources.dialects import CANONICAL_COLUMNS
from pawledger.sources.exports import read_exports, stream_exports
from pawledger.storage import Lakehouse
from pawledger.streaming import monitor, revenue, settlement
from pawledger.streaming.landing import archive_feed
from pawledger.streaming.runner import backfill


def raw_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every raw row with its lineage columns, for replay and audit."""
    lakehouse = Lakehouse.fresh(spark)
    archive_feed(lakehouse, stream_exports(spark, data_dir))
    lineage_columns = [
        "source_system",
        "file_name",
        "ingest_timestamp",
        "ingest_date",
        "record_hash",
        "batch_id",
    ]
    return read_archive(lakehouse).select(*CANONICAL_COLUMNS, *lineage_columns)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per hospital incrementally, retracting amounts that later versions correct."""
    lakehouse = Lakehouse.fresh(spark)
    for versions_df in backfill(
        revenue.billing_versions(read_exports(spark, data_dir)), LOAD_CUTOFFS
    ):
        revenue.track_daily_revenue(lakehouse, versions_df)
    return revenue.revenue_table(lakehouse).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's failure rate over sliding weekly windows and flag rates above the alert threshold."""
    lakehouse = Lakehouse.fresh(spark)
    for validated_df in backfill(
        monitor.verdicts(read_exports(spark, data_dir)), LOAD_CUTOFFS
    ):
        monitor.monitor_quality(lakehouse, validated_df)
    return monitor.monitor_table(lakehouse).read()


def stream_invoice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each pending invoice took to be paid or to fail, as of the end of the reporting date."""
    lakehouse = Lakehouse.fresh(spark)
    for events_df in backfill(
        settlement.status_events(read_exports(spark, data_dir)), LOAD_CUTOFFS
    ):
        settlement.track_settlements(lakehouse, events_df)
    return settlement.read_settlements(
        lakehouse, now=REPORTING_DATE + timedelta(days=1)
    )
