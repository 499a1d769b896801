"""Predefined history jobs over a directory of export feeds. Jobs that persist tables use a fresh lakehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pawledger.plans.bronze.archive import archive_rows
from pawledger.plans.history import changes
from pawledger.plans.history.withdrawal import withdraw_deliveries
from pawledger.plans.periods import LAST_HALF_YEAR_START
from pawledger.plans.silver.derived import read_silver
from pawledger.plans.silver.model import INVOICES, PETS, SilverTable
from pawledger.plans.silver.store import SilverStore
from pawledger.session import run_concurrently
from pawledger.sources.exports import (
    landed_within,
    split_by_landing_period,
    read_exports,
)
from pawledger.storage import KeyedTable, Lakehouse

SNAPSHOT_CUTOFF = date(2025, 4, 1)
FAULTY_PERIOD = (date(2025, 3, 1), date(2025, 4, 1))


def _load_in_two_batches(
    spark: SparkSession, data_dir: str, table: SilverTable, cutoff: date
) -> KeyedTable:
    """Load the rows landed before the cutoff into a table as batch 0, then merge the rest as batch 1."""
    store = SilverStore(Lakehouse.fresh(spark), [table])
    for batch_id, batch_df in enumerate(
        split_by_landing_period(read_exports(spark, data_dir), [cutoff])
    ):
        store.merge(batch_df, batch_id)
    return store.stored(table)


def scd1_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Upsert the rows landed since the cutoff into the pet master table and report each pet's merge action."""
    pets = _load_in_two_batches(spark, data_dir, PETS, cutoff)
    return changes.classify_merge_actions(pets.read(as_of=0), pets.read(), PETS)


def invoice_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each current invoice back to its source file."""
    return changes.build_record_lineage(read_exports(spark, data_dir), INVOICES)


def invoice_time_travel(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Read the invoice table snapshot as of the cutoff and return the changes since then."""
    invoices = _load_in_two_batches(spark, data_dir, INVOICES, cutoff)
    return changes.get_upserted_invoices(*invoices.changes_since(0))


def invoice_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts and updates to the invoice table per source and landing date."""
    return changes.build_daily_table_history(read_exports(spark, data_dir), INVOICES)


def replay_without_bad_delivery(
    spark: SparkSession,
    data_dir: str,
    source: str = "hospital_b",
    period: tuple[date, date] = FAULTY_PERIOD,
) -> DataFrame:
    """Load the invoices, roll back one source's deliveries for a period, and return the affected invoices."""
    lakehouse = Lakehouse.fresh(spark)
    exports = read_exports(spark, data_dir)
    store = SilverStore(lakehouse, [INVOICES])
    run_concurrently(
        spark,
        [
            lambda: archive_rows(lakehouse, "exports", exports),
            lambda: store.merge(exports, 0),
        ],
    )
    withdraw_deliveries(
        store, (col("source_system") == source) & landed_within(*period)
    )
    return changes.get_repaired_invoices(*store.stored(INVOICES).last_write())
