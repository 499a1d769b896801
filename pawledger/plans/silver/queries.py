"""Predefined silver jobs over a directory of export feeds. Each writes its tables to a new lakehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pawledger.operators.columns import union_by_name
from pawledger.plans.periods import LOAD_CUTOFFS, SECOND_YEAR_START
from pawledger.plans.silver import model
from pawledger.plans.silver.derived import rebuild_table
from pawledger.plans.silver.key_registry import KeyRegistry
from pawledger.plans.silver.quarantine import quarantine_table, validate_and_quarantine
from pawledger.plans.silver.store import SilverStore, load_silver
from pawledger.sources.exports import split_by_landing_period, read_exports
from pawledger.storage import Lakehouse


def _rebuild(spark: SparkSession, data_dir: str, table: model.SilverTable) -> DataFrame:
    return rebuild_table(Lakehouse.fresh(spark), read_exports(spark, data_dir), table)


def hospital_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one current, keyed row per hospital."""
    return _rebuild(spark, data_dir, model.HOSPITALS)


def owner_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one current, keyed row per owner. Versions with an invalid email are quarantined."""
    return _rebuild(spark, data_dir, model.OWNERS)


def pet_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one current, keyed row per pet, linked to its owner. Versions missing a name or owner are quarantined."""
    return _rebuild(spark, data_dir, model.PETS)


def doctor_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one current, keyed row per doctor."""
    return _rebuild(spark, data_dir, model.DOCTORS)


def medication_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one keyed row per medication and source, ignoring case and surrounding spaces in the name."""
    return _rebuild(spark, data_dir, model.MEDICATIONS)


def visit_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one current row per visit, with pet, doctor and hospital keys. Incomplete visits are quarantined."""
    return _rebuild(spark, data_dir, model.VISITS)


def treatment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one current row per treatment, with required foreign keys to its visit and medication."""
    return _rebuild(spark, data_dir, model.TREATMENTS)


def invoice_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one current row per invoice with a positive amount and a valid visit."""
    return _rebuild(spark, data_dir, model.INVOICES)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record that fails silver validation, with its failure reasons and raw data."""
    lakehouse = Lakehouse.fresh(spark)
    validate_and_quarantine(lakehouse, read_exports(spark, data_dir))
    return quarantine_table(lakehouse).read().drop("batch_id")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys in two runs (the first year, then the rest) and return each ID's key after each run."""
    registry = KeyRegistry(Lakehouse.fresh(spark))
    first_batch, second_batch = split_by_landing_period(
        read_exports(spark, data_dir), [SECOND_YEAR_START]
    )
    natural_key = ["entity", "source_system", "natural_id"]
    registry.register(first_batch, batch_id=1)
    first_run_keys = registry.read().select(
        *natural_key, col("surrogate_key").alias("first_run_key")
    )
    registry.register(second_batch, batch_id=2)
    joined_df = registry.read().join(first_run_keys, natural_key, "left")
    return joined_df.select(
        *natural_key,
        col("batch_id").cast("int").alias("first_run"),
        "first_run_key",
        "surrogate_key"
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver in three incremental runs and return each table's health metrics after each run."""
    lakehouse = Lakehouse.fresh(spark)
    health_snapshots = []
    for run_no, batch_df in enumerate(
        split_by_landing_period(read_exports(spark, data_dir), LOAD_CUTOFFS), start=1
    ):
        load_silver(lakehouse, batch_df, batch_id=run_no)
        health_snapshots.append(
            SilverStore(lakehouse).health().select(lit(run_no).alias("run_no"), "*")
        )
    return union_by_name(health_snapshots)
