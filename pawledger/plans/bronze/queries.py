"""Intermediate DataFrames for each step from a source feed to the bronze entities.

The persisted bronze tables are maintained by :mod:`pawledger.streaming.queries`. These views expose the
intermediate rows, to help trace where a value was changed or a row was dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pawledger.operators import dedup
from pawledger.plans.bronze.archive import LINEAGE_FIELDS, with_lineage
from pawledger.plans.bronze.census import profile_tables, count_validation_losses
from pawledger.plans.bronze.entities import (
    ENTITIES,
    DEDUP_IGNORED_COLUMNS,
    extract_entity,
    people,
)
from pawledger.sources.dialects import CANONICAL_COLUMNS
from pawledger.sources.exports import read_exports, record_fingerprint

KEY_LISTS = {
    "single": ["visit_id"],
    "composite": ["visit_id", "pet_id", "owner_id"],
    "none": [],
}

_ROW_ID_COLUMNS = ("source_system", "visit_id", "treatment_id", "invoice_id")


def _read_exports_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_lineage(read_exports(spark, data_dir))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all sources using the canonical column names."""
    return read_exports(spark, data_dir)


def ingest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's IDs with its source file name and ingestion time."""
    return _read_exports_with_lineage(spark, data_dir).select(
        *_ROW_ID_COLUMNS, "file_name", "ingest_timestamp", "ingest_date"
    )


def record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's delivery-specific record hash and the content hash shared by its duplicates."""
    return _read_exports_with_lineage(spark, data_dir).select(
        *_ROW_ID_COLUMNS, "record_hash", record_fingerprint().alias("content_hash")
    )


def unpivot_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each export row's owner and doctor into two person rows, before casting and filtering."""
    return people(_read_exports_with_lineage(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project and cast each export row to the invoice entity schema, without dropping any rows."""
    return ENTITIES["invoice"].project(_read_exports_with_lineage(spark, data_dir))


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows with non-null visit, pet and owner IDs."""
    return dedup.drop_null_keys(read_exports(spark, data_dir), KEY_LISTS["composite"])


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows with lineage columns, deduplicated within each file name and ingestion date."""
    exports = _read_exports_with_lineage(spark, data_dir).select(
        *CANONICAL_COLUMNS, *LINEAGE_FIELDS
    )
    return dedup.deduplicate(exports, DEDUP_IGNORED_COLUMNS)


def split_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the split into five entities and report row, key, file and value counts for each."""
    # The counts do not depend on the record hash, and stubbing it out allows column pruning for each entity.
    exports = _read_exports_with_lineage(spark, data_dir).withColumn(
        "record_hash", lit("")
    )
    return profile_tables({name: extract_entity(exports, name) for name in ENTITIES})


def key_validation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that bronze validation drops per source with a single key, a composite key and no key."""
    return count_validation_losses(
        _read_exports_with_lineage(spark, data_dir), KEY_LISTS
    )
