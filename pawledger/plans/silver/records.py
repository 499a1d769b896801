"""Deduplicated export records, stored so that a redelivered record is not processed twice."""

from pyspark.sql import DataFrame

from pawledger.operators.columns import conform_to_schema
from pawledger.operators.dedup import first_per_key, split_duplicate_candidates
from pawledger.operators.joins import SOURCE_COLUMN, near_keys_of
from pawledger.plans.bronze.archive import DELIVERY_FIELDS, file_name, exclude_withdrawn
from pawledger.plans.silver.model import record_hash
from pawledger.sources.dialects import CANONICAL_COLUMNS
from pawledger.storage import AppendTable, Lakehouse, materialize

RECORD_TABLE = "export_records"

RECORD_FIELDS = {
    **dict.fromkeys(CANONICAL_COLUMNS, "string"),
    "extra_columns": "map<string,string>",
    **DELIVERY_FIELDS,
    "file_name": "string",
    "record_hash": "string",
}

# Duplicates always match on these columns, while distinct records rarely do.
_DUPLICATE_CANDIDATE_KEY = [
    "updated_timestamp",
    SOURCE_COLUMN,
    "visit_id",
    "treatment_id",
    "invoice_id",
]


def record_table(lakehouse: Lakehouse) -> AppendTable:
    """Return the table that stores each distinct record in full, with the file and batch it first arrived in."""
    return lakehouse.append_table(
        RECORD_TABLE, RECORD_FIELDS, clustered_by=["updated_timestamp"]
    )


def append_new_records(
    lakehouse: Lakehouse, exports: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate a batch, append the records not stored by earlier batches, and return the appended rows.

    Only rows that share their source, ids and update time with another row are shuffled and compared by hash. From
    earlier batches, only those columns and the hashes are read, and only for matching sources and update times.
    A record whose delivery was withdrawn counts as new when it is redelivered. Retries are idempotent and return
    the rows already stored for the batch.
    """
    table = record_table(lakehouse)
    if batch_id not in table.batch_ids():
        table.append(
            _find_new_records(lakehouse, exports, table.read_before(batch_id)), batch_id
        )
    return table.read([batch_id])


def _conform_to_record_schema(exports: DataFrame) -> DataFrame:
    hashed_df = exports.withColumns(
        {"file_name": file_name(), "record_hash": record_hash(exports)}
    )
    return conform_to_schema(hashed_df, RECORD_FIELDS)


def _find_new_records(
    lakehouse: Lakehouse, exports: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    incoming_df = exclude_withdrawn(lakehouse, exports)
    candidate_keys = incoming_df.select(_DUPLICATE_CANDIDATE_KEY)
    stored_hashes = None
    if stored_df is not None:
        # Materialize the keys: they are read three times, and each scan of a micro-batch would read all its columns.
        candidate_keys = materialize(candidate_keys)
        stored_candidates = exclude_withdrawn(
            lakehouse, near_keys_of(stored_df, candidate_keys, _DUPLICATE_CANDIDATE_KEY)
        )
        stored_hashes = materialize(
            stored_candidates.select(*_DUPLICATE_CANDIDATE_KEY, "record_hash")
        )
        candidate_keys = candidate_keys.union(
            stored_hashes.select(_DUPLICATE_CANDIDATE_KEY)
        )
    unique_df, candidates_df = split_duplicate_candidates(
        incoming_df, _DUPLICATE_CANDIDATE_KEY, among=candidate_keys
    )
    deduplicated_df = first_per_key(
        _conform_to_record_schema(candidates_df),
        ["record_hash"],
        ["landed_at", "file_path"],
    )
    if stored_hashes is not None:
        deduplicated_df = deduplicated_df.join(
            stored_hashes, "record_hash", "left_anti"
        )
    return _conform_to_record_schema(unique_df).unionByName(deduplicated_df)
