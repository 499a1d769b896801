"""Quarantine for records that fail silver validation, stored in full so they can be corrected at the source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    to_json,
)

from pawledger.functions.core import any_of, explode_structs, make_struct
from pawledger.operators.expectations import failed_rule_names
from pawledger.operators.joins import likely_with_keys_of
from pawledger.plans.silver.model import (
    VALIDATED_TABLES,
    SILVER_TABLES,
    SilverTable,
    older_doctor_name,
    cast_exports,
)
from pawledger.sources.dialects import CANONICAL_COLUMNS
from pawledger.storage import AppendTable, Lakehouse

QUARANTINE_FIELDS = {
    "source_system": "string",
    "rejected_from_table": "string",
    "bad_record_id": "string",
    "rejected_timestamp": "timestamp",
    "error_reason": "string",
    "raw_data": "string",
}


def quarantine_table(lakehouse: Lakehouse) -> AppendTable:
    """Return the quarantine table."""
    return lakehouse.append_table("data_quality_quarantine", QUARANTINE_FIELDS)


def find_rejected_records(
    exports: DataFrame, tables: Sequence[SilverTable] = VALIDATED_TABLES
) -> DataFrame:
    """Return one quarantine row per distinct record and rejecting table, with all failure reasons.

    All tables are validated in one scan, and only rejected rows are serialized to JSON and shuffled.
    """
    return _add_rejected_timestamp(_build_rejections(exports, tables).distinct())


def _build_rejections(exports: DataFrame, tables: Sequence[SilverTable]) -> DataFrame:
    raw_data = to_json(struct(*CANONICAL_COLUMNS), {"ignoreNullFields": "false"})
    validation_results = explode_structs(
        make_struct(
            rejected_from_table=lit(table.name),
            bad_record_id=table.id,
            error_reason=failed_rule_names(table.rules),
        )
        for table in tables
    )
    return (
        cast_exports(exports.withColumn("raw_data", raw_data))
        .filter(any_of(table.rejects for table in tables))
        .select(
            "source_system", "raw_data", older_doctor_name(exports), validation_results
        )
        .filter("bad_record_id IS NOT NULL AND error_reason <> ''")
    )


def _add_rejected_timestamp(rejected_df: DataFrame) -> DataFrame:
    return rejected_df.withColumn("rejected_timestamp", current_timestamp()).select(
        *QUARANTINE_FIELDS
    )


def _exclude_already_quarantined(
    rejected_df: DataFrame, quarantine: AppendTable, batch_ids: Sequence[int]
) -> DataFrame:
    if not batch_ids:
        return rejected_df
    join_keys = ["source_system", "rejected_from_table", "bad_record_id"]
    candidate_matches = likely_with_keys_of(
        quarantine.read(batch_ids), rejected_df, join_keys
    )
    return rejected_df.join(
        candidate_matches, [*join_keys, "raw_data"], "left_anti"
    ).select(*QUARANTINE_FIELDS)


def quarantine_batch(
    lakehouse: Lakehouse, new_records: DataFrame, batch_id: int
) -> None:
    """Quarantine the invalid records among those not seen in any earlier batch.

    Only :func:`validate_and_quarantine` could have quarantined them already. ``new_records`` must be
    deduplicated, as in the record table, because rejected rows are written without a shuffle.
    """
    quarantine = quarantine_table(lakehouse)
    rejected_df = _add_rejected_timestamp(
        _build_rejections(new_records, VALIDATED_TABLES)
    )
    quarantine.append(
        _exclude_already_quarantined(
            rejected_df, quarantine, quarantine.batch_ids(before=0)
        ),
        batch_id,
    )


def validate_and_quarantine(
    lakehouse: Lakehouse,
    exports: DataFrame,
    tables: Sequence[SilverTable] = VALIDATED_TABLES,
) -> dict[str, DataFrame]:
    """Quarantine records that fail the tables' rules, skipping any already quarantined.

    Returns the valid, typed rows for each table, keyed by table name.
    """
    if any(table.rules for table in tables):
        quarantine = quarantine_table(lakehouse)
        quarantine.append_aside(
            _exclude_already_quarantined(
                find_rejected_records(exports, tables),
                quarantine,
                quarantine.batch_ids(),
            )
        )
    typed_df = cast_exports(exports)
    return {table.name: typed_df.filter(table.accepts) for table in tables}


def compute_load_counts(
    records: DataFrame, tables: Sequence[SilverTable] = SILVER_TABLES
) -> DataFrame:
    """Compute audit counts per table and source. Each record is processed, quarantined or failed (null ID)."""

    def build_counts_struct(table: SilverTable) -> Column:
        read_count = count("*")
        non_null_id_count = count(table.id)
        rejected_count = count_if(table.rejects)
        return make_struct(
            job_name=lit(table.name),
            rows_read=read_count,
            rows_processed=non_null_id_count - rejected_count,
            rows_failed=read_count - non_null_id_count,
            rows_quarantined=rejected_count,
        )

    counts_by_source = (
        cast_exports(records)
        .groupBy("source_system")
        .agg(array(*map(build_counts_struct, tables)).alias("per_table"))
    )
    return counts_by_source.select("source_system", inline("per_table"))
