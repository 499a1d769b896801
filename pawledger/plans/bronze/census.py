"""Bronze control totals, for reconciling a load against the counts reported by the sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    unhex,
    when,
)

from pawledger.functions.core import (
    filled_count,
    all_not_null,
    explode_structs,
    make_struct,
)
from pawledger.functions.money import total
from pawledger.operators.columns import union_by_name
from pawledger.plans.bronze.entities import get_entities
from pawledger.sources.dialects import CANONICAL_COLUMNS
from pawledger.sources.exports import record_fingerprint


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct keys, files and populated values per table and source, given ``{entity name: df}``."""
    combined_df = union_by_name(
        tables[entity.name].select(
            lit(entity.table_name).alias("table_name"),
            "source_system",
            "file_name",
            col(entity.key).alias("key"),
            filled_count(entity.own_fields).alias("filled"),
        )
        for entity in get_entities(tables)
    )
    return combined_df.groupBy("table_name", "source_system").agg(
        count("*").alias("row_count"),
        count_distinct("key").alias("key_count"),
        count_distinct("file_name").alias("file_count"),
        F.sum("filled").alias("filled_values"),
    )


def compute_file_totals(visits_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Compute bronze_visit and bronze_invoice row counts and the invoice total per source and file name."""
    file_keys = ["source_system", "file_name"]
    combined_df = union_by_name(
        [
            visits_df.select(*file_keys, "visit_id"),
            invoices_df.select(*file_keys, "invoice_id", "invoice_amount"),
        ]
    )
    return combined_df.groupBy(file_keys).agg(
        count("visit_id").alias("visit_rows"),
        count("invoice_id").alias("invoice_rows"),
        total("invoice_amount", digits=28).alias("invoice_total"),
    )


def profile_source_columns(file_log_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Profile every column a source has sent: its ``first_batch``, and its completeness and minimum in the archive."""
    column_keys = ["source_system", "column_name"]
    first_seen_df = (
        file_log_df.filter("record_count > 0")
        .withColumn("column_name", explode("column_names"))
        .groupBy(column_keys)
        .agg(F.min("batch_id").alias("first_batch"))
    )
    column_stats = [
        make_struct(
            column_name=lit(name), filled_count=count(name), least_value=F.min(name)
        )
        for name in CANONICAL_COLUMNS
    ]
    canonical_stats_df = (
        archive_df.groupBy("source_system")
        .agg(array(*column_stats).alias("all"))
        .select(column_keys[0], inline("all"))
    )
    extra_stats_df = (
        archive_df.select(
            "source_system", explode("extra_columns").alias("column_name", "value")
        )
        .groupBy(column_keys)
        .agg(count("value").alias("filled_count"), F.min("value").alias("least_value"))
    )
    record_counts_df = file_log_df.groupBy("source_system").agg(
        F.sum("record_count").alias("records")
    )
    null_count = col("records") - col("filled_count")
    return (
        first_seen_df.join(canonical_stats_df.unionByName(extra_stats_df), column_keys)
        .join(record_counts_df, "source_system")
        .select(
            *column_keys,
            "first_batch",
            "filled_count",
            null_count.alias("null_count"),
            "least_value"
        )
    )


def count_validation_losses(
    exports_df: DataFrame, key_lists: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the full export rows that validation would drop, per source and named list of required keys.

    ``exports_df`` must include lineage columns. Duplicates are counted in a single aggregation on a row hash,
    and every key list is evaluated from those counts.
    """
    key_checks = array(*(all_not_null(keys) for keys in key_lists.values())).alias(
        "key_checks"
    )
    row_count = col("count")
    has_keys = col("has_keys")
    per_key_list = explode_structs(
        make_struct(
            key_list=lit(name),
            has_keys=get("key_checks", index),
            survivors=lit(1) if keys else row_count,
        )
        for index, (name, keys) in enumerate(key_lists.items())
    )
    return (
        exports_df.groupBy(
            unhex(record_fingerprint()),
            "source_system",
            "file_name",
            "ingest_date",
            key_checks,
        )
        .count()
        .select("source_system", row_count, per_key_list)
        .groupBy("key_list", "source_system")
        .agg(
            F.sum(row_count).alias("rows_in"),
            F.sum(when(has_keys, 0).otherwise(row_count)).alias("null_key_rows"),
            F.sum(when(has_keys, row_count - col("survivors")).otherwise(0)).alias(
                "repeated_rows"
            ),
            F.sum(when(has_keys, col("survivors")).otherwise(0)).alias("rows_out"),
        )
    )
