"""Change detection, record lineage and load history for the silver tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, row_number, struct, when

from pawledger.functions.clock import to_utc_date
from pawledger.functions.core import make_struct
from pawledger.operators.columns import lead_with, union_by_name
from pawledger.operators.sequences import earlier, cumulative_window
from pawledger.operators.versions import diff_snapshots
from pawledger.plans.silver.model import INVOICES, SilverTable, cast_exports


def classify_merge_actions(
    before: DataFrame, after: DataFrame, table: SilverTable
) -> DataFrame:
    """Label each post-merge row as inserted, updated or unchanged. Timestamp-only changes count as unchanged."""
    attributes = struct(*table.attributes)
    action = (
        when(isnull("old"), "inserted")
        .when(col("old") == attributes, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select(*table.natural_key, attributes.alias("old")),
        table.natural_key,
        "left",
    )
    return joined.select(
        "source_system",
        table.id,
        *table.attributes,
        "created_at",
        "updated_at",
        action.alias("merge_action"),
    )


def _select_invoice_changes(diff: DataFrame, change_type: Column) -> DataFrame:
    return diff.select(
        "source_system",
        "invoice_id",
        change_type.alias("change_type"),
        col("old.invoice_amount").alias("old_amount"),
        col("new.invoice_amount").alias("new_amount"),
        col("old.payment_status").alias("old_status"),
        col("new.payment_status").alias("new_status"),
    )


def get_upserted_invoices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the invoices inserted or updated between two snapshots, with their old and new amount and status."""
    diff = diff_snapshots(before, after, INVOICES.natural_key, INVOICES.attributes)
    return _select_invoice_changes(
        diff, when(isnull("old"), "inserted").otherwise("updated")
    )


def get_repaired_invoices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the invoices removed or reverted by a repair, with their old and new amount and status."""
    diff = diff_snapshots(
        before, after, INVOICES.natural_key, [*INVOICES.attributes, "created_at"]
    )
    return _select_invoice_changes(
        diff, when(isnull("new"), "removed").otherwise("reverted")
    )


def build_record_lineage(exports: DataFrame, table: SilverTable) -> DataFrame:
    """Return each silver record's version count and the first delivery that contained its current version."""
    ranking = table.ranking()
    versions = (
        cast_exports(exports)
        .filter(table.accepts)
        .groupBy(*table.natural_key, *ranking)
        .agg(
            F.min(struct("landed_at", "file_path")).alias("delivery"),
            count("*").alias("rows"),
        )
    )
    current_version = F.max(struct(*ranking, "delivery"))
    lineage = versions.groupBy(table.natural_key).agg(
        current_version["updated_at"].alias("updated_at"),
        current_version["delivery"]["file_path"].alias("file_path"),
        current_version["delivery"]["landed_at"].alias("landed_at"),
        F.min("delivery.landed_at").alias("first_landed_at"),
        count("*").alias("version_count"),
        F.sum("rows").alias("row_count"),
    )
    return lead_with(lineage, "source_system")


def build_daily_table_history(exports: DataFrame, table: SilverTable) -> DataFrame:
    """Count the inserts and updates to a silver table per source and landing date.

    No daily snapshots are built. Each record's latest version per day is compared with its latest version from
    all previous days, so window partitions hold one row per landing date regardless of how often a record was sent.
    """
    daily_key = ["source_system", "landing_date"]
    typed_exports = cast_exports(exports).withColumn(
        "landing_date", to_utc_date("landed_at")
    )
    preceding_window = earlier(
        Window.partitionBy(table.natural_key).orderBy("landing_date")
    )
    change_flags = (
        typed_exports.filter(table.accepts)
        .groupBy(table.id, *daily_key)
        .agg(
            F.max(
                make_struct(updated_at="updated_at", state=struct(*table.attributes))
            ).alias("best")
        )
        .withColumn("standing", F.max("best").over(preceding_window))
        .selectExpr(
            *daily_key,
            "standing IS NULL AS inserts",
            "best > standing AND best.state <> standing.state AS updates",
        )
    )
    running_window = cumulative_window(
        Window.partitionBy("source_system").orderBy("landing_date")
    )
    return (
        union_by_name([change_flags, typed_exports.select(daily_key)])
        .groupBy(daily_key)
        .agg(
            count_if("inserts").alias("inserted_count"),
            count_if("updates").alias("updated_count"),
        )
        .select(
            *daily_key,
            row_number().over(running_window).alias("version_no"),
            "inserted_count",
            "updated_count",
            F.sum("inserted_count").over(running_window).alias("total_rows"),
        )
    )
