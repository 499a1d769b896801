"""Daily revenue per hospital, updated incrementally as invoices and visits are corrected.

A correction can change an amount, move an invoice to another visit, or move a visit and all its
invoices to another day or hospital. Each batch therefore retracts the affected visits' previous
contributions and adds their current ones. Unaffected report rows are not rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pawledger.functions.money import net_amount, total
from pawledger.operators.columns import union_by_name
from pawledger.operators.joins import look_up, near_keys_of
from pawledger.operators.versions import apply_changes, get_latest_records
from pawledger.plans.gold.billing import is_paid
from pawledger.plans.silver.model import INVOICES, VISITS, SilverTable, cast_exports
from pawledger.session import run_concurrently
from pawledger.storage import KeyedTable, Lakehouse, materialize
from pawledger.streaming.runner import run_available_batches

_GRAIN = ["source_system", "hospital_id", "revenue_date"]
_RANKINGS = {
    VISITS: VISITS.ranking(["visit_date", "hospital_id"]),
    INVOICES: INVOICES.ranking(),
}
_VISIT_KEY = VISITS.natural_key


def billing_versions(exports: DataFrame) -> DataFrame:
    """Select the export rows and columns needed to compute revenue. Supports streaming input."""
    columns = dict.fromkeys(
        [
            *_VISIT_KEY,
            "invoice_id",
            *_RANKINGS[VISITS],
            *_RANKINGS[INVOICES],
            "landed_at",
        ]
    )
    return cast_exports(exports).filter(VISITS.accepts).select(*columns)


def revenue_table(lakehouse: Lakehouse) -> KeyedTable:
    """Return the report table of invoice count, net revenue and paid revenue per hospital and day."""
    return lakehouse.keyed_table("live_daily_revenue", _GRAIN)


def track_daily_revenue(lakehouse: Lakehouse, versions: DataFrame) -> None:
    """Update the report table from a stream of :func:`billing_versions`."""
    run_available_batches(
        versions, lakehouse, "live_daily_revenue", partial(_apply_batch, lakehouse)
    )


def _state(lakehouse: Lakehouse, table: SilverTable) -> KeyedTable:
    return lakehouse.keyed_table(f"live_{table.entity}_state", table.natural_key)


def _apply_batch(lakehouse: Lakehouse, batch: DataFrame, batch_id: int) -> None:
    report_table = revenue_table(lakehouse)
    previous_report_df = report_table.read_before(batch_id)
    previous_rows = (
        {}
        if previous_report_df is None
        else _read_affected_rows(lakehouse, batch, batch_id)
    )

    def upsert_state(table: SilverTable) -> DataFrame:
        """Upsert the batch into the state table and return the affected rows after the update."""
        state_table = _state(lakehouse, table)
        changes_df = batch.filter(table.accepts)
        state_table.upsert(
            apply_changes(
                previous_rows.get(table),
                changes_df,
                table.natural_key,
                _RANKINGS[table],
            ),
            batch_id,
        )
        if not previous_rows:
            return state_table.read()
        return get_latest_records(
            union_by_name([previous_rows[table], changes_df]),
            table.natural_key,
            _RANKINGS[table],
        )

    contributions_df = _compute_revenue_deltas(
        *run_concurrently(
            lakehouse.spark,
            [partial(upsert_state, VISITS), partial(upsert_state, INVOICES)],
        )
    )
    if previous_rows:
        contributions_df = union_by_name(
            [
                previous_report_df,
                contributions_df,
                _compute_revenue_deltas(
                    previous_rows[VISITS], previous_rows[INVOICES], sign=-1
                ),
            ]
        )
    daily_totals_df = contributions_df.groupBy(_GRAIN).agg(
        F.sum("invoice_count").alias("invoice_count"),
        total("net_revenue").alias("net_revenue"),
        total("paid_revenue").alias("paid_revenue"),
        count("visit_id").alias("changes"),
    )
    report_table.upsert(
        daily_totals_df.filter("changes > 0").drop("changes"),
        batch_id,
        delete_when=col("invoice_count") == 0,
    )


def _read_affected_rows(
    lakehouse: Lakehouse, batch: DataFrame, batch_id: int
) -> dict[SilverTable, DataFrame]:
    """Read the pre-batch state of the visits that a batch references or may move an invoice from, and all their invoices.

    Every state table scan is filtered before the shuffle.
    """
    invoice_changelog_df = _state(lakehouse, INVOICES).entries(batch_id - 1)
    candidate_invoices_df = near_keys_of(
        invoice_changelog_df, batch, INVOICES.natural_key
    )
    visit_keys_df = materialize(
        batch.select(_VISIT_KEY)
        .union(candidate_invoices_df.select(_VISIT_KEY))
        .distinct()
    )
    invoice_keys_df = materialize(
        near_keys_of(invoice_changelog_df, visit_keys_df, _VISIT_KEY).select(
            INVOICES.natural_key
        )
    )

    def read_state(
        table: SilverTable, keys_df: DataFrame
    ) -> tuple[SilverTable, DataFrame]:
        state_df = _state(lakehouse, table).read_before(
            batch_id, partial(near_keys_of, batch=keys_df, on=table.natural_key)
        )
        return table, materialize(
            look_up(state_df, visit_keys_df, _VISIT_KEY, "left_semi")
        )

    return dict(
        run_concurrently(
            lakehouse.spark,
            [
                partial(read_state, VISITS, visit_keys_df),
                partial(read_state, INVOICES, invoice_keys_df),
            ],
        )
    )


def _compute_revenue_deltas(
    visits_df: DataFrame, invoices_df: DataFrame, sign: int = 1
) -> DataFrame:
    visit_totals_df = invoices_df.groupBy(_VISIT_KEY).agg(
        (sign * count("*")).alias("invoice_count"),
        (sign * total(net_amount())).alias("net_revenue"),
        (sign * total(net_amount(), where=is_paid())).alias("paid_revenue"),
    )
    return visit_totals_df.join(
        visits_df.select(
            *_VISIT_KEY, "hospital_id", col("visit_date").alias("revenue_date")
        ),
        _VISIT_KEY,
    )
