"""Track pending invoices until they are paid or fail.

A settlement can arrive before its Pending row, and a late Pending row with an earlier timestamp can
make an old settlement the relevant one. Statuses can therefore never be evicted, which would overload
the streaming state store. They are persisted in a table instead, and each micro-batch recomputes the
invoices it affects.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from pawledger.functions.clock import timestamp_literal
from pawledger.operators.columns import lead_with
from pawledger.operators.joins import look_up, with_keys_of
from pawledger.plans.silver.model import INVOICES, cast_exports
from pawledger.storage import KeyedTable, Lakehouse
from pawledger.streaming.runner import run_available_batches

OVERDUE_AFTER = timedelta(hours=720)

_INVOICE_KEY = INVOICES.natural_key
_MICROSECOND = timedelta(microseconds=1)


def status_events(exports: DataFrame) -> DataFrame:
    """Extract timestamped Pending, Paid and Failed events from export rows. Supports streaming DataFrames."""
    return (
        cast_exports(exports)
        .select(*_INVOICE_KEY, "updated_at", "payment_status", "landed_at")
        .filter(
            "invoice_id IS NOT NULL AND updated_at IS NOT NULL AND payment_status IN ('Pending', 'Paid', 'Failed')"
        )
    )


def compute_settlements(events: DataFrame) -> DataFrame:
    """Return each invoice's earliest Pending time and its first settlement at or after that time.

    Invoices that were never pending are excluded. Paid takes precedence over Failed on equal timestamps.
    """
    status = col("payment_status")
    event_time = col("updated_at")
    pending_df = (
        events.filter(status == "Pending")
        .groupBy(_INVOICE_KEY)
        .agg(F.min(event_time).alias("pending_since"))
    )
    paid_at = F.min(when(status == "Paid", event_time))
    settled_at = F.min(when(status != "Pending", event_time))
    outcome = when(paid_at == settled_at, "Paid").when(settled_at.isNotNull(), "Failed")
    return (
        look_up(events, pending_df, _INVOICE_KEY, "inner")
        .filter(event_time >= col("pending_since"))
        .groupBy(*_INVOICE_KEY, "pending_since")
        .agg(settled_at.alias("settled_at"), outcome.alias("outcome"))
    )


def _settlement_table(lakehouse: Lakehouse) -> KeyedTable:
    return lakehouse.keyed_table("invoice_settlements", _INVOICE_KEY)


def track_settlements(lakehouse: Lakehouse, events: DataFrame) -> None:
    """Incrementally update the settlements table from a stream of :func:`status_events`."""
    run_available_batches(
        events, lakehouse, "invoice_settlements", partial(_apply_batch, lakehouse)
    )


def _apply_batch(lakehouse: Lakehouse, batch: DataFrame, batch_id: int) -> None:
    status_log = lakehouse.append_table("invoice_statuses", clustered_by=["invoice_id"])
    events = status_log.read([status_log.append(batch.drop("landed_at"), batch_id)])
    if (previous_events := status_log.read_before(batch_id)) is not None:
        events = events.unionByName(with_keys_of(previous_events, events, _INVOICE_KEY))
    _settlement_table(lakehouse).upsert(compute_settlements(events), batch_id)


def read_settlements(
    lakehouse: Lakehouse, now: date | datetime, overdue_after: timedelta = OVERDUE_AFTER
) -> DataFrame:
    """Read the settlements table, adding the time to settle and an overdue flag that also covers open invoices."""
    # Subtracting timestamps would follow the session's wall clock, which jumps with daylight saving time.
    wait_micros = unix_micros(
        coalesce("settled_at", timestamp_literal(now))
    ) - unix_micros("pending_since")
    wait_seconds = call_function("div", wait_micros, lit(10**6))
    return lead_with(_settlement_table(lakehouse).read(), "source_system").withColumns(
        {
            "wait_seconds": when(isnotnull("settled_at"), wait_seconds),
            "is_overdue": wait_micros > overdue_after // _MICROSECOND,
        }
    )
