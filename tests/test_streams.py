"""Tests for the stateful streaming jobs, restarting each job after every input batch."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from pawledger.plans.bronze.archive import archive_rows, read_archive
from pawledger.plans.silver.records import append_new_records
from pawledger.streaming import monitor, revenue, settlement
from pawledger.streaming.landing import archive_feed
from pawledger.streaming.runner import MissingCheckpointError, backfill
from tests.support import (
    make_exports,
    failing_writes,
    reopen_lakehouse,
    to_sorted_tuples,
    version,
)


def stream_deliveries(spark, transform, *batches):
    """Return an iterator yielding a stream of transformed rows after each batch. Batch n (1-based) lands on March n."""
    rows = [
        {**row, "landed_at": datetime(2025, 3, day)}
        for day, batch in enumerate(batches, start=1)
        for row in batch
    ]
    return backfill(
        transform(make_exports(spark, *rows)),
        [date(2025, 3, day + 1) for day in range(1, len(batches))],
    )


def test_revenue_applies_corrections_exactly_once_after_failure(spark, lakehouse):
    streams = stream_deliveries(
        spark,
        revenue.billing_versions,
        [version(2), version(2, invoice_id="I2", payment_status="Pending")],
        [
            version(3, invoice_id=None, visit_date="2025-01-20"),
            version(1, invoice_amount="999"),
        ],
        [
            version(
                4, invoice_id="I2", visit_id="V2", hospital_id="H2", invoice_amount="32"
            )
        ],
    )

    def run_and_collect_revenue(stream):
        revenue.track_daily_revenue(reopen_lakehouse(lakehouse), stream)
        return to_sorted_tuples(
            revenue.revenue_table(lakehouse).read().drop("source_system")
        )

    assert run_and_collect_revenue(next(streams)) == [
        ("H1", date(2025, 1, 10), 2, Decimal(236), Decimal(118))
    ]

    date_correction_stream = next(streams)
    with failing_writes(lakehouse, "live_daily_revenue"), pytest.raises(
        StreamingQueryException
    ):
        run_and_collect_revenue(date_correction_stream)
    assert run_and_collect_revenue(date_correction_stream) == [
        ("H1", date(2025, 1, 20), 2, Decimal(236), Decimal(118))
    ]

    assert run_and_collect_revenue(next(streams)) == [
        ("H1", date(2025, 1, 20), 1, Decimal(118), Decimal(118)),
        ("H2", date(2025, 1, 10), 1, Decimal(50), Decimal(50)),
    ]


def test_settlement_handles_late_arriving_pending_event(spark, lakehouse):
    batches = [
        [version(3, payment_status="Failed"), version(3, payment_status="Paid")],
        [version(5, payment_status="Pending")],
        [version(2, payment_status="Pending")],
    ]
    states = []
    for stream in stream_deliveries(spark, settlement.status_events, *batches):
        settlement.track_settlements(reopen_lakehouse(lakehouse), stream)
        invoices_df = settlement.read_settlements(
            lakehouse, now=datetime(2025, 3, 7, 0, 0, 0, 1)
        )
        states.append(
            to_sorted_tuples(
                invoices_df, "pending_since", "outcome", "wait_seconds", "is_overdue"
            )
        )
    assert states == [
        [],
        [(datetime(2025, 2, 5), None, None, True)],
        [(datetime(2025, 2, 2), "Paid", 86400, False)],
    ]


def test_monitor_persists_counts_and_alerts_above_five_percent_failure_rate(
    spark, lakehouse
):
    for stream in stream_deliveries(
        spark, monitor.verdicts, [{"pet_name": None}], [{}] * 19
    ):
        monitor.monitor_quality(reopen_lakehouse(lakehouse), stream)
    periods = to_sorted_tuples(
        monitor.monitor_table(lakehouse).read(),
        "period_end",
        "row_count",
        "failed_rows",
        "is_alert",
    )
    assert periods == [
        (datetime(2025, 3, 2), 1, 1, True),
        *((datetime(2025, 3, day), 20, 1, False) for day in range(3, 9)),
        (datetime(2025, 3, 9), 19, 0, False),
    ]


@pytest.mark.parametrize("job", [archive_feed])
def test_stream_rejects_populated_table_without_checkpoint(spark, lakehouse, job):
    archive_rows(lakehouse, "exports", make_exports(spark, {}))
    append_new_records(lakehouse, make_exports(spark, {}), 0)
    with pytest.raises(MissingCheckpointError, match="is missing"):
        job(lakehouse, next(stream_deliveries(spark, lambda df: df, [version(2)])))


def test_archive_keeps_duplicates_and_rerun_without_new_data_is_noop(spark, lakehouse):
    for batch_id, stream in enumerate(
        stream_deliveries(spark, lambda df: df, [{}, {}], [{}])
    ):
        assert [archive_feed(lakehouse, stream), archive_feed(lakehouse, stream)] == [
            [batch_id],
            [],
        ]
    assert to_sorted_tuples(read_archive(lakehouse), "batch_id") == [(0,), (0,), (1,)]
