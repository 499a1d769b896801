"""Tests for the incremental silver load, table history, and rollback of faulty deliveries."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pawledger.plans.bronze.archive import archive_rows, read_archive
from pawledger.plans.history.withdrawal import withdraw_deliveries
from pawledger.plans.silver.model import (
    DOCTORS,
    HOSPITALS,
    INVOICES,
    OWNERS,
    PETS,
    VISITS,
)
from pawledger.plans.silver.quarantine import quarantine_table, validate_and_quarantine
from pawledger.plans.silver.records import append_new_records, record_table
from pawledger.plans.silver.store import SilverStore
from pawledger.sources.dialects import CANONICAL_COLUMNS
from tests.support import make_exports, to_sorted_tuples, values, version


def test_append_deduplicates_records_and_keeps_first_delivery(spark, lakehouse):
    first_df = make_exports(
        spark, {"file_path": "b"}, {"file_path": "a", "landed_at": datetime(2025, 2, 1)}
    )
    second_df = make_exports(
        spark, {"file_path": "c"}, {"file_path": "c", "source_system": "hospital_b"}
    )
    new_counts = [
        append_new_records(lakehouse, *batch).count()
        for batch in [(first_df, 0), (second_df, 1), (second_df, 1)]
    ]
    assert new_counts == [1, 1, 1]
    stored_rows = to_sorted_tuples(
        record_table(lakehouse).read(), "source_system", "file_name", "batch_id"
    )
    assert stored_rows == [("hospital_a", "b", 0), ("hospital_b", "c", 1)]


def test_late_arriving_parent_backfills_null_foreign_key(spark, lakehouse):
    store = SilverStore(lakehouse, [PETS])
    store.merge(make_exports(spark, version(2, owner_email="invalid")), 0)
    store.merge(make_exports(spark, version(1, pet_id="P2")), 1)
    (owner_key,) = values(store.whole(OWNERS), "owner_key")
    assert to_sorted_tuples(store.whole(PETS, as_of=0), "pet_id", "owner_key") == [
        ("P1", None)
    ]
    store.create_views()
    assert to_sorted_tuples(spark.sql("SELECT pet_id, owner_key FROM pet_master")) == [
        ("P1", owner_key),
        ("P2", owner_key),
    ]


def test_validation_returns_valid_records_and_quarantines_invalid_records_once(
    spark, lakehouse
):
    invalid_record = {"invoice_id": "I2", "invoice_amount": "0.004", "doctor_id": None}
    exports_df = make_exports(
        spark,
        {},
        invalid_record,
        invalid_record,
        {"invoice_id": None, "invoice_amount": "-1"},
    )
    for _ in range(2):
        valid_dfs = validate_and_quarantine(lakehouse, exports_df, [INVOICES])
    assert values(valid_dfs["invoice_fact"], "invoice_id") == ["I1"]
    ((reason, raw_data),) = to_sorted_tuples(
        quarantine_table(lakehouse).read(), "error_reason", "raw_data"
    )
    assert reason == "amount_not_positive,visit_missing"
    assert tuple(json.loads(raw_data)) == CANONICAL_COLUMNS
    assert invalid_record.items() <= json.loads(raw_data).items()


class TestWithdrawal:
    @staticmethod
    def deliver(store, batch_id, *overrides):
        exports_df = make_exports(store.lakehouse.spark, *overrides)
        archive_rows(store.lakehouse, "exports", exports_df)
        store.merge(append_new_records(store.lakehouse, exports_df, batch_id), batch_id)

    def test_records_are_reverted_or_deleted_and_restored_on_redelivery(
        self, lakehouse
    ):
        store = SilverStore(lakehouse, [INVOICES])
        versions = [
            version(day, invoice_amount=f"{day}00", file_path=f"file{day}")
            for day in (1, 2, 3)
        ]
        self.deliver(store, 0, *versions, {"invoice_id": "I2", "file_path": "file3"})
        original_keys = to_sorted_tuples(
            store.whole(INVOICES), "invoice_id", "invoice_key"
        )

        for faulty_file in ("file3", "file2"):
            withdraw_deliveries(store, col("file_path") == faulty_file)
        assert to_sorted_tuples(
            store.whole(INVOICES), "invoice_id", "invoice_amount"
        ) == [("I1", Decimal(100))]
        assert read_archive(lakehouse).count() == 4

        self.deliver(store, 1, {"invoice_id": "I2", "file_path": "file4"})
        assert (
            to_sorted_tuples(store.whole(INVOICES), "invoice_id", "invoice_key")
            == original_keys
        )

    def test_deleting_parent_leaves_no_dangling_foreign_keys(self, lakehouse):
        store = SilverStore(lakehouse, [PETS])
        self.deliver(
            store,
            0,
            {"owner_email": "invalid"},
            {"pet_id": "P2", "file_path": "faulty"},
        )
        withdraw_deliveries(store, "file_path = 'faulty'")
        assert store.whole(OWNERS).isEmpty()
        assert to_sorted_tuples(store.whole(PETS), "pet_id", "owner_key") == [
            ("P1", None)
        ]
