"""Tests for the incremental bronze load."""

from dataclasses import replace
from datetime import date

import pytest
from pawledger.plans.bronze.archive import archive_rows, stream_archive
from pawledger.plans.bronze.entities import extract_entity
from pawledger.sources.config import parse_sources
from tests.support import make_exports, to_sorted_tuples, values


def make_sources(base_dir, *enabled_sources):
    return parse_sources(
        {
            name: {"path": str(base_dir / name), "enabled": True}
            for name in enabled_sources
        }
    )


def test_entity_can_be_streamed_to_any_sink(spark, lakehouse, tmp_path):
    for doctor_id in ("D1", None):
        archive_rows(
            lakehouse, "exports", make_exports(spark, {"doctor_id": doctor_id})
        )
        writer = extract_entity(stream_archive(lakehouse), "user").writeStream.trigger(
            availableNow=True
        )
        writer.start(
            str(tmp_path / "people"), checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
    users_df = spark.read.parquet(str(tmp_path / "people"))
    assert to_sorted_tuples(users_df, "user_id", "user_type") == [
        ("D1", "DOCTOR"),
        ("O1", "OWNER"),
    ]
