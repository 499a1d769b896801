"""Tests for table storage: atomic commits, idempotent retries and file retention."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from pawledger.storage import KeyedTable, Lakehouse, materialize, scratch_folder
from pawledger.storage.tables import EmptyTableError
from tests.support import make_df, reopen_lakehouse, to_sorted_tuples, values


def keyed(spark, **rows):
    return make_df(spark, "key string, value int", rows.items())


def test_append_is_idempotent_per_batch_id(spark, lakehouse):
    table = lakehouse.append_table("numbers", {"id": "bigint"})
    assert table.read().isEmpty()
    assert [
        table.append(spark.range(2)),
        table.append(spark.range(5), 0),
        table.append(spark.range(1)),
    ] == [0, 0, 1]
    assert to_sorted_tuples(table.read()) == [(0, 0), (0, 1), (1, 0)]
    assert table.read_before(0) is None
    assert values(table.read_before(1), "id") == [0, 1]


def test_uncommitted_files_are_ignored_but_not_deleted(spark, lakehouse):
    table = lakehouse.append_table("numbers", {"id": "bigint"})
    uncommitted_path = table.new_folder(0)
    spark.range(7, 8).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(uncommitted_path)
    assert table.batch_ids() == []
    table.append(spark.range(2), 0)
    assert (
        values(table.read(), "id")
        == values(lakehouse.register_batches(table, "", "bronze"), "id")
        == [0, 1]
    )
    assert values(spark.read.parquet(uncommitted_path), "id") == [7]


def test_failed_publish_keeps_previous_snapshot(spark, lakehouse):
    lakehouse.publish("report", spark.range(1), "It's a report", "gold")
    lakehouse.publish("report", spark.range(5, 7), "It's a report", "gold")
    with pytest.raises(PySparkException, match="planted"):
        lakehouse.publish(
            "report",
            spark.range(3).filter(raise_error("planted").isNull()),
            "It's a report",
            "gold",
        )
    assert values(lakehouse.snapshot_table("report").read(), "id") == [5, 6]
    assert values(spark.table(lakehouse.catalog_name("gold", "report")), "id") == [5, 6]
    assert (
        spark.catalog.getTable(lakehouse.catalog_name("gold", "report")).description
        == "It's a report"
    )


def test_time_travel_reflects_upserts_and_deletes_at_each_batch(spark, lakehouse):
    changes = [
        {"a": 1, "b": 1, "c": 0},
        {"b": 2, "c": 2},
        {"a": 0, "c": 3},
        {"a": 4, "b": 0},
        {"d": 5},
    ]
    for batch_id, rows in enumerate(changes):
        table = KeyedTable(spark, lakehouse.path("keyed"), ["key"], fold_after=2)
        table.upsert(keyed(spark, **rows), batch_id, delete_when=col("value") == 0)
    assert [version.is_full_copy for version in table.versions()] == [
        True,
        False,
        False,
        True,
        False,
    ]
    state = {}
    for batch_id, rows in enumerate(changes):
        state = {key: value for key, value in (state | rows).items() if value}
        assert to_sorted_tuples(table.read(as_of=batch_id)) == sorted(state.items())
        filtered_df = table.read_before(
            batch_id + 1, narrow=lambda df: df.filter("key = 'a'")
        )
        assert dict(to_sorted_tuples(filtered_df)).get("a") == state.get("a")


def test_upsert_skips_replayed_batch_and_rejects_out_of_order_batch(spark, lakehouse):
    table = lakehouse.keyed_table("keyed", ["key"])
    with pytest.raises(EmptyTableError):
        table.read()
    table.upsert(keyed(spark, a=1), 5)
    table.upsert(keyed(spark, a=2), 5)
    with pytest.raises(ValueError, match="too late"):
        table.upsert(keyed(spark, a=3), 4)
    assert to_sorted_tuples(table.read()) == [("a", 1)]


def test_replace_overwrites_stale_rows_without_consuming_batch_id(spark, lakehouse):
    table = lakehouse.keyed_table("keyed", ["key"])
    table.upsert(keyed(spark, a=1, b=1, c=1), 0)
    table.replace(keyed(spark, a=0, b=0).select("key"), keyed(spark, a=2))
    assert [to_sorted_tuples(df) for df in table.last_write()] == [
        [("a", 1), ("b", 1)],
        [("a", 2)],
    ]
    table.upsert(keyed(spark, d=3), 1)
    assert to_sorted_tuples(table.read()) == [("a", 2), ("c", 1), ("d", 3)]


def test_root_path_supports_special_characters(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path / "it's [a] lake"), prefix="odd_root_")
    lakehouse.append_table("numbers").append(spark.range(2))
    assert values(
        Lakehouse(spark, lakehouse.root).append_table("numbers").read(), "id"
    ) == [0, 1]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")


def test_out_of_band_appends_use_negative_batch_ids(spark, lakehouse):
    table = lakehouse.append_table("numbers")
    assert [table.append_aside(spark.range(1)), table.append(spark.range(1, 2), 0)] == [
        -1,
        0,
    ]
    assert table.append_aside(spark.range(2, 3)) == -2
    assert values(table.read_before(1), "id") == [0, 1, 2]


def test_publishing_new_snapshot_updates_catalog_schema(spark, lakehouse):
    lakehouse.publish("report", spark.range(1), "", "gold")
    lakehouse.publish("report", keyed(spark, a=1), "", "gold")
    assert spark.table(lakehouse.catalog_name("gold", "report")).first().asDict() == {
        "key": "a",
        "value": 1,
    }
    assert lakehouse.snapshot_table("report").editions() == [0, 1]


def test_publish_refuses_to_overwrite_unrelated_catalog_table(spark, lakehouse):
    lakehouse.publish("other", spark.range(1), "", "gold")
    spark.range(3).write.saveAsTable(
        unrelated_table := lakehouse.catalog_name("gold", "foreign")
    )
    other_lakehouse = Lakehouse(
        spark, scratch_folder(spark, "lakehouse"), lakehouse.prefix
    )
    with pytest.raises(ValueError, match="of another origin"):
        other_lakehouse.publish("foreign", keyed(spark, a=1), "", "gold")
    assert spark.table(unrelated_table).count() == 3


def test_keyed_table_partitions_by_source_and_registers_current_state_view(
    spark, lakehouse
):
    schema, state = "key string, source_system string, value int", {}
    changes = [
        [],
        [("a", "x/1", 1), ("b", "x/1", 1), ("a", "007", 1)],
        [("a", "x/1", 2), ("b", "x/1", 0)],
        [],
    ]
    for batch_id, rows in enumerate(changes):
        table = KeyedTable(
            spark, lakehouse.path("keyed"), ["key", "source_system"], fold_after=2
        )
        table.upsert(
            make_df(spark, schema, rows), batch_id, delete_when=col("value") == 0
        )
        table = reopen_lakehouse(lakehouse).keyed_table("keyed", table.keys)
        lakehouse.register_state(
            table, ["key", "source_system", "value", "unsent"], "", "silver"
        )
        state |= {row[:2]: row for row in rows}
        expected = sorted(row for row in state.values() if row[2])
        assert to_sorted_tuples(table.read()) == expected
        assert to_sorted_tuples(
            spark.table(lakehouse.catalog_name("silver", "keyed"))
        ) == [(*row, None) for row in expected]
    assert {Path(file).parent.name[:14] for file in table.read().inputFiles()} == {
        "source_system="
    }


def test_changes_since_returns_only_keys_written_after_batch(spark, lakehouse):
    table = lakehouse.keyed_table("keyed", ["key"])
    for batch_id, rows in enumerate(
        [{"a": 1, "b": 1, "c": 1}, {"a": 2, "d": 2}, {"a": 3, "b": 0}]
    ):
        table.upsert(keyed(spark, **rows), batch_id, delete_when=col("value") == 0)
    assert [dict(to_sorted_tuples(df)) for df in table.changes_since(0)] == [
        {"a": 1, "b": 1},
        {"a": 3, "d": 2},
    ]
    assert [to_sorted_tuples(df) for df in table.changes_since(2)] == [[], []]
