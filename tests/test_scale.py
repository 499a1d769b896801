"""Tests for the physical plan properties that jobs need to scale far beyond the size of the test data."""

import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr, least, lit, sha2, spark_partition_id, when

from pawledger.catalog import QUERIES
from pawledger.operators.dedup import first_per_key, split_duplicate_candidates
from pawledger.operators.joins import look_up, near_keys_of, with_keys_of
from pawledger.operators.versions import compute_upserts
from pawledger.plans.bronze.archive import archive_rows
from pawledger.plans.history.changes import get_upserted_invoices
from pawledger.plans.history.withdrawal import withdraw_deliveries
from pawledger.plans.identity.matching import generate_owner_pairs
from pawledger.plans.periods import LOAD_CUTOFFS
from pawledger.plans.silver.key_registry import KeyRegistry
from pawledger.plans.silver.model import HOSPITALS, INVOICES, PETS
from pawledger.plans.silver.quarantine import quarantine_batch, quarantine_table
from pawledger.plans.silver.records import append_new_records
from pawledger.plans.silver.store import SilverStore, load_silver
from pawledger.session import default_setting, run_concurrently
from pawledger.sources.exports import split_by_landing_period, read_exports
from pawledger.storage import Lakehouse, materialize
from pawledger.streaming import revenue, settlement
from pawledger.streaming.runner import backfill
from tests.support import make_exports, to_sorted_tuples, values, version


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def cramped(spark):
    """Return a session with automatic broadcast joins disabled and a skew threshold of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.mark.parametrize("join", [look_up, with_keys_of])
def test_skew_join_splits_hot_key_even_when_other_side_is_aggregated(
    cramped, plan_of, join
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = cramped.range(30_000, numPartitions=8).select(
        key.alias("key"), sha2(col("id").cast("string"), 512)
    )
    joined_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_merge_filters_target_table_before_shuffle(cramped, plan_of):
    table = Lakehouse.fresh(cramped).keyed_table("numbers", ["id"])
    df = cramped.range(100).withColumn("time", col("id"))
    for batch_id in (0, 1):
        table.upsert(df, batch_id)
    plan_above_scan = plan_of(compute_upserts(table, df, 2, ["time"])).partition(
        "FileScan"
    )[0]
    assert (
        "BroadcastHashJoin"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )


@pytest.fixture
def written_plans(cramped, monkeypatch):
    """Capture the physical plan of each Parquet write in the `cramped` session, with its output path as the first line."""
    cramped.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        if writer._spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
            plans.append(
                f"{path}\n{writer._df._jdf.queryExecution().executedPlan().toString()}"
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def assert_scans_filtered(plans: list[str], tables: list[str]) -> None:
    """Assert that every scan of the tables prunes other sources' partitions and is filtered by key before the first shuffle."""
    scanned_tables = set()
    for plan in plans:
        for scan in re.finditer(
            rf"FileScan.*Location: \S+ paths\)\[[^,\]]*/({'|'.join(tables)})/.*", plan
        ):
            scanned_tables.add(scan[1])
            assert (
                re.search(r"PartitionFilters: \[[^\]]*= hospital_a", scan[0])
                and "hospital_b" not in scan[0]
            )
            assert (
                "BroadcastHashJoin"
                in plan[: scan.start()].rpartition("Exchange hashpartitioning")[2]
            )
    assert scanned_tables == set(tables)


class TestSmallBatchScanPruning:
    @pytest.fixture
    def rows(self, cramped):
        """Return same-day exports from two sources, plus a correction from the first source a month later."""
        correction = {
            "landed_at": datetime(2025, 2, 11),
            "updated_timestamp": "2025-02-01 00:00:00",
        }
        return make_exports(cramped, {}, {"source_system": "hospital_b"}, correction)

    CUTOFFS = (date(2025, 2, 1),)

    @pytest.mark.parametrize(
        ("load", "tables"),
        [
            (
                load_silver,
                [
                    "export_records",
                    "owner_master",
                    "pet_master",
                    "visit_fact",
                    "invoice_fact",
                ],
            ),
        ],
    )
    def test_merge_prunes_scans(self, cramped, rows, written_plans, load, tables):
        lakehouse = Lakehouse.fresh(cramped)
        for batch_id, batch_df in enumerate(
            split_by_landing_period(rows, self.CUTOFFS)
        ):
            written_plans.clear()
            load(lakehouse, batch_df, batch_id)
        assert_scans_filtered(
            [re.sub(r"FileScan.*/batch_id=1/.*", "", plan) for plan in written_plans],
            tables,
        )

    @pytest.mark.parametrize(
        ("prepare", "track", "tables"),
        [
            (
                revenue.billing_versions,
                revenue.track_daily_revenue,
                ["live_visit_state", "live_invoice_state"],
            ),
            (
                settlement.status_events,
                settlement.track_settlements,
                ["invoice_statuses"],
            ),
        ],
    )
    def test_streaming_prunes_scans(
        self, cramped, rows, written_plans, prepare, track, tables
    ):
        lakehouse = Lakehouse.fresh(cramped)
        for stream in backfill(prepare(rows), self.CUTOFFS):
            written_plans.clear()
            track(lakehouse, stream)
        assert_scans_filtered(
            [re.sub(r"FileScan.*/batch_id=1/.*", "", plan) for plan in written_plans],
            tables,
        )

    def test_time_travel_and_replay_prune_scans(self, cramped, rows, written_plans):
        store = SilverStore(Lakehouse.fresh(cramped), [INVOICES])
        archive_rows(store.lakehouse, "exports", rows)
        for batch_id, batch_df in enumerate(
            split_by_landing_period(rows, self.CUTOFFS)
        ):
            store.merge(batch_df, batch_id)
        materialize(get_upserted_invoices(*store.stored(INVOICES).changes_since(0)))
        assert_scans_filtered(
            [re.sub(r"FileScan.*-changes/.*", "", written_plans[-1])], ["invoice_fact"]
        )
        withdraw_deliveries(store, "landed_at > '2025-02-01'")
        (archive_scan,) = re.findall(
            r"FileScan.*/raw_export_archive/.*", written_plans[-1]
        )
        assert "EqualTo(source_system,hospital_a)" in archive_scan


def get_write_plans(plans: list[str], table: str) -> list[str]:
    """Return the plans that write to the given table."""
    return [plan for plan in plans if f"/{table}/" in plan.partition("\n")[0]]


def test_only_rows_with_duplicate_keys_are_dedup_candidates(spark):
    df = spark.range(1000).withColumn(
        "key", when(col("id") >= 2, least("id", lit(998)))
    )
    unique_df, candidates_df = split_duplicate_candidates(df, ["key"])
    assert values(unique_df, "id") == list(range(2, 998))
    assert values(candidates_df, "id") == [0, 1, 998, 999]


def test_silver_load_limits_codegen_method_size_for_jit_compilation(
    cramped, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    limits = []
    cramped.conf.unset(conf_key)
    monkeypatch.setattr(
        SilverStore, "merge", lambda *_: limits.append(cramped.conf.get(conf_key))
    )
    load_silver(Lakehouse.fresh(cramped), make_exports(cramped, {}), 0)
    assert [*limits, cramped.conf.get(conf_key, None)] == ["8000", None]


def test_bloom_filter_has_far_fewer_words_than_batch_keys(spark, plan_of):
    stored_df = spark.range(400_000).withColumn("source_system", lit("hospital_a"))
    filtered_df = near_keys_of(
        stored_df, stored_df.where("id % 2 = 0"), ["id", "source_system"]
    )
    assert (
        max(
            map(
                int,
                re.findall(r"pmod\(xxhash64\([^)]*\), (\d+)\)", plan_of(filtered_df)),
            )
        )
        < 100_000
    )
    counts_by_parity = dict(
        to_sorted_tuples(filtered_df.groupBy(col("id") % 2).count())
    )
    assert counts_by_parity[0] == 200_000 and counts_by_parity[1] < 8_000


def test_quarantine_avoids_shuffle_and_key_registry_sorts_ids_once(
    cramped, written_plans
):
    lakehouse = Lakehouse.fresh(cramped)
    exports_df = materialize(make_exports(cramped, {"owner_email": "invalid"}))
    quarantine_batch(lakehouse, exports_df, 0)
    for batch_id in (0, 1):
        KeyRegistry(lakehouse).register(exports_df, batch_id)
    assert values(quarantine_table(lakehouse).read(), "error_reason") == [
        "email_invalid"
    ]
    assert (
        "Exchange" not in get_write_plans(written_plans, "data_quality_quarantine")[0]
    )
    assert [
        plan.count("Window [")
        for plan in get_write_plans(written_plans, "key_registry")
    ] == [1, 1]


def test_merge_deduplicates_hospitals_before_sort_and_looks_up_only_missing_parents(
    cramped, written_plans
):
    store = SilverStore(Lakehouse.fresh(cramped), [HOSPITALS, PETS])
    hospital_versions = [version(1), version(2, hospital_name="South"), version(3)]
    orphan = {"pet_id": "P2", "owner_id": "O2", "owner_email": "invalid"}
    store.merge(
        materialize(
            make_exports(
                cramped, *hospital_versions, {"owner_email": "invalid"}, orphan
            )
        ),
        0,
    )
    assert values(store.whole(HOSPITALS), "hospital_name") == ["North"]
    assert values(store.whole(PETS).where("owner_key IS NULL"), "pet_id") == ["P2"]
    assert (
        "HashAggregate"
        in get_write_plans(written_plans, "hospital_master")[0].rpartition("Sort ")[2]
    )
    assert "email" not in get_write_plans(written_plans, "pet_master")[0]


def test_duplicate_lookup_is_exact_and_avoids_hashing_batch(cramped, written_plans):
    lakehouse = Lakehouse.fresh(cramped)
    null_fields = dict.fromkeys(
        ["visit_id", "treatment_id", "invoice_id", "updated_timestamp"]
    )
    append_new_records(lakehouse, make_exports(cramped, {}, null_fields), 0)
    batch_df = materialize(
        make_exports(
            cramped,
            {},
            null_fields,
            {"dosage": "1"},
            *[{**null_fields, "dosage": "2"}] * 2,
        )
    )
    assert values(append_new_records(lakehouse, batch_df, 1), "dosage") == ["1", "2"]
    (lookup_plan,) = [
        plan for plan in written_plans if re.search("FileScan.*/export_records/", plan)
    ]
    assert "sha2" not in lookup_plan


def test_owner_pairs_for_skewed_names_are_complete_and_spread_across_partitions(
    cramped,
):
    name = when(col("id") < 250, "ann lee").otherwise("anne lee").alias("name")
    owners_df = cramped.range(300).select(
        col("id").alias("owner"), name, expr("1 born"), expr("1 owner_state")
    )
    pairs = to_sorted_tuples(
        generate_owner_pairs(materialize(owners_df), chunk_size=20).select(
            "one", "other", spark_partition_id()
        )
    )
    assert sorted(sorted(pair[:2]) for pair in pairs) == [
        [a, b] for a in range(300) for b in range(a + 1, 300)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in pairs).values())
        < len(pairs) / 10
    )


def test_first_per_key_partially_deduplicates_before_shuffle(spark, plan_of):
    plan = plan_of(
        first_per_key(spark.range(9).withColumn("key", col("id") % 2), ["key"], ["id"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_landing_period_filter_is_pushed_down_to_every_scan(spark, data_dirs, plan_of):
    _, middle_batch_df, _ = split_by_landing_period(
        read_exports(spark, data_dirs["realistic"]), LOAD_CUTOFFS
    )
    pushed_filters = re.findall(
        r"PushedFilters: .*GreaterThanOrEqual\(landed_at.*LessThan\(",
        plan_of(middle_batch_df, "formatted"),
    )
    assert len(pushed_filters) == 5


@pytest.mark.parametrize(
    "name",
    ["monthly_active_pets"],
)
def test_calendar_and_total_queries_avoid_cross_joins_and_python_udfs(
    spark, data_dirs, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dirs["realistic"]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_default_setting_respects_explicit_config_and_is_reverted_on_exit(cramped):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_setting(cramped, explicit_key, 1), default_setting(
        cramped, unset_key, 7
    ):
        assert [cramped.conf.get(explicit_key), cramped.conf.get(unset_key)] == [
            "32",
            "7",
        ]
    assert [cramped.conf.get(explicit_key), cramped.conf.get(unset_key, None)] == [
        "32",
        None,
    ]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
        )
    assert finished == [3]
