"""Tests for surrogate keys. A small hash bit width forces collisions that would otherwise take billions of IDs."""

import pytest

from pawledger.operators.keys import KeyCollisionError, KeyPlan, with_unique_key
from pawledger.plans.silver.derived import DerivedSilver
from pawledger.plans.silver.key_registry import KeyRegistry
from pawledger.plans.silver.model import INVOICES, OWNERS, PETS, VISITS
from pawledger.plans.silver.store import SilverStore
from tests.support import make_exports, make_df, to_sorted_tuples, values

SMALL_BIT_WIDTH = 3


def make_distinct_records(spark, id_suffixes):
    entities = ("visit", "invoice", "pet", "owner")
    return make_exports(
        spark,
        *(
            {f"{entity}_id": f"{entity}{suffix}" for entity in entities}
            for suffix in id_suffixes
        ),
    )


def test_colliding_ids_get_unique_stable_keys(spark, lakehouse):
    registry = KeyRegistry(lakehouse, SMALL_BIT_WIDTH)
    registry.register(make_distinct_records(spark, range(50, 70)), 0, ["pet"])
    initial_keys = dict(
        to_sorted_tuples(registry.read(), "natural_id", "surrogate_key")
    )
    all_records_df = make_distinct_records(spark, range(10, 70))
    plan = registry.register(all_records_df, 1, ["pet"])

    keys = to_sorted_tuples(registry.read(), "natural_id", "surrogate_key")
    assert len(keys) == len({key for _, key in keys}) == 60
    assert initial_keys.items() <= set(keys)
    assert (
        to_sorted_tuples(plan.add_key(all_records_df, "pet"), "pet_id", "pet_key")
        == keys
    )


def test_same_id_in_different_sources_gets_distinct_keys(spark, lakehouse):
    registry = KeyRegistry(lakehouse)
    registry.register(
        make_exports(spark, {}, {}, {"source_system": "hospital_b"}, {"pet_id": None}),
        0,
        ["pet"],
    )
    assert (
        len(set(values(registry.read(), "surrogate_key")))
        == registry.read().count()
        == 2
    )


def test_unresolved_key_collision_raises(spark):
    schema = (
        "entity string, source_system string, natural_id string, surrogate_key bigint"
    )
    with pytest.raises(KeyCollisionError, match="pet ids would get the key -5"):
        KeyPlan.of_issued(
            make_df(spark, schema, [("pet", "a", "P1", -5), ("pet", "a", "P2", -5)])
        )


def test_rows_without_existing_keys_get_unique_keys(spark):
    assert (
        len(
            set(
                values(
                    with_unique_key(spark.range(100), ["id"], "key", SMALL_BIT_WIDTH),
                    "key",
                )
            )
        )
        == 100
    )


def test_rebuilt_tables_have_consistent_keys_after_collisions(spark):
    rejected_df = make_exports(
        spark, *({"visit_id": f"early{i}", "doctor_id": None} for i in range(20))
    )
    silver = DerivedSilver(
        make_distinct_records(spark, range(30)).union(rejected_df), SMALL_BIT_WIDTH
    )
    visit_keys = to_sorted_tuples(
        silver.read(VISITS, "visit_key"), "visit_id", "visit_key"
    )
    assert len({key for _, key in visit_keys}) == 30
    assert (
        to_sorted_tuples(silver.whole(INVOICES), "visit_id", "visit_key") == visit_keys
    )


def test_merged_tables_have_consistent_keys_after_collisions(spark, lakehouse):
    store = SilverStore(lakehouse, [PETS], SMALL_BIT_WIDTH)
    store.merge(make_distinct_records(spark, range(20, 30)), 0)
    store.merge(make_distinct_records(spark, range(25)), 1)
    pets = store.whole(PETS).toArrow()
    assert len(set(values(pets, "pet_key"))) == 30
    assert set(to_sorted_tuples(store.whole(PETS, as_of=0))) <= set(
        to_sorted_tuples(pets)
    )
    assert to_sorted_tuples(pets, "owner_id", "owner_key") == to_sorted_tuples(
        store.whole(OWNERS), "owner_id", "owner_key"
    )
