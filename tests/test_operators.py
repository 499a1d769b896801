"""Tests for the generic operators, using hand-written cases and brute-force reference implementations."""

import itertools
import random
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, lag, lit

from pawledger.operators import columns, dedup
from pawledger.operators.expectations import (
    ExistenceRule,
    Rule,
    get_failing_rows,
    find_missing_references,
)
from pawledger.operators.faults import Defect, inject_duplicates, inject_defects
from pawledger.operators.graph import connected_components, transitive_closure
from pawledger.operators.joins import likely_with_keys_of, with_keys_of
from pawledger.operators.sequences import (
    fill_gaps,
    rank_descending,
    with_running_totals,
)
from pawledger.operators.similarity import find_similar_texts
from pawledger.operators.versions import get_latest_records, compute_upserts
from tests.support import make_df, to_sorted_tuples


class TestColumns:
    def test_rename_keeps_leftmost_column_on_name_collision(self, spark):
        df = make_df(spark, "animal_id int, pet_id int, `a.b` int", [(1, 2, 3)])
        renamed_df = columns.rename_columns(
            df, {"animal_id": "pet_id", "absent": "ignored"}
        )
        assert (renamed_df.columns, to_sorted_tuples(renamed_df)) == (
            ["pet_id", "a.b"],
            [(1, 3)],
        )

    def test_drop_duplicate_columns_is_positional_and_case_sensitive(self, spark):
        deduplicated_df = columns.drop_duplicate_columns(
            spark.sql("SELECT 1 AS a, 2 AS b, 3 AS a, 4 AS A")
        )
        assert (deduplicated_df.columns, to_sorted_tuples(deduplicated_df)) == (
            ["a", "b", "A"],
            [(1, 2, 4)],
        )

    def test_rename_round_trips_swapped_column_names(self, spark):
        df = make_df(spark, "a int, b int, c int", [(1, 2, 3)])
        column_map = {"b": "a", "a": "b"}
        source_df = columns.to_source_columns(df, column_map)
        assert source_df.columns == ["b", "a", "c"]
        assert columns.rename_columns(source_df, column_map).first() == df.first()

    def test_conform_to_schema_casts_adds_and_drops_columns(self, spark):
        df = make_df(
            spark,
            "extra int, day string, size bigint",
            [(0, "x", 2**40), (0, "2024-01-02", 7)],
        )
        schema = {"day": "date", "size": "int", "absent": "decimal(5,2)"}
        conformed_df = columns.conform_to_schema(df, schema)
        assert conformed_df.dtypes == list(schema.items())
        assert to_sorted_tuples(conformed_df) == [
            (None, None, None),
            (date(2024, 1, 2), 7, None),
        ]

    def test_union_matches_columns_by_name(self, spark):
        dfs = [
            make_df(spark, "a int, b int", [(1, 2)]),
            make_df(spark, "c int, a int", [(3, 4)]),
        ]
        assert to_sorted_tuples(columns.union_by_name(dfs)) == [
            (1, 2, None),
            (4, None, 3),
        ]
        with pytest.raises(ValueError, match="nothing to union"):
            columns.union_by_name([])

    def test_unpivot_returns_one_row_per_role(self, spark):
        df = make_df(
            spark,
            "o string, d string, field string, site int",
            [("Ann", None, "Teeth", 7)],
        )
        roles = {"OWNER": {"name": "o"}, "DOCTOR": {"name": "d", "field": "field"}}
        people_df = columns.unpivot_roles(df, "role", roles, keep=["site"])
        assert to_sorted_tuples(people_df) == [
            ("DOCTOR", None, "Teeth", 7),
            ("OWNER", "Ann", None, 7),
        ]


@pytest.mark.parametrize(
    ("keys", "kept"),
    [
        (["a"], [(1, None, 1), (1, 1, 1)]),
        (["a", "b"], [(1, 1, 1)]),
        ([], [(None, 1, 1), (1, None, 1), (1, None, 2), (1, 1, 1)]),
    ],
)
def test_validate_drops_null_keys_and_duplicates_only_when_keys_are_given(
    spark, keys, kept
):
    df = make_df(
        spark,
        "a int, b int, stamp int",
        [(1, None, 2), (1, None, 1), (1, 1, 1), (None, 1, 1)],
    )
    assert to_sorted_tuples(dedup.validate(df, keys, ignoring=["stamp"])) == kept


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    df = make_df(spark, "a int, b int", [(1, None), (None, 1)])
    assert to_sorted_tuples(
        dedup.null_safe_anti_join(
            df, make_df(spark, "a int, b int", [(1, None)]), ["a", "b"]
        )
    ) == [(None, 1)]


class TestExpectations:
    def test_rule_fails_when_condition_is_null(self, spark):
        rules = [Rule("too_small", "n > 0"), Rule("odd", "n % 2 = 0")]
        failing_df = get_failing_rows(
            make_df(spark, "n int", [(2,), (1,), (0,), (None,)]), rules
        )
        assert to_sorted_tuples(failing_df) == [
            (None, "odd,too_small", 2),
            (0, "too_small", 1),
            (1, "odd", 1),
        ]

    def test_existence_rule_is_scoped_and_never_matches_null(self, spark):
        df = make_df(
            spark, "site string, code string", [("a", "x"), ("b", "x"), ("a", None)]
        )
        reference_df = make_df(
            spark, "site string, code string", [("a", "x"), ("a", "x"), ("a", None)]
        )
        missing_df = find_missing_references(
            df,
            [ExistenceRule("listed", "code", reference_df, scope="site")],
            keep=["site"],
        )
        assert to_sorted_tuples(missing_df) == [
            ("a", "listed", None),
            ("b", "listed", "x"),
        ]


def test_fault_injection_affects_requested_fraction_of_rows(spark):
    df = spark.range(1, 4001).withColumn("amount", col("id"))
    rows_with_defects = to_sorted_tuples(
        inject_defects(df, ["id"], [Defect("hit", "amount", "-amount")], 0.25, seed=1)
    )
    assert all(
        (amount < 0) == is_defective for _, amount, is_defective in rows_with_defects
    )
    assert sum(
        is_defective for _, _, is_defective in rows_with_defects
    ) == pytest.approx(1000, abs=120)
    rows_with_duplicates = to_sorted_tuples(inject_duplicates(df, ["id"], 0.25, seed=1))
    assert len(rows_with_duplicates) == pytest.approx(5000, abs=120)
    assert sorted(set(rows_with_duplicates)) == to_sorted_tuples(df)


def test_upserts_match_latest_records_regardless_of_batch_order(spark, lakehouse):
    schema = "key int, time int, value string, created int"
    order_by = ["time", "value"]
    first_df = make_df(
        spark,
        schema,
        [(1, 5, None, 9), (2, None, "z", 1), (3, 1, "a", 1), (4, 1, "alone", 1)],
    )
    second_df = make_df(
        spark, schema, [(1, 4, "older", 2), (2, 1, "dated", None), (3, 1, "b", 3)]
    )
    latest = [(1, 5, None, 2), (2, 1, "dated", 1), (3, 1, "b", 1), (4, 1, "alone", 1)]
    assert (
        to_sorted_tuples(
            get_latest_records(
                first_df.union(second_df), ["key"], order_by, ["created"]
            )
        )
        == latest
    )
    for name, stored_df, changes_df, expected in [
        ("one", first_df, second_df, latest[:3]),
        ("other", second_df, first_df, latest),
    ]:
        table = lakehouse.keyed_table(name, ["key"])
        table.upsert(stored_df, 0)
        assert (
            to_sorted_tuples(
                compute_upserts(table, changes_df, 1, order_by, ["created"])
            )
            == expected
        )


def test_bloom_filter_false_positives_are_not_upserted(spark, lakehouse, monkeypatch):
    saturated_filter = partial(likely_with_keys_of, words=1024)
    monkeypatch.setattr(
        "pawledger.operators.joins.likely_with_keys_of", saturated_filter
    )
    stored_df, changes_df = (
        spark.range(*bounds).withColumn("time", lit(1))
        for bounds in [(60_000,), (59_999, 120_000)]
    )
    assert saturated_filter(stored_df, changes_df, ["id"]).count() > 1
    table = lakehouse.keyed_table("numbers", ["id"])
    table.upsert(stored_df, 0)
    assert compute_upserts(table, changes_df, 1, ["time"]).count() == changes_df.count()
    assert to_sorted_tuples(with_keys_of(stored_df, changes_df, ["id"])) == [
        (59_999, 1)
    ]


def test_small_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_keys = {
        key
        for (key,) in to_sorted_tuples(
            likely_with_keys_of(spark.range(10_000), spark.range(100), ["id"], words=16)
        )
    }
    assert matched_keys >= set(range(100))
    assert len(matched_keys) < 1_300


class TestSequences:
    @pytest.fixture
    def rows(self, spark):
        rng = random.Random(0)
        amounts = [
            Decimal(cents) / 100
            for cents in (0, 0, 1, -1, -5000, 99, 100, 101, 10**6, 10**6 + 1, 10**15)
        ]
        rows = [
            (rng.choice("aab"), rng.randrange(6), number, rng.choice(amounts))
            for number in range(300)
        ]
        return make_df(
            spark, "key string, block int, number int, amount decimal(18,2)", rows
        )

    def test_running_totals_match_builtin_window_functions(self, rows):
        window = Window.partitionBy("key").orderBy("block", "number")
        expected_df = rows.select(
            "*", lag("block").over(window), F.sum("amount").over(window)
        )
        assert to_sorted_tuples(
            with_running_totals(rows, ["key"], "block", ["number"], {"total": "amount"})
        ) == to_sorted_tuples(expected_df)

    @pytest.mark.parametrize(("within", "dense"), [([], False), (["key"], True)])
    def test_ranks_match_builtin_window_functions(self, rows, within, dense):
        rank = (dense_rank() if dense else F.rank()).over(
            Window.partitionBy(*within).orderBy(desc("amount"))
        )
        assert to_sorted_tuples(
            rank_descending(rows, "amount", "rank", within, dense)
        ) == to_sorted_tuples(rows.select("*", rank))

    def test_gaps_are_filled_with_zeros(self, spark):
        df = make_df(spark, "key string, step int, n int", [("a", 2, 7), ("a", 4, 8)])
        filled_df = fill_gaps(df, ["key"], "step", lit(1), lit(5))
        assert to_sorted_tuples(filled_df, "step", "n") == [
            (1, 0),
            (2, 7),
            (3, 0),
            (4, 8),
            (5, 0),
        ]


class TestGraphs:
    def test_connected_components_of_long_chain_star_and_cycle(self, spark):
        chain = random.Random(0).sample(range(60), 60)
        star = [(150, leaf) for leaf in range(100, 200)]
        cycle = [(300, 301), (301, 302), (302, 300), (400, 400)]
        edges_df = make_df(
            spark, "a int, b int", [*itertools.pairwise(chain), *star, *cycle]
        )
        components = [range(60), range(100, 200), range(300, 303)]
        assert to_sorted_tuples(connected_components(edges_df)) == [
            (node, nodes[0]) for nodes in components for node in nodes[1:]
        ]

    def test_transitive_closure_handles_long_paths_and_cycles(self, spark):
        edges_df = make_df(
            spark,
            "a int, b int",
            [*itertools.pairwise(range(10)), (20, 21), (21, 20), (9, None)],
        )
        expected = [
            *itertools.combinations(range(10), 2),
            *itertools.product((20, 21), repeat=2),
        ]
        assert to_sorted_tuples(transitive_closure(edges_df)) == expected


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous, costs = costs, [row]
        for column, right_char in enumerate(right, start=1):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous[column] + 1,
                    previous[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowded_above", [0, 10_000])
def test_find_similar_texts_matches_brute_force(spark, crowded_above):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("aé🐕", weights=[6, 2, 1], k=rng.randrange(14)))
        for _ in range(400)
    }
    df = make_df(
        spark,
        "block int, text string",
        [*((1, text) for text in texts), (2, "aaaa"), (None, "aaa")],
    )
    actual = to_sorted_tuples(
        find_similar_texts(df, ["block"], "text", crowded_above),
        "left_text",
        "right_text",
        "edit_distance",
    )
    all_pairs = [
        (*pair, edit_distance(*pair))
        for pair in itertools.combinations(sorted(texts), 2)
    ]
    assert sorted((*sorted(row[:2]), row[2]) for row in actual) == [
        row for row in all_pairs if row[2] <= 2
    ]
