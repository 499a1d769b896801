"""Test each built-in query against its reference SQL, with property checks for columns that SQL cannot express."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pawledger.definitions import load_sql_definition
from pawledger.plans.export import queries as export
from pawledger.plans.quality import queries as quality
from pawledger.plans.silver import queries as silver
from pawledger.sources.dialects import COLUMN_MAPS
from tests.support import assert_matches, run_sql, to_sorted_tuples, values

pytestmark = pytest.mark.parametrize("data", ["realistic", "awkward", "empty"])


def is_unique_and_non_null(column: list) -> bool:
    return None not in column and len(set(column)) == len(column)


def test_surrogate_keys_are_unique_per_entity_and_stable_across_runs(results, data_dir):
    keys = results.of(silver.surrogate_keys, data_dir)
    assert is_unique_and_non_null(to_sorted_tuples(keys, "entity", "surrogate_key"))
    for first_run, first_run_key, key in to_sorted_tuples(
        keys, "first_run", "first_run_key", "surrogate_key"
    ):
        assert key is not None
        assert first_run_key == (key if first_run == 1 else None)


@pytest.mark.parametrize(
    ("query", "exact_sql", "estimate"),
    [
        (quality.approx_column_profile, "exact_column_profile", "approx_distinct"),
    ],
)
def test_approx_distinct_counts_are_within_five_percent(
    results, query, exact_sql, estimate, data_dir
):
    approx = results.of(query, data_dir)
    exact = run_sql(load_sql_definition(exact_sql), data_dir)
    groups = exact.drop_columns("distinct_count")
    assert_matches(approx, groups)
    pairs = zip(
        to_sorted_tuples(approx, *groups.column_names, estimate),
        to_sorted_tuples(exact),
        strict=True,
    )
    assert all(
        abs(actual[-1] - expected[-1]) <= min(expected[-1], max(2, 0.05 * expected[-1]))
        for actual, expected in pairs
    )


def is_plausible_sample_size(sample_size: int, population: pa.Table) -> bool:
    expected = 0.005 * population.num_rows
    return abs(sample_size - expected) <= 1 + 5 * math.sqrt(expected)


@pytest.mark.parametrize("query", [export.to_source_dialect])
def test_to_source_dialect_only_renames_columns(results, query, data_dir):
    renamed = results.of(query, data_dir)
    assert renamed.column_names == ["source_system", *COLUMN_MAPS["hospital_b"]]
    assert to_sorted_tuples(renamed) == to_sorted_tuples(
        results.of(export.denormalize_export, data_dir)
    )
