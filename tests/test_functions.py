"""Edge case tests for the column expressions. All malformed inputs are synthetic."""

import hashlib
import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from pawledger.functions.clock import (
    timestamp_literal,
    month_end,
    month_index,
    to_utc_date,
    format_utc_timestamp,
)
from pawledger.functions.hashing import content_hash, in_sample, concat_sha256
from pawledger.functions.money import compute_tax
from pawledger.functions.values import full_name, parse_as_type
from tests.support import make_df, to_sorted_tuples, values

CAST_CASES = {
    "date": {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2024",
                "2024-1-1",
                "2024-01-01 00:00:00",
                "2024-01-01\n",
                "٢٠٢٤-01-01",
            ]
        ),
    },
    "timestamp": {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-11-03 01:30:00.5 ": datetime(2024, 11, 3, 1, 30, 0, 500_000),
        **dict.fromkeys(
            [
                "2024-01-01 24:00:00",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00.1234567",
                "2024-01-01",
            ]
        ),
    },
    "decimal(5,2)": {
        "007.5": Decimal("7.50"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "999.994": Decimal("999.99"),
        "0." + "4" * 60: Decimal("0.44"),
        **dict.fromkeys(
            ["999.995", "9" * 60, "1e2", "+1", ".5", "5.", "1,000", " ", "NaN"]
        ),
    },
    "bigint": {
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
    },
    "boolean": {" TRUE ": True, "false": False, "yes": None, "1": None},
}


@pytest.mark.parametrize("data_type", CAST_CASES)
def test_parse_as_type_accepts_only_expected_format(spark, data_type):
    df = make_df(spark, "text string", [(text,) for text in CAST_CASES[data_type]])
    assert (
        dict(to_sorted_tuples(df.select("text", parse_as_type("text", data_type))))
        == CAST_CASES[data_type]
    )


def test_parse_as_type_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="cannot be read as 'binary'"):
        parse_as_type("text", "binary")


def reference_split_line(line: str) -> tuple | None:
    """Split a CSV line into fields with a character-level state machine. Return None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else tuple(field or None for field in fields)


def test_only_content_hash_distinguishes_null_positions_and_field_boundaries(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("x", ""), ("x||y", None), ("x", "y")],
    )
    hashed_df = df.select(
        concat_sha256(["a", "b"]).alias("joined"),
        content_hash(["a", "b"]).alias("content"),
    )
    assert set(values(hashed_df, "joined")) == {
        hashlib.sha256(text).hexdigest() for text in (b"x", b"x||", b"x||y")
    }
    assert len(set(values(hashed_df, "content"))) == 5


def test_samples_are_deterministic_and_independent(spark):
    def sample_ids(num_partitions: int, seed: int, label: str) -> set[int]:
        return set(
            values(
                spark.range(20_000)
                .repartition(num_partitions)
                .filter(in_sample(["id"], 0.1, seed, label)),
                "id",
            )
        )

    baseline_ids = sample_ids(1, 42, "a")
    assert len(baseline_ids) == pytest.approx(2000, abs=200)
    assert sample_ids(5, 42, "a") == baseline_ids
    assert len(sample_ids(1, 42, "b") & baseline_ids) == pytest.approx(200, abs=70)
    assert len(sample_ids(1, 43, "a") & baseline_ids) == pytest.approx(200, abs=70)
    with pytest.raises(ValueError, match="sampling rate"):
        in_sample(["id"], 5, 42, "a")


@pytest.mark.parametrize(
    "moment",
    [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 999_999)],
)
def test_date_and_timestamp_conversions_use_utc(spark, moment):
    result_df = spark.range(1).select(
        to_utc_date(timestamp_literal(moment)),
        format_utc_timestamp(timestamp_literal(moment)),
    )
    assert to_sorted_tuples(result_df) == [
        (moment.date(), f"{moment:%Y-%m-%d %H:%M:%S}")
    ]


def test_month_index_is_continuous_across_years(spark):
    december = month_index(lit(date(2023, 12, 5)))
    month_ends_df = spark.range(3).select(
        month_end(december + col("id").cast("int")).alias("end")
    )
    assert values(month_ends_df, "end") == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_tax_rounds_half_away_from_zero(spark):
    amounts_df = make_df(
        spark,
        "amount decimal(10,2)",
        [(Decimal("0.25"),), (Decimal("-0.25"),), (None,)],
    )
    assert values(amounts_df.select(compute_tax("amount").alias("tax")), "tax") == [
        None,
        Decimal("-0.05"),
        Decimal("0.05"),
    ]


def test_full_name_skips_null_parts(spark):
    names_df = make_df(
        spark,
        "first string, last string",
        [("A", "B"), ("A", None), (None, "B"), (None, None)],
    )
    assert values(
        names_df.select(full_name("first", "last").alias("name")), "name"
    ) == [None, "A", "A B", "B"]
