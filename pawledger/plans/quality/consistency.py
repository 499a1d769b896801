"""Consistency checks across rows and layers: amount reconciliation, tax, dates and attribute conflicts."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from pawledger.functions.clock import to_utc_date
from pawledger.functions.core import explode_structs, make_struct
from pawledger.functions.money import TAX_RATE, to_report_amount, compute_tax, total
from pawledger.functions.values import folded, parse_as_type
from pawledger.operators.columns import lead_with
from pawledger.operators.expectations import Rule, get_failing_rows
from pawledger.operators.joins import look_up
from pawledger.plans.quality.expectations import fingerprinted
from pawledger.plans.silver.derived import Silver
from pawledger.plans.silver.model import INVOICES, PETS, VISITS, cast_exports

IMMUTABLE_PET_ATTRIBUTES = ("species", "gender", "birth_date", "microchip_number")
TAX_TOLERANCE = Decimal("0.01")

# Catch dates that parse, and therefore reach silver, but are implausible. Null dates pass these rules.
DATE_RULES = (
    Rule("before_birth", "(visit_date < birth_date) IS NOT TRUE"),
    Rule("over_a_year_ahead", "(datediff(visit_date, recorded_on) > 366) IS NOT TRUE"),
)


def build_invoice_funnel(exports: DataFrame) -> DataFrame:
    """Return, per source, the row counts and amounts dropped at each step and loaded into invoice_fact.

    Rows are aggregated per record and then per invoice, so no step needs all of an invoice's rows at once.
    """
    ranking_cols = INVOICES.ranking(["invoice_amount"])
    source_df = fingerprinted(exports).withColumn(
        "amount", to_report_amount(parse_as_type("invoice_amount", "decimal(18,2)"))
    )
    status = (
        when(isnull("invoice_id"), "no_id")
        .when(INVOICES.rejects, "rejected")
        .otherwise("superseded")
    )
    record_cols = [
        "fingerprint",
        *INVOICES.natural_key,
        *ranking_cols,
        "amount",
        status.alias("fate"),
    ]

    # One accepted record per invoice is loaded; the rest count as superseded.
    duplicate_count = col("count") - 1
    is_accepted = col("fate") == "superseded"
    loaded_count = is_accepted.cast("bigint")
    loaded_amount = when(
        is_accepted, F.max(struct(*ranking_cols))["invoice_amount"]
    ).otherwise(0)
    outcomes = array(
        _outcome_struct(
            lit("duplicate"),
            F.sum(duplicate_count),
            F.sum(duplicate_count * col("amount")),
        ),
        _outcome_struct(
            col("fate"), count("*") - loaded_count, F.sum("amount") - loaded_amount
        ),
        _outcome_struct(lit("loaded"), loaded_count, loaded_amount),
    )
    return (
        cast_exports(source_df)
        .groupBy(record_cols)
        .count()
        .groupBy(*INVOICES.natural_key, "fate")
        .agg(outcomes.alias("outcomes"))
        .select("source_system", inline("outcomes"))
        .filter("rows > 0")
        .groupBy("source_system", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            total("amount", digits=28).alias("amount_total"),
        )
    )


def _outcome_struct(name: Column, row_count: Column, amount: Column) -> Column:
    return make_struct(
        outcome=name, rows=row_count, amount=to_report_amount(amount, digits=28)
    )


def find_tax_mismatches(
    silver: Silver, rate: Decimal = TAX_RATE, tolerance: Decimal = TAX_TOLERANCE
) -> DataFrame:
    """Return current invoices whose tax is missing or differs from the expected tax beyond the rounding tolerance."""
    is_missing = isnull("tax_amount")
    tax_gap = col("tax_gap")
    return (
        lead_with(
            silver.read(INVOICES, "visit_id", "invoice_amount", "tax_amount"),
            "source_system",
        )
        .withColumn("expected_tax", compute_tax("invoice_amount", rate))
        .withColumn(
            "tax_gap", to_report_amount(zeroifnull("tax_amount") - col("expected_tax"))
        )
        .filter(is_missing | (F.abs(tax_gap) > tolerance))
        .withColumn(
            "problem",
            when(is_missing, "missing")
            .when(tax_gap < 0, "undercharged")
            .otherwise("overcharged"),
        )
    )


def find_misdated_visits(
    silver: Silver, rules: Sequence[Rule] = DATE_RULES
) -> DataFrame:
    """Return current visits whose date is inconsistent with the pet's birth date or the record's creation date."""
    visits = silver.read(VISITS, "pet_id", "visit_date", "created_at")
    visit_dates = look_up(
        visits, silver.read(PETS, "birth_date"), PETS.natural_key
    ).select(
        "source_system",
        "visit_id",
        "pet_id",
        "visit_date",
        "birth_date",
        to_utc_date("created_at").alias("recorded_on"),
    )
    return get_failing_rows(visit_dates, rules)


def find_attribute_conflicts(
    exports: DataFrame, attributes: Sequence[str] = IMMUTABLE_PET_ATTRIBUTES
) -> DataFrame:
    """Return each pet's conflicting attributes with their majority value, ignoring case and surrounding spaces."""
    pet_key_cols = ["pet_id", "source_system"]
    unpivoted_attributes = explode_structs(
        make_struct(attribute_name=lit(name), value=folded(name)) for name in attributes
    )
    records = (
        fingerprinted(exports)
        .filter("pet_id IS NOT NULL")
        .select("fingerprint", *pet_key_cols, *attributes)
        .distinct()
    )
    return (
        records.groupBy(*pet_key_cols, *attributes)
        .count()
        .select(*pet_key_cols, "count", unpivoted_attributes)
        .filter("value <> ''")
        .groupBy(*pet_key_cols, "attribute_name", "value")
        .agg(F.sum("count").alias("records"))
        .groupBy(*pet_key_cols, "attribute_name")
        .agg(
            count("*").alias("value_count"),
            F.sum("records").alias("record_count"),
            F.min(struct(-col("records"), "value"))["value"].alias("majority_value"),
            F.max("records").alias("majority_count"),
        )
        .filter("value_count > 1")
        .transform(lead_with, "source_system")
    )
