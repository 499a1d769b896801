"""Visit-level billing aggregates, the basis for all revenue metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from pawledger.functions.money import net_amount
from pawledger.plans.silver.derived import Silver
from pawledger.plans.silver.model import INVOICES, VISITS

HOSPITAL_KEY = ["source_system", "hospital_id"]
AMOUNT_COLUMNS = ["invoice_amount", "tax_amount", "discount_amount"]


def is_paid() -> Column:
    """Return whether an invoice has been paid."""
    return col("payment_status") == "Paid"


def is_open() -> Column:
    """Return whether an invoice is outstanding. An invoice with an unknown status is neither paid nor open."""
    return col("payment_status").isin("Pending", "Failed")


def is_emergency() -> Column:
    """Return whether a visit was an emergency. The result is never null."""
    return col("appointment_type").eqNullSafe("Emergency")


def aggregate_billed_visits(
    silver: Silver, *visit_columns: str, keep_unbilled: bool = False
) -> DataFrame:
    """Return one row per invoiced visit with its invoice totals. ``keep_unbilled`` adds unbilled visits with null totals.

    Invoices are aggregated before the join to visits, so the join is one-to-one and cannot be skewed,
    and a row count gives the number of visits without an extra distinct aggregation.
    """
    net = net_amount()
    invoice_totals = (
        silver.read(INVOICES, "visit_id", *AMOUNT_COLUMNS, "payment_status")
        .groupBy(VISITS.natural_key)
        .agg(
            count("*").alias("invoices"),
            count_if(is_paid()).alias("paid_invoices"),
            F.sum("invoice_amount").alias("revenue"),
            F.sum("tax_amount").alias("tax"),
            F.sum("discount_amount").alias("discount"),
            F.sum(net).alias("net"),
            F.sum(when(is_open(), net)).alias("open_net"),
        )
    )
    return silver.read(VISITS, *visit_columns).join(
        invoice_totals, VISITS.natural_key, "left" if keep_unbilled else "inner"
    )
