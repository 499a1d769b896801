"""Invoice calculations. Amounts use decimal types throughout, so totals are exact and deterministic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from pawledger.functions.core import ColumnOrName, as_column

TAX_RATE = Decimal("0.18")


def net_amount() -> Column:
    """Return the invoice amount plus tax minus discount, treating a null tax or discount as 0."""
    return (
        col("invoice_amount") + zeroifnull("tax_amount") - zeroifnull("discount_amount")
    )


def compute_tax(amount: ColumnOrName, rate: Decimal = TAX_RATE) -> Column:
    """Compute the tax on an amount, rounded to the cent (half away from zero)."""
    return (as_column(amount) * rate).cast("decimal(10,2)")


def to_report_amount(amount: ColumnOrName, digits: int = 18) -> Column:
    """Cast an amount to two decimal places for reporting, replacing null with 0."""
    return zeroifnull(amount).cast(f"decimal({digits},2)")


def total(
    amount: ColumnOrName, where: Column | None = None, digits: int = 18
) -> Column:
    """Sum an amount, optionally filtered by ``where``, and cast the result with :func:`to_report_amount`."""
    return to_report_amount(
        F.sum(amount if where is None else when(where, as_column(amount))), digits
    )
