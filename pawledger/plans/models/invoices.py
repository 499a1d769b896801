"""Models that predict invoice amounts and payment failures."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exp,
    greatest,
    lit,
    ln,
    sort_array,
)

from pawledger.operators.joins import look_up
from pawledger.operators.learning import predict_probability, predict_value
from pawledger.plans.silver.derived import Silver
from pawledger.plans.silver.model import INVOICES, TREATMENTS, VISITS
from pawledger.storage import materialize

ANOMALY_FACTOR = 3

_VISIT_KEY = VISITS.natural_key


def _split_by_date(
    invoices: DataFrame, start_date: date, end_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split invoices by visit date into a training set (before the period) and a test set (within it)."""
    visit_date = col("visit_date")
    history_df = materialize(invoices.filter(visit_date <= end_date))
    return history_df.filter(visit_date < start_date), history_df.filter(
        visit_date >= start_date
    )


def predict_payment_failures(
    silver: Silver, start_date: date, end_date: date
) -> DataFrame:
    """Return the predicted failure probability and actual outcome for each settled invoice in the period.

    To avoid leakage, only features known at issue time are used: payment method, amount and appointment type.
    """
    status = col("payment_status")
    features = ["payment_method", "appointment_type", "log_amount"]
    invoices = (
        silver.read(
            INVOICES, "visit_id", "invoice_amount", "payment_method", "payment_status"
        )
        .filter(status.isin("Paid", "Failed"))
        .transform(
            look_up,
            silver.read(VISITS, "visit_date", "appointment_type"),
            _VISIT_KEY,
            "inner",
        )
        .withColumns(
            {"log_amount": ln("invoice_amount"), "is_failed": status == "Failed"}
        )
        .select(*INVOICES.natural_key, "visit_date", *features, "is_failed")
    )
    train_df, test_df = _split_by_date(invoices, start_date, end_date)
    predictions = predict_probability(
        train_df, test_df, features, "is_failed", "failure_score"
    )
    return predictions.select(
        "source_system", "invoice_id", "is_failed", "failure_score"
    )


def predict_invoice_amounts(
    silver: Silver,
    start_date: date,
    end_date: date,
    anomaly_factor: int = ANOMALY_FACTOR,
) -> DataFrame:
    """Predict the amount of each invoice in the period and flag anomalous actual amounts.

    Treatments, appointment type and hospital affect the price multiplicatively, so the target is the log amount.
    """
    features = ["care", "appointment_type", "hospital", "log_treatments"]
    amounts = silver.read(INVOICES, "visit_id", "invoice_amount")
    invoices = look_up(
        amounts, _build_visit_features(silver, amounts), _VISIT_KEY, "inner"
    ).select(*INVOICES.natural_key, "invoice_amount", "visit_date", *features)
    train_df, test_df = _split_by_date(invoices, start_date, end_date)
    predictions = predict_value(
        train_df, test_df, features, ln("invoice_amount"), "log_expected"
    )
    expected = exp("log_expected")
    is_in_range = col("invoice_amount").between(
        expected / anomaly_factor, expected * anomaly_factor
    )
    return predictions.select(
        "source_system",
        "invoice_id",
        "invoice_amount",
        expected.alias("expected_amount"),
        (~is_in_range).alias("is_unusual"),
    )


def _build_visit_features(silver: Silver, invoices: DataFrame) -> DataFrame:
    """Build features for each invoiced visit, including its treatment names and log treatments per invoice."""
    visit_treatments = (
        silver.read(TREATMENTS, "visit_id", "treatment_name")
        .groupBy(_VISIT_KEY)
        .agg(
            sort_array(collect_set("treatment_name")).alias("care"),
            count("*").alias("treatments"),
        )
    )
    return (
        silver.read(VISITS, "visit_date", "hospital_id", "appointment_type")
        .join(
            invoices.groupBy(_VISIT_KEY).agg(count("*").alias("invoices")), _VISIT_KEY
        )
        .join(visit_treatments, _VISIT_KEY, "left")
        .withColumn("care", coalesce("care", array()))
        .withColumn("hospital", concat_ws("/", "source_system", "hospital_id"))
        .withColumn(
            "log_treatments", ln(greatest(col("treatments") / col("invoices"), lit(1)))
        )
    )
