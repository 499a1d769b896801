"""Tests for the ML models, evaluated on held-out periods and a held-out source."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, format_string, lit

from pawledger.operators.learning import (
    assign_clusters,
    predict_probability,
    predict_value,
)
from pawledger.plans.models import customers, demand, invoices
from pawledger.plans.models import queries as models
from pawledger.plans.models.column_matching import suggest_map, compute_value_similarity
from pawledger.plans.periods import (
    LAST_HALF_YEAR_START,
    REPORTING_DATE,
    REPORTING_START,
)
from pawledger.plans.silver.derived import DerivedSilver, read_silver
from pawledger.plans.silver.model import INVOICES, VISITS
from pawledger.sources.dialects import COLUMN_MAPS
from pawledger.sources.exports import read_exports, read_feed
from pawledger.sources.registers import read_table
from tests.support import make_exports, make_df, to_sorted_tuples, values


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    negative_count = (~labels).sum()
    return (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * negative_count
    )


class ModifiedSilver:
    """Silver layer wrapper that modifies one table's rows to verify that a model does not depend on them."""

    def __init__(self, silver, table, alter):
        self.silver = silver
        self.table = table
        self.alter = alter

    def read(self, table, *columns):
        df = self.silver.read(table, *columns)
        return self.alter(df) if table is self.table else df


@pytest.mark.parametrize("data", ["large"])
class TestHeldOutAccuracy:
    @pytest.mark.parametrize(
        ("query", "outcome", "score", "least_area"),
        [
            (models.payment_failure_model, "is_failed", "failure_score", 0.65),
            (models.pet_return_model, "did_return", "return_score", 0.7),
        ],
    )
    def test_classifiers_meet_minimum_roc_auc(
        self, results, query, outcome, score, least_area, data_dir
    ):
        predictions = results.of(query, data_dir).to_pandas()
        assert predictions[score].between(0, 1).all()
        assert roc_auc(predictions[outcome], predictions[score]) >= least_area

    @pytest.mark.parametrize("query", [models.invoice_amount_model])
    def test_amount_predictions_beat_median_baseline(self, results, query, data_dir):
        predictions = results.of(query, data_dir).to_pandas()
        actual = predictions.invoice_amount.astype(float)
        predicted = predictions.expected_amount
        assert (predicted > 0).all()
        assert (actual - predicted).abs().mean() <= 0.7 * (
            actual - actual.median()
        ).abs().mean()
        assert (
            predictions.is_unusual
            == ((actual > 3 * predicted) | (actual < predicted / 3))
        ).all()

    @pytest.mark.parametrize("query", [models.visit_demand_forecast])
    def test_forecast_beats_previous_week_baseline(self, results, query, data_dir):
        forecast = results.of(query, data_dir).to_pandas()
        squared_errors = (
            forecast[["forecast_visits", "baseline_visits"]]
            .sub(forecast.actual_visits, axis=0)
            .pow(2)
            .sum()
        )
        assert (forecast.forecast_visits >= 0).all()
        assert squared_errors.forecast_visits <= 0.85 * squared_errors.baseline_visits

    @pytest.mark.parametrize("query", [models.owner_segments])
    def test_segments_have_low_within_cluster_variance(self, results, query, data_dir):
        owners = results.of(query, data_dir).to_pandas()
        log_features = np.log1p(
            owners[["recency_days", "visit_count", "total_amount"]].astype(float)
        )
        standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
        inertia = (
            (standardized - standardized.groupby(owners.segment).transform("mean"))
            .pow(2)
            .to_numpy()
            .sum()
        )
        assert set(owners.segment) == set(range(5))
        assert inertia <= 0.35 * standardized.pow(2).to_numpy().sum()


@pytest.mark.parametrize("data", ["realistic"])
class TestNoDataLeakage:
    def test_return_scores_ignore_future_visits(self, spark, results, data_dir):
        cutoff = LAST_HALF_YEAR_START - timedelta(days=1)
        truncated_silver = ModifiedSilver(
            read_silver(spark, data_dir),
            VISITS,
            lambda df: df.where(df.visit_date <= cutoff),
        )
        baseline = results.of(models.pet_return_model, data_dir)
        assert values(
            customers.predict_return_visits(truncated_silver, cutoff), "return_score"
        ) == values(baseline, "return_score")

    def test_forecast_ignores_future_visits(self, spark, results, data_dir):
        cutoff = date(2025, 12, 3)
        calendar_df = read_table(spark, data_dir, "holiday_calendar")
        truncated_silver = ModifiedSilver(
            read_silver(spark, data_dir),
            VISITS,
            lambda df: df.where(df.visit_date <= cutoff),
        )
        forecast_df = demand.forecast_visits(
            truncated_silver, calendar_df, REPORTING_START, cutoff
        )
        baseline = results.of(models.visit_demand_forecast, data_dir)
        assert values(forecast_df, "forecast_visits") == pytest.approx(
            values(baseline, "forecast_visits"), abs=1e-5
        )

    def test_failure_scores_ignore_holdout_labels(self, spark, results, data_dir):
        baseline = results.of(models.payment_failure_model, data_dir)
        overrides_df = spark.createDataFrame(
            baseline.select(INVOICES.natural_key)
        ).withColumn("forced", lit("Failed"))

        def override_payment_status(df):
            joined_df = df.join(overrides_df, INVOICES.natural_key, "left")
            return joined_df.withColumn(
                "payment_status", coalesce("forced", "payment_status")
            ).drop("forced")

        masked_silver = ModifiedSilver(
            read_silver(spark, data_dir), INVOICES, override_payment_status
        )
        scores_df = invoices.predict_payment_failures(
            masked_silver, LAST_HALF_YEAR_START, REPORTING_DATE
        )
        assert values(scores_df, "failure_score") == values(baseline, "failure_score")

    def test_amount_predictions_ignore_holdout_amounts(self, spark, results, data_dir):
        baseline = results.of(models.invoice_amount_model, data_dir)
        overrides_df = spark.createDataFrame(
            baseline.select(INVOICES.natural_key)
        ).withColumn("forced", lit(7))

        def override_invoice_amount(df):
            joined_df = df.join(overrides_df, INVOICES.natural_key, "left")
            return joined_df.withColumn(
                "invoice_amount", coalesce("forced", "invoice_amount")
            ).drop("forced")

        masked_silver = ModifiedSilver(
            read_silver(spark, data_dir), INVOICES, override_invoice_amount
        )
        predictions = invoices.predict_invoice_amounts(
            masked_silver, LAST_HALF_YEAR_START, REPORTING_DATE
        ).toArrow()
        assert set(values(predictions, "invoice_amount")) == {7}
        assert values(predictions, "expected_amount") == pytest.approx(
            values(baseline, "expected_amount"), rel=1e-5
        )


@pytest.mark.parametrize("data", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("query", [models.suggest_column_map])
def test_each_canonical_column_is_suggested_once(results, query, data_dir):
    suggestions = results.of(query, data_dir)
    assert values(suggestions, "source_column") == sorted(COLUMN_MAPS["hospital_e"])
    assert values(suggestions, "suggested_column") == sorted(
        COLUMN_MAPS["hospital_e"].values()
    )
    assert all(0 <= confidence <= 1 for confidence in values(suggestions, "confidence"))


@pytest.mark.parametrize("data", ["realistic"])
def test_suggestions_are_mostly_correct_regardless_of_column_order(
    spark, results, data_dir
):
    suggestions = to_sorted_tuples(
        results.of(models.suggest_column_map, data_dir),
        "source_column",
        "suggested_column",
    )
    assert len(set(suggestions) & COLUMN_MAPS["hospital_e"].items()) >= 40

    known_maps = {
        source: column_map
        for source, column_map in COLUMN_MAPS.items()
        if source != "hospital_e"
    }
    reversed_df = read_feed(spark, data_dir, "hospital_e").select(
        *reversed(COLUMN_MAPS["hospital_e"])
    )
    reversed_suggestions_df = suggest_map(
        reversed_df, read_exports(spark, data_dir, known_maps), known_maps
    )
    assert (
        to_sorted_tuples(reversed_suggestions_df, "source_column", "suggested_column")
        == suggestions
    )


def test_null_and_unseen_categories_are_scored(spark):
    train_df = make_df(
        spark,
        "kind string, failed boolean",
        [("bad", True), ("bad", False), *[("good", False)] * 9] * 5,
    )
    test_df = make_df(spark, "kind string", [("bad",), ("good",), ("unseen",), (None,)])
    scores = dict(
        to_sorted_tuples(
            predict_probability(train_df, test_df, ["kind"], "failed", "score")
        )
    )
    assert scores["bad"] == pytest.approx(0.5, abs=0.05)
    assert scores["good"] < scores["unseen"] == scores[None] < scores["bad"]


def test_constant_label_gives_constant_prediction(spark):
    train_df = make_df(
        spark,
        "kind string, failed boolean, price double",
        [("a", False, 7.0), ("b", False, 7.0)],
    )
    assert values(
        predict_probability(train_df, train_df, ["kind"], "failed", "score"), "score"
    ) == [0.25, 0.25]
    assert values(
        predict_value(train_df, train_df, ["kind"], "price", "expected"), "expected"
    ) == [7.0, 7.0]


def test_all_clusters_are_used_despite_extreme_outlier(spark):
    points_df = make_df(spark, "x double", [*((float(x),) for x in range(150)), (1e9,)])
    assert set(
        values(assign_clusters(points_df, [col("x")], 5, "segment"), "segment")
    ) == set(range(5))


def test_clustering_separates_closely_spaced_groups(spark):
    points_df = make_df(
        spark,
        "x double",
        [(x + offset * 1e-9,) for x in (0.0, 0.01, 100.0) for offset in range(40)],
    )
    segments = [
        segment
        for _, segment in to_sorted_tuples(
            assign_clusters(points_df, [col("x")], 3, "segment")
        )
    ]
    assert sorted(segments[::40]) == [0, 1, 2] and segments == list(
        np.repeat(segments[::40], 40)
    )


def test_models_train_on_unrounded_values(spark):
    train_df = make_df(
        spark, "x double, y double", [(x / 1000, float(x)) for x in range(20)]
    )
    assert values(
        predict_value(train_df, train_df, ["x"], "y", "fit"), "fit"
    ) == pytest.approx(range(20), abs=0.05)


def test_amount_prediction_uses_all_visit_treatments(spark):
    train_date, test_date = "2025-01-10", "2025-08-01"
    visits = [
        ("B", "10", train_date),
        ("C", "1000", train_date),
        ("B", "1", test_date),
        ("C", "1", test_date),
    ]
    rows = [
        {
            "visit_id": f"V{n}",
            "invoice_id": f"I{n}",
            "visit_date": visit_date,
            "invoice_amount": amount,
        }
        | {"treatment_id": f"T{n}{name}", "treatment_name": name}
        for n, (middle_treatment, amount, visit_date) in enumerate(visits)
        for name in ("A", middle_treatment, "Z")
    ]
    predictions_df = invoices.predict_invoice_amounts(
        DerivedSilver(make_exports(spark, *rows)), LAST_HALF_YEAR_START, REPORTING_DATE
    )
    assert dict(
        to_sorted_tuples(predictions_df, "invoice_id", "expected_amount")
    ) == pytest.approx({"I2": 10, "I3": 1000}, rel=0.02)


def test_value_similarity_distinguishes_high_cardinality_columns(spark):
    def make_code_column(start: int) -> Column:
        return format_string("abc%07dxyz", col("id") + start)

    df = spark.range(50_000).select(
        make_code_column(0).alias("one"), make_code_column(10**6).alias("other")
    )
    assert compute_value_similarity(df, ["one"], df, ["one", "other"]).tolist() == [
        [1, 0.75]
    ]


def test_extra_source_columns_get_null_suggestion(spark):
    source_df = make_df(spark, "pet string, colour string", [("P1", "red")])
    suggestions_df = suggest_map(
        source_df, make_exports(spark, {}), {"hospital_a": {"pet_id": "pet_id"}}
    )
    assert to_sorted_tuples(suggestions_df) == [
        ("colour", None, 0),
        ("pet", "pet_id", 1),
    ]
