"""Return-visit prediction for pets and RFM segmentation of owners."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from pawledger.functions.money import total
from pawledger.operators.columns import lead_with
from pawledger.operators.learning import assign_clusters, predict_probability
from pawledger.plans.gold.billing import aggregate_billed_visits
from pawledger.plans.gold.patients import ACTIVE_WINDOW_DAYS
from pawledger.plans.silver.derived import Silver
from pawledger.plans.silver.model import OWNERS, PETS, VISITS
from pawledger.storage import materialize

SEGMENT_COUNT = 5

_VISIT_FEATURES = (
    "prior_visits",
    "recent_visits",
    "days_since_last_visit",
    "days_since_first_visit",
)


def predict_return_visits(
    silver: Silver, cutoff: date, window_days: int = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Predict the probability that each pet seen by the cutoff returns in the next window, alongside the actual outcome.

    The model is trained on features computed one window earlier, so all training labels are known by the cutoff.
    """
    train_cutoff = cutoff - timedelta(days=window_days)
    days_since_visit = datediff("cutoff", "visit_date")
    visit_stats = materialize(
        silver.read(VISITS, "visit_date", "pet_id")
        .withColumn("cutoff", explode(lit([train_cutoff, cutoff])))
        .groupBy(*PETS.natural_key, "cutoff")
        .agg(
            count_if(days_since_visit >= 0).alias("prior_visits"),
            count_if(days_since_visit.between(0, window_days)).alias("recent_visits"),
            F.min(when(days_since_visit >= 0, days_since_visit)).alias(
                "days_since_last_visit"
            ),
            F.max(days_since_visit).alias("days_since_first_visit"),
            bool_or(days_since_visit.between(-window_days, -1)).alias("did_return"),
        )
        .filter("prior_visits > 0")
    )
    features = {f"log_{name}": log1p(name) for name in _VISIT_FEATURES}
    features_df = visit_stats.withColumns(features)
    train_df = features_df.filter(col("cutoff") == train_cutoff)
    scoring_df = features_df.filter(col("cutoff") == cutoff)
    return predict_probability(
        train_df, scoring_df, list(features), "did_return", "return_score"
    ).select(
        "source_system",
        "pet_id",
        "prior_visits",
        "days_since_last_visit",
        "did_return",
        "return_score",
    )


def segment_owners(
    silver: Silver, as_of: date, num_segments: int = SEGMENT_COUNT
) -> DataFrame:
    """Cluster owners with at least one visit by recency, frequency and monetary value (RFM)."""
    pet_stats = (
        aggregate_billed_visits(silver, "visit_date", "pet_id", keep_unbilled=True)
        .filter(col("visit_date") <= as_of)
        .groupBy(PETS.natural_key)
        .agg(
            F.max("visit_date").alias("last_visit"),
            count("*").alias("visits"),
            F.sum("revenue").alias("revenue"),
        )
    )
    owner_rfm = (
        pet_stats.join(silver.read(PETS, "owner_id"), PETS.natural_key)
        .groupBy(OWNERS.natural_key)
        .agg(
            datediff(lit(as_of), F.max("last_visit")).alias("recency_days"),
            F.sum("visits").alias("visit_count"),
            total("revenue").alias("total_amount"),
        )
        .join(silver.read(OWNERS), OWNERS.natural_key)
    )
    features = [log1p(name) for name in ("recency_days", "visit_count", "total_amount")]
    return assign_clusters(
        materialize(lead_with(owner_rfm, "source_system")),
        features,
        num_segments,
        "segment",
    )
