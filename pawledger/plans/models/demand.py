"""Daily visit forecasts per hospital.

Per-hospital daily counts are too noisy to estimate seasonality or holiday effects, so the forecast is
top-down: a Poisson regression predicts total visits, which are allocated by each hospital's recent share.
"""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    datediff,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sin,
    when,
    zeroifnull,
)

from pawledger.operators.sequences import fill_gaps
from pawledger.plans.gold.billing import HOSPITAL_KEY
from pawledger.plans.silver.derived import Silver
from pawledger.plans.silver.model import VISITS
from pawledger.storage import materialize

HORIZON_DAYS = 28

# Half-life of the exponential decay used for recency weighting.
_HALF_LIFE_DAYS = 180
_DAYS_PER_YEAR = 365.25


def forecast_visits(
    silver: Silver,
    calendar: DataFrame,
    train_start: date,
    train_end: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit on the training period and forecast each hospital's daily visits for the next ``horizon_days``.

    Each row includes the actual count and a seasonal naive baseline (same weekday of the last training week).
    """
    forecast_start, forecast_end = (
        lit(train_end + timedelta(days=offset)) for offset in (1, horizon_days)
    )
    age_days = datediff(lit(train_end), "day")
    daily_visits = materialize(
        silver.read(VISITS, "visit_date", "hospital_id")
        .filter(col("visit_date").between(train_start, forecast_end))
        .groupBy(*HOSPITAL_KEY, col("visit_date").alias("day"))
        .agg(count("*").alias("visits"))
    )
    train_df = daily_visits.filter(age_days >= 0)
    weighted_visits = F.sum(col("visits") * _recency_weight(age_days))
    last_week = array(
        *(F.sum(when(age_days == lag, col("visits")).otherwise(0)) for lag in range(7))
    )
    hospital_stats = train_df.groupBy(HOSPITAL_KEY).agg(
        (weighted_visits / train_df.agg(weighted_visits).scalar()).alias("share"),
        last_week.alias("last_week"),
    )
    daily_totals = train_df.groupBy("day").agg(F.sum("visits").alias("visits"))
    total_forecast = _predict_total_visits(
        fill_gaps(daily_totals, [], "day", lit(train_start), forecast_end),
        calendar,
        age_days,
    )
    return (
        hospital_stats.withColumn(
            "day", explode(sequence(forecast_start, forecast_end))
        )
        .join(total_forecast, "day")
        .join(daily_visits, [*HOSPITAL_KEY, "day"], "left")
        .select(
            *HOSPITAL_KEY,
            col("day").alias("forecast_date"),
            zeroifnull("visits").alias("actual_visits"),
            get("last_week", pmod(age_days, lit(7))).alias("baseline_visits"),
            F.round(col("share") * col("expected"), 6).alias("forecast_visits"),
        )
    )


def _recency_weight(age_days: Column) -> Column:
    return F.pow(0.5, age_days / _HALF_LIFE_DAYS)


def _predict_total_visits(
    daily_totals: DataFrame, calendar: DataFrame, age_days: Column
) -> DataFrame:
    """Predict total ``expected`` visits per ``day`` from weekday, holiday, seasonality and trend features."""
    holidays = calendar.select(
        col("holiday_date").alias("day"), lit(1.0).alias("holiday")
    ).distinct()
    daily_df = materialize(daily_totals.join(holidays, "day", "left"))
    if daily_df.isEmpty():
        return daily_df.select("day", lit(0.0).alias("expected"))
    years = -age_days / _DAYS_PER_YEAR
    weekday_dummies = [
        (F.weekday("day") == weekday).cast("double") for weekday in range(1, 7)
    ]
    features = [
        *weekday_dummies,
        zeroifnull("holiday"),
        sin(math.tau * years),
        cos(math.tau * years),
        years,
    ]
    daily_df = daily_df.withColumns(
        {
            "features": array_to_vector(array(*features)),
            "weight": _recency_weight(age_days),
        }
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="visits",
        weightCol="weight",
        predictionCol="expected",
        regParam=1e-4,
        tol=1e-3,
    )
    return (
        regression.fit(daily_df.filter(age_days >= 0))
        .transform(daily_df)
        .select("day", "expected")
    )
