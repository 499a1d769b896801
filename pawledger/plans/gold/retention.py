"""Monthly patient activity, churn and cohort retention metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    trunc,
)

from pawledger.functions.clock import month_end, month_index
from pawledger.functions.core import explode_structs, make_struct
from pawledger.operators.sequences import fill_gaps, cumulative_window
from pawledger.plans.gold.billing import HOSPITAL_KEY
from pawledger.plans.gold.patients import ACTIVE_WINDOW_DAYS
from pawledger.plans.silver.derived import Silver
from pawledger.plans.silver.model import PETS, VISITS

# With a shorter window, a visit early in a month would not count at any month end.
_MIN_WINDOW_DAYS = 30


def compute_monthly_active_pets(
    silver: Silver,
    start_date: date,
    end_date: date,
    window_days: int = ACTIVE_WINDOW_DAYS,
) -> DataFrame:
    """Count active, gained and lapsed pets per hospital at each month end in a date range.

    A pet's visits to a hospital are merged into periods of consecutive active month ends. Only period starts
    and ends are counted, and the active count is their running balance, which avoids one row per pet per month.
    """
    if window_days < _MIN_WINDOW_DAYS:
        raise ValueError(
            f"Monthly figures need a window of at least {_MIN_WINDOW_DAYS} days"
        )
    start_month = month_index(lit(start_date))
    end_month = month_index(lit(end_date))
    # Clamp events outside the date range to the month just before or just after it.
    monthly_changes = (
        _active_period_boundaries(silver, window_days)
        .groupBy(
            *HOSPITAL_KEY,
            least(greatest("month", start_month - 1), end_month + 1).alias("month"),
        )
        .agg(
            count_if("gains").alias("gained_pets"),
            count_if("lapses").alias("lapsed_pets"),
        )
    )
    hospital_window = Window.partitionBy(HOSPITAL_KEY).orderBy("month")
    return (
        fill_gaps(
            monthly_changes, HOSPITAL_KEY, "month", start_month - 1, end_month + 1
        )
        .withColumn(
            "active_pets",
            F.sum(col("gained_pets") - col("lapsed_pets")).over(
                cumulative_window(hospital_window)
            ),
        )
        .filter(col("month").between(start_month, end_month))
        .select(
            *HOSPITAL_KEY,
            month_end(col("month")).alias("month_end"),
            "active_pets",
            "gained_pets",
            "lapsed_pets",
        )
    )


def _active_period_boundaries(silver: Silver, window_days: int) -> DataFrame:
    """Flag the months in which a pet becomes active (``gains``) or inactive (``lapses``) at a hospital."""
    patient_key = ["pet_id", *HOSPITAL_KEY]
    patient_window = Window.partitionBy(patient_key).orderBy("visit_month")
    overlaps_previous = lag("lapse_month").over(patient_window) >= col("visit_month")
    overlaps_next = lead("visit_month").over(patient_window) <= col("lapse_month")
    boundaries = [
        make_struct(month="visit_month", gains="opens_spell", lapses=lit(False)),
        make_struct(month="lapse_month", gains=lit(False), lapses="closes_spell"),
    ]
    return (
        silver.read(VISITS, "visit_date", "pet_id", "hospital_id")
        .groupBy(*patient_key, month_index("visit_date").alias("visit_month"))
        .agg(
            month_index(date_add(F.max("visit_date"), window_days + 1)).alias(
                "lapse_month"
            )
        )
        .withColumns(
            {
                "opens_spell": ~overlaps_previous.eqNullSafe(True),
                "closes_spell": ~overlaps_next.eqNullSafe(True),
            }
        )
        .select(*HOSPITAL_KEY, explode_structs(boundaries))
    )


def compute_retention_cohorts(silver: Silver, as_of: date) -> DataFrame:
    """Compute monthly pet retention for each first-visit month cohort."""
    cohort_key = ["source_system", "cohort_month"]
    cohort_size = first("visiting_pets").over(
        Window.partitionBy(cohort_key).orderBy("month_offset")
    )
    # collect_set holds distinct calendar months, so it stays small regardless of a pet's visit count.
    return (
        silver.read(VISITS, "visit_date", "pet_id")
        .filter(col("visit_date") <= as_of)
        .groupBy(PETS.natural_key)
        .agg(collect_set(trunc("visit_date", "month")).alias("months"))
        .select(
            "source_system",
            array_min("months").alias("cohort_month"),
            explode("months").alias("month"),
        )
        .groupBy(
            *cohort_key,
            (month_index("month") - month_index("cohort_month")).alias("month_offset"),
        )
        .agg(count("*").alias("visiting_pets"))
        .select(
            *cohort_key,
            "month_offset",
            cohort_size.alias("cohort_size"),
            "visiting_pets",
        )
        .withColumn("retention_rate", col("visiting_pets") / col("cohort_size"))
    )
