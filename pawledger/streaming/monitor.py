"""Monitor each source's data quality failure rate over sliding weekly windows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from pawledger.operators.expectations import Rule, passes_all_rules
from pawledger.plans.silver.model import cast_exports
from pawledger.plans.silver.rules import CORE_ROW_RULES
from pawledger.storage import Lakehouse, SnapshotTable
from pawledger.streaming.runner import run_available_batches

PERIOD_DAYS = 7
ALERT_THRESHOLD = Fraction(1, 20)


def verdicts(exports: DataFrame, rules: Sequence[Rule] = CORE_ROW_RULES) -> DataFrame:
    """Return each export row's source, landing time and whether it fails any rule. Supports streaming input."""
    return cast_exports(exports).select(
        "source_system", "landed_at", (~passes_all_rules(rules)).alias("is_bad")
    )


def monitor_table(lakehouse: Lakehouse) -> SnapshotTable:
    """Return the table of failure rates and alerts per source and window."""
    return lakehouse.snapshot_table("quality_monitor")


def monitor_quality(
    lakehouse: Lakehouse,
    validated_df: DataFrame,
    window_days: int = PERIOD_DAYS,
    alert_threshold: Fraction = ALERT_THRESHOLD,
) -> None:
    """Update the monitor table from a stream of :func:`verdicts`. A new window starts every midnight UTC.

    The streaming state is two counts per source and day, small enough to retain indefinitely. The sliding
    windows are summed from these daily counts, so each row is aggregated once rather than once per window.
    """
    daily_counts_df = validated_df.groupBy(
        "source_system", window("landed_at", "1 day").alias("day")
    ).agg(count("*").alias("rows"), count_if("is_bad").alias("bad_rows"))

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        monitor_table(lakehouse).publish(
            _aggregate_sliding_windows(batch_df, window_days, alert_threshold)
        )

    run_available_batches(
        daily_counts_df,
        lakehouse,
        "quality_monitor",
        publish_batch,
        output_mode="complete",
    )


def _aggregate_sliding_windows(
    daily_counts_df: DataFrame, window_days: int, alert_threshold: Fraction
) -> DataFrame:
    row_count = col("row_count")
    failed_count = col("failed_rows")
    return (
        daily_counts_df.groupBy(
            "source_system", window("day.start", f"{window_days} days", "1 day")
        )
        .agg(F.sum("rows").alias("row_count"), F.sum("bad_rows").alias("failed_rows"))
        .select(
            "source_system",
            col("window.start").alias("period_start"),
            col("window.end").alias("period_end"),
            row_count,
            failed_count,
            (failed_count / row_count).alias("failure_rate"),
            (
                failed_count * alert_threshold.denominator
                > row_count * alert_threshold.numerator
            ).alias("is_alert"),
        )
    )
