"""Source delivery metrics: redelivered files, delivery gaps and late-arriving rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lag,
    struct,
    zeroifnull,
)

from pawledger.functions.clock import to_utc_date
from pawledger.operators.joins import look_up
from pawledger.operators.sequences import earlier
from pawledger.plans.quality.expectations import fingerprinted
from pawledger.plans.silver.model import cast_exports
from pawledger.storage import materialize

_FILE_KEY = ["source_system", "file_path"]
_LANDING_DAY_KEY = ["source_system", "landing_date"]


def count_new_and_duplicate_rows(exports: DataFrame) -> DataFrame:
    """Count each file's rows that are new, duplicated within the file, or already seen in an earlier file."""
    file_records = materialize(
        fingerprinted(exports)
        .groupBy("fingerprint", *_FILE_KEY)
        .agg(F.min("landed_at").alias("first_landed_at"), count("*").alias("copies"))
    )
    file_stats = materialize(
        file_records.groupBy(_FILE_KEY).agg(
            F.min("first_landed_at").alias("landed_at"),
            F.sum("copies").alias("row_count"),
            count("*").alias("records"),
        )
    )
    first_seen_counts = (
        look_up(file_records, file_stats, _FILE_KEY, "inner")
        .groupBy("fingerprint")
        .agg(F.min(struct("landed_at", *_FILE_KEY)).alias("first"))
        .groupBy("first.source_system", "first.file_path")
        .count()
    )
    new_record_count = zeroifnull("count")
    return file_stats.join(first_seen_counts, _FILE_KEY, "left").select(
        *_FILE_KEY,
        "landed_at",
        "row_count",
        (col("row_count") - col("records")).alias("repeated_in_file"),
        (col("records") - new_record_count).alias("seen_before"),
        new_record_count.alias("new_records"),
        (new_record_count == 0).alias("is_redelivery"),
    )


def compute_freshness(exports: DataFrame) -> DataFrame:
    """Compute the delivery gap, high-water mark and late row count per source and landing date.

    A row is late if its ``updated_at`` is older than the source's high-water mark from earlier landing dates.
    """
    updates = cast_exports(exports).select(
        "source_system", to_utc_date("landed_at").alias("landing_date"), "updated_at"
    )
    source_window = Window.partitionBy("source_system").orderBy("landing_date")
    daily_watermarks = materialize(
        updates.groupBy(_LANDING_DAY_KEY)
        .agg(F.max("updated_at").alias("newest"))
        .withColumns(
            {
                "previous_date": lag("landing_date").over(source_window),
                "previous_high_water": F.max("newest").over(earlier(source_window)),
            }
        )
    )
    return (
        look_up(updates, daily_watermarks, _LANDING_DAY_KEY, "inner")
        .groupBy(_LANDING_DAY_KEY)
        .agg(
            count("*").alias("row_count"),
            datediff("landing_date", F.max("previous_date")).alias(
                "days_since_previous"
            ),
            F.max(greatest("newest", "previous_high_water")).alias("high_water"),
            count_if(col("updated_at") < col("previous_high_water")).alias("late_rows"),
            datediff("landing_date", to_utc_date(F.min("updated_at"))).alias(
                "max_delay_days"
            ),
            count_if(isnull("updated_at")).alias("untimed_rows"),
        )
    )
