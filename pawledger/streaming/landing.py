"""Exactly-once ingestion of landed CSV files into the raw archive."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    map_keys,
)

from pawledger.plans.bronze.archive import (
    ARCHIVE_TABLE,
    archive_rows,
    list_source_feeds,
)
from pawledger.plans.landing.inspection import malformed_lines
from pawledger.session import default_setting, run_concurrently
from pawledger.sources.csv_files import FILE_COLUMNS
from pawledger.sources.landing import LandingFolder
from pawledger.storage import FeedTable, Lakehouse
from pawledger.storage.files import MAX_BATCH_BYTES
from pawledger.streaming.runner import run_available_batches

_log = logging.getLogger(__name__)

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# With Spark's default open cost of 4 MB, each task would read only a few dozen small input files and write a
# small file to the archive, which every downstream table then has to open.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 32 * 1024

FILE_LOG_FIELDS = {
    "file_path": "string",
    "source_system": "string",
    "landed_at": "timestamp",
    "column_names": "array<string>",
    "column_count": "int",
    **dict.fromkeys(
        ["record_count", "malformed_count", "filled_values", "value_chars"], "bigint"
    ),
}
MALFORMED_FIELDS = dict.fromkeys(
    ["source_system", "file_path", "reason", "raw_line"], "string"
)
UNREADABLE_FIELDS = {
    "file_path": "string",
    "reason": "string",
    "reported_at": "timestamp",
}


def file_log_table(lakehouse: Lakehouse) -> FeedTable:
    """Return the file log, which has one row of metadata and counts per non-empty ingested file."""
    return lakehouse.feed_table("landed_files", FILE_LOG_FIELDS)


def malformed_records(lakehouse: Lakehouse) -> FeedTable:
    """Return the quarantine table for lines that could not be loaded."""
    return lakehouse.feed_table("malformed_records", MALFORMED_FIELDS)


def unreadable_files(lakehouse: Lakehouse) -> FeedTable:
    """Return the table of landed files Spark cannot open, one row per file. Renamed files load on the next run."""
    return lakehouse.feed_table("unreadable_files", UNREADABLE_FIELDS)


def ingest_landing_files(
    lakehouse: Lakehouse,
    folders: Sequence[LandingFolder],
    arrivals: DataFrame | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> dict[str, list[int]]:
    """Ingest new files from the landing folders: archive records, quarantine malformed lines and log each file.

    Each folder is a separate stream with its own checkpoint. Returns the batch ids written by this run,
    keyed by folder name. Files that cannot be read are recorded in :func:`unreadable_files`.
    """
    spark = lakehouse.spark

    def ingest_folder(folder: LandingFolder) -> tuple[str, list[int]]:
        feed = list_source_feeds(lakehouse, folder.name)[-1]
        listing = folder.reach(spark)
        if listing.unreadable:
            _report_unreadable(lakehouse, feed, listing.unreadable)
        write_batch = partial(_store_files, lakehouse, folder, feed, arrivals)
        return folder.name, _ingest_feed(
            lakehouse, feed, folder.stream(spark, listing, max_batch_bytes), write_batch
        )

    # By default, Spark launches one task for every file and subdirectory it lists.
    with (
        default_setting(
            spark, _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        ),
        default_setting(spark, _OPEN_COST, _OPEN_COST_BYTES),
    ):
        return dict(
            run_concurrently(
                spark, [partial(ingest_folder, folder) for folder in folders]
            )
        )


def _report_unreadable(lakehouse: Lakehouse, feed: str, paths: Sequence[str]) -> None:
    reason = "Spark cannot open a file whose name begins with an underscore or a dot"
    _log.warning("%s: %d not loaded, such as %s", reason, len(paths), paths[0])
    unreadable_table = unreadable_files(lakehouse).feed(feed)
    paths_df = lakehouse.spark.createDataFrame(pa.table({"file_path": paths}))
    if not (
        unreported_df := paths_df.join(
            unreadable_table.read(), "file_path", "left_anti"
        )
    ).isEmpty():
        unreadable_table.append(
            unreported_df.withColumns(
                {"reason": lit(reason), "reported_at": current_timestamp()}
            )
        )


def _store_files(
    lakehouse: Lakehouse,
    folder: LandingFolder,
    feed: str,
    arrivals: DataFrame | None,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Archive a batch, then derive the quarantine and file log rows from the archive so lines are parsed only once."""
    headers_df, records_df = folder.parse(batch, arrivals)
    archived_df = archive_rows(lakehouse, feed, records_df, batch_id)
    quarantine = malformed_records(lakehouse).feed(feed)
    file_log = file_log_table(lakehouse).feed(feed)
    run_concurrently(
        lakehouse.spark,
        [
            lambda: quarantine.append(
                malformed_lines(archived_df, line="raw_line"), batch_id
            ),
            lambda: file_log.append(
                _build_file_log_rows(headers_df, archived_df), batch_id
            ),
        ],
    )


def _build_file_log_rows(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    counts_df = records_df.groupBy(*FILE_COLUMNS).agg(
        count_if(isnull("defect")).alias("record_count"),
        count("defect").alias("malformed_count"),
        F.sum("filled_values").alias("filled_values"),
        F.sum("value_chars").alias("value_chars"),
    )
    file_stats_df = headers_df.withColumn("column_names", map_keys("places")).join(
        counts_df, list(FILE_COLUMNS), "left"
    )
    return file_stats_df.select(*FILE_LOG_FIELDS).fillna(0)


def archive_feed(
    lakehouse: Lakehouse, exports: DataFrame, feed: str = "exports"
) -> list[int]:
    """Append new rows from an export stream to the raw archive and return the batch ids."""
    return _ingest_feed(
        lakehouse, feed, exports, partial(archive_rows, lakehouse, feed)
    )


def _ingest_feed(
    lakehouse: Lakehouse,
    feed: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
) -> list[int]:
    return run_available_batches(
        stream_df,
        lakehouse,
        f"archive_{feed}",
        write_batch,
        fills=f"{ARCHIVE_TABLE}/feed={feed}",
    )
