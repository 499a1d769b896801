"""Run streaming queries over all available input, and backfill them with historical data."""

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame

from pawledger.session import load_settings
from pawledger.sources.exports import split_by_landing_period
from pawledger.storage import Lakehouse, files, scratch_folder

_log = logging.getLogger(__name__)


class MissingCheckpointError(RuntimeError):
    """Raised when a table has existing batches but its stream's checkpoint is missing."""


def run_available_batches(
    stream_df: DataFrame,
    lakehouse: Lakehouse,
    stream_name: str,
    handle_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    fills: str | None = None,
) -> list[int]:
    """Pass all of the stream's unprocessed input to ``handle_batch`` and return the processed batch ids.

    A failed batch is retried on the next run with the same id and rows, so a handler whose writes are
    idempotent per batch id stores every row exactly once. ``fills`` is the name of the first table the
    handler writes to, and defaults to ``stream_name``.
    """
    _validate_checkpoint(lakehouse, stream_name, fills or stream_name)
    processed_ids = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handle_batch(batch_df, batch_id)
        processed_ids.append(batch_id)
        _log.info("Stream %s stored batch %d", stream_name, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with load_settings(lakehouse.spark):
        query = writer.start(
            outputMode=output_mode, checkpointLocation=lakehouse.checkpoint(stream_name)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return processed_ids


def _validate_checkpoint(
    lakehouse: Lakehouse, stream_name: str, table_name: str
) -> None:
    """Raise if the table has data but no checkpoint: batch ids would restart at 0 and be skipped as already committed."""
    spark = lakehouse.spark
    checkpoint = lakehouse.checkpoint(stream_name)
    if files.glob_paths(spark, checkpoint, "metadata"):
        return
    if files.glob_paths(spark, lakehouse.path(table_name), "{batch_id,version}=[0-9]*"):
        raise MissingCheckpointError(
            f"{table_name} has loads but {checkpoint} is missing; restore it or start a new lakehouse"
        )


def backfill(df: DataFrame, cutoffs: Sequence[date]) -> Iterator[DataFrame]:
    """Replay historical rows as a stream, one period at a time in ``landed_at`` order.

    Yields the stream after staging each period. Running a job on each yield loads a long history in
    bounded increments, using the same code and checkpointed state as live data.
    """
    spark = df.sparkSession
    staging_path = scratch_folder(spark, "backfill")
    for period_df in split_by_landing_period(df, cutoffs):
        with load_settings(spark):
            period_df.write.mode("append").parquet(
                staging_path, compression=files.PARQUET_CODEC
            )
        yield spark.readStream.schema(df.schema).options(
            **files.FILE_STREAM_OPTIONS
        ).parquet(staging_path)
