"""Helpers for running vectorized code on executors, over text slices small enough to fit in task memory."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pawledger.functions.core import with_pushdown_barrier
from pawledger.llm.frames import clean_text

Columns = Mapping[str, object]

# Sized so that the intermediate arrays for one slice fit in the CPU cache.
SLICE_BYTES = 2**18

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23
_IMPORT_ROOT = str(Path(__file__).parents[2])


def configure_workers(spark: SparkSession) -> None:
    """Add this library's import root to the workers' PYTHONPATH, and cap the Arrow batch size unless already set."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, _IMPORT_ROOT]))
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield texts[start:stop]
        start = stop


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column and return a struct column. No other column is sent to Python."""
    configure_workers(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(dict(func(chunk)), arrow_schema)
            for chunk in slice_texts(texts, slice_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return with_pushdown_barrier(apply_to_texts(clean_text()))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(dict(columns), arrow_schema)

    return df.mapInArrow(apply_to_batches, spark_schema)
