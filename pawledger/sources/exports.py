"""Export rows: records from all source systems, mapped to the canonical column names.

An export row is one treatment with its visit, invoice, hospital, pet, owner and doctor. It has the
52 canonical columns as raw strings (null where empty), followed by ``source_system``, ``file_path`` and
``landed_at``. Every job in the library starts from this schema. This module reads it from feeds that
are already split into fields: one Parquet table ``<source>_export.parquet`` per source.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pawledger.functions.clock import timestamp_literal
from pawledger.functions.core import quoted
from pawledger.functions.hashing import content_hash
from pawledger.sources.dialects import CANONICAL_COLUMNS, COLUMN_MAPS
from pawledger.storage import files

ColumnMaps = Mapping[str, Mapping[str, str]]


@cache
def record_fingerprint() -> Column:
    """Return a hash of the source and the 52 canonical columns, which identifies duplicates across files."""
    return content_hash(["source_system", *CANONICAL_COLUMNS])


def get_source_column_names(column_map: Mapping[str, str]) -> list[str]:
    """Return a source's names for the canonical columns, in canonical order."""
    canonical_to_source = {canonical: name for name, canonical in column_map.items()}
    return [
        canonical_to_source.get(canonical, canonical) for canonical in CANONICAL_COLUMNS
    ]


def read_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read one source's raw feed with its original column names."""
    return spark.read.parquet(f"{data_dir}/{source}_export.parquet")


def read_exports(
    spark: SparkSession, data_dir: str, column_maps: ColumnMaps = COLUMN_MAPS
) -> DataFrame:
    """Read the export rows of all mapped sources."""

    def read_batch(source: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{data_dir}/{source}_export.parquet")

    return _union_feeds(read_batch, column_maps)


def stream_exports(
    spark: SparkSession, data_dir: str, column_maps: ColumnMaps = COLUMN_MAPS
) -> DataFrame:
    """Read the export rows as a stream that picks up new files added to a feed."""

    def read_stream(source: str, schema: str) -> DataFrame:
        # A feed may be a folder or a single file, and a file stream only accepts a single file as a glob.
        pattern = f"{data_dir}/{{{source}_export.parquet}}"
        return (
            spark.readStream.schema(schema)
            .options(**files.BOUNDED_FILE_STREAM_OPTIONS)
            .parquet(pattern)
        )

    return _union_feeds(read_stream, column_maps)


def _union_feeds(
    feed_reader: Callable[[str, str], DataFrame], column_maps: ColumnMaps
) -> DataFrame:
    """Union all feeds by position. Each is read in canonical column order, so one projection renames them all."""
    feeds = []
    for source, column_map in column_maps.items():
        fields = [
            f"{quoted(name)} string" for name in get_source_column_names(column_map)
        ]
        schema = ", ".join([*fields, "file_path string", "landed_at timestamp"])
        feeds.append(
            feed_reader(source, schema).withColumn("source_system", lit(source))
        )
    combined_df = reduce(lambda left, right: left.union(right), feeds)
    renames = zip(map(quoted, combined_df.columns), CANONICAL_COLUMNS)
    select_exprs = [
        f"IF({name} = '', NULL, {name}) AS {canonical}" for name, canonical in renames
    ]
    return combined_df.selectExpr(
        *select_exprs, "source_system", "file_path", "landed_at"
    )


def landed_within(start: date | None, end: date | None) -> Column:
    """Return a predicate for ``landed_at`` in the range ``[start, end)``. Either bound may be ``None``."""
    landed_at = col("landed_at")
    return (landed_at >= timestamp_literal(start) if start else lit(True)) & (
        landed_at < timestamp_literal(end) if end else lit(True)
    )


def split_by_landing_period(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows by ``landed_at`` at ascending cutoff dates. Each cutoff starts a new period."""
    return [
        df.filter(landed_within(start, end))
        for start, end in pairwise([None, *cutoffs, None])
    ]
