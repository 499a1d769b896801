"""Lineage columns, and the raw archive from which every downstream table can be rebuilt."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index

from pawledger.functions.clock import to_utc_date, format_utc_timestamp
from pawledger.functions.hashing import concat_sha256
from pawledger.operators.columns import conform_to_schema
from pawledger.sources.dialects import CANONICAL_COLUMNS
from pawledger.storage import AppendTable, FeedTable, Lakehouse

ARCHIVE_TABLE = "raw_export_archive"

DELIVERY_FIELDS = {
    "source_system": "string",
    "file_path": "string",
    "landed_at": "timestamp",
}

LINEAGE_FIELDS = {
    "source_system": "string",
    "ingest_date": "date",
    "ingest_timestamp": "timestamp",
    "file_name": "string",
    "record_hash": "string",
}

# Columns added during CSV parsing. Null for feeds that arrive already parsed.
_CSV_FIELDS = {
    "extra_columns": "map<string,string>",
    "filled_values": "int",
    "value_chars": "int",
    "defect": "string",
    "raw_line": "string",
}

ARCHIVE_FIELDS = {
    **dict.fromkeys(CANONICAL_COLUMNS, "string"),
    **DELIVERY_FIELDS,
    **LINEAGE_FIELDS,
    **_CSV_FIELDS,
}


def file_name() -> Column:
    """Return the base name of ``file_path``."""
    return substring_index("file_path", "/", -1)


def with_lineage(exports_df: DataFrame) -> DataFrame:
    """Add lineage columns to export rows: file name, ingest time and a hash of the record and its delivery.

    The ingest time is the file's arrival time rather than the processing time, so retries and replays
    produce identical rows.
    """
    return exports_df.withColumns(_lineage_columns())


@cache
def _lineage_columns() -> dict[str, Column]:
    ingest_date = to_utc_date("landed_at")
    delivery_cols = [
        "source_system",
        file_name(),
        format_utc_timestamp("landed_at"),
        ingest_date.cast("string"),
    ]
    return {
        "file_name": file_name(),
        "ingest_timestamp": col("landed_at"),
        "ingest_date": ingest_date,
        "record_hash": concat_sha256([*CANONICAL_COLUMNS, *delivery_cols]),
    }


def get_archive_table(lakehouse: Lakehouse) -> FeedTable:
    """Return the archive table, which has one feed per source."""
    return lakehouse.feed_table(ARCHIVE_TABLE, ARCHIVE_FIELDS)


def list_source_feeds(lakehouse: Lakehouse, source_name: str) -> list[str]:
    """List a source's feeds, oldest first. Each replay of its files retires a feed, so only the last is active."""
    retired_feeds = get_archive_table(lakehouse).retired()
    feeds = [source_name]
    while feeds[-1] in retired_feeds:
        feeds.append(f"{source_name}-{len(feeds)}")
    return feeds


def archive_rows(
    lakehouse: Lakehouse, feed: str, received: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Append received records, including malformed ones, to a feed as one batch and return the stored batch."""
    table = get_archive_table(lakehouse).feed(feed)
    return table.read(
        [
            table.append(
                conform_to_schema(with_lineage(received), ARCHIVE_FIELDS), batch_id
            )
        ]
    )


def read_archive(lakehouse: Lakehouse) -> DataFrame:
    """Read all well-formed export rows with lineage. Rows are untyped, immutable and not deduplicated."""
    return get_archive_table(lakehouse).read().filter("defect IS NULL")


def stream_archive(lakehouse: Lakehouse, is_idle: bool = False) -> DataFrame:
    """Stream the archived export rows. A failed load can cause duplicates, unless the archive ``is_idle``."""
    return get_archive_table(lakehouse).stream(is_idle).filter("defect IS NULL")


def withdrawn_deliveries(lakehouse: Lakehouse) -> AppendTable:
    """Return the table of deliveries marked as faulty. Their rows remain in the archive."""
    return lakehouse.append_table("withdrawn_deliveries", DELIVERY_FIELDS)


def exclude_withdrawn(lakehouse: Lakehouse, df: DataFrame) -> DataFrame:
    """Filter out rows that belong to a withdrawn delivery."""
    withdrawn = withdrawn_deliveries(lakehouse)
    return (
        df.join(withdrawn.read(), list(DELIVERY_FIELDS), "left_anti")
        if withdrawn.batch_ids()
        else df
    )
