"""Parsing of CSV files whose headers may differ from file to file.

Spark's CSV reader applies one schema to all files by position, so a file with reordered columns would
silently swap values. This module treats headers as data, so one scan can read any number of layouts.

A *header* row describes one file with ``file_path``, ``source_system``, ``landed_at`` and three more columns:
``header`` (the raw column names) and ``column_count``, both null if the header's quoting is invalid, and
``places``, a map from each retained column's canonical name to its 1-based position.
A *record* row has one ``line``, its ``fields``, and a ``defect`` that says why it is malformed (null if valid).
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from pawledger.functions.core import ColumnOrName, with_pushdown_barrier, make_struct
from pawledger.functions.csv import split_line
from pawledger.functions.values import empty_to_null
from pawledger.sources.dialects import CANONICAL_COLUMNS, COLUMN_MAPS, DIALECTS
from pawledger.sources.exports import ColumnMaps

FILE_COLUMNS = ("file_path", "source_system", "landed_at")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_FIRST_LINE_PATTERN = _BYTE_ORDER_MARK + r"?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"
_LINES_PER_CHUNK = 500


def canonical_names() -> Column:
    """Return the canonical column names, in order, as an array column."""
    return split(lit(" ".join(CANONICAL_COLUMNS)), " ")


def legacy_doctor_column() -> Column:
    """Look up the name of the legacy single doctor name column for each row's ``source_system``."""
    names = [dialect.older_doctor_name for dialect in DIALECTS.values()]
    return map_from_arrays(lit(list(DIALECTS)), lit(names))[col("source_system")]


def decode_path(uri: ColumnOrName) -> Column:
    """Percent-decode a path from Spark's file metadata. Plus signs are preserved, not decoded as spaces."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a unique ``line_no`` to scanned lines. It increases monotonically within each file block."""
    return lines.withColumn("line_no", monotonically_increasing_id())


def get_first_row_per_file(df: DataFrame, value_column: str) -> DataFrame:
    """Return each file's ``uri`` and ``modified_at``, with the ``value_column`` and ``header_no`` of its first row.

    ``df`` must come from :func:`add_line_numbers` and include ``file_block_start``. Each task retains only its first
    row per file while scanning. This requires object hash aggregation, which ``collect_set`` on the file's single
    modification time enables: with only a ``min`` over strings, Spark would sort all rows.
    """
    first_row = F.min(struct("file_block_start", "line_no", value_column))
    modified_at = collect_set("modified_at")[0].alias("modified_at")
    return df.groupBy("uri").agg(
        modified_at,
        first_row["line_no"].alias("header_no"),
        first_row[value_column].alias(value_column),
    )


def parse_headers(files: DataFrame, column_maps: ColumnMaps) -> DataFrame:
    """Parse ``header_line``, which is null for an empty file, into the columns of a header row."""
    line = col("header_line")
    parsed_df = files.withColumn(
        "header",
        with_pushdown_barrier(when(line.isNull(), array()).otherwise(split_line(line))),
    )
    return resolve_column_positions(parsed_df.drop("header_line"), column_maps)


def resolve_column_positions(files: DataFrame, column_maps: ColumnMaps) -> DataFrame:
    """Derive ``column_count`` and ``places`` from each file's ``header``.

    Names are translated with the source's column map. Empty names are dropped, and duplicates keep the leftmost.
    """
    column_maps_json = json.dumps(
        {source: dict(column_map) for source, column_map in column_maps.items()}
    )
    source_map = from_json(lit(column_maps_json), "map<string, map<string, string>>")[
        col("source_system")
    ]
    renamed = transform(
        coalesce("header", array()), lambda name: coalesce(source_map[name], name)
    )
    distinct_names = array_distinct(array_compact("_renamed"))
    first_positions = transform(
        distinct_names, lambda name: array_position("_renamed", name).cast("int")
    )
    return (
        files.withColumn("column_count", array_size("header"))
        .withColumn("_renamed", with_pushdown_barrier(renamed))
        .withColumn(
            "places",
            with_pushdown_barrier(map_from_arrays(distinct_names, first_positions)),
        )
        .drop("_renamed")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``defect`` to lines that include their file's ``column_count``."""
    return with_defect(
        lines.withColumn("fields", with_pushdown_barrier(split_line(col("line"))))
    )


def with_defect(records: DataFrame) -> DataFrame:
    """Add ``defect`` by validating each record's ``fields`` against its file's ``column_count``."""
    actual_count = array_size("fields")
    expected_count = col("column_count")
    defect = (
        when(expected_count.isNull(), "bad_header")
        .when(actual_count.isNull(), "bad_quoting")
        .when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
    )
    return records.withColumn("defect", defect)


def parse_stored_headers(
    stored_files: DataFrame, column_maps: ColumnMaps = COLUMN_MAPS
) -> DataFrame:
    """Return the header rows of files whose full text is stored in a ``content`` column."""
    first_line = empty_to_null(regexp_extract("content", _FIRST_LINE_PATTERN, 1))
    return parse_headers(
        stored_files.select(*FILE_COLUMNS, first_line.alias("header_line")), column_maps
    )


def split_stored_files(
    stored_files: DataFrame, column_maps: ColumnMaps = COLUMN_MAPS
) -> DataFrame:
    """Split files into chunks of ``lines``, each with its header row, so that large files are parsed in parallel."""
    lines = array_remove(
        split(regexp_replace("content", _BYTE_ORDER_MARK, ""), r"\r?\n"), ""
    )
    chunk_starts = sequence(
        lit(2), greatest(size("all_lines"), lit(2)), lit(_LINES_PER_CHUNK)
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice("all_lines", start, _LINES_PER_CHUNK)
    )
    repartitioned_df = (
        stored_files.select(
            *FILE_COLUMNS, with_pushdown_barrier(lines).alias("all_lines")
        )
        .withColumn("header_line", get("all_lines", 0))
        .select(
            *FILE_COLUMNS, "header_line", posexplode(chunks).alias("chunk_no", "lines")
        )
        .repartition("file_path", "chunk_no")
    )
    return parse_headers(repartitioned_df, column_maps)


def parse_chunk_records(chunks: DataFrame) -> DataFrame:
    """Explode the chunks from :func:`split_stored_files` into record rows, keeping the header row's columns."""
    return parse_records(chunks.withColumn("line", explode("lines")).drop("lines"))


def extract_chunk_columns(chunks: DataFrame) -> DataFrame:
    """Return each retained column's names, position and ``values``, for every chunk with a well-formed record."""
    well_formed = F.filter(
        transform("lines", split_line),
        lambda fields: array_size(fields) == col("column_count"),
    )

    def build_column_struct(entry: Column) -> Column:
        name, position = entry["key"], entry["value"]
        values = transform("records", lambda fields: element_at(fields, position))
        return make_struct(
            column_name=name,
            header_name=element_at("header", position),
            header_position=position,
            values=values,
        )

    return (
        chunks.withColumn("records", with_pushdown_barrier(well_formed))
        .filter("size(records) > 0")
        .select(
            "file_path",
            "source_system",
            inline(transform(map_entries("places"), build_column_struct)),
        )
    )
