"""Helpers for building small test inputs and comparing results with each other or with reference SQL."""

import csv
import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pawledger.catalog import Query
from pawledger.sources.dialects import CANONICAL_COLUMNS, DIALECTS
from pawledger.storage import Lakehouse

# A synthetic export row that passes every validation rule. Tests override only the fields they need.
VALID_ROW = {
    **dict.fromkeys(CANONICAL_COLUMNS),
    **{
        name: f"{name[0].upper()}1"
        for name in CANONICAL_COLUMNS
        if name.endswith("_id")
    },
    "visit_date": "2025-01-10",
    "hospital_name": "North",
    "pet_name": "Rex",
    "medication_name": "Meda",
    "treatment_name": "Scan",
    "invoice_amount": "100.00",
    "tax_amount": "18.00",
    "payment_status": "Paid",
    "created_timestamp": "2025-01-10 00:00:00",
    "updated_timestamp": "2025-01-10 00:00:00",
    "source_system": "hospital_a",
    "file_path": "raw/hospital_a/2025-01-11/one.csv",
    "landed_at": datetime(2025, 1, 11),
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and rows. Naive timestamps are treated as UTC."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def make_exports(
    spark: SparkSession, *row_overrides: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame with one export row per set of overrides to VALID_ROW."""
    schema = ", ".join(
        f"{name} {'timestamp' if name == 'landed_at' else 'string'}"
        for name in VALID_ROW
    )
    return make_df(
        spark,
        schema,
        [list({**VALID_ROW, **overrides}.values()) for overrides in row_overrides],
    )


def version(day: int, **overrides: object) -> dict[str, object]:
    """Return VALID_ROW overrides for a record version updated on the given day of February 2025."""
    return {"updated_timestamp": f"2025-02-{day:02} 00:00:00", **overrides}


def make_csv_text(
    source: str, *row_overrides: Mapping[str, object], line_end: str = "\r\n"
) -> str:
    """Build CSV text in the source's dialect, with one record per set of overrides to VALID_ROW."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(map(DIALECTS[source].name_of, CANONICAL_COLUMNS))
    writer.writerows(
        [{**VALID_ROW, **overrides}[name] for name in CANONICAL_COLUMNS]
        for overrides in row_overrides
    )
    return buffer.getvalue()


def write_landing_file(
    path: Path, content: str, landed_at: datetime = VALID_ROW["landed_at"]
) -> None:
    """Write a landing file and set its modification time to `landed_at` (UTC)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    epoch_seconds = landed_at.replace(tzinfo=UTC).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


def reopen_lakehouse(lakehouse: Lakehouse) -> Lakehouse:
    """Reopen the lakehouse with no cached state, simulating a new process."""
    return Lakehouse(lakehouse.spark, lakehouse.root, lakehouse.prefix)


@contextmanager
def failing_writes(lakehouse: Lakehouse, table: str) -> Iterator[None]:
    """Make every Parquet write to the given table raise an OSError."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str, **options: object) -> None:
        if path.startswith(f"{lakehouse.path(table)}/"):
            raise OSError("planted failure")
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", write_or_fail):
        yield


def _plain(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(map(_plain, value)) if isinstance(value, list) else value


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first. Timestamps are naive UTC."""
    if columns:
        data = data.select(list(columns))
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(map(_plain, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(data: DataFrame | pa.Table, column: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [value for (value,) in to_sorted_tuples(data, column)]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(statement))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_decimal(data_type):
        return f"decimal({data_type.precision},{data_type.scale})"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows and types in the expected columns, ignoring row order."""
    columns = expected.column_names
    assert [name for name in actual.column_names if name in columns] == columns
    for name in columns:
        assert (name, _type_name(actual[name].type)) == (
            name,
            _type_name(expected[name].type),
        )
    actual_rows = Counter(to_sorted_tuples(actual, *columns))
    expected_rows = Counter(to_sorted_tuples(expected))
    missing = list(expected_rows - actual_rows)
    extra = list(actual_rows - expected_rows)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:2]}; {len(extra)} surplus: {extra[:2]}"


class QueryResults:
    """Caches results per query and data directory. Queries run concurrently, as planning dominates on small data."""

    def __init__(self, spark: SparkSession, pool: ThreadPoolExecutor):
        self._spark = spark
        self._pool = pool
        self._started: dict[tuple[Query, str], Future] = {}

    def start(self, query: Query, data_dir: str) -> Future:
        """Submit the query unless it was already submitted, and return its future."""
        if (query, data_dir) not in self._started:
            self._started[query, data_dir] = self._pool.submit(
                lambda: query(self._spark, data_dir).toArrow()
            )
        return self._started[query, data_dir]

    def of(self, query: Query, data_dir: str) -> pa.Table:
        """Return the query's full result, blocking until it is available."""
        return self.start(query, data_dir).result()
