"""Parquet-backed tables with one directory per load.

Each write attempt goes to a new directory, which is committed once Spark writes its ``_SUCCESS`` marker.
Nothing is ever overwritten or deleted, so loads are atomic, retries are idempotent, and earlier versions
remain readable. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pawledger.functions.core import any_of, quoted
from pawledger.operators.joins import SOURCE_COLUMN, with_keys_of
from pawledger.storage import files

_BATCH_ID_FIELD = StructField("batch_id", LongType())
_DELETED_COLUMN = "_deleted"

ScanFilter = Callable[[DataFrame], DataFrame]


class EmptyTableError(LookupError):
    """Raised when reading a table that has no committed writes."""


def _list_committed_folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    markers = files.glob_paths(spark, path, f"{pattern}/attempt=*/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def _parse_partition_value(path: str, index: int) -> str:
    """Return the value of the ``name=value`` path segment at ``index``."""
    return path.split("/")[index].partition("=")[2]


def _read_folders(
    spark: SparkSession, path: str, folders: list[str], fields: list[StructField]
) -> DataFrame:
    if not folders:
        return spark.read.schema(StructType(fields)).parquet()
    reader = spark.read.schema(
        StructType([*fields, StructField("attempt", StringType())])
    ).option("basePath", path)
    return reader.parquet(*map(files.escape_glob, folders)).selectExpr(
        *(quoted(field.name) for field in fields)
    )


class _WriteOncePartitions:
    """Immutable partitions under one path, keyed by the partition column defined in ``label``.

    If ``clustered_by`` is set, each load is also partitioned by source and its files are sorted by those columns.
    """

    label: StructField

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.clustered_by: Sequence[str] = ()
        self._finished: dict[str, str] = {}

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns encoded in the directory names."""
        return (
            [self.label.name, SOURCE_COLUMN] if self.clustered_by else [self.label.name]
        )

    def folders(self) -> dict[str, str]:
        """Return each committed load's directory by partition value. Known commits are cached and not rechecked."""
        for partition_path in files.glob_paths(
            self.spark, self.path, f"{self.label.name}=*"
        ):
            if (
                partition_value := _parse_partition_value(partition_path, -1)
            ) not in self._finished:
                for folder in _list_committed_folders(
                    self.spark, self.path, f"{self.label.name}={partition_value}"
                ):
                    self._finished[partition_value] = folder
        return dict(self._finished)

    def new_folder(self, partition_value: object) -> str:
        """Return a unique directory path for a write attempt."""
        return f"{self.path}/{self.label.name}={partition_value}/attempt={uuid.uuid4()}"

    def _write(self, df: DataFrame, partition_value: object) -> None:
        folder = self.new_folder(partition_value)
        writer = df.write
        if self.clustered_by:
            # An empty partitioned write produces no Parquet file to infer the schema from.
            files.write_text(self.spark, f"{folder}/_schema.json", df.schema.json())
            writer = (
                df.sortWithinPartitions(SOURCE_COLUMN, *self.clustered_by)
                .write.partitionBy(SOURCE_COLUMN)
                .mode("append")
            )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(folder, compression=files.PARQUET_CODEC)
        self.schema, self._finished[str(partition_value)] = df.schema, folder

    def _read(self, partition_values: Iterable[object]) -> DataFrame:
        folders = [
            self._finished.get(str(value)) or self.folders()[str(value)]
            for value in partition_values
        ]
        if self.schema is None:
            if not folders:
                raise EmptyTableError(f"Nothing has been stored at {self.path}")
            if schema_json := files.read_text(
                self.spark, f"{folders[-1]}/_schema.json"
            ):
                self.schema = StructType.fromJson(json.loads(schema_json))
            else:
                self.schema = self.spark.read.parquet(
                    files.escape_glob(folders[-1])
                ).schema
        return _read_folders(self.spark, self.path, folders, [*self.schema, self.label])


class AppendTable(_WriteOncePartitions):
    """An append-only table with one partition per batch."""

    label = _BATCH_ID_FIELD

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids in ascending order, optionally only those less than ``before``."""
        return sorted(
            batch_id
            for batch_id in map(int, self.folders())
            if before is None or batch_id < before
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write a batch unless it is already committed, and return its id. Defaults to the next batch id."""
        committed_ids = self.batch_ids()
        if batch_id is None:
            batch_id = max([-1, *committed_ids]) + 1
        if batch_id not in committed_ids:
            self._write(df, batch_id)
        return batch_id

    def append_aside(self, df: DataFrame) -> int:
        """Append out-of-band rows under a negative batch id, which cannot collide with a regular batch."""
        return self.append(df, min([0, *self.batch_ids()]) - 1)

    def discard(self, source: str) -> None:
        """Soft-delete a source's rows from all batches committed so far. The data files are kept."""
        if committed_ids := self.batch_ids():
            files.write_text(
                self.spark,
                f"{self.path}/_discarded/source={source.encode().hex()}/through={committed_ids[-1]}",
            )

    def discarded(self) -> dict[str, int]:
        """Return the last discarded batch id for each source with discarded rows."""
        markers = files.glob_paths(
            self.spark, self.path, "_discarded/source=*/through=*"
        )
        return dict(
            sorted(
                (
                    bytes.fromhex(_parse_partition_value(marker, -2)).decode(),
                    int(_parse_partition_value(marker, -1)),
                )
                for marker in markers
            )
        )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        df = self._read(self.batch_ids() if batch_ids is None else batch_ids)
        for source, last_batch_id in self.discarded().items():
            df = df.filter(
                (col(SOURCE_COLUMN) != source) | (col("batch_id") > last_batch_id)
            )
        return df

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Read the batches before ``batch_id``, even when it is being retried. Return ``None`` for the first batch."""
        previous_ids = self.batch_ids(before=batch_id)
        return self.read(previous_ids) if previous_ids else None


class FeedTable:
    """An append-only table with multiple writers. Each feed has its own partition and batch id sequence."""

    partition_columns = ("feed", "batch_id")

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def feed(self, name: str) -> AppendTable:
        """Return one feed's partition as an append table."""
        return AppendTable(self.spark, f"{self.path}/feed={name}", self.schema)

    def retire(self, name: str, reason: str) -> None:
        """Exclude a feed from future reads of the table. The feed can still be read directly."""
        files.write_text(self.spark, f"{self.feed(name).path}/_RETIRED", reason)

    def retired(self) -> dict[str, str]:
        """Return the retirement reason for each retired feed."""
        markers = files.glob_paths(self.spark, self.path, "feed=*/_RETIRED")
        return {
            _parse_partition_value(marker, -2): files.read_text(self.spark, marker)
            for marker in markers
        }

    def folders(self) -> dict[tuple[str, str], str]:
        """Return each committed batch's directory by feed and batch id, excluding retired feeds."""
        retired = self.retired()
        committed = _list_committed_folders(self.spark, self.path, "feed=*/batch_id=*")
        by_partition = {
            (
                _parse_partition_value(folder, -3),
                _parse_partition_value(folder, -2),
            ): folder
            for folder in committed
        }
        return {
            partition: folder
            for partition, folder in by_partition.items()
            if partition[0] not in retired
        }

    def read(self) -> DataFrame:
        """Read all committed batches, including the ``feed`` and ``batch_id`` columns."""
        fields = [*self.schema, StructField("feed", StringType()), _BATCH_ID_FIELD]
        return _read_folders(
            self.spark, self.path, list(self.folders().values()), fields
        )

    def stream(self, skip_uncommitted: bool = False) -> DataFrame:
        """Read the table as a stream. Failed attempts can produce duplicate rows, so consumers must deduplicate.

        Set ``skip_uncommitted`` only when no write is in progress: it treats uncommitted attempts as failed and skips them.
        """
        excluded_segments = [f"/feed={name}/" for name in self.retired()]
        if skip_uncommitted:
            attempts = set(
                files.glob_paths(self.spark, self.path, "feed=*/batch_id=*/attempt=*")
            )
            failed_attempts = attempts.difference(
                _list_committed_folders(self.spark, self.path, "feed=*/batch_id=*")
            )
            excluded_segments += [
                _parse_partition_value(folder, -1) for folder in failed_attempts
            ]
        reader = self.spark.readStream.schema(self.schema).options(
            **files.BOUNDED_FILE_STREAM_OPTIONS
        )
        df = reader.parquet(f"{files.escape_glob(self.path)}/feed=*")
        return (
            df.filter(
                ~any_of(map(col("_metadata.file_path").contains, excluded_segments))
            )
            if excluded_segments
            else df
        )


class SnapshotTable(_WriteOncePartitions):
    """A table that is fully refreshed on each write. Readers see the previous snapshot until the next is committed."""

    label = StructField("edition", LongType())

    def editions(self) -> list[int]:
        """Return the published snapshot ids, oldest first."""
        return sorted(map(int, self.folders()))

    def publish(self, df: DataFrame) -> str:
        """Write a new snapshot and return its directory."""
        snapshot_id = max(self.editions(), default=-1) + 1
        self._write(df, snapshot_id)
        return self.folders()[str(snapshot_id)]

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._read(self.editions()[-1:]).drop("edition")


class Version(NamedTuple):
    """Identifies one write to a :class:`KeyedTable`: a batch's load (revision 0) or a later repair.

    Writes before the first batch have batch id -1. Partition values offset the id by one so they sort lexicographically.
    """

    batch_id: int
    revision: int
    is_full_copy: bool

    @classmethod
    def parse(cls, partition_value: str) -> "Version":
        """Parse a version from its partition value."""
        batch_number, revision, kind = partition_value.split("-")
        return cls(int(batch_number) - 1, int(revision), kind == "full")

    def __str__(self) -> str:
        return f"{self.batch_id + 1:010d}-{self.revision:04d}-{'full' if self.is_full_copy else 'changes'}"


class KeyedTable(_WriteOncePartitions):
    """A merge-on-read table with one row per non-null key, updated by upserts.

    Each load writes only the changed rows, and reads merge these deltas into the latest full snapshot.
    After ``fold_after`` deltas, the next load compacts them into a new snapshot to keep reads cheap.
    If the keys include the source column, the table is clustered by the remaining keys.
    """

    label = StructField("version", StringType())

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], fold_after: int = 16
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.fold_after = fold_after
        if SOURCE_COLUMN in self.keys:
            self.clustered_by = [key for key in self.keys if key != SOURCE_COLUMN]

    def versions(self, as_of: int | None = None) -> list[Version]:
        """Return the committed versions, oldest first, optionally up to and including batch ``as_of``."""
        committed = sorted(map(Version.parse, self.folders()))
        return [
            version
            for version in committed
            if as_of is None or version.batch_id <= as_of
        ]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(version.batch_id == batch_id for version in self.versions())

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current state, or the state as of a batch, including its repairs."""
        versions = self.versions(as_of)
        if not versions:
            raise EmptyTableError(f"Nothing had been stored at {self.path}")
        return self._state(versions)

    def read_before(
        self, batch_id: int, narrow: ScanFilter | None = None
    ) -> DataFrame | None:
        """Read the state before ``batch_id``, even when it is being retried. Return ``None`` for the first load.

        ``narrow`` must filter on key columns only. It is applied directly to the scan, before any shuffle.
        """
        versions = self.versions(batch_id - 1)
        if not versions:
            return None
        return (
            _drop_tombstones(self._newest(_versions_since_snapshot(versions), narrow))
            if narrow
            else self._state(versions)
        )

    def entries(self, as_of: int | None = None) -> DataFrame:
        """Read the unmerged change log: every ``version`` from the latest snapshot on, including superseded rows."""
        return self._read(_versions_since_snapshot(self.versions(as_of)))

    def last_write(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows before and after the latest write, limited to the changed keys when those are known."""
        *previous_versions, latest_version = self.versions()
        return self._before_and_after(previous_versions, [latest_version])

    def changes_since(self, as_of: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows as of a batch and the current rows, limited to the changed keys when those are known."""
        previous_versions = self.versions(as_of)
        return self._before_and_after(
            previous_versions, self.versions()[len(previous_versions) :]
        )

    def _before_and_after(
        self, previous_versions: list[Version], new_versions: list[Version]
    ) -> tuple[DataFrame, DataFrame]:
        empty_df = self.read().limit(0)
        if not new_versions:
            return empty_df, empty_df
        if any(version.is_full_copy for version in new_versions):
            return (
                self._state(previous_versions) if previous_versions else empty_df
            ), self._state(new_versions)
        before_df = self._newest(
            _versions_since_snapshot(previous_versions),
            lambda df: with_keys_of(df, self._read(new_versions), self.keys),
        )
        return _drop_tombstones(before_df).select(empty_df.columns), _drop_tombstones(
            self._newest(new_versions)
        )

    def state_sql(self, changelog_table: str) -> str:
        """Build a SQL query that selects the current rows from a catalog table holding the :meth:`entries`."""
        snapshot, *deltas = _versions_since_snapshot(self.versions())
        keys = ", ".join(map(quoted, self.keys))
        columns = ", ".join(
            quoted(name) for name in self.schema.names if name != _DELETED_COLUMN
        )
        snapshot_sql = f"SELECT {columns} FROM {changelog_table} WHERE version = '{snapshot}' AND NOT {_DELETED_COLUMN}"
        if not deltas:
            return snapshot_sql
        changes_sql = f"SELECT * FROM {changelog_table} WHERE version BETWEEN '{deltas[0]}' AND '{deltas[-1]}'"
        ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY version DESC) AS _age FROM ({changes_sql})"
        return f"""SELECT {columns} FROM ({ranked_sql}) WHERE _age = 1 AND NOT {_DELETED_COLUMN} UNION ALL
                   SELECT {columns} FROM ({snapshot_sql}) AS copied LEFT ANTI JOIN ({changes_sql}) AS changes USING ({keys})"""

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents. Like a repair, this does not consume a batch id."""
        batch_id, revision, _ = max(self.versions(), default=(-1, -1, True))
        self._write(
            df.withColumn(_DELETED_COLUMN, lit(False)),
            Version(batch_id, revision + 1, is_full_copy=True),
        )

    def upsert(
        self, df: DataFrame, batch_id: int, delete_when: Column | None = None
    ) -> None:
        """Insert or update rows by key, and delete the keys of rows that match ``delete_when``."""
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        self._store(df.withColumn(_DELETED_COLUMN, is_deleted), batch_id)

    def replace(
        self, stale_keys_df: DataFrame, df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``stale_keys_df``, which must be distinct, that are missing from ``df``.

        Without ``batch_id`` the write is a repair, which does not consume a batch id.
        """
        changes_df = df.withColumn(_DELETED_COLUMN, lit(False)).join(
            stale_keys_df.select(self.keys), self.keys, "full"
        )
        self._store(
            changes_df.select(*df.columns, _DELETED_COLUMN).fillna(
                {_DELETED_COLUMN: True}
            ),
            batch_id,
        )

    def _store(self, changes_df: DataFrame, batch_id: int | None) -> None:
        versions = self.versions()
        if not versions:
            self._write(
                changes_df,
                Version(-1 if batch_id is None else batch_id, 0, is_full_copy=True),
            )
            return
        latest = versions[-1]
        if batch_id is None:
            batch_and_revision = (latest.batch_id, latest.revision + 1)
        elif batch_id > latest.batch_id:
            batch_and_revision = (batch_id, 0)
        elif self.has_batch(batch_id):
            return
        else:
            raise ValueError(
                f"Batch {batch_id} comes too late for {self.path}, which is at {latest.batch_id}"
            )
        needs_compaction = len(_versions_since_snapshot(versions)) > self.fold_after
        if needs_compaction:
            changes_df = self._overlay(self._state(versions), changes_df).withColumn(
                _DELETED_COLUMN, lit(False)
            )
        self._write(changes_df, Version(*batch_and_revision, needs_compaction))

    def _state(self, versions: list[Version]) -> DataFrame:
        snapshot, *deltas = _versions_since_snapshot(versions)
        snapshot_df = _drop_tombstones(self._newest([snapshot]))
        return (
            self._overlay(snapshot_df, self._newest(deltas)) if deltas else snapshot_df
        )

    def _newest(
        self, versions: list[Version], narrow: ScanFilter | None = None
    ) -> DataFrame:
        """Return the latest record for each key across the given versions, including tombstones."""
        df = narrow(self._read(versions)) if narrow else self._read(versions)
        if len(versions) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(self.keys).orderBy(desc("version"))
            )
            df = df.withColumn("_age", row_number).filter("_age = 1")
        return df.drop("version", "_age")

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return _drop_tombstones(changes_df).unionByName(
            base_df.join(changes_df, self.keys, "left_anti")
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(_DELETED_COLUMN)).drop(_DELETED_COLUMN)


def _versions_since_snapshot(versions: list[Version]) -> list[Version]:
    start = max(index for index, version in enumerate(versions) if version.is_full_copy)
    return versions[start:]
