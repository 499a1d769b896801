"""A root directory that holds a deployment's tables and streaming checkpoints."""

import hashlib
from collections.abc import Mapping, Sequence
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pawledger.functions.core import quoted
from pawledger.operators.joins import SOURCE_COLUMN
from pawledger.storage import files
from pawledger.storage.scratch import scratch_folder
from pawledger.storage.tables import AppendTable, FeedTable, KeyedTable, SnapshotTable

Fields = Mapping[str, str]
Table = TypeVar("Table", AppendTable, KeyedTable, SnapshotTable)
Partition = tuple[str, ...]

_PARTITIONS_PER_STATEMENT = 500


def _format_columns_ddl(fields: Fields) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_partition(path: str, columns: Sequence[str]) -> Partition:
    """Parse the values of the given partition columns from a Hive-style path."""
    values = dict(part.split("=", 1) for part in path.split("/") if "=" in part)
    return tuple(unquote(values[name]) for name in columns)


class Lakehouse:
    """Provides access to tables by name and registers them in the catalog for SQL users.

    The catalog has one schema per layer: bronze, silver, gold, audit and reference. A schema name ``prefix``
    lets several lakehouses share a catalog. Batch ids come from the streaming checkpoints, so tables and
    checkpoints must stay in sync: move or restore the root as a whole.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._tables = {}

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse with a unique schema prefix in the cluster's shared checkpoint directory."""
        root = scratch_folder(spark, "lakehouse")
        return cls(spark, root, prefix=root.rpartition("/")[2] + "_")

    def path(self, name: str) -> str:
        """Return a table's directory."""
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return self.path(f"checkpoints/{stream_name}")

    def append_table(
        self, name: str, fields: Fields | None = None, clustered_by: Sequence[str] = ()
    ) -> AppendTable:
        """Return an append-only table. Pass ``fields`` as ``{name: type}`` to make it readable while empty."""
        table = self._remembered(AppendTable(self.spark, self.path(name)))
        table.clustered_by = clustered_by or table.clustered_by
        if fields and table.schema is None:
            table.schema = StructType.fromDDL(_format_columns_ddl(fields))
        return table

    def feed_table(self, name: str, fields: Fields) -> FeedTable:
        """Return a table that multiple streams can append to."""
        return FeedTable(
            self.spark, self.path(name), StructType.fromDDL(_format_columns_ddl(fields))
        )

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that is upserted by key."""
        return self._remembered(KeyedTable(self.spark, self.path(name), keys))

    def snapshot_table(self, name: str) -> SnapshotTable:
        """Return a table that is fully refreshed on each write."""
        return self._remembered(SnapshotTable(self.spark, self.path(name)))

    def catalog_name(self, layer: str, name: str) -> str:
        """Return a table's quoted, schema-qualified catalog name."""
        return f"{quoted(self.prefix + layer)}.{quoted(name)}"

    def publish(self, name: str, df: DataFrame, comment: str, layer: str) -> DataFrame:
        """Write a new snapshot, point the catalog table at it, and return the stored rows."""
        table = self.snapshot_table(name)
        location = table.publish(df)
        if not self._create_entry(layer, name, df, location, comment):
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name(layer, name)} SET LOCATION {_quote_sql_string(location)}"
            )
        return table.read()

    def register_batches(
        self, table: AppendTable | FeedTable, comment: str, layer: str
    ) -> DataFrame:
        """Register a table's committed batches in the catalog and return the catalog table."""
        return self.spark.table(
            self._list_loads(
                layer, table.path.rpartition("/")[2], table, table.read(), comment
            )
        )

    def register_state(
        self, table: KeyedTable, columns: Sequence[str], comment: str, layer: str
    ) -> None:
        """Register a keyed table's change log and a view of its current rows, without copying data.

        Any ``columns`` missing from the table are exposed as null strings.
        """
        name = table.path.rpartition("/")[2]
        changelog_df = table.entries()
        changelog_table = self._list_loads(
            layer,
            f"{name}_writes",
            table,
            changelog_df,
            f"The stored writes behind {name}",
        )
        select_exprs = [
            f"{'' if col in changelog_df.columns else 'CAST(NULL AS STRING) AS'} {quoted(col)}"
            for col in columns
        ]
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.catalog_name(layer, name)} COMMENT {_quote_sql_string(comment)}
                TBLPROPERTIES (quality = {_quote_sql_string(layer)})
                AS SELECT {", ".join(select_exprs)} FROM ({table.state_sql(changelog_table)})"""
        )

    def _remembered(self, table: Table) -> Table:
        """Return the cached table instance, which avoids re-reading its schema and committed partitions."""
        return self._tables.setdefault((type(table), table.path), table)

    def _list_loads(
        self,
        layer: str,
        name: str,
        table: AppendTable | FeedTable | KeyedTable,
        df: DataFrame,
        comment: str,
    ) -> str:
        """Sync a catalog table's partitions and return its name. Only adds missing partitions and drops discarded ones."""
        table_name = self.catalog_name(layer, name)
        columns = table.partition_columns
        registered = set()
        if not self._create_entry(layer, name, df, table.path, comment, columns):
            registered = {
                _parse_partition(path, columns)
                for (path,) in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
            }
        load_columns = [column for column in columns if column != SOURCE_COLUMN]
        registered_loads = {partition[: len(load_columns)] for partition in registered}
        new_paths = [
            path
            for path in table.folders().values()
            if _parse_partition(path, load_columns) not in registered_loads
        ]
        if SOURCE_COLUMN in columns:
            new_paths = [
                leaf
                for path in new_paths
                for leaf in files.glob_paths(self.spark, path, f"{SOURCE_COLUMN}=*")
            ]
        new_partitions = {_parse_partition(path, columns): path for path in new_paths}
        discard_cutoffs = table.discarded() if isinstance(table, AppendTable) else {}
        discarded = {
            (str(batch_id), source)
            for source, cutoff in discard_cutoffs.items()
            for batch_id in table.batch_ids(cutoff + 1)
        }

        def format_partition_spec(partition: Partition) -> str:
            return f"PARTITION ({', '.join(f'{col} = {_quote_sql_string(value)}' for col, value in zip(columns, partition))})"

        add_clauses = [
            f"{format_partition_spec(partition)} LOCATION {_quote_sql_string(new_partitions[partition])}"
            for partition in new_partitions.keys() - discarded
        ]
        self._alter(table_name, "ADD IF NOT EXISTS", " ", add_clauses)
        self._alter(
            table_name,
            "DROP IF EXISTS",
            ", ",
            [format_partition_spec(partition) for partition in registered & discarded],
        )
        return table_name

    def _alter(
        self, table_name: str, action: str, separator: str, clauses: Sequence[str]
    ) -> None:
        for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            chunk = clauses[start : start + _PARTITIONS_PER_STATEMENT]
            self.spark.sql(f"ALTER TABLE {table_name} {action} {separator.join(chunk)}")

    def _create_entry(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        location: str,
        comment: str,
        partition_columns: Sequence[str] = (),
    ) -> bool:
        """Create an external catalog table unless one with the same schema exists. Return whether it was created.

        A table that an earlier call created with a different schema or root is replaced; no data files are touched.
        """
        table_name = self.catalog_name(layer, name)
        columns_ddl = _format_columns_ddl(dict(df.dtypes))
        fingerprint = hashlib.sha256(f"{self.root} {columns_ddl}".encode()).hexdigest()
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.prefix + layer)} LOCATION {_quote_sql_string(self.root)}"
        )
        if self.spark.catalog.tableExists(table_name):
            existing_fingerprint = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
            ).get("pawledger.shape")
            if existing_fingerprint == fingerprint:
                return False
            if (
                existing_fingerprint is None
                or self.spark.catalog.getTable(table_name).tableType != "EXTERNAL"
            ):
                raise ValueError(
                    f"The catalog has a table {table_name} of another origin; give the lakehouse a prefix"
                )
            self.spark.sql(f"DROP TABLE {table_name}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_clause}
                LOCATION {_quote_sql_string(location)}
                COMMENT {_quote_sql_string(comment)}
                TBLPROPERTIES (quality = {_quote_sql_string(layer)}, 'pawledger.shape' = '{fingerprint}')"""
        )
        return True
