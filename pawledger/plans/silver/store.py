"""Storage and incremental loading of the silver tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
)

from pawledger.operators.columns import union_by_name
from pawledger.operators.joins import likely_with_keys_of, near_keys_of, with_keys_of
from pawledger.operators.keys import KEY_BITS, KeyPlan
from pawledger.operators.versions import (
    get_latest_records,
    compute_upserts,
    deduplicate_versions,
)
from pawledger.plans.audit import audited
from pawledger.plans.silver.key_registry import KeyRegistry
from pawledger.plans.silver.model import (
    DOCTORS,
    HOSPITALS,
    MEDICATIONS,
    SILVER_TABLES,
    SilverTable,
    cast_exports,
    with_optional_parents,
)
from pawledger.plans.silver.quarantine import (
    compute_load_counts,
    quarantine_batch,
    quarantine_table,
)
from pawledger.plans.silver.records import append_new_records, record_table
from pawledger.session import load_settings, run_concurrently
from pawledger.storage import KeyedTable, Lakehouse, materialize

# Records in these tables are resent, mostly unchanged, with every visit or treatment that references them.
_FREQUENTLY_UPDATED_TABLES = (HOSPITALS, DOCTORS, MEDICATIONS)


class SilverStore:
    """The silver tables of a lakehouse. A store limited to a subset of ``tables`` must use the same one in every run.

    Each stored row is ranked against incoming versions of the same record. A merge therefore never rereads
    earlier export rows, and the tables match a full rebuild however the input is split into batches.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        tables: Sequence[SilverTable] = SILVER_TABLES,
        key_bits: int = KEY_BITS,
    ):
        self.lakehouse = lakehouse
        self.tables = with_optional_parents(tables)
        self.keys = KeyRegistry(lakehouse, key_bits)

    def stored(self, table: SilverTable) -> KeyedTable:
        """Return the underlying keyed table, which can also be read as of an earlier batch."""
        return self.lakehouse.keyed_table(table.name, table.natural_key)

    def absent_tables(self) -> list[SilverTable]:
        """Return the tables that have never been written, not even by an empty load."""
        return [table for table in self.tables if not self.stored(table).versions()]

    def read(self, table: SilverTable, *columns: str) -> DataFrame:
        """Read the natural key and the given columns from a table's current rows."""
        return self.stored(table).read().select(*table.natural_key, *columns)

    def whole(self, table: SilverTable, as_of: int | None = None) -> DataFrame:
        """Read a table with its published schema, either at its latest version or as of a given batch."""
        return table.laid_out(self.stored(table).read(as_of))

    def create_views(self, as_of: int | None = None) -> None:
        """Create a temporary view for each table, named after the table."""
        for table in self.tables:
            self.whole(table, as_of).createOrReplaceTempView(table.name)

    def register(self, table: SilverTable) -> None:
        """Register a table's current state in the catalog's silver schema."""
        comment = f"One current, keyed row per {table.entity}"
        self.lakehouse.register_state(
            self.stored(table), table.layout.split(), comment, layer="silver"
        )

    def rebuild(self, table: SilverTable, exports: DataFrame) -> None:
        """Rebuild one table from all export rows. Surrogate keys are preserved, and incremental merges can continue."""
        typed_df = cast_exports(exports)
        self._overwrite(
            table,
            typed_df,
            self.keys.register(
                typed_df,
                None,
                [keyed_table.entity for keyed_table in table.keyed_tables],
            ),
        )

    def create_absent_tables(self) -> None:
        """Create the :meth:`absent_tables` as empty tables, to record that there has been no data to load."""
        if missing_tables := self.absent_tables():
            empty_df = cast_exports(record_table(self.lakehouse).read([]))
            run_concurrently(
                self.lakehouse.spark,
                [
                    partial(self._overwrite, table, empty_df, KeyPlan())
                    for table in missing_tables
                ],
            )

    def _overwrite(
        self, table: SilverTable, typed_df: DataFrame, key_plan: KeyPlan
    ) -> None:
        parent_ids = table.optional_parent and table.optional_parent.accepted_ids(
            typed_df
        )
        self.stored(table).overwrite(
            table.with_keys(
                _get_latest_valid_records(table, typed_df), key_plan, parent_ids
            )
        )

    def merge(self, exports: DataFrame, batch_id: int) -> None:
        """Upsert a batch of export rows into all tables, skipping those that already contain the batch."""
        pending_tables = [
            table for table in self.tables if not self.stored(table).has_batch(batch_id)
        ]
        if not pending_tables:
            return
        typed_df = cast_exports(exports)
        entities = [
            keyed_table.entity
            for table in self.tables
            for keyed_table in table.keyed_tables
        ]

        def merge_into(table: SilverTable, key_plan: KeyPlan) -> None:
            self.stored(table).upsert(
                self._merged_rows(table, typed_df, batch_id, key_plan), batch_id
            )

        with load_settings(self.lakehouse.spark):
            key_plan = self.keys.register(typed_df, batch_id, entities)
            run_concurrently(
                self.lakehouse.spark,
                [partial(merge_into, table, key_plan) for table in pending_tables],
            )

    def _merged_rows(
        self, table: SilverTable, typed_df: DataFrame, batch_id: int, key_plan: KeyPlan
    ) -> DataFrame:
        """Compute the rows to upsert into one table for a batch."""
        target = self.stored(table)
        parent = table.optional_parent
        changes = typed_df.filter(table.accepts).select(
            *table.natural_key, *table.ranking(), "created_at"
        )
        if table in _FREQUENTLY_UPDATED_TABLES:
            changes = deduplicate_versions(
                changes, table.natural_key, table.ranking(), ["created_at"]
            )
        batch_keys = typed_df.select(table.natural_key).filter(isnotnull(table.id))
        parent_ids = parent and parent.accepted_ids(typed_df)
        if parent and target.versions(batch_id - 1):
            # Merge an empty version into orphans whose parent may be in this batch, to backfill their foreign key.
            orphans = target.entries(batch_id - 1).filter(isnull(parent.key))
            backfill_keys = materialize(
                near_keys_of(orphans, parent_ids, parent.natural_key).select(
                    table.natural_key
                )
            )
            changes = union_by_name([changes, backfill_keys])
            batch_keys = batch_keys.union(backfill_keys)
        upserts = compute_upserts(
            target, changes, batch_id, table.ranking(), ["created_at"], batch_keys
        )
        if not parent:
            return table.with_keys(upserts, key_plan)
        upserts = upserts.filter(isnotnull(parent.id))
        # Most incoming versions include their parent in the same row, but a stored version that outranks them may not.
        unverified_ids = typed_df.filter(table.accepts & ~parent.accepts).select(
            parent.natural_key
        )
        if target.versions(batch_id - 1):
            upserts = materialize(upserts)
            unverified_ids = upserts.select(parent.natural_key)
        return table.with_keys_except(
            upserts,
            key_plan,
            self._absent(parent, unverified_ids, parent_ids, batch_id),
        )

    def _absent(
        self, table: SilverTable, ids: DataFrame, incoming_ids: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the distinct ``ids`` that are neither stored in the table before the batch nor in ``incoming_ids``."""
        flagged_ids = ids.withColumn("arrived", lit(False)).union(
            incoming_ids.withColumn("arrived", lit(True))
        )
        flags_by_id = flagged_ids.groupBy(table.natural_key).agg(
            bool_or("arrived").alias("arrived")
        )
        missing_ids = materialize(flags_by_id.filter("NOT arrived").drop("arrived"))
        stored_table = self.stored(table)
        if not stored_table.versions(batch_id - 1):
            return missing_ids
        existing_df = stored_table.read_before(
            batch_id, partial(near_keys_of, batch=missing_ids, on=table.natural_key)
        )
        return materialize(
            missing_ids.join(existing_df, table.natural_key, "left_anti")
        )

    def rebuild_records(self, suspect: DataFrame, trusted: DataFrame) -> None:
        """Rebuild every record that has a version in ``suspect``, using only the ``trusted`` export rows.

        Records without a trusted version are deleted. Other records and all keys are unchanged, except that
        foreign keys to a deleted parent become null. Only the sources of the suspect rows are read.
        """
        sources = [
            source for (source,) in suspect.select("source_system").distinct().collect()
        ]
        suspect, trusted = cast_exports(suspect), cast_exports(
            trusted.filter(col("source_system").isin(sources))
        )
        key_plan = self.keys.plan()

        def rebuild_table(table: SilverTable) -> None:
            target = self.stored(table)
            affected_keys = table.accepted_ids(suspect)
            parent_ids = None
            if parent := table.optional_parent:
                children = with_keys_of(
                    target.entries(), parent.accepted_ids(suspect), parent.natural_key
                )
                affected_keys = affected_keys.union(children.select(table.natural_key))
            affected_keys = materialize(affected_keys.distinct())
            latest_df = _get_latest_valid_records(
                table, likely_with_keys_of(trusted, affected_keys, table.natural_key)
            )
            rebuilt_df = latest_df.join(affected_keys, table.natural_key, "left_semi")
            if parent:
                rebuilt_df = materialize(rebuilt_df)
                parent_ids = likely_with_keys_of(
                    parent.accepted_ids(trusted), rebuilt_df, parent.natural_key
                )
            target.replace(
                affected_keys, table.with_keys(rebuilt_df, key_plan, parent_ids)
            )
            self.register(table)

        run_concurrently(
            self.lakehouse.spark,
            [partial(rebuild_table, table) for table in self.tables],
        )

    def health(self) -> DataFrame:
        """Return each table's row, unresolved foreign key and quarantine counts, and its latest ``created_at``."""

        def read_row_status(table: SilverTable) -> DataFrame:
            is_unresolved = (
                isnull(table.optional_parent.key)
                if table.optional_parent
                else lit(False)
            )
            status_columns = [
                lit(table.name).alias("table_name"),
                is_unresolved.alias("is_unresolved"),
            ]
            return self.stored(table).read().select(*status_columns, "created_at")

        rejected_df = (
            quarantine_table(self.lakehouse)
            .read()
            .withColumnRenamed("rejected_from_table", "table_name")
        )
        table_names = explode(lit([table.name for table in self.tables])).alias(
            "table_name"
        )
        all_tables_df = self.lakehouse.spark.range(1, numPartitions=1).select(
            table_names
        )
        return (
            union_by_name(
                [
                    *map(read_row_status, self.tables),
                    rejected_df.select("table_name", "error_reason"),
                    all_tables_df,
                ]
            )
            .groupBy("table_name")
            .agg(
                count("is_unresolved").alias("row_count"),
                count_if("is_unresolved").alias("unresolved_count"),
                count("error_reason").alias("quarantined_count"),
                F.max("created_at").alias("newest_created_at"),
            )
        )


def _get_latest_valid_records(table: SilverTable, typed_df: DataFrame) -> DataFrame:
    return get_latest_records(
        typed_df.filter(table.accepts),
        table.natural_key,
        table.ranking(),
        ["created_at"],
    )


def load_silver(lakehouse: Lakehouse, exports: DataFrame, batch_id: int) -> None:
    """Load one batch of new export rows into all silver tables, the quarantine and the audit log.

    Duplicates of earlier records are dropped first. Every write is idempotent per batch id, so after a
    failure at any point, repeating the call completes the remaining work.
    """
    with load_settings(lakehouse.spark), audited(
        lakehouse, "silver", batch_id
    ) as counts:
        records = append_new_records(lakehouse, exports, batch_id)
        run_concurrently(
            lakehouse.spark,
            [
                lambda: SilverStore(lakehouse).merge(records, batch_id),
                lambda: quarantine_batch(lakehouse, records, batch_id),
            ],
        )
        counts.append(compute_load_counts(records))
