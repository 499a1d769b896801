"""Silver tables derived directly from export rows, for ad hoc reports and full table rebuilds."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pawledger.operators.keys import (
    KEY_BITS,
    KeyPlan,
    extract_natural_ids,
    with_unique_key,
)
from pawledger.operators.versions import get_latest_records
from pawledger.plans.silver.model import SilverTable, cast_exports
from pawledger.plans.silver.quarantine import validate_and_quarantine
from pawledger.plans.silver.store import SilverStore
from pawledger.session import run_concurrently
from pawledger.sources.exports import read_exports
from pawledger.storage import Lakehouse


class Silver(Protocol):
    """Read interface for the silver layer, so reports can run on either stored tables or export rows."""

    def read(self, table: SilverTable, *columns: str) -> DataFrame:
        """Return a table's current rows with its natural key and ``columns``, which may include its surrogate key."""


class DerivedSilver:
    """Silver tables as lazy views over export rows. Each read scans and ranks only the columns it needs."""

    def __init__(self, exports: DataFrame, key_bits: int = KEY_BITS):
        self.typed = cast_exports(exports)
        self.key_bits = key_bits

    def read(self, table: SilverTable, *columns: str) -> DataFrame:
        """Return a table's current rows with its natural key and ``columns``, which may include its surrogate key."""
        min_cols = ["created_at"] if "created_at" in columns else []
        latest_df = get_latest_records(
            self.typed.filter(table.accepts),
            table.natural_key,
            table.ranking(columns),
            min_cols,
        )
        if table.key in columns:
            latest_df = with_unique_key(
                latest_df, ["source_system", table.id], table.key, self.key_bits
            )
        return latest_df.select(*table.natural_key, *columns)

    def whole(self, table: SilverTable) -> DataFrame:
        """Return the full table in its published schema, with all surrogate keys."""
        accepted_ids = {
            keyed_table.entity: when(keyed_table.accepts, col(keyed_table.id))
            for keyed_table in table.keyed_tables
        }
        key_plan = KeyPlan.of_ids(
            extract_natural_ids(self.typed, accepted_ids), self.key_bits
        )
        parent_ids = table.optional_parent and table.optional_parent.accepted_ids(
            self.typed
        )
        latest_df = self.read(table, *table.ranking(), "created_at")
        return table.laid_out(table.with_keys(latest_df, key_plan, parent_ids))


def read_silver(spark: SparkSession, data_dir: str) -> DerivedSilver:
    """Return the silver layer as views over a directory of export feeds."""
    return DerivedSilver(read_exports(spark, data_dir))


def rebuild_table(
    lakehouse: Lakehouse, exports: DataFrame, table: SilverTable
) -> DataFrame:
    """Rebuild a silver table from all export rows, quarantine rejected records, then register and return the table."""
    store = SilverStore(lakehouse)
    run_concurrently(
        lakehouse.spark,
        [
            lambda: store.rebuild(table, exports),
            lambda: validate_and_quarantine(lakehouse, exports, [table]),
        ],
    )
    store.register(table)
    return store.whole(table)
