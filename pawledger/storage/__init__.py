"""Storage for tables and intermediate results, as Parquet folders on any Hadoop file system."""

from pawledger.storage.lakehouse import Lakehouse
from pawledger.storage.scratch import materialize, scratch_folder
from pawledger.storage.tables import AppendTable, FeedTable, KeyedTable, SnapshotTable

__all__ = [
    "AppendTable",
    "FeedTable",
    "KeyedTable",
    "Lakehouse",
    "SnapshotTable",
    "materialize",
    "scratch_folder",
]
