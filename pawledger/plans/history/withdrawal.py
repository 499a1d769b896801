"""Roll back faulty deliveries from silver by replaying the raw archive without them."""

from pyspark.sql import Column

from pawledger.plans.bronze.archive import (
    DELIVERY_FIELDS,
    read_archive,
    withdrawn_deliveries,
    exclude_withdrawn,
)
from pawledger.plans.silver.store import SilverStore


def withdraw_deliveries(store: SilverStore, condition: Column | str) -> None:
    """Repair the store's tables as if the deliveries matching ``condition`` had never landed.

    ``condition`` is a predicate on ``source_system``, ``file_path`` and ``landed_at``. The archive is not
    modified; the deliveries are recorded in ``withdrawn_deliveries`` so that a later repair does not restore
    them. A duplicate of a withdrawn record in any other delivery, past or future, is still loaded. Run
    this only after silver has caught up with the archive.
    """
    archive = read_archive(store.lakehouse)
    withdrawn_deliveries(store.lakehouse).append(
        archive.select(*DELIVERY_FIELDS).filter(condition).distinct()
    )
    store.rebuild_records(
        suspect=archive.filter(condition),
        trusted=exclude_withdrawn(store.lakehouse, archive),
    )
