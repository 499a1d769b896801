"""Persistent mapping from natural IDs to surrogate keys."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from pawledger.operators.keys import (
    KEY_BITS,
    KeyPlan,
    assign_surrogate_keys,
    extract_natural_ids,
)
from pawledger.storage import Lakehouse

SOURCE_ENTITIES = (
    "hospital",
    "owner",
    "pet",
    "doctor",
    "visit",
    "treatment",
    "invoice",
)

REGISTRY_FIELDS = {
    "entity": "string",
    "source_system": "string",
    "natural_id": "string",
    "surrogate_key": "bigint",
}


class KeyRegistry:
    """Append-only registry, so surrogate keys are stable and never reassigned to another ID."""

    def __init__(self, lakehouse: Lakehouse, bits: int = KEY_BITS):
        self._table = lakehouse.append_table("key_registry", REGISTRY_FIELDS)
        self._bits = bits

    def register(
        self,
        df: DataFrame,
        batch_id: int | None,
        entities: Iterable[str] = SOURCE_ENTITIES,
    ) -> KeyPlan:
        """Assign a surrogate key to each unregistered ``<entity>_id``, even if its rows fail validation.

        Pass ``batch_id=None`` for rows outside a numbered batch, such as during a rebuild.
        """
        natural_ids = extract_natural_ids(
            df, {entity: f"{entity}_id" for entity in entities}
        )
        new_keys = assign_surrogate_keys(
            natural_ids, self.read() if self._table.batch_ids() else None, self._bits
        )
        if batch_id is None:
            self._table.append_aside(new_keys)
        else:
            self._table.append(new_keys, batch_id)
        return self.plan()

    def plan(self) -> KeyPlan:
        """Return the plan for adding registered keys to rows. Raises if two IDs share a key."""
        return KeyPlan.of_issued(self.read(), self._bits)

    def read(self) -> DataFrame:
        """Return each natural ID with its surrogate key and the batch in which it was first seen."""
        return self._table.read()
