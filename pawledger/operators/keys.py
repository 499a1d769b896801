"""Unique, stable 64-bit surrogate keys.

A surrogate key is a non-negative hash of the natural id, so any task can compute a foreign key without a
join or a sequence. Across billions of ids, a few hashes collide. The id that already has the key, or else
the smallest id, keeps it; the others are *displaced* to a negative fallback hash. Only displaced ids
require a lookup.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from pawledger.functions.core import ColumnOrName, explode_structs, make_struct
from pawledger.operators.joins import likely_with_keys_of
from pawledger.storage import materialize

KEY_BITS = 63

_NATURAL_KEY = ["source_system", "natural_id"]
_PRIMARY_HASH_COLUMNS = ["home_key", "entity"]


class KeyCollisionError(RuntimeError):
    """Raised when two displaced ids also collide on their fallback hash."""


def _primary_hash_key(columns: Sequence[str], bits: int) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - bits)


def _fallback_hash_key(columns: Sequence[str]) -> Column:
    return -1 - shiftrightunsigned(xxhash64(lit("spare"), *columns), 1)


def with_unique_key(
    df: DataFrame, grain: Sequence[str], key_col: str, bits: int = KEY_BITS
) -> DataFrame:
    """Add a surrogate key to rows that are unique on the non-null ``grain`` and have no existing keys to preserve."""
    is_first = row_number().over(Window.partitionBy(key_col).orderBy(*grain)) == 1
    hashed_df = df.withColumn(key_col, _primary_hash_key(grain, bits))
    return hashed_df.withColumn(
        key_col, when(is_first, col(key_col)).otherwise(_fallback_hash_key(grain))
    )


def extract_natural_ids(
    df: DataFrame, id_cols: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Unpivot ``{entity: id column}`` into ``natural_id``, ``entity`` and ``source_system``, dropping null ids."""
    exploded = explode_structs(
        make_struct(natural_id=value, entity=lit(entity))
        for entity, value in id_cols.items()
    )
    return df.select(exploded, "source_system").filter("natural_id IS NOT NULL")


def assign_surrogate_keys(
    ids_df: DataFrame, existing_df: DataFrame | None = None, bits: int = KEY_BITS
) -> DataFrame:
    """Assign a ``surrogate_key`` to each distinct id from :func:`extract_natural_ids` not in ``existing_df``."""
    primary_hash = _primary_hash_key(_NATURAL_KEY, bits)
    candidates_df = ids_df.withColumn("surrogate_key", lit(None).cast("bigint"))
    if existing_df is not None:
        hashed_df = ids_df.withColumn("home_key", primary_hash)
        matches_df = likely_with_keys_of(
            existing_df.withColumn("home_key", primary_hash),
            hashed_df,
            _PRIMARY_HASH_COLUMNS,
        )
        candidates_df = candidates_df.union(matches_df.select(candidates_df.columns))
    deduped_df = (
        candidates_df.groupBy(ids_df.columns)
        .agg(F.max("surrogate_key").alias("held_key"))
        .withColumn("home_key", primary_hash)
    )
    priority_window = Window.partitionBy(_PRIMARY_HASH_COLUMNS).orderBy(
        desc_nulls_last("held_key"), *_NATURAL_KEY
    )
    key = when(row_number().over(priority_window) == 1, col("home_key")).otherwise(
        _fallback_hash_key(_NATURAL_KEY)
    )
    keyed_df = deduped_df.select(
        "entity", *_NATURAL_KEY, key.alias("surrogate_key"), "held_key"
    )
    return keyed_df.filter("held_key IS NULL").drop("held_key")


@dataclass(frozen=True)
class KeyPlan:
    """Maps natural ids to surrogate keys: the primary hash, unless overridden in ``displaced``."""

    displaced: DataFrame | None = None
    bits: int = KEY_BITS

    @classmethod
    def of_issued(cls, existing_df: DataFrame, bits: int = KEY_BITS) -> "KeyPlan":
        """Build a plan that reproduces the stored keys from :func:`assign_surrogate_keys`."""
        displaced_df = existing_df.filter("surrogate_key < 0")
        if displaced_df.isEmpty():
            return cls(bits=bits)
        displaced_df = materialize(displaced_df)
        if (
            collision := displaced_df.groupBy("entity", "surrogate_key")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise KeyCollisionError(
                f"Several {collision.entity} ids would get the key {collision.surrogate_key}"
            )
        return cls(displaced_df, bits)

    @classmethod
    def of_ids(cls, ids_df: DataFrame, bits: int = KEY_BITS) -> "KeyPlan":
        """Build a plan for ids from :func:`extract_natural_ids` that have no existing keys.

        Collision detection shuffles two hashes per id rather than the ids themselves.
        """
        hashed_df = ids_df.withColumns(
            {
                "home_key": _primary_hash_key(_NATURAL_KEY, bits),
                "spare_key": _fallback_hash_key(_NATURAL_KEY),
            }
        )
        has_collision = F.min("spare_key") != F.max("spare_key")
        collisions_df = (
            hashed_df.groupBy(_PRIMARY_HASH_COLUMNS)
            .agg(has_collision.alias("is_shared"))
            .filter("is_shared")
        )
        if collisions_df.isEmpty():
            return cls(bits=bits)
        colliding_ids_df = hashed_df.join(
            materialize(collisions_df), _PRIMARY_HASH_COLUMNS, "left_semi"
        ).select(ids_df.columns)
        return cls.of_issued(
            materialize(assign_surrogate_keys(colliding_ids_df, bits=bits)), bits
        )

    def add_key(self, df: DataFrame, entity: str) -> DataFrame:
        """Add the ``<entity>_key`` column, derived from ``source_system`` and ``<entity>_id``."""
        natural_key = ["source_system", f"{entity}_id"]
        key_col = f"{entity}_key"
        primary_hash = _primary_hash_key(natural_key, self.bits)
        if self.displaced is None:
            return df.withColumn(key_col, primary_hash)
        overrides_df = self.displaced.filter(col("entity") == entity).select(
            *_NATURAL_KEY, "surrogate_key"
        )
        joined_df = df.join(
            overrides_df.toDF(*natural_key, key_col), natural_key, "left"
        )
        return joined_df.withColumn(key_col, coalesce(key_col, primary_hash))
