"""Hash functions for record identity and deterministic sampling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    concat_ws,
    lit,
    pmod,
    sha2,
    xxhash64,
)

from pawledger.functions.core import ColumnOrName

# These two bytes never occur in valid UTF-8, so no string can collide with the separator or null marker.
_SEPARATOR, _NULL_MARK = b"\xff", b"\xfe"

_SAMPLE_RESOLUTION = 10**12


def concat_sha256(columns: Iterable[ColumnOrName]) -> Column:
    """Return the hex SHA-256 of string columns joined by ``||``, skipping nulls.

    Easy to recompute in any tool, but ``(a, null)`` and ``(null, a)`` collide, so it is only suitable as a
    checksum. Use :func:`content_hash` to distinguish records.
    """
    return sha2(concat_ws("||", *columns), 256)


def content_hash(columns: Iterable[ColumnOrName]) -> Column:
    """Return the hex SHA-256 of string columns, sensitive to null positions and column boundaries."""
    markers = [lit(marker).cast("string") for marker in (_SEPARATOR, _NULL_MARK)]
    return sha2(call_function("array_join", array(*columns), *markers), 256)


def in_sample(
    keys: Iterable[ColumnOrName], rate: float, seed: int, salt: str
) -> Column:
    """Check whether a row is in a hash-based sample of approximately ``rate`` of all rows.

    Membership is determined by the row's keys and is unaffected by partitioning or task retries. Samples with
    different salts or seeds are independent.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"A sampling rate lies from 0 to 1, not at {rate}")
    bucket = pmod(xxhash64(lit(seed), lit(salt), *keys), lit(_SAMPLE_RESOLUTION))
    return bucket < round(rate * _SAMPLE_RESOLUTION)
