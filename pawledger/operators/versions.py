"""Latest-version deduplication, upserts and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from pawledger.operators.joins import near_keys_of
from pawledger.storage import KeyedTable


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key with the greatest ``order_by`` values, compared in order with nulls lowest.

    Put the update time first, followed by the other columns. The result then depends only on the values,
    not on duplicates, arrival order or batch boundaries, and can be merged with later versions by calling
    this function again. Each column in ``min_cols`` takes its minimum across all versions. Partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    latest_record = F.max(struct(*order_by)).alias("_winner")
    min_values = [F.min(name).alias(name) for name in min_cols]
    return (
        df.groupBy(*keys)
        .agg(latest_record, *min_values)
        .select(*keys, "_winner.*", *min_cols)
    )


def deduplicate_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate versions that differ only in update time, without affecting :func:`get_latest_records`.

    This runs as a hash aggregation, whereas taking the max of a struct makes Spark sort all rows.
    """
    time_col, *value_cols = order_by
    time_aggs = [
        F.max(time_col).alias(time_col),
        *(F.min(name).alias(name) for name in min_cols),
    ]
    return (
        df.groupBy(*keys, *value_cols)
        .agg(*time_aggs)
        .select(*keys, *order_by, *min_cols)
    )


def compute_upserts(
    table: KeyedTable,
    changes_df: DataFrame,
    batch_id: int,
    order_by: Sequence[str],
    min_cols: Sequence[str] = (),
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the rows a batch must upsert into a table of latest records, one per changed key.

    Only the batch's sources and key ranges are scanned, and few rows beyond those matching its keys are shuffled.
    If given, ``keys_df`` supplies those keys: it should be cheaper to read, and must cover every key in ``changes_df``.
    """
    keys_df = changes_df if keys_df is None else keys_df
    existing_df = table.read_before(
        batch_id, narrow=lambda df: near_keys_of(df, keys_df, table.keys)
    )
    return apply_changes(existing_df, changes_df, table.keys, order_by, min_cols)


def apply_changes(
    existing_df: DataFrame | None,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """For each key in ``changes_df``, return the latest record among its changes and its existing row."""
    if existing_df is None:
        return get_latest_records(changes_df, keys, order_by, min_cols)
    columns = [*keys, *order_by, *min_cols]
    combined_df = changes_df.select(*columns, lit(False).alias("_untouched")).union(
        existing_df.select(*columns, lit(True))
    )
    merged_df = get_latest_records(
        combined_df, keys, order_by, [*min_cols, "_untouched"]
    )
    return merged_df.filter("NOT _untouched").drop("_untouched")


def diff_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys whose ``columns`` differ between two snapshots, with the values as ``old`` and ``new`` structs.

    ``old`` is null for an inserted key, and ``new`` is null for a deleted key.
    """
    values = struct(*columns)
    old_df = before_df.select(*keys, values.alias("old"))
    new_df = after_df.select(*keys, values.alias("new"))
    return old_df.join(new_df, list(keys), "full").filter("old IS DISTINCT FROM new")
