"""Running totals, ranks and gap filling.

A plain window sorts all rows of a key in one task. These operators split each key's rows into blocks,
process the blocks in parallel, and pass only one summary row per block through the per-key window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    log1p,
    row_number,
    sequence,
    signum,
    when,
    zeroifnull,
)

from pawledger.functions.core import ColumnOrName
from pawledger.operators.joins import look_up

# Log-scale bucketing: each factor of e spans this many blocks, so the full numeric range needs under 400,000.
_BLOCKS_PER_MAGNITUDE = 256


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame the window to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Frame the window to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add a per-key running total, including the current row, for each ``{name: amount}`` in ``totals``.

    Rows are ordered by ``block_col``, then ``order_by``. Keys, blocks and amounts must be non-null.
    Also adds ``previous_block``: the preceding row's block, or null for a key's first row.
    """
    key_window = Window.partitionBy(*keys).orderBy(block_col)
    block_window = Window.partitionBy(*keys, block_col).orderBy(*order_by)
    offsets_df = (
        df.groupBy(*keys, block_col)
        .agg(*(F.sum(amount).alias(name) for name, amount in totals.items()))
        .select(
            *keys,
            block_col,
            lag(block_col).over(key_window).alias("_block_before"),
            *(
                F.sum(name).over(earlier(key_window)).alias(f"_{name}_before")
                for name in totals
            ),
        )
    )
    return df.join(offsets_df, [*keys, block_col], "left").select(
        *df.columns,
        coalesce(lag(block_col).over(block_window), "_block_before").alias(
            "previous_block"
        ),
        *(
            (
                F.sum(amount).over(cumulative_window(block_window))
                + zeroifnull(f"_{name}_before")
            ).alias(name)
            for name, amount in totals.items()
        ),
    )


def rank_descending(
    df: DataFrame,
    value_col: str,
    output_col: str,
    partition_by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Rank rows by a non-null numeric column, descending, globally or within ``partition_by`` groups of any size.

    Ties share a rank; ``dense`` leaves no gaps after them. Only the distinct values are ranked, in
    blocks of similar magnitude. ``df`` is read twice.
    """
    rank_keys = [*partition_by, value_col]
    magnitude = floor(
        signum(value_col) * log1p(F.abs(value_col)) * _BLOCKS_PER_MAGNITUDE
    )
    rank_increment = lit(1) if dense else count("*")
    values_df = (
        df.groupBy(rank_keys)
        .agg(rank_increment.alias("_places"))
        .withColumn("_block", -magnitude)
    )
    ranks_df = with_running_totals(
        values_df, partition_by, "_block", [desc(value_col)], {"_taken": "_places"}
    )
    rank = col("_taken") - col("_places") + 1
    return look_up(
        df, ranks_df.select(*rank_keys, rank.alias(output_col)), rank_keys
    ).select(*df.columns, output_col)


def fill_gaps(
    df: DataFrame, keys: Sequence[str], step_col: str, start: Column, end: Column
) -> DataFrame:
    """Add missing rows so that every key has one for each date or integer from ``start`` to ``end``, inclusive.

    ``df`` must have at most one row per key and ``step_col``, all within that range. The remaining
    columns are treated as measures and set to 0 in the added rows.
    """
    measures = [name for name in df.columns if name not in (*keys, step_col)]
    window = Window.partitionBy(*keys).orderBy(step_col)
    ranges_df = df.withColumns(
        {
            "_from": when(row_number().over(window) == 1, start).otherwise(
                col(step_col)
            ),
            "_to": coalesce(lead(step_col).over(window) - 1, end),
        }
    )
    is_original_row = col("_step") == col(step_col)
    return ranges_df.withColumn("_step", explode(sequence("_from", "_to"))).select(
        *keys,
        col("_step").alias(step_col),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
