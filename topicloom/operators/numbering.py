"""Distributed row numbers and running totals that never force a whole group or table into one task.

Both split the ordered rows into blocks, process the blocks in parallel, and add the total of the preceding blocks.
Only those totals, one row per block, pass through an ordered window that spans blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from topicloom.functions.numbers import integer_divide
from topicloom.operators.joins import adaptive_skew_join
from topicloom.sources.workspace import materialize

_ROWS_PER_BLOCK = 100_000


def _sum_preceding(
    value: Column | str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers 1..n per ``partition_by`` group, sorted by ``order_by`` ascending (nulls first).

    The blocks are range partitions. Their bounds are sampled, so the sorted rows are materialized to keep the
    numbering stable across later reads and task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*partition_by, *order_by)
        .sortWithinPartitions(*partition_by, *order_by)
        .withColumns(
            {"_block": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    block_offsets = (
        partitioned.groupBy(*partition_by, "_block")
        .agg(count("*").alias("rows"), F.min("_position").alias("first"))
        .select(
            *partition_by,
            "_block",
            (_sum_preceding("rows", partition_by, ["_block"]) - col("first") + 1).alias(
                "_shift"
            ),
        )
    )
    if not partition_by:
        # Safe to broadcast: there is one row per Spark partition, regardless of table size.
        block_offsets = broadcast(block_offsets)
    with_offsets = adaptive_skew_join(
        partitioned, block_offsets, [*partition_by, "_block"]
    )
    return with_offsets.select(
        *df.columns, (col("_position") + col("_shift")).alias(output_col)
    )


def with_running_offset(
    df: DataFrame,
    output_col: str,
    weight: Column,
    block: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative ``weight`` of all preceding rows, ordered by ``block`` and then ``order_by``.

    ``block`` must split each ``partition_by`` group into chunks small enough for one task, e.g. a hash bucket or a
    row number divided by a constant. ``df`` is read twice.
    """
    keys = [*partition_by, "_block"]
    with_blocks = df.withColumns({"_block": block, "_weight": weight})
    block_offsets = (
        with_blocks.groupBy(*keys)
        .agg(F.sum("_weight").alias("total"))
        .select(
            *keys, _sum_preceding("total", partition_by, ["_block"]).alias("_start")
        )
    )
    local_offsets = with_blocks.withColumn(
        "_inside", _sum_preceding("_weight", keys, order_by)
    )
    return adaptive_skew_join(local_offsets, block_offsets, keys).select(
        *df.columns, (col("_start") + col("_inside")).alias(output_col)
    )


def with_ordered_offset(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`with_running_offset` with blocks derived from row numbers, for orderings with no natural blocks."""
    numbered = number_rows(df, "_place", [*partition_by, *order_by])
    block = integer_divide(col("_place"), _ROWS_PER_BLOCK)
    return with_running_offset(
        numbered, output_col, weight, block, ["_place"], partition_by
    ).drop("_place")
