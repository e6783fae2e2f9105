"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, sort_array, struct


def get_top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank as ``place``.

    Spark applies this limit within each input partition before the shuffle (for ``n`` up to 1,000), so even
    a heavily skewed key shuffles at most ``n`` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return get_top_rows(df, keys, order_by, 1).drop("place")


def collect_top_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Collect ``value_col`` from the first ``n`` rows per key into the ordered array ``output_col``."""
    ordered_values = sort_array(collect_list(struct("place", value_col)))[value_col]
    return (
        get_top_rows(df, keys, order_by, n)
        .groupBy(*keys)
        .agg(ordered_values.alias(output_col))
    )
