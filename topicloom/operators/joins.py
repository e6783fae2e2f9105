"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from topicloom.session import get_shuffle_partitions
from topicloom.sources.workspace import materialize

ROWS_PER_SALT_BUCKET = 1_000
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known ``row_count_bound`` is within ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df


def adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. Joining rows to an aggregate on the same key meets neither condition. Prefixing the
    join key with its hash forces dedicated shuffles for the join and makes the first sort comparison cheap. A side
    that is small at runtime is still broadcast.

    ``how`` must be ``inner``, ``left``, ``semi`` or ``anti``, since the result keeps only the left key columns.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    hash_condition = f"xxhash64({', '.join(right_aliases)}) = xxhash64({', '.join(right_aliases.values())})"
    key_conditions = (f"{key} <=> {alias}" for key, alias in right_aliases.items())
    condition = F.expr(" AND ".join([hash_condition, *key_conditions]))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never forces a whole group into one task.

    ``df`` is read twice.
    """
    per_group = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return adaptive_skew_join(df, per_group, keys)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into small groups that fit in one task and large groups with more than ``max_rows`` rows.

    Only the ``MAX_SALTED_KEYS`` largest groups can count as large, which bounds the broadcast; the rest are too
    small to cause significant skew. Groups stay intact. ``df`` is read once eagerly, and once for each output.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    group_sizes = hashed.groupBy("_key_hash").count().filter(col("count") > max_rows)
    hot_keys = broadcast(
        materialize(
            group_sizes.orderBy(desc("count"), "_key_hash").limit(MAX_SALTED_KEYS)
        )
    )
    return tuple(
        hashed.join(hot_keys, "_key_hash", how).drop("_key_hash")
        for how in ("anti", "semi")
    )


def join_with_duplicates(
    wide: DataFrame,
    narrow: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join ``wide`` to a ``narrow`` DataFrame that may contain heavily duplicated rows.

    Duplicates compress so well that AQE does not detect the skew, leaving one task to write a wide row for each.
    Instead, each distinct row is joined once and replicated afterwards. Rows with more than ``rows_per_slice``
    copies are replicated in slices that are distributed across all tasks. Both branches share one scan of
    ``narrow``, and AQE prunes the second branch if it is empty.
    """
    row_counts = narrow.groupBy(*narrow.columns).agg(count("*").alias("_copies"))
    copies = col("_copies")
    slice_start = col("_first")
    unskewed = adaptive_skew_join(
        wide, row_counts.filter(copies <= rows_per_slice), keys
    )
    skewed = (
        adaptive_skew_join(wide, row_counts.filter(copies > rows_per_slice), keys)
        .withColumn(
            "_first", explode(sequence(lit(0), copies - 1, lit(rows_per_slice)))
        )
        .repartition(get_shuffle_partitions(wide.sparkSession))
        .withColumn("_copies", least(copies - slice_start, lit(rows_per_slice)))
        .drop("_first")
    )
    return (
        unskewed.union(skewed)
        .withColumn("_copy", explode(sequence(lit(1), copies)))
        .drop("_copies", "_copy")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join DataFrames of distinct rows, salting hot keys with a large many-to-many fan-out.

    Such keys have a small input and a large output, so AQE does not detect the skew. Both sides are split into salt
    buckets of about ``rows_per_slice`` rows, and the bucket pairs are distributed across all tasks. Only the
    ``MAX_SALTED_KEYS`` hottest keys are salted, which bounds the broadcast; the rest are too small to cause
    significant skew and are joined unsalted. All matches are preserved in both cases.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    is_left = col("is_left")
    bucket_pair_count = col("_left_slices") * col("_right_slices")
    hot_keys = broadcast(
        left.select(key_hash, lit(True).alias("is_left"))
        .union(right.select(key_hash, lit(False)))
        .groupBy("_key_hash")
        .agg(
            ceil(count_if(is_left) / rows_per_slice).alias("_left_slices"),
            ceil(count_if(~is_left) / rows_per_slice).alias("_right_slices"),
        )
        .filter(bucket_pair_count > 1)
        .orderBy(bucket_pair_count.desc(), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )
    salt_keys = ["_key_hash", "_left", "_right"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = coalesce(pmod(xxhash64(*df.columns), f"{side}_slices") + 1, lit(1))
        other_salts = sequence(lit(1), coalesce(f"{other_side}_slices", lit(1)))
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .select(
                *df.columns,
                "_key_hash",
                salt.alias(side),
                explode(other_salts).alias(other_side),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *salt_keys, *keys)
        )

    salted_left = add_salt(left, "_left", "_right")
    salted_right = add_salt(right, "_right", "_left")
    return salted_left.join(salted_right.hint("merge"), [*salt_keys, *keys]).drop(
        *salt_keys
    )
