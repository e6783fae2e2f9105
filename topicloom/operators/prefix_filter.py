"""Prefix filtering to find Jaccard match candidates for long word sets (Chaudhuri, Ganti and Kaushik, 2006).

When every set is sorted by ascending word frequency, two similar sets must share a word in their prefixes.

A word that occurs in only one row can never be shared. Rows that differ only in such words have the same ``shape``
signature and the same matches, so shapes are compared instead of rows. For example, one long phrase repeated with a
million different case numbers reduces to a single shape.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
)

from topicloom.functions.numbers import integer_divide
from topicloom.functions.text import digest
from topicloom.operators.joins import salted_join, adaptive_skew_join, with_group_totals
from topicloom.sources.workspace import materialize


def with_shape(
    word_sets: DataFrame, blocking_keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Add ``size``, ``common`` (words shared with other rows) and ``shape`` to rows with ``words`` and ``kin``.

    ``id_cols`` identify a row within its block. Rows with no shared words cannot match and are dropped.
    """
    with_ids = word_sets.withColumns(
        {"row_id": digest(to_json(struct(*id_cols))), "size": F.size("words")}
    )
    tokens = with_ids.select(*blocking_keys, "row_id", explode("words").alias("word"))
    shared_words = (
        with_group_totals(tokens, [*blocking_keys, "word"], holders=count("*"))
        .filter(col("holders") > 1)
        .groupBy(*blocking_keys, "row_id")
        .agg(
            sort_array(collect_list(struct("holders", "word")))["word"].alias("common")
        )
    )
    shape = digest(to_json(struct("kin", "size", "common")))
    return materialize(
        with_ids.join(shared_words, [*blocking_keys, "row_id"]).withColumn(
            "shape", shape
        )
    )


def find_candidate_shapes(
    left: DataFrame,
    right: DataFrame,
    blocking_keys: Sequence[str],
    threshold: Fraction,
    min_long_size: int,
) -> DataFrame:
    """Find shape pairs (``a`` from ``left``, ``b`` from ``right``) that may meet ``threshold`` and include a long set.

    Both are structs of ``shape``, ``kin``, ``size``, ``common``, ``rows`` (row count) and ``first`` (minimum ``row``).
    """
    numerator, denominator = threshold.as_integer_ratio()
    size = col("size")
    is_long = size >= min_long_size
    suffix_length = integer_divide(size * numerator - 1, denominator).cast("int")
    prefix = F.slice("common", 1, greatest(F.size("common") - suffix_length, lit(0)))
    shapes = {
        side: df.groupBy(*blocking_keys, "shape", "kin", "size", "common").agg(
            count("*").alias("rows"), F.min("row").alias("first")
        )
        for side, df in (("a", left), ("b", right))
    }

    def explode_prefixes(side: str, lanes: Column) -> DataFrame:
        side_cols = col("shape").alias(f"shape_{side}"), size.alias(f"size_{side}")
        return shapes[side].select(
            *blocking_keys,
            *side_cols,
            explode(prefix).alias("word"),
            explode(lanes).alias("lane"),
        )

    # The "lane" join key pairs long left sets with all right sets, and short left sets with long right sets only.
    left_prefixes = explode_prefixes("a", array(is_long))
    right_prefixes = explode_prefixes("b", array_distinct(array(lit(True), ~is_long)))
    pairs = (
        salted_join(left_prefixes, right_prefixes, [*blocking_keys, "word", "lane"])
        .filter(
            least("size_a", "size_b") * denominator
            >= greatest("size_a", "size_b") * numerator
        )
        .select(*blocking_keys, "shape_a", "shape_b")
        .distinct()
    )
    for side, side_shapes in shapes.items():
        shape_struct = struct(*side_shapes.drop(*blocking_keys).columns).alias(side)
        shape_lookup = side_shapes.select(
            *blocking_keys, col("shape").alias(f"shape_{side}"), shape_struct
        )
        pairs = adaptive_skew_join(
            pairs, shape_lookup, [*blocking_keys, f"shape_{side}"]
        )
    return pairs.select(*blocking_keys, "a", "b")
