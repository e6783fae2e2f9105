"""Grouping and naming for topic lists that exceed the model's request size limit.

Only the model can identify synonyms, so two groups of a list must appear in the same request before they can be
treated as distinct. Each list is split into blocks of half a request, and each pair of blocks within a span of
adjacent blocks forms one request. The first pass uses spans of two blocks and sends every entry once. Each later pass
sends one representative per group, in spans four times as wide, until one span covers all of a list's representatives.

The request count is therefore linear in the number of synonyms that sort together. The remaining cost is quadratic in
the number of requests needed to hold a list's distinct meanings, which is unavoidable if no synonym may be missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from topicloom.functions.numbers import integer_divide
from topicloom.functions.text import concat_ordered_lines
from topicloom.functions.topics import numbered_line
from topicloom.operators.components import with_component
from topicloom.operators.joins import adaptive_skew_join, with_group_totals
from topicloom.operators.numbering import with_ordered_offset
from topicloom.operators.ranking import get_first_row_per_key, get_top_rows
from topicloom.session import get_shuffle_partitions
from topicloom.settings import GROUP
from topicloom.sources.workspace import materialize

LIST_CHARACTERS = 60_000
MAX_NAMING_LINES = 1_000

_INITIAL_SPAN = 2
_SPAN_GROWTH = 4

Grouper = Callable[[DataFrame], DataFrame]


def _split_into_blocks(entries: DataFrame, max_chars: int) -> DataFrame:
    """Split each list, in topic order, into numbered blocks of ``lines``. A list that fits one request is one block.

    Otherwise any two blocks fit in one request, except for the list's first ``giants`` blocks, which each hold one
    oversized line (over half a request). Other long lines also get their own block, to avoid shrinking every block.
    """
    capacity, size = max_chars + 1, col("size")
    is_oversized = size > capacity // 2
    is_short = size <= capacity // 8
    with_sizes = entries.select(
        *GROUP.key, "topic_index", "topic", (length(numbered_line()) + 1).alias("size")
    )
    with_stats = with_group_totals(
        with_sizes,
        GROUP.key,
        fits=F.sum(size) <= capacity,
        giants=count_if(is_oversized),
        # A line is assigned to the block it starts in, so reserve space for the longest possible overflow.
        width=capacity // 2 + 1 - F.max(when(is_short, size).otherwise(1)),
    ).withColumn("kind", when(is_oversized, 0).when(~is_short, 1).otherwise(2))
    weight = when(is_short, size).otherwise(col("width"))
    with_offsets = with_ordered_offset(
        with_stats, "offset", weight, ["kind", "topic", "topic_index"], GROUP.key
    )
    block_cols = {
        "block": integer_divide(col("offset"), col("width")),
        "giants": col("giants"),
    }
    return (
        with_offsets.withColumns(
            {
                name: when(col("fits"), 0).otherwise(value)
                for name, value in block_cols.items()
            }
        )
        .groupBy(*GROUP.key, *block_cols)
        .agg(
            collect_list(struct("topic_index", numbered_line().alias("line"))).alias(
                "lines"
            )
        )
    )


def _text(lines: Column) -> Column:
    return array_join(sort_array(lines)["line"], "\n")


def _requests(blocks: DataFrame, span: int, max_chars: int) -> DataFrame:
    """Build requests covering all line pairs in a span. On overflow, pair an oversized line with one line at a time."""
    block = col("block")
    other_block = col("other")
    lines = col("lines")
    span_start = block - block % span
    span_end = least(span_start + span - 1, "last_block")
    needs_own_request = greatest(span_start, "giants") == span_end
    block_pairs = (
        with_group_totals(blocks, GROUP.key, last_block=F.max(block))
        .repartition(get_shuffle_partitions(blocks.sparkSession), *GROUP.key, block)
        .withColumn("other", explode(sequence(span_start, span_end)))
        .filter((other_block != block) | (needs_own_request & (block == span_end)))
        .groupBy(*GROUP.key, least(block, other_block), greatest(block, other_block))
        .agg(
            flatten(sort_array(collect_list(struct(block, lines)))["lines"]).alias(
                "lines"
            )
        )
    )
    fits = (F.size(lines) <= 2) | (length(_text(lines)) <= max_chars)
    line_pairs = transform(
        F.slice(lines, 2, F.size(lines)), lambda line: array(lines[0], line)
    )
    requests = block_pairs.select(
        *GROUP.key,
        explode(when(fits, array(lines)).otherwise(line_pairs)).alias("lines"),
    )
    indexes = sort_array(lines["topic_index"])
    return requests.select(
        *GROUP.key, indexes.alias("indexes"), _text(lines).alias("topics_list")
    )


def _build_group_edges(answers: DataFrame) -> DataFrame:
    """Build edges connecting the members of each of the model's groups, ignoring indexes not in the request."""
    valid_groups = transform(
        "index_groups", lambda group: array_intersect("indexes", group)
    )
    groups = answers.select(
        *GROUP.key, explode(valid_groups).alias("members")
    ).withColumn("src", array_min("members"))
    return groups.select(*GROUP.key, "src", explode("members").alias("dst"))


def group_in_passes(
    vocabulary: DataFrame, grouper: Grouper, max_chars: int
) -> DataFrame:
    """Group the entries, which must include ``level1``, and add each group's minimum index, size and total mentions.

    ``grouper`` adds ``index_groups`` to rows with a ``topics_list``. A list exceeds ``max_chars`` only if it has at
    most two entries. Overlapping groups are merged, and entries omitted from every answer become singletons.
    """
    if max_chars < 1:
        raise ValueError(
            f"a request needs room for some text, not {max_chars} characters"
        )
    members = vocabulary.withColumn("component", col("topic_index"))
    representatives = vocabulary
    span = _INITIAL_SPAN
    group_keys = [*GROUP.key, "component"]
    while True:
        blocks = materialize(_split_into_blocks(representatives, max_chars))
        new_edges = _build_group_edges(grouper(_requests(blocks, span, max_chars)))
        existing_edges = members.select(*group_keys, "topic_index")
        members = with_component(
            vocabulary, "topic_index", new_edges.union(existing_edges), GROUP.key
        )
        pending_lists = blocks.filter(col("block") == span).select(*GROUP.key)
        if pending_lists.isEmpty():
            break
        pending_members = adaptive_skew_join(members, pending_lists, GROUP.key, "semi")
        representatives = get_first_row_per_key(
            pending_members, group_keys, [desc("mentions"), "topic_index"]
        )
        span = span * _SPAN_GROWTH
    return with_group_totals(
        members,
        group_keys,
        group_index=F.min("topic_index"),
        group_size=count("*"),
        group_mentions=F.sum("mentions"),
    ).drop("component")


def build_naming_lists(members: DataFrame, max_chars: int) -> DataFrame:
    """Build the naming model's ``topics_list`` per ``group_id`` from its most mentioned members, up to the size limits."""
    top_members = get_top_rows(
        members, ["group_id"], [desc("mentions"), "topic_index"], MAX_NAMING_LINES
    )
    window = (
        Window.partitionBy("group_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = top_members.withColumn(
        "offset", coalesce(F.sum(length("topic") + 1).over(window), lit(0))
    )
    within_limit = with_offsets.filter(col("offset") < max_chars)
    return within_limit.groupBy("group_id").agg(
        concat_ordered_lines(col("topic"), "topic_index").alias("topics_list")
    )
