"""Build the vocabulary by counting, filtering and indexing the topics that the model assigned to calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
)

from topicloom.functions.labels import first_matching_label
from topicloom.functions.numbers import integer_divide
from topicloom.functions.text import concat_ordered_lines
from topicloom.functions.topics import (
    LEVELS,
    top_topic_by,
    level,
    levels,
    numbered_line,
)
from topicloom.operators.joins import with_group_totals
from topicloom.operators.numbering import number_rows, with_running_offset
from topicloom.settings import MIN_MENTIONS

ENTRY_ORDER = ("topic", "lang")
TALLY_SCHEMA = (
    "topic_index bigint, lang string, topic string, mentions bigint, is_new boolean"
)

_ENTRIES_PER_BLOCK = 100_000


def explode_mentions(calls: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``topics`` into one ``topic`` row per element, retaining ``keep_cols``."""
    return calls.select(*keep_cols, explode("topics").alias("topic"))


def count_mentions(calls: DataFrame, *group_cols: str) -> DataFrame:
    """Count occurrences of each exact non-null topic by ``group_cols``, including duplicates."""
    mentions = explode_mentions(calls, *group_cols).filter(col("topic").isNotNull())
    return mentions.groupBy(*group_cols, "topic").agg(count("*").alias("mentions"))


def filter_well_formed(topics: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the level columns of ``topic`` and keep rows with a non-null level 3 and an allowed level 1."""
    full_depth_topics = topics.withColumns(levels()).filter(col("level3").isNotNull())
    return full_depth_topics.join(categories, "level1", "semi")


def flag_category(
    df: DataFrame, categories: DataFrame, category_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``category_col`` is an allowed level 1 category."""
    allowed = categories.select(
        col("level1").alias(category_col), lit(True).alias(flag_col)
    )
    return df.join(allowed, category_col, "left").fillna({flag_col: False})


def select_eligible_topics(
    calls: DataFrame,
    categories: DataFrame,
    *group_cols: str,
    min_mentions: int = MIN_MENTIONS,
) -> DataFrame:
    """Return well-formed topics with at least ``min_mentions`` mentions, including their level columns."""
    return filter_well_formed(
        count_mentions(calls, *group_cols).filter(col("mentions") >= min_mentions),
        categories,
    )


def build_vocabulary(
    calls: DataFrame, categories: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Return the eligible topics of every language, indexed 1..n by topic, then language."""
    entries = select_eligible_topics(
        calls, categories, "lang", min_mentions=min_mentions
    )
    return number_rows(entries, "topic_index", ENTRY_ORDER).select(
        "topic_index", "lang", *LEVELS, "topic", "mentions"
    )


def update_tally(
    topic_counts: DataFrame,
    calls: DataFrame,
    categories: DataFrame,
    min_mentions: int = MIN_MENTIONS,
) -> DataFrame:
    """Incrementally merge new calls into the running topic counts, preserving existing indexes.

    The counts include unindexed topics still below ``min_mentions``, so earlier calls never need reprocessing.
    Newly eligible topics are numbered after the current maximum index and marked ``is_new``.
    """
    max_index = topic_counts.agg(F.max("topic_index")).first()[0] or 0
    batch_counts = filter_well_formed(count_mentions(calls, "lang"), categories).drop(
        *LEVELS
    )
    merged = (
        topic_counts.unionByName(batch_counts, allowMissingColumns=True)
        .groupBy("lang", "topic")
        .agg(
            F.max("topic_index").alias("topic_index"),
            F.sum("mentions").alias("mentions"),
        )
        .withColumn(
            "is_new", col("topic_index").isNull() & (col("mentions") >= min_mentions)
        )
    )
    new_entries = number_rows(
        merged.filter("is_new").drop("topic_index"), "topic_index", ENTRY_ORDER
    )
    new_entries = new_entries.withColumn("topic_index", col("topic_index") + max_index)
    return merged.filter(~col("is_new")).unionByName(new_entries)


def build_topic_list_lines(vocabulary: DataFrame) -> DataFrame:
    """Build the numbered topic list for each level 1 as one row per ``line``, so lists can be of any length."""
    lines = vocabulary.select("level1", "topic_index", numbered_line().alias("line"))
    return number_rows(lines, "line_no", ["topic_index"], ["level1"]).select(
        "level1", "line_no", "line"
    )


def topic_lists(vocabulary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one numbered list per level 1 and ``group_cols``, in index order. Languages share a list.

    Each list is a single value, so a single task builds it. Use :func:`with_chunk_no` to bound its size.
    """
    return vocabulary.groupBy(*group_cols, level(1).alias("level1")).agg(
        F.min("topic_index").alias("first_index"),
        count("*").alias("entries"),
        concat_ordered_lines(numbered_line(), "topic_index").alias("topics_list"),
    )


def with_chunk_no(vocabulary: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``chunk_no``, the ``chunk_size``-character chunk of the numbered list in which each entry's line starts."""
    block = integer_divide(col("topic_index"), _ENTRIES_PER_BLOCK)
    with_offsets = with_running_offset(
        vocabulary,
        "offset",
        length(numbered_line()) + 1,
        block,
        ["topic_index"],
        ["level1"],
    )
    return with_offsets.withColumn(
        "chunk_no", integer_divide(col("offset"), chunk_size)
    ).drop("offset")


def find_rejected_topics(
    calls: DataFrame, categories: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Return the (lang, topic) pairs excluded from the vocabulary, with the first matching rejection reason."""
    mention_counts = (
        explode_mentions(calls, "lang")
        .groupBy("lang", "topic")
        .agg(count("*").alias("mentions"))
    )
    reason = first_matching_label(
        {
            "null_topic": col("topic").isNull(),
            "unknown_level1": ~col("is_allowed"),
            "too_shallow": col("level3").isNull(),
            "rare": col("mentions") < min_mentions,
        }
    )
    flagged = flag_category(
        mention_counts.withColumns(levels()), categories, "level1", "is_allowed"
    )
    return flagged.select("lang", "topic", "mentions", reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def find_spelling_variants(calls: DataFrame) -> DataFrame:
    """Find topics that differ only in case or whitespace, and pair each with its most frequent variant."""
    single_spaced = regexp_replace(lower("topic"), r"[ \t\r\n\xA0]+", " ")
    normalized = count_mentions(calls).withColumn(
        "form", trim(regexp_replace(single_spaced, r" ?\| ?", "|"))
    )
    variant_stats = with_group_totals(
        normalized,
        ["form"],
        spellings=count("*"),
        preferred_topic=top_topic_by("mentions"),
        total_mentions=F.sum("mentions"),
    )
    return variant_stats.filter(col("spellings") > 1).drop("form", "spellings")
