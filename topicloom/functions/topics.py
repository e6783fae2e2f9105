"""Column expressions for topic strings of the form ``level1 | level2 | level3``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    regexp_like,
    split,
    struct,
    substring_index,
    trim,
)

LEVELS = ("level1", "level2", "level3")


def level(depth: int, topic: Column | str = "topic") -> Column:
    """Return the space-trimmed level at ``depth`` (1-based). Missing levels are null; empty levels stay empty."""
    return trim(
        substring_index(topic, "|", 1)
        if depth == 1
        else get(split(topic, r"\|"), depth - 1)
    )


def levels(topic: Column | str = "topic") -> dict[str, Column]:
    """Return the three levels keyed by column name, for ``withColumns``. Extra levels are ignored."""
    return {name: level(depth, topic) for depth, name in enumerate(LEVELS, start=1)}


def has_three_levels(topic: Column | str = "topic") -> Column:
    """Check whether the topic has exactly three levels, none of them blank."""
    return regexp_like(topic, lit(r"\A *+[^|]++\| *+[^|]++\| *+[^|]++\z"))


def top_topic_by(weight_col: str) -> Column:
    """Return the group's ``topic`` with the highest ``weight_col``, breaking ties by ascending topic."""
    return F.min(struct(-col(weight_col), "topic"))["topic"]


def numbered_line() -> Column:
    """Format a vocabulary entry for the model prompt: ``[7] A | B | C``."""
    return concat(lit("["), col("topic_index").cast("string"), lit("] "), "topic")
