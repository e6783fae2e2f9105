"""Assign labels based on named conditions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition. Null conditions are treated as false."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()),
        lit(otherwise)
    )


def all_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the names of all true conditions as an array."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
