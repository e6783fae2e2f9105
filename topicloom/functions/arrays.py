"""Helpers for arrays that may be null or contain nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, array_union, coalesce, lit


def distinct_values(values: Column | str) -> Column:
    """Return the distinct non-null elements, or an empty array for null input."""
    return coalesce(array_except(values, array(lit(None))), array())


def distinct_values_with_rollup(values: Column | str) -> Column:
    """Return the distinct non-null elements, plus one null as a rollup key.

    Exploding and grouping the result gives row counts per element and a total under null, in one pass and one shuffle.
    """
    return array_union(coalesce(values, array()), array(lit(None)))
