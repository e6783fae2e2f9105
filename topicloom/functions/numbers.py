"""Integer arithmetic without floating-point conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, discarding the remainder."""
    return call_function("div", dividend, lit(divisor))


def unordered_pair_count(size_col: str) -> Column:
    """Return the number of unordered pairs (n choose 2), where n is the value of ``size_col``."""
    return expr(f"{size_col} * ({size_col} - 1) div 2")


def total(value: Column | str) -> Column:
    """Sum the group's values, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
