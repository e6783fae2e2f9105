"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from topicloom.sources.workspace import materialize

CARRIED_COLUMN = "carried"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files without waiting for garbage collection."""
    materialized_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to ``c0``, ``c1``, ..., so that input column names cannot collide or need quoting."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def column_index(df: DataFrame, column: str) -> int:
    """Return the index of ``column`` using a case-insensitive lookup."""
    names = [name.lower() for name in df.columns]
    if column.lower() not in names:
        raise ValueError(f"no column {column} among {', '.join(df.columns)}")
    return names.index(column.lower())


def retained_columns(columns: list[str], new_columns: list[str]) -> dict[int, str]:
    """Return an index-to-name mapping of the ``columns`` that are not replaced by ``new_columns``."""
    replaced = {name.lower() for name in new_columns}
    return {i: name for i, name in enumerate(columns) if name.lower() not in replaced}


def with_computed_columns(
    df: DataFrame, compute: Callable[[DataFrame], DataFrame], **inputs: str
) -> DataFrame:
    """Add columns to ``df`` while isolating the caller's column names from the operator's internal ones.

    ``compute`` receives the columns named in ``inputs``, cast to string and aliased to their keywords, plus the
    original row as the struct ``CARRIED_COLUMN``. It must return ``CARRIED_COLUMN`` and the new columns, which
    replace input columns of the same name.
    """
    positional_df = rename_by_position(df)
    input_cols = [
        positional_df[column_index(df, column)].cast("string").alias(name)
        for name, column in inputs.items()
    ]
    result_df = compute(
        positional_df.select(
            struct(*positional_df.columns).alias(CARRIED_COLUMN), *input_cols
        )
    )
    new_cols = [name for name in result_df.columns if name != CARRIED_COLUMN]
    retained_cols = [
        col(f"{CARRIED_COLUMN}.c{i}").alias(name)
        for i, name in retained_columns(df.columns, new_cols).items()
    ]
    return result_df.select(*retained_cols, *new_cols)


def with_struct_fields(
    df: DataFrame, text: str, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``build_struct`` to the ``text`` column and add the resulting struct's fields as columns."""

    def compute(input_df: DataFrame) -> DataFrame:
        return input_df.select(
            CARRIED_COLUMN, build_struct(col("text")).alias("found")
        ).select(CARRIED_COLUMN, "found.*")

    return with_computed_columns(df, compute, text=text)
