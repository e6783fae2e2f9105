"""Strict JSON parsing on top of Spark's lenient parsers.

``parse_json`` and ``from_json`` stop after the first value, so they accept ``{"a": 1} Hope this helps!``. This module
wraps the text in an array and appends a sentinel containing the text's hash. The sentinel is parsed as the second
element only if the text is exactly one JSON value.

Values are returned as variants, which preserve their JSON type: ``7``, ``7.0`` and ``"7"`` remain distinct.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _wrap_with_sentinel(text: Column, sentinel: Column) -> Column:
    return concat(
        lit('{"values":['), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]}")
    )


def _with_unwrapped_object(
    df: DataFrame,
    output_col: str,
    text: Column,
    fields: str,
    parse: Callable[[Column, str], Column],
) -> DataFrame:
    """Add the parsed, sentinel-checked object. ``explode`` blocks predicate pushdown, so parsing runs only once."""
    schema = f"struct<values array<struct<{fields}, _seal bigint>>, _broken string>"
    sentinel = xxhash64(output_col)
    parsed = col(f"{output_col}.parsed")
    parsed_with_sentinel = struct(
        parse(_wrap_with_sentinel(col(output_col), sentinel), schema).alias("parsed"),
        sentinel.alias("seal"),
    )
    is_valid = parsed["_broken"].isNull() & (
        get(parsed["values"], 1)["_seal"] == col(f"{output_col}.seal")
    )
    for step in (
        text,
        parsed_with_sentinel,
        explode(array(output_col)),
        when(is_valid, get(parsed["values"], 0)),
    ):
        df = df.withColumn(output_col, step)
    return df


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value of any type. Never returns null."""
    sentinel = xxhash64(text)
    parsed = from_json(
        _wrap_with_sentinel(text, sentinel),
        "values array<string>, _broken string",
        _STRICT_OPTIONS,
    )
    return parsed["_broken"].isNull() & get(parsed["values"], 1).eqNullSafe(
        format_string('{"_seal":%d}', sentinel)
    )


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields: str
) -> DataFrame:
    """Add ``output_col``: a struct of ``fields``, or null unless the text is exactly one strict JSON object.

    ``fields`` is a DDL schema with variant leaves. Missing or mismatched fields are null; extra keys are ignored.
    Duplicate keys resolve to the last value. Spark supports this only through a config, which is set for the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return _with_unwrapped_object(
        df,
        output_col,
        text,
        fields,
        lambda wrapped, schema: try_parse_json(wrapped).try_cast(schema),
    )


def with_json_record(
    df: DataFrame, output_col: str, text: Column, fields: str
) -> DataFrame:
    """Add ``output_col``: a struct with DDL schema ``fields``, or null unless the text is one matching JSON object."""
    return _with_unwrapped_object(
        df,
        output_col,
        text,
        fields,
        lambda wrapped, schema: from_json(wrapped, schema, _STRICT_OPTIONS),
    )


def normalize_long_numbers(text: Column) -> Column:
    """Prepare JSON for :func:`as_text`, since variants cannot distinguish very long integers from whole decimals.

    Integers of 20 or more digits are quoted, and decimals with 19 or more integer digits are shortened.
    """

    def replace_outside_strings(
        json: Column, number_pattern: str, replacement: str
    ) -> Column:
        token_pattern = rf"(?<![\w.+-])-?{number_pattern}"
        return regexp_replace(
            json,
            rf'(?s)\G((?:{_STRING_PATTERN}|(?!{token_pattern})[^"])*+)({token_pattern})',
            f"$1{replacement}",
        )

    quoted = replace_outside_strings(text, r"[1-9]\d{19,}+(?![.eE]|\s*:)", '"$2"')
    return when(
        text.rlike(r"\d{19}"),
        replace_outside_strings(quoted, r"[1-9]\d{18,}+(?=\.)", " 1"),
    ).otherwise(text)


def as_integer(value: Column) -> Column:
    """Cast a variant to ``bigint`` if it is a JSON integer; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    """Cast a variant to ``string`` if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_text(value: Column) -> Column:
    """Cast a variant to ``string`` if it is a JSON string or integer; otherwise return null.

    19-digit integers that overflow ``bigint`` are stored as decimals; longer ones need :func:`normalize_long_numbers`.
    """
    is_text = schema_of_variant(value).isin("STRING", "BIGINT", "DECIMAL(19,0)")
    return when(is_text, value.try_cast("string"))


def as_list(value: Column, convert_element: Callable[[Column], Column]) -> Column:
    """Cast a variant to an array and apply ``convert_element`` to each item. Return null if it is not a JSON array."""
    return transform(value.try_cast("array<variant>"), convert_element)
