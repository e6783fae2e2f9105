"""Edge-case tests for column expressions."""

from datetime import date, datetime

from pyspark.sql.functions import unix_seconds

from topicloom.functions.dates import (
    calendar_date,
    utc_ntz_to_timestamp,
    timestamp_ntz_literal,
    weekday_name,
)
from topicloom.functions.text import whitespace_token_count, terms, word_set, words
from topicloom.functions.topics import has_three_levels, levels


def evaluate(spark, schema: str, values, *expressions) -> dict:
    rows = (
        spark.createDataFrame([(value,) for value in values], schema)
        .select("*", *expressions)
        .collect()
    )
    return {row[0]: row[1:] for row in rows}


def test_levels_are_trimmed_of_spaces_only_and_null_where_missing(spark):
    expected = {
        "a | b | c": ("a", "b", "c", True),
        " a|\tb |c\n": ("a", "\tb", "c\n", True),
        "a|b|": ("a", "b", "", False),
        "a|  |c": ("a", "", "c", False),
        "a|b|c|d": ("a", "b", "c", False),
        "a|b": ("a", "b", None, False),
        "a｜b｜c": ("a｜b｜c", None, None, False),
        "": ("", None, None, False),
        None: (None, None, None, None),
    }
    assert (
        evaluate(
            spark, "topic string", expected, *levels().values(), has_three_levels()
        )
        == expected
    )


def test_words_are_unicode_alphanumeric_tokens(spark):
    expected = {
        "Form_2b, FORM!": (["form", "2b", "form"], ["2b", "form"], 2),
        "Écart\xa0d'été": (["écart", "d", "été"], ["d", "écart", "été"], 1),
        "利率。查询\n\U00020000": (
            ["利率", "查询", "\U00020000"],
            ["利率", "查询", "\U00020000"],
            2,
        ),
        " ?! ": ([], [], 1),
        None: (None, None, 0),
    }
    assert (
        evaluate(
            spark,
            "text string",
            expected,
            words("text"),
            word_set("text"),
            whitespace_token_count("text"),
        )
        == expected
    )


def test_terms_splits_cjk_text_into_characters(spark):
    assert evaluate(spark, "text string", ["Loan利率"], terms("text")) == {
        "Loan利率": (["loan", "利", "率"],)
    }


def test_calendar_date_parses_only_valid_yyyymmdd_values(spark):
    expected = {
        20251001: (date(2025, 10, 1), "Wed"),
        20240229: (date(2024, 2, 29), "Thu"),
    }
    expected |= dict.fromkeys(
        [20250229, 20251131, 20251301, 2025111, 202510011, 0, -20251001, None],
        (None, None),
    )
    assert (
        evaluate(spark, "data_date int", expected, calendar_date(), weekday_name())
        == expected
    )


def test_timestamp_ntz_in_session_dst_gap_is_interpreted_as_utc(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    df = spark.range(1).withColumn("time", timestamp_ntz_literal(dst_gap_time))
    assert (
        df.select(unix_seconds(utc_ntz_to_timestamp("time"))).first()[0] == 1741487400
    )
