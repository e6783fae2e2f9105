"""Tests for quality signals against a Python reference implementation, and for rule compilation."""

import re
from collections import Counter

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    WORD_PATTERN,
    edge_case_rows,
    sorted_rows,
    generate_repetitive_docs,
    prose,
    repeated_unit_masks,
)
from topicloom.llm.quality import Rule, assess_quality, drop_low_quality


def expected_signals(text: str) -> tuple[int, ...]:
    words = tuple(WORD_PATTERN.findall(text))
    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    n_symbols, n_repeat_words = len(re.findall(r"[#*$%&|<>]", text)), sum(
        repeated_unit_masks([words], 3)[0]
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        line_counts.total() - len(line_counts),
        n_repeat_words,
    )


def test_signals_match_reference_implementation(spark):
    short_texts = [
        "a",
        "a a a",
        "a a a a",
        "x\r\nx\nx\n \n \n",
        "a b c d a b c",
        "#*$%&|<>@ 😀 😀",
        "ab c d a bc d",
    ]
    rows = (
        generate_repetitive_docs(3, 40, 30)
        + edge_case_rows()
        + list(enumerate(short_texts, 2000))
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = (
        assess_quality(spark.createDataFrame(rows, DOCS_SCHEMA))
        .select(columns)
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *expected_signals(text or "")) for doc_id, text in rows
    )


def test_each_rule_rejects_matching_low_quality_docs(spark):
    # Synthetic low-quality documents, one kind per rule.
    cases = {
        prose(1, 50): [],
        prose(1, 49): ["too_short"],
        None: ["too_short"],
        f"{prose(2, 15)} {prose(3, 30)} {prose(2, 15)}": [],
        f"{prose(2, 16)} {prose(3, 30)} {prose(2, 16)}": ["repeated_phrases"],
        prose(4, 60) + " " + "x" * 900: ["word_length"],
        prose(5, 60) + " ### $$$ &&&": ["symbols"],
        prose(6, 60).upper(): ["stop_words"],
        prose(7, 90) + "\nmenu" * 5: ["repeated_lines"],
        "\n".join(f" - {prose(n, 9)}" for n in range(9)): ["bullet_lines"],
        "\n".join(f"{prose(n, 9)}...\r" for n in range(9)): ["ellipsis_lines"],
    }
    docs_df = spark.createDataFrame(list(enumerate(cases)), DOCS_SCHEMA)
    assert {
        row.text: row.failed_rules for row in assess_quality(docs_df).collect()
    } == cases
    assert sorted(row.doc_id for row in drop_low_quality(docs_df).collect()) == [0, 3]


def test_custom_rules_compile_without_shuffles_or_python_udfs(spark):
    docs_df = spark.range(4).selectExpr(
        "id as doc_id", "repeat('word ', int(id)) as text"
    )
    assessed_df = assess_quality(docs_df, [Rule("size", "n_words", least=1, most=2)])
    assert [row.kept for row in assessed_df.collect()] == [False, True, True, False]
    plan = assessed_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    with pytest.raises(ValueError, match="n_typos"):
        assess_quality(docs_df, [Rule("typos", "n_typos", most=1)])


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about 30 pairs collide on 32 bits of their hash.
    text = " ".join(map(str, [*range(500_000), 7, 8, 9]))
    assert (
        assess_quality(spark.createDataFrame([(1, text)], DOCS_SCHEMA))
        .first()
        .n_repeat_words
        == 6
    )
