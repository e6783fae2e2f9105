"""Tests for all operators and stages on empty tables and conflicting column names, and for the pipeline end to end."""

import os
from datetime import datetime

import pytest

import corpus_pipeline
from tests.llm.support import edge_case_rows, sorted_rows, prose
from topicloom.llm.bpe import encode_texts
from topicloom.llm.decontamination import drop_contaminated, find_contamination
from topicloom.llm.html_text import extract_main_text
from topicloom.llm.language_id import fit_language_model, identify_languages
from topicloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from topicloom.llm.plans import TOKENIZER_FILENAME, token_digests
from topicloom.llm.quality import assess_quality, drop_low_quality
from topicloom.llm.recompression import remove_repeated_words
from topicloom.llm.sharding import assign_shards
from topicloom.llm.suffix_index import cut_repeated_passages, remove_repeated_bytes
from topicloom.llm.url_filter import filter_urls

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "c0 carried bucket number id version content place rank block kept N_Words ids shard host score".split()
CONFLICTING_COLUMNS += (
    "found tokens part salt canonical possible wrapper row node label".split()
)
WIDE_SCHEMA = ", ".join(
    [
        "`a.b` map<string, int>, seen timestamp, doc_id long, text string, lang string, url string, html string",
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
    ]
)


def items(df):
    return df.sparkSession.createDataFrame(
        [(1, prose(77, 30))], "item_id long, text string"
    )


# Each operator with the input columns it overwrites, or None if it returns only a per-row result without passthrough.
OPERATORS = {
    "words": (remove_repeated_words, {"N_Words"}),
    "languages": (lambda df: identify_languages(df, fit_language_model(df)), {"score"}),
    "quality": (assess_quality, {"N_Words", "kept"}),
    "quality filter": (drop_low_quality, set()),
    "html": (extract_main_text, {"text"}),
    "bytes": (remove_repeated_bytes, {"text"}),
    "passage filter": (cut_repeated_passages, set()),
    "classes": (near_duplicate_classes, None),
    "duplicate filter": (drop_near_duplicates, set()),
    "urls": (lambda df: filter_urls(df, df), {"host"}),
    "shards": (assign_shards, {"shard"}),
    "tokens": (
        lambda df: encode_texts(
            df, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILENAME}", "text", 400
        ),
        {"ids"},
    ),
    "leaks": (lambda df: find_contamination(df, items(df)), None),
    "leak filter": (lambda df: drop_contaminated(df, items(df)), set()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_passthrough_columns_and_handles_empty_input(spark, name):
    operator, overwritten = OPERATORS[name]
    full_row = (
        {"k": 1},
        datetime(2025, 3, 9, 12),
        1,
        prose(1, 60),
        "en",
        "http://example.org/",
        "<p>a",
        *CONFLICTING_COLUMNS,
    )
    sparse_row = (
        None,
        None,
        None,
        prose(2, 90),
        *[None] * (3 + len(CONFLICTING_COLUMNS)),
    )
    df = spark.createDataFrame([full_row, sparse_row], WIDE_SCHEMA).coalesce(2)

    result = operator(df)
    empty_result = operator(spark.createDataFrame([], WIDE_SCHEMA).coalesce(1))
    passthrough = (
        ["doc_id"]
        if overwritten is None
        else [f"`{column}`" for column in df.columns if column not in overwritten]
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert sorted_rows(result.select(passthrough).collect()) == sorted_rows(
        df.select(passthrough).collect()
    )
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = f"<{prose(50, 60)}>"
    item = prose(77, 30)
    texts = {
        1: prose(1, 80),
        2: prose(2, 10),
        3: prose(3, 300),
        4: prose(3, 300) + " again",
        5: f"{prose(5, 81)}5{passage}",
        6: f"{passage}6{prose(6, 81)}",
        7: f"{prose(7, 80)} {item}",
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), *edge_case_rows()]
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items(docs).write.parquet(f"{tmp_path}/benchmark.parquet")

    expected_docs = [
        (1, texts[1]),
        (3, texts[3]),
        *((n, texts[n].replace(passage, "")) for n in (5, 6)),
    ]
    expected_docs += {
        row for row in edge_case_rows() if len((row[1] or "").split()) >= 50
    }
    expected = token_digests(
        spark.createDataFrame(expected_docs, "doc_id long, text string")
    ).collect()
    assert sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == sorted_rows(expected)


def test_stages_preserve_schema_on_empty_input(spark, small_source):
    docs = spark.createDataFrame([], DOCUMENTS_SCHEMA).coalesce(1)
    results = [stage(spark, docs, small_source) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert all(result.isEmpty() for result in results)
