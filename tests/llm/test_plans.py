"""Tests for the output columns and digests of the ready-to-run corpus jobs."""

import os
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    edge_case_rows,
    sorted_rows,
    generate_repetitive_docs,
    repeated_unit_masks,
    mask_to_spans,
)
from topicloom.llm import plans, plans_sql

ROWS = generate_repetitive_docs(11, 20, 70) + edge_case_rows()


@pytest.fixture(scope="module")
def odd_source(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table([*map(list, zip(*ROWS))], ["doc_id", "text"]),
        source_dir / "documents.parquet",
    )
    return str(source_dir)


@pytest.mark.parametrize(
    "plan, sql",
    [
        (plans.substring_dedup, plans_sql.WITHOUT_REPEATED_WORDS),
        (plans.quality_rules, plans_sql.QUALITY_VERDICTS),
    ],
    ids=["substring_dedup", "quality_rules"],
)
@pytest.mark.parametrize("source", ["small_source", "odd_source"])
def test_plan_matches_sql(request, spark, plan, sql, source):
    source_dir = request.getfixturevalue(source)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        result = plan(spark, source_dir)
        assert result.columns == expected.columns and sorted_rows(
            result.collect()
        ) == sorted_rows(expected.fetchall())


def test_suffix_array_dedup_digests_match_reference(spark, odd_source):
    contents = [(text or "").encode() for _, text in ROWS]
    expected = []
    for (doc_id, _), content, mask in zip(
        ROWS, contents, repeated_unit_masks(contents, 200)
    ):
        deduplicated = bytes(
            byte for byte, is_repeated in zip(content, mask) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                len(content),
                sum(mask),
                len(mask_to_spans(mask)),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted_rows(
        plans.suffix_array_dedup(spark, odd_source).collect()
    ) == sorted_rows(expected)


def test_shard_manifest_treats_null_text_as_empty(spark, odd_source):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    manifest = plans.shard_documents(spark, odd_source).drop("shard", "slot").collect()
    assert sorted_rows(manifest) == sorted_rows(
        (n, len(content) + 1, crc32(content), "rows", None) for n, content in contents
    )


def test_bpe_round_trip_digests_match_tokenizers_library(spark, odd_source):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILENAME)
    )
    expected = []
    for doc_id, text in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    assert sorted_rows(
        plans.bpe_round_trip(spark, odd_source).collect()
    ) == sorted_rows(expected)
