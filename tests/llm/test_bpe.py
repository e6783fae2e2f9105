"""Tests that tree-merging encoded chunks matches encoding each text in a single pass."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import DOCS_SCHEMA, edge_case_rows, sorted_rows, prose
from topicloom.llm.bpe import (
    Codec,
    EncodedChunk,
    merge_chunks,
    decode_ids,
    encode_texts,
    bisect_text,
)

# Synthetic fragments whose tokenization depends on chunk boundaries and adjacent characters.
FRAGMENTS = [
    "a",
    "ab",
    "the",
    " ",
    "\n",
    "'",
    "'re",
    "s",
    "!",
    "7",
    "Σ",
    "İ",
    "é",
    "̣",
    "ᄀ",
    "ᅡ",
]
FRAGMENTS += ["😀", " ", "\x1c", "\x00", "<|endoftext|>", "<|", "|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> Codec:
    return Codec(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 301])),
        min_size=20,
        max_size=90,
    )
)
def test_chunked_encoding_matches_single_pass_encoding(encoder, fragments):
    text = "".join(fragment * repeats for fragment, repeats in fragments) * 3
    leaves = bisect_text(text, 400)
    chunks = [
        EncodedChunk(leaf, ids.values.to_numpy())
        for leaf, ids in zip(leaves, encoder.encode_all(pa.array(leaves)))
    ]
    assert (
        merge_chunks(chunks, encoder.encode, encoder.margin).ids.tolist()
        == encoder.encode(text).tolist()
    )


def test_merge_reencodes_small_fraction_of_text_without_spaces(encoder):
    text = prose(1, 8000).replace(" ", "")
    reencoded = []
    chunks = [
        EncodedChunk(leaf, encoder.encode(leaf)) for leaf in bisect_text(text, 12_000)
    ]
    merged = merge_chunks(
        chunks,
        lambda window: reencoded.append(window) or encoder.encode(window),
        encoder.margin,
    )
    assert merged.ids.tolist() == encoder.encode(text).tolist()
    assert 0 < sum(map(len, reencoded)) < len(text) / 10


def test_encode_and_decode_match_tokenizers_library(spark, tokenizer_file):
    rows = (
        edge_case_rows()
        + [(1, "It's <|endoftext|> 12 ÉTÉS"), (2, "".join(FRAGMENTS) * 90)]
        + [(None, "a" * 5001)] * 2
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, text, ids, tokenizer.decode(ids, skip_special_tokens=False))
        )
    encoded_df = encode_texts(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        tokenizer_file,
        leaf_characters=1000,
        decode=True,
    )
    decoded_df = decode_ids(
        encoded_df.withColumnRenamed("decoded", "at_once"), tokenizer_file
    )
    assert sorted_rows(decoded_df.collect()) == sorted_rows(
        (*row, row[-1]) for row in expected
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer_file):
    df = spark.createDataFrame(
        [(None,), ([],), ([-1, 320, None, 999_999],)], "ids array<int>"
    ).coalesce(1)
    known_token = Tokenizer.from_file(tokenizer_file).decode([320])
    assert [row.decoded for row in decode_ids(df, tokenizer_file).collect()] == [
        "",
        "",
        known_token,
    ]
