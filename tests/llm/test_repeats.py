"""Tests for word- and byte-level substring deduplication against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCS_SCHEMA,
    WORD_PATTERN,
    edge_case_rows,
    sorted_rows,
    generate_repetitive_docs,
    prose,
    repeated_unit_masks,
    mask_to_spans,
)
from topicloom.llm.arrays import mix64
from topicloom.llm.parcels import make_records, unpack
from topicloom.llm.plans import read_corpus_table
from topicloom.llm.recompression import (
    recompress,
    remove_repeated_words,
    select_window_anchors,
)
from topicloom.llm.repeats import (
    SEGMENT_DTYPE,
    partition_by_anchor,
    build_segment_dtype,
)
from topicloom.llm.suffix_index import (
    SuffixIndex,
    picked_suffixes,
    remove_repeated_bytes,
)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted_rows(
        (*row[:-1], [tuple(span) for span in row.removed_spans]) for row in df.collect()
    )


def expected_rows(rows, sequences, width, join_units) -> list[tuple]:
    return sorted_rows(
        (
            doc_id,
            join_units(
                unit for unit, is_repeated in zip(units, mask) if not is_repeated
            ),
            len(units),
            sum(mask),
            mask_to_spans(mask),
        )
        for (doc_id, _), units, mask in zip(
            rows, sequences, repeated_unit_masks(sequences, width)
        )
    )


def expected_words(rows, width):
    return expected_rows(
        rows,
        [tuple(WORD_PATTERN.findall(text or "")) for _, text in rows],
        width,
        " ".join,
    )


def expected_bytes(rows, width):
    return expected_rows(
        rows, [(text or "").encode() for _, text in rows], width, bytes
    )


@pytest.mark.parametrize("width", [1, 6, 35])
def test_repeated_words_match_brute_force(spark, width):
    rows = generate_repetitive_docs(width, 80, 70) + edge_case_rows()
    assert collect_sorted_rows(
        remove_repeated_words(spark.createDataFrame(rows, DOCS_SCHEMA), width)
    ) == expected_words(rows, width)


@pytest.mark.parametrize("width, batches", [(5, 1), (40, 3), (200, 8)])
def test_repeated_bytes_match_brute_force(spark, width, batches):
    rows = generate_repetitive_docs(width, 80, 70) + edge_case_rows()
    result_df = remove_repeated_bytes(
        spark.createDataFrame(rows, DOCS_SCHEMA), width, batches=batches
    )
    assert collect_sorted_rows(result_df) == expected_bytes(rows, width)


def test_keeps_repeats_shorter_than_window_or_split_across_documents(spark):
    below_width = prose(1, 34)
    exact_width = prose(2, 35)
    split_words = prose(3, 40).split()
    texts = [
        f"a {below_width} b",
        f"c {below_width} d",
        f"e {exact_width} f",
        exact_width,
        *map(" ".join, (split_words[:20], split_words[20:], split_words)),
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(1)
    assert [
        row.n_removed for row in sorted(remove_repeated_words(docs_df).collect())
    ] == [0, 0, 35, 35, 0, 0, 0]


@settings(max_examples=200, deadline=None, database=None)
@given(
    *[st.lists(st.integers(0, 3), max_size=60)] * 2,
    st.lists(st.integers(0, 3), min_size=40, max_size=40),
)
def test_window_anchors_are_independent_of_context(prefix, suffix, window):
    standalone, embedded = (
        np.array(units, np.uint8) for units in (window, prefix + window + suffix)
    )
    hashes = [mix64(units.astype(np.uint64) + 1) for units in (standalone, embedded)]
    assert (
        select_window_anchors(hashes[0], 40)[0][0]
        == select_window_anchors(hashes[1], 40)[0][len(prefix)]
    )
    assert picked_suffixes(standalone, 40)[0] == picked_suffixes(embedded, 40)[
        len(prefix)
    ] - len(prefix)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 5), min_size=1, max_size=30), st.integers(1, 60))
def test_identical_windows_select_distinct_anchor_positions(pattern, width):
    units = np.array(pattern * (100 // len(pattern) + 2), np.uint8)
    for positions in (
        select_window_anchors(mix64(units.astype(np.uint64) + 1), width)[1],
        picked_suffixes(units, width),
    ):
        assert (positions[len(pattern) :] != positions[: -len(pattern)]).all()


def test_detects_repeats_within_periodic_text(spark):
    cases = [(1, 35), (1, 36), (1, 500), (2, 19), (3, 40), (7, 6), (30, 3)]
    rows = [
        (n, " ".join([prose(n, n_words)] * n_repeats))
        for n, (n_words, n_repeats) in enumerate(cases)
    ]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(1)
    assert collect_sorted_rows(remove_repeated_words(docs_df)) == expected_words(
        rows, 35
    )
    assert collect_sorted_rows(remove_repeated_bytes(docs_df)) == expected_bytes(
        rows, 200
    )


def test_sample_documents_match_brute_force(spark, sample_source):
    docs_df = read_corpus_table(spark, sample_source, "documents").select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(remove_repeated_words(docs_df)) == expected_words(
        docs_df.collect(), 35
    )
    assert collect_sorted_rows(remove_repeated_bytes(docs_df)) == expected_bytes(
        docs_df.collect(), 200
    )


def test_runs_are_identified_by_symbol_and_length():
    symbols = recompress(
        mix64(np.array([1, 7, 7, 7, 2, 7, 7, 3, 7, 7, 7, 4], np.uint64)), 1
    )
    assert symbols.length[:3].tolist() == [3, 2, 3]
    assert symbols.name[0] == symbols.name[2] != symbols.name[1]


def test_task_emits_one_unresolved_segment_for_hot_anchor():
    segments = make_records(
        SEGMENT_DTYPE,
        50_000,
        anchor=7,
        print=np.arange(50_000),
        start=np.arange(50_000),
        windows=1,
    )
    blocks = partition_by_anchor(segments, segments["anchor"], 64)
    assert np.count_nonzero(unpack(blocks, SEGMENT_DTYPE)["verdict"] == 0) == 1
    assert (
        max(len(unpack(blocks.slice(i, 1), SEGMENT_DTYPE)) for i in range(len(blocks)))
        < 2_000
    )


def test_unpack_is_independent_of_block_order():
    blocks = [
        partition_by_anchor(
            make_records(SEGMENT_DTYPE, 1, anchor=7, bundle=n),
            np.zeros(1, np.uint64),
            1,
        )
        for n in range(3)
    ]
    assert (
        unpack(pa.concat_tables(blocks), SEGMENT_DTYPE)
        == unpack(pa.concat_tables(blocks[::-1]), SEGMENT_DTYPE)
    ).all()


def test_index_merges_levels_like_binary_counter_and_deduplicates_across_batches(spark):
    rows = generate_repetitive_docs(7, 50, 90)
    index = SuffixIndex(shards=3)
    level_history = []
    for start in range(0, 50, 10):
        index = index.add(
            spark.createDataFrame(rows[start : start + 10], DOCS_SCHEMA).coalesce(2)
        )
        level_history.append(index.levels)
    assert [sorted(levels) for levels in level_history] == [
        [0],
        [1],
        [0, 1],
        [2],
        [0, 2],
    ]
    assert level_history[4][2] is level_history[3][2]
    for shard in index.levels[2].toArrow().to_batches(1):
        suffixes = unpack(pa.table(shard), build_segment_dtype("S32"))[
            "anchor"
        ].tolist()
        assert suffixes == sorted(set(suffixes))
    assert collect_sorted_rows(index.without_repeats()) == expected_bytes(rows, 200)


def test_partially_removed_multibyte_characters_are_dropped(spark):
    shared_text = prose(4, 50)
    docs_df = spark.createDataFrame(
        [(1, f"aé{shared_text}😀b"), (2, f"c©{shared_text}😁d")], DOCS_SCHEMA
    )
    assert sorted(
        row.text
        for row in remove_repeated_bytes(docs_df, whole_characters=True).collect()
    ) == ["ab", "cd"]


def test_persisted_index_loads_and_appends_without_modifying_existing_files(
    spark, tmp_path
):
    rows = generate_repetitive_docs(8, 30, 90) + edge_case_rows()
    batch_dfs = [
        spark.createDataFrame(batch, DOCS_SCHEMA).coalesce(2)
        for batch in (rows[:15], [], rows[15:])
    ]
    first_dir, empty_dir, third_dir = (
        str(tmp_path / name) for name in ("first", "empty", "third")
    )
    SuffixIndex(shards=3).add(batch_dfs[0], folder=first_dir).add(
        batch_dfs[1], folder=empty_dir
    )
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    SuffixIndex.load(spark, first_dir, empty_dir).add(batch_dfs[2], folder=third_dir)
    index = SuffixIndex.load(spark, first_dir, empty_dir, third_dir)
    assert sorted(index.levels) == [0, 1] and collect_sorted_rows(
        index.without_repeats()
    ) == expected_bytes(rows, 200)
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    with pytest.raises(ValueError, match="not the next addition"):
        SuffixIndex.load(spark, first_dir, third_dir)
    with pytest.raises(ValueError, match="no finished addition"):
        SuffixIndex.load(spark, first_dir, str(tmp_path))
