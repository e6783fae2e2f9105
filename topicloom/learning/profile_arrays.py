"""Executor-side array operations for :mod:`topicloom.learning.meaning`. Terms are passed as space-delimited strings."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tolerance for rounding error when comparing a similarity with a bound.
ROUNDING_TOLERANCE = 1e-6

_BYTES_PER_BATCH = 16_000_000
_CELLS_PER_BATCH = 500_000


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    return np.arange(sizes.sum()) + np.repeat(starts + sizes - np.cumsum(sizes), sizes)


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _split_into_batches(
    indices: np.ndarray, cell_counts: np.ndarray
) -> list[np.ndarray]:
    """Split ``indices`` into batches by their cumulative ``cell_counts`` to limit a task's memory usage."""
    return np.split(
        indices, _run_starts(np.cumsum(cell_counts[indices]) // _CELLS_PER_BATCH)
    )[1:]


def _dictionary_encode(
    terms: pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the dictionary index of each occurrence, and the row offsets into those indices."""
    term_lists = pc.split_pattern(terms.combine_chunks(), " ")
    encoded = term_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        term_lists.offsets.to_numpy(),
    )


def _count_profile_terms(calls: pa.Table) -> Iterator[pa.RecordBatch]:
    vocabulary, term_ids, offsets = _dictionary_encode(calls["terms"].cast(pa.string()))
    topics = calls["topics"].combine_chunks()
    call_idx = pc.list_parent_indices(topics).to_numpy()
    labels = pa.record_batch(
        {
            "lang": calls["lang"].combine_chunks().take(call_idx),
            "topic": topics.flatten(),
        }
    )
    lang_ids, topic_ids = (
        pc.dictionary_encode(column, "encode").indices.to_numpy()
        for column in labels.columns
    )
    profile_ids = lang_ids.astype(np.int64) * len(labels) + topic_ids
    sizes = np.diff(offsets)[call_idx]
    for rows in _split_into_batches(np.argsort(profile_ids), sizes):
        profile_starts = _run_starts(profile_ids[rows])
        call_counts = np.diff(profile_starts, append=len(rows))
        key_bounds = np.arange(len(profile_starts) + 1) * len(vocabulary)
        keys = (
            key_bounds[:-1].repeat(call_counts).repeat(sizes[rows])
            + term_ids[_concat_ranges(offsets[call_idx[rows]], sizes[rows])]
        )
        keys, counts = np.unique(keys, return_counts=True)
        list_offsets = pa.array(np.searchsorted(keys, key_bounds), pa.int32())
        joined_terms = pc.binary_join(
            pa.ListArray.from_arrays(
                list_offsets, vocabulary.take(keys % len(vocabulary))
            ),
            " ",
        )
        aggregates = [
            call_counts,
            joined_terms,
            pa.ListArray.from_arrays(list_offsets, counts.astype(np.int32)),
        ]
        yield pa.record_batch(
            labels.take(rows[profile_starts]).columns + aggregates,
            ["lang", "topic", "calls", "terms", "counts"],
        )


def tally_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate calls ``(lang, topics, terms)`` into partial counts ``(lang, topic, calls, terms, counts)``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield from _count_profile_terms(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _count_profile_terms(pa.Table.from_batches(buffer))


def find_best_anchors(
    topics: pa.Table, anchors: pa.Table, min_similarity: float, initial_anchors: int
) -> pa.Table:
    """Match each topic in a tile to its most similar anchor in another, if that reaches ``min_similarity``.

    An anchor must be more frequent than the topic, and its terms must be sorted by descending weight. Candidates are
    generated by prefix filtering: a topic must share one of the anchor's leading terms, since the remaining weight is
    below the threshold. Each pair is scored incrementally and pruned once it can no longer be the topic's best match.
    """
    anchors = anchors.sort_by("topic")
    profiles = pa.concat_tables([anchors, topics], promote_options="default")
    n_anchors = len(anchors)
    _, term_ids, offsets = _dictionary_encode(profiles["terms"])
    excess = pc.list_flatten(profiles["excess"]).to_numpy()
    row_idx = np.arange(len(profiles)).repeat(np.diff(offsets))
    rank = np.argsort(
        pc.sort_indices(
            profiles, [("all_calls", "ascending"), ("topic", "ascending")]
        ).to_numpy()
    )
    confidence = profiles["trust"].to_numpy()
    n_anchor_terms = offsets[n_anchors]

    weights = pc.list_flatten(anchors["weights"]).to_numpy()
    anchor_rows = row_idx[:n_anchor_terms]
    norm_weights = weights / np.bincount(anchor_rows, weights)[anchor_rows]
    term_keys = term_ids[:n_anchor_terms] * len(profiles)
    postings = term_ids[n_anchor_terms:] * len(profiles) + row_idx[n_anchor_terms:]
    order = np.argsort(postings)
    postings, posting_excess = np.append(
        postings[order], np.iinfo(np.int64).max
    ), np.append(excess[n_anchor_terms:][order], 0)
    thresholds = np.full(len(profiles), min_similarity)
    best_similarity = np.zeros(len(profiles))
    best_anchor = np.zeros(len(profiles), np.int64)

    def update_best_matches(
        anchor_idx: np.ndarray, topic_idx: np.ndarray, similarity: np.ndarray
    ) -> None:
        best_anchor[topic_idx[similarity > best_similarity[topic_idx]]] = n_anchors
        np.maximum.at(best_similarity, topic_idx, similarity)
        np.minimum.at(
            best_anchor,
            topic_idx,
            np.where(similarity == best_similarity[topic_idx], anchor_idx, n_anchors),
        )

    def score_pairs(anchor_idx: np.ndarray, topic_idx: np.ndarray) -> None:
        (scored_weight, unmatched_weight), n_scored = np.zeros((2, len(topic_idx))), 0
        while len(topic_idx):
            n_remaining = offsets[anchor_idx + 1] - offsets[anchor_idx] - n_scored
            step_sizes = np.minimum(n_remaining, n_scored + 1)
            for pairs in _split_into_batches(np.arange(len(topic_idx)), step_sizes):
                term_pos = _concat_ranges(
                    offsets[anchor_idx[pairs]] + n_scored, step_sizes[pairs]
                )
                lookup_keys = term_keys[term_pos] + topic_idx[pairs].repeat(
                    step_sizes[pairs]
                )
                posting_idx = np.searchsorted(postings, lookup_keys)
                pair_starts = np.cumsum(step_sizes[pairs]) - step_sizes[pairs]
                match_ratio = np.minimum(
                    posting_excess[posting_idx] / excess[term_pos], 1
                ) * (postings[posting_idx] == lookup_keys)
                scored_weight[pairs] += np.add.reduceat(
                    norm_weights[term_pos], pair_starts
                )
                unmatched_weight[pairs] += np.add.reduceat(
                    norm_weights[term_pos] * (1 - match_ratio), pair_starts
                )
            pair_confidence = confidence[topic_idx] * confidence[anchor_idx]
            np.maximum.at(
                thresholds,
                topic_idx,
                (scored_weight - unmatched_weight) * pair_confidence,
            )
            upper_bound = (1 - unmatched_weight) * pair_confidence
            is_complete = n_remaining == step_sizes
            update_best_matches(
                anchor_idx[is_complete],
                topic_idx[is_complete],
                np.floor(upper_bound[is_complete] * 1e9 + 0.5) / 1e9,
            )
            is_active = ~is_complete & (
                upper_bound >= thresholds[topic_idx] - ROUNDING_TOLERANCE
            )
            anchor_idx = anchor_idx[is_active]
            topic_idx = topic_idx[is_active]
            scored_weight = scored_weight[is_active]
            unmatched_weight = unmatched_weight[is_active]
            n_scored = 2 * n_scored + 1

    preceding_weight = np.cumsum(norm_weights) - norm_weights
    prefix_pos = np.flatnonzero(
        1 - (preceding_weight - preceding_weight[offsets[anchor_rows]])
        >= min_similarity - ROUNDING_TOLERANCE
    )
    support = (
        norm_weights[prefix_pos]
        * anchors["all_calls"].to_numpy()[anchor_rows[prefix_pos]]
    )
    prefix_pos = prefix_pos[np.lexsort((-support, term_keys[prefix_pos]))]
    is_initial = (
        np.arange(len(prefix_pos))
        - np.searchsorted(term_keys[prefix_pos], term_keys[prefix_pos])
        < initial_anchors
    )
    posting_starts = np.searchsorted(postings, term_keys)
    posting_counts = (
        np.searchsorted(postings, term_keys + len(profiles)) - posting_starts
    )
    for term_pos in _split_into_batches(
        np.sort(prefix_pos[is_initial]), posting_counts
    ) + _split_into_batches(np.sort(prefix_pos[~is_initial]), posting_counts):
        anchor_idx, topic_idx = anchor_rows[term_pos].repeat(
            posting_counts[term_pos]
        ), postings[
            _concat_ranges(posting_starts[term_pos], posting_counts[term_pos])
        ] % len(
            profiles
        )
        pair_keys = np.sort(
            (anchor_idx * len(profiles) + topic_idx)[rank[topic_idx] < rank[anchor_idx]]
        )
        score_pairs(*np.divmod(pair_keys[_run_starts(pair_keys)], len(profiles)))

    matched_rows = np.flatnonzero(best_similarity >= min_similarity)
    matched_anchors = anchors.select(["topic", "all_calls"]).take(
        best_anchor[matched_rows]
    )
    matched_topics = profiles.select(["lang", "level1", "topic", "all_calls"]).take(
        matched_rows
    )
    columns = [
        *matched_topics.columns,
        *matched_anchors.columns,
        best_similarity[matched_rows],
    ]
    return pa.table(
        columns, [*matched_topics.column_names, "anchor", "anchor_calls", "fit"]
    )
