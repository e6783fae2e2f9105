"""Remove repeated word sequences using recompression (Jeż, "Recompression", 2016).

Recompression rewrites a text level by level. Each level replaces every run of equal symbols with one symbol,
partitions the alphabet into a left and a right set, and replaces every left-right pair with one symbol. Both steps
depend only on adjacent symbols, so identical passages get identical symbols except near their boundaries.

A symbol's ID is a hash of its parts, and a hash of the ID assigns it to the left or right set. All tasks therefore
produce the same IDs without a shared dictionary. A window's anchor is the longest symbol determined by its words
alone. One shuffle finds the shared anchors, and a second resolves the windows at the boundaries of the repeats.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.llm.arrays import GOLDEN_GAMMA, change_mask, fingerprints, mix64
from topicloom.llm.bundles import Bundle, Bundles
from topicloom.llm.frames import checkpoint
from topicloom.llm.parcels import bucket_count, parcel_schema, coalesce_batches
from topicloom.llm.repeats import (
    SPANS_SCHEMA,
    SEGMENT_DTYPE,
    WindowCoreSpec,
    build_segments,
    partition_by_anchor,
    match_anchors,
    recheck_uncertain_windows,
    build_repeat_mask,
    mask_to_spans,
)
from topicloom.llm.texts import RaggedArray, join_words, split_words, hash_words

WINDOW_WORDS = 35
LEVELS = 4

_BYTES_PER_WORD = 6


class Symbols(NamedTuple):
    """The symbols of one level. Any text containing the words ``[first, end)`` has ID ``name`` at the same offset in them."""

    name: np.ndarray
    length: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _merge(
    symbols: Symbols,
    group_starts: np.ndarray,
    lookbehind: np.ndarray | int,
    lookahead: np.ndarray | int,
) -> Symbols:
    """Merge each group of consecutive symbols into one, keeping the ID of the first.

    If a symbol's boundary depends on a neighbour, its context range includes that neighbour's words too. At either
    end of the text that range goes out of bounds, so the symbol fits in no window.
    """
    group_lasts = np.append(group_starts[1:], len(symbols.name)) - 1
    starts = np.insert(symbols.first, 0, -1)
    ends = np.append(symbols.end, symbols.end[-1] + 1)
    lengths = np.diff(
        np.cumsum(symbols.length, dtype=np.int32)[group_lasts], prepend=np.int32(0)
    )
    return Symbols(
        symbols.name[group_starts],
        lengths,
        starts[group_starts + 1 - lookbehind],
        ends[group_lasts + lookahead],
    )


def compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge each run of equal symbols. Return the compressed sequence and the indices of its new symbols."""
    run_starts = np.flatnonzero(change_mask(symbols.name))
    run_lengths = np.diff(run_starts, append=len(symbols.name))
    merged = _merge(symbols, run_starts, 1, 1)
    new_idx = np.flatnonzero(run_lengths > 1)
    merged.name[new_idx] = mix64(
        merged.name[new_idx] + run_lengths[new_idx].astype(np.uint64)
    )
    return merged, new_idx


def compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair. Return the compressed sequence and the indices of its new symbols."""
    is_left = (symbols.name * GOLDEN_GAMMA >> 63 - level) & 1 == 1
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    group_starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    first_is_left = is_left[group_starts]
    is_pair = is_pair_start[group_starts]
    merged = _merge(symbols, group_starts, ~first_is_left, first_is_left & ~is_pair)
    new_idx = np.flatnonzero(is_pair)
    merged.name[new_idx] = mix64(
        merged.name[new_idx] * GOLDEN_GAMMA + symbols.name[group_starts[new_idx] + 1]
    )
    return merged, new_idx


def recompress(word_hashes: np.ndarray, levels: int) -> Symbols:
    """Return all symbols created by ``levels`` rounds of recompression. The word sequence must not be empty."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols, new_symbols = (
        Symbols(word_hashes, np.ones_like(positions), positions, positions + 1),
        [],
    )
    for level in range(levels):
        symbols, new_idx = compress_runs(symbols)
        new_symbols.append([column[new_idx] for column in symbols])
        symbols, new_idx = compress_pairs(symbols, level)
        new_symbols.append([column[new_idx] for column in symbols])
    return Symbols(*map(np.concatenate, zip(*new_symbols)))


def select_window_anchors(
    word_hashes: np.ndarray, width: int, levels: int = LEVELS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID and occurrence index of the longest symbol determined by each window of ``width`` words.

    A window that determines no symbol uses its own fingerprint as the anchor.
    """
    if len(word_hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    symbols = recompress(word_hashes, levels)
    # Pack length (6 bits), ID (26 bits) and occurrence index (32 bits) so identical windows break ties the same way.
    ranks = (
        np.minimum(symbols.length, 63).astype(np.uint64) << 58
        | symbols.name >> 38 << 32
    )
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    first_window = np.maximum(symbols.end - width, 0)
    last_window = np.minimum(symbols.first, len(word_hashes) - width)
    window_counts = last_window - first_window + 1

    # Range-max update: cover each symbol's windows with two power-of-two blocks, then halve the blocks down to size 1.
    best_ranks = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for power in reversed(range(width.bit_length())):
        block_size = 1 << power
        best_ranks[block_size:] = np.maximum(
            best_ranks[block_size:], best_ranks[:-block_size]
        )
        candidates = np.flatnonzero(window_counts >> power == 1)
        np.maximum.at(best_ranks, first_window[candidates], ranks[candidates])
        np.maximum.at(
            best_ranks, last_window[candidates] - block_size + 1, ranks[candidates]
        )
    anchor_idx = best_ranks.astype(np.uint32)
    unanchored = np.flatnonzero(best_ranks == 0)
    anchor_idx[unanchored] = len(ranks) + np.arange(len(unanchored))
    return (
        np.append(
            symbols.name,
            fingerprints(word_hashes, unanchored, unanchored + width)[:, 0],
        )[anchor_idx],
        anchor_idx,
    )


def _hash_bundle_words(bundle: Bundle) -> RaggedArray:
    words = split_words(bundle.texts)
    return RaggedArray(hash_words(words), words.offsets)


def remove_repeated_words(
    docs: DataFrame, width: int = WINDOW_WORDS, text: str = "text", levels: int = LEVELS
) -> DataFrame:
    """Remove every sequence of ``width`` consecutive words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first,
    those within a single text and those that overlap. ``levels`` affects only performance.

    Returns every row, with ``text`` set to the remaining words joined by single spaces. ``n_words``, ``n_removed`` and
    ``removed_spans`` (0-based word positions, end-exclusive) replace existing columns of the same name. Null text has
    no words and is returned as empty. Duplicate rows count as repeats. Other columns pass through and may have any
    type. Empty input gives empty output. Each text is processed by a single task, regardless of its length.
    """
    if width < 1 or not 1 <= levels <= 32:
        raise ValueError("width must be positive, and levels between 1 and 32")
    bundles = Bundles.of(docs, text)
    n_buckets = bucket_count(
        docs.sparkSession, bundles.n_bytes // _BYTES_PER_WORD // max(width // 5, 1)
    )

    def extract_segments(bundle: Bundle) -> np.ndarray:
        words = _hash_bundle_words(bundle)
        anchors, anchor_idx = select_window_anchors(words.values, width, levels)
        segments = build_segments(
            bundle.number, words, anchor_idx, width, SEGMENT_DTYPE
        )
        segments["anchor"] = anchors[segments["start"]]
        return segments

    def emit_segments(bundle_iter: Iterator[Bundle]) -> Iterator[pa.Table]:
        for batch in coalesce_batches(map(extract_segments, bundle_iter)):
            yield partition_by_anchor(batch, mix64(batch["anchor"]), n_buckets)

    def remove_repeats(bundle: Bundle, parcels: pa.Table) -> list[pa.Array]:
        words = split_words(bundle.texts)
        repeat_mask = build_repeat_mask(parcels, width, len(words.starts))
        spans, n_removed = mask_to_spans(repeat_mask, words.offsets)
        return [
            join_words(words, ~repeat_mask),
            pa.array(np.diff(words.offsets)),
            pa.array(n_removed),
            spans,
        ]

    anchor_matches_df = checkpoint(
        match_anchors(bundles.scan(emit_segments, parcel_schema(SEGMENT_DTYPE)))
    )
    all_matches_df = anchor_matches_df.union(
        recheck_uncertain_windows(
            bundles, anchor_matches_df, _hash_bundle_words, WindowCoreSpec(width, width)
        )
    )
    return bundles.rewrite(
        all_matches_df,
        remove_repeats,
        f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}",
    )
