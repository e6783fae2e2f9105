"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Items and documents are split into token windows (n-grams) in two forms: verbatim and templated. Windows are matched
with a hash join, after a Bloom filter of the benchmark windows drops nearly all corpus windows without a shuffle.
Windows that match at the same offset form an *alignment*. A template alignment counts only if its slots are
consistent: each item value always maps to the same document value, as in a question with new parameters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from topicloom.llm.arrays import counts_to_offsets, window_hashes
from topicloom.llm.frames import rename_by_position, checkpoint, column_index
from topicloom.llm.templates import WORD, Tokens, canonicalise, get_slot_values
from topicloom.llm.texts import to_list_array, iter_slice_bounds
from topicloom.operators.joins import broadcast_if_small, adaptive_skew_join

_BITS_PER_WINDOW = 1_024
_MAX_BITMAP_BITS = 27
_WINDOW_COLUMNS = (
    "literal boolean, length long, start long, width int, hash long, slots array<long>"
)

WindowSelector = Callable[[Tokens], Iterator[tuple[int, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A document is contaminated if matching windows of ``window`` tokens cover at least the fraction ``coverage`` of
    the item, or if one verbatim alignment covers at least ``verbatim_tokens`` tokens. Each window needs at least
    ``least_words`` non-slot tokens. Items shorter than a window must match in full. ``conflicts`` is the maximum
    fraction of conflicting slot pairs in an alignment.
    """

    window: int = 8
    least_words: int = 4
    coverage: float = 0.6
    verbatim_tokens: int = 13
    conflicts: float = 0.2

    def __post_init__(self) -> None:
        if not 1 <= self.least_words <= self.window:
            raise ValueError(f"not a usable setting: {self}")


def _extract_windows(df: DataFrame, select_windows: WindowSelector) -> DataFrame:
    """Extract windows from ``(id, version, text)`` rows. ``select_windows`` yields ``(width, starts, hashes)``."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for is_literal, tokens in zip((True, False), canonicalise(batch["text"])):
            for width, starts, hashes in select_windows(tokens):
                row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
                in_bounds = starts + width <= tokens.offsets[row_indices + 1]
                starts = starts[in_bounds]
                row_indices = row_indices[in_bounds]
                slots = get_slot_values(tokens, starts, width)
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(row_indices),
                        "version": batch["version"].take(row_indices),
                        "literal": np.full(len(row_indices), is_literal),
                        "length": np.diff(tokens.offsets)[row_indices],
                        "start": starts - tokens.offsets[row_indices],
                        "width": np.full(len(row_indices), width, np.int32),
                        "hash": hashes[in_bounds].view(np.int64),
                        "slots": to_list_array(
                            slots.values.view(np.int64), slots.offsets
                        ),
                    }
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slice_bounds(pc.binary_length(batch["text"])):
                yield from process_batch(batch[row_slice])

    return df.mapInArrow(
        process_partition,
        f"id {df.schema['id'].dataType.simpleString()}, version long, {_WINDOW_COLUMNS}",
    )


def _item_windows(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    def select_windows(tokens: Tokens) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        words_before = counts_to_offsets(tokens.kinds == WORD)
        lengths = np.diff(tokens.offsets)
        for width in range(rule.least_words, rule.window + 1):
            hashes = window_hashes(tokens.symbols, width)
            starts = (
                np.arange(len(hashes))
                if width == rule.window
                else tokens.offsets[:-1][lengths == width]
            )
            starts = starts[
                words_before[starts + width] - words_before[starts] >= rule.least_words
            ]
            yield width, starts, hashes[starts]

    return checkpoint(_extract_windows(items.distinct(), select_windows))


def _bloom_filter_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the windows of ``texts`` that pass a two-probe Bloom filter of ``item_windows`` (at most 16 MB)."""
    count, widths = item_windows.agg(F.count("*"), collect_set("width")).first()
    mask = (
        1 << min(((count + 1) * _BITS_PER_WINDOW).bit_length(), _MAX_BITMAP_BITS)
    ) - 1
    bit = explode(
        array(
            *(shiftrightunsigned("hash", shift).bitwiseAND(mask) for shift in (0, 32))
        )
    ).alias("bit")
    words = (
        item_windows.select(bit)
        .groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
    )
    indices, values = (column.to_numpy() for column in words.toArrow().columns)
    bitmap = np.zeros((mask >> 6) + 1, "<i8")
    bitmap[indices] = values
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def is_set(hashes: np.ndarray) -> np.ndarray:
        bits = (hashes & mask).view(np.int64)
        return bitmap_bc.value[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1 == 1

    def select_windows(tokens: Tokens) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for width in widths:
            hashes = window_hashes(tokens.symbols, width)
            starts = np.flatnonzero(is_set(hashes))
            starts = starts[is_set(hashes[starts] >> 32)]
            yield width, starts, hashes[starts]

    return _extract_windows(texts, select_windows)


def _array_union_agg(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _alignments(
    doc_windows: DataFrame, item_windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each consistent alignment and the item ``tokens`` it covers. Collected sets are bounded by item size."""
    column_mapping = {
        name: f"item_{name}" for name in ("id", "version", "length", "start", "slots")
    }
    items = broadcast_if_small(
        item_windows.withColumnsRenamed(column_mapping), item_windows.count()
    )
    matches = doc_windows.join(items, ["hash", "literal", "width"])
    alignments = matches.groupBy(
        "id",
        "version",
        "item_id",
        "item_version",
        "item_length",
        "literal",
        col("start") - col("item_start"),
    ).agg(
        _array_union_agg(
            sequence("item_start", col("item_start") + col("width") - 1)
        ).alias("tokens"),
        _array_union_agg(arrays_zip("item_slots", "slots")).alias("pairs"),
    )
    n_distinct_values = sum(
        size(array_distinct(col(f"pairs.{side}"))) for side in ("item_slots", "slots")
    )
    return alignments.filter(
        2 * size("pairs") - n_distinct_values <= rule.conflicts * size("pairs")
    )


def _with_version_key(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``(id, version, text)``, where ``version`` is a content hash that distinguishes texts sharing an id."""
    content = col(text_col).cast("string")
    return df.select(
        col(id_col).alias("id"),
        xxhash64(content).alias("version"),
        content.alias("text"),
    )


def _find_contaminated_texts(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one checkpointed row ``(id, version, n_items, item_id, coverage, verbatim)`` per contaminated text."""
    item_windows = _item_windows(_with_version_key(benchmark, "item_id", "text"), rule)
    alignments = _alignments(
        _bloom_filter_windows(texts, item_windows), item_windows, rule
    )
    matches = alignments.groupBy(
        "id", "version", "item_id", "item_version", "item_length", "literal"
    ).agg(
        (size(_array_union_agg("tokens")) / col("item_length")).alias("coverage"),
        F.max(size("tokens")).alias("longest"),
    )
    has_verbatim_match = col("literal") & (col("longest") >= rule.verbatim_tokens)
    best_match = F.min(
        struct(-col("coverage"), ~col("literal"), "item_id", "coverage", "literal")
    ).alias("closest")
    leaks = matches.filter(
        has_verbatim_match | (col("coverage") >= rule.coverage)
    ).groupBy("id", "version")
    leaks = leaks.agg(
        count_distinct(struct("item_id", "item_version")).alias("n_items"), best_match
    )
    verbatim = col("closest.literal").alias("verbatim")
    return checkpoint(
        leaks.select(
            "id", "version", "n_items", "closest.item_id", "closest.coverage", verbatim
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage, verbatim)`` for every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``n_items`` is the number of items found in a document.
    The last three columns describe the item with the highest coverage and are null for clean documents. Ties are
    broken by preferring a verbatim match, then the lowest id.

    Null or empty texts and items with fewer than ``least_words`` words never match. Texts of any length are searched
    in full. Each row is evaluated on its own text, even if its id is null or duplicated, and duplicate items count
    once. Either table may be empty, and other columns are ignored.
    """
    texts = _with_version_key(docs, doc_id, text)
    leaks = _find_contaminated_texts(texts, benchmark, rule)
    joined_df = adaptive_skew_join(
        texts.drop("text"),
        broadcast_if_small(leaks, leaks.count()),
        ["id", "version"],
        "left",
    )
    status_cols = col("n_items").isNotNull().alias("contaminated"), coalesce(
        "n_items", lit(0)
    ).alias("n_items")
    return joined_df.select(
        col("id").alias(doc_id), *status_cols, "item_id", "coverage", "verbatim"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the other rows and all columns unchanged."""
    positional_df = rename_by_position(docs)
    id_col, text_col = (
        positional_df.columns[column_index(docs, column)] for column in (doc_id, text)
    )
    leaks = _find_contaminated_texts(
        _with_version_key(positional_df, id_col, text_col), benchmark, rule
    ).select("id", "version")
    keyed_df = positional_df.withColumns(
        {"id": col(id_col), "version": xxhash64(col(text_col).cast("string"))}
    )
    clean_df = adaptive_skew_join(
        keyed_df, broadcast_if_small(leaks, leaks.count()), ["id", "version"], "anti"
    )
    return clean_df.select(*positional_df.columns).toDF(*docs.columns)
