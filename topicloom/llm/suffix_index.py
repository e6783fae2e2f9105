"""Remove repeated byte strings using suffix arrays and the logarithmic method (Bentley and Saxe, 1980).

Each new batch of documents gets a suffix array, which is merge-scanned against the arrays of all earlier batches.
It then becomes level 0, and two levels with the same batch count merge into the next, like a carry in a binary counter.
After n batches there are at most log2(n) + 1 levels, which also bounds how often any suffix is rewritten.

A full suffix array is several times the size of its text, so these are sparse (Grabowski and Raniszewski, "Sampling
the Suffix Array with Minimizers", 2015): each window selects one suffix by content, and only selected suffixes are
stored, sorted by their first ``DEPTH`` bytes. Identical windows select matching suffixes, so no repeat is missed.
Arrays are sharded by a hash of that prefix; each task processes one shard of every level.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicloom.llm.arrays import GOLDEN_GAMMA, fingerprints, mix64, counts_to_offsets
from topicloom.llm.bundles import Bundle, Bundles
from topicloom.llm.frames import rename_by_position, checkpoint, column_index
from topicloom.llm.parcels import (
    bucket_count,
    pack,
    parcel_schema,
    coalesce_batches,
    unpack,
)
from topicloom.llm.repeats import (
    MATCH_DTYPE,
    SPANS_SCHEMA,
    WindowCoreSpec,
    deduplicate_by_anchor,
    compare_fingerprints,
    build_segments,
    partition_by_anchor,
    build_match_records,
    recheck_uncertain_windows,
    build_repeat_mask,
    mask_to_spans,
    build_segment_dtype,
    partition_matches_by_bundle,
)
from topicloom.llm.texts import (
    RaggedArray,
    to_binary_array,
    to_ragged_bytes,
    read_uint64_windows,
)
from topicloom.sources.folders import Folder

WINDOW_BYTES = 200
DEPTH = 32
BATCHES = 8

_INCREMENT_MANIFEST = "addition.json"


def _build_suffix_dtype(width: int) -> np.dtype:
    return build_segment_dtype(f"S{min(DEPTH, width)}")


def _get_text_bytes(bundle: Bundle) -> RaggedArray:
    return to_ragged_bytes(bundle.texts)


def picked_suffixes(data: np.ndarray, width: int, depth: int = DEPTH) -> np.ndarray:
    """Return each ``width``-byte window's minimizer: the leftmost minimum-hash position where ``depth`` bytes fit."""
    if len(data) < width:
        return np.zeros(0, np.uint32)
    depth = min(depth, width)
    min_keys = read_uint64_windows(data)[: len(data) - depth + 1] << 8 * max(
        8 - depth, 0
    )
    min_keys *= GOLDEN_GAMMA
    min_keys &= np.uint64(0xFFFFFFFF00000000)
    min_keys |= np.arange(len(min_keys), dtype=np.uint32)
    n_covered, n_candidates = 1, width - depth + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_covered = n_covered + step
    return min_keys.astype(np.uint32)


def _select_suffixes(bundle: Bundle, width: int) -> np.ndarray:
    """Return a bundle's sampled suffixes, each with the segment of windows that selected it."""
    texts = _get_text_bytes(bundle)
    dtype = _build_suffix_dtype(width)
    minimizers = picked_suffixes(texts.values, width)
    suffixes = build_segments(bundle.number, texts, minimizers, width, dtype)
    if len(suffixes):
        prefixes = sliding_window_view(texts.values, dtype["anchor"].itemsize)[
            minimizers[suffixes["start"]]
        ]
        suffixes["anchor"] = prefixes.view(dtype["anchor"])[:, 0]
    return suffixes


def merge_scan(batch: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join two sorted suffix arrays on anchor. Return the suffixes not in ``level``, and both sides of each match."""
    positions = np.searchsorted(level["anchor"], batch["anchor"])
    is_matched = positions < len(level)
    is_matched[is_matched] = (
        level["anchor"][positions[is_matched]] == batch["anchor"][is_matched]
    )
    batch_matches = batch.compress(is_matched)
    level_matches = level.take(positions[is_matched])
    match_types = compare_fingerprints(batch_matches["print"], level_matches["print"])
    return batch.compress(~is_matched), np.concatenate(
        [
            build_match_records(batch_matches, match_types),
            build_match_records(level_matches, match_types),
        ]
    )


def insert_batch(levels: dict[int, np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """Sort a batch's suffixes, scan them against ``levels`` and merge them into it in place. Return the matches."""
    unique_idx, new_matches = deduplicate_by_anchor(suffixes)
    suffix_array = suffixes.take(unique_idx)
    matches = [new_matches]
    for height in sorted(levels):
        suffix_array, new_matches = merge_scan(suffix_array, levels[height])
        matches.append(new_matches)
    height = 0
    while height in levels:
        existing = levels.pop(height)
        suffix_array = np.insert(
            existing,
            np.searchsorted(existing["anchor"], suffix_array["anchor"]),
            suffix_array,
        )
        height += 1
    levels[height] = suffix_array
    return np.concatenate(matches)


def _partition_suffixes_by_shard(
    bundles: Bundles, width: int, n_shards: int
) -> DataFrame:
    """Pack suffixes into parcels keyed by shard. ``height`` is null because they are not in a level yet."""

    def emit_suffixes(bundle_iter: Iterator[Bundle]) -> Iterator[pa.Table]:
        for suffixes in coalesce_batches(
            _select_suffixes(bundle, width) for bundle in bundle_iter
        ):
            indices = np.arange(len(suffixes))
            yield partition_by_anchor(
                suffixes,
                fingerprints(suffixes["anchor"], indices, indices + 1)[:, 0],
                n_shards,
            )

    parcels_df = bundles.scan(emit_suffixes, parcel_schema(_build_suffix_dtype(width)))
    return parcels_df.withColumn("height", lit(None).cast("int"))


def _insert_in_shards(
    parcels_df: DataFrame,
    width: int,
    existing_heights: list[int],
    batches: int,
    output_heights: list[int],
) -> DataFrame:
    """Hash-partition the new bundles into ``batches`` and insert the batches into each shard.

    Returns the levels in ``output_heights``, plus the matches as rows with a null ``height``.
    """
    dtype = _build_suffix_dtype(width)

    def update_shard(shard: pa.Table) -> pa.Table:
        levels = {
            height: unpack(shard.filter(pc.field("height") == height), dtype)
            for height in existing_heights
        }
        incoming = unpack(shard.filter(pc.field("height").is_null()), dtype)
        is_pending = incoming["verdict"] == 0
        batch_ids = mix64(incoming["bundle"].astype(np.uint64)) % np.uint64(batches)
        matches = [
            insert_batch(
                levels, incoming.compress(is_pending & (batch_ids == batch_id))
            )
            for batch_id in range(batches)
        ]
        results = [
            shard.slice(0, 0),
            partition_matches_by_bundle(
                np.concatenate([incoming.compress(~is_pending), *matches])
            ),
        ]
        for height in output_heights:
            level = pack(
                levels[height], np.full(len(levels[height]), shard["bucket"][0].as_py())
            )
            results.append(
                level.append_column(
                    "height", pa.array([height] * len(level), pa.int32())
                )
            )
        return pa.concat_tables(results, promote_options="default")

    return parcels_df.groupBy("bucket").applyInArrow(
        update_shard, f"{parcel_schema(dtype)}, height int, doubtful_windows long"
    )


def _expand_to_utf8_boundaries(mask: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Extend ``mask`` in place to cover every byte of each partially masked UTF-8 character."""
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    for _ in range(3):
        split_idx = continuation_idx[
            mask[continuation_idx] != mask[continuation_idx - 1]
        ]
        mask[split_idx] = mask[split_idx - 1] = True
    return mask


def _read_increment_manifest(spark: SparkSession, folder: str) -> dict:
    """Read an increment's manifest. It is written last, so its presence marks the increment as complete."""
    increment_dir = Folder(spark, folder)
    if not increment_dir.has(_INCREMENT_MANIFEST):
        raise ValueError(f"{folder} holds no finished addition")
    return json.loads(increment_dir.read_text(_INCREMENT_MANIFEST))


@dataclass(frozen=True)
class SuffixIndex:
    """An incremental index of documents, their suffix arrays by level and the matches so far, all in shared storage.

    ``shards`` is fixed by the first increment and derived from its size by default. Set it if much more data will follow.
    """

    width: int = WINDOW_BYTES
    text: str = "text"
    shards: int | None = None
    batches: int = 0
    levels: dict[int, DataFrame] | None = field(default_factory=dict)
    bundles: Bundles | None = None
    matches: DataFrame | None = None

    def add(
        self,
        docs: DataFrame,
        batches: int = 1,
        last: bool = False,
        folder: str | None = None,
    ) -> Self:
        """Return a new index with ``docs`` added in the given number of ``batches``. Only merged levels are rewritten.

        If ``last`` is set, the levels are not saved and nothing more can be added. If a new ``folder`` is given, the
        increment's documents, matches and rewritten levels are saved there so that a later job can :meth:`load` them.
        """
        if self.levels is None:
            raise ValueError("the index has had its last addition")
        if self.width < 1 or batches < 1:
            raise ValueError("width and batches must be positive")
        spark = docs.sparkSession
        new_bundles = Bundles.of(docs, self.text, self._next_number())
        if self.bundles:
            self.bundles.require_columns_of(new_bundles)
        n_shards = self.shards or bucket_count(
            spark, 2 * new_bundles.n_bytes // max(self.width - DEPTH + 2, 2)
        )

        parcels_df = reduce(
            DataFrame.unionByName,
            self.levels.values(),
            _partition_suffixes_by_shard(new_bundles, self.width, n_shards),
        )
        output_heights = [] if last else self._rewritten(batches)
        increment_df = _insert_in_shards(
            parcels_df, self.width, list(self.levels), batches, output_heights
        )
        sharded_index = replace(self, shards=n_shards)
        if folder is None:
            return sharded_index._grown(
                new_bundles, checkpoint(increment_df), batches, last
            )
        new_bundles.save(f"{folder}/bundles")
        increment_df.write.parquet(f"{folder}/suffixes")
        manifest = {
            "settings": sharded_index._settings(),
            "after": self._extent(),
            "batches": batches,
            "last": last,
        }
        Folder(spark, folder).write_text(_INCREMENT_MANIFEST, json.dumps(manifest))
        return sharded_index._followed_by(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, first_folder: str, *later_folders: str) -> Self:
        """Load an index from its increment folders, given oldest first, without reindexing.

        Raises ``ValueError`` if a folder is incomplete or is not the next increment of the index.
        """
        index = cls(**_read_increment_manifest(spark, first_folder)["settings"])
        for folder in (first_folder, *later_folders):
            index = index._followed_by(spark, folder)
        return index

    def _settings(self) -> dict:
        return {"width": self.width, "text": self.text, "shards": self.shards}

    def _next_number(self) -> int:
        return self.bundles.next_number if self.bundles else 0

    def _extent(self) -> dict:
        return {"batches": self.batches, "next_number": self._next_number()}

    def _rewritten(self, batches: int) -> list[int]:
        """Return the heights of the levels written by adding this many ``batches``. Merging stops at the highest."""
        total = self.batches + batches
        return [
            height
            for height in range((total ^ self.batches).bit_length())
            if total >> height & 1
        ]

    def _followed_by(self, spark: SparkSession, folder: str) -> Self:
        manifest = _read_increment_manifest(spark, folder)
        if (manifest["settings"], manifest["after"]) != (
            self._settings(),
            self._extent(),
        ):
            raise ValueError(f"{folder} is not the next addition to this index")
        new_bundles = Bundles.load(spark, f"{folder}/bundles")
        increment_df = spark.read.parquet(f"{folder}/suffixes")
        return self._grown(
            new_bundles, increment_df, manifest["batches"], manifest["last"]
        )

    def _grown(
        self, new_bundles: Bundles, increment_df: DataFrame, batches: int, last: bool
    ) -> Self:
        rewritten_heights = self._rewritten(batches)
        levels = {
            height: level
            for height, level in self.levels.items()
            if height > rewritten_heights[-1]
        }
        levels |= {
            height: increment_df.filter(col("height") == height).drop(
                "doubtful_windows"
            )
            for height in rewritten_heights
        }
        new_matches_df = increment_df.filter(col("height").isNull()).select(
            "bucket", *MATCH_DTYPE.names, "doubtful_windows"
        )
        return replace(
            self,
            batches=self.batches + batches,
            levels=None if last else levels,
            bundles=(
                self.bundles.followed_by(new_bundles) if self.bundles else new_bundles
            ),
            matches=(
                new_matches_df
                if self.matches is None
                else self.matches.union(new_matches_df)
            ),
        )

    def without_repeats(self, whole_characters: bool = False) -> DataFrame:
        """Return all indexed documents with repeats removed, in the format of :func:`remove_repeated_bytes`."""
        if self.bundles is None:
            raise ValueError("the index holds no documents")
        bundles, width = self.bundles, self.width

        def remove_repeats(bundle: Bundle, parcels: pa.Table) -> list[pa.Array]:
            data, offsets = _get_text_bytes(bundle)
            repeat_mask = build_repeat_mask(parcels, width, len(data))
            sizes = np.diff(offsets)
            if whole_characters:
                repeat_mask = _expand_to_utf8_boundaries(repeat_mask, data)
            spans, n_removed = mask_to_spans(repeat_mask, offsets)
            deduped_texts = to_binary_array(
                data[~repeat_mask], counts_to_offsets(sizes - n_removed)
            )
            return [deduped_texts, pa.array(sizes), pa.array(n_removed), spans]

        text_type = "string" if whole_characters else "binary"
        # Narrow down the match boundaries with long cores first, so few windows need to be compared individually.
        long_core_spec = WindowCoreSpec(width, width - width // 8, picked_suffixes)
        refined_df = checkpoint(
            recheck_uncertain_windows(
                bundles, self.matches, _get_text_bytes, long_core_spec
            )
        )
        all_matches_df = self.matches.union(refined_df).union(
            recheck_uncertain_windows(
                bundles, refined_df, _get_text_bytes, WindowCoreSpec(width, width)
            )
        )
        return bundles.rewrite(
            all_matches_df,
            remove_repeats,
            f"text {text_type}, n_bytes long, n_removed long, removed_spans {SPANS_SCHEMA}",
        )


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    text: str = "text",
    batches: int = BATCHES,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every sequence of ``width`` consecutive UTF-8 bytes that occurs more than once in ``docs``.

    All occurrences are removed, including the first, those within a single text and those that overlap. Matches never
    cross document boundaries. The result does not depend on the number of ``batches``.

    Returns every row, with ``text`` set to the remaining bytes. ``n_bytes``, ``n_removed`` and ``removed_spans``
    (0-based byte positions, end-exclusive) replace existing columns of the same name. A span may split a character,
    so ``text`` is binary; with ``whole_characters``, split characters are removed too and it stays a string.
    Null text is returned as empty. Duplicate rows count as repeats. Other columns pass through and may have any
    type. Empty input gives empty output. Each text is processed by a single task, regardless of its length.
    """
    return (
        SuffixIndex(width, text)
        .add(docs, batches, last=True)
        .without_repeats(whole_characters)
    )


def cut_repeated_passages(
    docs: DataFrame, width: int = WINDOW_BYTES, text: str = "text"
) -> DataFrame:
    """Remove the characters matched by :func:`remove_repeated_bytes`, returning only the original columns.

    Documents reduced to whitespace are dropped. Those with nothing removed are kept, and null text becomes empty.
    """
    positional_df = rename_by_position(docs)
    text_col = positional_df.columns[column_index(docs, text)]
    deduped_df = remove_repeated_bytes(
        positional_df, width, text_col, whole_characters=True
    )
    filtered_df = deduped_df.filter(
        (col("n_removed") == 0) | col(text_col).rlike(r"\S")
    )
    return filtered_df.select(*positional_df.columns).toDF(*docs.columns)
