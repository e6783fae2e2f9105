"""Find the exact set of repeated windows from shared anchors. Used by both word- and byte-level deduplication.

Each window of a text has an *anchor* that depends only on the window's content, so identical windows have the same
anchor at the same offset. Consecutive windows that select the same anchor occurrence form a *segment*, which therefore
contains no duplicate windows. Each segment is compared by fingerprint with one other segment with the same anchor:

* if there is no other segment, none of its windows is repeated;
* if the two are equal, both are full matches (``WHOLE``);
* if they differ, both are partial matches (``PARTLY``) and are rechecked with longer anchors.

The comparisons for an anchor form a tree, so if its segments are not all equal, each distinct segment has an
occurrence marked ``PARTLY``. No repeat is missed, regardless of comparison order. Each task can therefore deduplicate
its segments locally and forward one per anchor, which prevents data skew from very common passages.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import (
    change_mask,
    coverage_mask,
    fingerprints,
    parent_indices,
    find_true_runs,
)
from topicloom.llm.bundles import Bundle, Bundles
from topicloom.llm.parcels import (
    bucket_count,
    pack,
    parcel_schema,
    make_records,
    unpack,
)
from topicloom.llm.texts import RaggedArray, to_list_array

WHOLE, PARTLY = 1, 2

MATCH_DTYPE = np.dtype([("start", "i4"), ("windows", "i4"), ("verdict", "u1")])
MATCHES_SCHEMA = f"{parcel_schema(MATCH_DTYPE)}, doubtful_windows long"
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def build_segment_dtype(anchor_type: str) -> np.dtype:
    """Return the structured dtype for a segment whose anchor has the given NumPy type."""
    return np.dtype(
        [("anchor", anchor_type), ("print", "u8"), ("bundle", "i8"), *MATCH_DTYPE.descr]
    )


SEGMENT_DTYPE = build_segment_dtype("u8")


class WindowCoreSpec(NamedTuple):
    """A core of ``length`` units in each window of ``width``. If the core is shorter, ``pick`` selects it by content."""

    width: int
    length: int
    pick: Callable[[np.ndarray, int, int], np.ndarray] | None = None


def build_segments(
    bundle_id: int,
    units: RaggedArray,
    anchor_idx: np.ndarray,
    width: int,
    dtype: np.dtype,
) -> np.ndarray:
    """Build a bundle's segments from the anchor occurrence selected by each window (``anchor_idx``).

    The caller must populate the ``anchor`` field.
    """
    text_starts = units.offsets[:-1]
    start_limits = units.offsets[1:] - width + 1
    is_window_start = coverage_mask(
        text_starts, np.maximum(text_starts, start_limits), len(units.values)
    )
    starts, ends = find_true_runs(
        is_window_start,
        np.concatenate([np.flatnonzero(change_mask(anchor_idx)), text_starts]),
    )
    hashes = fingerprints(units.values, starts, ends + width - 1)[:, 0]
    return make_records(
        dtype,
        len(starts),
        print=hashes,
        bundle=bundle_id,
        start=starts,
        windows=ends - starts,
    )


def compare_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the match type (``WHOLE`` or ``PARTLY``) for each pair of segments with the same anchor."""
    return np.where(left == right, np.uint8(WHOLE), np.uint8(PARTLY))


def build_match_records(segments: np.ndarray, match_types: np.ndarray) -> np.ndarray:
    """Return the location and match type of each segment with a nonzero match type."""
    matched_idx = np.flatnonzero(match_types)
    locations = {
        name: segments[name][matched_idx] for name in ("bundle", "start", "windows")
    }
    return make_records(
        segments.dtype, len(matched_idx), verdict=match_types[matched_idx], **locations
    )


def deduplicate_by_anchor(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare each segment with the first segment that has the same anchor.

    Returns the index of the first segment per anchor, sorted by anchor, and the records of all matched segments.
    """
    order = np.argsort(segments["anchor"], kind="stable")
    group_starts = np.flatnonzero(change_mask(segments["anchor"][order]))
    hashes = segments["print"][order]
    match_types = compare_fingerprints(
        hashes,
        np.repeat(hashes[group_starts], np.diff(group_starts, append=len(order))),
    )
    match_types[group_starts] = 0
    match_types[group_starts] = np.bitwise_or.reduceat(match_types, group_starts)
    types_in_input_order = np.empty_like(match_types)
    types_in_input_order[order] = match_types
    return order[group_starts], build_match_records(segments, types_in_input_order)


def partition_by_anchor(
    segments: np.ndarray, anchor_hashes: np.ndarray, n_buckets: int
) -> pa.Table:
    """Hash-partition one segment per anchor into parcels, and spread local matches over arbitrary buckets."""
    unique_idx, matches = deduplicate_by_anchor(segments)
    salted_keys = matches["bundle"] + np.arange(len(matches)) // 1024
    bucket_ids = np.concatenate(
        [anchor_hashes[unique_idx], salted_keys.astype(np.uint64)]
    ) % np.uint64(n_buckets)
    return pack(np.concatenate([segments.take(unique_idx), matches]), bucket_ids)


def partition_matches_by_bundle(matches: np.ndarray) -> pa.Table:
    """Pack match records into parcels keyed by bundle, with schema ``MATCHES_SCHEMA``."""
    fields = {name: matches[name] for name in MATCH_DTYPE.names}
    parcels = pack(make_records(MATCH_DTYPE, len(matches), **fields), matches["bundle"])
    partial_matches = matches[matches["verdict"] & PARTLY > 0]
    parcel_idx = np.searchsorted(
        parcels["bucket"].to_numpy(), partial_matches["bundle"]
    )
    window_counts = np.bincount(
        parcel_idx, partial_matches["windows"], len(parcels)
    ).astype(np.int64)
    return parcels.append_column("doubtful_windows", pa.array(window_counts))


def match_anchors(parcels_df: DataFrame) -> DataFrame:
    """Group bucketed ``SEGMENT_DTYPE`` records by anchor and return their matches as ``MATCHES_SCHEMA`` rows."""

    def match_bucket(bucket: pa.Table) -> pa.Table:
        segments = unpack(bucket, SEGMENT_DTYPE)
        is_pending = segments["verdict"] == 0
        return partition_matches_by_bundle(
            np.concatenate(
                [
                    segments.compress(~is_pending),
                    deduplicate_by_anchor(segments.compress(is_pending))[1],
                ]
            )
        )

    return parcels_df.groupBy("bucket").applyInArrow(match_bucket, MATCHES_SCHEMA)


def recheck_uncertain_windows(
    bundles: Bundles,
    matches_df: DataFrame,
    get_units: Callable[[Bundle], RaggedArray],
    core_spec: WindowCoreSpec,
) -> DataFrame:
    """Rematch the partially matched windows in the checkpointed ``matches_df``, using their cores as anchors.

    If the core is the whole window, no partial matches remain. Half of a core's 128-bit fingerprint selects its bucket
    and the other half is compared within the bucket. Bucket size is bounded, so the false positive rate per window
    stays below 1 in 10**13 regardless of corpus size.
    """
    slack = core_spec.width - core_spec.length
    n_uncertain = matches_df.agg(F.sum("doubtful_windows")).first()[0] or 0
    n_buckets = bucket_count(matches_df.sparkSession, 2 * n_uncertain // (slack + 2))

    def emit_segments(bundle: Bundle, parcels: pa.Table) -> pa.Table:
        matches = unpack(parcels, MATCH_DTYPE)
        units = get_units(bundle).values
        matches = matches[matches["verdict"] & PARTLY > 0]
        is_uncertain = coverage_mask(
            matches["start"], matches["start"] + matches["windows"], len(units)
        )
        core_starts = (
            core_spec.pick(units, core_spec.width, core_spec.length)
            if slack
            else np.arange(len(units), dtype=np.uint32)
        )
        starts, ends = find_true_runs(
            is_uncertain,
            np.flatnonzero(change_mask(core_starts) & is_uncertain[: len(core_starts)]),
        )
        anchors = fingerprints(
            units, core_starts[starts], core_starts[starts] + core_spec.length
        )
        hashes = (
            fingerprints(units, starts, ends + core_spec.width - 1)[:, 0]
            if slack
            else 0
        )
        locations = {"bundle": bundle.number, "start": starts, "windows": ends - starts}
        segments = make_records(
            SEGMENT_DTYPE, len(starts), anchor=anchors[:, 0], print=hashes, **locations
        )
        return partition_by_anchor(segments, anchors[:, 1], n_buckets)

    return match_anchors(
        bundles.revisit(matches_df, emit_segments, parcel_schema(SEGMENT_DTYPE))
    )


def build_repeat_mask(parcels: pa.Table, width: int, size: int) -> np.ndarray:
    """Return a mask marking which of a bundle's ``size`` words or bytes are covered by a repeated window."""
    matches = unpack(parcels, MATCH_DTYPE)
    matches = matches[matches["verdict"] & WHOLE > 0]
    return coverage_mask(
        matches["start"], matches["start"] + matches["windows"] + (width - 1), size
    )


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return each text's maximal masked runs (``SPANS_SCHEMA``, relative to the text start) and their total length."""
    starts, ends = find_true_runs(mask, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_idx = parent_indices(span_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    return to_list_array(spans, span_offsets), np.bincount(
        text_idx, ends - starts, len(offsets) - 1
    ).astype(np.int64)
