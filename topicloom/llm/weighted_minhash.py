"""Weighted MinHash signatures of TF-IDF weighted word shingles, using improved consistent weighted sampling.

A shingle that occurs ``tf`` times in a text, and in ``df`` of the corpus's ``n`` distinct texts, has weight
``tf * (1 + ln((1 + n) / (1 + df)))``. Two texts draw the same sample with a probability equal to their weighted
Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights (Ioffe, "Improved Consistent
Sampling, Weighted Minhash and L1 Sketching", 2010).

Near duplicates lower the IDF of the shingles they share, while their edits stay rare. Without a correction, their
similarity would fall as their number grows. The mean weight of the shingles in which two texts differ is therefore
capped at the mean weight of those they share. Where this cap applies the IDF cancels out, so each text is sampled
under both weightings: TF-IDF and ``tf`` alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from topicloom.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    window_hashes,
)
from topicloom.llm.bundles import Bundle, Bundles
from topicloom.llm.frames import checkpoint
from topicloom.llm.parcels import (
    bucket_count,
    pack,
    parcel_schema,
    make_records,
    unpack,
)
from topicloom.llm.texts import (
    RaggedArray,
    to_binary_array,
    to_list_array,
    split_words,
    hash_words,
)

# Floating-point tolerance, so that a similarity exactly at the threshold passes.
TOLERANCE = 1e-9

# A shingle's counter key is its bucket plus 40 hash bits. Bucket size is bounded, so fewer than one shingle in a
# million has a key collision, regardless of corpus size.
_COUNTER_BITS = 40
_SHINGLE_COUNT_DTYPE = np.dtype(
    [("low", "u4"), ("high", "u1"), ("texts", "u4"), ("bundle", "i8")]
)
_IDF_DTYPE = np.dtype([("counter", "u8"), ("idf", "f4")])
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and LSH banding settings for near-duplicate detection.

    Each of a text's two signatures has ``bands`` bands. A pair with similarity ``s`` shares a band with probability at
    least ``1 - (1 - s**rows) ** bands``: 0.9996 at the defaults.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
            or self.seed < 0
        ):
            raise ValueError(f"not a usable setting: {self}")


def hash_shingles(texts: pa.Array | pa.ChunkedArray, width: int) -> RaggedArray:
    """Hash every window of ``width`` consecutive lower-cased words. A shorter non-empty text yields one shingle."""
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = counts_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(words)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    return RaggedArray(
        window_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ],
        counts_to_offsets(shingle_counts),
    )


def draw_consistent_samples(
    shingles: RaggedArray, weights: np.ndarray, n_samples: int, seed: int = 0
) -> np.ndarray:
    """Draw ``n_samples`` from each non-empty weighted set. A sample hashes a shingle with its quantised weight."""
    signatures = np.zeros((len(shingles.offsets) - 1, n_samples), np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    indices = np.arange(len(weights), dtype=np.uint64)
    for sample_idx, salt in enumerate(
        mix64(np.arange(n_samples, dtype=np.uint64) + np.uint64(seed * n_samples + 1))
    ):
        hashes = mix64(shingles.values ^ salt)
        uniform = (
            hashes.view(np.uint16).reshape(-1, 4).T.astype(np.float32, order="C") + 0.5
        ) / 65_536
        step_size, scale = -np.log(uniform[:2] * uniform[2:])
        shift = (hashes * GOLDEN_GAMMA >> 48).astype(np.float32) / 65_536
        step = np.floor(log_weights / step_size + shift)
        cost = scale * np.exp(step_size * (shift - step - 1))
        # Positive floats sort like their bit patterns, so one reduction gives both the minimum cost and its index.
        sort_keys = cost.view(np.uint32).astype(np.uint64) << 32 | indices
        argmin = np.minimum.reduceat(sort_keys, shingles.offsets[:-1]).astype(np.uint32)
        signatures[:, sample_idx] = mix64(
            hashes[argmin] + step[argmin].astype(np.int64).view(np.uint64)
        )
    return signatures


def _compute_idf(doc_freq: np.ndarray | int, n_texts: int) -> np.ndarray:
    return (1 + np.log((1 + n_texts) / (1 + doc_freq))).astype(np.float32)


def _compute_counter_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    return (shingles >> _COUNTER_BITS) % np.uint64(
        n_buckets
    ) << _COUNTER_BITS | shingles & (1 << _COUNTER_BITS) - 1


def _shingle_distinct_texts(
    bundle: Bundle, side_input: pa.Table, width: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the IDs and shingles of the rows not listed in the ``copy`` column of ``side_input``."""
    rows = np.setdiff1d(
        np.arange(len(bundle.texts)),
        side_input["copy"].drop_null().to_numpy() - bundle.number,
    )
    return bundle.number + rows, hash_shingles(bundle.texts.take(rows), width)


def _compute_shared_shingle_idf(
    bundles: Bundles, duplicates: DataFrame, n_texts: int, width: int, n_buckets: int
) -> DataFrame:
    """Compute the IDF of shingles that occur in more than one text, keyed by the bundles that contain them."""

    def count_shingles(bundle: Bundle, side_input: pa.Table) -> pa.Table:
        _, shingles = _shingle_distinct_texts(bundle, side_input, width)
        keys = _compute_counter_keys(shingles.values, n_buckets)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        keys = keys[
            change_mask(keys) | change_mask(parent_indices(shingles.offsets)[order])
        ]
        run_starts = np.flatnonzero(change_mask(keys))
        unique_keys = keys[run_starts]
        doc_freq = np.diff(run_starts, append=len(keys))
        records = make_records(
            _SHINGLE_COUNT_DTYPE,
            len(unique_keys),
            low=unique_keys,
            high=unique_keys >> 32,
            texts=doc_freq,
            bundle=bundle.number,
        )
        return pack(records, unique_keys >> _COUNTER_BITS)

    def compute_bucket_idf(bucket: pa.Table) -> pa.Table:
        records = unpack(bucket, _SHINGLE_COUNT_DTYPE)
        keys = (
            records["high"].astype(np.uint64) << 32
            | records["low"]
            | bucket["bucket"][0].as_py() << _COUNTER_BITS
        )
        key_codes = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
        doc_freq = np.bincount(key_codes, records["texts"])[key_codes]
        shared = np.flatnonzero(doc_freq > 1)
        idf_records = make_records(
            _IDF_DTYPE,
            len(shared),
            counter=keys[shared],
            idf=_compute_idf(doc_freq[shared], n_texts),
        )
        return pack(idf_records, records["bundle"][shared])

    partial_counts = bundles.revisit(
        duplicates, count_shingles, parcel_schema(_SHINGLE_COUNT_DTYPE)
    )
    return checkpoint(
        partial_counts.groupBy("bucket").applyInArrow(
            compute_bucket_idf, parcel_schema(_IDF_DTYPE)
        )
    )


def _build_profile_columns(
    shingles: RaggedArray, idf: np.ndarray, is_shared: np.ndarray, config: MinHashConfig
) -> dict[str, pa.Array]:
    """Build the columns holding each text's LSH bands, shared shingles and their IDF weights.

    Each occurrence of a shingle in a text is a separate element, so the minimum of two TF-IDF weights equals
    the weight of the common elements.
    """
    text_idx = parent_indices(shingles.offsets)
    order = np.lexsort((shingles.values, text_idx))
    values = shingles.values[order]
    idf = idf[order]
    is_shared = is_shared[order]
    run_starts = np.flatnonzero(change_mask(values) | change_mask(text_idx))
    tf = np.diff(run_starts, append=len(values))
    distinct = RaggedArray(
        values[run_starts], np.searchsorted(run_starts, shingles.offsets)
    )
    tfidf_samples = draw_consistent_samples(
        distinct, tf * idf[run_starts], config.bands * config.rows, config.seed
    )
    samples = np.hstack(
        [
            tfidf_samples,
            draw_consistent_samples(
                distinct, tf, config.bands * config.rows, config.seed + 1
            ),
        ]
    )
    bands = samples.reshape(-1, config.rows).sum(axis=1, dtype=np.uint64).view(np.int64)
    elements = (
        values + concat_ranges(np.zeros_like(tf), tf).astype(np.uint64) * GOLDEN_GAMMA
    )
    offsets = counts_to_offsets(is_shared)[shingles.offsets]
    return {
        "bands": to_list_array(bands, np.arange(len(samples) + 1) * 2 * config.bands),
        "elements": to_binary_array(elements[is_shared], offsets),
        "weights": to_binary_array(idf[is_shared], offsets),
    }


def build_weighted_profiles(
    bundles: Bundles, duplicates: DataFrame, n_texts: int, config: MinHashConfig
) -> DataFrame:
    """Build and checkpoint one profile row per distinct text that could have a near duplicate.

    ``duplicates`` lists the rows to skip, as ``(bucket, copy)``. A profile has the text's ID ``node``, its ``total``
    weight, its ``length`` in shingles, its ``bands``, its shared ``elements`` and their ``weights``, and ``share``: the
    fraction of its weight or length that also occurs in other texts, whichever is greater. ``share`` is an upper bound
    on a text's similarity to any other, so texts below the threshold need no signature.
    """
    n_buckets = bucket_count(
        duplicates.sparkSession, bundles.n_bytes // _BYTES_PER_WORD
    )
    shared_idf = _compute_shared_shingle_idf(
        bundles, duplicates, n_texts, config.shingle_words, n_buckets
    )

    def build_bundle_profiles(bundle: Bundle, side_input: pa.Table) -> pa.Table:
        nodes, shingles = _shingle_distinct_texts(
            bundle, side_input, config.shingle_words
        )
        idf_records = unpack(side_input, _IDF_DTYPE)
        idf_idx = pc.index_in(
            pa.array(_compute_counter_keys(shingles.values, n_buckets)),
            pa.array(idf_records["counter"].copy()),
        )
        idf_idx = idf_idx.fill_null(len(idf_records)).to_numpy()
        idf = np.append(idf_records["idf"], _compute_idf(1, n_texts))[idf_idx]
        is_shared = idf_idx < len(idf_records)

        text_idx = parent_indices(shingles.offsets)
        length = np.diff(shingles.offsets)
        total_weight = np.bincount(text_idx, idf, len(nodes)).astype(np.float64)
        shared_fraction = np.bincount(
            text_idx, idf * is_shared, len(nodes)
        ) / np.maximum(total_weight, 1)
        shared_fraction = np.maximum(
            shared_fraction,
            np.bincount(text_idx, is_shared, len(nodes)) / np.maximum(length, 1),
        )
        is_candidate = shared_fraction >= config.threshold - TOLERANCE
        shingle_mask = is_candidate[text_idx]
        candidate_shingles = RaggedArray(
            shingles.values[shingle_mask], counts_to_offsets(length[is_candidate])
        )
        profile = _build_profile_columns(
            candidate_shingles, idf[shingle_mask], is_shared[shingle_mask], config
        )
        stats = {
            "total": total_weight[is_candidate],
            "length": length[is_candidate],
            "share": shared_fraction[is_candidate],
        }
        return pa.table({"node": nodes[is_candidate], **stats, **profile})

    schema = "node long, total double, length long, share double, bands array<long>, elements binary, weights binary"
    return checkpoint(
        bundles.revisit(
            shared_idf.unionByName(duplicates, allowMissingColumns=True),
            build_bundle_profiles,
            schema,
        )
    )
