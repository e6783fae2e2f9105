"""Shared executor-side NumPy helpers for hashing and for ragged arrays stored as values plus offsets."""

import numpy as np
import xxhash

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_FINGERPRINTS_PER_BATCH = 65_536


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive 64-bit ``values``."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + len(hashes)]
    return mix64(hashes)


def fingerprints(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the 128-bit hash of each ``values[start:end]`` as two unsigned 64-bit columns."""
    buffer = values.tobytes()
    byte_bounds = np.stack([starts, ends]).astype(np.int64) * values.itemsize
    digests = bytearray()
    for batch_start in range(0, len(starts), _FINGERPRINTS_PER_BATCH):
        slices = map(
            slice,
            *byte_bounds[
                :, batch_start : batch_start + _FINGERPRINTS_PER_BATCH
            ].tolist(),
        )
        digests += b"".join(
            map(xxhash.xxh3_128_digest, map(buffer.__getitem__, slices))
        )
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a length-``size`` mask of positions in any ``[start, end)`` span. Spans may overlap and be unsorted."""
    boundaries = np.concatenate([[0], starts, ends]).astype(np.int64)
    deltas = np.repeat([0, 1, -1], [1, len(starts), len(ends)])
    order = np.argsort(boundaries, kind="stable")
    return np.repeat(
        np.cumsum(deltas[order]) > 0, np.diff(boundaries[order], append=size)
    )


def find_true_runs(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, splitting runs at ``split_points``."""
    is_boundary = np.append(change_mask(mask), True)
    is_boundary[split_points] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )
