"""Vectorised tokenisation and word hashing over batches of texts stored as flat byte arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.arrays import (
    GOLDEN_GAMMA,
    fingerprints,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_true_runs,
)

SLICE_BYTES = 2_000_000
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class RaggedArray(NamedTuple):
    """Variable-length sequences stored contiguously: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_slice_bounds(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose ``sizes`` sum to at most ``limit``. An oversized row gets its own slice."""
    offsets = counts_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterator[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts of ``batches`` in slices of about ``limit`` bytes to bound a task's working memory."""
    for texts in batches:
        for bounds in iter_slice_bounds(pc.binary_length(texts), limit):
            yield texts[bounds]


def to_ragged_bytes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert string or binary values to a ragged byte array, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bytes_not_in(data: np.ndarray, excluded: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are not in ``excluded``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte not in excluded for byte in range(256))),
        bool,
    )


def split_words_by_mask(texts: RaggedArray, word_mask: np.ndarray) -> Words:
    """Split each text into words: maximal runs of bytes where ``word_mask`` is true."""
    starts, ends = find_true_runs(word_mask, texts.offsets)
    return Words(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> Words:
    """Split each text into words: maximal runs of bytes other than ``separators``."""
    text_bytes = to_ragged_bytes(texts)
    return split_words_by_mask(text_bytes, bytes_not_in(text_bytes.values, separators))


def join_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Join the words of each text selected by ``keep_mask`` with single spaces."""
    offsets = counts_to_offsets(keep_mask)[words.offsets]
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask]
    needs_space = np.ones(len(starts), bool)
    needs_space[offsets[offsets > 0] - 1] = False
    sizes = ends - starts + needs_space
    joined = words.data[concat_ranges(starts, sizes)]
    byte_offsets = counts_to_offsets(sizes)
    joined[byte_offsets[1:][needs_space] - 1] = ord(" ")
    return to_binary_array(joined, byte_offsets[offsets]).cast(pa.string())


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at every offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def keep_low_bytes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keep the first ``counts`` bytes of integers read by :func:`read_uint64_windows`."""
    return values & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    windows = read_uint64_windows(words.data)
    sizes = words.ends - words.starts
    hashes = (
        mix64(keep_low_bytes(windows[words.starts], sizes))
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            ^ keep_low_bytes(
                windows[words.starts[pending] + offset], sizes[pending] - offset
            )
        )
        pending = pending[sizes[pending] > offset + 8]
    hashes[pending] = fingerprints(
        words.data, words.starts[pending], words.ends[pending]
    )[:, 0]
    return hashes
