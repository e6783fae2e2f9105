"""Distributed byte-pair encoding (BPE) using a tree merge, and decoding.

A long text is recursively bisected into short chunks, ignoring word boundaries because the text may have none.
The chunks are encoded in separate tasks, then adjacent chunks are merged pairwise up the same tree. Tokens near a
split point may be wrong, so a window around it is re-encoded and doubled until it matches both sides. Overlapping
encodings can be spliced because a token sequence is a valid encoding if and only if each adjacent pair is (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023).

The tokenizer file defines normalisation and merge rules, and the ``tokenizers`` library applies them to the chunks.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    first,
    length,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from topicloom.llm.arrays import counts_to_offsets
from topicloom.llm.frames import CARRIED_COLUMN, checkpoint, with_computed_columns
from topicloom.llm.texts import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    iter_slice_bounds,
    iter_text_slices,
)
from topicloom.session import get_shuffle_partitions

LEAF_CHARACTERS = 32_768

_MIN_MATCHING_TOKENS = 16
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_BATCH = 2_000
_TOKENS_PER_BATCH = 1_000_000


class EncodedChunk(NamedTuple):
    """A text chunk and its token ids when encoded independently."""

    text: str
    ids: np.ndarray


def _find_split_point(text: str, pos: int) -> int:
    """Return the first index at or after ``pos`` that does not split a combining character sequence.

    Normalisation can reorder combining marks over any distance, so they must stay together.
    """
    while 0 < pos < len(text) and unicodedata.category(text[pos]).startswith("M"):
        pos += 1
    return pos


def bisect_text(text: str, leaf_characters: int) -> list[str]:
    """Recursively bisect ``text`` until each chunk fits in ``leaf_characters`` or has no safe split point."""
    middle = _find_split_point(text, len(text) // 2)
    if len(text) <= leaf_characters or middle == len(text):
        return [text]
    return bisect_text(text[:middle], leaf_characters) + bisect_text(
        text[middle:], leaf_characters
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_length] != right[:min_length], True)))


def _align_overlap(
    chunk_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int]:
    """Align a left chunk with a window using ``overlap_ids``, the encoding of their shared text.

    Returns the length of the common suffix of ``chunk_ids`` and ``overlap_ids``, and how many of those tokens also
    match the window.
    """
    suffix_length = _common_prefix_length(chunk_ids[::-1], overlap_ids[::-1])
    return suffix_length, _common_prefix_length(overlap_ids, window_ids) - (
        len(overlap_ids) - suffix_length
    )


def join(
    left: EncodedChunk,
    right: EncodedChunk,
    encode: Callable[[str], np.ndarray],
    margin: int,
) -> EncodedChunk:
    """Concatenate two chunks, re-encoding a window around their boundary.

    The window doubles until, on each side, it matches ``margin`` tokens or covers the entire chunk.
    """
    radius = 8 * margin
    while True:
        tail_text = left.text[
            _find_split_point(left.text, max(len(left.text) - radius, 0)) :
        ]
        head_text = right.text[: _find_split_point(right.text, radius)]
        tail = encode(tail_text)
        head = encode(head_text)
        window = encode(tail_text + head_text)
        left_overlap, left_matches = _align_overlap(left.ids, tail, window)
        right_overlap, right_matches = _align_overlap(
            right.ids[::-1], head[::-1], window[::-1]
        )
        if (left_matches >= margin or tail_text == left.text) and (
            right_matches >= margin or head_text == right.text
        ):
            boundary_ids = window[
                len(tail) - left_overlap : len(window) - (len(head) - right_overlap)
            ]
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - left_overlap],
                    boundary_ids,
                    right.ids[right_overlap:],
                ]
            )
            return EncodedChunk(left.text + right.text, ids)
        radius *= 2


def merge_chunks(
    chunks: Sequence[EncodedChunk], encode: Callable[[str], np.ndarray], margin: int
) -> EncodedChunk:
    """Merge consecutive chunks pairwise in a balanced binary tree."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_chunks(chunks[:middle], encode, margin)
    right = merge_chunks(chunks[middle:], encode, margin)
    return join(left, right, encode, margin)


class Codec:
    """Per-task tokenizer wrapper. Caches encodings by word if the tokenizer treats whitespace only as a separator."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._tokens = pa.array(list(vocabulary))
        self._ids = pa.array(list(vocabulary.values()), pa.int32())
        per_word_ids = np.concatenate([self.encode(word) for word in "abc"])
        self._by_word = np.array_equal(
            self.encode(" a b\t\n\x0b\x0c\r c "), per_word_ids
        )
        # Widen the margin so that a special token split across chunks cannot produce a false match.
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = _MIN_MATCHING_TOKENS + max(
            (len(token.content.encode()) for token in special_tokens), default=0
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text as token ids."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        if not self._by_word:
            return pa.array(map(self.encode, texts.to_pylist()), pa.list_(pa.int32()))
        words = pc.ascii_split_whitespace(texts)
        indexed = words.flatten().dictionary_encode()
        ids = to_ragged_bytes(
            pa.array(
                self._packed_ids(indexed.dictionary.to_pylist()), pa.binary()
            ).take(indexed.indices)
        )
        return to_list_array(
            ids.values.view(np.int32), ids.offsets[words.offsets.to_numpy()] // 4
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        indices = pc.index_in(id_lists.flatten(), self._ids)
        bounds = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        offsets = counts_to_offsets(indices.is_valid().to_numpy(zero_copy_only=False))[
            bounds
        ]
        indices = indices.drop_null()
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                to_list_array(self._tokens.take(indices), offsets), " "
            )
        valid_lists = to_list_array(self._ids.take(indices), offsets).to_pylist()
        return pa.array(
            [
                self._tokenizer.decode(ids, skip_special_tokens=False)
                for ids in valid_lists
            ],
            pa.string(),
        )

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_BATCH):
            indices = cache_misses[start : start + _WORDS_PER_BATCH]
            uncached_words = [words[i] for i in indices]
            encoding = self._tokenizer.encode(
                uncached_words, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(uncached_words)
            )
            encoded = to_binary_array(
                np.array(encoding.ids, np.int32), counts_to_offsets(token_counts)
            ).to_pylist()
            for i, ids in zip(indices, encoded):
                packed[i] = ids
            if len(self._known) < _WORD_CACHE_SIZE:
                self._known.update(zip(uncached_words, encoded))
        return packed


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Read the tokenizer file on the driver and broadcast it. Its size does not grow with the data."""
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


def _encode_leaves(codec: Codec, texts: pa.Array) -> Iterator[pa.Array]:
    return map(codec.encode_all, iter_text_slices([texts]))


def _merge_leaves(codec: Codec, trees: pa.Array) -> Iterator[pa.Array]:
    for leaves in trees:
        chunks = [
            EncodedChunk(leaf["piece"].as_py(), leaf["ids"].values.to_numpy())
            for leaf in leaves
        ]
        ids = merge_chunks(chunks, codec.encode, codec.margin).ids
        yield to_list_array(ids, np.array([0, len(ids)]))


def _tokens(
    column: str,
    encode: Callable[[Codec, pa.Array], Iterator[pa.Array]],
    tokenizer_bc: Broadcast,
    decode: bool,
) -> Column:
    """Apply ``encode`` to ``column``, returning ``ids`` and optionally ``decoded`` from a single Python worker."""

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for batch in batches:
            codec = codec or Codec(tokenizer_bc.value)
            for ids in encode(codec, batch):
                decoded = (
                    codec.decode_all(ids) if decode else pa.nulls(len(ids), pa.string())
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return tokenize(column).alias("tokens")


def _encode_as_trees(
    long_texts: DataFrame, tokenizer_bc: Broadcast, leaf_characters: int, decode: bool
) -> DataFrame:
    """Split long texts into chunks, repartition and encode them, then group by text and merge the encodings."""

    @arrow_udf("array<string>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                [bisect_text(text, leaf_characters) for text in texts.to_pylist()],
                pa.list_(pa.string()),
            )

    chunked = checkpoint(
        long_texts.select(
            CARRIED_COLUMN,
            split_texts("text").alias("pieces"),
            monotonically_increasing_id(),
        )
    )
    leaves = (
        chunked.toDF(CARRIED_COLUMN, "pieces", "number")
        .select("number", CARRIED_COLUMN, posexplode("pieces").alias("place", "piece"))
        .withColumn(CARRIED_COLUMN, when(col("place") == 0, col(CARRIED_COLUMN)))
        .repartition(get_shuffle_partitions(long_texts.sparkSession), "number", "place")
        .withColumn(
            "ids", _tokens("piece", _encode_leaves, tokenizer_bc, decode=False)["ids"]
        )
    )
    sorted_leaves = sort_array(collect_list(struct("place", "piece", "ids"))).alias(
        "leaves"
    )
    trees = leaves.groupBy("number").agg(
        first(CARRIED_COLUMN, ignorenulls=True).alias(CARRIED_COLUMN), sorted_leaves
    )
    return trees.select(
        CARRIED_COLUMN, _tokens("leaves", _merge_leaves, tokenizer_bc, decode)
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    leaf_characters: int = LEAF_CHARACTERS,
    decode: bool = False,
) -> DataFrame:
    """Add an ``ids`` column by encoding each full text with the BPE tokenizer in the JSON file ``tokenizer_file``.

    Special tokens in the text are recognised, but none are added, and there is no truncation or padding. Texts of up
    to ``leaf_characters`` are encoded as one chunk without a shuffle; the setting only affects performance. If
    ``decode`` is true, the same pass also adds the ``decoded`` column described in :func:`decode_ids`.

    Null or empty text yields an empty array. Duplicate rows are preserved, empty input yields empty output, and new
    columns replace existing columns of the same name. Other columns pass through unchanged.
    """
    if leaf_characters < 1:
        raise ValueError("leaf_characters must be positive")
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_file)

    def compute(input_df: DataFrame) -> DataFrame:
        filled_df = input_df.fillna("", "text")
        is_long = length("text") > leaf_characters
        short_df = filled_df.filter(~is_long).select(
            CARRIED_COLUMN, _tokens("text", _encode_leaves, tokenizer_bc, decode)
        )
        encoded_df = short_df.union(
            _encode_as_trees(
                filled_df.filter(is_long), tokenizer_bc, leaf_characters, decode
            )
        )
        return encoded_df.select(CARRIED_COLUMN, "tokens.*" if decode else "tokens.ids")

    return with_computed_columns(docs, compute, text=text)


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``decoded`` column, replacing any column of that name.

    If the tokenizer has no decoder, tokens are joined with a single space. Null and unknown ids are skipped, and a
    null or empty array yields an empty string.
    """
    tokenizer_bc = _broadcast_tokenizer(df, tokenizer_file)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for batch in batches:
            codec = codec or Codec(tokenizer_bc.value)
            for row_slice in iter_slice_bounds(
                pc.list_value_length(batch), _TOKENS_PER_BATCH
            ):
                yield codec.decode_all(batch[row_slice])

    return df.withColumn("decoded", decode_batches(ids))
