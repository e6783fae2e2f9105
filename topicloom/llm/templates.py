"""Normalise texts into templates: lowercase tokens with numbers, names and units replaced by typed slots.

"Alice buys 3.5 kg of rice" and "Omar Haddad buys twelve pounds of rice" both become
``NAME buys NUMBER UNIT of rice``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from topicloom.llm.texts import (
    RaggedArray,
    Words,
    to_binary_array,
    to_ragged_bytes,
    bytes_not_in,
    hash_words,
    split_words_by_mask,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, in ascending order.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, money and proportion, one category per line. Plurals in -s also match.
UNITS = """
mm cm km meter metre centimeter centimetre kilometer kilometre inch inches foot feet yard mile
mg kg gram kilogram ton tonne ounce oz pound lb
ml liter litre milliliter millilitre cup pint quart gallon
second minute hour day week month year
cent dollar euro yen rupee peso
percent degree
""".split()

# Words that often start English sentences and questions, and so are capitalised without being names.
SENTENCE_STARTERS = """
a an the this that these those each every all some there it he she they we you i his her their its
if when after before then and but so in on at for of to with by from
what which who where why how is are was were do does did can will find compute calculate
""".split()

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64) + GOLDEN_GAMMA)


class Tokens(NamedTuple):
    """Tokenized texts: match keys (``symbols``), token types (``kinds``) and hashes of the underlying ``values``."""

    symbols: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def _tokenize(texts: RaggedArray) -> Words:
    """Split on ASCII non-alphanumerics and on the punctuation in U+0080-U+00BF and U+2000-U+20FF."""
    data = texts.values
    is_token_byte = bytes_not_in(data, _SEPARATORS).copy()
    latin1_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero(data == 0xE2)
    general_punct = general_punct[data[general_punct + 1] <= 0x83]
    is_token_byte[
        np.concatenate(
            [
                latin1_punct,
                latin1_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = False
    return split_words_by_mask(texts, is_token_byte)


def _classify_tokens(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the type of each distinct token and the hash of its lowercase form."""
    lowercase = pc.utf8_lower(vocabulary)
    first_chars = pc.utf8_slice_codeunits(vocabulary, 0, 1)
    conditions = (
        pc.or_(
            pc.utf8_is_digit(first_chars), pc.is_in(lowercase, pa.array(NUMBER_WORDS))
        ),
        pc.is_in(lowercase, pa.array(UNITS + [f"{unit}s" for unit in UNITS])),
        pc.and_not(
            pc.utf8_is_upper(first_chars),
            pc.is_in(lowercase, pa.array(SENTENCE_STARTERS)),
        ),
    )
    kinds = np.select(
        [condition.to_numpy(zero_copy_only=False) for condition in conditions],
        [NUMBER, UNIT, NAME],
        WORD,
    )
    data, offsets = to_ragged_bytes(lowercase)
    return kinds.astype(np.int8), hash_words(
        Words(data, offsets[:-1], offsets[1:], offsets)
    )


def canonicalise(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal tokens (ignoring case and punctuation) and the template tokens of each text.

    In a template, adjacent slots of the same type are merged, such as the parts of a full name or of ``1,000.5``.
    """
    words = _tokenize(to_ragged_bytes(texts))
    encoded = pc.dictionary_encode(pa.array(hash_words(words)))
    vocab_ids = encoded.indices.to_numpy()
    unique_idx = np.zeros(len(encoded.dictionary), np.int64)
    unique_idx[vocab_ids] = np.arange(len(vocab_ids))
    sizes = words.ends[unique_idx] - words.starts[unique_idx]
    vocabulary = to_binary_array(
        words.data[concat_ranges(words.starts[unique_idx], sizes)],
        counts_to_offsets(sizes),
    )
    kinds, values = (
        column[vocab_ids] for column in _classify_tokens(vocabulary.cast(pa.string()))
    )

    is_boundary = np.append(change_mask(kinds) | (kinds == WORD), True)
    is_boundary[words.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1])
    symbols = np.where(
        kinds[starts] == WORD, values[starts], _PLACEHOLDERS[kinds[starts]]
    )
    template = Tokens(
        symbols,
        kinds[starts],
        np.add.reduceat(values, starts),
        np.searchsorted(starts, words.offsets),
    )
    return Tokens(values, np.zeros_like(kinds), values, words.offsets), template


def get_slot_values(tokens: Tokens, starts: np.ndarray, width: int) -> RaggedArray:
    """Return the hashed slot values of each window, in order."""
    positions = concat_ranges(starts, np.full(len(starts), width))
    is_slot = tokens.kinds[positions] != WORD
    window_idx = parent_indices(np.arange(len(starts) + 1) * width)[is_slot]
    return RaggedArray(
        tokens.values[positions[is_slot]],
        counts_to_offsets(np.bincount(window_idx, minlength=len(starts))),
    )
