"""Word-level language identification for texts that may contain code-switching.

A linear-chain CRF scores each word using hashed affixes, byte n-grams and lexicon entries, and learns transition
weights between languages. Training needs only monolingual documents: their words are split into runs and shuffled
into synthetic code-switched sequences. Shards are trained in parallel and their parameters averaged after each epoch
(McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    broadcast,
    col,
    desc,
    explode,
    lower,
    row_number,
    shiftrightunsigned,
    split,
    xxhash64,
)

from topicloom.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_true_runs,
)
from topicloom.llm.crf import forward_backward
from topicloom.llm.frames import checkpoint, with_struct_fields
from topicloom.llm.texts import (
    Words,
    read_uint64_windows,
    to_list_array,
    keep_low_bytes,
    iter_text_slices,
    split_words,
    hash_words,
)

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 300
LEXICON_WORDS = 1_000

_FEATURE_BITS = 17
_SHARDS, _PASSES = 4, 2
_MEAN_RUN = 20
_SEQUENCE_WORDS = 64
_STEP_WORDS = 4_096
_LEARNING_RATE = 0.1
_WORDS_PER_BATCH = 10_000
_SLICE_BYTES = 4_000_000

_LETTER = r"\p{L}"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_RESULT_SCHEMA = "struct<lang_pred: string, score: double, segments: array<struct<lang: string, start: long, end: long>>>"


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with parameters ``weights[language, feature]`` and ``transitions[previous, next]``.

    ``lexicon`` holds word hashes, and ``listings`` holds a hash of the set of languages in which each word is frequent.
    """

    languages: list[str]
    lexicon: np.ndarray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        columns = {
            "languages": pa.array(self.languages, pa.string()),
            "lexicon": self.lexicon.view(np.int64),
            "listings": self.listings.view(np.int64),
            "weights": self.weights.ravel(),
            "transitions": self.transitions.ravel(),
        }
        table = pa.table(
            {
                name: to_list_array(values, np.array([0, len(values)]))
                for name, values in columns.items()
            }
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        table = spark.read.parquet(path).toArrow()
        languages = table["languages"][0].as_py()
        lexicon, listings, weights, transitions = (
            column[0].values.to_numpy() for column in table.columns[1:]
        )
        n_langs = len(languages)
        parameters = weights.reshape(n_langs, 1 << _FEATURE_BITS), transitions.reshape(
            n_langs, n_langs
        )
        return cls(
            languages, lexicon.view(np.uint64), listings.view(np.uint64), *parameters
        )

    def features(
        self, words: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed feature ids for the selected words, and each feature's word position within ``indices``."""
        sizes = words.ends[indices] - words.starts[indices]
        offsets = counts_to_offsets(sizes)
        data = words.data[concat_ranges(words.starts[indices], sizes)]
        starts = offsets[:-1]
        ends = offsets[1:]
        windows = read_uint64_windows(data)
        word_idx = parent_indices(offsets)
        hashes = hash_words(Words(data, starts, ends, offsets))
        lexicon_idx = (
            pc.index_in(pa.array(hashes), pa.array(self.lexicon))
            .fill_null(len(self.lexicon))
            .to_numpy()
        )

        word_feats = [hashes, np.append(self.listings, np.uint64(0))[lexicon_idx]]
        for affix_len in (np.minimum(sizes, length) for length in (1, 2, 3, 4)):
            word_feats += [
                keep_low_bytes(windows[starts], affix_len),
                keep_low_bytes(windows[ends - affix_len], affix_len),
            ]
        remaining = ends[word_idx] - np.arange(len(data))
        byte_feats = [
            keep_low_bytes(windows[:-1], np.minimum(remaining, length))
            for length in (2, 4)
        ]
        salts = mix64(
            np.arange(1, len(word_feats) + len(byte_feats) + 1, dtype=np.uint64)
        )
        hashed = (
            np.concatenate(
                [values + salt for values, salt in zip(word_feats + byte_feats, salts)]
            )
            * GOLDEN_GAMMA
        )
        positions = np.concatenate(
            [np.arange(len(indices))] * len(word_feats) + [word_idx] * len(byte_feats)
        )
        return (hashed >> 64 - _FEATURE_BITS).view(np.int64), positions

    def scores(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the emission score for each word and language."""
        return np.stack(
            [np.bincount(positions, row[features]) for row in self.weights], axis=1
        ).astype(np.float32)

    def posteriors(self, words: Words) -> np.ndarray:
        """Return each word's language probabilities given its full text. Each distinct word is scored only once."""
        encoded = pc.dictionary_encode(pa.array(hash_words(words)))
        codes = encoded.indices.to_numpy()
        unique_idx = np.zeros(len(encoded.dictionary), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        batches = np.array_split(unique_idx, len(unique_idx) // _WORDS_PER_BATCH + 1)
        scores = np.concatenate(
            [self.scores(*self.features(words, batch)) for batch in batches]
        )
        return forward_backward(scores[codes], words.offsets, self.transitions)[0]


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return split_words(pc.utf8_lower(texts), _SEPARATORS)


def _training_sample(labelled: DataFrame, max_per_language: int) -> DataFrame:
    """Sample up to ``max_per_language`` full texts per language by lowest hash, prefiltering by hash before ranking."""
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    sample_key = shiftrightunsigned(xxhash64("id", "text"), 11) / 2.0**53
    # Small enough to broadcast: one row per language.
    lang_counts = broadcast(valid_docs.groupBy("lang").count())
    sampled = valid_docs.withColumn("draw", sample_key).join(lang_counts, "lang")
    sampled = sampled.filter(
        col("draw") * col("count") < 2 * max_per_language + 20
    ).select("lang", "text", "draw")
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return checkpoint(
        sampled.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= max_per_language)
    )


def _init_model(sample: DataFrame) -> LanguageModel:
    """Build a model with zero weights and a lexicon of each language's top words, tagged with their language sets."""
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    word = explode(split(lower("text"), r"[\x00-\x7F&&[^a-z]]")).alias("word")
    word_counts = (
        sample.select("lang", word)
        .filter(col("word") != "")
        .groupBy("lang", "word")
        .count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = word_counts.withColumn("place", rank).filter(
        col("place") <= LEXICON_WORDS
    )
    lexicon = (
        top_words.groupBy("word")
        .agg(bit_xor(xxhash64("lang")).alias("listing"))
        .toArrow()
    )
    weights = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32)
    transitions = np.eye(len(languages), dtype=np.float32) * np.float32(
        np.log(_MEAN_RUN)
    )
    hashes = hash_words(split_words(lexicon["word"]))
    listings = lexicon["listing"].to_numpy().view(np.uint64)
    return LanguageModel(languages, hashes, listings, weights, transitions)


def _simulate_code_switching(
    offsets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Split texts into random-length runs of words, shuffle the runs and return the reordered word indices."""
    boundaries = np.concatenate(
        [offsets, np.flatnonzero(rng.random(offsets[-1]) < 1 / _MEAN_RUN)]
    )
    starts, ends = find_true_runs(np.ones(offsets[-1], bool), boundaries)
    order = rng.permutation(len(starts))
    return concat_ranges(starts[order], (ends - starts)[order])


def _train_shard(model: LanguageModel, shard: pa.Table, seed: int) -> LanguageModel:
    """Train a copy of the model on one shard, maximizing the conditional log-likelihood with AdaGrad."""
    model = replace(
        model, weights=model.weights.copy(), transitions=model.transitions.copy()
    )
    words = _words(shard["text"])
    n_langs = len(model.languages)
    labels = pc.index_in(shard["lang"], pa.array(model.languages)).to_numpy()[
        parent_indices(words.offsets)
    ]
    order = _simulate_code_switching(words.offsets, np.random.default_rng(seed))
    parameters = model.weights, model.transitions
    accumulators = [np.ones_like(param) for param in parameters]
    for batch in np.array_split(order, len(order) // _STEP_WORDS + 1):
        features, positions = model.features(words, batch)
        seq_offsets = np.append(np.arange(0, len(batch), _SEQUENCE_WORDS), len(batch))
        probs, expected_counts = forward_backward(
            model.scores(features, positions), seq_offsets, model.transitions
        )
        one_hot, next_idx = np.eye(n_langs)[labels[batch]], np.flatnonzero(
            np.arange(len(batch)) % _SEQUENCE_WORDS
        )
        weight_grads = [
            np.bincount(features, error[positions], 1 << _FEATURE_BITS)
            for error in (one_hot - probs).T
        ]
        gradients = (
            np.stack(weight_grads),
            one_hot[next_idx - 1].T @ one_hot[next_idx] - expected_counts,
        )
        for param, accumulator, gradient in zip(parameters, accumulators, gradients):
            accumulator += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _train_averaged_epoch(
    model: LanguageModel, sample: DataFrame, seed: int
) -> LanguageModel:
    """Train on all shards in parallel for one epoch and average the resulting parameters."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        fitted = _train_shard(
            model, shard.sort_by([("lang", "ascending"), ("place", "ascending")]), seed
        )
        return pa.table(
            {
                "weights": [fitted.weights.tobytes()],
                "transitions": [fitted.transitions.tobytes()],
            }
        )

    def average_params(buffers: tuple[bytes, ...]) -> np.ndarray:
        return np.mean(
            [np.frombuffer(buf, np.float32) for buf in sorted(buffers)], 0
        ).reshape(len(model.languages), -1)

    shards = sample.withColumn("shard", col("place") % _SHARDS).groupBy("shard")
    weights, transitions = zip(
        *shards.applyInArrow(fit_shard, "weights binary, transitions binary").collect()
    )
    return replace(
        model, weights=average_params(weights), transitions=average_params(transitions)
    )


def fit_language_model(
    docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``documents_per_language`` full texts per language, sampled by hash from all rows.

    Rows with a null language or no letters are ignored, and duplicate rows count once. Ids only affect sampling.
    If there are no valid rows, the model has no languages. The model size is about 0.5 MB per language.
    """
    labelled = docs.select(
        doc_id, col(text).cast("string"), col(lang).cast("string")
    ).toDF("id", "text", "lang")
    sample = _training_sample(labelled, documents_per_language)
    model = _init_model(sample)
    for seed in range(_PASSES if model.languages else 0):
        model = _train_averaged_epoch(model, sample, seed)
    return model


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, _LETTER), bool(model.languages)
    )
    # Null out the other texts with take(), because Arrow's if_else corrupts sliced string arrays.
    words = _words(texts.take(pc.if_else(is_classifiable, np.arange(len(texts)), None)))
    langs = pa.array([UNDETERMINED, *model.languages])
    probs = model.posteriors(words) if len(words.starts) else np.zeros((0, 1))
    text_idx = parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    prob_sums = np.stack(
        [
            np.zeros(len(texts)),
            *(np.bincount(text_idx, column, len(texts)) for column in probs.T),
        ]
    )
    score = np.clip(prob_sums.max(axis=0) / np.maximum(word_counts, 1), 0, 1).round(6)

    labels = probs.argmax(axis=1) + 1
    starts, ends = find_true_runs(
        labels > 0, np.concatenate([words.offsets, np.flatnonzero(change_mask(labels))])
    )
    text_starts = words.offsets[text_idx[starts]]
    segment_fields = [
        langs.take(labels[starts]),
        starts - text_starts,
        ends - text_starts,
    ]
    segments = pa.StructArray.from_arrays(segment_fields, ["lang", "start", "end"])
    columns = [
        langs.take(prob_sums.argmax(axis=0)),
        score,
        to_list_array(segments, np.searchsorted(starts, words.offsets)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "segments"])


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns, computed per row from the full text without a shuffle.

    ``lang_pred`` is the language with the largest expected fraction of the words, and ``score`` is that fraction.
    Ties are broken alphabetically. ``segments`` lists the word spans ``(lang, start, end)`` that share the same most
    likely language. Words are split on any non-letter ASCII character.

    Null texts and texts without letters get ``und``, a score of 0 and no segments, as do all texts if the model has no
    languages. Duplicate rows get identical results, and empty input gives empty output. Existing columns with the same
    names are overwritten.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            yield _predict_languages(model, texts)

    return with_struct_fields(docs, text, predict_udf)
