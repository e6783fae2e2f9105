"""Exact-size uniform sampling that depends only on the seed and the data, not on row order or file layout."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    shiftright,
    xxhash64,
)

from topicloom.functions.numbers import total, integer_divide
from topicloom.functions.text import digest
from topicloom.operators.joins import broadcast_if_small, adaptive_skew_join
from topicloom.operators.numbering import number_rows, with_running_offset
from topicloom.session import get_shuffle_partitions
from topicloom.sources.workspace import materialize


def sample_pairs(
    headers: DataFrame, transcripts: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` header-transcript pairs matched on ``contact_id``, or all pairs if there are fewer.

    Avoids computing the full join or shuffling all transcript text. Each distinct pair is assigned an index range
    as long as its number of occurrences, ``sample_size`` indices are drawn using the seed, and only the text of
    the sampled pairs is fetched.
    """
    text_id = digest("transcript_masked").alias("text_id")
    pair_key = [*headers.columns, "text_id"]
    joined_counts = adaptive_skew_join(
        transcripts.groupBy("contact_id", text_id).agg(count("*").alias("texts")),
        headers.groupBy(*headers.columns).agg(count("*").alias("headers")),
        ["contact_id"],
    )
    pair_counts = materialize(
        joined_counts.select(*pair_key, (col("texts") * col("headers")).alias("pairs"))
    )
    sampled_keys = materialize(
        _sample_keys_by_weight(pair_counts, "pairs", pair_key, sample_size, seed)
    )
    lookup_keys = broadcast_if_small(sampled_keys, sample_size)
    candidates = transcripts.join(lookup_keys, "contact_id", "semi").select(
        "*", text_id
    )
    sampled_transcripts = candidates.join(
        lookup_keys, ["contact_id", "text_id"], "semi"
    ).distinct()
    return sampled_transcripts.join(lookup_keys, ["contact_id", "text_id"]).drop(
        "text_id"
    )


def _sample_keys_by_weight(
    df: DataFrame, weight_column: str, key: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample indices without replacement and return the ``key`` whose cumulative weight range contains each one."""
    total_weight = df.agg(total(weight_column)).first()[0]
    indices = pa.array(
        random.Random(seed).sample(range(total_weight), min(sample_size, total_weight)),
        pa.int64(),
    )
    start, index = col("start"), col("point")
    end = start + col(weight_column) - 1

    def get_bucket(position: Column) -> Column:
        """Return the range join bucket for a position. Each bucket holds about one sampled index."""
        return integer_divide(position, total_weight // sample_size + 1)

    bucketed_indices = df.sparkSession.createDataFrame(
        pa.table({"point": indices})
    ).withColumn("section", get_bucket(index))
    hashed = df.withColumn("_lot", xxhash64(*key))
    return (
        with_running_offset(
            hashed, "start", col(weight_column), _sample_key_prefix(df), ["_lot", *key]
        )
        .withColumn("section", explode(sequence(get_bucket(start), get_bucket(end))))
        .join(broadcast_if_small(bucketed_indices, sample_size), "section")
        .filter(index.between(start, end))
        .select(*key)
    )


def _sample_key_prefix(df: DataFrame) -> Column:
    """Return the leading bits of the ``_lot`` hash. The bit count scales with parallelism without affecting order."""
    return shiftright(
        "_lot", 64 - get_shuffle_partitions(df.sparkSession).bit_length() - 2
    )


def sample_strata(
    headers: DataFrame, strata: Sequence[str], one_in_n: int, seed: int
) -> DataFrame:
    """Sample ``1 / one_in_n`` of each stratum's distinct calls, rounded up, and number them by ``contact_id``."""
    sample_hash = xxhash64(lit(seed), *strata, "contact_id")
    calls = materialize(
        headers.select(*strata, "contact_id").distinct().withColumn("_lot", sample_hash)
    )
    stratum_sizes = calls.groupBy(*strata).agg(count("*").alias("stratum_calls"))
    ranked = with_running_offset(
        calls,
        "ahead",
        lit(1),
        _sample_key_prefix(calls),
        ["_lot", "contact_id"],
        strata,
    )
    sampled = adaptive_skew_join(ranked, stratum_sizes, strata).filter(
        col("ahead") * one_in_n < col("stratum_calls")
    )
    numbered = number_rows(
        sampled.select(*strata, "contact_id", "stratum_calls"),
        "draw_no",
        ["contact_id"],
        strata,
    )
    return numbered.select(*strata, "draw_no", "contact_id", "stratum_calls")
