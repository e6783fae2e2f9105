"""Single-pass approximate aggregations. Each task shuffles a fixed-size sketch instead of its distinct values."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    year,
)

from topicloom.functions.dates import calendar_date
from topicloom.operators.vocabulary import explode_mentions, filter_well_formed

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SKETCH_MERGE_BUCKETS = 512


def estimate_vocabulary_size(
    calls: DataFrame, categories: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Count mentions and estimate distinct topics and calls per level 1, with a null ``level1`` for the grand total.

    The default HyperLogLog size has a standard error below 1%.
    """
    distinct_cols = {"distinct_topics": "topic", "distinct_calls": "contact_id"}
    sketches = (
        hll_sketch_agg(column, log2_buckets).alias(name)
        for name, column in distinct_cols.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_cols
    )
    return (
        filter_well_formed(explode_mentions(calls, "contact_id"), categories)
        .groupBy("level1")
        .agg(count("*").alias("mentions"), *sketches)
        .rollup("level1")
        .agg(F.sum("mentions").alias("mentions"), *estimates)
    )


def find_heavy_hitter_topics(calls: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every topic with at least ``min_share`` of all mentions, and none with less than half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of all mentions. It is sized for an error
    below 1/4 of ``min_share``, and the cutoff is 3/4 of ``min_share``. Per-task sketches are merged in two stages.
    """
    num_counters = lit(ceil(16 / min_share))
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_topics = call_function(
        "approx_top_k_estimate", merged_sketch, lit(ceil(2 / min_share))
    )
    return (
        explode_mentions(calls)
        .dropna()
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("merger")
        .agg(
            count("*").alias("seen"),
            call_function("approx_top_k_accumulate", "topic", num_counters).alias(
                "sketch"
            ),
        )
        .groupBy(lit(True))
        .agg(F.sum("seen").alias("mentions"), top_topics.alias("leaders"))
        .select("mentions", inline("leaders").alias("topic", "estimated_mentions"))
        .filter(col("estimated_mentions") >= col("mentions") * (0.75 * min_share))
        .drop("mentions")
    )


def estimate_length_percentiles(
    transcripts: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate monthly transcript length percentiles with a relative rank error of at most 1/``accuracy``."""
    day = calendar_date()
    length = F.length("transcript_masked").cast("bigint")
    estimates = percentile_approx(length, list(PERCENTILES.values()), accuracy)
    return (
        transcripts.filter(col("transcript_masked").isNotNull())
        .groupBy((year(day) * 100 + month(day)).alias("data_month"))
        .agg(
            count("*").alias("transcripts"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
            F.max(length).alias("max_length"),
        )
    )
