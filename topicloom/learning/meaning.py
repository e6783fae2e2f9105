"""Group topics by the content of their call transcripts rather than by their wording.

A topic's profile in a language weights each term by how much more frequent it is in the topic's calls than in all
calls. Synonymous topics are assigned to similar calls, so the calls of a rare topic match the profile of a frequent
synonym even if the two topic strings share no words.

Terms are not comparable across languages. Languages are linked only by topics that the model assigns to calls in
more than one language, such as an English topic for a Spanish call. Without one, groups stay separate by language.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    ln,
    pmod,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from topicloom.functions.arrays import distinct_values_with_rollup
from topicloom.functions.text import terms
from topicloom.functions.topics import top_topic_by, level
from topicloom.learning.profile_arrays import (
    ROUNDING_TOLERANCE,
    find_best_anchors,
    tally_terms,
)
from topicloom.operators.components import with_component
from topicloom.operators.joins import (
    broadcast_if_small,
    adaptive_skew_join,
    with_group_totals,
)
from topicloom.operators.ranking import get_first_row_per_key
from topicloom.operators.vocabulary import explode_mentions, select_eligible_topics
from topicloom.sources.workspace import materialize, materialize_as_parquet

MIN_SIMILARITY = 0.8
# Within a tile, a topic is first scored against this many of the best-supported anchors for each of its terms.
# That gives a lower bound on its best similarity, which is used to prune the remaining anchors.
INITIAL_ANCHORS = 20
# Uncertainty of a similarity based on a single call. Each additional call multiplies it by this factor.
UNCERTAINTY_PER_CALL = 0.25
# Approximate number of terms per tile when comparing the profiles of one language and level-1 category.
TERMS_PER_TILE = 500_000

_LIST_KEYS = ["lang", "level1"]
_PARTIAL_COUNTS_SCHEMA = (
    "lang string, topic string, calls long, terms string, counts array<int>"
)
_LINK_SCHEMA = "lang string, level1 string, topic string, all_calls long, anchor string, anchor_calls long, fit double"


def _partial_term_counts(
    texts: DataFrame, calls: DataFrame, topics: DataFrame
) -> DataFrame:
    """Return partial term counts per language and topic. A null topic is the rollup of a language's labelled calls.

    Counts are pre-aggregated map-side into one row per topic, since one row per term would be larger than the texts.
    """
    mentions = adaptive_skew_join(
        explode_mentions(calls, "contact_id", "lang"), topics, ["topic"], "semi"
    )
    labels = mentions.groupBy("contact_id", "lang").agg(
        distinct_values_with_rollup(collect_set("topic")).alias("topics")
    )
    call_terms = texts.select(
        "contact_id", concat_ws(" ", terms("transcript_masked")).alias("terms")
    )
    labelled = call_terms.join(materialize_as_parquet(labels), "contact_id").select(
        "lang", "topics", "terms"
    )
    return materialize_as_parquet(
        labelled.mapInArrow(tally_terms, _PARTIAL_COUNTS_SCHEMA)
    )


def _term_counts(partial_counts: DataFrame, group_keys: list[str]) -> DataFrame:
    """Sum partial counts into the number of ``calls`` containing each term, grouped by ``group_keys``."""
    term_and_count = inline(arrays_zip(split("terms", " "), "counts")).alias(
        "term", "calls"
    )
    exploded = partial_counts.select(*group_keys, term_and_count).filter(
        col("term") != ""
    )
    return exploded.groupBy(*group_keys, "term").agg(F.sum("calls").alias("calls"))


def topic_profiles(texts: DataFrame, calls: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the overrepresented terms per language and topic, with their ``excess`` over the baseline frequency.

    A term's ``weight`` discounts one call, so a term that occurs in only one of the topic's calls has zero weight.
    """
    partial_counts = _partial_term_counts(texts, calls, topics)
    doc_freq = col("calls") / col("all_calls")
    lang_counts = partial_counts.filter(col("topic").isNull())
    lang_totals = lang_counts.groupBy("lang").agg(F.sum("calls").alias("all_calls"))
    baseline = adaptive_skew_join(
        _term_counts(lang_counts, ["lang"]), lang_totals, ["lang"]
    )
    baseline = materialize(baseline.select("lang", "term", doc_freq.alias("usual")))

    topic_counts = partial_counts.filter(col("topic").isNotNull())
    topic_counts = topic_counts.withColumn(
        "all_calls", F.sum("calls").over(Window.partitionBy("lang", "topic"))
    )
    topic_term_counts = _term_counts(topic_counts, ["lang", "topic", "all_calls"])
    with_baseline = adaptive_skew_join(
        topic_term_counts,
        broadcast_if_small(baseline, baseline.count()),
        ["lang", "term"],
    )
    discounted_excess = greatest(
        doc_freq - 1 / col("all_calls") - col("usual"), lit(0.0)
    )
    metrics = {
        "excess": doc_freq - col("usual"),
        "weight": F.pow(discounted_excess, 3) * ln(doc_freq / col("usual")),
    }
    return (
        with_baseline.filter(doc_freq > col("usual"))
        .withColumns({"level1": level(1), **metrics})
        .drop("calls", "usual")
    )


def _profile_confidence() -> Column:
    return 1 - F.pow(lit(UNCERTAINTY_PER_CALL), "all_calls")


def _profile_vectors(profiles: DataFrame) -> DataFrame:
    """Collect each profile into one row: ``terms`` by descending weight, their ``excess`` and non-zero ``weights``."""
    group_keys = [*_LIST_KEYS, "topic", "all_calls"]
    entries = sort_array(collect_list(struct("weight", "term", "excess")), asc=False)
    # The leading hash gives the aggregation's sort a cheap first comparison.
    grouped = profiles.groupBy(xxhash64("lang", "topic"), *group_keys)
    aggregated = grouped.agg(
        entries.alias("entries"), count_if(col("weight") > 0).alias("weighty")
    )
    vectors = aggregated.select(
        *group_keys,
        size("entries").alias("n_terms"),
        array_join("entries.term", " ").alias("terms"),
        "entries.excess",
        F.slice("entries.weight", 1, "weighty").alias("weights"),
    )
    return materialize_as_parquet(vectors)


def _as_anchors(vectors: DataFrame) -> DataFrame:
    """Convert profile vectors to anchors, keeping only terms with non-zero weight."""
    n_nonzero = size("weights")
    truncated_cols = {
        "terms": expr("substring_index(terms, ' ', size(weights))"),
        "excess": F.slice("excess", 1, n_nonzero),
    }
    return vectors.filter(n_nonzero > 0).withColumns(
        {**truncated_cols, "trust": 1 - UNCERTAINTY_PER_CALL / col("all_calls")}
    )


def link_similar_topics(
    profiles: DataFrame,
    initial_anchors: int = INITIAL_ANCHORS,
    terms_per_tile: int = TERMS_PER_TILE,
) -> DataFrame:
    """Link each topic to its best-matching ``anchor``, if any: a more frequent topic of the same language and level 1.

    Each topic tile is compared with every anchor tile of its level-1 category, one per pass. Topic pairs exist only
    inside a task and each pass releases its shuffle files, so disk usage is linear in the number of profiles
    regardless of how many are similar.

    ``initial_anchors`` and ``terms_per_tile`` affect only performance. Term contributions are non-negative, so a
    partial similarity is a lower bound on the best one, and only anchors that cannot reach that bound are pruned.
    """

    def compare_tiles(topics: pa.Table, anchors: pa.Table) -> pa.Table:
        return find_best_anchors(topics, anchors, MIN_SIMILARITY, initial_anchors)

    vectors = _profile_vectors(
        profiles.filter(_profile_confidence() >= MIN_SIMILARITY - ROUNDING_TOLERANCE)
    )
    tile_counts = materialize(
        vectors.groupBy(*_LIST_KEYS).agg(
            ceil(F.sum("n_terms") / terms_per_tile).alias("tiles")
        )
    )
    n_lists, n_passes = tile_counts.agg(count("*"), F.max("tiles")).first()
    tiled = adaptive_skew_join(
        vectors, broadcast_if_small(tile_counts, n_lists), _LIST_KEYS
    )
    tiled = tiled.withColumn("tile", pmod(xxhash64("topic"), "tiles"))
    topics = tiled.drop("weights").withColumn("trust", _profile_confidence())

    def run_pass(shift: int) -> DataFrame:
        anchors = _as_anchors(tiled).withColumn(
            "tile", (col("tile") + shift) % col("tiles")
        )
        # Both sides share a lineage, so toDF assigns new column ids to avoid ambiguous references.
        sides = (
            side.filter(col("tiles") > shift).toDF(*side.columns)
            for side in (topics, anchors)
        )
        topic_tiles, anchor_tiles = (
            side.groupBy(*_LIST_KEYS, "tile") for side in sides
        )
        return materialize_as_parquet(
            topic_tiles.cogroup(anchor_tiles).applyInArrow(compare_tiles, _LINK_SCHEMA)
        )

    candidate_links = reduce(DataFrame.union, map(run_pass, range(n_passes or 1)))
    return get_first_row_per_key(
        candidate_links, ["lang", "topic"], [desc("fit"), "anchor"]
    )


def group_by_meaning(
    texts: DataFrame, calls: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return every vocabulary topic with its group's most mentioned topic, size and total mentions.

    Groups are the connected components formed by linking each topic to its best anchor, if any, in each language.
    """
    topics = materialize(
        select_eligible_topics(calls, categories).select("level1", "topic", "mentions")
    )
    edges = link_similar_topics(topic_profiles(texts, calls, topics)).selectExpr(
        "level1", "topic AS src", "anchor AS dst"
    )
    return with_group_totals(
        with_component(topics, "topic", edges, ["level1"]),
        ["level1", "component"],
        group_topic=top_topic_by("mentions"),
        group_size=count("*"),
        group_mentions=F.sum("mentions"),
    ).drop("level1", "component")
