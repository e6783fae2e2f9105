"""Match equivalent topic strings, using the groups that the LLM produced in earlier runs as training data.

The matcher consists of two tables. The lexicon maps each token to a canonical form: itself, a more frequent synonym
that replaces it within groups, or an empty string if it is a filler that is often omitted within a group. The match
rates record how often two topics were grouped, given their numbers of shared and differing canonical tokens.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    size,
    sort_array,
    stack,
    when,
    xxhash64,
)

from topicloom.functions.numbers import total
from topicloom.functions.text import words
from topicloom.functions.topics import level
from topicloom.operators.joins import (
    broadcast_if_small,
    salted_join,
    adaptive_skew_join,
)
from topicloom.operators.ranking import get_first_row_per_key
from topicloom.operators.saved_groups import LIST_KEY, SavedGrouping
from topicloom.operators.set_similarity import (
    JaccardJoin,
    get_max_set_size,
    count_shared_words,
)
from topicloom.sources.workspace import materialize

MIN_JACCARD_SIMILARITY = Fraction(1, 2)
MIN_SCORE = 0.5
MIN_EVIDENCE = 3
MIN_SUBSTITUTIONS = 2
# When more than this many tokens change at once, each substitution pair is down-weighted.
FULL_WEIGHT_TOKENS = 4
# An entry that the LLM put in several groups is weaker evidence than one in a single group.
CROSS_COHORT_WEIGHT = 0.5
PATTERN_COLUMNS = ["agreeing", "differing", "differing_unknown"]

_SLICE_BYTES = 1_000_000
_LEVEL2_MARKER = "|"
_UNKNOWN_MARKER = "?"


def _tokens() -> Column:
    """Tokenize ``topic`` into one token for level 2 and one per level-3 word, with any plural "s" stripped."""
    level2, level3 = (coalesce(level(depth), lit("")) for depth in (2, 3))
    singular = regexp_replace(level3, r"(?i)s(?<=\p{LD}{4})(?!\p{LD})", "")
    level2_token = concat(lit(_LEVEL2_MARKER), array_join(words(level2), "_"))
    return array_distinct(array_prepend(words(singular), level2_token))


def _neighbour_token_diffs(grouping: SavedGrouping) -> DataFrame:
    """Return each entry's tokens (``own``) and those its cohort neighbours remove (``gone``) and add (``come``).

    Comparing only neighbours keeps the output linear in the number of entries. Large cohorts are hash-bucketed.
    """
    bucket = pmod(xxhash64("topic"), floor(col("cohort_bytes") / _SLICE_BYTES) + 1)
    cohort_window = Window.partitionBy(*LIST_KEY, "cohort", bucket).orderBy(
        xxhash64("run_id", "topic"), "topic"
    )
    return materialize(
        grouping.entries.withColumn("own", _tokens())
        .withColumn("other", lag("own").over(cohort_window))
        .filter(col("other").isNotNull())
        .select(stack(lit(2), "own", "other", "other", "own").alias("own", "other"))
        .select(
            "own",
            array_except("own", "other").alias("gone"),
            array_except("other", "own").alias("come"),
        )
    )


def _count_substitutions(token_diffs: DataFrame) -> DataFrame:
    """Return ``(token, meaning)`` pairs whose weighted count, ``swapped``, is at least ``MIN_SUBSTITUTIONS``.

    Any added token is a possible substitute for any removed token in the same diff. Identical diffs are aggregated
    before pairing, and a salted join spreads the pairs of a large diff across all tasks.
    """
    weight = least(
        lit(1), FULL_WEIGHT_TOKENS / greatest(size("gone"), size("come"), lit(1))
    )
    changes = materialize(
        token_diffs.filter((size("gone") > 0) & (size("come") > 0))
        .groupBy(sort_array("gone").alias("gone"), sort_array("come").alias("come"))
        .agg(F.sum(weight.cast("decimal(7,6)")).alias("weight"))
        .withColumn("change", monotonically_increasing_id())
    )

    def explode_frequent_tokens(input_col: str, output_col: str) -> DataFrame:
        # Prune before pairing: a token's total weight is an upper bound on the weight of any pair containing it.
        tokens = changes.select(
            "change", "weight", explode(input_col).alias(output_col)
        )
        frequent = (
            tokens.groupBy(output_col)
            .agg(F.sum("weight").alias("at_most"))
            .filter(col("at_most") >= MIN_SUBSTITUTIONS)
        )
        return materialize(adaptive_skew_join(tokens, frequent, [output_col], "semi"))

    return (
        salted_join(
            explode_frequent_tokens("gone", "token"),
            explode_frequent_tokens("come", "meaning").drop("weight"),
            ["change"],
        )
        .filter(
            col("token").startswith(_LEVEL2_MARKER)
            == col("meaning").startswith(_LEVEL2_MARKER)
        )
        .groupBy("token", "meaning")
        .agg(F.sum("weight").alias("swapped"))
        .filter(col("swapped") >= MIN_SUBSTITUTIONS)
    )


def _infer_synonyms(token_diffs: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Map each ``token`` to the more frequent ``meaning`` that usually replaces it, if any, with count ``swapped``."""
    substitutions = _count_substitutions(token_diffs)
    meaning_counts = token_counts.select(
        col("token").alias("meaning"), col("seen").alias("meaning_seen")
    )
    with_counts = adaptive_skew_join(
        adaptive_skew_join(substitutions, token_counts, ["token"]),
        meaning_counts,
        ["meaning"],
    )
    candidates = with_counts.filter(
        "swapped * 2 > dropped AND (seen, token) < (meaning_seen, meaning)"
    )
    return materialize(
        get_first_row_per_key(
            candidates, ["token"], [desc("swapped"), "meaning"]
        ).select(*substitutions.columns)
    )


def learn_lexicon(grouping: SavedGrouping) -> DataFrame:
    """Return ``(token, meaning)`` for every token with enough evidence. Filler tokens map to an empty string."""
    token_diffs = _neighbour_token_diffs(grouping)
    token_counts = materialize(
        token_diffs.select(explode("own").alias("token"), "gone")
        .groupBy("token")
        .agg(
            count("*").alias("seen"),
            count_if(array_contains("gone", col("token"))).alias("dropped"),
        )
    )
    synonyms = _infer_synonyms(token_diffs, token_counts)
    substitution_counts = (
        synonyms.select(explode(array("token", "meaning")).alias("token"), "swapped")
        .groupBy("token")
        .agg(F.sum("swapped").alias("replaced"))
    )
    is_filler = (col("dropped") - coalesce("replaced", lit(0))) * 2 > col("seen")
    return (
        token_counts.join(synonyms, "token", "left")
        .join(substitution_counts, "token", "left")
        .filter(col("meaning").isNotNull() | (col("seen") >= MIN_EVIDENCE))
        .select(
            "token", coalesce("meaning", when(is_filler, ""), "token").alias("meaning")
        )
    )


def _apply_lexicon(entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a ``words`` column of each entry's canonical tokens. Tokens not in the lexicon are marked as unknown."""
    tokens = (
        entries.select("topic")
        .distinct()
        .select("topic", explode(_tokens()).alias("token"))
    )
    canonical_token = coalesce("meaning", concat(lit(_UNKNOWN_MARKER), "token"))
    token_sets = (
        adaptive_skew_join(tokens, lexicon, ["token"], "left")
        .groupBy("topic")
        .agg(sort_array(array_remove(collect_set(canonical_token), "")).alias("words"))
    )
    return materialize(adaptive_skew_join(entries, token_sets, ["topic"]))


def _build_candidate_join(token_sets: DataFrame) -> JaccardJoin:
    """Build a join that pairs entries of the same list whose canonical tokens reach ``MIN_JACCARD_SIMILARITY``."""
    return JaccardJoin(LIST_KEY, MIN_JACCARD_SIMILARITY, get_max_set_size(token_sets))


def _pattern_features() -> dict[str, Column]:
    differing = concat(
        array_except("a.words", "b.words"), array_except("b.words", "a.words")
    )
    unknown = F.filter(differing, lambda token: token.startswith(_UNKNOWN_MARKER))
    return dict(
        zip(PATTERN_COLUMNS, (count_shared_words(), size(differing), size(unknown)))
    )


def learn_match_rates(grouping: SavedGrouping, lexicon: DataFrame) -> DataFrame:
    """Return weighted counts of ``candidates`` and ``matches`` (same-cohort pairs) for each feature pattern.

    Each entry is compared only with the shortest topic sharing each of its token subsets, so training is linear in
    the number of entries.
    """
    token_sets = _apply_lexicon(grouping.entries, lexicon)
    pairs = (
        _build_candidate_join(token_sets)
        .spanning_pairs(token_sets)
        .withColumns(_pattern_features())
    )
    weight = when(
        col("a.straddles") | col("b.straddles"), CROSS_COHORT_WEIGHT
    ).otherwise(1.0)
    matches = total(when(col("a.cohort") == col("b.cohort"), weight))
    return pairs.groupBy(*PATTERN_COLUMNS).agg(
        F.sum(weight).alias("candidates"), matches.alias("matches")
    )


def score_candidates(
    entries: DataFrame, lexicon: DataFrame, match_rates: DataFrame
) -> DataFrame:
    """Return candidate entry pairs ``a`` and ``b`` with a ``score``, the estimated probability that they match.

    Each pattern's match rate is smoothed with one pseudo-observation equal to the squared Jaccard similarity.
    This prior determines the score of patterns not seen in training.
    """
    token_sets = _apply_lexicon(entries, lexicon)
    candidates = (
        _build_candidate_join(token_sets)
        .pairs(token_sets)
        .withColumns(_pattern_features())
    )
    jaccard = col("agreeing") / (col("agreeing") + col("differing"))
    return (
        adaptive_skew_join(
            candidates,
            broadcast_if_small(match_rates, match_rates.count()),
            PATTERN_COLUMNS,
            "left",
        )
        .fillna(0, ["candidates", "matches"])
        .withColumn(
            "score", (col("matches") + jaccard * jaccard) / (col("candidates") + 1)
        )
        .select(
            *LIST_KEY,
            *(col(side).dropFields("words").alias(side) for side in "ab"),
            "score",
        )
    )


def is_predicted_match() -> Column:
    """Return whether a scored candidate is predicted to be a match."""
    return col("score") >= MIN_SCORE


def evaluate_matches(candidates: DataFrame, ground_truth: SavedGrouping) -> dict:
    """Compute precision, recall and F1 of the predicted matches against the LLM's groups. Undefined metrics are None.

    ``candidate_recall`` is the share of true pairs that overlap enough to be scored, an upper bound on recall.
    """
    cross_cohort_pairs = ground_truth.kinds_that_meet()
    n_actual = (
        ground_truth.pairs_within_cohorts()
        .select("pairs")
        .union(cross_cohort_pairs.select("pairs"))
        .agg(total("pairs"))
        .first()[0]
    )
    kind_keys = {
        "kind_a": least("a.kind", "b.kind"),
        "kind_b": greatest("a.kind", "b.kind"),
    }
    labelled = adaptive_skew_join(
        candidates.withColumns(kind_keys),
        cross_cohort_pairs,
        [*LIST_KEY, *kind_keys],
        "left",
    )
    is_true_match = (col("a.cohort") == col("b.cohort")) | col("pairs").isNotNull()
    n_predicted, n_true_positives, n_true_candidates = labelled.agg(
        *map(
            count_if,
            (is_predicted_match(), is_predicted_match() & is_true_match, is_true_match),
        )
    ).first()
    ratios = {
        "precision": (n_true_positives, n_predicted),
        "recall": (n_true_positives, n_actual),
        "f1": (2 * n_true_positives, n_predicted + n_actual),
        "candidate_recall": (n_true_candidates, n_actual),
    }
    return {
        name: numerator / denominator if denominator else None
        for name, (numerator, denominator) in ratios.items()
    }
