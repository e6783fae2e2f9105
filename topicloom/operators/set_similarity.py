"""Exact Jaccard similarity joins on word sets, without all-pairs comparison within a block.

Every input has a ``topic`` column, unique within its block, and a ``words`` column, a sorted array without
duplicates. Only rows with the same blocking key (the ``block`` columns) can match.

Short sets, the common case, are joined on their subsets. Two sets are similar if and only if they share a subset
that is large enough for their sizes, so the join has no false positives, however frequent the words are. Long sets
have too many subsets, so they are joined on their rarest words (see :mod:`.prefix_filter`) and then verified.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, takewhile
from math import ceil, comb
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from topicloom.functions.numbers import unordered_pair_count, integer_divide
from topicloom.operators.joins import salted_join, adaptive_skew_join
from topicloom.operators.prefix_filter import find_candidate_shapes, with_shape
from topicloom.operators.ranking import get_first_row_per_key
from topicloom.sources.workspace import materialize

# A set is short if both its word count and its number of joinable subsets are within these limits.
MAX_SHORT_WORDS = 12
MAX_SUBSETS = 256


def count_shared_words() -> Column:
    """Count the words common to sides ``a`` and ``b`` of a match."""
    return F.size(array_intersect("a.words", "b.words"))


def get_max_set_size(sets: DataFrame) -> int:
    """Return the size of the largest word set, or 0 if there are none."""
    return sets.agg(F.max(F.size("words"))).first()[0] or 0


class SameKeyThreshold(NamedTuple):
    """A lower match ``threshold`` for rows with the same value in ``column``, which must be non-null."""

    column: str
    threshold: Fraction


@dataclass(frozen=True)
class JaccardJoin:
    """Joins sets with a Jaccard similarity of at least ``threshold``. Empty sets never match.

    ``longest`` is an upper bound on set size (see :func:`get_max_set_size`), used to skip the prefix filter join
    when there are no long sets. Matches contain the block columns and the two rows as structs ``a`` and ``b``.
    Inputs are read more than once and should be materialized.
    """

    block: Sequence[str]
    threshold: Fraction
    longest: int
    kinship: SameKeyThreshold | None = None

    def is_match(self) -> Column:
        """Return whether rows ``a`` and ``b`` from the same block meet the similarity threshold."""
        is_same_key = self._kin_value("a.") == self._kin_value("b.")
        return (F.size("a.words") + F.size("b.words")).between(
            1, self._size_allowance(count_shared_words(), is_same_key)
        )

    def pairs(self, sets: DataFrame) -> DataFrame:
        """Return each similar pair once, with the lower ``topic`` as ``a``."""
        size = F.size("words")
        subsets = self._subsets(sets)
        smaller = subsets.filter(size <= col("largest_partner")).select(
            *self._meeting_point,
            explode(sequence(size, "largest_partner")).alias("partner_size"),
            self._packed(sets, "a"),
        )
        larger = subsets.select(
            *self._meeting_point, size.alias("partner_size"), self._packed(sets, "b")
        )
        # A pair joins on every sufficiently large shared subset; the filters deduplicate it to exactly one row.
        short_pairs = (
            salted_join(smaller, larger, [*self._meeting_point, "partner_size"])
            .filter("size(a.words) < partner_size OR a.topic < b.topic")
            .filter(
                col("as_kin")
                == (self._kin_value("a.") == self._kin_value("b.")).eqNullSafe(True)
            )
            .filter(count_shared_words() == col("shared"))
            .select(
                *self.block, least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
        )
        if self.longest <= self._short:
            return short_pairs
        sets_with_shape, matches = self._long_matches(sets)
        right_rows = sets_with_shape.select(
            *self.block, col("shape").alias("partner"), col("row").alias("b")
        )
        long_pairs = salted_join(
            materialize(self._each_row(sets_with_shape, matches, "shape")),
            right_rows,
            [*self.block, "partner"],
        )
        return short_pairs.union(
            long_pairs.filter("a.topic < b.topic").select(short_pairs.columns)
        )

    def spanning_pairs(self, sets: DataFrame) -> DataFrame:
        """Return a few similar pairs per set, forming the same connected components as :meth:`pairs`."""
        return self.nearest_candidates(sets).filter("a.topic != b.topic")

    def nearest_candidates(
        self, sets: DataFrame, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return a few similar targets ``b`` per set ``a``, including the most similar (lowest ``topic`` on ties).

        If a set meets the threshold with any target on a given subset, it also does with the smallest target
        containing that subset, so only that target is joined. Without ``targets``, this is a self-join.
        """
        target_sets = sets if targets is None else targets
        target_subsets = self._subsets(target_sets).select(
            *self._meeting_point, self._packed(target_sets, "b")
        )
        smallest_targets = get_first_row_per_key(
            target_subsets, self._meeting_point, [F.size("b.words"), "b.topic"]
        )
        query_subsets = self._subsets(sets).select(
            *self._meeting_point, "largest_partner", self._packed(sets, "a")
        )
        short_pairs = adaptive_skew_join(
            query_subsets, smallest_targets, self._meeting_point
        ).filter("size(b.words) <= largest_partner")
        short_pairs = short_pairs.select(*self.block, "a", "b")
        if self.longest <= self._short:
            return short_pairs
        return short_pairs.union(
            self._each_row(*self._long_matches(sets, targets), "first")
        )

    def count_pairs(self, sets: DataFrame) -> DataFrame:
        """Return the block columns and partial ``pairs`` counts that sum to each block's number of similar pairs.

        Pairs of short sets are never enumerated. Instead, the sets containing each subset are counted by size.
        With :func:`_inclusion_exclusion_weight`, a pair's shared subsets sum to 1 if it is similar and 0 otherwise.
        """
        extra_word_counts = range(
            self._short - ceil(self._lowest_threshold * self._short) + 1
        )
        extra_words = F.size("words") - col("shared")
        subset_counts = self._subsets(sets).groupBy(*self._meeting_point)
        subset_counts = subset_counts.agg(
            *(
                count_if(extra_words == extra).alias(f"with_{extra}")
                for extra in extra_word_counts
            )
        )

        def count_weighted_pairs(extra_a: int, extra_b: int) -> Column:
            def get_weight(threshold: Fraction) -> Column:
                weights = (
                    _inclusion_exclusion_weight(k, 2 * k + extra_a + extra_b, threshold)
                    for k in range(1, self._short + 1)
                )
                return expr(f"get(array({', '.join(map(str, weights))}), shared - 1)")

            # Same-key pairs appear a second time, so count only the matches added by the lower threshold.
            base_weight = get_weight(self.threshold)
            net_weight = when(
                col("as_kin"), get_weight(self._lowest_threshold) - base_weight
            ).otherwise(base_weight)
            return net_weight * (
                unordered_pair_count(f"with_{extra_a}")
                if extra_a == extra_b
                else col(f"with_{extra_a}") * col(f"with_{extra_b}")
            )

        terms = (
            count_weighted_pairs(*extras)
            for extras in combinations_with_replacement(extra_word_counts, 2)
        )
        short_pair_counts = subset_counts.select(*self.block, sum(terms).alias("pairs"))
        if self.longest <= self._short:
            return short_pair_counts
        _, matches = self._long_matches(sets)
        long_pair_count = when(
            expr("a.shape = b.shape"), unordered_pair_count("a.rows")
        ).otherwise(expr("a.rows * b.rows"))
        return short_pair_counts.union(
            matches.filter("a.shape <= b.shape").select(*self.block, long_pair_count)
        )

    @property
    def _lowest_threshold(self) -> Fraction:
        return self.kinship.threshold if self.kinship else self.threshold

    @property
    def _short(self) -> int:
        """The maximum set size handled by the subset join."""

        def is_within_subset_limit(size: int) -> bool:
            return (
                sum(
                    comb(size, k)
                    for k in range(ceil(self._lowest_threshold * size), size + 1)
                )
                <= MAX_SUBSETS
            )

        return max(
            takewhile(
                is_within_subset_limit, range(1, min(self.longest, MAX_SHORT_WORDS) + 1)
            ),
            default=1,
        )

    @property
    def _meeting_point(self) -> list[str]:
        return [*self.block, "subset", "shared", "as_kin", "family"]

    def _kin_value(self, prefix: str = "") -> Column:
        return (
            col(prefix + self.kinship.column)
            if self.kinship
            else lit(None).cast("string")
        )

    def _size_allowance(self, overlap_size: Column, is_same_key: Column) -> Column:
        """Return the maximum combined size at which two sets sharing ``overlap_size`` words still match."""
        same_key_limit, default_limit = (
            integer_divide(
                overlap_size * sum(threshold.as_integer_ratio()), threshold.numerator
            )
            for threshold in (self._lowest_threshold, self.threshold)
        )
        return when(is_same_key, same_key_limit).otherwise(default_limit).cast("int")

    def _packed(self, sets: DataFrame, side: str) -> Column:
        return struct(
            "topic",
            *(name for name in sets.columns if name not in ("topic", *self.block)),
        ).alias(side)

    def _subsets(self, sets: DataFrame) -> DataFrame:
        """Explode each short set into one row per threshold and joinable ``subset``, whose size is ``shared``."""
        size = F.size("words")
        is_same_key = col("as_kin")
        subset_words = (
            expr(f"if(getbit(mask, {index}) = 1, get(words, {index}), NULL)")
            for index in range(self._short)
        )
        return (
            sets.filter(size.between(1, self._short))
            .withColumn(
                "mask", explode(expr("sequence(1, shiftleft(1, size(words)) - 1)"))
            )
            .withColumn(
                "as_kin", explode(lit([False, True] if self.kinship else [False]))
            )
            .withColumn("shared", bit_count("mask"))
            .withColumn(
                "largest_partner",
                self._size_allowance(col("shared"), is_same_key) - size,
            )
            .filter("largest_partner >= shared")
            .withColumn("subset", concat_ws(" ", *subset_words))
            .withColumn("family", when(is_same_key, self._kin_value()).otherwise(""))
        )

    def _long_matches(
        self, sets: DataFrame, targets: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the sets with their ``shape`` column, and the similar shape pairs with at least one long side."""
        min_long_size = self._short + 1

        def select_candidates(df: DataFrame, is_target: bool) -> DataFrame:
            extra_columns = (
                self._kin_value().alias("kin"),
                lit(is_target).alias("is_target"),
                self._packed(df, "row"),
            )
            size_filtered = df.filter(
                F.size("words") >= ceil(self._lowest_threshold * min_long_size)
            )
            return size_filtered.select(*self.block, "topic", "words", *extra_columns)

        candidates = select_candidates(sets, False)
        if targets is not None:
            candidates = candidates.union(select_candidates(targets, True))
        sets_with_shape = with_shape(candidates, self.block, ["is_target", "topic"])
        left = sets_with_shape.filter("NOT is_target")
        right = (
            sets_with_shape if targets is None else sets_with_shape.filter("is_target")
        )
        overlap_size = F.size(array_intersect("a.common", "b.common"))
        is_similar = expr("a.size + b.size") <= self._size_allowance(
            overlap_size, expr("a.kin = b.kin")
        )
        return left, find_candidate_shapes(
            left, right, self.block, self._lowest_threshold, min_long_size
        ).filter(is_similar)

    def _each_row(
        self, sets_with_shape: DataFrame, matches: DataFrame, field: str
    ) -> DataFrame:
        """Expand each match to all rows ``a`` of its left shape, with the right shape's ``field`` as ``partner``."""
        shape_matches = matches.select(
            *self.block, "a.shape", col("b")[field].alias("partner")
        )
        joined = adaptive_skew_join(
            sets_with_shape, shape_matches, [*self.block, "shape"]
        )
        return joined.select(*self.block, col("row").alias("a"), "partner")


def _inclusion_exclusion_weight(
    subset_size: int, total_size: int, threshold: Fraction
) -> int:
    """Return the inclusion-exclusion weight of a subset shared by two sets whose sizes sum to ``total_size``."""
    min_overlap = ceil(total_size * threshold / (1 + threshold))
    return (
        (-1) ** (subset_size - min_overlap) * comb(subset_size - 1, min_overlap - 1)
        if subset_size >= min_overlap
        else 0
    )
