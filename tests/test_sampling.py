"""Check that samples have the exact requested size, are uniform, and depend only on the input rows and the seed."""

from collections import defaultdict
from math import ceil

import pytest
from pyspark.sql.functions import lit, rand

from tests.support import row_multiset
from topicloom.operators.sampling import sample_strata
from topicloom.operators.selection import select_calls
from topicloom.plans import calls
from topicloom.session import session_settings
from topicloom.settings import MAX_SAMPLE_SIZE, QUARTER, Selection
from topicloom.sources.tables import read_feeds, read_table


def test_sample_larger_than_population_returns_all_rows(spark, awkward_source):
    assert row_multiset(calls.sample_calls(spark, awkward_source)) == row_multiset(
        calls.selected_calls(spark, awkward_source)
    )


@pytest.mark.parametrize("size", [0, MAX_SAMPLE_SIZE + 1])
def test_rejects_out_of_range_sample_size(size):
    with pytest.raises(ValueError, match="a sample has"):
        Selection(sample_size=size)


def test_empty_input_returns_empty_sample(spark, empty_source):
    assert calls.sample_calls(spark, empty_source).isEmpty()
    assert calls.sample_calls_stratified(spark, empty_source).isEmpty()


def test_sample_depends_on_seed_but_not_partitioning_or_row_order(
    spark, awkward_source
):
    feeds = read_feeds(spark, awkward_source)
    sample = row_multiset(select_calls(*feeds, Selection(sample_size=50)))
    assert sample.total() == 50 and sample <= row_multiset(
        select_calls(*feeds, Selection())
    )
    assert (
        row_multiset(select_calls(*feeds, Selection(sample_size=50, seed=5))) != sample
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        shuffled_feeds = (feed_df.orderBy(rand(1)).repartition(5) for feed_df in feeds)
        assert (
            row_multiset(select_calls(*shuffled_feeds, Selection(sample_size=50)))
            == sample
        )


def test_weights_duplicate_keys_by_join_cardinality_without_materializing_pairs(spark):
    feed_df = spark.range(300_000).selectExpr(
        "int(id % 3 > 0) AS contact_id", "20251001 AS data_date"
    )
    headers_df = feed_df.withColumn("lang", lit("English"))
    transcripts_df = feed_df.withColumn("transcript_masked", lit("x"))
    sample = row_multiset(
        select_calls(headers_df, transcripts_df, Selection(sample_size=10_000)).select(
            "contact_id"
        )
    )
    assert sample.total() == 10_000 and abs(sample[0,] / 10_000 - 1 / 5) < 0.02


def test_sample_matches_population_distribution_of_dates_and_ids(spark, sample_source):
    population = calls.selected_calls(spark, sample_source).toPandas()
    sample = calls.sample_calls(
        spark, sample_source, Selection(sample_size=1000)
    ).toPandas()
    for column in ("data_date", "contact_id"):
        cdf_diffs = (
            (sample[column] <= x).mean() - (population[column] <= x).mean()
            for x in sample[column]
        )
        assert max(map(abs, cdf_diffs)) < 0.03


def test_stratum_sample_size_is_proportional_and_rounded_up(spark, awkward_source):
    ids_by_stratum = defaultdict(set)
    samples_by_stratum = defaultdict(list)
    for header in (
        read_table(spark, awkward_source, "call_headers")
        .where(QUARTER.holds())
        .collect()
    ):
        ids_by_stratum[header.lang, header.data_date].add(header.contact_id)
    for row in (
        calls.sample_calls_stratified(spark, awkward_source, one_in=2)
        .orderBy("contact_id")
        .collect()
    ):
        samples_by_stratum[row.lang, row.data_date].append(row)

    assert samples_by_stratum.keys() == ids_by_stratum.keys()
    for stratum, contact_ids in ids_by_stratum.items():
        sampled_ids = {row.contact_id for row in samples_by_stratum[stratum]}
        assert sampled_ids <= contact_ids and len(sampled_ids) == ceil(
            len(contact_ids) / 2
        )
        assert [row.draw_no for row in samples_by_stratum[stratum]] == list(
            range(1, len(sampled_ids) + 1)
        )
        assert {row.stratum_calls for row in samples_by_stratum[stratum]} == {
            len(contact_ids)
        }


def test_stratum_sample_is_independent_of_other_strata_and_duplicates(spark):
    headers_df = spark.range(9000).selectExpr("id AS contact_id", "id % 3 AS day")
    expected_rows = (
        sample_strata(headers_df, ["day"], 10, seed=1).where("day = 0").collect()
    )
    stratum_df = headers_df.where("day = 0")
    assert row_multiset(
        sample_strata(stratum_df.union(stratum_df).repartition(3), ["day"], 10, seed=1)
    ) == row_multiset(expected_rows)
    assert 120 < sum(row.contact_id < 4500 for row in expected_rows) < 180
