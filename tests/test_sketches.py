"""Check that approximate aggregates stay within their documented error bounds."""

from math import ceil, floor

import pytest

from tests.support import connect
from topicloom.plans import calls, vocabulary
from topicloom.plans.shared_sql import CALENDAR_DATE, EXPLODED_TOPICS, MENTIONS


@pytest.fixture(params=["sample_source", "awkward_source", "empty_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(source: str, sql: str) -> dict:
    with connect(source) as connection:
        return {key: values for key, *values in connection.execute(sql).fetchall()}


def test_approx_vocabulary_size(spark, source):
    count_exprs = "count(*), count(DISTINCT topic), count(DISTINCT contact_id)"
    exact = query_exact_values(
        source,
        f"SELECT level1, {count_exprs} FROM {MENTIONS} GROUP BY ROLLUP (level1) HAVING count(*) > 0",
    )
    estimated = {
        level1: counts
        for level1, *counts in vocabulary.approx_vocabulary_size(
            spark, source
        ).collect()
    }
    assert estimated == {
        level1: [
            mentions,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        ]
        for level1, (mentions, *distinct_counts) in exact.items()
    }


def test_approx_frequent_topics(spark, source):
    exact = query_exact_values(
        source,
        f"SELECT topic, count(*) FROM {EXPLODED_TOPICS} WHERE topic IS NOT NULL GROUP BY topic",
    )
    error_bound = 0.001 * sum(mentions for (mentions,) in exact.values())
    estimated = dict(vocabulary.approx_frequent_topics(spark, source).collect())
    assert estimated.keys() >= {
        topic for topic, (mentions,) in exact.items() if mentions >= 2 * error_bound
    }
    for topic, estimate in estimated.items():
        assert exact[topic][0] >= error_bound >= abs(estimate - exact[topic][0])


def test_approx_transcript_lengths(spark, source):
    exact = query_exact_values(
        source,
        f"""SELECT strftime({CALENDAR_DATE}, '%Y%m')::INT, list_sort(list(length(transcript_masked)))
            FROM call_transcripts WHERE transcript_masked IS NOT NULL GROUP BY 1""",
    )
    monthly_stats = calls.approx_transcript_lengths(spark, source).collect()
    assert len(monthly_stats) == len(exact)
    for row in monthly_stats:
        (lengths,) = exact[row.data_month]
        assert (row.transcripts, row.max_length) == (len(lengths), lengths[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = floor((quantile - 0.002) * len(lengths))
            max_rank = ceil((quantile + 0.002) * len(lengths))
            assert estimate in lengths[max(min_rank - 1, 0) : max_rank]
