"""Tests for URL rules, URL canonicalization and the Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, concat, lit

from topicloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_bloom_filter,
    filter_urls,
    probe_bloom_filter,
)

RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=http://example.com/en/": (
            "example.com",
            "",
            None,
            ALLOW,
        ),
        "http://É.example.com:80/en/\n": ("É.example.com:80", "/en/\n", None, ALLOW),
        "https://me@WWW.example.org:443//bad/?b=2&utm_x=1&a=1#z": (
            "me@www.example.org:443",
            "//bad/",
            None,
            BLOCK,
        ),
        "http://example.org/bad?a=1": ("example.org", "/bad", None, ALLOW),
        "http://example.org/"
        + "x" * 100_000: ("example.org", "/" + "x" * 100_000, None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = ["http://example.org/bad?a=1&b=2"] * 2 + [
        "http://notexample.com/en/1",
        None,
        "",
    ]
    actual = filter_urls(
        create_urls_df(spark, cases), create_urls_df(spark, blocklist), RULES
    ).collect()
    assert len(actual) == len(cases) and {row.url: row[1:5] for row in actual} == cases


@pytest.mark.parametrize("bits_per_url", [1, 16])
def test_exact_join_removes_all_false_positives(spark, bits_per_url):
    pages_df = spark.range(6000).select(
        "id", concat(lit("http://example.org/"), "id").alias("url")
    )
    actual = filter_urls(
        pages_df, pages_df.filter("id % 3 = 0"), bits_per_url=bits_per_url
    ).collect()
    assert sorted((row.id, row.verdict) for row in actual) == [
        (n, ALLOW if n % 3 else BLOCK) for n in range(6000)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("canonical")
    )
    candidates_df = probe_bloom_filter(
        urls_df, build_bloom_filter(urls_df.filter("id < 3200"), 100), 100
    ).filter("possible")
    assert candidates_df.filter("id < 3200").count() == 3200
    assert candidates_df.count() < 3200 + 0.005 * 60_000


def test_empty_blocklist_blocks_nothing(spark):
    assert (
        filter_urls(
            create_urls_df(spark, ["http://example.org/"]), create_urls_df(spark, [])
        )
        .first()
        .verdict
        == ALLOW
    )
