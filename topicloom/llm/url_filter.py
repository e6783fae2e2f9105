"""Allow or block URLs using host and path rules and an arbitrarily large URL blocklist.

Most URLs are not listed. A blocked Bloom filter (Putze, Sanders and Singler, 2007) rules them out map-side, and only
the candidates are shuffled into an exact join with the blocklist, which removes false positives. All bits of a URL
fall in one block of eight 64-bit words, so the filter is stored as a table of blocks and a probe is a single lookup.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from topicloom.llm.frames import CARRIED_COLUMN, checkpoint, with_computed_columns
from topicloom.operators.joins import broadcast_if_small, adaptive_skew_join

ALLOW, BLOCK = "allow", "block"
BITS_PER_URL = 16

_WORDS_PER_BLOCK = 8
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]*|ref|fbclid|gclid|msclkid)(=|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Scheme, user info, ``www.``, default port, trailing dots and slashes, tracking parameters and fragment are dropped,
    and the remaining query parameters are sorted.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443))?\z", "")
    path = rtrim(regexp_replace(extract_path(url), "//+", "/"), lit("/"))
    parameters = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = array_join(
        array_sort(
            F.filter(
                parameters,
                lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    return when(host != "", concat_ws("?", concat(host, path), nullif(query, lit(""))))


def _bloom_block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("canonical"), lit(n_blocks))


def _bloom_bit_mask(word: int) -> Column:
    """Return the single-bit mask that a URL sets in the given word of its block."""
    return expr(
        f"shiftleft(1L, int(shiftright(xxhash64(1, canonical), {6 * word}) & 63))"
    )


def build_bloom_filter(urls: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over the ``canonical`` column, with one ``(block, words)`` row per non-empty block."""
    words = array(*(bit_or(_bloom_bit_mask(word)) for word in range(_WORDS_PER_BLOCK)))
    return urls.groupBy(_bloom_block_index(n_blocks).alias("block")).agg(
        words.alias("words")
    )


def probe_bloom_filter(urls: DataFrame, bloom: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``possible``, false only if ``canonical`` is not in the filter. A filter too large to broadcast is shuffled."""
    with_words = urls.withColumn("block", _bloom_block_index(n_blocks)).join(
        broadcast_if_small(bloom, n_blocks), "block", "left"
    )
    all_bits_set = reduce(
        and_,
        (
            col("words")[word].bitwiseAND(_bloom_bit_mask(word)) != 0
            for word in range(_WORDS_PER_BLOCK)
        ),
    )
    return with_words.select(
        *urls.columns, coalesce(all_bits_set, lit(False)).alias("possible")
    )


def _match_longest_rule(rules: Iterable[UrlRule]) -> Column:
    """Return ``(name, verdict)`` of the longest matching rule. Ties go to the longer host, then to block rules."""
    matches = [lit(None).cast("struct<name: string, verdict: string>")]
    for verdict, host, path in sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict}")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(path)
        matches.append(
            when(
                is_match,
                struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*reversed(matches))


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[UrlRule] = (),
    url: str = "url",
    bits_per_url: int = BITS_PER_URL,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to every row.

    ``listed`` is true if the URL matches a ``url`` in ``blocklist`` after canonicalisation. The longest matching rule
    sets the verdict, and ``rule`` is its host and path. If none matches, listed URLs are blocked and the rest allowed.
    ``bits_per_url`` affects only performance.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed and is allowed. URLs are never
    truncated. Duplicate pages are preserved, nulls and duplicates in the blocklist are ignored, and either table may
    be empty. New columns overwrite existing columns of the same name.
    """
    canonical = canonicalise_url(col("url")).alias("canonical")
    listed_urls = checkpoint(blocklist.select(canonical).dropna().distinct())
    n_blocks = listed_urls.count() * bits_per_url // (64 * _WORDS_PER_BLOCK) + 1
    bloom = checkpoint(build_bloom_filter(listed_urls, n_blocks))

    def classify_urls(df: DataFrame) -> DataFrame:
        url_parts = extract_host(col("url")).alias("host"), extract_path(
            col("url")
        ).alias("path")
        probed = probe_bloom_filter(
            df.select(CARRIED_COLUMN, *url_parts, canonical), bloom, n_blocks
        )
        lookup = listed_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
        checked = adaptive_skew_join(
            probed.filter("possible"), lookup, ["canonical"], "left"
        ).fillna(False, "listed")
        bloom_negatives = probed.filter(~col("possible")).withColumn(
            "listed", lit(False)
        )
        with_rule = checked.unionByName(bloom_negatives).withColumn(
            "fit", _match_longest_rule(rules)
        )
        verdict = coalesce(
            "fit.verdict", when(col("listed"), BLOCK).otherwise(ALLOW)
        ).alias("verdict")
        return with_rule.select(
            CARRIED_COLUMN,
            "host",
            "path",
            col("fit.name").alias("rule"),
            verdict,
            "listed",
        )

    return with_computed_columns(pages, classify_urls, url=url)
