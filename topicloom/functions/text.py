"""Column expressions for tokenizing, joining and hashing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    collect_list,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
)


def _lowercase_tokens(text: Column | str) -> Column:
    """Tokenize, keeping empty tokens. Delimiters are replaced first, as lowercasing can add marks that split words."""
    return split(lower(regexp_replace(text, r"[^\p{LD} ]", " ")), " ")


def words(text: Column | str) -> Column:
    """Return the lowercased maximal runs of Unicode letters and digits in order, or null for null text."""
    return array_remove(_lowercase_tokens(text), "")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct :func:`words` in order of first occurrence."""
    return array_except(_lowercase_tokens(text), array(lit("")))


def word_set(text: Column | str) -> Column:
    """Return the distinct :func:`words` sorted by code point, so equal sets produce equal arrays."""
    return sort_array(distinct_words(text))


def terms(text: Column | str) -> Column:
    """Return the distinct terms used as model features: words, and individual characters for Han script.

    Chinese is written without spaces, so word tokenization would treat whole sentences as single tokens.
    """
    return distinct_words(regexp_replace(text, r"[\u4E00-\u9FFF]", " $0 "))


def split_on_whitespace(text: Column | str) -> Column:
    """Split on ASCII whitespace into non-empty tokens, the unit used for word limits."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def whitespace_token_count(text: Column | str) -> Column:
    """Count tokens as defined by :func:`split_on_whitespace`. Return 0 for null text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def lines(text: Column | str) -> Column:
    """Split on line feeds, keeping empty lines."""
    return split(text, "\n")


def concat_ordered_lines(line: Column, *order_by: Column | str) -> Column:
    """Aggregate the group's lines into a newline-delimited string, sorted by ``order_by`` rather than input order."""
    ordered = sort_array(collect_list(struct(*order_by, line.alias("line"))))
    return array_join(ordered["line"], "\n")


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash to shuffle in place of long text, or null for null text."""
    return unhex(sha2(text, 256))
