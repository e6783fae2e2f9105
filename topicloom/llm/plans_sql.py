"""Brute-force DuckDB SQL reference implementations of the corpus jobs, used by the tests to validate job output."""

from topicloom.llm.quality import RULES, STOP_WORDS

_TOKENIZED_DOCS = r"""(
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""


def _repeated_words(ngram_size: int, partition_by: str) -> str:
    """Build a subquery for the ``(doc, place)`` positions of words in n-grams repeated within a window partition."""
    return f"""(
        SELECT DISTINCT doc, unnest(range(start, start + {ngram_size})) AS place FROM (
            SELECT doc, start, list(word) OVER (
                PARTITION BY doc ORDER BY start ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS phrase
            FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
        ) WHERE len(phrase) = {ngram_size} QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1
    )"""


WITHOUT_REPEATED_WORDS = f"""
WITH split AS MATERIALIZED {_TOKENIZED_DOCS}, kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN {_repeated_words(35, "phrase")} USING (doc, place) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remainder, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc)
"""

_STOP_SPELLINGS = [
    spelling for word in STOP_WORDS for spelling in (word, word.capitalize())
]
_FAILED_RULES = ", ".join(
    f"CASE WHEN {signal} / nullif({denominator or 1}, 0) NOT BETWEEN {lower or 0} AND {upper or 1e99} THEN '{name}' END"
    for name, signal, denominator, lower, upper in RULES
)

QUALITY_VERDICTS = rf"""
WITH split AS MATERIALIZED {_TOKENIZED_DOCS}, signals AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) AS n_lines, n_lines - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           len([word FOR word IN words IF word IN {_STOP_SPELLINGS}]) AS n_stop_words,
           len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM split
    LEFT JOIN (SELECT doc, count(*) AS repeated FROM {_repeated_words(3, "doc, phrase")} GROUP BY doc) USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, len(failed_rules) = 0 AS kept, failed_rules
FROM (SELECT *, [name FOR name IN [{_FAILED_RULES}] IF name IS NOT NULL] AS failed_rules FROM signals)
"""
