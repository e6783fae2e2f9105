"""DuckDB SQL reference queries for the call feed plans."""

from topicloom.plans.shared_sql import (
    CALENDAR_DATE,
    IN_QUARTER,
    LATEST_TRANSCRIPTS,
    SELECTED,
    word_set,
)

SELECTED_CALLS = (
    f"SELECT data_date, contact_id, lang, transcript_masked FROM {SELECTED}"
)

DAILY_CALL_COUNTS = f"""
SELECT data_date, strftime({CALENDAR_DATE}, '%a') AS weekday, count(*) AS calls FROM {SELECTED} GROUP BY data_date
"""

DAILY_VOLUME_ALERTS = f"""
WITH days AS (
    SELECT day::DATE AS call_date, count(contact_id) AS calls
    FROM generate_series(DATE '2025-10-01', DATE '2025-12-31', INTERVAL 1 DAY) AS d(day)
    LEFT JOIN {SELECTED} ON strftime(day, '%Y%m%d')::INT = data_date GROUP BY day
), rated AS (SELECT *, median(calls) OVER (PARTITION BY dayofweek(call_date)) AS usual_calls FROM days)
SELECT *, CASE WHEN calls = 0 THEN 'missing' WHEN calls < usual_calls / 2 THEN 'low'
               WHEN calls > usual_calls * 2 THEN 'high' ELSE 'ok' END AS alert
FROM rated
"""

SELECTION_FUNNEL = f"""
WITH h AS (FROM call_headers WHERE data_date {IN_QUARTER}), t AS (FROM call_transcripts WHERE data_date {IN_QUARTER})
SELECT (SELECT count(*) FROM h) AS header_rows, (SELECT count(*) FROM t) AS transcript_rows,
       count(*) AS paired_rows, count(transcript_masked) AS with_text,
       count(transcript_masked) FILTER (lang = 'English') AS selected_rows, least(selected_rows, 10000) AS sampled_rows,
       ((20000 * sampled_rows + selected_rows) // nullif(2 * selected_rows, 0)) / 100 AS sampled_percent
FROM h JOIN t USING (contact_id)
"""


def _build_feed_report_sql(feed: str, other_feed: str, feed_rules: str) -> str:
    return f"""
SELECT feed, rule_name, bad_rows, total_rows FROM (UNPIVOT (
    SELECT '{feed}' AS feed, count(*) AS total_rows, {feed_rules},
           count(*) FILTER (data_date IS NULL) AS null_date,
           count(data_date) - count({CALENDAR_DATE}) AS invalid_date,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS repeated_row,
           count(*) - count(DISTINCT contact_id) AS repeated_id,
           count(*) FILTER (contact_id NOT IN (SELECT contact_id FROM {other_feed})) AS unmatched_id,
           count(*) FILTER (loaded_at::DATE - {CALENDAR_DATE} > 2) AS late_load
    FROM {feed}
) ON COLUMNS(* EXCLUDE (feed, total_rows)) INTO NAME rule_name VALUE bad_rows)
"""


_HEADER_RULES = """count(*) FILTER (lang IS NULL) AS null_lang,
    count(*) FILTER (lang <> 'English' AND lower(trim(lang, ' ')) = 'english') AS english_variant"""
_TRANSCRIPT_RULES = """count(*) FILTER (transcript_masked IS NULL) AS null_text,
    count(*) FILTER (NOT regexp_matches(transcript_masked, 'CUSTOMER:|AGENT:')) AS no_turns"""

FEED_QUALITY = f"""{_build_feed_report_sql("call_headers", "call_transcripts", _HEADER_RULES)}
UNION ALL {_build_feed_report_sql("call_transcripts", "call_headers", _TRANSCRIPT_RULES)}"""

FEED_MISMATCHES = f"""
WITH h AS (SELECT contact_id, count(*) AS n, min(data_date) AS day FROM call_headers
           WHERE data_date {IN_QUARTER} GROUP BY 1),
     t AS (SELECT contact_id, count(*) AS n, min(data_date) AS day FROM call_transcripts
           WHERE data_date {IN_QUARTER} GROUP BY 1)
SELECT contact_id, coalesce(h.n, 0) AS header_rows, coalesce(t.n, 0) AS transcript_rows,
       header_rows * transcript_rows AS paired_rows,
       CASE WHEN header_rows = 0 THEN 'no_header' WHEN transcript_rows = 0 THEN 'no_transcript'
            WHEN paired_rows > 1 THEN 'multiplied' WHEN h.day <> t.day THEN 'date_differs' END AS problem
FROM h FULL JOIN t USING (contact_id) WHERE problem IS NOT NULL
"""

ASSEMBLED_TRANSCRIPTS = """
SELECT conv_id,
       string_agg(if(role = 'user', 'CUSTOMER: ', 'AGENT: ') || text, chr(10) ORDER BY turn, role, text) AS transcript,
       count(*) AS turns, count(*) FILTER (role = 'user') AS customer_turns
FROM (SELECT DISTINCT * FROM conversations WHERE role IN ('user', 'assistant') AND turn NOTNULL AND text NOTNULL)
GROUP BY conv_id
"""

TRANSCRIPT_TURNS = r"""
SELECT contact_id, loaded_at, generate_subscripts(speakers, 1)::INT AS turn_no, unnest(speakers) AS speaker,
       trim(unnest(said), E' \t\r\n') AS utterance
FROM (SELECT *, regexp_extract_all(transcript_masked, '(CUSTOMER|AGENT):', 1) AS speakers,
             string_split_regex(transcript_masked, 'CUSTOMER:|AGENT:')[2:] AS said
      FROM call_transcripts)
"""

LEXICON_TOPICS = rf"""
WITH texts AS {LATEST_TRANSCRIPTS}, scores AS (
    SELECT contact_id, topic, count(DISTINCT word) AS score
    FROM (SELECT contact_id, unnest({word_set("transcript_masked")}) AS word FROM texts)
    JOIN topic_lexicon ON word = lower(term) GROUP BY ALL HAVING score >= 3
), openings AS (
    SELECT contact_id, string_split(string_split(transcript_masked, 'CUSTOMER:')[2], 'AGENT:')[1] AS said FROM texts
)
SELECT contact_id,
       CASE WHEN said NOTNULL THEN coalesce(array_to_string(regexp_extract_all(said, '[^\s\v]+')[1:300], ' '), '')
       END AS short_summary,
       coalesce(topics, []) AS topics
FROM openings
LEFT JOIN (SELECT contact_id, list(topic ORDER BY score DESC, topic) AS topics FROM scores GROUP BY 1)
USING (contact_id)
"""
