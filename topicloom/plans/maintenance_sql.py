"""DuckDB SQL that computes the final state of each stored table in a single query."""

from topicloom.plans.shared_sql import (
    BEST_TOPIC_REPLIES,
    FINAL_LISTS,
    MENTIONS,
    SELECTED,
)

CURRENT_CALLS = """
SELECT contact_id, lang, h.data_date, transcript_masked,
       h.loaded_at AS header_loaded_at, t.loaded_at AS transcript_loaded_at
FROM (FROM call_headers QUALIFY 1 = row_number() OVER (
        PARTITION BY contact_id ORDER BY loaded_at DESC, data_date DESC NULLS LAST, lang DESC NULLS LAST)) h
FULL JOIN (FROM call_transcripts QUALIFY 1 = row_number() OVER (
        PARTITION BY contact_id ORDER BY loaded_at DESC, transcript_masked DESC NULLS LAST)) t USING (contact_id)
"""

MERGED_CALL_TOPICS = f"""
SELECT contact_id, data_date, lang, answer.*, merge_action FROM (
    SELECT contact_id, data_date, lang,
           CASE WHEN saved_at IS NULL THEN 'inserted' WHEN reply_id IS NULL THEN 'kept'
                WHEN received_at > saved_at OR status_code IS DISTINCT FROM '200' THEN 'updated'
                ELSE 'kept' END AS merge_action,
           if(merge_action = 'kept', struct_pack(status_code, s.short_summary, s.topics, saved_at),
              {{status_code: http_status::VARCHAR, short_summary: w.short_summary, topics: w.topics,
               saved_at: received_at}}) AS answer
    FROM call_topics s FULL JOIN (FROM {BEST_TOPIC_REPLIES} WHERE outcome = 'ok') w USING (contact_id)
)
"""

BACKFILLED_CALLS = f"""
SELECT data_date, contact_id, lang, transcript_masked FROM {SELECTED}
WHERE data_date BETWEEN 20251101 AND 20251130 OR greatest(header_loaded_at, transcript_loaded_at) < '2025-12-01'
"""

EXTENDED_VOCABULARY = f"""
SELECT row_number() OVER (ORDER BY is_new, topic, lang NULLS FIRST) AS topic_index, * FROM (
    SELECT lang, topic, count(*) AS mentions, count(*) FILTER (saved_at < '2025-12-01') < 2 AS is_new
    FROM {MENTIONS} GROUP BY lang, topic HAVING count(*) >= 2
)
"""

TAXONOMY_HISTORY = f"""
WITH runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS run_before, run_id = max(run_id) OVER () AS is_last
    FROM (SELECT DISTINCT run_id FROM consolidated_topics)
), listed AS (
    SELECT *, run_before IS DISTINCT FROM lag(run_id) OVER (PARTITION BY topic ORDER BY run_id) AS returned
    FROM {FINAL_LISTS} JOIN runs USING (run_id) WHERE topic IS NOT NULL
)
SELECT topic, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS runs,
       arg_max(mentions, run_id) AS last_mentions, bool_or(is_last) AS is_current
FROM (SELECT *, sum(returned::INT) OVER (PARTITION BY topic ORDER BY run_id) AS stretch FROM listed)
GROUP BY topic, stretch
"""
