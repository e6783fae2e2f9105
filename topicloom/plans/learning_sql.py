"""DuckDB SQL for cue words, the only learned table that is a simple count aggregation."""

from topicloom.plans.shared_sql import EXPLODED_TOPICS, LATEST_TRANSCRIPTS, word_set

CUE_WORDS = f"""
WITH labels AS (SELECT DISTINCT contact_id, level1 FROM {EXPLODED_TOPICS} SEMI JOIN topic_categories USING (level1)),
spoken AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS word_calls
    FROM (SELECT contact_id, unnest({word_set("transcript_masked")}) AS word
          FROM {LATEST_TRANSCRIPTS} SEMI JOIN labels USING (contact_id))
), shares AS (
    SELECT level1, word, count(*) AS category_calls, word_calls, count(*) / word_calls AS cue_share
    FROM spoken JOIN labels USING (contact_id) GROUP BY level1, word, word_calls HAVING count(*) >= 5
)
SELECT level1, row_number() OVER (PARTITION BY level1 ORDER BY cue_share DESC, category_calls DESC, word)::INT AS place,
       * EXCLUDE (level1)
FROM shares QUALIFY place <= 20
"""
