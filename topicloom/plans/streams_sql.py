"""DuckDB SQL for the expected output of the streaming jobs once all input has arrived."""

from topicloom.plans.shared_sql import (
    ALL_REPLIES,
    CALENDAR_DATE,
    EXPLODED_TOPICS,
    IN_QUARTER,
    IS_CURRENT_RUN,
    MEMBER_LINES,
    MENTIONS,
    SELECTED,
    TOPIC_REPLIES,
    decoded,
)

CALLS_PER_DAY_AND_LANGUAGE = f"""
SELECT data_date, lang, strftime({CALENDAR_DATE}, '%a') AS weekday, count(DISTINCT contact_id) AS calls
FROM call_headers WHERE data_date {IN_QUARTER} GROUP BY data_date, lang
"""

QUEUED_CALLS = f"""
SELECT data_date, contact_id, lang, transcript_masked, greatest(header_loaded_at, transcript_loaded_at) AS ready_at
FROM {SELECTED} WHERE ready_at <= least(header_loaded_at, transcript_loaded_at) + INTERVAL 7 DAY
"""

CALL_ANSWERS = f"""
SELECT contact_id,
       CASE WHEN outcome = 'ok' THEN 'answered'
            WHEN max(attempt) OVER (PARTITION BY contact_id) = 3 THEN 'exhausted' ELSE 'waiting' END AS state,
       CASE WHEN outcome = 'ok' THEN r.reply_id END AS reply_id, short_summary, topics
FROM {TOPIC_REPLIES} r WHERE attempt BETWEEN 1 AND 3
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY outcome <> 'ok', attempt, r.reply_id) = 1
"""

LIVE_VOCABULARY = f"""
SELECT lang, topic, level1, count(*) AS mentions, min(saved_at) AS first_seen, max(saved_at) AS last_seen
FROM {MENTIONS} GROUP BY ALL HAVING count(*) >= 2
"""

UNKNOWN_TOPIC_ALERTS = f"""
SELECT topic, min(seen) AS first_seen, list(seen ORDER BY seen)[3] AS alerted_at
FROM (SELECT topic, contact_id, min(saved_at) AS seen FROM {EXPLODED_TOPICS} WHERE topic IS NOT NULL GROUP BY ALL)
ANTI JOIN (SELECT unnest([line, topic]) AS topic FROM {MEMBER_LINES} WHERE {IS_CURRENT_RUN}) USING (topic)
GROUP BY topic HAVING count(*) >= 3
"""

REPLY_HEALTH = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(15 * back) AS window_start, count(*) AS replies,
       count(answer) AS answered, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status = 401) AS unauthorized, count(answer) / count(*) AS answer_rate
FROM {decoded("topic")}, range(4) AS r(back) GROUP BY window_start
"""

THROTTLE_EPISODES = f"""
WITH marked AS (
    SELECT phase, received_at,
           received_at - lag(received_at) OVER (PARTITION BY phase ORDER BY received_at) > INTERVAL 5 MINUTE AS opens
    FROM {ALL_REPLIES} WHERE http_status = 429
)
SELECT phase, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS replies
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY phase ORDER BY received_at) AS episode FROM marked)
GROUP BY phase, episode
"""
