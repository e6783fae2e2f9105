"""DuckDB SQL queries for call topics."""

from topicloom.plans.shared_sql import (
    WORD_UNION_SIZE,
    CALENDAR_DATE,
    EXPLODED_TOPICS,
    IS_SIMILAR,
    MENTIONS,
    NUMBERED_LINE,
    WORD_INTERSECTION_SIZE,
    SIMILARITY,
    VOCABULARY,
    similar_groups,
    word_set,
)

TOPIC_COUNTS = f"""
SELECT lang, topic, count(*) AS mentions, level1, level2, level3 FROM {EXPLODED_TOPICS} WHERE topic IS NOT NULL GROUP BY ALL
"""

TOPIC_LIST_LINES = f"""
SELECT level1, row_number() OVER (PARTITION BY level1 ORDER BY topic_index) AS line_no, {NUMBERED_LINE} AS line
FROM {VOCABULARY}
"""

TOPIC_LIST_CHUNKS = f"""
SELECT level1, (start // 2000)::BIGINT AS chunk_no, min(topic_index) AS first_index, count(*) AS entries,
       string_agg({NUMBERED_LINE}, chr(10) ORDER BY topic_index) AS topics_list
FROM (
    SELECT *, sum(size) OVER (PARTITION BY level1 ORDER BY topic_index) - size AS start
    FROM (SELECT *, length({NUMBERED_LINE}) + 1 AS size FROM {VOCABULARY})
) GROUP BY ALL
"""

REJECTED_TOPICS = f"""
SELECT * FROM (
    SELECT lang, topic, mentions,
           CASE WHEN topic IS NULL THEN 'null_topic'
                WHEN level1 NOT IN (SELECT level1 FROM topic_categories) THEN 'unknown_level1'
                WHEN level3 IS NULL THEN 'too_shallow' WHEN mentions = 1 THEN 'rare' END AS reason
    FROM (SELECT lang, topic, level1, level3, count(*) AS mentions FROM {EXPLODED_TOPICS} GROUP BY ALL)
) WHERE reason IS NOT NULL
"""

SPELLING_VARIANTS = rf"""
WITH spellings AS (
    SELECT topic, count(*) AS mentions,
           list_transform(string_split(regexp_replace(lower(topic), '[ \t\r\n\xA0]+', ' ', 'g'), '|'),
                          lambda piece: trim(piece, ' ')) AS form
    FROM {EXPLODED_TOPICS} WHERE topic IS NOT NULL GROUP BY topic
)
SELECT topic, mentions, first(topic) OVER (PARTITION BY form ORDER BY mentions DESC, topic) AS preferred_topic,
       sum(mentions) OVER (PARTITION BY form)::BIGINT AS total_mentions
FROM spellings QUALIFY count(*) OVER (PARTITION BY form) > 1
"""

VOCABULARY_GROWTH = f"""
SELECT data_date, count(*) AS mentions, count(*) FILTER (nth = 1) AS new_topics,
       sum(count(*) FILTER (nth = 1)) OVER (ORDER BY data_date)::BIGINT AS total_topics,
       sum(count(*) FILTER (nth = 2)) OVER (ORDER BY data_date)::BIGINT AS kept_topics
FROM (SELECT data_date, row_number() OVER (PARTITION BY topic ORDER BY data_date) AS nth
      FROM {MENTIONS} WHERE {CALENDAR_DATE} IS NOT NULL)
GROUP BY data_date
"""

TOPIC_HIERARCHY = f"""
WITH m AS {MENTIONS}
SELECT 3 AS depth, level1, level2, level3, count(*) AS mentions, count(DISTINCT contact_id) AS calls,
       count(*) / sum(count(*)) OVER (PARTITION BY level1, level2) AS share_of_parent
FROM m GROUP BY level1, level2, level3
UNION ALL SELECT 2, level1, level2, NULL, count(*), count(DISTINCT contact_id),
       count(*) / sum(count(*)) OVER (PARTITION BY level1) FROM m GROUP BY level1, level2
UNION ALL SELECT 1, level1, NULL, NULL, count(*), count(DISTINCT contact_id),
       count(*) / sum(count(*)) OVER () FROM m GROUP BY level1
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), count(DISTINCT contact_id), NULL FROM m HAVING count(*) > 0
"""

TOP_TOPICS = f"""
SELECT lang, level1, row_number() OVER (PARTITION BY lang, level1 ORDER BY count(*) DESC, topic)::INT AS place,
       topic, count(*) AS calls, list(contact_id ORDER BY latest DESC, contact_id)[1:3] AS example_calls
FROM (SELECT lang, level1, topic, contact_id, max(saved_at) AS latest FROM {MENTIONS} GROUP BY ALL)
GROUP BY lang, level1, topic QUALIFY place <= 10
"""

_WEEK = f"date_trunc('week', {CALENDAR_DATE})::DATE AS week_start"

WEEKLY_SHARES = f"""
WITH weeks AS (
    SELECT {_WEEK}, count(DISTINCT contact_id) AS all_calls FROM call_topics WHERE week_start NOTNULL GROUP BY 1
), grid AS (
    SELECT week_start, level1, all_calls, count(DISTINCT contact_id) AS calls
    FROM (FROM weeks, topic_categories)
    LEFT JOIN (SELECT {_WEEK}, level1, contact_id FROM {EXPLODED_TOPICS}) USING (week_start, level1) GROUP BY ALL
)
SELECT g.week_start, g.level1, g.calls, g.calls / g.all_calls AS call_share, g.calls - p.calls AS calls_change
FROM grid g LEFT JOIN grid p ON p.level1 = g.level1 AND p.week_start = g.week_start - 7
"""

_CALLS_PER_PERIOD = """count(DISTINCT contact_id) FILTER (data_date BETWEEN 20251001 AND 20251130) AS calls_before,
    count(DISTINCT contact_id) FILTER (data_date BETWEEN 20251201 AND 20251231) AS calls_after"""

EMERGING_TOPICS = f"""
SELECT topic, calls_before, calls_after, later / earlier AS growth, if(later > earlier, 'rising', 'fading') AS trend
FROM (
    SELECT t.*, (t.calls_after + 1) * (n.calls_before + 1) AS later,
           (t.calls_before + 1) * (n.calls_after + 1) AS earlier
    FROM (SELECT topic, {_CALLS_PER_PERIOD} FROM {EXPLODED_TOPICS} WHERE topic IS NOT NULL GROUP BY topic) t,
         (SELECT {_CALLS_PER_PERIOD} FROM call_topics) n
) WHERE calls_before + calls_after >= 5 AND (later >= 3 * earlier OR 3 * later <= earlier)
"""

TOPIC_COOCCURRENCE = f"""
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS calls
    FROM (SELECT DISTINCT contact_id, topic FROM {EXPLODED_TOPICS} WHERE topic IS NOT NULL)
)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS calls_both, a.calls AS calls_a, b.calls AS calls_b,
       count(*) * (SELECT count(DISTINCT contact_id) FROM sets) / (a.calls * b.calls) AS lift
FROM sets a JOIN sets b USING (contact_id) WHERE a.topic < b.topic
GROUP BY a.topic, b.topic, a.calls, b.calls HAVING count(*) >= 3
"""

_POOLED_TOPIC_COUNTS = f"""(
    SELECT topic, level1, level2, level3, count(*) AS mentions FROM {MENTIONS} GROUP BY ALL HAVING count(*) >= 2
)"""

SIMILAR_TOPIC_PAIRS = f"""
WITH worded AS (SELECT *, {word_set("level3")} AS words FROM {_POOLED_TOPIC_COUNTS})
SELECT a.topic AS topic_a, b.topic AS topic_b, level1, {SIMILARITY} AS similarity
FROM worded a JOIN worded b USING (level1) WHERE a.topic < b.topic AND {IS_SIMILAR}
"""

SIMILAR_TOPIC_GROUPS = f"""
SELECT topic, mentions, root AS group_topic, count(*) OVER (PARTITION BY root) AS group_size,
       sum(mentions) OVER (PARTITION BY root)::BIGINT AS group_mentions
FROM {similar_groups(_POOLED_TOPIC_COUNTS)}
"""

SIMILAR_RAW_TOPICS = f"""
WITH worded AS MATERIALIZED (
    SELECT topic, {word_set("topic")} AS words FROM (SELECT DISTINCT topic FROM {EXPLODED_TOPICS})
), spread AS (SELECT topic, len(words) AS size, unnest(words) AS word FROM worded), close AS (
    SELECT a.topic AS topic_a, b.topic AS topic_b FROM spread a JOIN spread b USING (word) WHERE a.topic < b.topic
    GROUP BY a.topic, b.topic, a.size HAVING 2 * count(*) > a.size
)
SELECT topic_a, topic_b, {WORD_INTERSECTION_SIZE} / {WORD_UNION_SIZE} AS similarity
FROM close JOIN worded a ON a.topic = topic_a JOIN worded b ON b.topic = topic_b
WHERE 5 * {WORD_INTERSECTION_SIZE} >= 4 * {WORD_UNION_SIZE}
"""
