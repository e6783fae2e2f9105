"""DuckDB SQL queries for the final topic lists."""

from topicloom.plans.shared_sql import (
    EXPLODED_TOPICS,
    FINAL_LISTS,
    IS_CURRENT_RUN,
    IS_SIMILAR,
    MEMBER_LINES,
    SIMILARITY,
    word_set,
)

DISTINCT_NAMES = """
SELECT run_id, lang, topic, description, mentions FROM consolidated_topics
QUALIFY row_number() OVER (PARTITION BY run_id, topic ORDER BY mentions DESC, lang, description NULLS LAST) = 1
"""

DUPLICATE_NAMES = """
SELECT run_id, topic, count(*) AS group_count, count(DISTINCT lang) AS languages,
       first(group_id ORDER BY mentions DESC, lang, description NULLS LAST, group_id) AS kept_group_id,
       max(mentions) AS kept_mentions, (sum(mentions) - max(mentions))::BIGINT AS lost_mentions
FROM consolidated_topics GROUP BY run_id, topic HAVING count(*) > 1
"""

THRESHOLD_CURVE = """
WITH curve AS (
    SELECT run_id, t::INT AS threshold, count(*) FILTER (weight >= t) AS topics,
           coalesce(sum(weight) FILTER (weight >= t), 0)::BIGINT AS mentions
    FROM (SELECT run_id, max(mentions) AS weight FROM consolidated_topics GROUP BY run_id, topic), range(1, 101) AS r(t)
    GROUP BY run_id, t
)
SELECT *, mentions / nullif(first(mentions) OVER (PARTITION BY run_id ORDER BY threshold), 0) AS mention_share,
       threshold = coalesce(min(threshold) FILTER (topics <= 300) OVER (PARTITION BY run_id), 100) AS chosen
FROM curve
"""

THRESHOLDS = f"SELECT * EXCLUDE (chosen) FROM ({THRESHOLD_CURVE}) WHERE chosen"

EXPORTED_TAGS = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY topic NULLS FIRST)::INT AS record_no,
       topic AS tag, description
FROM {FINAL_LISTS}
"""

_COVERED_LINES = f"""(
    SELECT DISTINCT run_id, topic AS tag, line FROM {MEMBER_LINES} SEMI JOIN {FINAL_LISTS} USING (run_id, topic)
)"""

TAG_SUCCESSORS = f"""
WITH covered AS MATERIALIZED {_COVERED_LINES}, later AS (FROM covered WHERE {IS_CURRENT_RUN}),
earlier AS (FROM covered WHERE run_id = (SELECT max(run_id) FROM consolidated_topics WHERE NOT {IS_CURRENT_RUN})),
shared AS (SELECT e.tag, l.tag AS new_tag, count(*) AS n FROM earlier e JOIN later l USING (line) GROUP BY ALL),
heirs AS (SELECT tag, first(new_tag ORDER BY n DESC, new_tag) AS heir FROM shared GROUP BY tag),
moves AS (
    SELECT tag, wordings, CASE WHEN tag IN (SELECT tag FROM later) THEN tag ELSE heir END AS new_tag
    FROM (SELECT tag, count(*) AS wordings FROM earlier GROUP BY tag) LEFT JOIN heirs USING (tag)
)
SELECT tag, wordings, new_tag, coalesce(n, 0) AS shared_wordings,
       CASE WHEN new_tag = tag THEN 'kept' WHEN new_tag IS NULL THEN 'retired' ELSE 'replaced' END AS change
FROM moves LEFT JOIN shared USING (tag, new_tag)
"""

TAGGED_CALLS = f"""
SELECT contact_id, tag, count(DISTINCT line) AS raw_topics
FROM (SELECT DISTINCT contact_id FROM call_topics) LEFT JOIN (
    SELECT contact_id, tag, line FROM {EXPLODED_TOPICS} JOIN {_COVERED_LINES} ON topic = line WHERE {IS_CURRENT_RUN}
) USING (contact_id) GROUP BY ALL
"""

COVERAGE = f"""
WITH mentions AS (SELECT topic AS line FROM {EXPLODED_TOPICS} WHERE topic IS NOT NULL), per_run AS (
    SELECT run_id, count(m.line) FILTER (covered.line IS NOT NULL) AS covered_mentions,
           count(m.line) FILTER (covered.line IS NULL) AS cut_mentions, (SELECT count(*) FROM mentions) AS total
    FROM (SELECT DISTINCT run_id, line FROM {MEMBER_LINES}) known
    LEFT JOIN (SELECT DISTINCT run_id, line FROM {_COVERED_LINES}) covered USING (run_id, line)
    LEFT JOIN mentions m ON m.line = known.line GROUP BY run_id
)
SELECT * EXCLUDE (total), total - covered_mentions - cut_mentions AS unknown_mentions,
       covered_mentions / nullif(total, 0) AS coverage
FROM per_run
"""

NEAREST_TAGS = f"""
WITH raw AS (
    SELECT *, {word_set("level3")} AS words
    FROM (SELECT DISTINCT topic, level1, level2, level3 FROM {EXPLODED_TOPICS} WHERE level3 IS NOT NULL)
), tags AS (
    SELECT *, {word_set("level3")} AS words FROM {FINAL_LISTS} WHERE {IS_CURRENT_RUN} AND level3 IS NOT NULL
), best AS (
    SELECT a.topic, b.topic AS tag, {SIMILARITY} AS similarity FROM raw a JOIN tags b USING (level1) WHERE {IS_SIMILAR}
    QUALIFY row_number() OVER (PARTITION BY a.topic ORDER BY round(similarity, 12) DESC, tag) = 1
)
SELECT topic, tag, similarity FROM raw LEFT JOIN best USING (topic)
"""
