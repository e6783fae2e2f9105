"""DuckDB SQL queries on model-generated topic groups."""

from topicloom.plans.shared_sql import (
    BEST_GROUP_REPLIES,
    CITED_INDEXES,
    DESCRIPTION,
    IS_SIMILAR,
    LEVELS,
    MEMBER_LINES,
    connected_components,
    top_keywords,
    topic_level,
    word_set,
)

_MEMBERS = f"(FROM {CITED_INDEXES} JOIN run_vocabulary USING (run_id, topic_index))"

GROUP_MEMBERS = f"SELECT run_id, level1, group_no, member_no, topic_index, lang, topic, mentions FROM {_MEMBERS}"

GROUP_ROLLUP = f"""
SELECT run_id, lang, index_group, string_agg(topic, chr(10) ORDER BY topic_index) AS topics_list,
       sum(mentions)::BIGINT AS mentions
FROM {_MEMBERS} GROUP BY ALL
"""

GROUP_SLIPS = f"""
WITH entries AS (SELECT *, {topic_level(1)} AS own_level1 FROM run_vocabulary), used AS (
    SELECT run_id, level1, topic_index, count(*) AS times FROM {CITED_INDEXES} WHERE topic_index NOTNULL GROUP BY ALL
), asked AS (
    SELECT run_id, level1, topic_index FROM entries JOIN {BEST_GROUP_REPLIES} USING (run_id)
    WHERE level1 = own_level1 AND outcome = 'ok'
)
SELECT run_id, level1, topic_index,
       CASE WHEN topic IS NULL THEN 'invented' WHEN own_level1 <> level1 THEN 'foreign'
            WHEN times > 1 THEN 'doubled' WHEN times IS NULL THEN 'forgotten' END AS problem,
       coalesce(times, 0) AS times_used, mentions
FROM (FROM used FULL JOIN asked USING (run_id, level1, topic_index)) LEFT JOIN entries USING (run_id, topic_index)
WHERE problem IS NOT NULL
"""

_ENTRY_LINKS = """(
    SELECT [run_id, a.topic_index], [run_id, b.topic_index]
    FROM members a JOIN members b USING (run_id, level1, group_no)
)"""

REPAIRED_GROUPS = f"""
WITH members AS MATERIALIZED {_MEMBERS}
SELECT run_id, topic_index, root[2] AS group_index, count(*) OVER (PARTITION BY root) AS group_size,
       sum(mentions) OVER (PARTITION BY root)::BIGINT AS group_mentions
FROM run_vocabulary JOIN {connected_components("(SELECT [run_id, topic_index] FROM run_vocabulary)", _ENTRY_LINKS)}
ON node = [run_id, topic_index]
"""

RULE_NAMES = f"""
WITH members AS (SELECT DISTINCT run_id, lang, index_group, topic_index, topic, mentions FROM {_MEMBERS})
SELECT run_id, lang, index_group, topic, coalesce(keywords, []) AS keywords, {DESCRIPTION}
FROM (SELECT run_id, lang, index_group, first(topic ORDER BY mentions DESC, topic_index) AS topic
      FROM members GROUP BY ALL)
LEFT JOIN {top_keywords("members", "run_id, lang, index_group")} USING (run_id, lang, index_group)
"""

RULE_AGREEMENT = f"""
WITH entries AS MATERIALIZED (
    SELECT *, {word_set("level3")} AS words FROM (
        SELECT *, {LEVELS}
        FROM (SELECT run_id, lang, line AS topic, list(group_id) AS groups FROM {MEMBER_LINES} GROUP BY 1, 2, 3)
    ) WHERE level3 IS NOT NULL
), pairs AS (
    SELECT run_id, list_has_any(a.groups, b.groups) AS by_model, {IS_SIMILAR} AS by_rule
    FROM entries a JOIN entries b USING (run_id, lang, level1) WHERE a.topic < b.topic
)
SELECT run_id, count(*) FILTER (by_model) AS model_pairs, count(*) FILTER (by_rule) AS rule_pairs,
       count(*) FILTER (by_model AND by_rule) AS shared_pairs,
       shared_pairs / nullif(rule_pairs, 0) AS pair_precision, shared_pairs / nullif(model_pairs, 0) AS pair_recall
FROM (SELECT DISTINCT run_id FROM consolidated_topics) LEFT JOIN pairs USING (run_id) GROUP BY run_id
"""

CONSENSUS_GROUPS = f"""
WITH listed AS MATERIALIZED (SELECT run_id, group_id, line FROM {MEMBER_LINES}),
topics AS MATERIALIZED (SELECT line AS topic, list(DISTINCT run_id) AS run_ids FROM listed GROUP BY line),
together AS (
    SELECT a.line AS one, b.line AS other, count(DISTINCT run_id) AS times
    FROM listed a JOIN listed b USING (run_id, group_id) WHERE a.line < b.line GROUP BY ALL
), agreed AS (
    SELECT one, other FROM together JOIN topics a ON a.topic = one JOIN topics b ON b.topic = other
    WHERE times >= 2 AND 2 * times > len(list_intersect(a.run_ids, b.run_ids))
)
SELECT topic, len(run_ids) AS runs, first(topic) OVER (PARTITION BY root ORDER BY runs DESC, topic) AS group_topic,
       count(*) OVER (PARTITION BY root) AS group_size
FROM topics JOIN {connected_components("(SELECT topic FROM topics)", "agreed")} ON node = topic
"""
