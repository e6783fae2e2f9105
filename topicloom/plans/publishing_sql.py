"""DuckDB SQL for validating runs before publication."""

from topicloom.plans.phases_sql import FINISHED_RUNS, GROUPED_LISTS, NAMED_GROUPS

_COUNTS = "run_id, count(*) AS asked, count(*) FILTER (status_code IN ('failed', 'missing')) AS lost"

RUN_VERDICTS = f"""
SELECT * EXCLUDE (topics),
       max(run_id) FILTER (verdict = 'published') OVER (ORDER BY run_id) AS live_run_id,
       arg_max(topics, run_id) FILTER (verdict = 'published') OVER (ORDER BY run_id) AS live_topics
FROM (
    SELECT run_id, l.asked AS topic_lists, l.lost AS unanswered_lists,
           coalesce(g.asked, 0) AS topic_groups, coalesce(g.lost, 0) AS unanswered_groups, topics,
           CASE WHEN 10 * l.lost > l.asked THEN 'grouping_failed' WHEN 10 * g.lost > g.asked THEN 'naming_failed'
                WHEN named > 0 THEN 'published' ELSE 'empty' END AS verdict
    FROM (SELECT {_COUNTS} FROM ({GROUPED_LISTS}) GROUP BY ALL) l
    LEFT JOIN (SELECT {_COUNTS} FROM ({NAMED_GROUPS}) GROUP BY ALL) g USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS topics, count(topic) AS named FROM ({FINISHED_RUNS}) GROUP BY ALL)
        USING (run_id)
)
"""
