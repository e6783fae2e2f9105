"""DuckDB SQL for the end-to-end mining pipeline."""

from topicloom.plans.phases_sql import GENERATED_TOPICS
from topicloom.plans.shared_sql import (
    DESCRIPTION,
    LEVELS,
    IS_WELL_FORMED,
    final_lists,
    top_keywords,
    similar_groups,
)

MINED_VOCABULARY = f"""(
    SELECT topic, {LEVELS}, count(*) AS mentions FROM (SELECT unnest(topics) AS topic FROM ({GENERATED_TOPICS}))
    WHERE {IS_WELL_FORMED} GROUP BY topic HAVING count(*) >= 2
)"""

MINED_GROUPS = f"""(
    WITH grouped AS MATERIALIZED {similar_groups(MINED_VOCABULARY)}
    SELECT 1 AS run_id, 'English' AS lang, topic, members, mentions, {DESCRIPTION}
    FROM (SELECT root, first(topic ORDER BY mentions DESC, topic) AS topic, count(*) AS members,
                 sum(mentions)::BIGINT AS mentions
          FROM grouped GROUP BY root)
    LEFT JOIN {top_keywords("grouped", "root")} USING (root)
)"""

MINED_TAXONOMY = f"""
SELECT topic, level1, level2, level3, description, members, mentions, threshold FROM {final_lists(MINED_GROUPS)}
"""
