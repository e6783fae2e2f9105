"""DuckDB SQL for the outputs of the single-phase jobs."""

from topicloom.plans.groups_sql import GROUP_ROLLUP
from topicloom.plans.shared_sql import (
    BEST_GROUP_REPLIES,
    BEST_NAME_REPLIES,
    BEST_TOPIC_REPLIES,
    FINAL_LISTS,
    RUN_LISTS,
    SELECTED,
    STATUS_CODE,
    VOCABULARY,
    final_lists,
)

GENERATED_TOPICS = f"""
SELECT data_date, contact_id, lang, transcript_masked, {STATUS_CODE}, short_summary, topics
FROM {SELECTED} LEFT JOIN {BEST_TOPIC_REPLIES} USING (contact_id)
"""

NUMBERED_VOCABULARY = f"SELECT * FROM {VOCABULARY}"

GROUPED_LISTS = f"""
SELECT run_id, level1, topics_list, {STATUS_CODE}, index_groups
FROM {RUN_LISTS} LEFT JOIN {BEST_GROUP_REPLIES} USING (run_id, level1)
"""

NAMED_GROUPS = f"""
SELECT run_id, lang, index_group, topics_list, mentions, {STATUS_CODE}, topic, description
FROM ({GROUP_ROLLUP}) LEFT JOIN {BEST_NAME_REPLIES} USING (run_id, lang, index_group)
"""

_FINAL_COLUMNS = (
    "run_id, lang, level1, level2, level3, topic, description, mentions, threshold"
)

FINALIZED_TOPICS = f"SELECT {_FINAL_COLUMNS} FROM {FINAL_LISTS}"

FINISHED_RUNS = f"SELECT {_FINAL_COLUMNS} FROM {final_lists(f'({NAMED_GROUPS})')}"
