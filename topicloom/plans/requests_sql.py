"""DuckDB SQL queries for requests and retries."""

from topicloom.plans.phases_sql import NAMED_GROUPS
from topicloom.plans.shared_sql import ALL_REPLIES, RUN_LISTS, SELECTED, decoded

_LOCALIZED_SYSTEM_TEXT = "replace(system_text, '//LANGUAGE//', lang)"


def _requests(
    relation: str, key_columns: str, phase: str, system_prompt: str, max_tokens: int
) -> str:
    return f"""
SELECT {key_columns}, instruction AS system_text, user_text,
       json_object('messages', [{{role: 'system', content: instruction}}, {{role: 'user', content: user_text}}],
                   'model', model_name, 'temperature', 0.0::DOUBLE, 'seed', 42,
                   'max_tokens', {max_tokens})::VARCHAR AS body
FROM (SELECT *, {system_prompt} AS instruction FROM {relation} JOIN prompt_templates ON phase = '{phase}')
"""


_LATEST_SELECTED = f"""(
    SELECT *, transcript_masked AS user_text FROM {SELECTED}
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY transcript_loaded_at DESC, transcript_masked DESC) = 1
)"""
_LISTS = f"(SELECT *, topics_list AS user_text FROM {RUN_LISTS})"
_GROUPS = "(SELECT *, topics_list AS user_text FROM consolidated_topics)"
_UNSENT_GROUPS = f"(SELECT *, topics_list AS user_text FROM ({NAMED_GROUPS}) WHERE status_code = 'missing')"

TOPIC_REQUESTS = _requests(
    _LATEST_SELECTED, "contact_id", "topic", _LOCALIZED_SYSTEM_TEXT, 1000
)
GROUP_REQUESTS = _requests(
    _LISTS, "run_id, level1, entries", "group", "system_text", 16384
)
NAME_REQUESTS = _requests(_GROUPS, "group_id", "name", _LOCALIZED_SYSTEM_TEXT, 16384)
UNNAMED_GROUP_REQUESTS = _requests(
    _UNSENT_GROUPS, "run_id, lang, index_group", "name", _LOCALIZED_SYSTEM_TEXT, 16384
)

PENDING_CALLS = f"""
SELECT contact_id, coalesce(max(attempt), 0) AS last_attempt,
       CASE last_attempt WHEN 0 THEN 'unsent' WHEN 3 THEN 'exhausted' ELSE 'interrupted' END AS state
FROM (SELECT DISTINCT contact_id FROM {SELECTED})
LEFT JOIN (FROM {decoded("topic")} WHERE attempt BETWEEN 1 AND 3) USING (contact_id)
GROUP BY contact_id HAVING count(answer) = 0
"""

RETRY_PLAN = f"""
WITH counted AS (
    SELECT *, bool_or(outcome = 'ok') OVER (PARTITION BY phase, request) AS answered,
           CASE WHEN body IS NULL THEN 'resend' WHEN phase = 'topic' AND outcome = 'not_json' THEN 'reseed'
                WHEN http_status = 429 THEN 'back_off' WHEN http_status = 401 THEN 'new_token'
                WHEN phase = 'topic' THEN 'wait' ELSE 'reseed' END AS action
    FROM {ALL_REPLIES} WHERE attempt BETWEEN 1 AND max_attempts
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY phase, request, attempt)
)
SELECT phase, arg_max(reply_id, attempt) AS reply_id, max(attempt) + 1 AS next_attempt,
       arg_max(action, attempt) AS next_action, (42 + count(*) FILTER (action = 'reseed'))::INT AS next_seed,
       CASE next_action WHEN 'back_off' THEN 60 * 3 ** (max(attempt) - 1) WHEN 'wait' THEN 3 ELSE 0
       END::BIGINT AS delay_seconds
FROM counted WHERE NOT answered GROUP BY phase, request, max_attempts HAVING max(attempt) < max_attempts
"""

FAILED_TOPIC_LISTS = f"""
SELECT run_id, level1, string_split(topics_list, chr(10))[1] AS first_line, entries, mentions, last_status
FROM {RUN_LISTS} JOIN (
    SELECT run_id, level1, last(http_status ORDER BY attempt, reply_id) AS last_status
    FROM {decoded("group")} WHERE attempt BETWEEN 1 AND 3 GROUP BY ALL HAVING max(attempt) = 3 AND count(answer) = 0
) USING (run_id, level1)
"""
