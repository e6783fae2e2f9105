"""DuckDB SQL queries for model replies and saved answers."""

from topicloom.plans.shared_sql import (
    ALL_REPLIES,
    EXPLODED_TOPICS,
    GROUP_REPLIES,
    LEVELS,
    NAME_REPLIES,
    TOPIC_REPLIES,
    decoded,
    json_integer,
    topic_level,
)

DECODED_TOPIC_REPLIES = f"SELECT reply_id, contact_id, attempt, outcome, short_summary, topics FROM {TOPIC_REPLIES}"

DECODED_GROUP_REPLIES = f"SELECT reply_id, run_id, level1, attempt, outcome, index_groups FROM {GROUP_REPLIES}"

DECODED_NAME_REPLIES = f"""
SELECT reply_id, run_id, lang, index_group, attempt, outcome, topic, description FROM {NAME_REPLIES}
"""

DECIDING_REPLIES = f"""
SELECT contact_id, outcome = 'ok' AS answered, reply_id, attempt, http_status,
       count(*) OVER per_call AS replies, count(*) FILTER (outcome <> 'ok') OVER per_call AS failed_replies
FROM {decoded("topic")} WHERE attempt BETWEEN 1 AND 3
WINDOW per_call AS (PARTITION BY contact_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY contact_id ORDER BY answered DESC, if(answered, attempt, -attempt), if(answered, reply_id, -reply_id))
"""

ERROR_BREAKDOWN = f"SELECT phase, attempt, http_status, outcome, count(*) AS replies FROM {ALL_REPLIES} GROUP BY ALL"

SUCCESS_RATES = f"""
SELECT phase, count(DISTINCT request) AS requests,
       count(DISTINCT request) FILTER (outcome = 'ok' AND http_status = 200) AS succeeded,
       count(DISTINCT request) FILTER (outcome = 'ok' AND http_status = 200 AND attempt = 1) AS first_try,
       succeeded / nullif(requests, 0) AS success_rate
FROM (VALUES ('topic'), ('group'), ('name')) AS p(phase)
LEFT JOIN (FROM {ALL_REPLIES} WHERE attempt BETWEEN 1 AND max_attempts) USING (phase) GROUP BY phase
"""

TOKEN_USAGE = f"""
WITH billed AS (
    SELECT *, coalesce({json_integer("json_extract(parsed, '$.usage.prompt_tokens')")}, 0) AS tokens_in,
           coalesce({json_integer("json_extract(parsed, '$.usage.completion_tokens')")}, 0) AS tokens_out
    FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM {ALL_REPLIES})
)
SELECT phase, received_at::DATE AS reply_date, count(*) AS replies,
       sum(tokens_in)::BIGINT AS prompt_tokens, sum(tokens_out)::BIGINT AS completion_tokens,
       sum(if(outcome = 'ok', 0, tokens_in + tokens_out))::BIGINT AS wasted_tokens,
       count(*) FILTER (json_extract_string(parsed, '$.choices[0].finish_reason') = 'length') AS cut_off
FROM billed GROUP BY ALL
"""

ANSWER_CONSISTENCY = f"""
WITH sets AS (
    SELECT contact_id, list_sort(list_distinct(coalesce(topics, []))) AS topic_set, count(*) AS times
    FROM {TOPIC_REPLIES} WHERE outcome = 'ok' GROUP BY ALL
)
SELECT contact_id, sum(times)::BIGINT AS answers, count(*) AS distinct_sets, max(times) / answers AS agreement,
       len(list_distinct(flatten(list(topic_set)))) AS topics_in_any,
       len(list_reduce(list(topic_set), lambda a, b: list_intersect(a, b))) AS topics_in_all
FROM sets GROUP BY contact_id HAVING answers >= 2
"""

_CATEGORIES = "(SELECT level1 FROM topic_categories)"
_NOT_THREE_LEVELS = (
    "len(string_split(topic, '|')) <> 3 OR '' IN (level1, level2, level3)"
)


def _word_count(text: str) -> str:
    return rf"coalesce(len(regexp_extract_all({text}, '[^\s\v]+')), 0)"


ANSWER_RULE_VIOLATIONS = f"""
WITH answers AS (SELECT *, {_word_count("short_summary")} AS words FROM call_topics WHERE status_code = '200'),
     elements AS (FROM {EXPLODED_TOPICS} WHERE status_code = '200' AND topic IS NOT NULL)
SELECT contact_id, 'no_summary' AS rule_name FROM answers WHERE words = 0
UNION SELECT contact_id, 'long_summary' FROM answers WHERE words > 300
UNION SELECT contact_id, 'personal_details' FROM answers
      WHERE regexp_matches(short_summary, '[A-Za-z0-9]@[A-Za-z0-9]')
         OR regexp_matches(replace(short_summary, '-', ''), '[0-9]{{7}}')
UNION SELECT contact_id, 'no_topics' FROM answers WHERE coalesce(list_count(topics), 0) = 0
UNION SELECT contact_id, 'not_three_levels' FROM elements WHERE {_NOT_THREE_LEVELS}
UNION SELECT contact_id, 'unknown_level1' FROM elements WHERE level1 NOT IN {_CATEGORIES}
UNION SELECT contact_id, 'category_reused' FROM elements WHERE level2 IN {_CATEGORIES} OR level3 IN {_CATEGORIES}
"""

NAME_RULE_VIOLATIONS = f"""
SELECT * FROM (
    SELECT group_id, unnest([
               CASE WHEN topic IS NULL THEN 'no_topic' END,
               CASE WHEN {_NOT_THREE_LEVELS} THEN 'not_three_levels' END,
               CASE WHEN topic IS NOT NULL AND level1 NOT IN {_CATEGORIES} THEN 'unknown_level1' END,
               CASE WHEN NOT list_contains(member_levels, level1) THEN 'moved_level1' END,
               CASE WHEN words = 0 THEN 'no_description' WHEN words > 30 THEN 'long_description' END
           ]) AS rule_name, run_id, mentions
    FROM (SELECT *, {LEVELS}, {_word_count("description")} AS words,
                 list_transform(string_split(topics_list, chr(10)), lambda m: {topic_level(1, "m")}) AS member_levels
          FROM consolidated_topics)
) WHERE rule_name IS NOT NULL
"""
