"""DuckDB SQL fragments shared by the other ``*_sql`` modules. They favour readability over performance."""

IN_QUARTER = "BETWEEN 20251001 AND 20251231"

CALENDAR_DATE = """CASE WHEN data_date BETWEEN 10000101 AND 99991231
    THEN try_strptime(data_date::VARCHAR, '%Y%m%d')::DATE END"""


def topic_level(depth: int, topic: str = "topic") -> str:
    """Return SQL that extracts the topic level at the 1-based ``depth``."""
    return f"trim(string_split({topic}, '|')[{depth}], ' ')"


def word_set(text: str) -> str:
    """Return SQL that tokenizes ``text`` into distinct lowercase words."""
    return rf"list_distinct(list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+'), lambda w: lower(w)))"


LEVELS = f"{topic_level(1)} AS level1, {topic_level(2)} AS level2, {topic_level(3)} AS level3"
IS_WELL_FORMED = (
    "level1 IN (SELECT level1 FROM topic_categories) AND level3 IS NOT NULL"
)
NUMBERED_LINE = "'[' || topic_index || '] ' || topic"

SELECTED = f"""(
    SELECT h.data_date, contact_id, lang, transcript_masked,
           h.loaded_at AS header_loaded_at, t.loaded_at AS transcript_loaded_at
    FROM call_headers h JOIN call_transcripts t USING (contact_id)
    WHERE lang = 'English' AND transcript_masked IS NOT NULL AND h.data_date {IN_QUARTER} AND t.data_date {IN_QUARTER}
)"""

LATEST_TRANSCRIPTS = """(
    SELECT contact_id, transcript_masked FROM call_transcripts WHERE transcript_masked IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC, transcript_masked DESC) = 1
)"""

EXPLODED_TOPICS = f"""(
    SELECT *, {LEVELS} FROM (SELECT * EXCLUDE (topics, short_summary), unnest(topics) AS topic FROM call_topics)
)"""

MENTIONS = f"(SELECT * FROM {EXPLODED_TOPICS} WHERE {IS_WELL_FORMED})"

VOCABULARY = f"""(
    SELECT row_number() OVER (ORDER BY topic, lang NULLS FIRST) AS topic_index,
           lang, level1, level2, level3, topic, count(*) AS mentions
    FROM {MENTIONS} GROUP BY lang, level1, level2, level3, topic HAVING count(*) >= 2
)"""

RUN_LISTS = f"""(
    SELECT run_id, {topic_level(1)} AS level1, count(*) AS entries, sum(mentions)::BIGINT AS mentions,
           string_agg({NUMBERED_LINE}, chr(10) ORDER BY topic_index) AS topics_list
    FROM run_vocabulary GROUP BY ALL
)"""


def decoded(phase: str) -> str:
    """Return SQL for a phase's distinct replies with their ``outcome`` and parsed ``answer`` (null on failure)."""
    return f"""(
    SELECT *, CASE WHEN outcome = 'ok' THEN content::JSON END AS answer FROM (
        SELECT *, CASE WHEN body IS NULL THEN 'no_reply'
                       WHEN NOT json_valid(bare) OR NOT json_valid(content) THEN 'not_json'
                       WHEN regexp_matches(content, '^\\s*\\{{') THEN 'ok'
                       WHEN http_status = 200 THEN 'bad_shape' ELSE 'http_error' END AS outcome FROM (
            SELECT *, CASE WHEN json_type(message) = 'VARCHAR' THEN message ->> '$' END AS content FROM (
                SELECT *, json_extract(try_cast(bare AS JSON), '$.choices[0].message.content') AS message
                FROM (SELECT DISTINCT *, replace(replace(body, '```json', ''), '```', '') AS bare FROM {phase}_replies)
    )))
)"""


def json_text(value: str) -> str:
    """Return SQL that extracts a JSON string or integer as text, or null for other types."""
    return f"""CASE WHEN json_type({value}) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN json_extract_string({value}, '$') END"""


def json_integer(value: str) -> str:
    """Return SQL that casts a JSON integer to BIGINT, or null for other types."""
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({value} AS BIGINT) END"


def json_list(value: str, element_name: str, element_expr: str) -> str:
    """Return SQL that maps ``element_expr`` over a JSON array, binding each element to ``element_name``."""
    return f"""CASE WHEN json_type({value}) = 'ARRAY'
        THEN list_transform(json_extract({value}, '$[*]'), lambda {element_name}: {element_expr}) END"""


def _answer_field(key: str) -> str:
    return f"json_extract(answer, '$.{key}')"


TOPIC_REPLIES = f"""(
    SELECT *, {json_text(_answer_field("short_summary"))} AS short_summary,
           {json_list(_answer_field("topics_generated"), "t", json_text("t"))} AS topics
    FROM {decoded("topic")}
)"""

GROUP_REPLIES = f"""(
    SELECT *, {json_list(_answer_field("index_consolidated"), "g", json_list("g", "i", json_integer("i")))} AS index_groups
    FROM {decoded("group")}
)"""

NAME_REPLIES = f"""(
    SELECT *, {json_text(_answer_field("topic_consolidated"))} AS topic,
           coalesce({json_text(_answer_field("topic_description"))}, {json_text(_answer_field("topics_description"))}) AS description
    FROM {decoded("name")}
)"""

_REPLY_COLUMNS = "reply_id, attempt, http_status, body, received_at, outcome"

ALL_REPLIES = f"""(
    SELECT 'topic' AS phase, 3 AS max_attempts, json_array(contact_id) AS request, {_REPLY_COLUMNS}
    FROM {decoded("topic")}
    UNION ALL SELECT 'group', 3, json_array(run_id, level1), {_REPLY_COLUMNS} FROM {decoded("group")}
    UNION ALL SELECT 'name', 10, json_array(run_id, lang, index_group), {_REPLY_COLUMNS} FROM {decoded("name")}
)"""


def _select_best_replies(replies: str, key_columns: str, max_attempts: int) -> str:
    return f"""(
    SELECT * FROM {replies} WHERE attempt BETWEEN 1 AND {max_attempts}
    QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY outcome <> 'ok', attempt, reply_id) = 1
)"""


BEST_TOPIC_REPLIES = _select_best_replies(TOPIC_REPLIES, "contact_id", 3)
BEST_GROUP_REPLIES = _select_best_replies(GROUP_REPLIES, "run_id, level1", 3)
BEST_NAME_REPLIES = _select_best_replies(NAME_REPLIES, "run_id, lang, index_group", 10)

STATUS_CODE = """CASE WHEN outcome = 'ok' THEN http_status::VARCHAR
    WHEN outcome IS NULL THEN 'missing' ELSE 'failed' END AS status_code"""

CITED_INDEXES = f"""(
    SELECT *, unnest(index_group) AS topic_index, generate_subscripts(index_group, 1)::INT AS member_no FROM (
        SELECT run_id, level1, unnest(index_groups) AS index_group,
               generate_subscripts(index_groups, 1)::INT AS group_no
        FROM {BEST_GROUP_REPLIES})
)"""

MEMBER_LINES = "(SELECT *, unnest(string_split(topics_list, chr(10))) AS line FROM consolidated_topics)"

IS_CURRENT_RUN = "run_id = (SELECT max(run_id) FROM consolidated_topics)"


def final_lists(groups: str) -> str:
    """Return SQL for the deduplicated ``groups`` that meet their run's ``threshold``, found by testing 1 to 100."""
    return f"""(
    WITH kept AS (
        SELECT * FROM {groups}
        QUALIFY row_number() OVER (PARTITION BY run_id, topic ORDER BY mentions DESC, lang, description NULLS LAST) = 1
    ), tried AS (
        SELECT run_id, t, count(*) FILTER (mentions >= t) AS topics FROM kept, range(1, 101) AS r(t) GROUP BY ALL
    ), cut AS (
        SELECT run_id, coalesce(min(t) FILTER (topics <= 300), 100)::INT AS threshold FROM tried GROUP BY run_id
    )
    SELECT *, {LEVELS} FROM kept JOIN cut USING (run_id) WHERE mentions >= threshold
)"""


FINAL_LISTS = final_lists("consolidated_topics")

WORD_INTERSECTION_SIZE = "len(list_intersect(a.words, b.words))"
WORD_UNION_SIZE = "greatest(len(list_distinct(a.words || b.words)), 1)"
SIMILARITY = f"0.25::DOUBLE * (a.level2 = b.level2)::INT + 0.75::DOUBLE * {WORD_INTERSECTION_SIZE} / {WORD_UNION_SIZE}"
IS_SIMILAR = f"5 * (a.level2 = b.level2)::INT * {WORD_UNION_SIZE} + 15 * {WORD_INTERSECTION_SIZE} >= 12 * {WORD_UNION_SIZE}"


def connected_components(nodes: str, edges: str) -> str:
    """Return SQL that labels each ``node`` with ``root``, the smallest node in its connected component.

    ``nodes`` must have one column and ``edges`` two.
    """
    return f"""(
    WITH RECURSIVE given AS MATERIALIZED (SELECT * FROM {edges} AS e(x, y)),
    link AS MATERIALIZED (SELECT x, y FROM given UNION SELECT y, x FROM given),
    reach(node, root) AS (
        SELECT x, x FROM {nodes} AS n(x)
        UNION SELECT y, root FROM reach JOIN link ON node = x WHERE root < y
    )
    SELECT node, min(root) AS root FROM reach GROUP BY node
)"""


def similar_groups(topic_counts: str) -> str:
    """Return SQL that clusters topics by word overlap, adding each topic's ``words`` and group ``root``."""
    edges = f"(SELECT a.topic, b.topic FROM worded a JOIN worded b USING (level1) WHERE {IS_SIMILAR})"
    return f"""(
    WITH worded AS MATERIALIZED (SELECT *, {word_set("level3")} AS words FROM {topic_counts})
    SELECT * FROM worded JOIN {connected_components("(SELECT topic FROM worded)", edges)} ON node = topic
)"""


def top_keywords(members: str, group_columns: str) -> str:
    """Return SQL for the top five level-3 words in each group of ``members``, ranked by total mentions."""
    return f"""(
    SELECT {group_columns}, list(word ORDER BY weight DESC, word)[1:5] AS keywords FROM (
        SELECT {group_columns}, word, sum(mentions) AS weight
        FROM (SELECT *, unnest({word_set(topic_level(3))}) AS word FROM {members}) GROUP BY ALL
    ) GROUP BY {group_columns}
)"""


DESCRIPTION = """coalesce('Calls that mention ' || array_to_string(keywords, ' / '),
    'Calls that give no detail on this topic') AS description"""
