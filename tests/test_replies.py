"""Tests for reply decoding (checked against Python's JSON parser) and the retry policy. All replies are synthetic."""

import json
from random import Random

import pytest

from tests.awkward import MALFORMED_BODIES
from tests.support import row_multiset, reply_body, table
from topicloom.operators.replies import attach_answers, decode
from topicloom.settings import GROUP, NAME, TOPIC

ANSWER = {
    "short_summary": 'Lost a "form".\nÉcart 利率 \U0001f600',
    "topics_generated": [
        "A | b | c",
        None,
        7,
        7.0,
        True,
        ["x"],
        {"y": 1},
        12345678901234567890123,
        "A | b | c",
    ],
    "index_consolidated": [[1, "2", 3.0, None, -4, 2**63], [], None, 5, [[6]]],
    "topic_consolidated": 12,
    "topic_description": ["no text"],
    "topics_description": "The other spelling.",
}

EDGE_CASE_CONTENTS = [
    "{}",
    " \n{}\t",
    "",
    "null",
    "7",
    '"text"',
    "{},{}",
    "{}]",
    '{}]}, "more": [',
    "Sure: {}",
    '{"short_summary": "x",}',
    '{short_summary: "x"}',
    '{"short_summary": NaN}',
    '{"other": 01}',
    '{"other": [1 2], "short_summary": "x"}',
    '{"other": "raw\ttab"}',
    '{"other": "bad \\x escape"}',
    '{"short_summary": "x"} // note',
    '{"short_summary": "first", "short_summary": "last"}',
    '{"Short_Summary": "other case"}',
    '````json\n{"short_summary": "four ticks"}```',
    '{"short_summary": "a ```json fence``` inside", "index_consolidated": [[1e2, 100]]}',
    '{"short_summary":"x"},{"_seal":true}]} trailing prose',
    '{"short_summary":"x"},{"_seal":42}]} trailing prose',
    '{"short_summary":"a","topics_generated":["A",{"k":1,"k":2}]}',
    '{"id": 1, "id": 2, "choices": [{"message": {"content": "{}"}}, 5]}',
    f'{{"short_summary": 12345678901234567890.0, "topics_generated": [{10**39 + 7}, {-(10**19)}]}}',
    f'{{"topics_generated": [{10**18}.0, {2**63}]}}',
    f'{{"short_summary": "\\" {10**30} {10**20}.0", "topics_generated": [0.{10**30}, {10**30}e1, {10**19 - 10}]}}',
    f"{{{10**30}: 1}}",
    f'{{"other": 0{10**30}}}',
    f'{{"other": {10**30}.}}',
]


def strict_loads(text: str):
    return json.loads(text, parse_constant=lambda name: json.loads(""))


def expected_answer(body: str | None, status: int) -> tuple[str, dict]:
    if body is None:
        return "no_reply", {}
    try:
        content = strict_loads(body.replace("```json", "").replace("```", ""))
        for key in ("choices", 0, "message", "content"):
            content = content[key]
        if isinstance(answer := strict_loads(content), dict):
            return "ok", answer
    except json.JSONDecodeError:
        return "not_json", {}
    except (LookupError, TypeError):
        pass
    return "bad_shape" if status == 200 else "http_error", {}


def as_text(value):
    return str(value) if type(value) in (str, int) else None


def as_index(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_list(value, convert_item):
    return [convert_item(item) for item in value] if isinstance(value, list) else None


def expected_fields(answer: dict) -> dict:
    descriptions = (
        as_text(answer.get(key)) for key in ("topic_description", "topics_description")
    )
    return {
        "short_summary": as_text(answer.get("short_summary")),
        "topics": as_list(answer.get("topics_generated"), as_text),
        "index_groups": as_list(
            answer.get("index_consolidated"), lambda group: as_list(group, as_index)
        ),
        "topic": as_text(answer.get("topic_consolidated")),
        "description": next((text for text in descriptions if text is not None), None),
    }


def corrupt_text(text: str, rng: Random) -> str:
    pos = rng.randrange(len(text))
    return (
        text[:pos]
        + rng.choice(["", *"{}[],:\"'\\ 0"])
        + text[pos + rng.choice([0, 1, 1, len(text)]) :]
    )


@pytest.mark.parametrize("phase", [TOPIC, GROUP, NAME], ids=lambda phase: phase.name)
def test_decode_matches_strict_json_parser(spark, phase):
    rng = Random(5)
    content = json.dumps(ANSWER, ensure_ascii=False)
    bodies = [
        reply_body(ANSWER),
        reply_body(ANSWER) + " bye",
        *MALFORMED_BODIES,
        *EDGE_CASE_CONTENTS,
    ]
    bodies += map(
        reply_body,
        EDGE_CASE_CONTENTS + [corrupt_text(content, rng) for _ in range(1500)],
    )
    bodies += [corrupt_text(reply_body(content), rng) for _ in range(500)]
    # Corruption can leave unpaired surrogates, which cannot be encoded as UTF-8.
    bodies = [
        body for body in bodies if "\\ud" not in ascii(expected_answer(body, 200))
    ]
    log_df = table(
        spark,
        phase.log,
        [{"body": body, "http_status": rng.choice([200, 500])} for body in bodies],
    )

    for reply in decode(log_df, phase).drop("envelope").collect():
        outcome, answer = expected_answer(reply.body, reply.http_status)
        expected = {
            "outcome": outcome,
            "answered": outcome == "ok",
            **expected_fields(answer),
        }
        columns = expected.keys() & reply.asDict().keys()
        assert {name: reply[name] for name in columns} == {
            name: expected[name] for name in columns
        }, reply.body


def test_attaches_earliest_answer_and_keeps_unanswered_rows(spark):
    def make_reply(contact_id, reply_id, attempt, **overrides):
        body = reply_body({"short_summary": f"reply {reply_id}"})
        return {
            "contact_id": contact_id,
            "reply_id": reply_id,
            "attempt": attempt,
            "body": body,
        } | overrides

    log_rows = [
        make_reply(1, 1, 3),
        make_reply(1, 3, 2),
        make_reply(1, 2, 2, http_status=500),
        make_reply(1, 4, 1, body=""),
    ]
    log_rows += [
        make_reply(2, 5, 1, body=None),
        make_reply(2, 6, 4),
        make_reply(3, 7, 4),
    ]
    calls_df = spark.createDataFrame([(1,), (1,), (2,), (3,)], "contact_id bigint")
    result_df = attach_answers(calls_df, table(spark, TOPIC.log, log_rows), TOPIC).drop(
        "topics"
    )
    assert row_multiset(result_df) == row_multiset(
        [(1, "500", "reply 2")] * 2 + [(2, "failed", None), (3, "missing", None)]
    )
