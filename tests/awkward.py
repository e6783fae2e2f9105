"""Small input tables with nulls, ties, duplicates and malformed values. In most, one hot key has a third of the rows.

All dialogue, contact details and malformed replies here are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import reply_body

CATEGORIES = ["Claim", "Loan", "Fee/Tax", "Never Raised"]
LANGUAGE_VALUES = ["English"] * 6 + ["French", "english", " English ", "", None]
VALID_DAYS = [
    20251001,
    20251002,
    20251006,
    20251103,
    20251130,
    20251201,
    20251208,
    20251231,
] * 2
EDGE_CASE_DAYS = [20250930, 20260101, 20251131, 20251200, 2025111, 0, -20251001, None]

_LONG_PHRASE = "one two three four five six seven eight nine ten eleven twelve thirteen"
TOPICS = [
    *["Claim | Form | lost form"] * 4,
    "Claim | Form | Form, lost!",
    "claim | form | lost form",
    "Claim|Form|lost  form",
    "Claim |\tForm | lost form",
    "Claim | Post | lost form",
    "Claim | Form | lost form again",
    "Claim | Form | form again today",
    " Claim | Form | lost form | fourth piece",
    f"Claim | Form | {_LONG_PHRASE}",
    f"Claim | Post | {_LONG_PHRASE} fourteen",
    "Claim | Form | one two three four five six seven",
    "Claim | Form | ",
    "Claim | Form | ?!",
    "Claim | | lost",
    "Claim | Loan | Claim",
    "Claim | Form",
    "Claim",
    "Loan | Taux | Écart d'intérêt",
    "Loan | Taux | écart D'INTÉRÊT",
    "Loan | 利率 | 利率 查询",
    "Loan | Rate | Ａ",
    "Loan | Rate | \U00020000",
    'Fee/Tax | "Due" | back\\slash\nsecond line',
    "Weather | Rain | today",
    "||",
    "",
]

TEXTS = [
    "CUSTOMER: I lost the claim form.\nAGENT: I will post a new FORM.",
    "AGENT: Hello.\r\nCUSTOMER:\t the  rate of my loan, écart, intérêt \r\nAGENT: Noted.",
    'preamble CUSTOMER:AGENT: "quoted", back\\slash CUSTOMER: lost claim form rate loan écart',
    "CUSTOMER: " + "word " * 320 + "lost claim form",
    "AGENT: nobody answers",
    "customer: no marker, 利率",
    " ",
    "",
    None,
]

SUMMARIES = [
    "Lost a form.",
    "Write to a@b.example.",
    "Call 555-01-23.",
    "No. 123456",
    "w " * 301,
    " \t",
    "",
    None,
]

MALFORMED_BODIES = [
    None,
    "",
    "<html>Bad gateway</html>",
    '{"error": {"code": "busy"}}',
    '{"choices": []}',
    "[1, 2]",
    '{"choices": [{"finish_reason": "length", "message": {"content": null}}], "usage": {"prompt_tokens": 9}}',
    '{"choices": [{"message": {"content": {"short_summary": "no string"}}}]}',
    reply_body(
        '{"short_summary": "cut', usage={"prompt_tokens": 5, "completion_tokens": "7"}
    ),
    reply_body("{'short_summary': 'single quotes'}"),
    reply_body(
        "{} Hope this helps!", usage={"prompt_tokens": 2.0, "completion_tokens": 3}
    ),
    reply_body(["a list"]),
    reply_body({})[:-4],
]


def static_tables() -> dict[str, list[dict]]:
    """Return the reference tables, whose size is independent of call volume."""
    terms_by_topic = {
        "Claim | Form | lost form": [
            "lost",
            "Lost",
            "claim",
            "FORM",
            "post",
            "lost form",
        ],
        "Claim | Post | lost form": ["lost", "claim", "form", "form"],
        "Loan | Taux | Écart": ["rate", "loan", "Écart", "interet"],
        "Loan | Rate | few": ["rate", "loan"],
    }
    prompt = 'Answer in //LANGUAGE//, "only" //LANGUAGE//.'
    return {
        "topic_categories": [{"level1": name} for name in CATEGORIES],
        "topic_lexicon": [
            {"topic": topic, "term": term}
            for topic, terms in terms_by_topic.items()
            for term in terms
        ],
        "prompt_templates": [
            {"phase": phase, "system_text": f"{phase}: {prompt}", "model_name": "tiny"}
            for phase in ("topic", "group", "name")
        ],
    }


class _RowGenerator(Random):
    """Samples rows from small value pools so that keys, timestamps and counts collide frequently."""

    def call(self) -> int:
        return 7 if self.random() < 1 / 3 else self.randrange(-3, 40)

    def day(self) -> int | None:
        return self.choice(VALID_DAYS + EDGE_CASE_DAYS)

    def load_time(self) -> datetime:
        return datetime(2025, 10, 27) + timedelta(
            days=7 * self.randrange(7), microseconds=self.choice([0, 0, 1])
        )

    def topics(self) -> list[str | None] | None:
        return (
            None
            if self.random() < 0.1
            else self.choices([*TOPICS, None], k=self.randrange(7))
        )

    def indexes(self) -> list | None:
        invalid = self.choice([[], [], [], [999], [None], ["3"], [2.0]])
        return self.choice(
            [
                None,
                5,
                [1, 2],
                [2, 1],
                *[self.choices(range(1, 30), k=self.randrange(4)) + invalid] * 4,
            ]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)

    def log(self, requests: list[tuple[dict, dict]], attempts: list[int]) -> list[dict]:
        """Generate a reply for each request key. About half of the replies contain the request's answer."""
        replies = []
        for reply_id, (key, answer) in zip(
            self.sample(range(10_000), len(requests)), requests
        ):
            usage = {"prompt_tokens": self.randrange(50), "completion_tokens": 4}
            plain, fenced = (
                reply_body(fmt % json.dumps(answer), usage=usage)
                for fmt in ("%s", "```json\n%s\n```")
            )
            offset = timedelta(
                minutes=5 * self.randrange(30), microseconds=self.choice([0, 0, 1])
            )
            reply = {
                "reply_id": reply_id,
                "attempt": self.choice(attempts),
                "http_status": self.choice([200, 200, 200, 429, 429, 401, 500, None]),
                "body": self.choice(
                    [plain, plain, fenced, f"```json{plain}```"] * 3 + MALFORMED_BODIES
                ),
                "received_at": self.choice(
                    [datetime(2025, 11, 2), datetime(2025, 11, 30, 23)]
                )
                + offset,
            }
            replies.append(key | reply)
        return self.with_copies(replies)


def _call_tables(gen: _RowGenerator) -> dict[str, list[dict]]:
    def make_row(**columns) -> dict:
        timestamp = gen.load_time()
        return {
            "contact_id": gen.call(),
            "data_date": gen.day(),
            "loaded_at": timestamp,
            "saved_at": timestamp,
            **columns,
        }

    def make_answer() -> dict:
        return {
            "short_summary": gen.choice([*SUMMARIES, 12, 1.5]),
            "topics_generated": gen.choice(
                [gen.topics()] * 6 + ["no list", [3, ["x"], True]]
            ),
        }

    def make_topic_row() -> dict:
        lang = gen.choice(LANGUAGE_VALUES)
        summary = gen.choice(SUMMARIES)
        status = gen.choice(["200", "200", "429", None])
        return make_row(
            lang=lang, short_summary=summary, status_code=status, topics=gen.topics()
        )

    def make_turn() -> dict:
        role = gen.choice(["user", "assistant", "system", "User", None])
        turn_number = gen.choice([0, 1, 2, 10, None])
        return {
            "conv_id": gen.call(),
            "turn": turn_number,
            "role": role,
            "text": gen.choice(TEXTS),
        }

    return {
        "call_headers": gen.with_copies(
            [make_row(lang=gen.choice(LANGUAGE_VALUES)) for _ in range(120)]
        ),
        "call_transcripts": gen.with_copies(
            [make_row(transcript_masked=gen.choice(TEXTS)) for _ in range(120)]
        ),
        "call_topics": gen.with_copies([make_topic_row() for _ in range(130)]),
        "topic_replies": gen.log(
            [({"contact_id": gen.call()}, make_answer()) for _ in range(150)],
            [0, 1, 1, 2, 3, 4],
        ),
        "conversations": gen.with_copies([make_turn() for _ in range(120)]),
    }


def _run_tables(gen: _RowGenerator) -> dict[str, list[dict]]:
    run_ids = [1, 1, 2, 3, 70]
    languages = ["English", "English", "French"]

    def make_group_request() -> tuple[dict, dict]:
        groups = gen.choice(
            [None, *[[gen.indexes() for _ in range(gen.randrange(8))]] * 6]
        )
        return {"run_id": gen.choice(run_ids), "level1": gen.choice(CATEGORIES)}, {
            "index_consolidated": groups
        }

    def make_name_request() -> tuple[dict, dict]:
        key = {"run_id": gen.choice(run_ids), "lang": gen.choice(languages)}
        key["index_group"] = gen.choice(
            [[1, 2], [2, 1], [], [None], [gen.randrange(30)]]
        )
        description_key = gen.choice(["topic_description", "topics_description"])
        return key, {
            "topic_consolidated": gen.choice([*TOPICS[:7], None, 8]),
            description_key: gen.choice(SUMMARIES),
        }

    def make_vocabulary_row(run_id: int, index: int) -> dict:
        values = {
            "lang": gen.choice(languages),
            "topic": gen.choice(TOPICS),
            "mentions": gen.randrange(2, 5),
        }
        return {"run_id": run_id, "topic_index": index, **values}

    return {
        "run_vocabulary": [
            make_vocabulary_row(run_id, index)
            for run_id in (1, 2, 3, 9)
            for index in range(1, 28)
        ],
        "group_replies": gen.log(
            [make_group_request() for _ in range(50)], [1, 2, 3, 3, 4]
        ),
        "name_replies": gen.log(
            [make_name_request() for _ in range(90)], [1, 2, 9, 10, 11]
        ),
    }


def _saved_groups(gen: _RowGenerator) -> list[dict]:
    """Generate topic groups. Run 4 exceeds the name limit at any threshold, run 5 fits at 3 or more, run 6 lists none."""

    def make_group(
        run_id: int, topic: str | None, mentions: int, n_members: int
    ) -> dict:
        return {
            "run_id": run_id,
            "lang": gen.choice(["English", "English", "French"]),
            "topics_list": "\n".join(gen.choices(TOPICS, k=n_members)),
            "topic": topic,
            "description": gen.choice([*SUMMARIES, 'a "quoted"\nline', "d " * 31]),
            "mentions": mentions,
        }

    return [
        *(
            make_group(
                run_id,
                gen.choice([*TOPICS, None, None]),
                gen.randrange(4),
                gen.randrange(1, 7),
            )
            for run_id in [-1, 2, 64, 130, 130, 200, 200] * 9
        ),
        *(
            make_group(4, f"Claim | Form | name {n}", 99 + n % 150, 1)
            for n in range(320)
        ),
        *(make_group(5, f"Claim | Form | name {n}", 2 + n % 7, 1) for n in range(320)),
        make_group(6, TOPICS[0], 0, 2),
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by table name."""
    gen = _RowGenerator(seed)
    return (
        static_tables()
        | _call_tables(gen)
        | _run_tables(gen)
        | {"consolidated_topics": _saved_groups(gen)}
    )
