"""Tests for live model requests, using scripted model stubs with synthetic replies and failures."""

import re
from datetime import timedelta

from tests.awkward import static_tables
from tests.support import row_multiset, report, make_scripted_service, write_source
from topicloom import cli
from topicloom.operators.requests import Prompt
from topicloom.plans.live import (
    build_live_taxonomy_job,
    mine_taxonomy_live_model,
    recover_from_outage_job,
)
from topicloom.plans.mining import run_to_final_list
from topicloom.plans.phases import generate_topics_job
from topicloom.plans.taxonomy import tag_calls
from topicloom.settings import TOPIC, RetryDelays

PROMPT = Prompt(TOPIC, "Answer in //LANGUAGE//.", "tiny")


def create_inputs_df(spark, texts: list[str]):
    return spark.createDataFrame(
        [("English", text) for text in texts], "lang string, user_text string"
    )


def test_retry_strategy_depends_on_failure_type(spark, tmp_path):
    def respond(instruction, text, seed):
        is_first_attempt = not (tmp_path / text).exists()
        (tmp_path / text).touch()
        if is_first_attempt and text == "dropped":
            raise ConnectionResetError
        failures = {
            "throttled": (429, None),
            "expired": (401, None),
            "garbled": (200, "no JSON"),
            "down": (500, None),
        }
        if text == "down" or (is_first_attempt and text in failures):
            return failures[text]
        return 200, {"short_summary": f"{instruction} {seed}"}

    texts = ["fine", "dropped", "throttled", "expired", "garbled", "down"]
    service = make_scripted_service(
        respond, delays=RetryDelays(first_back_off=4, wait=0)
    )
    answers_df = service.ask(
        create_inputs_df(spark, texts), PROMPT, str(tmp_path / "log")
    )
    assert {
        row.user_text: (row.status_code, row.short_summary)
        for row in answers_df.collect()
    } == {
        **dict.fromkeys(texts, ("200", "Answer in English. 42")),
        "garbled": ("200", "Answer in English. 43"),
        "down": ("failed", None),
    }
    log_df = spark.read.parquet(str(tmp_path / "log"))
    assert dict(log_df.groupBy("attempt").count().collect()) == {1: 6, 2: 5, 3: 1}
    first, second = (
        log_df.join(log_df.filter("http_status = 429"), "request_id", "semi")
        .orderBy("attempt")
        .collect()
    )
    assert second.received_at - first.received_at >= timedelta(seconds=4)


def test_requests_are_deduplicated_within_and_across_runs(spark, tmp_path):
    service = make_scripted_service(
        lambda _, text, seed: (200, {"short_summary": text}),
        max_parallel=2,
        requests_per_instalment=8,
    )
    for call_ids in (range(20), [*range(22), 3, 3]):
        answers_df = service.ask(
            create_inputs_df(spark, [f"call {n}" for n in call_ids]),
            PROMPT,
            str(tmp_path),
        )
        assert row_multiset(answers_df.select("short_summary")) == row_multiset(
            [(f"call {n}",) for n in call_ids]
        )
        assert spark.read.parquet(str(tmp_path)).count() == len(set(call_ids))


def test_full_job_preserves_mentions_despite_invalid_model_output(spark, tmp_path):
    def respond(instruction, text, seed):
        if instruction.startswith("topic"):
            return 200, {"topics_generated": [text]}
        if instruction.startswith("group"):
            form_indexes = [
                int(index) for index in re.findall(r"\[(\d+)\] Claim \| Form", text)
            ]
            return 200, {
                "index_consolidated": (
                    [form_indexes[:2], [*form_indexes[1:], 999]]
                    if form_indexes
                    else [[1, 5]]
                )
            }
        if "Loan" in text:
            return 200, {}
        return 200, {
            "topic_consolidated": text.splitlines()[0].upper(),
            "topics_description": "By the model.",
        }

    topics = [
        "Claim | Form | a",
        "Claim | Form | b",
        "Claim | Form | c",
        "Claim | Post | d",
        "Loan | Rate | e",
    ]
    rows = [{"transcript_masked": topic} for topic in topics * 2]
    source = write_source(
        tmp_path / "in", call_headers=rows, call_transcripts=rows, **static_tables()
    )
    final_df = mine_taxonomy_live_model(
        spark, source, make_scripted_service(respond), str(tmp_path / "out")
    )
    assert sorted(
        final_df.select("topic", "description", "members", "mentions").collect()
    ) == [
        ("CLAIM | FORM | A", "By the model.", 3, 6),
        ("CLAIM | POST | D", "By the model.", 1, 2),
        ("Loan | Rate | e", "Calls that mention e", 1, 2),
    ]


def test_synonyms_across_list_chunks_merge_into_one_topic(spark, tmp_path):
    def respond(instruction, text, seed):
        assert len(text) < 21_000
        if instruction.startswith("topic"):
            return 200, {
                "topics_generated": [
                    f"Claim | Form | lost form variant {n}" for n in range(3000)
                ]
            }
        if instruction.startswith("group"):
            return 200, {
                "index_consolidated": [
                    [int(index) for index in re.findall(r"\[(\d+)\]", text)]
                ]
            }
        return 200, {"topic_consolidated": text.splitlines()[0]}

    rows = [{"transcript_masked": "call"}] * 2
    source = write_source(
        tmp_path / "in", call_headers=rows, call_transcripts=rows, **static_tables()
    )
    job = build_live_taxonomy_job(
        spark,
        source,
        make_scripted_service(respond),
        str(tmp_path / "out"),
        list_characters=20_000,
    )
    assert row_multiset(
        run_to_final_list(job, resume=False).select("members", "mentions")
    ) == row_multiset([(3000, 6000)])
    requests_per_pass = row_multiset(
        spark.read.parquet(str(tmp_path / "out" / "topics_grouped")).select("pass_no")
    )
    assert requests_per_pass[(1,)] > 5 and requests_per_pass[(2,)] == 1


def test_groups_with_same_name_preserve_all_mentions(spark, tmp_path):
    answer = {
        "topics_generated": ["Claim | Form | a", "Loan | Rate | b"],
        "topic_consolidated": "All | the | same",
    }
    rows = [{"transcript_masked": "call"}] * 2
    source = write_source(
        tmp_path / "in", call_headers=rows, call_transcripts=rows, **static_tables()
    )
    final_df = mine_taxonomy_live_model(
        spark,
        source,
        make_scripted_service(lambda *_: (200, answer)),
        str(tmp_path / "out"),
    )
    assert row_multiset(final_df.select("members", "mentions")) == row_multiset(
        [(2, 4)]
    )
    assert row_multiset(tag_calls(spark, str(tmp_path / "out"))) == row_multiset(
        [(n, "All | the | same", 2) for n in (1, 2)]
    )


def test_requests_with_exhausted_retries_are_resent_after_outage(spark, tmp_path):
    for reply, status in (((500, None), "failed"), ((200, {}), "200")):
        answers_df = make_scripted_service(lambda *_, reply=reply: reply).ask(
            create_inputs_df(spark, ["call"]), PROMPT, str(tmp_path)
        )
        assert answers_df.first().status_code == status


def test_recovery_resends_only_calls_without_logged_answer(spark, tmp_path):
    rows = [{"transcript_masked": text} for text in ("early", "late", "never", "late")]
    headers = [*rows, {"contact_id": 2}]
    source = write_source(
        tmp_path / "in", call_headers=headers, call_transcripts=rows, **static_tables()
    )
    output = str(tmp_path / "out")
    request_log = tmp_path / "sent"

    def make_service(*successful_texts: str):
        def respond(instruction, text, seed):
            with request_log.open("a") as log_file:
                log_file.write(f"{text}\n")
            return (
                (200, {"short_summary": text, "topics_generated": [text, None]})
                if text in successful_texts
                else (500, None)
            )

        return make_scripted_service(respond)

    recover_from_outage_job(spark, source, make_service("early"), output)
    recovered_df = recover_from_outage_job(
        spark.newSession(), source, make_service("early", "late"), output
    )
    assert sorted(recovered_df.collect()) == [
        (1, 1, 0, 1, "early", ["early", None]),
        (2, 3, 1, 2, "late", ["late", None]),
        (3, 3, 3, None, None, None),
        (4, 3, 1, 2, "late", ["late", None]),
    ]
    assert row_multiset(request_log.read_text().split()) == {
        "early": 1,
        "late": 8,
        "never": 6,
    }
    assert [report(output, f"run_{n}") for n in (1, 2)] == [
        {"asked": 4, "answered": 1},
        {"asked": 3, "answered": 2},
    ]
    assert row_multiset(spark.read.parquet(f"{output}/call_replies").select("run")) == {
        (1,): 10,
        (2,): 5,
    }
    generated_df = generate_topics_job(spark, f"{output};{source}")
    assert row_multiset(generated_df.select("status_code")) == {
        ("200",): 4,
        ("failed",): 1,
    }


def test_recover_and_group_commands_use_specified_model(spark, tmp_path, monkeypatch):
    answer = {"topics_generated": ["Claim | Form | a"], "index_consolidated": [[1, 2]]}
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(
        cli.pkgutil,
        "resolve_name",
        {"client:connect": make_scripted_service(lambda *_: (200, answer)).connect}.get,
    )
    rows = [
        {"transcript_masked": "call", "topic": f"Claim | Form | {variant}"}
        for variant in "ab"
    ]
    tables = dict.fromkeys(("call_headers", "call_transcripts", "run_vocabulary"), rows)
    source = write_source(tmp_path / "in", **tables, **static_tables())
    output = str(tmp_path / "out")
    for command in ("recover", "group"):
        assert (
            cli.main(
                [
                    command,
                    "--source",
                    source,
                    "--output",
                    output,
                    "--model",
                    "client:connect",
                ]
            )
            == 0
        )
    assert report(output, "run_1") == {"asked": 2, "answered": 2}
    assert row_multiset(
        spark.read.parquet(f"{output}/grouped_entries").select(
            "group_index", "group_size"
        )
    ) == {(1, 2): 2}
