"""Tests for grouping lists that exceed the request size limit, using synthetic topics and a scripted model stub."""

import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.awkward import static_tables
from tests.support import row_multiset, report, make_scripted_service, write_source
from topicloom.plans.live import group_long_lists_job

LIMIT = 400
PADDINGS = (0, 0, 5, 40, 170, 190, 380, 900, 900)

# Topics with the same number after '#' are synonyms, which keeps them far apart in any sort order available to the job.
LISTS = {
    (1, "Spread"): [f"Spread | {n:03d} | #{n * 7 % 23}" for n in range(120)],
    (1, "Sizes"): [
        f"Sizes | {n} {'ü' * size} | #{n % 4}" for n, size in enumerate(PADDINGS)
    ],
    (1, "Giant"): [
        "Giant | a | #1",
        "Giant | b\nc | #1",
        f"Giant | {'😀' * 500} | #2",
        "Giant | #2",
    ],
    (1, "Alone"): ["Alone | a | #1"],
    (2, "Spread"): [f"Spread | {n:03d} | #{n}" for n in range(40)],
}
ENTRIES = [
    {
        "run_id": run_id,
        "level1": level1,
        "topic": topic,
        "topic_index": index,
        "mentions": index % 5 + 2,
    }
    for index, (run_id, level1, topic) in enumerate(
        (*key, topic) for key, topics in LISTS.items() for topic in topics
    )
]


@pytest.fixture(scope="module")
def grouped(spark, tmp_path_factory):
    def respond(instruction, text, seed):
        groups = defaultdict(list)
        for index, synonym_id in re.findall(r"\[(\d+)\] [^#]*#(\d+)", text):
            groups[synonym_id].append(int(index))
        invalid_index = min(set(range(200)).difference(*groups.values()))
        return 200, {
            "index_consolidated": [
                None,
                [],
                *([*group, invalid_index, None] for group in groups.values()),
            ]
        }

    folder = tmp_path_factory.mktemp("long-lists")
    source = write_source(folder / "in", run_vocabulary=ENTRIES, **static_tables())
    output = str(folder / "out")
    entries = group_long_lists_job(
        spark, source, make_scripted_service(respond), output, LIMIT
    ).collect()
    return entries, spark.read.parquet(f"{output}/topics_grouped").collect(), output


def test_chunked_grouping_matches_single_request_grouping(grouped):
    groups = defaultdict(dict)
    for entry in ENTRIES:
        groups[entry["run_id"], entry["level1"], entry["topic"].split("#")[1]][
            entry["topic_index"]
        ] = entry["mentions"]
    expected = [
        (key[0], index, min(members), len(members), sum(members.values()))
        for key, members in groups.items()
        for index in members
    ]
    assert row_multiset(grouped[0]) == row_multiset(expected)


def test_requests_cover_all_group_pairs_within_each_list(grouped):
    entries, requests, _ = grouped
    group_by_index = {entry.topic_index: entry.group_index for entry in entries}
    compared_pairs = {
        pair
        for request in requests
        for pair in combinations(
            sorted({group_by_index[i] for i in request.indexes}), 2
        )
    }
    for key in LISTS:
        groups = {
            group_by_index[entry["topic_index"]]
            for entry in ENTRIES
            if (entry["run_id"], entry["level1"]) == key
        }
        assert compared_pairs.issuperset(combinations(sorted(groups), 2))


def test_requests_contain_complete_entries_from_one_list_within_size_limit(grouped):
    for request in grouped[1]:
        entries = [ENTRIES[index] for index in sorted(request.indexes)]
        assert {(entry["run_id"], entry["level1"]) for entry in entries} == {
            (request.run_id, request.level1)
        }
        assert request.user_text == "\n".join(
            f"[{entry['topic_index']}] {entry['topic']}" for entry in entries
        )
        assert len(request.user_text) <= LIMIT or len(entries) <= 2
