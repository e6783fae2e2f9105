"""Tests for the ML jobs: held-out accuracy, label leakage, and sparse or empty inputs.

All calls built in these tests are synthetic.
"""

import os
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from itertools import combinations, permutations
from random import Random
from urllib.parse import urlsplit
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, split, when, xxhash64

from tests.awkward import static_tables
from tests.support import row_multiset, report, table, write_source
from topicloom.learning.classifier import is_held_out, learn_labels
from topicloom.learning.labels import category_labels, topic_labels
from topicloom.learning.matcher import learn_lexicon
from topicloom.learning.meaning import (
    UNCERTAINTY_PER_CALL,
    INITIAL_ANCHORS,
    MIN_SIMILARITY,
    link_similar_topics,
    topic_profiles,
)
from topicloom.operators.dialogue import get_latest_transcripts
from topicloom.operators.final_list import filter_latest_run
from topicloom.operators.saved_groups import SavedGrouping
from topicloom.operators.vocabulary import select_eligible_topics
from topicloom.plans import learning
from topicloom.sources.output import Output
from topicloom.sources.tables import read_table, read_tables
from topicloom.sources.workspace import get_shared_folder

PROFILES_SCHEMA = "lang string, level1 string, topic string, all_calls long, term string, excess double, weight double"


def labels_by_call(labels_df) -> dict[int, set[str]]:
    by_call = defaultdict(set)
    for contact_id, label in labels_df.collect():
        by_call[contact_id].add(label)
    return by_call


def compute_purities(spark, source: str, assignments_df) -> tuple[float, float]:
    """Return the category purity of the clusters and of a single-cluster baseline, over labelled calls."""
    labels = labels_by_call(
        category_labels(*read_tables(spark, source, "call_topics", "topic_categories"))
    )
    labelled_rows = [row for row in assignments_df.collect() if row[0] in labels]
    clusters = defaultdict(Counter)
    for contact_id, cluster, *_ in labelled_rows:
        clusters[cluster].update(labels[contact_id])
    majority_counts = sum(max(counts.values()) for counts in clusters.values()), max(
        sum(clusters.values(), Counter()).values()
    )
    return majority_counts[0] / len(labelled_rows), majority_counts[1] / len(
        labelled_rows
    )


def test_category_classifier_beats_majority_baseline_on_held_out_calls(
    spark, sample_source, tmp_path
):
    predictions = learning.learn_call_category(
        spark, sample_source, str(tmp_path)
    ).collect()
    labels = set(
        row_multiset(
            category_labels(
                *read_tables(spark, sample_source, "call_topics", "topic_categories")
            )
        )
    )
    labelled_ids = {contact_id for contact_id, _ in labels}
    eval_rows = [
        row for row in predictions if row.held_out and row.contact_id in labelled_ids
    ]
    hit_rate = sum((row.contact_id, row.category) in labels for row in eval_rows) / len(
        eval_rows
    )

    metrics = report(tmp_path, "model")
    assert (
        hit_rate == pytest.approx(metrics["hit_rate"])
        and hit_rate >= metrics["baseline_hit_rate"] + 0.2
    )
    assert all(
        0 <= row.confidence <= 1 and row.held_out == (row.contact_id % 5 == 0)
        for row in predictions
    )


def test_topic_suggestions_beat_frequency_baseline_on_held_out_calls(
    spark, sample_source, tmp_path
):
    predictions = learning.learn_topic_suggestions(
        spark, sample_source, str(tmp_path)
    ).collect()
    labels = labels_by_call(
        topic_labels(read_table(spark, sample_source, "call_topics"))
    )
    train_counts = Counter(
        label
        for row in predictions
        if not row.held_out
        for label in labels[row.contact_id]
    )
    classes = sorted(train_counts, key=lambda label: (-train_counts[label], label))[:50]
    eval_rows = [
        row
        for row in predictions
        if row.held_out and labels[row.contact_id].intersection(classes)
    ]
    hits = sum(
        bool(labels[row.contact_id].intersection(row.suggested_topics))
        for row in eval_rows
    )
    baseline = sum(
        bool(labels[row.contact_id].intersection(classes[:3])) for row in eval_rows
    )

    metrics = report(tmp_path, "model")
    assert metrics["labels"] == 50 and hits >= baseline + 0.1 * len(eval_rows)
    assert [
        round(metrics[name] * len(eval_rows))
        for name in ("hit_rate", "baseline_hit_rate")
    ] == [hits, baseline]
    assert {len(set(row.suggested_topics)) for row in predictions} == {3}


def test_held_out_labels_do_not_leak_into_predictions(spark, small_source):
    transcripts_df = get_latest_transcripts(
        read_table(spark, small_source, "call_transcripts")
    )
    labels_df = category_labels(
        *read_tables(spark, small_source, "call_topics", "topic_categories")
    )
    corrupted_df = labels_df.withColumn(
        "label", when(is_held_out(), "Wrong").otherwise(col("label"))
    ).distinct()
    first, second = (
        row_multiset(
            learn_labels(transcripts_df, df, Output(spark, None, "test"), 18, 1)
        )
        for df in (labels_df, corrupted_df)
    )
    assert first == second


def test_matcher_predicts_pairs_of_held_out_run(spark, sample_source, tmp_path):
    predicted_pairs = set(
        row_multiset(
            learning.learn_topic_matcher(spark, sample_source, str(tmp_path)).drop(
                "score"
            )
        )
    )
    true_pairs = {
        (group.lang, a, b)
        for group in filter_latest_run(
            read_table(spark, sample_source, "consolidated_topics")
        ).collect()
        for a, b in combinations(sorted(set(group.topics_list.split("\n"))), 2)
        if a.split("|")[0].strip(" ") == b.split("|")[0].strip(" ")
    }
    f1 = (
        2 * len(predicted_pairs & true_pairs) / (len(predicted_pairs) + len(true_pairs))
    )
    assert f1 >= 0.6 and report(tmp_path, "model")["f1"] == pytest.approx(f1)


def test_latest_grouping_does_not_leak_into_predictions(spark, small_source, tmp_path):
    groups_df = read_table(spark, small_source, "consolidated_topics")
    latest_df = filter_latest_run(groups_df)
    singletons_df = latest_df.withColumn(
        "topics_list", explode(split("topics_list", "\n"))
    )
    singletons_df = singletons_df.withColumn(
        "group_id", xxhash64("lang", "topics_list")
    )
    groups_df.exceptAll(latest_df).union(singletons_df).write.parquet(
        str(tmp_path / "consolidated_topics.parquet")
    )
    predictions = row_multiset(learning.learn_topic_matcher(spark, small_source))
    assert (
        predictions
        and row_multiset(learning.learn_topic_matcher(spark, str(tmp_path)))
        == predictions
    )


def test_learns_synonyms_regardless_of_word_position(spark):
    groups = [
        {
            "topics_list": f"Claim | Form | a{n} b{n} c{n} d{n} bill\nClaim | Form | invoice e{n} f{n} g{n} h{n}"
        }
        for n in range(3)
    ]
    lexicon = dict(
        learn_lexicon(
            SavedGrouping(table(spark, "consolidated_topics", groups))
        ).collect()
    )
    assert lexicon == {"|form": "|form", "bill": "invoice", "invoice": "invoice"}


@pytest.mark.parametrize("suffix", ["", " Case {}."])
def test_clustering_separates_common_intents(spark, tmp_path, suffix):
    intents = [
        "lost claim form",
        "loan rate",
        "new address",
        "missed premium",
        "fund switch",
        "tax statement",
    ]
    calls = [
        {
            "short_summary": f"The customer asks about a {intent}.{suffix.format(n)}",
            "topics": [f"{intent} | b | c"],
        }
        for n, intent in enumerate(intents * 200)
    ]
    source = write_source(
        tmp_path,
        call_topics=calls,
        topic_categories=[{"level1": intent} for intent in intents],
    )
    assert (
        compute_purities(spark, source, learning.cluster_call_summaries(spark, source))[
            0
        ]
        >= 0.9
    )


def test_sample_call_themes_align_with_categories(spark, sample_source, tmp_path):
    themes = learning.discover_call_themes(
        spark, sample_source, str(tmp_path)
    ).collect()
    assignments_df = spark.read.parquet(str(tmp_path / "call_themes"))
    purity, baseline = compute_purities(spark, sample_source, assignments_df)
    assert purity >= baseline + 0.1 and len({theme.lang for theme in themes}) > 1
    transcripts_df = get_latest_transcripts(
        read_table(spark, sample_source, "call_transcripts")
    )
    assert (
        sum(theme.calls for theme in themes)
        == assignments_df.count()
        == transcripts_df.count()
    )


def test_summary_cluster_purity_beats_single_cluster_baseline(
    spark, sample_source, tmp_path
):
    assignments_df = learning.cluster_call_summaries(
        spark, sample_source, str(tmp_path)
    )
    metrics = report(tmp_path, "clusters")
    purity, baseline = compute_purities(spark, sample_source, assignments_df)
    assert purity >= baseline + 0.1 and (
        metrics["purity"],
        metrics["single_cluster_purity"],
    ) == (purity, baseline)
    sizes = row_multiset(assignments_df.select("cluster_id", "cluster_size"))
    assert all(
        0 <= cluster < 50 and size == row_count
        for (cluster, size), row_count in sizes.items()
    )
    assert spark.read.parquet(str(tmp_path / "clusters")).filter(
        F.size("leading_words") > 0
    ).count() == len(sizes)


def generate_synthetic_calls(subjects: int, calls_each: int) -> list[dict]:
    """Generate calls where each subject has two unique keywords and two lexically unrelated topic labels."""
    rng = Random(4)
    return [
        {
            "transcript_masked": f"CUSTOMER: hello thing{subject} aspect{subject} noise{rng.randrange(500)}",
            "topics": [f"Claim | Form | {rng.choice(['one', 'other'])}{subject}"],
        }
        for subject in range(subjects)
        for _ in range(calls_each)
    ]


def test_themes_recover_synthetic_subjects(spark, tmp_path):
    rows = generate_synthetic_calls(subjects=12, calls_each=60)
    themes_df = learning.discover_call_themes(
        spark, write_source(tmp_path, call_headers=rows, call_transcripts=rows)
    )
    top_words = [set(theme.leading_words) for theme in themes_df.collect()]
    assert (
        sum(
            any({f"thing{n}", f"aspect{n}"} <= words for words in top_words)
            for n in range(12)
        )
        >= 11
    )
    assert len(top_words) >= 6 and themes_df.agg(F.sum("calls")).first()[0] == len(rows)


def test_theme_top_words_exclude_small_talk(spark, tmp_path):
    rows = generate_synthetic_calls(subjects=4, calls_each=30)
    for n, row in enumerate(rows):
        row[
            "transcript_masked"
        ] += f" {['', 'rainy', 'sunny'][n % 3]} AGENT: noted, thing{n // 30} aspect{n // 30}"
    source = write_source(tmp_path, call_headers=rows, call_transcripts=rows)
    top_words_df = learning.discover_call_themes(spark, source, count=4).select(
        explode("leading_words")
    )
    assert {word for (word,) in top_words_df.collect()} == {
        f"{word}{n}" for word in ("thing", "aspect") for n in range(4)
    }


def test_lexically_unrelated_topics_are_grouped_by_call_content(spark, tmp_path):
    rows = generate_synthetic_calls(subjects=6, calls_each=30)
    source = write_source(
        tmp_path, call_topics=rows, call_transcripts=rows, **static_tables()
    )
    groups = defaultdict(set)
    for row in learning.group_topics_by_meaning(spark, source).collect():
        groups[row.group_topic].add(row.topic.split()[-1])
    assert sorted(map(sorted, groups.values())) == [
        [f"one{n}", f"other{n}"] for n in range(6)
    ]


def test_shared_topic_merges_groups_across_languages(spark, tmp_path):
    english = generate_synthetic_calls(subjects=4, calls_each=30)
    spanish = generate_synthetic_calls(subjects=4, calls_each=30)
    for n, row in enumerate(spanish):
        variant = ["uno", "uno", "otro", "otro", "one"][n % 5]
        text = f"CUSTOMER: hola cosa{n // 30} asunto{n // 30}"
        row.update(
            lang="Spanish",
            transcript_masked=text,
            topics=[f"Claim | Form | {variant}{n // 30}"],
        )
    rows = english + spanish
    source = write_source(
        tmp_path, call_topics=rows, call_transcripts=rows, **static_tables()
    )
    grouped = learning.group_topics_by_meaning(spark, source).collect()
    assert len(grouped) == 16 and all(
        row.group_size == 4 and row.group_topic[-1] == row.topic[-1] for row in grouped
    )


def test_links_are_independent_of_initial_anchor_count(spark, sample_source):
    transcripts_df, calls_df, categories_df = read_tables(
        spark, sample_source, "call_transcripts", "call_topics", "topic_categories"
    )
    profiles_df = topic_profiles(
        get_latest_transcripts(transcripts_df),
        calls_df,
        select_eligible_topics(calls_df, categories_df).select("topic"),
    )
    no_anchors_df, one_anchor_df, all_anchors_df = (
        link_similar_topics(profiles_df, count).select("lang", "topic", "anchor")
        for count in (0, 1, 10**6)
    )
    assert len(row_multiset(all_anchors_df)) > 50 and row_multiset(
        no_anchors_df
    ) == row_multiset(all_anchors_df)
    assert row_multiset(one_anchor_df) == row_multiset(all_anchors_df)


def test_finds_best_anchor_beyond_most_frequent_candidates(spark):
    topics = {
        f"common{n}": (100 + n, {"form": 0.9, f"aside{n}": 0.1})
        for n in range(INITIAL_ANCHORS + 5)
    }
    topics |= {
        "best": (20, {"form": 0.6, "lost": 0.4}),
        "rare": (5, {"form": 0.5, "lost": 0.5}),
    }
    profiles_df = spark.createDataFrame(
        [
            ("English", "Claim", topic, call_count, term, 0.5, weight)
            for topic, (call_count, weights) in topics.items()
            for term, weight in weights.items()
        ],
        "lang string, level1 string, topic string, all_calls long, term string, excess double, weight double",
    )
    (link,) = link_similar_topics(profiles_df).filter("topic = 'rare'").collect()
    assert link.anchor == "best" and link.fit == pytest.approx(
        (1 - UNCERTAINTY_PER_CALL**5) * (1 - UNCERTAINTY_PER_CALL / 20)
    )


def measure_bytes_written(spark, job) -> tuple[list, int]:
    """Run ``job`` and return its result and the total bytes of new shuffle, spill and shared files seen while it ran."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    folders = [
        urlsplit(get_shared_folder(spark)).path,
        *block_manager.localDirsString(),
    ]

    def list_files() -> set[str]:
        return {
            f"{parent}/{name}"
            for folder in folders
            for parent, _, names in os.walk(folder)
            for name in names
        }

    existing_files = list_files()
    sizes = {}
    finished = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not finished:
            finished = wait([future], timeout=0.5).done
            for path in list_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = os.path.getsize(path)
    return future.result(), sum(sizes.values())


def test_similar_topic_pairs_are_not_written_to_disk(spark):
    rows = [
        ("English", "Claim", f"t{n}", 5 + n % 2, f"term{k}", 0.5, 1.0 + k)
        for n in range(600)
        for k in range(20)
    ]
    profiles_df = spark.createDataFrame(rows, PROFILES_SCHEMA)
    links, bytes_written = measure_bytes_written(
        spark, lambda: link_similar_topics(profiles_df).collect()
    )
    assert len(links) == 599 and bytes_written < 2_000_000


@pytest.mark.parametrize("tile_terms", [200, 10**6])
def test_links_match_brute_force_for_any_tile_size(spark, tile_terms):
    rng = Random(9)
    profiles = {}
    scores = defaultdict(list)
    for n in range(160):
        key = (
            rng.choice(["English", "English", None]),
            f"List{n % 2}",
            f"t{n}",
            rng.choice([1, 2, 3, 9, 30]),
        )
        term_ids = rng.sample(range(12), rng.randint(10, 12))
        profiles[key] = {
            f"term{k}": (rng.uniform(0.3, 0.6), max(rng.uniform(-1, 1), 0.0) ** 3)
            for k in term_ids
        }
    profiles["French", "List0", "alone", 5] = {"term0": (0.5, 0.0)}
    for topic_key, anchor_key in permutations(profiles, 2):
        (lang, _, topic, calls), (*_, anchor, anchor_calls) = topic_key, anchor_key
        total_weight = sum(weight for _, weight in profiles[anchor_key].values())
        if (
            total_weight
            and topic_key[:2] == anchor_key[:2]
            and (calls, topic) < (anchor_calls, anchor)
        ):
            topic_terms, anchor_terms = profiles[topic_key], profiles[anchor_key]
            shared_terms = (
                (topic_terms[term][0], *anchor_terms[term])
                for term in topic_terms.keys() & anchor_terms
            )
            coverage = (
                sum(
                    weight * min(topic_excess / anchor_excess, 1)
                    for topic_excess, anchor_excess, weight in shared_terms
                )
                / total_weight
            )
            scores[lang, topic].append(
                (
                    -coverage
                    * (1 - UNCERTAINTY_PER_CALL**calls)
                    * (1 - UNCERTAINTY_PER_CALL / anchor_calls),
                    anchor,
                )
            )
    best_matches = {key: min(candidates) for key, candidates in scores.items()}
    expected = {
        key: (anchor, pytest.approx(-neg_score))
        for key, (neg_score, anchor) in best_matches.items()
        if -neg_score >= MIN_SIMILARITY
    }

    rows = [
        (*key, term, *stats)
        for key, terms in profiles.items()
        for term, stats in terms.items()
    ]
    links = link_similar_topics(
        spark.createDataFrame(rows, PROFILES_SCHEMA), 2, tile_terms
    ).collect()
    assert len(links) == len(expected) > 80
    assert {
        (link.lang, link.topic): (link.anchor, link.fit) for link in links
    } == expected


def test_semantic_groups_agree_with_saved_groups_on_held_out_level1_values(
    spark, sample_source
):
    grouped = learning.group_topics_by_meaning(spark, sample_source).collect()
    group_by_topic = {
        row.topic: row.group_topic
        for row in grouped
        if crc32(row.topic.split("|")[0].strip(" ").encode()) % 2
    }
    saved_groups = defaultdict(dict)
    for group in read_table(spark, sample_source, "consolidated_topics").collect():
        members = group_by_topic.keys() & group.topics_list.split("\n")
        saved_groups[group.run_id, group.lang] |= dict.fromkeys(members, group.group_id)
    confusion = Counter(
        (group_by_topic[a] == group_by_topic[b], run[a] == run[b])
        for run in saved_groups.values()
        for a, b in combinations(run, 2)
    )
    true_pos = confusion[True, True]
    false_pos = confusion[True, False]
    false_neg = confusion[False, True]
    assert (
        true_pos / (true_pos + false_pos) >= 0.6
        and true_pos / (true_pos + false_neg) >= 0.3
    )


@pytest.mark.parametrize(
    "plan",
    [
        learning.learn_call_category,
        learning.learn_topic_suggestions,
        learning.learn_topic_matcher,
        learning.cluster_call_summaries,
        learning.discover_call_themes,
        learning.group_topics_by_meaning,
    ],
)
def test_jobs_handle_edge_case_and_empty_input(
    spark, awkward_source, empty_source, plan
):
    edge_case_df = plan(spark, awkward_source)
    empty_df = plan(spark, empty_source)
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
    assert set(row_multiset(edge_case_df).values()) <= {1}
