"""Tests for benchmark contamination detection. The questions and the people in them are fictional."""

from tests.llm.support import DOCS_SCHEMA, edge_case_rows, sorted_rows, prose
from topicloom.llm.decontamination import drop_contaminated, find_contamination
from topicloom.llm.plans import benchmark_contamination, read_corpus_table

QUESTION_TEMPLATE = (
    "{0} buys {2} {3} of rice at the market and hands {1} half of the {2} {3} before noon. "
    "If {4} later cooks the rest, how many {3} more rice does {5} have at the end?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", "3", "kg", "Alice", "Bob")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, prose(2, 60)),
    (3, "Name the largest known moon"),
    (4, "Why not"),
    (5, None),
]
BENCHMARK_SCHEMA = "item_id long, text string"


def test_flags_verbatim_and_template_matches_but_not_near_misses(spark):
    expected_by_passage = {
        ORIGINAL_QUESTION: (1, True),
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): (1, True),
        QUESTION_TEMPLATE.format(
            "Omar Haddad", "Élodie", "1,250.5", "pounds", "Omar Haddad", "Élodie"
        ): (1, False),
        QUESTION_TEMPLATE.format("Bob", "Alice", "twelve", "grams", "Bob", "Alice"): (
            1,
            False,
        ),
        QUESTION_TEMPLATE.format("Omar", "Lena", "7", "tons", "Yuki", "Sam"): None,
        " ".join(prose(2, 60).split()[20:33]): (2, True),
        " ".join(prose(2, 60).split()[20:32]): None,
        "“name the LARGEST known moon”": (3, True),
        "name the largest known": None,
        "why not": None,
    }
    rows = [
        (n, f"{prose(10 + n, 41)}. {passage} 9 {prose(30 + n, 5000)}")
        for n, passage in enumerate(expected_by_passage)
    ]
    actual = find_contamination(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    ).collect()
    assert [
        (row.item_id, row.verbatim) if row.contaminated else None
        for row in sorted(actual)
    ] == [*expected_by_passage.values()]
    assert all(row.n_items == row.contaminated for row in actual)


def test_rows_are_checked_independently_and_windows_do_not_span_documents(spark):
    clean = edge_case_rows() + [(7, "Name the largest"), (8, "known moon")]
    contaminated = [
        (None, ORIGINAL_QUESTION),
        (1004, ORIGINAL_QUESTION),
        (1004, ORIGINAL_QUESTION),
        (9, f"{prose(9, 30_000)} so {ORIGINAL_QUESTION}"),
    ]
    docs = spark.createDataFrame(clean + contaminated, DOCS_SCHEMA).coalesce(1)
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert sorted_rows(drop_contaminated(docs, benchmark).collect()) == sorted_rows(
        clean
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(
        clean + contaminated
    )


def test_flags_every_sample_document_containing_a_benchmark_item(spark, sample_source):
    items = [
        row.text
        for row in read_corpus_table(spark, sample_source, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, sample_source, "documents").collect()
    expected_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, sample_source)
        .filter("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= len(expected_ids) + 2
    )
