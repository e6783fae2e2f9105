"""Synthetic corpora and simple reference implementations for testing the operators."""

import math
import random
import re
from collections import Counter
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCS_SCHEMA = "doc_id long, text string"


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text in which every fourth word is a stop word. Different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 4 == 3
            else "".join(rng.choices("abcdefghiklmnoprstué", k=6))
        )
        for i in range(n_words)
    )


def generate_repetitive_docs(
    seed: int, n_docs: int, max_span_words: int
) -> list[tuple[int, str]]:
    """Generate highly repetitive documents from spans of shared texts, single-word runs and periodic sequences."""
    rng = random.Random(seed)
    sources = [prose(seed * 100 + n, 3 * max_span_words).split() for n in range(3)] + [
        ["ha"] * 200,
        ["tic", "tac", "to"] * 70,
    ]
    rows = []
    for doc_id in range(n_docs):
        words = []
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(
                [*sources, prose(rng.getrandbits(40), max_span_words).split()]
            )
            start = rng.randrange(len(source))
            words += source[start : start + rng.randint(1, max_span_words)]
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" "] * 60 + ["\n", "\t ", " "]) for word in words
                ),
            )
        )
    return rows


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, duplicate and very long texts, including null and duplicate ids."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c"),
        (None, prose(901, 60)),
        (None, None),
        (1003, prose(902, 60)),
        (1003, prose(902, 60)),
        (1004, prose(903, 60)),
        (1004, prose(904, 60)),
        (1005, "\x00 \x00\x00 日本語 😀" + "x" * 500),
        (1006, prose(905, 30_000)),
    ]


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def repeated_unit_masks(sequences: list, width: int) -> list[list[bool]]:
    """Return a mask per sequence that marks the units covered by a window occurring more than once."""
    window_counts = Counter(
        units[i : i + width]
        for units in sequences
        for i in range(len(units) - width + 1)
    )
    masks = [[False] * len(units) for units in sequences]
    for units, mask in zip(sequences, masks):
        for i in range(len(units) - width + 1):
            if window_counts[units[i : i + width]] > 1:
                mask[i : i + width] = [True] * width
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return [(run[0], run[-1] + 1) for run in runs]


def brute_force_similarity_classes(
    texts: set[str], threshold: float = 0.8
) -> dict[str, frozenset[str]]:
    """Map each text to its class using all-pairs TF-IDF weighted Jaccard similarity, capping the weight of edits."""
    shingles = {}
    for text in texts:
        words = tuple(WORD_PATTERN.findall(text.lower()))
        shingles[text] = Counter(
            words[i : i + 5] for i in range(max(len(words) - 4, 1)) if words
        )
    doc_freq = Counter(shingle for counts in shingles.values() for shingle in counts)
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    weights = {
        text: sum(idf[shingle] * count for shingle, count in counts.items())
        for text, counts in shingles.items()
    }
    classes = {text: frozenset([text]) for text in texts}
    for text_a, text_b in combinations(texts, 2):
        tf_a, tf_b = shingles[text_a], shingles[text_b]
        shared_weight = sum(
            idf[shingle] * min(tf_a[shingle], tf_b[shingle])
            for shingle in tf_a.keys() & tf_b.keys()
        )
        if not shared_weight:
            continue
        n_edits = (tf_a - tf_b).total() + (tf_b - tf_a).total()
        edit_weight = min(
            weights[text_a] + weights[text_b] - 2 * shared_weight,
            n_edits * shared_weight / (tf_a & tf_b).total(),
        )
        if round(shared_weight / (shared_weight + edit_weight), 9) >= threshold:
            merged = classes[text_a] | classes[text_b]
            classes |= dict.fromkeys(merged, merged)
    return classes
