"""Cluster near-duplicate documents into classes using banded weighted MinHash and exact weighted Jaccard similarity.

Texts that share an LSH band form a *candidate group*. Two passes avoid the quadratic cost of enumerating its pairs:

1. Compare each member with the group's most representative member, the *hub*. This links most duplicates in linear time.
2. Compare the *unmatched* members, those still outside their hub's class, with their entire group.

The resulting classes are identical to those from an all-pairs comparison within each group. Comparisons run as matrix
products on tiles of bounded size, and each tile returns only a spanning forest of its matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from topicloom.llm.arrays import fingerprints, parent_indices
from topicloom.llm.bundles import Bundle, Bundles
from topicloom.llm.frames import checkpoint, column_index
from topicloom.llm.texts import to_ragged_bytes
from topicloom.llm.weighted_minhash import (
    TOLERANCE,
    MinHashConfig,
    build_weighted_profiles,
)
from topicloom.operators.components import connected_components
from topicloom.operators.joins import adaptive_skew_join, with_group_totals

TEXTS_PER_TILE = 1_000
BYTES_PER_TILE = 4_000_000

_COLUMNS_PER_BATCH = 1_024


def _similarities(
    profiles: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarities between the ``left`` and ``right`` rows.

    The mean weight of the elements found in only one row of a pair is capped at the mean weight of the shared elements.
    The result is only meaningful for pairs of distinct rows.
    """
    elements = to_ragged_bytes(profiles["elements"])
    rows = parent_indices(elements.offsets // 8)
    weights = to_ragged_bytes(profiles["weights"]).values.view(np.float32)
    _, element_ids, doc_freq = np.unique(
        elements.values.view(np.uint64), return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(doc_freq[element_ids] > 1)
    shared = shared[np.argsort(element_ids[shared], kind="stable")]
    batch_ids, columns = np.divmod(
        (np.cumsum(doc_freq > 1) - 1)[element_ids[shared]], _COLUMNS_PER_BATCH
    )

    overlap, matches = np.zeros((2, len(left), len(right)))
    for batch in np.split(
        np.arange(len(shared)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        dense = np.zeros((len(profiles), _COLUMNS_PER_BATCH))
        dense[rows[shared[batch]], columns[batch]] = weights[shared[batch]]
        left_weights = dense[left]
        right_mask = np.sign(dense[right]).T
        overlap += left_weights @ right_mask
        matches += np.sign(left_weights) @ right_mask
    totals = profiles["total"].to_numpy()
    lengths = profiles["length"].to_numpy()
    weighted_jaccard = overlap / (totals[left, None] + totals[right] - overlap)
    return np.maximum(
        weighted_jaccard, matches / (lengths[left, None] + lengths[right] - matches)
    )


def _spanning_links(labels: np.ndarray, edges: np.ndarray) -> pa.Table:
    """Link each label to the smallest label in its connected component. ``edges`` holds pairs of row indices."""
    unique_labels, codes = np.unique(labels, return_inverse=True)
    root = np.arange(len(unique_labels))
    edges = codes[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    non_root = root != np.arange(len(unique_labels))
    return pa.table(
        {"src": unique_labels[non_root], "dst": unique_labels[root[non_root]]}
    )


def _verified_links(
    comparisons: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Compare the left and right rows of each batch and return edges connecting the labels that meet ``threshold``.

    ``comparisons`` holds ``(contest, node, label, is_left, is_right)`` rows, where ``contest`` is the batch id.
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        left, right = (
            np.flatnonzero(batch[side].to_numpy()) for side in ("is_left", "is_right")
        )
        left_idx, right_idx = np.nonzero(
            _similarities(batch, left, right) >= threshold - TOLERANCE
        )
        return _spanning_links(
            batch["label"].to_numpy(), np.stack([left[left_idx], right[right_idx]])
        )

    candidates = comparisons.toDF("contest", "node", "label", "is_left", "is_right")
    joined = adaptive_skew_join(
        candidates,
        profiles.select("node", "total", "length", "elements", "weights"),
        ["node"],
    )
    return checkpoint(
        joined.groupBy("contest").applyInArrow(verify_batch, "src long, dst long")
    )


def _tile_count(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("load"))) / BYTES_PER_TILE)


def _tile_id(tile_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(tile_count_col))


def _candidate_groups(profiles: DataFrame, tile_texts: int) -> DataFrame:
    """Return ``(crowd, hub, node, load)`` for each candidate group member.

    ``crowd`` is the group id, shared by bands with identical members. ``load`` is the member's byte cost in a tile.
    """
    byte_cost = greatest(length("elements"), lit(BYTES_PER_TILE // tile_texts))
    members = profiles.select("node", "share", byte_cost.alias("load"), "bands")
    members = members.select("node", "share", "load", explode("bands").alias("band"))
    groups = members.groupBy("band").agg(
        bit_xor(xxhash64("node")).alias("crowd"),
        F.max(struct("share", "node"))["node"].alias("hub"),
        count("*").alias("size"),
    )
    candidates = adaptive_skew_join(members, groups.filter(col("size") > 1), ["band"])
    return checkpoint(candidates.select("crowd", "hub", "node", "load").distinct())


def _hub_comparisons(groups: DataFrame) -> DataFrame:
    members = (
        groups.filter(col("node") != col("hub"))
        .select("hub", "node", "load")
        .distinct()
    )
    members = with_group_totals(members, ["hub"], tiles=_tile_count(lit(True)))
    is_hub = col("seated") == col("hub")
    batch_id = xxhash64("hub", _tile_id("tiles")).alias("contest")
    comparisons = members.select(
        batch_id, "hub", explode(array("hub", "node")).alias("seated")
    ).distinct()
    return comparisons.select("contest", "seated", "seated", is_hub, ~is_hub)


def _with_label(
    df: DataFrame, components: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    labelled = adaptive_skew_join(
        df, components.toDF(node_col, label_col), [node_col], "left"
    )
    return labelled.withColumn(label_col, coalesce(label_col, node_col))


def _unmatched_comparisons(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Pair each tile of unmatched members with every tile in its group, skipping pairs within the hub's class."""
    labelled = checkpoint(
        _with_label(
            _with_label(groups, components, "node", "label"),
            components,
            "hub",
            "hub_label",
        )
    )
    is_unmatched = col("label") != col("hub_label")
    members = with_group_totals(
        labelled,
        ["crowd"],
        stray_tiles=_tile_count(is_unmatched),
        core_tiles=_tile_count(~is_unmatched),
    )
    members = members.filter(col("stray_tiles") > 0)
    tile = when(is_unmatched, _tile_id("stray_tiles")).otherwise(
        col("stray_tiles") + _tile_id("core_tiles")
    )
    n_paired_tiles = col("stray_tiles") + when(
        is_unmatched, col("core_tiles")
    ).otherwise(0)
    other_tile = col("other")
    batch_id = xxhash64("crowd", least(tile, other_tile), greatest(tile, other_tile))
    paired = members.withColumn("other", explode(sequence(lit(0), n_paired_tiles - 1)))
    return paired.select(
        batch_id, "node", "label", tile <= other_tile, tile >= other_tile
    )


def _numbered_rows(bundles: Bundles, id_index: int) -> DataFrame:
    """Return ``(bucket, row, id, node)`` for every row, where ``node`` is the first row with identical text."""

    def fingerprint_texts(bundle_iter: Iterator[Bundle]) -> Iterator[pa.Table]:
        for bundle in bundle_iter:
            data, offsets = to_ragged_bytes(bundle.texts)
            high, low = (
                fingerprints(data, offsets[:-1], offsets[1:]).view(np.int64).T.copy()
            )
            row_keys = {
                "bucket": np.full(len(low), bundle.number),
                "row": bundle.number + np.arange(len(low)),
            }
            yield pa.table(
                {**row_keys, "id": bundle.rows[id_index], "high": high, "low": low}
            )

    id_type = bundles.schema[id_index].dataType.simpleString()
    rows = checkpoint(
        bundles.scan(
            fingerprint_texts,
            f"bucket long, row long, id {id_type}, high long, low long",
        )
    )
    return checkpoint(
        with_group_totals(rows, ["high", "low"], node=F.min("row")).drop("high", "low")
    )


def _assign_duplicate_classes(
    bundles: Bundles, id_index: int, rule: MinHashConfig, tile_texts: int
) -> DataFrame:
    """Assign every row to a duplicate class and return ``(bucket, row, id, class_id, class_size, kept)``."""
    rows = _numbered_rows(bundles, id_index)
    is_exact_duplicate = col("row") != col("node")
    exact_duplicates = rows.filter(is_exact_duplicate).select(
        "bucket", col("row").alias("copy")
    )
    profiles = build_weighted_profiles(
        bundles, exact_duplicates, rows.filter(~is_exact_duplicate).count(), rule
    )

    groups = _candidate_groups(profiles, tile_texts)
    hub_edges = _verified_links(_hub_comparisons(groups), profiles, rule.threshold)
    remaining_comparisons = _unmatched_comparisons(
        groups, checkpoint(connected_components(hub_edges))
    )
    edges = hub_edges.union(
        _verified_links(remaining_comparisons, profiles, rule.threshold)
    )

    labelled = checkpoint(
        _with_label(rows, connected_components(edges), "node", "label")
    )
    canonical_row = F.min(struct(col("id").isNull().alias("unnamed"), "id", "row"))
    classes = with_group_totals(
        labelled, ["label"], first=canonical_row, class_size=count("*")
    )
    is_kept = (col("row") == col("first.row")).alias("kept")
    return classes.select(
        "bucket", "row", "id", col("first.id").alias("class_id"), "class_size", is_kept
    )


def near_duplicate_classes(
    docs: DataFrame,
    rule: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for every row of ``docs``.

    A class is a connected component of documents linked by identical text or a similarity at or above the threshold.
    ``class_id`` is its smallest id, and ``kept`` flags one row with that id. Identical texts count once towards the
    IDF, and edits never weigh more per shingle than the content two texts share, so exact or near duplication does
    not make a text look like boilerplate. ``tile_texts`` affects only performance.

    Null texts are treated as empty, and a text without words matches only identical texts. A text shorter than the
    shingle size forms a single shingle; long texts are not truncated. Null ids sort last, and for duplicate rows or ids
    the first in input order is kept. Other columns are ignored, and empty input gives empty output.
    """
    classes = _assign_duplicate_classes(
        Bundles.of(docs.select(doc_id, text), text), 0, rule, tile_texts
    )
    return classes.select(col("id").alias(doc_id), "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    rule: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` flags as ``kept``, with all columns unchanged."""
    bundles = Bundles.of(docs, text)
    classes = _assign_duplicate_classes(
        bundles, column_index(docs, doc_id), rule, TEXTS_PER_TILE
    )
    return bundles.without(classes.filter(~col("kept")).select("bucket", "row"))
