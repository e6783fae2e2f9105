"""Extract the main text of web pages using a wrapper (page template) inferred from all pages on the same host.

The wrapper records which text is identical across pages and the average amount of prose in each slot. The article is
the region whose slots contain the most prose. Using host averages also handles pages whose own article is short.
"""

import json
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from math import ceil
from operator import attrgetter, itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, pmod

from topicloom.llm.frames import CARRIED_COLUMN, checkpoint, with_computed_columns
from topicloom.llm.html_tokens import HEADINGS, TEXT, Page
from topicloom.llm.texts import iter_slice_bounds
from topicloom.llm.url_filter import extract_host
from topicloom.llm.wrappers import (
    GROUP_SYMBOL,
    Term,
    build_page_expression,
    from_lists,
    generalise,
    match_slots,
    to_lists,
)
from topicloom.operators.joins import adaptive_skew_join

MAX_BROADCAST_BYTES = 32_000_000

_NUM_SALTS = 32
_ROWS_PER_BATCH = 256
_PARTIAL_WRAPPER_SCHEMA = "host string, part long, wrapper string"
_MAIN_CONTENT_TAGS = ("article", "main")
_PROSE_TAGS = (
    frozenset({TEXT, GROUP_SYMBOL, "p", "pre", "blockquote", "ul", "ol", "dl"})
    | HEADINGS
)
_DOMINANT, _ARTICLE_SHARE = 0.6, 0.25


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2**63


def _content_children(term: Term) -> list[Term]:
    return [child for child in term.children if not child.furniture]


def _content_terms(term: Term) -> list[Term]:
    """Return ``term`` and its descendants, skipping boilerplate subtrees."""
    terms = [term]
    for parent in terms:
        terms += _content_children(parent)
    return terms


def _parse_page(html: str | None) -> tuple[Page, Term]:
    """Parse ``html`` into a page and its expression tree.

    Regardless of its label, an element is not boilerplate if it contains ``<main>``, or a headline together with
    either an ``<article>`` or most of the page's prose.
    """
    page = Page(html or "")
    expression = build_page_expression(page)
    total_prose = sum(block.prose for block in page.blocks)
    for term in expression.walk():
        if term.furniture and (tags := {node.tag for node in term.walk()}) & {
            "main",
            "h1",
        }:
            subtree_prose = sum(
                page.blocks[i].prose for node in term.walk() for i in node.blocks
            )
            term.furniture = (
                tags.isdisjoint(_MAIN_CONTENT_TAGS) and 2 * subtree_prose <= total_prose
            )
    return page, expression


def _infer_page_wrapper(html: str | None) -> Term:
    """Infer the wrapper for a single page, collapsing each boilerplate subtree into one token."""
    page, expression = _parse_page(html)
    content = _content_terms(expression)
    slots = [term for term in content if term.symbol == TEXT]
    for slot in slots:
        blocks, slot.blocks = [page.blocks[i] for i in slot.blocks], []
        slot.pages, slot.prose = 1, sum(block.prose for block in blocks)
        slot.wording = _hash("\n".join(block.text for block in blocks))
    page_hash = _hash(repr([slot.wording for slot in slots]))
    for slot in slots:
        slot.witnesses = [page_hash]
    for child in (
        child for term in content for child in term.children if child.furniture
    ):
        child.children = []
    return expression


def _to_record_batches(
    wrappers: Iterator[tuple[str, int, Term]],
) -> Iterator[pa.RecordBatch]:
    for rows in batched(wrappers, _ROWS_PER_BATCH):
        hosts, parts, terms = zip(*rows)
        yield pa.record_batch(
            {
                "host": hosts,
                "part": parts,
                "wrapper": [json.dumps(to_lists(term)) for term in terms],
            }
        )


def _merge_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch into one wrapper per host and page shape. Merge order within a group does not matter."""
    for batch in batches:
        merged: dict[tuple[str, int], Term] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page_wrapper = _infer_page_wrapper(html.as_py())
            shape = [
                (t.symbol, t.furniture, t.optional, t.repeated, len(t.children))
                for t in page_wrapper.walk()
            ]
            key = host, _hash(repr(shape))
            merged[key] = (
                generalise(merged[key], page_wrapper) if key in merged else page_wrapper
            )
        yield from _to_record_batches(
            (*key, wrapper) for key, wrapper in merged.items()
        )


def _merge_partial_wrappers(partial_df: DataFrame, n_salts: int) -> DataFrame:
    """Merge partial wrappers into one per host and salt, streaming the rows in a deterministic order."""

    def merge_group(rows: Iterator[dict]) -> Term:
        parts = groupby(rows, itemgetter("part"))
        merged = (
            reduce(
                generalise, (from_lists(json.loads(row["wrapper"])) for row in group)
            )
            for _, group in parts
        )
        return reduce(generalise, merged)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("host", "salt"),
        )
        return _to_record_batches((*key, merge_group(rows)) for key, rows in groups)

    salted_df = partial_df.withColumn("salt", pmod("part", lit(n_salts))).repartition(
        "host", "salt"
    )
    return salted_df.sortWithinPartitions("host", "salt", "part").mapInArrow(
        process_partition, _PARTIAL_WRAPPER_SCHEMA
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer ``(host, wrapper)`` rows from ``(url, html)`` pages. ``wrapper`` is JSON for ``wrappers.from_lists``.

    All pages are used, but only partial wrappers are shuffled. Salting spreads a large host across several tasks
    before the final merge.
    """
    shapes = pages.select(extract_host(col("url")).alias("host"), "html").mapInArrow(
        _merge_by_shape, _PARTIAL_WRAPPER_SCHEMA
    )
    return _merge_partial_wrappers(_merge_partial_wrappers(shapes, _NUM_SALTS), 1).drop(
        "part"
    )


def _assign_prose_weights(root: Term, page: Page, wrapper: Term) -> None:
    """Set each term's ``prose`` weight to its average on this host. Template text gets zero weight."""
    content = _content_terms(root)
    for slot in content:
        slot.prose = sum(page.blocks[i].prose for i in slot.blocks)
    for slot, matched in match_slots(wrapper, root):
        slot.prose, slot.witnesses = (
            0 if matched.is_fixed else ceil(matched.prose / matched.pages)
        ), matched.witnesses
    for term in reversed(content):
        term.prose += sum(child.prose for child in term.children)


def _headlines(term: Term) -> list[Term]:
    return [node for node in _content_terms(term) if node.tag == "h1" and node.prose]


def _main_region(root: Term) -> list[Term]:
    """Return the main ``<article>``, or else the innermost container with most of the prose, plus its headline."""
    content = _content_terms(root)
    articles = [term for term in content if term.tag == "article"]
    candidates = [*filter(_headlines, articles)] or [
        term for term in articles if term.prose >= _ARTICLE_SHARE * root.prose
    ]
    if candidates:
        return [max(candidates, key=attrgetter("prose"))]

    region = next((term for term in content if term.tag == "main"), root)
    headlines = []
    while not region.repeated and (children := _content_children(region)):
        best_child = max(children, key=attrgetter("prose"))
        has_direct_prose = any(
            child.tag in ("p", GROUP_SYMBOL) and child.prose for child in children
        )
        if (
            best_child.tag in _PROSE_TAGS
            or has_direct_prose
            or best_child.prose <= _DOMINANT * region.prose
        ):
            break
        headlines = [
            term
            for child in children
            if child is not best_child
            for term in _headlines(child)
        ] or headlines
        region = best_child
    return [region] if _headlines(region) else [*headlines, region]


def _article_blocks(term: Term, page: Page, has_content_tag: bool) -> Iterator[int]:
    """Yield the block indices of a region, excluding template text.

    Link blocks outside headings and paragraphs are also skipped, unless the region is an ``<article>`` or ``<main>``.
    """
    is_heading = term.tag in HEADINGS
    for child in _content_children(term):
        if child.symbol != TEXT:
            if has_content_tag or child.tag != "header" or _headlines(child):
                yield from _article_blocks(child, page, has_content_tag)
        elif is_heading or not child.is_fixed:
            include_links = has_content_tag or is_heading or term.tag == "p"
            yield from (
                i for i in child.blocks if include_links or not page.blocks[i].is_links
            )


def main_text(html: str | None, wrapper: Term) -> str:
    """Extract the article text from a single page using its host's wrapper."""
    page, root = _parse_page(html)
    _assign_prose_weights(root, page, wrapper)
    indices = (
        i
        for region in _main_region(root)
        for i in _article_blocks(region, page, region.tag in _MAIN_CONTENT_TAGS)
    )
    return "\n".join(page.blocks[i].text for i in sorted(indices))


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract the article from each row's full ``html`` into a ``text`` column, replacing any column of that name.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines in document order. If regions tie on weight, the first is selected.

    Null or empty HTML yields an empty string. Pages without a host share one wrapper, and a single-page host gets a
    wrapper inferred from that page alone. Duplicate rows are preserved and do not cause their text to be treated as
    template text. Empty input yields empty output.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        parse_wrapper = lru_cache(_ROWS_PER_BATCH)(
            lambda wrapper: from_lists(json.loads(wrapper))
        )
        for html_docs, wrappers in batches:
            for row_slice in iter_slice_bounds(pc.binary_length(html_docs)):
                pairs = zip(html_docs[row_slice].to_pylist(), wrappers[row_slice])
                yield pa.array(
                    [
                        main_text(doc, parse_wrapper(wrapper.as_py()))
                        for doc, wrapper in pairs
                    ],
                    pa.string(),
                )

    def compute(input_df: DataFrame) -> DataFrame:
        wrappers = checkpoint(infer_wrappers(input_df))
        n_bytes = (
            wrappers.agg(F.sum(octet_length("host") + octet_length("wrapper"))).first()[
                0
            ]
            or 0
        )
        wrappers = broadcast(wrappers) if n_bytes <= MAX_BROADCAST_BYTES else wrappers
        joined_df = adaptive_skew_join(
            input_df.withColumn("host", extract_host(col("url"))), wrappers, ["host"]
        )
        return joined_df.select(
            CARRIED_COLUMN, extract("html", "wrapper").alias("text")
        )

    return with_computed_columns(pages, compute, url=url, html=html)
