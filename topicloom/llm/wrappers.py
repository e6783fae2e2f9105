"""Wrapper induction: infer union-free regular expressions that describe the pages of a site.

Wrappers are inferred by aligning pages (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001). Common terms are kept,
repeated terms become ``( )+``, terms found on only one side become ``( )?``, and text that differs becomes a slot.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

from topicloom.llm.html_tokens import TEXT, Block, Element, Page

GROUP_SYMBOL = "()"
MIN_SUPPORT = 3

_MAX_REPEAT_UNIT_LENGTH = 3
_PLAIN_CONTAINERS = frozenset({"div", "section", "table", "tr", "td"})


@dataclass(slots=True)
class Term:
    """A node of an expression: an element, a group or a text slot.

    For a slot, ``pages`` counts the pages that filled it, ``prose`` is its total number of prose characters, and
    ``wording`` is the hash of its text, or None once the text has varied. ``witnesses`` holds the smallest hashes of
    the distinct pages with that text. In a single-page expression, a slot also records the indices of its ``blocks``.
    """

    symbol: str
    children: list["Term"] = field(default_factory=list)
    furniture: bool = False
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    prose: int = 0
    wording: int | None = None
    witnesses: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.symbol.partition(">")[0].partition(".")[0]

    @property
    def is_fixed(self) -> bool:
        """Whether the slot's text is identical on enough distinct pages to be part of the template."""
        return len(self.witnesses) >= MIN_SUPPORT

    def walk(self) -> list["Term"]:
        """Return this term and all its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.children
        return terms

    def __str__(self) -> str:
        body = "".join(map(str, self.children))
        body = {TEXT: TEXT, GROUP_SYMBOL: body}.get(
            self.symbol, f"<{self.symbol.partition('>')[0]}>{body}</>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def to_lists(term: Term) -> list:
    """Serialise an expression to JSON-compatible nested lists."""
    attributes = (
        term.furniture,
        term.optional,
        term.repeated,
        term.pages,
        term.prose,
        term.wording,
        term.witnesses,
    )
    return [term.symbol, [to_lists(child) for child in term.children], *attributes]


def from_lists(serialised: list) -> Term:
    """Deserialise an expression produced by :func:`to_lists`."""
    symbol, children, *attributes = serialised
    return Term(symbol, [from_lists(child) for child in children], *attributes)


def _get_symbols(terms: list[Term]) -> list[tuple[str, bool]]:
    return [(term.symbol, term.furniture) for term in terms]


def _align_symbols(ours: list[Term], theirs: list[Term]) -> list[tuple[int, int]]:
    """Return index pairs of a longest common subsequence of symbols, by the bit-parallel method of Hyyrö (2004)."""
    left = _get_symbols(ours)
    right = _get_symbols(theirs)
    if left == right:
        return [(idx, idx) for idx in range(len(left))]
    match_masks: dict[tuple[str, bool], int] = {}
    for idx, symbol in enumerate(left):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << idx
    rows = [(1 << len(left)) - 1]
    for symbol in right:
        matches = rows[-1] & match_masks.get(symbol, 0)
        rows.append((rows[-1] + matches | rows[-1] - matches) & rows[0])
    pairs = []
    left_idx = len(left)
    right_idx = len(right)
    while left_idx and right_idx:
        if rows[right_idx] >> left_idx - 1 & 1:
            left_idx -= 1
            continue
        right_idx -= 1
        if rows[right_idx] >> left_idx - 1 & 1:
            left_idx -= 1
            pairs.append((left_idx, right_idx))
    return pairs[::-1]


def _wrap_matching_groups(terms: list[Term], others: list[Term]) -> list[Term]:
    """Group each sequence of terms that matches a repeated group in ``others``, so that the two can be aligned."""
    for unit in dict.fromkeys(
        tuple(_get_symbols(other.children))
        for other in others
        if other.symbol == GROUP_SYMBOL
    ):
        grouped = []
        symbols = tuple(_get_symbols(terms))
        start = 0
        while start < len(terms):
            is_match = symbols[start : start + len(unit)] == unit
            grouped.append(
                Term(GROUP_SYMBOL, terms[start : start + len(unit)])
                if is_match
                else terms[start]
            )
            start += len(unit) if is_match else 1
        terms = grouped
    return terms


def generalise(ours: Term, theirs: Term) -> Term:
    """Generalise ``ours`` in place to also match everything ``theirs`` matches. Both arguments may be mutated."""
    ours.optional |= theirs.optional
    ours.repeated |= theirs.repeated
    if ours.symbol == TEXT:
        ours.pages, ours.prose = ours.pages + theirs.pages, ours.prose + theirs.prose
        ours.blocks += theirs.blocks
        ours.wording = ours.wording if ours.wording == theirs.wording else None
        ours.witnesses = (
            []
            if ours.wording is None
            else sorted({*ours.witnesses, *theirs.witnesses})[:MIN_SUPPORT]
        )
    elif _get_symbols(ours.children) == _get_symbols(theirs.children):
        for child, other in zip(ours.children, theirs.children):
            generalise(child, other)
    else:
        left = _wrap_matching_groups(ours.children, theirs.children)
        right = _wrap_matching_groups(theirs.children, ours.children)
        ours.children, left_start, right_start = [], 0, 0
        for left_idx, right_idx in [
            *_align_symbols(left, right),
            (len(left), len(right)),
        ]:
            for unmatched in left[left_start:left_idx] + right[right_start:right_idx]:
                unmatched.optional = True
                ours.children.append(unmatched)
            if left_idx < len(left):
                ours.children.append(generalise(left[left_idx], right[right_idx]))
            left_start = left_idx + 1
            right_start = right_idx + 1
    return ours


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a sequence of siblings into one repeated term."""
    size = 1
    while size <= _MAX_REPEAT_UNIT_LENGTH and 2 * size <= len(terms):
        collapsed = []
        symbols = _get_symbols(terms)
        start = 0
        while start < len(terms):
            end = start + size
            while symbols[end : end + size] == symbols[start : start + size]:
                for first, repeat in zip(
                    terms[start : start + size], terms[end : end + size]
                ):
                    generalise(first, repeat)
                end += size
            is_repeated = end > start + size
            collapsed.append(
                Term(GROUP_SYMBOL, terms[start : start + size])
                if is_repeated and size > 1
                else terms[start]
            )
            collapsed[-1].repeated |= is_repeated
            start = end if is_repeated else start + 1
        terms, size = collapsed, size + 1
    return terms


def _node_to_term(node: Element | int, blocks: list[Block]) -> Term:
    if isinstance(node, int):
        return Term(TEXT, blocks=[node])
    children = [_node_to_term(child, blocks) for child in node.children]
    symbol = node.symbol
    if symbol in _PLAIN_CONTAINERS and children:
        # Disambiguate unlabelled containers by their first child.
        first_child = node.children[0]
        symbol += ">" + (
            "links"
            if isinstance(first_child, int) and blocks[first_child].is_links
            else children[0].symbol
        )
    return Term(symbol, _collapse_repeats(children), node.furniture)


def build_page_expression(page: Page) -> Term:
    """Build the most specific expression for a single page."""
    return _node_to_term(page.root, page.blocks)


def match_slots(wrapper: Term, page: Term) -> Iterator[tuple[Term, Term]]:
    """Yield each slot of a page's expression paired with its matching slot in ``wrapper``."""
    if page.symbol == TEXT:
        yield page, wrapper
        return
    page_terms = page.children
    if _get_symbols(page_terms) != _get_symbols(wrapper.children):
        page_terms = _wrap_matching_groups(page_terms, wrapper.children)
    for wrapper_idx, page_idx in _align_symbols(wrapper.children, page_terms):
        if not page_terms[page_idx].furniture:
            yield from match_slots(wrapper.children[wrapper_idx], page_terms[page_idx])
