"""Wrapper induction: infer union-free regular expressions over HTML tokens by aligning pages.

A wrapper is built from one page and generalised with each additional page. A text mismatch turns a
constant into a slot. On a tag mismatch, the extra terms become a repeated group if they match the
adjacent terms, and optional otherwise. The method follows Crescenzi, Mecca and Merialdo (2001).
Token streams are balanced, so they are aligned level by level without backtracking.
"""

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

from cartload.llm.html_tokens import (
    CLOSE,
    BOILERPLATE_MARKER,
    LAYOUT_TAGS,
    OPEN,
    TEXT,
    Token,
)

ROOT, GROUP = "#page", "#group"
# Shorter runs of matching containers may be distinct parts of a layout, so they are not treated
# as repeats until their count differs between pages.
REPEAT_THRESHOLD = 4

Pattern = tuple[str, ...]


class Term(NamedTuple):
    """A text node, an element containing `body`, or a group of terms, with match statistics.

    It occurred `count` times on `pages` pages, with `chars` characters, `linked` of them in links.
    `constant` is a checksum of its text if that was the same on every page, and None for a slot.
    `blocks` holds the indices of the texts matched on the current page, or None if it is absent.
    Two terms can be aligned if they have the same `key`.
    """

    label: str
    key: str
    body: tuple["Term", ...]
    chars: int
    linked: int
    constant: int | None
    blocks: tuple[int, ...] | None = ()
    pages: int = 1
    count: int = 1
    optional: bool = False
    repeated: bool = False

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.label.partition(".")[0].rstrip(BOILERPLATE_MARKER)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        yield self
        for term in self.body:
            yield from term.walk()

    def shape(self) -> str:
        """Return the nested key structure. Terms of the same shape can be merged in any order."""
        return f"{self.key}[{''.join(term.shape() for term in self.body)}]"

    def __str__(self) -> str:
        inner = "".join(map(str, self.body))
        if self.label == TEXT:
            inner = "#SLOT" if self.constant is None else "#CONSTANT"
        elif self.label not in (ROOT, GROUP):
            inner = f"<{self.label}>{inner}</{self.tag}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def build_page_expression(
    tokens: Iterable[Token], with_blocks: bool = True
) -> tuple[Term, list[str]]:
    """Return a page's expression, with tandem repeats collapsed, and its text blocks."""
    texts, label_stack, body_stack = [], [], [[]]
    for kind, value, link_chars in tokens:
        if kind == OPEN:
            label_stack.append(value)
            body_stack.append([])
        elif kind == CLOSE:
            element = _build_element_term(
                label_stack.pop(), _collapse_tandem_repeats(body_stack.pop())
            )
            body_stack[-1].append(element)
        else:
            checksum = zlib.crc32(value.encode())
            blocks = (len(texts),) if with_blocks else ()
            body_stack[-1].append(
                Term(TEXT, TEXT, (), len(value), link_chars, checksum, blocks)
            )
            texts.append(value)
    return _build_element_term(ROOT, _collapse_tandem_repeats(body_stack[0])), texts


def generalise(left: Term, right: Term, same_pages: bool = False) -> Term:
    """Merge two terms into one that matches everything either matches.

    Set `same_pages` when both are occurrences within the same repeat.
    """
    if left.constant is None or right.constant is None:
        constant = None
    elif same_pages:
        constant = left.constant + right.constant
    else:
        constant = left.constant if left.constant == right.constant else None
    is_absent = left.blocks is None and right.blocks is None
    return Term(
        left.label,
        left.key,
        (
            _merge_bodies(left.body, right.body, same_pages)
            if left.body or right.body
            else ()
        ),
        left.chars + right.chars,
        left.linked + right.linked,
        constant,
        None if is_absent else (left.blocks or ()) + (right.blocks or ()),
        max(left.pages, right.pages) if same_pages else left.pages + right.pages,
        left.count + right.count,
        left.optional or right.optional,
        left.repeated or right.repeated,
    )


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper's terms and statistics, omitting page-specific block indices."""

    def clear_blocks(term: Term) -> Term:
        return term._replace(body=tuple(map(clear_blocks, term.body)), blocks=None)

    return json.dumps(clear_blocks(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper written by `to_json`."""

    def parse_term(fields: list) -> Term:
        label, key, body, *stats = fields
        return Term(label, key, tuple(map(parse_term, body)), *stats)

    return parse_term(json.loads(text))


def _build_element_term(label: str, body: Sequence[Term]) -> Term:
    if label == GROUP:
        key = f"({' '.join(_keys(body))})"
    elif label in ("div", "td"):
        # Key an anonymous container by the label of its first non-group descendant.
        descendant_labels = (
            node.label for term in body for node in term.walk() if node.label != GROUP
        )
        key = f"{label}>{next(descendant_labels, '')}"
    else:
        key = label
    chars = 0
    link_chars = 0
    constant = 0
    blocks = None if body else ()
    pages = 1
    for term in body:
        chars += term.chars
        link_chars += term.linked
        constant = (
            None
            if constant is None or term.constant is None
            else constant + term.constant
        )
        blocks = blocks if term.blocks is None else ()
        pages = max(pages, term.pages)
    return Term(
        label, key, tuple(body), chars, link_chars, constant, blocks, pages, pages
    )


def _keys(terms: Sequence[Term]) -> Pattern:
    return tuple([term.key for term in terms])


def _merge_bodies(
    left: Sequence[Term], right: Sequence[Term], same_pages: bool
) -> tuple[Term, ...]:
    if _keys(left) == _keys(right):
        return tuple([generalise(a, b, same_pages) for a, b in zip(left, right)])
    return tuple(_align(left, right, same_pages))


def _align(
    left: Sequence[Term], right: Sequence[Term], same_pages: bool
) -> Iterator[Term]:
    """Align terms, resolving mismatches as known repeats, then new repeats, then optional terms."""
    repeats = (term for term in (*left, *right) if term.repeated or term.label == GROUP)
    patterns = {
        _keys(term.body) if term.label == GROUP else (term.key,) for term in repeats
    }
    left, right = _collapse_repeats(left, patterns), _collapse_repeats(right, patterns)
    patterns = set(_find_repeats_at_mismatches(_keys(left), _keys(right)))
    left, right = _collapse_repeats(left, patterns), _collapse_repeats(right, patterns)
    for opcode, left_start, left_end, right_start, right_end in _diff_opcodes(
        _keys(left), _keys(right)
    ):
        left_terms, right_terms = (
            left[left_start:left_end],
            right[right_start:right_end],
        )
        if opcode == "equal":
            yield from (
                generalise(a, b, same_pages) for a, b in zip(left_terms, right_terms)
            )
        else:
            yield from (
                term._replace(optional=True) for term in (*left_terms, *right_terms)
            )


def _diff_opcodes(
    left: Pattern, right: Pattern
) -> list[tuple[str, int, int, int, int]]:
    if left == right:
        return [("equal", 0, len(left), 0, len(right))]
    return SequenceMatcher(None, left, right, autojunk=False).get_opcodes()


def _find_repeats_at_mismatches(left: Pattern, right: Pattern) -> Iterator[Pattern]:
    """Yield patterns that start a mismatch and are repeated immediately before or after."""
    for opcode, left_start, left_end, right_start, right_end in _diff_opcodes(
        left, right
    ):
        sides = [(left, left_start, left_end), (right, right_start, right_end)]
        for keys, pos, end in sides if opcode != "equal" else ():
            for period in range(1, end - pos + 1):
                if (
                    keys[pos] != keys[pos - period]
                    and keys[pos] != keys[(pos + period) % len(keys)]
                ):
                    continue
                before = keys[max(0, pos - period) : pos]
                after = keys[pos + period : pos + 2 * period]
                if (pattern := keys[pos : pos + period]) in (before, after):
                    yield pattern
                    break


def _collapse_tandem_repeats(terms: Sequence[Term]) -> Sequence[Term]:
    if len(terms) < 2:
        return terms
    keys, period = _keys(terms), 1
    while len(keys) >= 2 * period:
        patterns = set()
        for pos in _find_tandem_repeats(keys, period):
            if (pattern := keys[pos : pos + period]) in patterns:
                continue
            min_repeats = REPEAT_THRESHOLD if terms[pos].tag in LAYOUT_TAGS else 2
            is_rotation = pos and (keys[pos - 1], *pattern[:-1]) in patterns
            if (
                keys[pos : pos + min_repeats * period] == pattern * min_repeats
                and not is_rotation
            ):
                patterns.add(pattern)
        if patterns:
            terms = _collapse_repeats(terms, patterns)
            keys = _keys(terms)
        period += 1
    return terms


def _find_tandem_repeats(keys: Pattern, period: int) -> Iterator[int]:
    """Yield, in order, the start indices of `period`-length sequences that immediately repeat.

    Every window of `period` positions contains one probe, so only keys around probes are compared.
    """
    limit = len(keys) - period
    for probe in range(period - 1, limit, period):
        if keys[probe] == keys[probe + period]:
            start, end = probe, probe + 1
            while (
                start > probe - period + 1
                and keys[start - 1] == keys[start - 1 + period]
            ):
                start -= 1
            while (
                end < probe + period and end < limit and keys[end] == keys[end + period]
            ):
                end += 1
            yield from range(start, end - period + 1)


def _collapse_repeats(terms: Sequence[Term], patterns: set[Pattern]) -> Sequence[Term]:
    """Collapse consecutive occurrences of each pattern into a single term."""
    for period in sorted({len(pattern) for pattern in patterns}):
        keys, collapsed, pos = _keys(terms), [], 0
        while pos < len(terms):
            pattern, run = keys[pos : pos + period], []
            is_match = len(pattern) == period and pattern in patterns
            while is_match and keys[pos : pos + period] == pattern:
                run.append(
                    terms[pos]
                    if period == 1
                    else _build_element_term(GROUP, terms[pos : pos + period])
                )
                pos += period
            collapsed.append(_merge_repeated_terms(run) if run else terms[pos])
            pos += not run
        terms = collapsed
    return terms


def _merge_repeated_terms(run: Sequence[Term]) -> Term:
    if len(run) == 1:
        return run[0]
    mid = len(run) // 2
    merged = generalise(
        _merge_repeated_terms(run[:mid]),
        _merge_repeated_terms(run[mid:]),
        same_pages=True,
    )
    return merged if merged.repeated else merged._replace(repeated=True)
