"""Tokenize HTML, including malformed HTML, into a balanced stream of block tags and text blocks.

Inline tags are stripped but their text is kept. Scripts, styles and comments are skipped. Missing
end tags are inserted, and unmatched ones are ignored.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

OPEN, CLOSE, TEXT = "open", "close", "#text"
BOILERPLATE_MARKER = "!"
MAX_DEPTH = 48

# HTML elements grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset("article center div main section table tbody td tr".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "tfoot th thead ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
HIDDEN_TAGS = frozenset("iframe noscript script style template textarea title".split())
VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
BREAK_TAGS = frozenset("body head hr html".split())
BLOCK_TAGS = LAYOUT_TAGS | PROSE_TAGS | BOILERPLATE_TAGS

# Keywords in a class, id or role that identify ads and other boilerplate.
AD_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup related replies share sharing sidebar signup social subscribe "
    "toolbar widget".split()
)
# Classes with one of these prefixes, such as `has-sidebar`, do not identify the element's role.
QUALIFIERS = frozenset("category has no tag with without".split())

# Elements implicitly closed by any block start tag, and those closed only by specific start tags.
CLOSED_BY_ANY_BLOCK = HEADING_TAGS | {"p"}
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate numeric character references: eight digits already exceed the Unicode range, and Python
# refuses to parse integers with several thousand digits.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in HIDDEN_TAGS
}


class Token(NamedTuple):
    """A start tag with a label such as `div.post`, an end tag, or a text block.

    Boilerplate labels end in `BOILERPLATE_MARKER`. `linked` counts the characters inside links.
    """

    kind: str
    value: str = ""
    linked: int = 0


_END = Token(CLOSE)


def tokenize_html(page: str) -> list[Token]:
    """Tokenize a page, decoding character references and collapsing whitespace in its text."""
    stream, position = [], 0
    open_elements = _OpenElements(stream)
    text_buffer = _TextBuffer(stream)
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            text_buffer.add(page[position : markup.start()])
        closing_slash, tag, attributes = markup.groups("")
        position, tag = markup.end(), tag.lower()
        if tag in BLOCK_TAGS:
            text_buffer.finish()
            if closing_slash:
                open_elements.close(tag)
            else:
                open_elements.open(tag, attributes)
        elif tag in BREAK_TAGS:
            text_buffer.finish()
        elif tag in HIDDEN_TAGS and not closing_slash and not attributes.endswith("/"):
            position = _CLOSING_TAG_PATTERNS[tag].search(page, position).start()
        elif tag:
            text_buffer.inline(tag, attributes, bool(closing_slash))
    text_buffer.add(page[position:])
    text_buffer.finish()
    while open_elements.tags:
        open_elements.pop()
    return list(filter(None, stream))


class _OpenElements:
    """The stack of open elements at the current parse position.

    Nesting beyond `MAX_DEPTH` is flattened: tokens are emitted only for headings and paragraphs,
    which are leaf elements, and for the outermost `main`, `article` and boilerplate elements. An
    element wrapping the article is not treated as boilerplate. Other elements only separate text
    blocks. Tokens that turn out to be redundant are replaced with None.
    """

    def __init__(self, stream: list[Token | None]):
        self.stream = stream
        self.tags = []
        self.counts = defaultdict(int)
        # Stream indices of open elements and of boilerplate tokens nested beyond `MAX_DEPTH`.
        self.starts, self.furniture = [], []
        # Per tag, start indices of the outermost open and the latest element beyond `MAX_DEPTH`.
        self.outermost, self.latest = {}, defaultdict(int)
        self.just_closed = None

    def open(self, tag: str, attributes: str) -> None:
        tags_to_close = IMPLICITLY_CLOSED_BY.get(tag, ())
        while self.tags and (
            self.tags[-1] in CLOSED_BY_ANY_BLOCK or self.tags[-1] in tags_to_close
        ):
            self.pop()
        self.tags.append(tag)
        self.counts[tag] += 1
        if len(self.tags) <= MAX_DEPTH:
            self.stream.append(Token(OPEN, _build_label(tag, attributes)))
        else:
            self._open_deep(tag, _build_label(tag, attributes))
        self.just_closed = None

    def close(self, tag: str) -> None:
        if self.counts[tag]:
            while self.tags[-1] != tag:
                self.pop()
            self.pop()

    def pop(self) -> None:
        if len(self.tags) <= MAX_DEPTH:
            self.stream.append(_END)
        elif (start := self.starts.pop()) is not None:
            self._close_deep(self.tags[-1], start)
        self.just_closed = self.tags.pop()
        self.counts[self.just_closed] -= 1

    def _open_deep(self, tag: str, label: str) -> None:
        start = len(self.stream)
        # Consecutive paragraphs indicate an article, just as an `article` tag does.
        self.latest["article" if tag == self.just_closed == "p" else tag] = start
        if is_outermost := tag in ("article", "main") and tag not in self.outermost:
            self.outermost[tag] = start
        has_token = (
            is_outermost
            or tag in CLOSED_BY_ANY_BLOCK
            or label.endswith(BOILERPLATE_MARKER)
        )
        self.starts.append(start if has_token else None)
        if has_token:
            self.stream.append(Token(OPEN, label))

    def _close_deep(self, tag: str, start: int) -> None:
        def is_or_contains(target_tag: str) -> bool:
            return target_tag == tag or self.latest[target_tag] > start

        has_article = (
            is_or_contains("main")
            or is_or_contains("h1")
            and is_or_contains("article")
            and tag != "header"
        )
        if self.outermost.get(tag) == start:
            del self.outermost[tag]
        elif has_article:
            self.stream[start] = None
            return
        self.stream.append(_END)
        is_boilerplate = self.stream[start].value.endswith(BOILERPLATE_MARKER)
        if is_boilerplate and not has_article and tag not in CLOSED_BY_ANY_BLOCK:
            while self.furniture and self.furniture[-1] > start:
                self.stream[self.furniture.pop()] = None
            self.furniture += [start, len(self.stream) - 1]


class _TextBuffer:
    """A buffer for the text since the last block tag, excluding inline boilerplate."""

    def __init__(self, stream: list[Token]):
        self.stream = stream
        self.parts = []
        self.linked = 0
        self.in_link = False
        self.muted_by = []

    def add(self, raw_text: str) -> None:
        if not self.muted_by:
            text = (
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.parts.append(text)
            self.linked += len(text) * self.in_link

    def inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        if tag == "br":
            self.add(" ")
        elif is_end_tag:
            if tag in self.muted_by[-1:]:
                self.muted_by.pop()
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            if (
                tag == self.muted_by[-1]
                if self.muted_by
                else _is_inline_boilerplate(tag, attributes)
            ):
                self.muted_by.append(tag)

    def finish(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.stream.append(Token(TEXT, text, min(self.linked, len(text))))
        self.parts, self.linked, self.muted_by = [], 0, []


def _is_inline_boilerplate(tag: str, attributes: str) -> bool:
    relevant_attributes = (
        attributes if _RELEVANT_ATTRIBUTE.search(attributes.lower()) else ""
    )
    return _build_label(tag, relevant_attributes).endswith(BOILERPLATE_MARKER)


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its first class or id, dropping digits, which vary by page."""
    if not attributes:
        return (
            tag + BOILERPLATE_MARKER
            if tag in BOILERPLATE_TAGS or tag in CONTROL_TAGS
            else tag
        )
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    label_keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = [
        _WORD.findall(name)
        for key in label_keys
        for name in values.get(key, "").split()
    ]
    keywords = {
        word.lower()
        for name in names
        if QUALIFIERS.isdisjoint(name[:1])
        for word in name
    }
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or tag in CONTROL_TAGS
        or keywords & (BOILERPLATE_KEYWORDS if tag in BLOCK_TAGS else AD_KEYWORDS)
        or "hidden" in values
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    label = f"{tag}.{'-'.join(names[0])}" if names else tag
    return label + BOILERPLATE_MARKER if is_boilerplate else label
