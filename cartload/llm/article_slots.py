"""Main content extraction: select the wrapper slots that contain a page's article.

The article is the container with the most non-link text across the host's pages. Text that is
identical on every page is template text, and elements marked up as menus, ads or comments are
boilerplate. Statistics are aggregated per host, so a short article still outranks a long sidebar.
"""

from collections.abc import Iterator

from cartload.llm.html_tokens import (
    BOILERPLATE_MARKER,
    HEADING_TAGS,
    LAYOUT_TAGS,
    PROSE_TAGS,
    TEXT,
    tokenize_html,
)
from cartload.llm.wrappers import GROUP, ROOT, Term, generalise, build_page_expression

BODY_TEXT = PROSE_TAGS - HEADING_TAGS | {TEXT}

TEMPLATE_WEIGHT = 0.05
DECLARED_WEIGHT = 10
DIRECT_PROSE_RATIO = 0.15
MENU_LINK_DENSITY = 0.8


def extract_main_text(html: str, wrapper: Term | None = None) -> str:
    """Extract a page's article, one line per block. Without a wrapper, use only the page itself."""
    expression, texts = build_page_expression(tokenize_html(html))
    matched = generalise(wrapper, expression) if wrapper else expression
    return "\n".join(texts[block] for block in sorted(_find_article_blocks(matched)))


def _find_article_blocks(container: Term) -> Iterator[int]:
    """Descend into the highest-weight container until one has direct prose, collecting titles."""
    children = [term for term in _iter_children(container) if not _is_boilerplate(term)]
    candidates = [
        term for term in children if term.tag not in PROSE_TAGS and term.label != TEXT
    ]
    best_child = max(candidates, key=_content_weight, default=None)
    if (
        not best_child
        or container.tag == "article"
        or container.repeated
        or _has_direct_prose(children, best_child)
    ):
        yield from _iter_content_blocks(container, container)
        return
    if not any(
        term.tag == "h1" and term.blocks is not None for term in best_child.walk()
    ):
        yield from (
            block for term in children for block in _iter_title_blocks(term, best_child)
        )
    yield from _find_article_blocks(best_child)


def _has_direct_prose(children: list[Term], best_child: Term) -> bool:
    prose_weight = sum(
        _content_weight(term) for term in children if term.tag in BODY_TEXT
    )
    has_title = any(term.tag == "h1" and not _is_template(term) for term in children)
    threshold = 0 if has_title else DIRECT_PROSE_RATIO * _content_weight(best_child)
    return prose_weight > threshold and not _has_article_markup(best_child)


def _iter_content_blocks(term: Term, article: Term) -> Iterator[int]:
    yield from term.blocks
    for child in _iter_children(term):
        if _is_boilerplate(child):
            yield from (
                _iter_title_blocks(child, article) if article.label != ROOT else ()
            )
        elif not _is_site_boilerplate(child, article):
            yield from _iter_content_blocks(child, article)


def _is_site_boilerplate(term: Term, article: Term) -> bool:
    """Check whether a term is a static notice or link list found in most of the host's articles."""
    if 2 * term.pages < article.pages or term.tag in (
        TEXT,
        "table",
        "tbody",
        "tr",
        "td",
    ):
        return False
    is_notice = (
        term.label not in PROSE_TAGS and _is_template(term) and article.constant is None
    )
    return (
        is_notice
        or term.tag in ("ul", *LAYOUT_TAGS)
        and term.linked > MENU_LINK_DENSITY * term.chars
    )


def _iter_title_blocks(term: Term, article: Term) -> Iterator[int]:
    """Yield a term's h1 blocks, skipping the site name, which is constant while articles vary."""
    for title in term.walk():
        if title.tag == "h1" and (_is_template(article) or not _is_template(title)):
            yield from (block for node in title.walk() for block in node.blocks or ())


def _iter_children(term: Term) -> Iterator[Term]:
    """Yield a term's direct text and element children that are present on the current page."""
    for child in term.body:
        if child.label == GROUP:
            yield from _iter_children(child)
        elif child.blocks is not None:
            yield child


def _content_weight(term: Term) -> float:
    """Score by average non-link characters per page. Repeated records like comments count once."""
    if term.label == TEXT:
        non_link_chars = (term.chars - term.linked) / term.pages
        return (
            non_link_chars * TEMPLATE_WEIGHT if _is_template(term) else non_link_chars
        )
    if _is_boilerplate(term):
        return 0
    weight = (
        sum(_content_weight(child) * child.pages for child in term.body) / term.pages
    )
    if term.tag in LAYOUT_TAGS:
        weight *= term.pages / term.count
    is_declared_article = term.tag in ("article", "main") and _has_article_markup(term)
    return (weight + 1) * DECLARED_WEIGHT if is_declared_article else weight


def _has_article_markup(term: Term) -> bool:
    """Check for semantic article markup, excluding teasers, whose first heading is a link."""
    if term.tag == "main":
        return True
    if term.tag == "article":
        first_heading = next(
            (node for node in term.walk() if node.tag in HEADING_TAGS), None
        )
        return not term.repeated and not (first_heading and first_heading.linked)
    return any(
        _has_article_markup(node)
        for node in term.body
        if not node.label.endswith(BOILERPLATE_MARKER)
    )


def _is_template(term: Term) -> bool:
    return term.pages > 1 and term.constant is not None


def _is_boilerplate(term: Term) -> bool:
    """Check for boilerplate. Title and article containers are exempt, even if forms or unclosed."""
    if not term.label.endswith(BOILERPLATE_MARKER):
        return False
    nodes = list(term.walk())
    has_article = any(
        node.tag == "article" or node.tag == "p" and node.repeated for node in nodes
    )
    tags = {node.tag for node in nodes}
    return not ("main" in tags or "h1" in tags and has_article and term.tag != "header")
