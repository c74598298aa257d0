"""Inferred wrappers match their synthetic training pages and extract only the article text."""

import html
import random
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartload.llm import queries, wrappers
from cartload.llm.article_slots import extract_main_text
from cartload.llm.html_extraction import extract_articles, infer_wrappers
from cartload.llm.html_tokens import CLOSE, OPEN, TEXT, tokenize_html
from tests.comparison import collect_sorted_tuples
from tests.llm.corpora import generate_text, write_tables

# One layout with semantic markup, and three whose sections can only be identified by comparing pages.
LAYOUTS = {
    "named": (
        "<header><h1><a href=/>Site</a></h1></header><nav>{menu}</nav>"
        "<div class=cookie-notice>{aside}</div><main><article><header><h1>{title}</h1></header>"
        "{body}<div class='ad slot'>{aside}</div><form><p>Subscribe<input></form></article>"
        "<section id=comments>{comments}</section></main>"
        "<aside><p>{aside}</aside><footer>Bye</footer>"
    ),
    "coded": (
        "<div class=xa><ul>{menu}</ul></div><div class=xb><div class=xc><h1>{title}</h1>{body}"
        "<div class=xd>Tell your friends</div></div><div class=xe>{comments}</div></div>"
        "<div class=xf><p>{aside}</div><div class=xg>"
        + "All rights reserved. " * 200
        + "</div>"
    ),
    "bare": (
        "<div><ul>{menu}</ul></div><h1>{title}</h1><div>{body}</div>"
        "<div><p>{aside}</div><div>Bye</div>"
    ),
    "table": (
        "<form><table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{aside}</table></form>"
    ),
}

TAG_SOUP = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <ul> <li> </ul> <h2> <dt> <dd> <td> <b> a b c".split()
    ),
    max_size=40,
).map("".join)


def generate_page(layout, seed):
    rng = random.Random(seed)

    def random_text(num_words):
        return " ".join(generate_text(rng.random(), num_words).split())

    blocks = [
        random_text(5),
        *(random_text(rng.randint(30, 80)) for _ in range(rng.randint(1, 7))),
    ]
    tags = ["p", *rng.choices(["p", "p", "p", "h2", "blockquote"], k=len(blocks))]
    page = LAYOUTS[layout].format(
        title=blocks[0],
        body="".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks[1:])),
        menu="".join(
            f"<li><a href=/>{random_text(2)}</a>" for _ in range(rng.randint(2, 6))
        ),
        aside=random_text(25),
        comments="".join(
            f"<div class=xh><p>{random_text(40)}</div>"
            for _ in range(rng.randint(0, 9))
        ),
    )
    return page, "\n".join(blocks)


def induce_wrapper(*pages):
    expressions = (
        wrappers.build_page_expression(tokenize_html(page))[0] for page in pages
    )
    return wrappers.from_json(
        wrappers.to_json(reduce(wrappers.generalise, expressions))
    )


def truncate_wrapper(term, max_terms):
    """Return the wrapper truncated to its first `max_terms` terms."""
    body = []
    for child in term.body:
        if max_terms > 1:
            body.append(truncate_wrapper(child, max_terms - 1))
            max_terms -= len(list(body[-1].walk()))
    return term._replace(body=tuple(body))


def make_class_name(number):
    """Encode a number as a letters-only class name, since labels omit digits."""
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def find_match_ends(term, tokens, starts):
    """Return the token positions at which a match of `term` can end."""

    def advance(positions, kind, label=None):
        candidates = (
            pos for pos in positions if pos < len(tokens) and tokens[pos].kind == kind
        )
        return {pos + 1 for pos in candidates if label in (None, tokens[pos].value)}

    def match_once(positions):
        if term.label == TEXT:
            return advance(positions, TEXT)
        is_element = term.label not in (wrappers.ROOT, wrappers.GROUP)
        positions = advance(positions, OPEN, term.label) if is_element else positions
        for child in term.body:
            positions = find_match_ends(child, tokens, positions)
        return advance(positions, CLOSE) if is_element else positions

    ends = match_once(starts)
    while term.repeated and (new_ends := match_once(ends) - ends):
        ends = ends | new_ends
    return ends | starts if term.optional else ends


def test_mismatches_become_slots_optional_terms_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>Books of</h1><h2>Ann</h2><dl><dt>A<dd>1</dl><div class=b>x</div>",
        "<h1>Books of</h1><h2>Bo</h2><p>New</p><dl><dt>B<dd>2<dt>C<dd>3</dl>"
        "<div class=b>y</div><div class=b>z</div>",
    )
    assert str(wrapper) == (
        "<h1>#CONSTANT</h1><h2>#SLOT</h2>(<p>#CONSTANT</p>)?"
        "<dl>(<dt>#SLOT</dt><dd>#SLOT</dd>)+</dl>(<div.b>#SLOT</div>)+"
    )


@pytest.mark.parametrize("fields", [5, 6, 23])
@pytest.mark.parametrize(("tag", "counts"), [("p", [2]), ("div", [1, 2])])
def test_record_of_any_length_becomes_repeated_group(fields, tag, counts):
    record = "".join(
        f"<{tag} class={make_class_name(n)}>text</{tag}>" for n in range(fields)
    )
    wrapper = induce_wrapper(*("<h1>List</h1>" + record * count for count in counts))
    assert [(len(term.body), term.repeated) for term in wrapper.body[1:]] == [
        (fields, True)
    ]
    tokens = tokenize_html("<h1>List</h1>" + record * 7)
    assert len(tokens) in find_match_ends(wrapper, tokens, {0})


def test_frequent_siblings_are_aligned_in_long_lists():
    pages = (
        "".join(
            f"<h2 class={make_class_name(offset + n)}>Part</h2><p>Text {offset}"
            for n in range(120)
        )
        for offset in (0, 120)
    )
    paragraphs = [term for term in induce_wrapper(*pages).body if term.tag == "p"]
    assert [(term.pages, term.optional) for term in paragraphs] == [(2, False)] * 120


@given(st.lists(TAG_SOUP, min_size=1, max_size=5))
@settings(deadline=None, max_examples=400, derandomize=True)
def test_wrapper_matches_training_pages_and_preserves_all_blocks(pages):
    wrapper = induce_wrapper(*pages)
    pruned = wrappers.from_json(wrappers.to_json(truncate_wrapper(wrapper, 5)))
    assert len(list(pruned.walk())) <= 5
    for page in pages:
        tokens = list(tokenize_html(page))
        assert len(tokens) in find_match_ends(wrapper, tokens, {0})
        expression, texts = wrappers.build_page_expression(tokens)
        for variant in (wrapper, pruned):
            terms = wrappers.generalise(variant, expression).walk()
            assert sorted(b for term in terms for b in term.blocks or ()) == list(
                range(len(texts))
            )
            assert set(extract_main_text(page, variant).split("\n")) <= {"", *texts}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&nbsp;\n d&#233;&#x1F600;<p><i>e<br>f",
            "a &amp; bc dé😀\ne f",
        ),
        (
            '<title>T</title><script>"</p><p>x"</script><!-- <p>y --><STYLE>z</STYLE><P>ok',
            "ok",
        ),
        (
            "<p title='a > b'>1 < 2 <span hidden>no<span>ne</span>!</span>&am</p></div>",
            "1 < 2 &am",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<article></article><div>elsewhere</div>", ""),
        ("<nav>only a menu</nav>", ""),
        ("just text <a href='never closed", "just text"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article class='post tag-ads has-comments'><p>a <span class=comment>b</span>",
            "a b",
        ),
        (
            "<div class=a><p>The story</div><article><h2><a href=/>Next</a></h2><p>Soon",
            "The story",
        ),
        (
            "<div class=ad>Buy<article><h1>Title</h1><p>Text<b class=ad>Buy</b>",
            "Title\nText",
        ),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER} A"),
    ],
    ids=range(12),
)
def test_handles_malformed_markup_and_character_references(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize("depth", [3, 47, 48, 60, 2000])
def test_boilerplate_is_removed_at_any_depth(depth):
    lines = [f"Paragraph {number}" for number in range(depth)]
    page = "<article>" + "".join(f"<div><p>{line}" for line in lines)
    page += "<nav><ul><li>Home</ul></nav><div class=ad><form>Buy</form>now</div><p class=ad>Sale"
    page += "<p>The end<footer>" + "<div class=comment>Nice" * depth
    assert extract_main_text(page) == "\n".join([*lines, "The end"])


@pytest.mark.parametrize("depth", [0, 45, 46, 47, 48, 60])
@pytest.mark.parametrize(
    "page",
    [
        "<form><nav>Home</nav><h1>Title</h1><p>One<p>Two<footer>Bye",
        "<div class=ad><article><h1>Title</h1>One<p>Two<aside>More",
        "<form><main><p>Title<ul><li>One<li>Two</ul><aside>More",
        "<article><header><h1>Title</h1>Share this</header><p>One<p>Two",
    ],
)
def test_article_or_title_inside_boilerplate_is_kept_at_any_depth(page, depth):
    assert extract_main_text("<div>" * depth + page) == "Title\nOne\nTwo"


def test_duplicate_pages_are_not_treated_as_template():
    page, article = generate_page("named", 1)
    assert (
        extract_main_text(
            page, induce_wrapper(page, page, page.replace("Bye", "So long"))
        )
        == article
    )


def test_selecting_short_article_over_long_sidebar_requires_host_wrapper():
    wrapper = induce_wrapper(*(generate_page("coded", seed)[0] for seed in range(10)))
    parts = {
        "title": "Hi",
        "body": "<p>Brief",
        "menu": "",
        "comments": "",
        "aside": "x " * 90,
    }
    page = LAYOUTS["coded"].format(**parts)
    assert extract_main_text(page, wrapper) == "Hi\nBrief" != extract_main_text(page)


def test_host_with_many_layouts_keeps_rare_templates(spark):
    menu = "".join(
        f"<li class={make_class_name(item)}><a href=/>Link</a>" for item in range(70)
    )
    cases = [
        (
            f"<div class={make_class_name(layout)}><nav><ul>{menu}</ul></nav>"
            f"<div class=xs><h1>Title {layout} {n}</h1><p>Brief {layout} {n}</div>"
            f"<div class=xt><p>{'All rights reserved. ' * 8}</div></div>",
            f"Title {layout} {n}\nBrief {layout} {n}",
        )
        for layout in range(10)
        for n in range(2 + layout)
    ]
    full_wrapper = reduce(
        wrappers.generalise, (induce_wrapper(page) for page, _ in cases)
    )
    rows = [(n, "https://a.test/", page) for n, (page, _) in enumerate(cases)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = [
        text
        for _, text in sorted(
            collect_sorted_tuples(extract_articles(pages_df), "page_id", "text")
        )
    ]
    assert (
        actual
        == [extract_main_text(page, full_wrapper) for page, _ in cases]
        == [text for _, text in cases]
    )
    stored_wrapper = wrappers.from_json(infer_wrappers(pages_df).first().wrapper)
    assert len(list(stored_wrapper.walk())) == len(list(full_wrapper.walk())) > 1000


def test_extracts_articles_from_multiple_hosts_and_edge_case_rows(spark, tmp_path):
    cases = [
        (f"https://{layout}.test/{seed}", *generate_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(90 if layout == "coded" else 12)
    ]
    long_page_lines = [f"line {number}" for number in range(60_000)]
    cases += [
        (
            "https://long.test/",
            "<p>" + "<p>".join(long_page_lines),
            "\n".join(long_page_lines),
        ),
        ("https://named.test/none", None, ""),
        ("https://named.test/empty", "", ""),
        (None, *generate_page("named", 99)),
        ("no address", "<p>alone", "alone"),
    ]
    cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    data_dir = write_tables(
        tmp_path, pages=[(n, url, page) for n, (url, page, _) in cases]
    )
    expected = [(page_id, url, text, len(text)) for page_id, (url, _, text) in cases]
    assert Counter(
        collect_sorted_tuples(queries.article_texts(spark, data_dir))
    ) == Counter(expected)


def test_wrappers_are_independent_of_partitioning(spark):
    rows = [
        ("https://a.test/", generate_page("coded", seed % 40)[0]) for seed in range(100)
    ]
    pages_df = spark.createDataFrame(rows, "url string, html string")
    assert collect_sorted_tuples(
        infer_wrappers(pages_df.coalesce(1))
    ) == collect_sorted_tuples(infer_wrappers(pages_df.repartition(7)))


def test_extracted_text_matches_article_elements_in_sample_pages(spark, sample_dir):
    def reference_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_sorted_tuples(
        queries.table(spark, sample_dir, "pages"), "page_id", "html"
    )
    actual = collect_sorted_tuples(
        queries.article_texts(spark, sample_dir), "page_id", "text"
    )
    assert actual == [
        (page_id, reference_article_text(page)) for page_id, page in pages
    ]
