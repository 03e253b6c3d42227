"""Tests for wrapper inference and main text extraction, using synthetic sites and pages."""

import html
import re
from itertools import count, product

import pytest

from passagework.llm import queries
from passagework.llm.html_extraction import extract_main_text, infer_wrappers
from passagework.llm.page_streams import read_page
from passagework.llm.wrappers import Evidence, Node
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_text,
    add_extra_columns,
)
from tests.support import collect_dicts, create_df, table, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"

TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article>{article}
        <div class="share-bar">Share</div><section id="comments">{comments}</section></article>
        <aside><p>{aside}</p></aside></main><form><label>Mail</label></form>
        <footer>{ad}</footer>""",
    "named": """<div class="cookieNotice">{fixed}</div><div class="page has-sidebar">{menu}
        <div class="story">{article}<div class="ad-slot">{ad}</div></div>
        <div class="sidebar"><p>{aside}</p></div></div><div class="comments">{comments}</div>""",
    "bare": """<div>{menu}</div><div>{ad}</div><div>{article}<div>{fixed}</div></div>
        <div><p>{fixed}</p><p>{fixed} {fixed}</p></div><div>© {ad}</div>""",
    "cryptic": """<div class="x1">{menu}</div><div class="qa">{article}</div>
        <div class="zz"><h3>Readers</h3>{comments}</div><div class="k">{fixed}</div>""",
    "threaded": """{menu}<div class="m">{article}<div class="r"><h4>Talk</h4>{comments}</div>""",
    "boxed": """<div>{menu}</div><div class="m">{boxes}</div><div class="k">{ad}</div>""",
    "tabular": """<form><table><tr><td>{menu}<td>{article}<td>{ad}<tr><td>{fixed}</table></form>""",
}

# Article layouts, each filled with a headline and the paragraphs of the article's two halves.
LAYOUTS = [
    "<main><section>{h1}{first}</section><section>{second}</section></main>",
    "<div class=body>{h1}{first}</div><div class=ad>{other}</div><div class=body>{second}</div>",
    "<div class=post><div class=post-header>{h1}</div><div class=text>{first}{second}</div></div>",
    "<div class=c><div class=title>{h1}</div><div class=text>{first}{second}</div></div>",
    "<article><header><div>{h1}</div><p>{other}</header>{first}{second}</article>",
    "<header><h1>Site</h1></header><main>{h1}<article>{first}{second}</article></main>",
    "<header><h1>Site</h1></header><main><header>{h1}</header>{first}{second}</main>",
    "<div id=top><h1>Site</h1></div><article>{h2}{first}{second}</article>",
    "<article>{h1}{first}{boxed}</article>",
    "<div id=c>{h1}{first}{second}</div><div id=more><article><p>{other}</article></div>",
    "<article>{h1}{first}<ins class=ad>{other}</ins>{second}<span class=share>{other}</span>",
    "<div id=c><div id=topnav>{other}</div>{h1}{first}<div class=adbox>{other}</div>{second}",
    "<div class='c with-sidebar'>{h2}{first}{second}</div><div class=sitefooter><p>{other}</div>",
    "<div class='post sticky-header'>{h1}{first}{second}</div><footer>{other}</footer>",
]


def generate_page(template: str, seed: int) -> tuple[str, str]:
    """Render a page from the template and return its HTML and expected article text."""
    tags = ["h1", "p", *["p", "h2", "p", "blockquote", "p", "h2", "p"][: seed % 8]]
    blocks = [
        generate_text((seed, n), 4 if tag[0] == "h" else 40)
        for n, tag in enumerate(tags)
    ]
    comments = (
        f"<div><b>Ann</b><p>{generate_text((seed, -n), 25)}</p></div>"
        for n in range(seed % 4)
    )
    page = TEMPLATES[template].format(
        article="".join(
            f"<{tag}>{block}</{tag}>\n" for tag, block in zip(tags, blocks)
        ),
        boxes="".join(f"<div>{block}</div>" for block in blocks),
        menu="<ul>"
        + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(5))
        + "</ul>",
        comments="".join(comments),
        aside=generate_text((seed, "aside"), 30),
        ad=generate_text((seed, "ad"), 5),
        fixed=generate_text("fixed", 60),
    )
    return f"<!DOCTYPE html><html><head><title>T</title></head><body>{page}", " ".join(
        blocks
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in table(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1].replace(
            "<b>", ""
        )
        text = " ".join(html.unescape(re.sub(r"</?\w+>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_main_text(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("shapes_per_wrapper", [4, 256])
def test_infers_wrapper_for_each_host_template(spark, shapes_per_wrapper):
    pages = [
        (name, *generate_page(name, seed)) for name in TEMPLATES for seed in range(32)
    ]
    rows = [
        (n, f"https://{name}.example/{n}", page)
        for n, (name, page, _) in enumerate(pages)
    ]
    actual = collect_sorted_tuples(
        extract_main_text(create_df(PAGES_SCHEMA, rows), shapes_per_wrapper),
        "page_id",
        "text",
    )
    assert actual == [(page_id, text) for page_id, (_, _, text) in enumerate(pages)]


@pytest.mark.parametrize("pages_per_host", [1, 12])
def test_extracts_full_article_from_every_layout(spark, pages_per_host):
    rows, expected = [], []
    for (site, layout), page_num in product(enumerate(LAYOUTS), range(12)):
        headline = generate_text(page_num, 5)
        first, second = (
            [generate_text((page_num, n, m), 40) for m in range(1 + page_num % n)]
            for n in (3, 4)
        )
        page = layout.format(
            h1=f"<h1>{headline}</h1>",
            h2=f"<h2>{headline}</h2>",
            first="".join(f"<p>{text}</p>" for text in first),
            second="".join(f"<p>{text}</p>" for text in second),
            boxed="".join(f"<div><p>{text}</p></div>" for text in second),
            other=generate_text((page_num, "other"), 12),
        )
        expected.append((len(rows), " ".join([headline, *first, *second])))
        rows.append((len(rows), f"//{site}-{page_num // pages_per_host}.example", page))
    assert (
        collect_sorted_tuples(
            extract_main_text(create_df(PAGES_SCHEMA, rows)), "page_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("shapes_per_wrapper", [1, 4, 256])
def test_classifies_rare_block_using_all_pages_of_host(spark, shapes_per_wrapper):
    rows, expected = [], []
    for page_id in range(40):
        headline, body, quote = (
            generate_text((page_id, size), size) for size in (5, 60, 12)
        )
        block = (
            f"<div class=k>{generate_text('fixed', 12)}</div>" if page_id < 3 else ""
        )
        block += f"<div class=q>{quote}</div>" if page_id > 36 else ""
        article = f"<article><h1>{headline}</h1><p>{body}</p>{block}</article>"
        rows.append(
            (
                page_id,
                "//one.example",
                f"{article}<nav class={'x' * (page_id + 1)}>Up</nav>",
            )
        )
        expected.append(
            (page_id, " ".join([headline, body, *[quote] * (page_id > 36)]))
        )
    result_df = extract_main_text(create_df(PAGES_SCHEMA, rows), shapes_per_wrapper)
    assert collect_sorted_tuples(result_df, "page_id", "text") == expected


def test_generalizes_mismatches_to_slots_and_optional_or_repeated_groups(spark):
    bodies = [
        "<h1>Books</h1><h2>A</h2><address>x</address><footer>1</footer>",
        "<h1>Books</h1><aside>New</aside><h2>B</h2><address>y</address><h2>C</h2>"
        "<address>z</address><footer>2</footer>",
    ]
    urls = "HTTP://Shop.example:80/a", "shop.example"
    pages_df = create_df(PAGES_SCHEMA, list(zip((0, 1), urls, bodies)))
    assert collect_sorted_tuples(
        infer_wrappers(pages_df).dropna(), "host", "wrapper"
    ) == [
        (
            "shop.example",
            "<page><h1>#fixed</>(<aside>#fixed</>)?((<h2>#slot</>)?(<address>#slot</>)?)+"
            "<footer>#slot</></>",
        )
    ]


def test_parses_malformed_and_edge_case_pages_best_effort(spark):
    long_text = generate_text("long", 100_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Menu</nav><footer>End</footer>", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        (
            "<p>a<b>b</b> &amp;lt; &#233;<br>c<script>'</p>'</script><!-- <p>no -->",
            "ab &lt; é c",
        ),
        (
            "<P title='>'>shown<span hidden>no<span>ne</span>!</span><p>cut <a href=",
            "shown cut",
        ),
        (
            "<article><header><h1>Title</h1>By Ann</header><p>Body</article>",
            "Title Body",
        ),
        ("<pre><span class=comment># kept</span> code</pre>", "# kept code"),
        ("<div>a <a class=related>word</a>s</div>", "a words"),
        (f"<p>&#{'9' * 5000};&#xD800;", "\ufffd\ufffd"),
        ("<div>" * 5000 + "deep</p>er", "deep er"),
        (f"<article>{'<h2>x</h2><p>y</p>' * 3000}</article>", " ".join("xy" * 3000)),
        *[(f"<div class=ad>Buy</div><article><p>{long_text}</article>", long_text)] * 4,
    ]
    rows = [
        (None, f"//{n}.example" if n > 3 else None, page)
        for n, (page, _) in enumerate(cases)
    ]
    actual = collect_dicts(
        extract_main_text(
            add_extra_columns(create_df(PAGES_SCHEMA, rows * 3), "text", "host")
        )
    )
    assert_extra_columns_preserved(actual)
    assert len(actual) == 3 * len(cases)
    assert {row["html"]: row["text"] for row in actual} == dict(cases)
    assert extract_main_text(create_df(PAGES_SCHEMA, [])).isEmpty()


def test_collapses_long_sequences_into_one_repeated_group():
    def build_wrapper(page: str) -> Node:
        return Node.of(
            read_page(page).shape, (Evidence(1, 1, 0, n, n) for n in count()), []
        )

    wrapper = build_wrapper("<h2>a</h2><p>b</p>" * 2000)
    wrapper.absorb(build_wrapper("<h2>a</h2><p>b</p>" * 3000))
    assert str(wrapper) == "<page>((<h2>#slot</>)?(<p>#slot</>)?)+</>"


def test_removes_boilerplate_at_any_nesting_depth(spark):
    first = generate_text("first", 40)
    second = generate_text("second", 40)
    page = f"""<nav><div>Menu</div>More</nav><article><header><h1>Title</h1>By Ann</header>
        <p>{first}<span hidden>Unseen</span><div class=ad><div>Buy</div>Now</div><p>{second}
        <aside>Aside</aside></article><div class=comments><p>Nice</div><footer>End</footer>"""
    unclosed_tags = "<aside><div class=ad><nav><div hidden>Nested" * 2000
    rows = [
        (n, f"//{n}.example", "<div>" * n + page + unclosed_tags)
        for n in (0, 61, 62, 63, 70, 5000)
    ]
    result_df = extract_main_text(create_df(PAGES_SCHEMA, rows))
    assert collect_sorted_tuples(result_df, "text") == [
        (f"Title {first} {second}",)
    ] * len(rows)
