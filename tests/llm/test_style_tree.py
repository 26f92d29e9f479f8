"""Tests for main-text extraction on synthetic sites and the sample pages."""

import html
import math
import random
import re
import time
from collections import Counter, defaultdict
from itertools import product
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries, style_tree
from starloom.llm.page_tree import ARTICLE, PageTree
from starloom.llm.style_tree import extract_main_text, parse_pages, site_style_tree
from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm.made_up import random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def blocks(page):
    return [text for _, text in PageTree(page, "site").blocks]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c\n\td<p>e<br>f", ["a bc d", "e", "f"]),
        ("<P title='a>b'>&lt;p&gt; &amp;amp; &#233;&nbsp;x</P>", ["<p> &amp; é x"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "< 2 <3 <span hidden>buy <span>it</span> now</span>b<button>go</button>",
            ["< 2 <3 b"],
        ),
        (
            "an <span class=ad>ad</span> hoc<div style='display: none'><p>unseen",
            ["an ad hoc"],
        ),
        ("a<svg/>b</div></p><p>c<a href='x", ["ab", "c"]),
        ("a<script>never closed<p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_extracts_text_blocks(page, expected):
    assert blocks(page) == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "</b>", "<script ", "<", "<li><ul>"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    PageTree(piece * 50_000, "site").as_row()
    assert time.process_time() - start_time < 10


def unmarked_page(page_id):
    """Build a page with no semantic tags or class names to identify its boilerplate."""
    return f"""<body><div><div>Welcome to the site</div><div>{random_text(0, 30)}</div></div>
        <div><h2>Story {page_id}</h2><p>{random_text(page_id, 15)}</p><p>A line in all stories</p>
        <div>Tell your friends</div></div>
        <div><div>{random_text(-1000, 300)}</div><div>Visitor {page_id}</div></div></body>"""


def test_entropy_alone_removes_site_boilerplate(table, no_broadcasts):
    rows = [(n, f"https://Big.example:80/{n}", unmarked_page(n)) for n in range(1, 9)]
    rows.append((9, "https://alone.example/", unmarked_page(9)))
    texts = collect_by_key(
        extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "text"
    )
    for page_id in range(1, 9):
        assert (
            texts[page_id]
            == f"Story {page_id}\n{random_text(page_id, 15)}\nA line in all stories"
        )
    assert texts[9] == "\n".join(blocks(unmarked_page(9)))


def test_computes_entropies_of_merged_node(table):
    bodies = ["<p>a</p>", "<p>a</p>", "<p>b</p>", "<p>c</p><p>d</p>"]
    pages_df = table(
        PAGES_SCHEMA, [(1, "http://h/", f"<div>{body}</div>") for body in bodies]
    )
    (node,) = site_style_tree(parse_pages(pages_df)).where("mean_chars > 0").collect()
    assert node.pages == 4
    assert node.presentation == pytest.approx(-0.75 * math.log(0.75, 4) + 0.25)
    assert node.content == pytest.approx((1 + 3 * 0.75) / 4)


def marked_page(page_id, article_id):
    return f"""<form id="page"><header><h1>Logo</h1></header><div class="cookie-notice">Agree</div>
        <ul><li><a href="/a">{random_text(page_id + 10, 2)}</a></ul><div class="wrap has-sidebar">
        <article class="post tag-ads"><header><h1>Title {article_id}</h1></header><p>{random_text(article_id, 400)}
        <div class="adSlot">{random_text(page_id + 20, 9)}</div><ul><li>point {article_id}<li>more</ul>
        </article><section id="comments"><div><p>{random_text(page_id + 30, 30)}</div></section>
        <aside>{random_text(page_id + 40, 9)}</aside></div><footer>End</footer></form>"""


def test_removes_varying_boilerplate_and_keeps_duplicate_articles(table):
    articles = {1: ("solo", 1), 2: ("twins", 5), 3: ("twins", 5), 4: ("twins", 5)}
    articles |= {page_id: ("many", page_id) for page_id in range(5, 12)}
    rows = [
        (n, f"http://{host}/{n}", marked_page(n, article_id))
        for n, (host, article_id) in articles.items()
    ]
    assert collect_by_key(
        extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "text"
    ) == {
        n: f"Title {article_id}\n{random_text(article_id, 400)}\npoint {article_id}\nmore"
        for n, (_, article_id) in articles.items()
    }


# Layouts that make the article hard to locate. Only odd-numbered pages have the optional part.
LAYOUTS = {
    "columns": '<div class="col-3">{fixed}</div><div class="col-9">{story}</div>{optional}',
    "boxes": '<div class="box">{fixed}</div><div class="box">{story}</div>',
    "shifting": "{optional}<div>{story}</div><div>{fixed}</div>",
    "cells": "<table><tr><td><a href=/>{varied}</a><td>{story}<tr><td>{fixed}</table>",
    "teasers": "<main><div>{varied}</div><article>{story}</article></main>",
    "wrapped": '<header><h1>Logo</h1></header><div class="content-sidebar">{story}</div>',
    "posts": '<div id="post-{n}" class="post"><header>{story}</header><div>{fixed}</div></div>',
    "ninth": "<div>{fixed}</div>" * 8 + "<div>{story}</div><div>{fixed}</div>",
    "adverts": "<div>{varied}</div><div>{story}</div><div>© {varied}</div>",
    "german": '<div>{story}<div class="kommentare"><p>{varied}<p>{varied}</div></div>',
    "thread": '<div>{story}</div><div class="yorumlar">{thread}</div>',
    "misnamed": '<div>{fixed}</div><div class="sidebar">{story}</div>',
}


def test_extracts_article_across_layouts(table):
    rows, expected = [], []
    for page_id in range(1, 13):
        parts = {
            "story": f"<h1>Title {page_id}</h1><p>{random_text(page_id, 30)}",
            "fixed": random_text(0, 40),
            "varied": random_text(100 + page_id, 5),
            "thread": f"<div><p>Reader {page_id}<p>{random_text(200 + page_id, 9)}</div>"
            * page_id,
            "optional": "<div>Closed on Sundays</div>" * (page_id % 2),
        }
        for host, layout in LAYOUTS.items():
            rows.append((page_id, f"http://{host}/", layout.format(n=page_id, **parts)))
            expected.append(
                (
                    page_id,
                    f"http://{host}/",
                    f"Title {page_id}\n{random_text(page_id, 30)}",
                )
            )
    actual = collect_sorted_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "url", "text"
    )
    assert actual == sorted(expected)


def test_handles_edge_case_and_long_pages(table):
    long_text = random_text(1, 500_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no url", "<nav>menu</nav>"),
        (None, None, "<p>é😀"),
    ]
    rows += [(5, "http://h/", "<p>twice")] * 2 + [
        (6, "http://long/", f"<main>{long_text}</main>")
    ]
    pages_df = table(
        f"{PAGES_SCHEMA}, text int, layout int", [(*row, 0, 0) for row in rows]
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    ) == [
        (None, "é😀", 2),
        *[(page_id, "", 0) for page_id in (1, 2, 3)],
        *[(5, "twice", 5)] * 2,
        (6, long_text, len(long_text)),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


# Article fragments that resemble boilerplate, mapped to their expected text.
ARTICLE_PARTS = {
    '<div class="entry-content social-enabled"><p>{words}</div>': "{words}",
    '<section id="related-work"><h2>Related work</h2><p>{words}</section>': "Related work\n{words}",
    '<p>closed at <span class="share-price">1{n}.50</span> today': "closed at 1{n}.50 today",
    '<pre>x = {n} <span class="token comment"># why</span></pre>': "x = {n} # why",
    "<table><tr><th>Name<th>Value<tr><td>Size<td>{n}</table>": "Name\nValue\nSize\n{n}",
    "<div><div>Price</div><div>{n}</div></div>": "Price\n{n}",
    '<div class="servings">Serves {few}</div>': "Serves {few}",
    '<h2 class="section">Ingredients</h2>': "Ingredients",
    "<div><h2>Method</h2></div>": "Method",
    '<p class="src">See <a href="/s">the whole study {n}</a></p>': "See the whole study {n}",
    '<div class="para"><p>{n}</div>' * 12: "\n".join(["{n}"] * 12),
}
PAGE_TEMPLATES = (
    "<nav><a href=/>Home</a></nav><article><h1>{title}</h1><p>{lead}</p>{part}</article>{footer}",
    "<div><div><h1>{title}</h1></div><div><p>{lead}</p>{part}</div></div>{footer}",
    "<div><h1>{title}</h1></div><div class=body><p>{lead}</p>{part}</div>{footer}",
    "<h1>Logo</h1><div><h2>{title}</h2><div><p>{lead}</p>{part}</div></div>{footer}",
)


def test_keeps_article_content_that_resembles_boilerplate(table):
    rows, expected = [], []
    for host, (template, part) in enumerate(product(PAGE_TEMPLATES, ARTICLE_PARTS)):
        for n in range(1, 21):
            fields = {
                "n": n,
                "words": random_text(50 + n, 20),
                "title": f"Title {n}",
                "lead": random_text(n, 60),
            }
            fields["few"] = n % 3
            page = template.format(
                part=part.format(**fields),
                footer=f"<div>{random_text(0, 99)}</div>",
                **fields,
            )
            rows.append((n, f"http://h{host}/", page))
            lines = [
                fields["title"],
                fields["lead"],
                ARTICLE_PARTS[part].format(**fields),
            ]
            expected.append((*rows[-1][:2], "\n".join(lines)))
    actual = collect_sorted_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "url", "text"
    )
    assert actual == sorted(expected)


def test_keeps_mislabeled_body_and_branch_at_link_density_threshold(table):
    body = random_text(1, 200)
    cases = {
        f'<article><h1>T</h1><div class="social">{body}</div></article>': f"T\n{body}",
        f"<div><h1>T</h1></div><div class=a>Lead</div><div class=b>{body}": f"T\nLead\n{body}",
        f"<form><div>{body}</div></form>": body,
        f"<article><p>{body}<div><a href=/>abc</a>d</div></article>": f"{body}\nabcd",
        f"<article><p>{body}<div><a href=/>abcd</a>e</div></article>": body,
    }
    result_df = extract_main_text(
        table(PAGES_SCHEMA, [(n, None, page) for n, page in enumerate(cases)])
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(cases.values())
    )


def test_random_markup_yields_subset_of_text_blocks(table):
    tags = [
        *"div p h1 h2 article main nav table tr td ul li header".split(),
        "p class=ad",
    ]
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "", "/")),
        *["text"] * 20,
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    rows = [(n, f"http://h{n % 500}/", page) for n, page in enumerate(pages)]
    for n, text in collect_sorted_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "text"
    ):
        assert Counter(text.splitlines()) <= Counter(blocks(pages[n]))


def element_text(page, tag):
    inner_html = (page or "").partition(f"<{tag}>")[2].partition(f"</{tag}>")[0]
    lines = (
        " ".join(html.unescape(line).split())
        for line in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, lines))


def test_query_extracts_articles_from_sample_pages(spark, data_dir, stored):
    pages = stored("pages", "page_id", "url", "html")
    articles = [
        (page_id, url, element_text(page, "article")) for page_id, url, page in pages
    ]
    expected = [(*row, len(row[2])) for row in articles]
    assert collect_sorted_rows(queries.page_main_text(spark, data_dir)) == sorted(
        expected
    )


def test_style_tree_matches_reference_entropy_on_sample_pages(table, stored):
    pages = stored("pages", "page_id", "url", "html")
    articles_by_host = defaultdict(Counter)
    pages += pages[:40]
    for _, url, page in pages:
        articles_by_host[urlsplit(url).hostname][element_text(page, "article")] += 1
    expected = []
    for text_counts in articles_by_host.values():
        n = text_counts.total()
        entropy = (
            -sum(c / n * math.log(c / n, n) for c in text_counts.values())
            if n > 1
            else 0
        )
        expected.append((n, round((1 + (n - 1) * entropy) / n, 9)))
    parsed_df = parse_pages(table(PAGES_SCHEMA, pages))
    article_nodes_df = parsed_df.selectExpr("inline(nodes)").where(f"role = {ARTICLE}")
    tree_df = site_style_tree(parsed_df).join(article_nodes_df, "node", "left_semi")
    assert collect_sorted_rows(
        tree_df.selectExpr("pages", "round(content, 9)")
    ) == sorted(expected)


def test_extraction_relies_on_entropy_without_semantic_markup(
    table, stored, monkeypatch
):
    """Replace semantic tags and classes with plain divs and add a long constant div to each page."""
    pages = stored("pages", "page_id", "url", "html")
    pages_per_host = Counter(urlsplit(url).hostname for _, url, _ in pages)
    boilerplate = random_text(0, 2000)
    rows, expected = [], []
    for page_id, url, page in pages:
        if pages_per_host[urlsplit(url).hostname] >= 6:
            plain_html = re.sub(
                r'<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", page
            )
            rows.append(
                (
                    page_id,
                    url,
                    plain_html.replace("<body>", f"<body><div>{boilerplate}</div>"),
                )
            )
            expected.append((page_id, element_text(page, "article")))
    assert collect_sorted_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "text"
    ) == sorted(expected)

    constant_entropies = {"content": F.lit(1.0), "presentation": F.lit(1.0)}
    monkeypatch.setattr(
        style_tree,
        "site_style_tree",
        lambda parsed: site_style_tree(parsed).withColumns(constant_entropies),
    )
    without_entropy = collect_sorted_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "text"
    )
    assert expected and not set(without_entropy) & set(expected)
