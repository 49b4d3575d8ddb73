import html
import random
import re
from itertools import product

import pytest

from tests.llm.corpus import generate_text
from watchmill.llm import queries
from watchmill.llm.html_blocks import Page
from watchmill.llm.main_text import (
    BlockClassifier,
    select_content_blocks,
    extract_main_text,
)
from watchmill.llm.tables import read_table

PAGE_SCHEMA = "page_id long, url string, html string, text string, n_chars string"
FIRST, SECOND, THIRD = (generate_text(seed, 45) + "." for seed in range(3))
MENU = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5))
ARTICLE_HTML = f"<h1>A headline</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
ARTICLE_TEXT = f"A headline\n{FIRST}\nYes.\n{SECOND}"
LAYOUTS = (
    f"""<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><main><article>{ARTICLE_HTML}
        <div class="shareBar">Share this</div><form><p>Join us.<input></form></article>
        <section id=comments><article><p>{THIRD * 4}</article></section></main>
        <aside><p>{THIRD}</aside><div>{THIRD}</div><footer>&copy; Site</footer>""",
    f"""<div><ul>{MENU}</ul></div><div>We use cookies on this site.</div><div>{ARTICLE_HTML}</div>
        <div><a href=/a>More stories like this one</a></div><div>&copy; 2020 Site</div>""",
    f"""<body class=nav-open><form><div class="page sidebar-left"><div class=menu>Home</div>
        <div class="post has-comments"><h1>A headline</h1><p>{FIRST}</p><div class=ad>{THIRD}</div>
        <p>Yes.</p><p>{SECOND}</p></div></div></form>""",
    f"""<table><tr><td><ul>{MENU}</ul><td>A headline<br>{FIRST}<br>Yes.<br>{SECOND}
        <tr><td>All rights reserved</table>""",
    f"""<article><header><h1>A headline</h1></header><div>{FIRST}</div><div>Yes.</div>
        <div>{SECOND}</div><ul>{MENU}</ul><footer>Filed under news</footer></article>""",
)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;&amp;lt;&#233;</P>e", ["a bc d &lt;é", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<p title='x>y'>1 < 2<br/>3<span hidden>4</span><svg/>5<button>6</button>",
            ["1 < 2", "35"],
        ),
        (
            "<div style='display: none'><p>a</div>b</div></i>c<script>never closed",
            ["b", "c"],
        ),
        ("<div>" * 20_000 + "deep" + "<p x='" * 20_000, ["deep"]),
    ],
    ids=["inline", "invisible", "attributes", "broken", "deep"],
)
def test_pages_split_into_visible_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize("seed", range(20))
def test_graph_cut_finds_min_cost_labelling(seed):
    rng = random.Random(seed)
    log_odds = [rng.randint(-5, 5) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 3)) for _ in range(12)]

    def compute_cost(labels):
        unary_cost = sum(
            abs(logit)
            for logit, label in zip(log_odds, labels, strict=True)
            if label != (logit > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        )

    content_blocks = select_content_blocks(log_odds, edges)
    assert compute_cost([n in content_blocks for n in range(8)]) == min(
        map(compute_cost, product([0, 1], repeat=8))
    )


@pytest.mark.parametrize(
    "classifier", [None, BlockClassifier()], ids=["fitted", "prior"]
)
def test_extracts_article_from_each_layout(frame, classifier):
    pages_df = frame(
        PAGE_SCHEMA, [(n, "url", layout) for n, layout in enumerate(LAYOUTS)]
    )
    texts = [
        row.text
        for row in extract_main_text(pages_df, classifier).orderBy("page_id").collect()
    ]
    assert texts == [ARTICLE_TEXT] * len(LAYOUTS)


def test_handles_edge_cases_and_very_long_pages(frame):
    long_html = "<article>" + "<p>é😀 line." * 20_000
    pages = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{MENU}", "x", "x"),
    ]
    rows = extract_main_text(
        frame(PAGE_SCHEMA, [*pages, (3, "u", long_html)])
    ).collect()
    expected = [(*page[:2], "", 0) for page in pages]
    expected.append((3, "u", "\n".join(["é😀 line."] * 20_000), 179_999))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert extract_main_text(frame(PAGE_SCHEMA, [])).collect() == []


def test_extracts_articles_from_sample_data(spark, sample):
    expected = {}
    for page in read_table(spark, sample, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page.page_id] = "\n".join(filter(None, lines))
    assert (
        dict(queries.page_texts(spark, sample).select("page_id", "text").collect())
        == expected
    )
