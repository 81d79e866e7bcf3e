"""Main text extraction generalises to unseen layouts. All test pages are synthetic."""

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import queries
from lectern.llm.boosting import fit_forest
from lectern.llm.dom import parse_pages
from lectern.llm.layouts import MAIN, OTHER, generate_synthetic_pages
from lectern.llm.main_text import select_content_nodes, extract_main_text, fit_extractor
from tests.llm.samples import make_prose
from tests.support import assert_same_rows, collect_rows, read_table_rows

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
TEMPLATES = {
    "elements": """<header><h1>Site</h1><p>{x}</p></header><nav>{menu}</nav>
        <div role="dialog">{x}<button>OK</button></div>
        <main><article><header><h1>{title}</h1></header>{body}<footer>{x}</footer></article>
        <section id="comments"><h2>Replies</h2><article><p>{long}</p></article></section></main>
        <aside><h3>More</h3><p>{long}</p></aside><footer><p>{x}</p></footer>""",
    "names": """<div id="topBar">{menu}</div><div class="cookieBanner"><p>{x}</p></div>
        <div class="layout with-sidebar"><div class="post-content"><h1>{title}</h1>{body}
        <div class="ad-slot"><p>{x}</p></div></div><div class="sidebar"><p>{long}</p>{menu}</div>
        <div class="comments"><div><p>{long}</p></div></div></div><div id="footer">{x}</div>""",
    "no hints": """<div class="x1">{menu}</div><div class="x2"><div class="x3"><h1>{title}</h1>
        {body}</div><div class="x4"><h4>More</h4>{menu}</div></div><div class="x5">{x}</div>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}</tr>
        <tr><td colspan=2><a href="/">Home</a> | <a href="/c">Contact</a></table>""",
    "inside a form": """<form id="page"><div class="nav">{menu}</div>
        <div id="content"><h1>{title}</h1>{body}<form><p>{x}</p><input></form></div>
        <div class="footer">{x}</div></form>""",
}


@pytest.fixture(scope="module")
def forest(spark):
    return fit_extractor(spark.createDataFrame([], "html string"))


def extract_texts(spark, forest, pages):
    pages_df = spark.createDataFrame([(page,) for page in pages], "html string")
    return [
        text for (text,) in collect_rows(extract_main_text(pages_df, forest), "text")
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f</p></p>g", ["a bc d", "e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &nbsp; &bogus; &#" + "9" * 5000,
            ["<p> &amp; ééé &bogus; \ufffd"],
        ),
        (
            "<script>'</p>'</script><STYLE>p{}</STYLE><title>t</title>a<!-- <p>b -->c<?x?>",
            ["ac"],
        ),
        ("<p title='a>b' x=it's>1 < 2 <3</p>", ["1 < 2 <3"]),
        (
            "a<span hidden>b<span>c</span>d</span>e<p style='display: none'>f<p>g",
            ["ae", "g"],
        ),
        (
            "<select><option>a</select><svg/>b<button>c</button><textarea>d</textarea>",
            ["b"],
        ),
        (
            "<b><p>a</b>b</p><ul><li>c<li>d<ul><li>e</ul>f</ul>",
            ["ab", "c", "d", "e", "f"],
        ),
        ("a<script>never closed", ["a"]),
        ("a" + "<a " * 100_000, ["a"]),
    ],
    ids=range(9),
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for text in parse_pages([html]).text if text] == blocks


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).integers(0, 20, (5, 30_000)).astype(np.float32)
    labels = (features[0] > 9) ^ (features[1] > 4) | (features[2] > 17)
    forest = fit_forest(features[:, :20_000].copy(), labels[:20_000], trees=20, depth=3)
    assert ((forest.logits(features[:, 20_000:]) > 0) == labels[20_000:]).mean() > 0.995


def test_content_node_selection_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(40):
        parent, logits = np.array([0, *map(rng.integers, range(1, 9))]), rng.normal(
            size=9
        )

        def is_consistent(selected, parent=parent):
            required_parents = {parent[node] for node in range(1, 9) if selected[node]}
            return required_parents == {node for node in parent if selected[node]}

        best = max(
            filter(is_consistent, product([False, True], repeat=9)), key=logits.dot
        )
        assert tuple(select_content_nodes(parent, logits)) == best


def test_extracts_main_text_from_held_out_layouts(spark, forest):
    pages = generate_synthetic_pages(400, seed=1)
    extracted = "".join(extract_texts(spark, forest, pages))
    all_text = "".join(parse_pages(pages).text)
    assert extracted.count(MAIN) > 0.98 * all_text.count(MAIN)
    assert extracted.count(OTHER) < 0.02 * extracted.count(MAIN)


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_main_text_from_hand_written_layouts(spark, forest, template):
    rng = Random(2)
    pages, articles = [], []
    for n in range(40):
        title, *paragraphs = [
            make_prose(rng, 6),
            *(make_prose(rng, rng.randint(8, 90)) for _ in range(2 + n)),
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        boilerplate = {
            "x": make_prose(rng, 12),
            "long": make_prose(rng, 70),
            "menu": MENU,
        }
        pages.append(TEMPLATES[template].format(title=title, body=body, **boilerplate))
        articles.append("\n".join([title, *paragraphs]))
    assert np.mean(np.array(extract_texts(spark, forest, pages)) == articles) >= 0.95


def test_handles_edge_cases_and_column_name_collisions(spark, forest):
    rng = Random(3)
    line = make_prose(rng, 40)
    lines = [make_prose(rng, 1 + n % 30) for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<html><body><div></div></body></html>", ""),
        (f"<nav>{MENU}</nav><article></article><footer>{line}</footer>", ""),
        (line, line),
        (
            f"<nav>{MENU}</nav><article><p>\U0001f3a4</p></article><footer>{line}</footer>",
            "\U0001f3a4",
        ),
        ("<div>" * 20_000 + f"<p>{line}", line),
        (f"<article><p>{'<p>'.join(lines)}</article>", "\n".join(lines)),
    ]
    cases += cases[:5]
    pages = spark.createDataFrame(cases, "html string, wanted string").withColumn(
        "TEXT", F.lit(0)
    )
    result = extract_main_text(pages, forest)
    assert collect_rows(result, "text", "n_chars") == [
        (text, len(text)) for _, text in cases
    ]
    assert extract_main_text(pages.limit(0), forest).isEmpty()


def test_page_texts_extracts_articles_from_sample_pages(spark, large_site):
    expected = []
    for page_id, url, html in read_table_rows(large_site, "pages"):
        blocks = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, large_site), expected)
