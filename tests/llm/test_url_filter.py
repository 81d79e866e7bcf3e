"""Test URL rules against a string-based reference and score propagation against a linear solve.

All hosts are synthetic.
"""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import queries
from lectern.llm.link_graph import compute_host_reputation
from lectern.llm.url_filter import UrlRule, filter_urls, build_host_edges
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)

PAGES_SCHEMA = "url string, html string"


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/x">link</a>' for host in hosts)


def test_propagation_solves_pagerank_equations(spark):
    rng = Random(1)
    weights = np.zeros((30, 30))
    for _ in range(90):
        weights[rng.randrange(30), rng.choice([0, rng.randrange(30)])] = rng.choice(
            [0.25, 1]
        )
    edges = [(str(a), str(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())]
    np.fill_diagonal(weights, 0)
    seeds = np.zeros((30, 2))
    seeds[[1, 2, 0], [0, 0, 1]] = 1, 0.5, 1
    reputation_df = compute_host_reputation(
        spark.createDataFrame(
            [*edges, *edges[:9], (None, "1", 1.0)],
            "src string, dst string, weight double",
        ),
        spark.createDataFrame(
            [(str(n), *row) for n, row in enumerate(seeds.tolist())],
            ["host", "trust", "distrust"],
        ),
        damping=0.5,
        tolerance=1e-3,
    )
    scores = {int(host): rest for host, *rest in collect_rows(reputation_df)}
    for col, matrix in enumerate([weights, weights.T]):
        transition = 0.5 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        exact = np.linalg.solve(np.eye(30) - transition.T, seeds[:, col])
        assert [scores.get(n, (0, 0))[col] for n in range(30)] == pytest.approx(
            exact, abs=2e-3
        )


def test_falls_back_to_link_reputation_when_no_rule_matches(spark):
    sites = {
        "library.test": (make_html_links("watchdog.test"), "allow"),
        "watchdog.test": (make_html_links("scam.test"), "allow"),
        "scam.test": ("", "block"),
        "big-casino.test": (make_html_links("victim.test"), "block"),
        "feeder.test": (make_html_links("BIG-casino.test"), "block"),
        "farm.test": (make_html_links("feeder.test", "library.test"), "block"),
        "victim.test": (None, "allow"),
        "roads.test": ("", "allow"),
    }
    pages_df = spark.createDataFrame(
        [(f"http://{host}/", html) for host, (html, _) in sites.items()], PAGES_SCHEMA
    )
    verdicts_df = filter_urls(
        pages_df, [UrlRule("allow", "library.test"), UrlRule("block", "scam.test")]
    )
    assert dict(collect_rows(verdicts_df, "host", "verdict")) == {
        host: site[1] for host, site in sites.items()
    }


@pytest.mark.parametrize("unrelated", [0, 3000])
def test_unrelated_seeds_do_not_affect_verdicts(spark, unrelated):
    chain = ["bad.net", "a.test", "b.test", "c.test", "d.test", "e.test"]
    sites = {host: make_html_links(target) for target, host in zip(chain, chain[1:])}
    sites |= dict.fromkeys([chain[0], *(f"x{n}.net" for n in range(unrelated))], "")
    pages_df = spark.createDataFrame(
        [(f"http://{host}/", sites[host]) for host in sites], PAGES_SCHEMA
    )
    verdicts_df = filter_urls(pages_df, [UrlRule("block", "net", "/")])
    rows = verdicts_df.filter("host LIKE '%.test'").orderBy("host").collect()
    assert [row.verdict for row in rows] == 4 * ["block"] + ["allow"]
    assert [row.distrust for row in rows] == pytest.approx(
        [0.85**hops for hops in range(1, 6)]
    )


def test_builds_edges_from_links_and_parent_domains(spark):
    html = """<A class=x HREF = '//B.test?q'> <a href=http://c.test>c</a> <a href="/own">
              <img src="http://d.test/"> <a data-href="http://e.test/">
              <a href="mailto:x@f.test">"""
    pages_df = spark.createDataFrame(
        [("http://www.a.test/", html), ("http://10.0.0.1/", ""), (None, html)],
        PAGES_SCHEMA,
    )
    links = [("www.a.test", "b.test", 1.0), ("www.a.test", "c.test", 1.0)]
    assert_same_rows(
        build_host_edges(pages_df),
        [*links, ("www.a.test", "a.test", 0.25), ("a.test", "www.a.test", 0.25)],
    )


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.net/en/", "", "", None),
        ("://", "", "", None),
        (
            "x://A.Example.NET/en/1?u=http://b.org/fr/#c",
            "a.example.net",
            "/en/1",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://anexample.net/en/", "anexample.net", "/en/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://internet/", "internet", "/", None),
        ("http://bare.net#/", "bare.net", "", None),
        ("http://port.net:80/", "port.net:80", "/", None),
        ("http://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/"),
        (
            "http://" + "a." * 50_000 + "org/fr/",
            "a." * 50_000 + "org",
            "/fr/",
            "org/fr/",
        ),
    ] * 2
    pages_df = spark.createDataFrame(
        [(case[0], "<a " * 20_000) for case in cases], PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns(
        {name: F.lit("mine") for name in ("Host", "trust", "verdict", "src")}
    )
    verdicts_df = filter_urls(pages_df, queries.URL_RULES).select(
        "url", "host", "path", "rule", "verdict", "src"
    )
    assert_same_rows(
        verdicts_df,
        [(*case, "block" if case[3] == "net/" else "allow", "mine") for case in cases],
    )
    assert filter_urls(pages_df.limit(0), []).isEmpty()


def test_sample_page_verdicts_match_reference(spark, medium_site):
    verdicts_df = queries.url_verdicts(spark, medium_site)
    rows_by_page_id = {row.page_id: row for row in verdicts_df.collect()}
    for page_id, url, _ in read_table_rows(medium_site, "pages"):
        host, slash, rest = (
            url.split("://")[1].split("#")[0].split("?")[0].partition("/")
        )
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and (slash + rest).startswith(r.path)
        ]
        row, rule = rows_by_page_id.pop(page_id), max(
            matching_rules, key=lambda r: len(r.host + r.path), default=None
        )
        reputation_verdict = "block" if row.distrust - row.trust > 0.5 else "allow"
        expected = (
            (rule.host + rule.path, rule.verdict)
            if rule
            else (None, reputation_verdict)
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            slash + rest,
            *expected,
        )
    assert not rows_by_page_id and "Python" not in get_executed_plan(verdicts_df)
