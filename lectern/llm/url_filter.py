"""Allow or block pages using URL rules, falling back to host reputation.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.link_graph import compute_host_reputation
from lectern.operators.joins import materialize_lookup, union_all

# Hostname keywords that indicate gambling, adult content, pharmacy spam or advertising.
SUSPICIOUS_KEYWORDS = (
    *("bet", "bets", "betting", "casino", "poker"),
    *("adult", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)
# Weight of an edge between a host and its parent domain, relative to a hyperlink.
DOMAIN_WEIGHT = 0.25

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


class UrlRule(NamedTuple):
    """A rule matching a lowercase host and its subdomains, with ``path`` as the URL path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    edges: DataFrame | None = None,
    seeds: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust`` to ``pages (url, html, ...)``.

    The longest matching rule sets the verdict. If no rule matches, a page is blocked when its
    host's distrust exceeds its trust by more than ``threshold``, and allowed otherwise. ``edges``
    and ``seeds`` default to the results of ``build_host_edges`` and ``build_host_seeds``. A null
    URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """
    labeled_pages = apply_rules(pages, rules)
    reputation = compute_host_reputation(
        build_host_edges(pages) if edges is None else edges,
        build_host_seeds(labeled_pages) if seeds is None else seeds,
    )
    lookup = materialize_lookup(reputation, "octet_length(host)")
    scores = {name: F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust")}
    scored_pages = (
        labeled_pages.drop(*scores).join(lookup, "host", "left").withColumns(scores)
    )
    fallback_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, "block"
    ).otherwise("allow")
    return scored_pages.withColumn("verdict", F.coalesce("verdict", fallback_verdict))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties between rules of equal length are broken by input order.
    """
    parsed_pages = pages.withColumns(
        {"host": _extract_host(), "path": _extract_url_part(2)}
    )
    rule_name = verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        is_match = host_matches & F.col("path").startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.host + rule.path)
        verdict = verdict.when(is_match, rule.verdict)
    return parsed_pages.withColumns({"rule": rule_name, "verdict": verdict})


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build ``src, dst, weight`` edges from hyperlinks, plus lower-weight host-domain edges."""
    source_pages = pages.select(_extract_host().alias("src"), "html").filter(
        "src <> ''"
    )
    linked_hosts = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST)))
    link_edges = source_pages.select(
        "src", F.explode(linked_hosts).alias("dst"), F.lit(1.0).alias("weight")
    )
    subdomain_pages = source_pages.filter(F.col("src").rlike(r"^[^.]*\.[^.]*\..*[a-z]"))
    parent_domains = subdomain_pages.selectExpr(
        "src", "substring(src, instr(src, '.') + 1) AS dst"
    )
    domain_edges = parent_domains.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", f"{DOMAIN_WEIGHT}D weight"
    )
    return union_all(
        [link_edges.withColumn("dst", _lower_ascii(F.col("dst"))), domain_edges]
    )


def build_host_seeds(
    labeled_pages: DataFrame, suspicious_keywords: Sequence[str] = SUSPICIOUS_KEYWORDS
) -> DataFrame:
    """Build ``host, trust, distrust`` seeds from each host's fraction of allowed and blocked pages.

    A host whose name contains a suspicious keyword always gets trust 0 and distrust 1.
    """
    host_scores = (
        labeled_pages.filter("host <> ''")
        .groupBy("host")
        .agg(
            F.expr("count_if(verdict = 'allow') / count(*) AS trust"),
            F.expr("count_if(verdict = 'block') / count(*) AS distrust"),
        )
    )
    keywords = F.lit(list(suspicious_keywords)).cast("array<string>")
    is_suspicious = F.arrays_overlap(F.split("host", "[^a-z]+"), keywords)
    return host_scores.select(
        "host",
        F.when(is_suspicious, 0.0).otherwise(F.col("trust")).alias("trust"),
        F.when(is_suspicious, 1.0).otherwise(F.col("distrust")).alias("distrust"),
    )


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))


def _extract_host() -> Column:
    return _lower_ascii(_extract_url_part(1))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
