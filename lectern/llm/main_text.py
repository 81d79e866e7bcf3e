"""Main-text extraction: score DOM nodes with boosted trees, then decode the best selection."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import from_list_array, segment_ids, to_list_array
from lectern.llm.batches import Columns, add_columns, map_chunks
from lectern.llm.boosting import Forest, fit_forest
from lectern.llm.dom import NodeKind, Nodes, parse_pages
from lectern.llm.dom_features import above, subtree_sums, is_boilerplate, node_features
from lectern.llm.layouts import MAIN, generate_synthetic_pages
from lectern.llm.sampling import hash_sample


def fit_extractor(
    pages: DataFrame,
    *,
    html_col: str = "html",
    num_layouts: int = 3000,
    max_training_pages: int = 300,
) -> Forest:
    """Train the main-text node classifier without manual labels.

    Training uses ``num_layouts`` synthetic pages plus weakly labelled corpus pages. Up to
    ``max_training_pages`` corpus pages are sampled by hash and parsed on the executors, and those
    with a single article element are used. If none qualify, only synthetic pages are used.
    """
    sample = hash_sample(
        pages.select(F.col(html_col).alias("html")), max_training_pages
    )
    labelled = map_chunks(
        sample, _weak_label_kernel, "features array<float>, label boolean"
    ).toArrow()

    synthetic = parse_pages(generate_synthetic_pages(num_layouts))
    features = node_features(synthetic)
    is_main = np.array([text.startswith(MAIN) for text in synthetic.text])
    corpus_features = (
        from_list_array(labelled["features"].combine_chunks())[0]
        .reshape(-1, len(features))
        .T
    )
    labels = np.concatenate(
        [subtree_sums(synthetic, is_main) > 0, labelled["label"].to_numpy()]
    )
    return fit_forest(
        np.ascontiguousarray(np.hstack([features, corpus_features])), labels
    )


def extract_main_text(
    pages: DataFrame, forest: Forest, html_col: str = "html"
) -> DataFrame:
    """Add the main ``text`` of each full HTML page and its length ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines in document order; ``<br>`` ends a block. Pages that are null,
    empty or have no main text produce an empty string. Rows are processed independently, so
    duplicates are preserved and empty input returns an empty DataFrame.
    """
    return add_columns(
        pages,
        partial(_extract_text_kernel, forest),
        [html_col],
        "text string, n_chars long",
    )


def select_content_nodes(parent_ids: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely content nodes, subject to tree constraints.

    Selecting a node requires selecting its parent and, unless it is a leaf, at least one child.
    A bottom-up pass computes each node's best subtree score given that it is selected. A top-down
    pass then selects the children of each selected node that have a positive score, falling back
    to the best child if there are none.
    """
    parents = parent_ids.tolist()
    scores = logits.tolist()
    best_child = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] is not None:
            scores[node] += min(scores[best_child[node]], 0)
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    selected = [score > 0 for score in scores]
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and (
            selected[node] or best_child[parent] == node
        )
    return np.array(selected, bool)


def _extract_text_kernel(forest: Forest, pages: pa.Array) -> Columns:
    nodes = _parse_html_column(pages)
    logits = forest.logits(node_features(nodes))
    logits[subtree_sums(nodes, nodes.chars) == 0] = -np.inf
    selected = np.flatnonzero(
        select_content_nodes(nodes.parent, logits) & (nodes.kind == NodeKind.TEXT)
    )
    blocks = [nodes.text[node] for node in selected]
    offsets = np.searchsorted(selected, nodes.pages)
    texts = ["\n".join(blocks[start:end]) for start, end in zip(offsets, offsets[1:])]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


def _weak_label_kernel(pages: pa.Array) -> Columns:
    """Return node features and weak labels for pages with exactly one innermost article.

    Text inside that article is labelled as main text unless its markup indicates boilerplate.
    """
    nodes = _parse_html_column(pages)
    not_boilerplate = above(nodes, is_boilerplate(nodes)) == 0
    is_article = (nodes.kind == NodeKind.ARTICLE) & not_boilerplate
    is_innermost = is_article & (subtree_sums(nodes, is_article) == 1)
    is_main = (
        (above(nodes, is_innermost) > 0)
        & not_boilerplate
        & (2 * nodes.clutter_chars < nodes.chars)
    )
    is_eligible = (
        subtree_sums(nodes, is_innermost)[nodes.pages[segment_ids(nodes.pages)]] == 1
    )
    features = node_features(nodes).T[is_eligible]
    return {
        "features": to_list_array(
            features.ravel(), features.shape[1] * np.arange(len(features) + 1)
        ),
        "label": subtree_sums(nodes, is_main)[is_eligible] > 0,
    }


def _parse_html_column(pages: pa.Array) -> Nodes:
    """Parse HTML pages, replacing invalid UTF-8 (which Spark allows in strings) with U+FFFD."""
    raw_pages = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return parse_pages([page.decode(errors="replace") for page in raw_pages])
