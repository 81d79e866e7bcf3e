"""Language-independent features for classifying DOM nodes.

Nodes are in document order, so subtree and ancestor sums are differences of prefix sums,
regardless of tree depth.
"""

from __future__ import annotations

import numpy as np

from lectern.llm.arrays import counts_to_offsets, segment_ids
from lectern.llm.dom import AttributeHint, NodeKind, Nodes


def subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node's subtree, including the node itself."""
    prefix_sums = counts_to_offsets(values)
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def above(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node's ancestors, including the node itself."""
    return np.cumsum(values - np.bincount(nodes.end, values, len(values) + 1)[:-1])


def node_features(nodes: Nodes) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node."""
    root = nodes.pages[segment_ids(nodes.pages)]
    non_link_chars = subtree_sums(nodes, nodes.chars - nodes.link_chars)
    feature_groups = (
        _density_features(nodes, root, non_link_chars),
        _markup_features(nodes, root),
        _sibling_features(nodes, non_link_chars),
    )
    return np.array(
        [feature for group in feature_groups for feature in group], np.float32
    )


def is_boilerplate(nodes: Nodes) -> np.ndarray:
    """Return a mask of the elements whose tag or attributes indicate boilerplate."""
    return (nodes.kind == NodeKind.SIDE) | (nodes.cues & AttributeHint.CLUTTER > 0)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _density_features(
    nodes: Nodes, root: np.ndarray, non_link_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute each subtree's text length, text and link density, and position in the page."""
    parent = nodes.parent
    chars = subtree_sums(nodes, nodes.chars)
    block_counts = subtree_sums(nodes, nodes.kind == NodeKind.TEXT)
    link_density = 1 - _safe_ratio(non_link_chars, chars)
    text_share = _safe_ratio(non_link_chars, non_link_chars[root])
    link_block_ratio = _safe_ratio(
        subtree_sums(nodes, 2 * nodes.link_chars > nodes.chars), block_counts
    )
    chars_before = counts_to_offsets(nodes.chars - nodes.link_chars)[:-1]
    return [
        chars,
        block_counts,
        _safe_ratio(chars, block_counts),
        _safe_ratio(
            chars,
            subtree_sums(nodes, nodes.inline_tags + (nodes.kind != NodeKind.TEXT)),
        ),
        _safe_ratio(subtree_sums(nodes, nodes.clutter_chars), chars),
        *(link_density, link_density[parent], link_density[parent[parent]]),
        *(link_block_ratio, link_block_ratio[parent], link_block_ratio[parent[parent]]),
        *(text_share, text_share[parent], text_share[parent[parent]]),
        _safe_ratio(chars_before - chars_before[root], non_link_chars[root]),
        above(nodes, np.ones(len(parent))),
        *_densest_element_features(nodes, root),
    ]


def _densest_element_features(nodes: Nodes, root: np.ndarray) -> list[np.ndarray]:
    """Compute features relating each node to its page's highest-scoring container.

    Containers are scored by their non-link, non-boilerplate text, discounted by nesting depth.
    """
    content_chars = (nodes.chars - nodes.link_chars) * (
        above(nodes, is_boilerplate(nodes)) == 0
    )
    ancestor = nodes.parent
    score = np.zeros(len(content_chars))
    for weight in (1, 1, 0.5, 0.25):
        score += weight * np.bincount(ancestor, content_chars, len(content_chars))
        ancestor = nodes.parent[ancestor]
    score *= np.isin(
        nodes.kind, (NodeKind.BOX, NodeKind.MAIN, NodeKind.ARTICLE, NodeKind.TABLE)
    )
    max_score = np.maximum.reduceat(score, nodes.pages[:-1])[segment_ids(nodes.pages)]
    is_densest = (score == max_score) & (max_score > 0)
    subtree_chars = subtree_sums(nodes, content_chars)
    page_non_link_chars = subtree_sums(nodes, nodes.chars - nodes.link_chars)[root]
    ratios = (
        _safe_ratio(subtree_chars, subtree_chars[root]),
        _safe_ratio(subtree_chars[root], page_non_link_chars),
        _safe_ratio(max_score, subtree_chars[root]),
    )
    # An article split into sections is the lowest common ancestor of the sections and the title.
    is_common_ancestor = (subtree_sums(nodes, is_densest) > 0) & (
        subtree_sums(nodes, nodes.kind == NodeKind.TITLE) > 0
    )
    in_article = above(
        nodes, is_common_ancestor & (subtree_sums(nodes, is_common_ancestor) == 1)
    )
    return [
        above(nodes, is_densest),
        subtree_sums(nodes, is_densest),
        in_article,
        *ratios,
    ]


def _markup_features(nodes: Nodes, root: np.ndarray) -> list[np.ndarray]:
    """Compute tag and attribute hint features for each node, its ancestors and its descendants."""
    is_text = nodes.kind == NodeKind.TEXT
    parent = nodes.parent
    kind = np.where(is_text, nodes.kind[parent], nodes.kind)
    boilerplate = is_boilerplate(nodes)
    is_header = (nodes.kind == NodeKind.HEADER) | (
        nodes.cues & AttributeHint.HEADER > 0
    )
    is_title = nodes.kind == NodeKind.TITLE
    titles = subtree_sums(nodes, is_title)
    titles_before = counts_to_offsets(is_title)
    # Skip elements that contain a title: a page-level wrapper may be named after its sidebar.
    in_boilerplate = above(nodes, boilerplate & (titles == 0))
    features = [
        is_text,
        *(kind == other for other in NodeKind if other != NodeKind.TEXT),
    ]
    features += [
        boilerplate,
        in_boilerplate,
        above(nodes, boilerplate),
        is_header,
        above(nodes, is_header),
    ]
    features += [titles, titles[parent], titles[parent[parent]], titles[root]]
    features.append(titles_before[nodes.end[root]] - titles_before[nodes.end])
    content_masks = (
        nodes.kind == NodeKind.MAIN,
        nodes.kind == NodeKind.ARTICLE,
        nodes.cues & AttributeHint.CONTENT > 0,
    )
    for is_content in content_masks:
        is_content = is_content & (in_boilerplate == 0)
        counts = subtree_sums(nodes, is_content)
        in_innermost = above(nodes, is_content & (counts == 1))
        features += [
            is_content,
            above(nodes, is_content),
            in_innermost,
            counts,
            counts[root],
        ]
    return features


def _sibling_features(nodes: Nodes, non_link_chars: np.ndarray) -> list[np.ndarray]:
    """Compare each node with its siblings. Text nodes without siblings use the parent's values."""
    num_nodes = len(non_link_chars)
    parent = nodes.parent
    sibling_counts = np.bincount(parent, minlength=num_nodes)[parent]
    parent_kind_key = parent * len(NodeKind) + nodes.kind
    next_node = np.minimum(nodes.end, num_nodes - 1)
    has_next = (nodes.end < num_nodes) & (parent[next_node] == parent)
    prev_sibling_chars = np.full(num_nodes, -1)
    prev_sibling_chars[next_node[has_next]] = non_link_chars[has_next]
    source_node = np.where(
        (nodes.kind == NodeKind.TEXT) & (sibling_counts == 1),
        parent,
        np.arange(num_nodes),
    )
    features = [
        sibling_counts,
        np.bincount(parent_kind_key)[parent_kind_key] / sibling_counts,
        _safe_ratio(non_link_chars * sibling_counts, non_link_chars[parent]),
        prev_sibling_chars,
        np.where(has_next, non_link_chars[next_node], -1),
    ]
    return [feature[source_node] for feature in features]
