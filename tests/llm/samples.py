"""Synthetic texts and brute-force similarity helpers for the corpus tests."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pyarrow as pa

_SYLLABLES = "ka lo mi nu pe ra si to vé wu zö ba".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "two\u00a0joined\u2028words \x1c\x85",
    "a\r\na\na\r\n\n \n \na",
    "会話 \U0001f3a4 <#*$%&|> \x00 \x00\x00",
    "same " * 40,
    "x" * 70_000,
]


def make_prose(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_junk_text(rng: Random, kind: int) -> str:
    """Generate low-quality text by applying one of three corruptions, selected by ``kind``."""
    tokens = make_prose(rng, rng.randint(40, 120)).split()
    corruptions = [
        lambda word: word + "###",
        str.upper,
        lambda word: str(rng.randrange(10**6)),
    ]
    return " ".join(map(corruptions[kind % 3], tokens))


def make_documents(spark, texts, ids=None):
    """Create a ``doc_id, text`` DataFrame, with IDs starting at 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def windows(tokens: list[str], width: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def similar_pairs(
    texts: list[str | None], threshold: float = 0.8
) -> list[tuple[int, int]]:
    shingle_sets = [
        set(windows(words(text), 5) or [tuple(words(text))]) - {()} for text in texts
    ]
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) / len(left | right) >= threshold
    ]


def component_labels(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels
