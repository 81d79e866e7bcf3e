"""Substring deduplication matches a brute-force comparison of all paragraphs and word n-grams."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import queries
from lectern.llm.arrays import mix64
from lectern.llm.minhash import LshBanding
from lectern.llm.substring_dedup import deduplicate_substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_prose,
    similar_pairs,
    component_labels,
    windows,
    words,
)
from tests.support import assert_same_rows, read_table_rows


def brute_force_removals(texts, inside_paragraphs=True):
    """Return the word positions to remove and the number of removed paragraphs for each text."""
    removed_positions = [set() for _ in texts]
    paragraphs = []
    first_doc_by_ngram = {}
    for n, text in enumerate(texts):
        lines = (text or "").split("\n")
        for line, end in zip(lines, accumulate(len(words(line)) for line in lines)):
            if words(line):
                paragraphs.append((n, line, range(end - len(words(line)), end)))
        for start, ngram in enumerate(
            windows(words(text), 50) if inside_paragraphs else []
        ):
            if first_doc_by_ngram.setdefault(ngram, n) < n:
                removed_positions[n].update(range(start, start + 50))
    paragraph_counts = [0] * len(texts)
    clusters = component_labels(
        len(paragraphs), similar_pairs([line for _, line, _ in paragraphs])
    )
    matches = [
        (n, paragraphs[first][0] < n) for (n, _, _), first in zip(paragraphs, clusters)
    ]
    for (n, is_duplicate), run in groupby(range(len(paragraphs)), matches.__getitem__):
        word_ranges = [paragraphs[index][2] for index in run]
        if is_duplicate and sum(map(len, word_ranges)) >= 50:
            removed_positions[n].update(*word_ranges)
            paragraph_counts[n] += len(word_ranges)
    return list(zip(removed_positions, paragraph_counts))


def check(result, texts, inside_paragraphs=True):
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert len(rows) == len(texts)
    for row, text, (removed_positions, paragraph_count) in zip(
        rows, texts, brute_force_removals(texts, inside_paragraphs)
    ):
        assert words(row.text) == [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        assert (row.n_removed_words, row.n_removed_paragraphs) == (
            len(removed_positions),
            paragraph_count,
        )
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text
    assert any(row.n_removed_words for row in rows)


def _make_corpus():
    rng = Random(7)
    shared_passages = [make_prose(rng, count) for count in (49, 50, 51, 70, 110, 200)]
    edit_chain = list(
        accumulate(
            range(12),
            lambda text, _: replace_words(rng, text, 1),
            initial=shared_passages[4],
        )
    )
    short_lines = "\n".join(make_prose(rng, 9) for _ in range(8))

    def make_line():
        passage = rng.choice(shared_passages)
        fragment = " ".join(passage.split()[rng.randrange(20) :][: rng.randint(45, 90)])
        embedded = (
            f"{make_prose(rng, rng.randint(0, 40))} {fragment}  {make_prose(rng, 30)}"
        )
        variants = [
            passage,
            replace_words(rng, passage, rng.randint(1, 3)),
            rng.choice(edit_chain),
        ]
        return rng.choice(
            [*variants, embedded, short_lines, "Sign in", "", make_prose(rng, 60)]
        )

    return [
        "\n".join(make_line() for _ in range(rng.randint(1, 4))) for _ in range(120)
    ]


@pytest.mark.parametrize("inside_paragraphs", [True, False])
def test_deduplication_matches_brute_force(spark, inside_paragraphs):
    texts = _make_corpus()
    result = deduplicate_substrings(
        make_documents(spark, texts), inside_paragraphs=inside_paragraphs, recall=0.9999
    )
    check(result, texts, inside_paragraphs)


def test_handles_groups_exceeding_single_task_and_broadcast_limits(spark, configure):
    configure(
        {"spark.lectern.singleTaskRows": "8", "spark.lectern.broadcastBytes": "-1"}
    )
    texts = _make_corpus()
    check(
        deduplicate_substrings(
            make_documents(spark, texts).repartition(3), recall=0.9999
        ),
        texts,
    )


def test_removes_consecutive_near_duplicate_lines_reaching_word_threshold(spark):
    rng = Random(9)
    lines = [make_prose(rng, count) for count in (25, 25, 24, 25)]
    a, b, c, d = (f"{line.rpartition(' ')[0]} changed" for line in lines)
    cases = [
        ("\n".join(lines), None),
        (f"head\n{a}\n{b}\n{c}\n{d}\nfoot", "head\nfoot"),
        (f"{b}\n\n{a}", ""),
        (f"{c}\n{b}", None),
        (f"{d}\nbetween\n{a}", None),
    ]
    result = deduplicate_substrings(
        make_documents(spark, [text for text, _ in cases]).coalesce(1)
    )
    expected = [
        (n, text if remaining is None else remaining)
        for n, (text, remaining) in enumerate(cases)
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_lsh_banding_meets_target_recall():
    banding = LshBanding.tuned(0.8, 0.99)
    assert (
        banding.collision_chance(0.8) >= 0.99 and banding.collision_chance(0.2) < 0.02
    )
    hashes = mix64(np.arange(400_000)).reshape(-1, 100)
    offsets = 90 * np.arange(len(hashes) + 1)
    left_keys, right_keys = (
        banding.keys(subset.ravel(), offsets)
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() == pytest.approx(
        banding.collision_chance(0.8), abs=0.005
    )


def test_preserves_line_breaks_and_edge_case_rows(spark):
    rng = Random(8)
    passage = make_prose(rng, 60)
    long_text = make_prose(rng, 150_000)
    cases = [
        (1, f"{passage}\n{passage}", None),
        (1, f"again {passage}", None),
        (2, f"é\n{passage}\nb", "é\nb"),
        (2, f"é\n{passage}\nb", "é\nb"),
        (3, f"{long_text[:300]} {passage}\nd", f"{long_text[:300]}\nd"),
        (4, f"{passage}\n\ne", "e"),
        (5, f"f\n{passage}", "f"),
        (6, passage, ""),
        (None, passage, None),
        (7, long_text[1000:], None),
        (8, f"g\n{long_text[1000:]}\nh", "g\nh"),
        *((9, text, None) for text in EDGE_CASE_TEXTS),
        *((10, text, None) for text in EDGE_CASE_TEXTS),
    ]
    ids, texts, _ = zip(*cases)
    extra_cols = "id", "hashes", "Holder", "rest"
    docs = make_documents(spark, texts, ids).withColumns(
        dict.fromkeys([*extra_cols, "n_removed_words"], F.lit(0))
    )
    expected = [
        (n, text if remaining is None else remaining, 0, 0, 0, 0)
        for n, text, remaining in cases
    ]
    assert_same_rows(
        deduplicate_substrings(docs).select("doc_id", "text", *extra_cols), expected
    )


def test_handles_empty_input(spark):
    assert deduplicate_substrings(make_documents(spark, [])).isEmpty()


def test_sample_corpus_deduplication_matches_brute_force(spark, small_site):
    texts = [row[1] for row in sorted(read_table_rows(small_site, "documents"))]
    check(queries.texts_without_repeats(spark, small_site), texts)
