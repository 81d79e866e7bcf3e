"""In every prefix of a mixture, each source is less than one block from its target share."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.llm import mixing, queries
from lectern.llm.mixing import (
    MixtureRecipe,
    build_mixture,
    assign_period_slots,
    build_schedule,
    temperature_recipe,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def reference_schedule(weights, num_slots):
    """Return each slot's source index using brute-force earliest-deadline-first scheduling."""
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    block_counts, order = [0] * len(weights), []
    for slot in range(num_slots):
        released = [
            n
            for n, share in enumerate(shares)
            if floor(block_counts[n] / share) <= slot
        ]
        order.append(
            min(released, key=lambda n: ceil((block_counts[n] + 1) / shares[n]))
        )
        block_counts[order[-1]] += 1
        assert all(
            abs(count - share * (slot + 1)) < 1
            for count, share in zip(block_counts, shares)
        )
    return order


def corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 4) | st.integers(1, 60), min_size=1, max_size=8))
def test_repeated_period_matches_reference_schedule(weights):
    by_slot = sorted(
        (slot, n)
        for n, slots in enumerate(assign_period_slots(weights))
        for slot in slots
    )
    assert 3 * [n for _, n in by_slot] == reference_schedule(weights, 3 * sum(weights))


def test_schedule_handles_downsampled_upsampled_and_unused_sources(spark, configure):
    sizes = {"web": 900, "books": 50, None: 100, "unlisted": 7}
    recipe = MixtureRecipe({"web": 7, "books": 3, None: 1}, periods=12, block_size=3)
    docs = corpus(spark, sizes).withColumns(
        {name: F.lit(0) for name in ("id", "rank", "slot")}
    )
    rows = build_schedule(docs, recipe).collect()
    scheduled = sorted(
        (row for row in rows if row.position is not None), key=lambda row: row.position
    )
    assert [row.position for row in scheduled] == list(range(11 * 12 * 3))
    order = [list(recipe.weights)[n] for n in reference_schedule([7, 3, 1], 11 * 12)]
    assert [row.source for row in scheduled] == [
        source for source in order for _ in range(3)
    ]
    assert all(row.release <= row.slot < row.deadline for row in scheduled)

    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert {row.doc_id for row in rows} == set(range(sum(sizes.values())))
    assert Counter(row.epoch for row in scheduled if row.source == "books") == {
        0: 50,
        1: 50,
        2: 8,
    }
    configure({"spark.sql.shuffle.partitions": "1"})
    assert_same_rows(build_schedule(docs.repartition(5), recipe), rows)


@pytest.mark.parametrize("max_period", [mixing.MAX_PERIOD, 300])
def test_temperature_sampling_rebalances_without_dropping_sources(
    spark, monkeypatch, max_period
):
    monkeypatch.setattr(mixing, "MAX_PERIOD", max_period)
    docs = corpus(spark, {"hot": 900, "small": 100, "tiny": 1})
    schedule = build_schedule(docs, temperature_recipe(docs, block_size=1)).dropna()
    assert dict(collect_rows(schedule.groupBy("source").count())) == pytest.approx(
        {"hot": 732, "small": 244, "tiny": 4}, rel=0.03
    )


def test_mixture_returns_documents_in_schedule_order(spark):
    docs = corpus(spark, {"a": 40, "b": 5}).withColumn("position", F.lit("mine"))
    recipe = MixtureRecipe({"a": 2}, others=1, periods=10, block_size=1)
    schedule = build_schedule(docs, recipe).dropna().orderBy("position")
    expected = collect_rows(schedule.selectExpr("doc_id", "source", "'mine'"))
    assert collect_rows(build_mixture(docs, recipe)) == expected
    assert "".join(source for _, source, _ in expected) == 10 * "aab"


def test_mixture_order_is_restored_from_parquet_without_shuffle(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    colliding_cols = "file", "place", "start", "path", "_metadata", "mixture_position"
    docs = corpus(spark, {"a": 200, "b": 100}).withColumns(
        dict.fromkeys(colliding_cols, F.lit("mine"))
    )
    recipe = MixtureRecipe({"a": 2, "b": 1}, periods=100, block_size=1)
    build_mixture(docs, recipe).write.option("maxRecordsPerFile", 20).parquet(
        str(tmp_path / "mixture")
    )
    numbered = mixing.read_with_row_numbers(
        spark.read.parquet(str(tmp_path / "mixture"))
    )
    assert numbered.columns == docs.columns
    expected = build_schedule(docs, recipe).select("doc_id", "position", "file")
    assert_same_rows(numbered.select("doc_id", "mixture_position", "file"), expected)
    assert "ShuffleQueryStage" not in get_executed_plan(numbered)


def test_row_numbering_supports_non_file_sources(spark):
    numbered = mixing.read_with_row_numbers(spark.range(0, 50, 1, 7), "position")
    assert_same_rows(numbered, [(n, n) for n in range(50)])


def test_converts_target_shares_to_integer_weights(spark):
    shares = {"web": 0.55, "books": 0.3, None: 0.15}
    docs = corpus(spark, {"web": 900, "books": 100, None: 100})
    mixture = build_mixture(docs, mixing.recipe_for_shares(shares, 400, block_size=4))
    assert dict(collect_rows(mixture.groupBy("source").count())) == {
        "web": 220,
        "books": 120,
        None: 60,
    }

    large_recipe = mixing.recipe_for_shares(shares | {"rare": 1e-9}, 10**11)
    assert (
        large_recipe.period * large_recipe.periods * large_recipe.block_size
        == pytest.approx(10**11, rel=1e-4)
    )
    actual_shares = {
        source: weight / large_recipe.period
        for source, weight in large_recipe.weights.items()
    }
    assert actual_shares == pytest.approx(shares | {"rare": 0}, abs=2e-5)


@pytest.mark.parametrize(
    "shares", [{}, {"a": 0}, {"a": float("nan")}, {"a": float("inf")}]
)
def test_rejects_invalid_shares(shares):
    with pytest.raises(ValueError, match="weights"):
        mixing.recipe_for_shares(shares, 100)


def test_handles_more_sources_than_period_slots(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PERIOD", 100)
    docs = corpus(spark, {"hot": 400} | dict.fromkeys(map(str, range(580)), 1))
    mixture = build_mixture(docs, temperature_recipe(docs, block_size=1, max_epochs=1))
    counts = dict(collect_rows(mixture.groupBy(F.expr("source = 'hot'")).count()))
    assert counts == pytest.approx({True: 33, False: 580}, abs=13)


@pytest.mark.parametrize("max_epochs", [1, 4])
def test_schedule_longer_than_max_period_preserves_all_blocks(
    spark, monkeypatch, max_epochs
):
    docs = corpus(
        spark, {"hot": 900, "small": 37, None: 22, "twin": 22, "tiny": 3, "one": 1}
    )

    def collect_schedule():
        return build_schedule(
            docs, temperature_recipe(docs, block_size=2, max_epochs=max_epochs)
        ).collect()

    def count_by_source(rows):
        return Counter(row.source for row in rows if row.position is not None)

    baseline = collect_schedule()
    monkeypatch.setattr(mixing, "MAX_PERIOD", 100)
    segmented = collect_schedule()
    assert count_by_source(segmented) == count_by_source(baseline)
    assert Counter(segmented) == Counter(baseline)


def test_long_tail_sources_are_scheduled_fully_and_proportionally(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(mixing, "MAX_PERIOD", 20)
    monkeypatch.setattr(mixing, "MAX_COUNTERS", 15)
    configure(
        {"spark.lectern.singleTaskRows": "8", "spark.lectern.broadcastBytes": "-1"}
    )
    tail_sizes = {f"site{n:02}": 1 + 2 * (n % 4) for n in range(30)}
    docs = corpus(spark, {"hot": 400} | tail_sizes)
    schedule = build_schedule(
        docs, temperature_recipe(docs, block_size=1, max_epochs=1)
    )
    scheduled = sorted(schedule.dropna().collect(), key=lambda row: row.position)
    sizes = 400, *tail_sizes.values()
    expected_counts = tail_sizes | {
        "hot": round(sum(sizes) * 400**0.5 / sum(size**0.5 for size in sizes))
    }
    assert Counter(row.source for row in scheduled) == expected_counts
    assert [row.position for row in scheduled] == list(range(len(scheduled)))
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    sources = sorted(
        expected_counts, key=lambda source: (expected_counts[source], source)
    )
    order = reference_schedule(
        [expected_counts[source] for source in sources], len(scheduled)
    )
    assert [row.source for row in scheduled] == [sources[n] for n in order]


def test_handles_null_keys_duplicate_keys_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, None), (1, ""), (1, "")] * 2, "doc_id long, source string"
    )
    schedule = build_schedule(
        docs, MixtureRecipe({"": 2, None: 1}, periods=2, block_size=1)
    )
    assert sorted(collect_rows(schedule, "position")) == [(n,) for n in range(6)]
    empty_df = docs.limit(0)
    assert build_mixture(empty_df, temperature_recipe(empty_df)).isEmpty()


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_rows_are_spread_across_schedule(spark, hot_key):
    rows = [(hot_key, "web")] * 300 + [(n, "web") for n in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    schedule = build_schedule(
        docs, MixtureRecipe({"web": 1}, periods=600, block_size=1)
    )
    scheduled = collect_rows(schedule, "position", "doc_id", "source")
    assert sorted(row[0] for row in scheduled) == list(range(600))
    assert Counter(row[1:] for row in scheduled) == Counter(rows)
    bucket_counts = Counter(
        position // 100 for position, key, _ in scheduled if key == hot_key
    )
    assert len(bucket_counts) == 6 and max(bucket_counts.values()) < 70


@pytest.mark.parametrize(
    "weights", [{"a": 0}, {"a": 0.5}, {"a": mixing.MAX_PERIOD, "b": 1}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixtureRecipe(weights)


def test_sample_corpus_schedule_tracks_target_shares(spark, medium_site):
    blocks = queries.mixture_schedule(spark, medium_site).select(
        "slot", "source", "target_share"
    )
    slots = sorted(collect_rows(blocks.dropna().distinct()))
    shares = {source: share for _, source, share in slots}
    block_counts = Counter()
    assert [slot for slot, _, _ in slots] == list(range(len(slots)))
    for slot, source, _ in slots:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )
