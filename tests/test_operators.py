"""Test the generic operators against brute-force results on small- and large-input code paths."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lectern.operators import as_of, families, joins, overlap
from lectern.operators.ordered import (
    MAP_SIDE_LIMIT,
    first_rows,
    with_row_number,
    with_window_columns,
)
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def _make_keyed_rows():
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["", None, "cold"]
    values = [None] * 8 + [-3, 5]
    return [
        (rng.choice(keys), ts, rng.choice(values)) for ts in rng.sample(range(1000), 90)
    ]


def test_window_columns_match_brute_force(spark, any_size):
    rows = _make_keyed_rows()
    expected = []
    for key, ts, value in rows:
        non_null_rows = sorted(
            (other_ts, v) for k, other_ts, v in rows if k == key and v is not None
        )
        before = [v for other_ts, v in non_null_rows if other_ts < ts]
        after = [v for other_ts, v in non_null_rows if other_ts > ts]
        running_total = sum(before) + (value or 0)
        expected.append(
            (key, ts, value, running_total, ([None] + before)[-1], (after + [None])[0])
        )
    windowed_df = with_window_columns(
        spark.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        totals={"total": "coalesce(value, 0)"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    assert_same_rows(windowed_df, expected)


@pytest.mark.parametrize("limit", [0, 3, MAP_SIDE_LIMIT + 1])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_first_rows(spark, as_if_large, keys, limit):
    groups = defaultdict(list)
    for row in sorted(_make_keyed_rows(), key=lambda row: -row[1]):
        groups[row[0] if keys else None].append(row)
    ranked = [
        (*row, pos) for group in groups.values() for pos, row in enumerate(group, 1)
    ]
    df = spark.createDataFrame(_make_keyed_rows(), "key string, at int, value int")
    expected = [row for row in ranked if limit == 0 or row[-1] <= limit]
    assert_same_rows(first_rows(df, keys, [F.desc("at")], limit), expected)


def test_row_number_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    ranked_df = with_row_number(
        spark.range(400).selectExpr("'same' AS key", "1 AS at"), ["key"], ["at"]
    )
    rows = ranked_df.select("pos", F.spark_partition_id()).collect()
    assert sorted(pos for pos, _ in rows) == list(range(1, 401))
    assert len({partition_id for _, partition_id in rows}) > 1


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = first_rows(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 3
    )
    assert "Partial" in get_executed_plan(top_df)


def test_join_aggregate_splits_skewed_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(20_000).selectExpr("if(id % 10 = 0, id, 1) AS key", "id")
    joined_df = joins.join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined_df)


def test_join_many_to_many_and_repeat_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    left = [(key, ts) for key, ts, _ in _make_keyed_rows()]
    right = [("hot", 1), ("hot", 1), ("hot", 4), ("", 9), (None, 2), ("other", 5)]
    counts_df = spark.createDataFrame(right, "key string, n int")
    joined_df = joins.join_many_to_many(
        spark.createDataFrame(left, "key string, at int"), counts_df, ["key"]
    )
    expected = [
        (k, ts, n) for k, ts in left for key, n in right if k == key and k is not None
    ]
    assert_same_rows(joined_df, expected)
    assert_same_rows(
        joins.repeat_rows(counts_df, "n"), [row for row in right for _ in range(row[1])]
    )


@pytest.mark.parametrize("task_rows", ["40", "1000"])
def test_join_bounded_output_matches_inner_join(spark, configure, task_rows):
    configure({"spark.lectern.taskRows": task_rows})
    left = [(key, ts % 30) for key, ts, _ in _make_keyed_rows()]
    right = [("hot", 1), ("hot", 1), ("hot", 4), ("", 9), (None, 2), ("other", 5)]
    left_df = spark.createDataFrame(left, "key string, at int")
    right_df = spark.createDataFrame(right, "key string, n int")
    expected = [
        (k, ts, n) for k, ts in left for key, n in right if k == key and k is not None
    ]
    assert_same_rows(
        joins.join_bounded_output(left_df, right_df, ["key"], matches=2), expected
    )
    assert joins.join_bounded_output(left_df.limit(0), right_df, ["key"]).isEmpty()


def test_null_join_keys_are_spread_across_partitions_and_unmatched(
    spark, configure, as_if_large
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    child_df = spark.range(100).selectExpr("id", "if(id = 0, '7', NULL) AS key")
    parent_df = spark.range(100).selectExpr("string(id) AS key", "id AS parent")
    joined_df = joins.join_nullable_key(child_df, parent_df, "key", spread="id")
    assert_same_rows(
        joined_df, [(0, "7", 7), *((n, None, None) for n in range(1, 100))]
    )
    assert (
        len(
            {row[-1] for row in joined_df.select("*", F.spark_partition_id()).collect()}
        )
        == 4
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.lectern.broadcastBytes": "999",
        }
    )
    for size, join_strategy in ((10, "BroadcastHashJoin"), (100, "SortMergeJoin")):
        assert join_strategy in get_executed_plan(
            spark.range(500).join(joins.materialize_lookup(spark.range(size)), "id")
        )


def test_row_number_does_not_rematerialize_stored_table(spark, tmp_path, scratch_sizes):
    spark.range(5).write.parquet(str(tmp_path / "table"))
    even_df = spark.read.parquet(str(tmp_path / "table")).filter("id % 2 = 0")
    assert_same_rows(with_row_number(even_df, [], ["id"]), [(0, 1), (2, 2), (4, 3)])
    assert scratch_sizes == []


@pytest.mark.parametrize("limit", [MAP_SIDE_LIMIT, MAP_SIDE_LIMIT + 1])
def test_as_of_top_limit_bounds_intermediate_rows(spark, scratch_sizes, limit):
    probes = spark.range(100).selectExpr(
        "1 AS key", "id AS seq", f"{limit} AS row_limit"
    )
    versions = spark.range(20_000).selectExpr(
        "1 AS key", "id", "0L AS from_seq", "999L AS to_seq"
    )
    top_df = as_of.as_of_top(probes, versions, ["key"], ["id"])
    assert_same_rows(
        top_df.groupBy(F.expr("pos = id + 1")).count(), [(True, 100 * limit)]
    )
    assert max(scratch_sizes) <= 1.1 * 100 * limit


@pytest.mark.parametrize("short_limit", [MAP_SIDE_LIMIT, 2])
def test_as_of_top(spark, any_size, monkeypatch, short_limit):
    monkeypatch.setattr(as_of, "MAP_SIDE_LIMIT", short_limit)
    monkeypatch.setattr(as_of, "FAN_OUT", 3)
    rng = random.Random(7)
    keys = ["hot"] * 20 + ["cold", None]

    def sample_interval():
        return sorted(rng.sample(range(100), 2))

    probes = [
        (rng.choice(keys), seq, rng.choice([0, 1, 1, 2, 4]), *sample_interval())
        for seq in range(100)
    ]
    versions = [
        (rng.choice(keys), n, rng.randrange(9), rng.randrange(100), *sample_interval())
        for n in range(300)
    ]
    expected = []
    for key, seq, limit, low, high in probes:
        valid_versions = [
            v for v in versions if key and v[0] == key and v[4] <= seq < v[5]
        ]
        ranked = sorted(
            (-score, item)
            for _, item, score, ts, _, _ in valid_versions
            if low <= ts <= high
        )
        expected += [
            (seq, pos, item) for pos, (_, item) in enumerate(ranked[: limit or None], 1)
        ]
    top_df = as_of.as_of_top(
        spark.createDataFrame(
            probes,
            "key string, seq long, row_limit int, range_start int, range_end int",
        ),
        spark.createDataFrame(
            versions,
            "key string, item int, score int, at int, from_seq long, to_seq long",
        ),
        ["key"],
        ["-score", "item"],
        within="at",
    )
    assert_same_rows(top_df.select("seq", "pos", "item"), expected)


@pytest.mark.parametrize(
    ("min_shared", "jaccard", "light"),
    [(3, True, 10), (2, False, 10), (1, True, 1), (3, False, 45), (3, True, 100)],
)
def test_top_overlaps_are_exact(
    spark, monkeypatch, configure, min_shared, jaccard, light
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(overlap, "LIGHT_MEMBER_OWNERS", light)
    monkeypatch.setattr(families, "BLOCK_FAMILIES", 12)
    rng = random.Random(min_shared)
    member_probabilities = {
        f"m{n}": prob for n, prob in enumerate([0.95, 0.9, 0.7, 0.4, 0.3] + [0.06] * 40)
    }
    sets = {
        f"s{n}": {m for m, prob in member_probabilities.items() if rng.random() < prob}
        for n in range(60)
    }
    excluded = {
        (a, b) for a in sets for b in sets if not jaccard and rng.random() < 0.3
    }
    expected = []
    for owner, members in sets.items():
        candidates = []
        for other in sets.keys() - {owner}:
            overlap_size = len(members & sets[other])
            if overlap_size >= min_shared and (owner, other) not in excluded:
                score = (
                    overlap_size / len(members | sets[other])
                    if jaccard
                    else overlap_size
                )
                candidates.append((-score, other, overlap_size))
        top_matches = enumerate(sorted(candidates)[:3], 1)
        expected += [
            (owner, other, overlap_size, -score, pos)
            for pos, (score, other, overlap_size) in top_matches
        ]
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    overlaps_df = overlap.top_overlaps(
        spark.createDataFrame(rows, "owner string, member string"),
        min_shared,
        3,
        jaccard,
        (
            spark.createDataFrame(sorted(excluded), "owner string, other string")
            if excluded
            else None
        ),
    )
    assert_same_rows(overlaps_df, expected)


@pytest.mark.parametrize("count", [800, 1600])
def test_related_families_output_is_bounded_under_dense_overlap(spark, count):
    rng = random.Random(1)
    sets = [sorted(rng.sample(range(16), rng.randint(5, 11))) for _ in range(count)]
    rows = [
        (n, members, len(members), str(n), len(members), 6)
        for n, members in enumerate(sets)
    ]
    columns = ["family", "members", "size", "name", "largest", "wants"]
    assert (
        families.related_families(spark.createDataFrame(rows, columns), 3).count()
        < 25 * count
    )
