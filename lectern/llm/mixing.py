"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. For a source with mixture share ``w``, block ``j``
(zero-based) is released in slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. No block is scheduled
early or late, so in every prefix of the mixture each source deviates from its share by less than
one block.

With integer weights, the schedule repeats with a period equal to the sum of the weights. One
period is computed, and each block's slot is derived from it arithmetically. Exact quotas do not
repeat: a single period covers the whole mixture and is computed in chunks by parallel tasks.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import accumulate, chain, islice, pairwise
from typing import ClassVar

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.batches import quoted, unique_column_name
from lectern.operators.joins import broadcast_if_small, materialize_lookup
from lectern.operators.ordered import with_window_columns
from lectern.session import configure_worker_pythonpath
from lectern.sources.scratch import materialize, materialize_with_metrics

# Maximum slots held in memory: a ``MixtureRecipe`` period, or one batch of a longer period.
MAX_PERIOD = 200_000
# Budget for counters checkpointed at chunk boundaries. Chunks grow to stay within it.
MAX_COUNTERS = 2_000_000


@dataclass(frozen=True)
class MixtureRecipe:
    """A mixture of ``periods`` periods, each containing ``weights[source]`` blocks per source.

    A block holds ``block_size`` documents. ``None`` denotes the null source, and all unlisted
    sources share the weight ``others``. An exhausted source is repeated for up to ``max_epochs``
    epochs in total, after which its slots are left empty.
    """

    weights: Mapping[str | None, int]
    periods: int = 1
    block_size: int = 8
    max_epochs: int = 4
    others: int = 0

    def __post_init__(self) -> None:
        counts = self.periods, self.block_size, self.max_epochs, self.others + 1
        if not all(
            isinstance(n, int) and n > 0 for n in (*counts, *self.weights.values())
        ):
            raise ValueError("weights and counts must be positive integers")
        if self.period > MAX_PERIOD:
            raise ValueError(f"the weights must add up to at most {MAX_PERIOD}")

    @property
    def period(self) -> int:
        return sum(self.weights.values()) + self.others


@dataclass(frozen=True)
class MixtureQuotas:
    """A single-period recipe with no limit on the period length or number of ``sources``.

    Each source in ``table (name, weight)`` contributes ``weight`` blocks, totalling ``period``.
    """

    table: DataFrame
    sources: int
    period: int
    block_size: int
    max_epochs: int
    periods: ClassVar[int] = 1
    others: ClassVar[int] = 0


def recipe_for_shares(
    shares: Mapping[str | None, float],
    documents: int,
    *,
    block_size: int = 8,
    max_epochs: int = 4,
) -> MixtureRecipe:
    """Build a recipe for about ``documents`` documents in the given proportions.

    Shares need not sum to 1. Each is rounded to whole blocks per period, with a minimum of one.
    """
    if not shares or not all(0 < share < math.inf for share in shares.values()):
        raise ValueError("weights must be positive and finite")
    num_blocks = math.ceil(documents / block_size)
    periods = _required_periods(num_blocks)
    scale = num_blocks / periods / sum(shares.values())
    weights = {source: max(round(share * scale), 1) for source, share in shares.items()}
    return MixtureRecipe(weights, periods, block_size, max_epochs)


def temperature_recipe(
    docs: DataFrame,
    *,
    exponent: float = 0.5,
    block_size: int = 8,
    max_epochs: int = 4,
    source_col: str = "source",
) -> MixtureQuotas:
    """Balance sources by temperature sampling, with weights proportional to ``size ** exponent``.

    The mixture is roughly the size of the corpus, minus what small sources cannot supply within
    ``max_epochs`` epochs. Every source gets its full quota, rounded up to whole blocks, regardless
    of corpus size. Quotas are stored in an intermediate table to support any number of sources.
    """
    if not all(isinstance(n, int) and n > 0 for n in (block_size, max_epochs)):
        raise ValueError("weights and counts must be positive integers")
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).count()
    sizes, totals = materialize_with_metrics(
        sizes, documents="sum(count)", mass=f"sum(pow(count, {exponent}D))"
    )
    target_count = (
        F.pow("count", exponent) * F.lit(totals["documents"]) / F.lit(totals["mass"])
    )
    quota = F.least(
        F.greatest(F.round(target_count), F.lit(1)), max_epochs * F.col("count")
    )
    quotas = sizes.select(
        F.expr("source AS name"), F.ceil(quota / block_size).alias("weight")
    )
    table, metrics = materialize_with_metrics(
        quotas, sources="count(*)", blocks="coalesce(sum(weight), 0)"
    )
    return MixtureQuotas(
        table, metrics["sources"], metrics["blocks"], block_size, max_epochs
    )


def build_schedule(
    docs: DataFrame,
    recipe: MixtureRecipe | MixtureQuotas,
    *,
    seed: int = 0,
    key: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per use of a document in the mixture, plus one row per unused document.

    Adds the source's ``target_share``, the ``epoch``, the ``block`` with its ``release``,
    ``deadline`` and ``slot``, and the ``position`` that orders the mixture. All but
    ``target_share`` are null if the document exceeds its source's share or the source has no
    weight. Every row counts as a document, including duplicates and rows with null keys. With
    unique keys, the result depends only on the keys, sources and ``seed``; rows with duplicate
    keys are ordered arbitrarily. Empty input returns an empty DataFrame.
    """
    scheduled = _build_packed_schedule(docs, recipe, seed, key, source_col)
    added_cols = scheduled.drop("row").columns
    return scheduled.select(
        *(F.col("row")[c].alias(c) for c in docs.drop(*added_cols).columns), *added_cols
    )


def build_mixture(
    docs: DataFrame,
    recipe: MixtureRecipe | MixtureQuotas,
    *,
    seed: int = 0,
    key: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows that ``build_schedule`` selects, unchanged and sorted by position."""
    scheduled = _build_packed_schedule(docs, recipe, seed, key, source_col)
    return scheduled.filter("position IS NOT NULL").orderBy("position").select("row.*")


def read_with_row_numbers(
    table: DataFrame, name: str = "mixture_position"
) -> DataFrame:
    """Add zero-based row numbers to a Parquet table in write order.

    Spark reads files in arbitrary order. This recovers a saved mixture's order from file names
    and row counts, without shuffling the rows. Input that is not file-backed is materialized first.
    """
    try:
        metadata = table.metadataColumn("_metadata")
    except AnalysisException:
        return read_with_row_numbers(materialize(table), name)
    row_indexes = table.select(
        metadata["file_path"].alias("path"), metadata["row_index"].alias("place")
    )
    sizes = row_indexes.groupBy("path").agg(F.expr("max(place) + 1 AS size"))
    ends = with_window_columns(
        sizes, [], [F.length("path"), "path"], totals={"reached": "size"}
    )
    starts = materialize_lookup(
        ends.selectExpr("xxhash64(path) AS file", "reached - size AS start")
    )

    data_cols = [quoted(column) for column in table.drop(name).columns]
    file_col, index_col, start_col = (
        unique_column_name(table, base) for base in ("file", "place", "start")
    )
    with_metadata = table.select(
        *data_cols,
        F.xxhash64(metadata["file_path"]).alias(file_col),
        metadata["row_index"].alias(index_col),
    )
    position = F.col(start_col) + F.col(index_col)
    return with_metadata.join(starts.toDF(file_col, start_col), file_col).select(
        *data_cols, position.alias(name)
    )


def assign_period_slots(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period, by earliest deadline and then by source order."""
    lanes = [0, *accumulate(weights)]
    turns = list(
        _iter_slot_turns(
            weights, [1] * len(weights), [0] * len(weights), range(lanes[-1])
        )
    )
    slots = sorted(range(len(turns)), key=turns.__getitem__)
    return [slots[start:end] for start, end in pairwise(lanes)]


def _iter_slot_turns(
    weights: Sequence[int],
    members: Sequence[int],
    block_counts: list[int],
    slots: range,
) -> Iterator[int]:
    """Yield the turn (a block's ID within the period) assigned to each of ``slots``.

    Group ``i`` has ``members[i]`` sources of equal weight. They share release times and deadlines,
    so they are scheduled round-robin. ``block_counts`` holds the number of blocks already
    scheduled per group and is updated in place.
    """
    *lanes, period = 0, *accumulate(
        weight * size for weight, size in zip(weights, members)
    )

    def get_next_release(group: int) -> tuple[int, int]:
        return block_counts[group] // members[group] * period // weights[group], group

    pending = sorted(map(get_next_release, range(len(weights))))
    ready = []
    for slot in slots:
        while pending and pending[0][0] <= slot:
            group = heappop(pending)[1]
            block = block_counts[group] // members[group]
            heappush(ready, (-(-(block + 1) * period // weights[group]), group))
        group = heappop(ready)[1]
        block, member = divmod(block_counts[group], members[group])
        block_counts[group] += 1
        heappush(pending, get_next_release(group))
        yield lanes[group] + member * weights[group] + block


def _required_periods(blocks: int) -> int:
    """Return a period count that leaves half of ``MAX_PERIOD`` free for rounding weights up."""
    return 1 + 2 * blocks // MAX_PERIOD


def _build_packed_schedule(
    docs: DataFrame,
    recipe: MixtureRecipe | MixtureQuotas,
    seed: int,
    key: str,
    source_col: str,
) -> DataFrame:
    """Build the schedule with the input columns packed into a ``row`` struct."""
    rows = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"),
        F.col(source_col).cast("string").alias("source"),
        F.xxhash64(F.lit(seed), key).alias("lot"),
    )
    build_tables = (
        _build_quota_tables
        if isinstance(recipe, MixtureQuotas)
        else _build_period_tables
    )
    lanes, turns = build_tables(docs.sparkSession, recipe)
    weighted = _salt_duplicate_keys(rows).join(lanes, F.expr("source <=> name"), "left")
    weighted = weighted.fillna({"lane": recipe.period - recipe.others})
    ranked = _with_shuffle_rank(
        weighted.fillna({"weight": recipe.others}) if recipe.others else weighted
    )

    block_size = recipe.block_size
    period = max(recipe.period, 1)
    required_epochs = (
        f"ceil((weight * {recipe.periods * block_size}L - rank) / documents)"
    )
    num_epochs = f"least(coalesce({required_epochs}, 0), {recipe.max_epochs})"
    epochs = f"if({num_epochs} > 0, sequence(0, {num_epochs} - 1), NULL)"
    exploded = ranked.withColumn("epoch", F.explode_outer(F.expr(epochs)))
    blocks = exploded.selectExpr(
        "*", "epoch * documents + rank AS index", f"index DIV {block_size} AS block"
    )
    # Give unused rows non-matching join keys to avoid skew: nulls would all shuffle to one task.
    scheduled = blocks.join(
        turns, F.expr("coalesce(lane + block % weight, -1 - rank) = turn"), "left"
    )
    return scheduled.selectExpr(
        "row",
        f"coalesce(weight, 0) / {period} AS target_share",
        "epoch",
        "block",
        f"block * {period} DIV weight AS release",
        f"((block + 1) * {period} + weight - 1) DIV weight AS deadline",
        f"block DIV weight * {period} + offset AS slot",
        f"slot * {block_size} + index % {block_size} AS position",
    )


def _build_period_tables(
    spark: SparkSession, recipe: MixtureRecipe
) -> tuple[DataFrame, DataFrame]:
    """Build lookups for listed sources (``name, weight, lane``) and slots (``turn, offset``).

    A ``turn`` identifies a block within the period. Each source has ``weight`` consecutive turns
    starting at its ``lane``. Turns for unlisted sources come last.
    """
    weights = list(recipe.weights.values())
    slots = assign_period_slots([*weights, recipe.others] if recipe.others else weights)
    lanes = {
        "name": pa.array(list(recipe.weights), pa.string()),
        "weight": pa.array(weights, pa.int64()),
        "lane": pa.array([0, *accumulate(weights)][:-1], pa.int64()),
    }
    turns = {
        "turn": pa.array(range(recipe.period), pa.int64()),
        "offset": pa.array(chain.from_iterable(slots), pa.int64()),
    }
    return tuple(
        F.broadcast(spark.createDataFrame(pa.table(table))) for table in (lanes, turns)
    )


def _build_quota_tables(
    spark: SparkSession, quotas: MixtureQuotas
) -> tuple[DataFrame, DataFrame]:
    """Build the same lookups as ``_build_period_tables`` for any number of sources and slots.

    Deadline ties are broken by name. If there are too many sources to track individually, they
    are grouped by weight, lowest first; ``n`` blocks have fewer than ``sqrt(2 * n)`` distinct
    weights.
    """
    sort_cols = ["name"] if quotas.sources <= MAX_PERIOD else ["weight", "name"]
    ends = with_window_columns(
        quotas.table,
        [],
        sort_cols,
        totals={"reached": "weight"},
        at_most=quotas.sources,
    )
    starts = ends.selectExpr("name", "weight", "reached - weight AS lane")
    lanes, metrics = materialize_with_metrics(
        starts, bytes="coalesce(sum(40 + coalesce(octet_length(name), 0)), 0)"
    )
    groups = lanes.groupBy(sort_cols[0]).agg(
        F.expr("array(min(weight), count(*)) AS group")
    )
    group_stats = [
        row.group for row in groups.orderBy(sort_cols[0]).select("group").collect()
    ]
    turns = _build_turn_table(
        spark, [weight for weight, _ in group_stats], [size for _, size in group_stats]
    )
    return broadcast_if_small(lanes, metrics["bytes"]), materialize_lookup(turns)


def _build_turn_table(
    spark: SparkSession, weights: list[int], members: list[int]
) -> DataFrame:
    """Return ``turn, offset`` for every slot in a period of any length.

    A first pass on the driver checkpoints only the per-group block counts at the start of each
    chunk of slots. Tasks then compute the chunks independently from those checkpoints.
    """
    period = sum(weight * size for weight, size in zip(weights, members))
    batch_size = MAX_PERIOD
    chunk_size = max(batch_size, period * len(weights) // MAX_COUNTERS)
    starts = range(0, max(period, 1), chunk_size)
    block_counts = [0] * len(weights)
    checkpoints = [block_counts.copy()]
    for start, end in pairwise(starts):
        deque(
            _iter_slot_turns(weights, members, block_counts, range(start, end)),
            maxlen=0,
        )
        checkpoints.append(block_counts.copy())

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            slots = range(starts[chunk_id], period)[:chunk_size]
            turns = _iter_slot_turns(
                weights, members, checkpoints[chunk_id].copy(), slots
            )
            for i in range(0, len(slots), batch_size):
                columns = islice(turns, batch_size), slots[i : i + batch_size]
                arrays = [pa.array(list(column), pa.int64()) for column in columns]
                yield pa.record_batch(arrays, ["turn", "offset"])

    configure_worker_pythonpath(spark)
    chunks = spark.range(len(starts), numPartitions=len(starts))
    return chunks.mapInArrow(schedule_chunks, "turn long, offset long")


def _salt_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Salt duplicate ``lot`` hashes so that a hot key is not ranked in a single task.

    Duplicates may be identical in every column, so the salt comes from their physical position.
    The salted rows are materialized so that task retries produce the same ranking.
    """
    key_counts = rows.groupBy("lot").count()
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("count > 1").select("lot"), bytes="24 * count(*)"
    )
    if not metrics["bytes"]:
        return rows
    duplicate_keys = broadcast_if_small(duplicate_keys, metrics["bytes"])
    salted_key = F.xxhash64("lot", F.monotonically_increasing_id())
    salted = materialize(
        rows.join(duplicate_keys, "lot", "left_semi").withColumn("lot", salted_key)
    )
    return rows.join(duplicate_keys, "lot", "left_anti").unionByName(salted)


def _with_shuffle_rank(rows: DataFrame) -> DataFrame:
    """Add each row's ``rank`` by ``lot`` within its ``lane``, and the lane size as ``documents``.

    The leading bits of the ``lot`` hash split each lane into evenly sized buckets. Each bucket is
    ranked independently, then offset by the row count of the preceding buckets.
    """
    bits = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    )
    bucketed = rows.withColumn("slice", F.shiftright("lot", 64 - bits))
    lane_window = Window.partitionBy("lane")
    offset = F.sum("count").over(lane_window.orderBy("slice")) - F.col("count")
    counts = bucketed.groupBy("lane", "slice").count()
    starts = counts.withColumns(
        {"before": offset, "documents": F.sum("count").over(lane_window)}
    )
    bucket_rank = F.row_number().over(
        Window.partitionBy("lane", "slice").orderBy("lot")
    )
    ranked = bucketed.withColumn("within", bucket_rank).join(
        materialize_lookup(starts), ["lane", "slice"]
    )
    return ranked.withColumn("rank", F.expr("before + within - 1"))
