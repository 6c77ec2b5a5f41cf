"""Frequent itemset mining.

``mine_frequent_itemsets`` follows the partition algorithm of Savasere, Omiecinski and Navathe
(1995). A globally frequent itemset is locally frequent in at least one shard of the baskets, so
each shard is mined independently, and itemsets found in only some shards are recounted across all
of them. The result is exact, and no task holds more than one shard. Shards are capped at
``SHARD_ITEMS`` unless that would make their local support threshold too low to be meaningful; see
``MIN_SHARD_COUNT``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood import limits
from basketwood.operators.joins import lookup_join
from basketwood.operators.patterns.bitmaps import (
    ITEMS_TYPE,
    ItemsetCounter,
    mine,
    prepend_key_columns,
)
from basketwood.operators.patterns.counting import (
    count_itemsets,
    counts_schema,
    count_items,
    keep_items,
    merge_duplicate_baskets,
)
from basketwood.sources.tables import create_local_df
from basketwood.storage.scratch import materialize

# Shards stay large enough for their local support count threshold to be at least this. Below it,
# too many itemsets are locally frequent by chance; at 1, every subset of every basket would be.
MIN_SHARD_COUNT = 20

# Shards are not split below this fraction of the maximum size just to increase parallelism.
_MIN_SHARD_FRACTION = 1 / 20

# Duplicates of a basket are spread across shards above this fraction of the local threshold.
_MAX_PIECE_FRACTION = 1 / 8

_ITEMSETS_PER_BATCH = 50_000
_PLAN_COLUMNS = ("baskets", "min_count", "shards")


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum relative support and absolute basket count. A frequent itemset must meet both."""

    support: float = 0.0
    count: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.support <= 1 or self.count < 1:
            raise ValueError("support must be from 0 to 1, and count at least 1")

    def of(self, baskets: int) -> int:
        """Return the minimum support count for the given number of baskets."""
        return max(self.count, math.ceil(self.support * baskets))

    def column(self, baskets: Column) -> Column:
        """Return the minimum support count for a column of basket counts, as in ``of``."""
        return F.greatest(F.lit(self.count), F.ceil(float(self.support) * baskets))


def mine_frequent_itemsets(
    baskets: DataFrame,
    threshold: SupportThreshold,
    by: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Return every frequent itemset as ``items``, ``freq`` and the number of ``baskets`` mined.

    With ``by``, whose columns must not be null, each group is mined against its own threshold.
    A small group fits in one shard and takes a single pass; a large one is spread over many.
    """
    if not by:
        baskets = drop_rare_items(baskets, threshold)
    return mine_distinct(
        materialize(merge_duplicate_baskets(baskets, by)), threshold, by, max_size
    )


def mine_distinct(
    distinct_baskets: DataFrame,
    threshold: SupportThreshold,
    by: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Like ``mine_frequent_itemsets``, for materialized ``merge_duplicate_baskets`` output."""
    sum_exprs = (F.sum("copies"), F.sum(F.size("items")))
    total_baskets, total_items = (
        total or 0 for total in distinct_baskets.agg(*sum_exprs).first()
    )
    shard_items = _choose_shard_size(distinct_baskets, total_items)
    build_plan = partial(_plan_shards, threshold, shard_items, max_size)
    global_plan = build_plan(F.lit(total_baskets), F.lit(total_items))
    if by:
        planned_df = lookup_join(
            distinct_baskets,
            distinct_baskets.groupBy(*by).agg(*build_plan(*sum_exprs)),
            by,
        )
    else:
        planned_df = distinct_baskets.select("*", *global_plan)

    keys = [*by, *_PLAN_COLUMNS]
    output_cols = [*by, "items", "freq", "baskets"]
    sharded_df = _assign_shards(planned_df, keys)
    candidates = _mine_shards(sharded_df, keys, max_size)
    if total_items <= shard_items:
        # No group spans multiple shards, so every count is final.
        return candidates.select(output_cols)

    candidates = materialize(
        candidates.groupBy(*keys, "items").agg(
            F.sum("freq").alias("freq"), F.count("*").alias("seen")
        )
    )
    # At a threshold of one, a shard that doesn't report an itemset doesn't contain it.
    is_complete = (F.col("seen") == F.col("shards")) | (F.col("min_count") == 1)
    complete_counts = candidates.filter(is_complete)
    partial_counts = candidates.filter(~is_complete)
    if by:
        recounted_df = _recount(sharded_df, partial_counts, keys)
    else:
        recounted_df = count_itemsets(distinct_baskets, partial_counts).select(
            "*", *global_plan
        )
    confirmed_df = recounted_df.filter(F.col("freq") >= F.col("min_count"))
    return complete_counts.select(output_cols).union(confirmed_df.select(output_cols))


def drop_rare_items(
    baskets: DataFrame, threshold: SupportThreshold, by: Sequence[str] = ()
) -> DataFrame:
    """Remove items that are infrequent in every group, so that more baskets can be deduplicated.

    This is only an optimization. With ``by``, it pays off for a few large groups, such as weeks.
    """
    spark = baskets.sparkSession
    counts = count_items(baskets, by, with_total=True)
    if by:
        frequent_df = frequent_items(materialize(counts), threshold, by)
        return keep_items(baskets, frequent_df.select("item").distinct())
    # The total row sorts first, so one job fetches it and usually all the frequent items too.
    inline_limit = limits.INLINE_ITEMS.of(spark)
    top_counts = counts.orderBy(F.desc("freq"), "item").take(inline_limit + 2)
    min_count = threshold.of(top_counts[0].freq if top_counts else 0)
    if len(top_counts) < inline_limit + 2 or top_counts[-1].freq < min_count:
        counts = create_local_df(spark, top_counts, "item string, freq bigint")
    return keep_items(
        baskets, counts.filter(F.isnotnull("item") & (F.col("freq") >= min_count))
    )


def frequent_items(
    counts: DataFrame, threshold: SupportThreshold, by: Sequence[str]
) -> DataFrame:
    """Return the frequent items, with their group's total number of ``baskets``.

    ``counts`` is the materialized output of ``count_items``, including the total rows.
    """
    totals = counts.filter(F.isnull("item")).select(*by, F.col("freq").alias("baskets"))
    items = lookup_join(counts.filter(F.isnotnull("item")), totals, by)
    return items.filter(F.col("freq") >= threshold.column(F.col("baskets")))


def _choose_shard_size(distinct_baskets: DataFrame, size: int) -> int:
    """Choose a shard size that uses every core and still fits in a task's memory."""
    spark = distinct_baskets.sparkSession
    max_shard_items = limits.SHARD_ITEMS.of(spark)
    items_per_core = size / spark.sparkContext.defaultParallelism
    return math.ceil(
        min(max_shard_items, max(items_per_core, max_shard_items * _MIN_SHARD_FRACTION))
    )


def _plan_shards(
    threshold: SupportThreshold,
    shard_items: int,
    max_size: int | None,
    baskets: Column,
    size: Column,
) -> list[Column]:
    """Return the ``_PLAN_COLUMNS`` for a group, given its basket and item occurrence counts."""
    min_count = threshold.column(baskets)
    num_shards = F.ceil(size / shard_items)
    # Pairs avoid the combinatorial explosion of larger itemsets, so need no minimum shard size.
    if max_size not in (1, 2):
        num_shards = F.least(num_shards, F.floor(min_count / MIN_SHARD_COUNT))
    values = (baskets, min_count, F.greatest(num_shards, F.lit(1)))
    return [
        value.cast("long").alias(name) for name, value in zip(_PLAN_COLUMNS, values)
    ]


def _assign_shards(planned_df: DataFrame, keys: list[str]) -> DataFrame:
    """Assign the distinct baskets to shards by content hash, so that reruns are deterministic.

    The duplicates of a common basket are split evenly across consecutive shards. In a single
    shard, they would make all of its subsets locally frequent, even if none is globally frequent.
    """
    copies, num_shards, piece_index, num_pieces = map(
        F.col, ("copies", "shards", "piece", "pieces")
    )
    max_piece_copies = F.ceil(F.col("min_count") / num_shards * _MAX_PIECE_FRACTION)
    sized_df = planned_df.withColumn(
        "pieces", F.least(num_shards, F.ceil(copies / max_piece_copies))
    )
    return sized_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_pieces - 1))
    ).select(
        *keys,
        ((F.pmod(F.xxhash64("items"), num_shards) + piece_index) % num_shards).alias(
            "shard"
        ),
        "items",
        F.expr("(copies + piece) div pieces").alias("copies"),
    )


def _mine_shards(
    sharded_df: DataFrame, keys: list[str], max_size: int | None
) -> DataFrame:
    """Return each shard's locally frequent itemsets, scaling its group's threshold to its size."""

    def mine_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group = dict(zip(keys, key))
        baskets = pa.Table.from_batches(batches)
        basket_count = int(baskets["copies"].to_numpy().sum())
        local_min_count = -(
            -group["min_count"].as_py() * basket_count // group["baskets"].as_py()
        )
        itemsets = mine(baskets, local_min_count, max_size)
        while chunk := list(islice(itemsets, _ITEMSETS_PER_BATCH)):
            items, freq = zip(*chunk)
            counts = pa.table(
                {
                    "items": pa.array(items, ITEMS_TYPE),
                    "freq": pa.array(freq, pa.int64()),
                }
            )
            yield from prepend_key_columns(counts, group).to_batches()

    local_itemsets = sharded_df.groupBy(*keys, "shard").applyInArrow(
        mine_shard, counts_schema(sharded_df, keys)
    )
    return local_itemsets.withColumn("items", F.sort_array("items"))


def _recount(sharded_df: DataFrame, itemsets: DataFrame, keys: list[str]) -> DataFrame:
    """Count each group's candidate itemsets across all of its shards."""
    num_partitions = sharded_df.sparkSession.sparkContext.defaultParallelism
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    shard_candidates = itemsets.repartition(num_partitions, "items").select(
        *keys, shard_ids, "items"
    )

    def count_shard(
        key: tuple[pa.Scalar, ...], baskets: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        if len(baskets) and len(candidates):
            counts = ItemsetCounter(candidates["items"].combine_chunks()).count(baskets)
        else:
            counts = pa.table(
                {"items": pa.array([], ITEMS_TYPE), "freq": pa.array([], pa.int64())}
            )
        return prepend_key_columns(counts, dict(zip(keys, key)))

    multi_shard_df = sharded_df.filter(F.col("shards") > 1)
    return (
        multi_shard_df.groupBy(*keys, "shard")
        .cogroup(shard_candidates.groupBy(*keys, "shard"))
        .applyInArrow(count_shard, counts_schema(sharded_df, keys))
        .groupBy(*keys, "items")
        .agg(F.sum("freq").alias("freq"))
    )


def estimate_frequent_itemsets(
    baskets: DataFrame,
    support: float,
    absolute_error: float = 0.002,
    relative_error: float = 0.05,
    failure_probability: float = 1e-9,
    seed: int = 42,
) -> DataFrame:
    """Estimate the frequent itemsets, as ``items`` and ``support``, from a random sample.

    By Bernstein's inequality, the probability that an estimate's error exceeds ``absolute_error``
    plus ``relative_error`` times the true support is below ``failure_probability``. The sample
    size depends only on these parameters, so the cost beyond scanning doesn't grow with the input.
    Every row must be one basket.
    """
    variance_term = 1 / (2 * absolute_error * relative_error)
    sample_size = math.log(2 / failure_probability) * (
        variance_term + 2 / (3 * absolute_error)
    )
    fraction = min(1.0, sample_size / max(1, baskets.count()))
    sample = materialize(baskets.sample(fraction=fraction, seed=seed))
    itemsets = mine_frequent_itemsets(sample, SupportThreshold(support))
    return itemsets.select("items", (F.col("freq") / F.col("baskets")).alias("support"))


def run_fp_growth(
    baskets: DataFrame,
    support: float,
    min_confidence: float,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return itemsets and rules from Spark's built-in FP-growth, which needs no Python workers.

    Each task builds an FP-tree of all the baskets that contain its items, which stays small
    only while few items are frequent. Every row must be one basket.
    """
    pruned_baskets = materialize(
        drop_rare_items(baskets.select("items"), SupportThreshold(support))
    )
    fp_growth = FPGrowth(minSupport=support, minConfidence=min_confidence)
    model = (fp_growth.setNumPartitions(partitions) if partitions else fp_growth).fit(
        pruned_baskets
    )
    rules = model.associationRules.withColumns(
        {"antecedent": F.sort_array("antecedent"), "consequent": F.col("consequent")[0]}
    )
    return model.freqItemsets.withColumn("items", F.sort_array("items")), rules
