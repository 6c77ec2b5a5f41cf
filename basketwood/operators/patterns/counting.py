"""Compute support counts for given itemsets."""

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from basketwood import limits
from basketwood.operators.joins import fits_broadcast, lookup_join
from basketwood.operators.patterns.bitmaps import ItemsetCounter
from basketwood.operators.patterns.buckets import (
    ItemRanking,
    iter_blocks,
    count_bucket,
    serialize_block,
    deserialize_blocks,
)
from basketwood.sources.tables import create_local_df
from basketwood.storage.scratch import materialize, materialize_parquet

_BUCKETS_PER_CORE = 4

# Number of sub-buckets per bucket. The split happens within a task, so it needs no shuffle.
_SPLITS_PER_BUCKET = 64


def basket_weight(baskets: DataFrame) -> Column:
    """Return the number of baskets each row represents: ``copies`` if present, otherwise 1."""
    copies = F.col("copies") if "copies" in baskets.columns else F.lit(1)
    return copies.cast("long").alias("copies")


def count_baskets(baskets: DataFrame) -> int:
    """Count the baskets, including empty ones."""
    return baskets.agg(F.sum(basket_weight(baskets))).first()[0] or 0


def merge_duplicate_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate baskets, summing their weights into ``copies``."""
    grouped = baskets.groupBy(*by, F.sort_array("items").alias("items"))
    return grouped.agg(F.sum(basket_weight(baskets)).alias("copies"))


def explode_items() -> Column:
    """Explode ``items`` into one row per item."""
    # With a bare column, Spark would infer a size filter and re-split each line to evaluate it.
    return F.explode(F.reverse("items"))


def count_items(
    baskets: DataFrame, by: Sequence[str] = (), with_total: bool = False
) -> DataFrame:
    """Count the baskets containing each ``item`` as ``freq``, grouped by the ``by`` columns.

    ``with_total`` appends a null item to every basket to get the basket total in the same pass.
    """
    item_or_null = F.explode(F.array_append("items", F.lit(None).cast("string")))
    item = item_or_null if with_total else explode_items()
    exploded = baskets.select(*by, item.alias("item"), basket_weight(baskets))
    return exploded.groupBy(*by, "item").agg(F.sum("copies").alias("freq"))


def keep_items(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Filter each basket to the given distinct ``item`` values, keeping baskets that end up empty.

    Small item lists are inlined in the query plan. Larger ones use an explode, join and regroup.
    """
    max_inline = limits.INLINE_ITEMS.of(baskets.sparkSession)
    allowed = [item for (item,) in items.select("item").take(max_inline + 1)]
    if len(allowed) <= max_inline:
        return baskets.withColumn(
            "items", F.filter("items", lambda item: item.isin(allowed))
        )
    with_ids = materialize_parquet(
        baskets.withColumn("_basket", F.monotonically_increasing_id())
    )
    group_cols = with_ids.drop("items").columns
    exploded = with_ids.select(*group_cols, F.explode_outer("items").alias("item"))
    joined = lookup_join(
        exploded, items.select("item", F.col("item").alias("kept")), ["item"], "left"
    )
    return (
        joined.groupBy(group_cols)
        .agg(F.collect_list("kept").alias("items"))
        .select(baskets.columns)
    )


def generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate Apriori candidates: itemsets whose immediate subsets are all in ``itemsets``.

    The input must be distinct and stored.
    """
    items = F.col("items")
    split = itemsets.select(
        F.slice(items, 1, F.size(items) - 1), F.element_at(items, -1)
    )
    candidates = (
        split.toDF("start", "last")
        .join(split.toDF("start", "next"), "start")
        .filter(F.col("last") < F.col("next"))
        .select(F.concat("start", F.array("last", "next")).alias("items"))
    )
    subsets = F.explode(F.transform(items, lambda item: F.array_remove(items, item)))
    known_subsets = itemsets.select(items.alias("subset"))
    subset_counts = (
        candidates.withColumn("subset", subsets)
        .join(known_subsets, "subset")
        .groupBy("items")
        .count()
    )
    return subset_counts.filter(F.col("count") == F.size(items)).select("items")


def with_rarest_item(itemsets: DataFrame, item_freqs: DataFrame) -> DataFrame:
    """Return each distinct ``items`` value with its rarest ``item`` according to ``item_freqs``.

    Any basket containing the itemset must contain this item, so it is the most selective
    single-item join key that still finds every match.
    """
    exploded = itemsets.select("items", F.explode("items").alias("item"))
    sort_key = F.struct(F.coalesce("freq", F.lit(0)).alias("freq"), "item")
    return (
        lookup_join(exploded, item_freqs, ["item"], "left")
        .groupBy("items")
        .agg(F.min(sort_key).alias("rarest"))
        .select("items", "rarest.item")
    )


def counts_schema(baskets: DataFrame, by: Sequence[str]) -> StructType:
    """Return the schema of itemset counts grouped by the ``by`` columns."""
    key_fields = [StructField(name, baskets.schema[name].dataType) for name in by]
    return (
        StructType(key_fields).add("items", ArrayType(StringType())).add("freq", "long")
    )


def count_itemsets(
    baskets: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the baskets containing each itemset, grouped by the ``by`` columns.

    The itemsets must be distinct, and stored or materialized. Itemsets with a zero count are
    omitted. ``by`` is intended for low-cardinality columns, such as month. If the itemsets are
    small enough to broadcast, counting is done map-side; otherwise both inputs are shuffled on
    each itemset's rarest item.
    """
    by = list(by)
    candidates = itemsets.select("items")
    baskets = baskets.select(*by, "items", basket_weight(baskets))
    count_fn = _count_map_side if fits_broadcast(candidates) else _count_by_rarest_item
    return (
        count_fn(baskets, candidates, by)
        .groupBy(*by, "items")
        .agg(F.sum("freq").alias("freq"))
    )


def _count_map_side(baskets: DataFrame, wanted: DataFrame, by: list[str]) -> DataFrame:
    spark = baskets.sparkSession
    schema = counts_schema(baskets, by)
    itemsets = wanted.toArrow()["items"].combine_chunks()
    if not len(itemsets):
        return create_local_df(spark, [], schema)
    broadcast_itemsets = spark.sparkContext.broadcast(itemsets)
    items_per_block = limits.SHARD_ITEMS.of(spark)

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ItemsetCounter(broadcast_itemsets.value)
        for block in iter_blocks(batches, items_per_block):
            yield from counter.count_by(block, by).to_batches()

    return baskets.mapInArrow(count_blocks, schema)


def _count_by_rarest_item(
    baskets: DataFrame, wanted: DataFrame, by: list[str]
) -> DataFrame:
    """Count itemsets by co-partitioning them with baskets, bucketed by rarest item.

    Each partition (cell) pairs one shard of a bucket's baskets with one slice of its itemsets. A
    basket is sent to each of its buckets once, pruned to the items relevant there. A cell keeps its
    itemsets in memory and streams its baskets, so itemset replication doesn't grow with the number
    of baskets.
    """
    spark = baskets.sparkSession
    schema = counts_schema(baskets, by)
    items_per_cell = limits.SHARD_ITEMS.of(spark)
    wanted = wanted.filter(F.size("items") > 0)
    items = wanted.select(F.explode("items").alias("item"))
    # Size buckets to about half capacity so that few of them need a second slice.
    min_buckets = math.ceil(2 * items.count() / items_per_cell)
    num_buckets = max(
        min_buckets, _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    ranking, freqs = _rank_items(baskets, items.distinct())
    if not len(freqs):
        return create_local_df(spark, [], schema)
    # Broadcast variables pickle classes by reference, so send only the fields as a plain tuple.
    broadcast_ranking = spark.sparkContext.broadcast(tuple(ranking))

    def get_ranking() -> ItemRanking:
        return ItemRanking(*broadcast_ranking.value)

    @F.arrow_udf("long")
    def assign_bucket(itemsets: pa.Array) -> pa.Array:
        return pa.array(get_ranking().buckets_of(itemsets, num_buckets))

    bucketed_itemsets = wanted.withColumn("bucket", assign_bucket("items"))
    bucket_sizes = dict(
        bucketed_itemsets.groupBy("bucket").agg(F.sum(F.size("items"))).collect()
    )
    bucket_loads = np.bincount(np.arange(len(freqs)) % num_buckets, freqs, num_buckets)
    active_buckets = sorted(bucket_sizes)
    layout = []
    num_cells = 0
    for bucket in active_buckets:
        num_shards = max(1, round(bucket_loads[bucket] / bucket_loads.mean()))
        num_slices = math.ceil(bucket_sizes[bucket] / items_per_cell)
        layout.append((bucket, num_cells, num_shards, num_slices))
        num_cells += num_shards * num_slices
    grid = F.broadcast(
        create_local_df(spark, layout, "bucket long, first int, shards int, slices int")
    )

    def bucket_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, items_per_cell):
            for bucket, bucket_rows in get_ranking().deal(
                block, num_buckets, active_buckets
            ):
                yield pa.record_batch(
                    {"bucket": [bucket], "block": [serialize_block(bucket_rows)]}
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        itemsets = []
        for batch in batches:
            itemsets.append(batch["items"].drop_null())
            if batch["items"].null_count:
                blobs = (
                    blob
                    for record_batch in chain([batch], batches)
                    for blob in record_batch["block"]
                )
                blocks = iter_blocks(
                    deserialize_blocks(blob for blob in blobs if blob.is_valid),
                    items_per_cell,
                )
                num_sub_buckets = num_buckets * _SPLITS_PER_BUCKET
                return count_bucket(
                    pa.concat_arrays(itemsets),
                    blocks,
                    by,
                    get_ranking(),
                    num_sub_buckets,
                )
        return iter(())

    basket_blocks = baskets.mapInArrow(bucket_baskets, "bucket long, block binary")
    partitioned = _partition_by_cell(
        bucketed_itemsets.join(grid, "bucket"),
        basket_blocks.join(grid, "bucket"),
        num_cells,
    )
    return partitioned.mapInArrow(count_partition, schema)


def _rank_items(baskets: DataFrame, items: DataFrame) -> tuple[ItemRanking, np.ndarray]:
    """Rank the distinct items that occur in the baskets; also return the top items' counts."""
    max_ranked = limits.RANKED_ITEMS.of(baskets.sparkSession)
    # Spark would push a semi join below the aggregation and shuffle every item occurrence.
    counts = count_items(baskets.drop("copies")).join(items, "item")
    top_items = counts.orderBy(F.desc("freq"), "item").limit(max_ranked + 1).toArrow()
    ranking = ItemRanking(
        top_items["item"].combine_chunks()[:max_ranked], len(top_items) <= max_ranked
    )
    return ranking, top_items["freq"].to_numpy()


def _partition_by_cell(
    itemsets: DataFrame, baskets: DataFrame, num_cells: int
) -> DataFrame:
    """Repartition to one partition per cell, sorting ``items`` rows before ``block`` rows."""

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    itemsets = itemsets.withColumn("shard", explode_range("shards"))
    itemsets = itemsets.withColumn("slice", F.pmod(F.hash("items"), "slices"))
    # Derive the shard from the input partition ID so it is deterministic across task retries.
    baskets = baskets.withColumn("shard", F.spark_partition_id() % F.col("shards"))
    baskets = baskets.withColumn("slice", explode_range("slices"))
    cell = (F.col("first") + F.col("shard") * F.col("slices") + F.col("slice")).alias(
        "cell"
    )
    combined = itemsets.unionByName(baskets, allowMissingColumns=True).select(
        cell, "items", "block"
    )
    return combined.repartitionById(num_cells, "cell").sortWithinPartitions(
        F.isnull("items")
    )
