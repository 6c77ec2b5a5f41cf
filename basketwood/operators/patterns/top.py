"""Top-k frequent itemset mining, without a support threshold."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwood.functions.items import format_itemset
from basketwood.operators.patterns.counting import (
    count_itemsets,
    generate_candidate_itemsets,
    count_items,
    keep_items,
    merge_duplicate_baskets,
)
from basketwood.sources.tables import create_local_df
from basketwood.storage.scratch import materialize

# The search expands through these numbers of most frequent items, and is seeded with every
# combination of the top few. These values only affect how many passes it takes.
_LEADING_ITEMS = (100, 2_000)
_FULLY_COMBINED_ITEMS = 10


def mine_top_itemsets(baskets: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` itemsets of two or more items as ``place, items, freq``.

    Itemsets are ranked by descending frequency, then ascending size, then their formatted text.
    Every subset of an itemset ranks before it, so only extensions of the current top k need
    counting. That keeps the search small even when long baskets produce a huge number of ties.

    The top k among the most frequent items set the minimum frequency for the next, wider search.
    An item that is less frequent than the k-th itemset can't affect the result.
    """
    if places < 1:
        raise ValueError("places must be at least 1")
    counts = materialize(count_items(baskets))
    min_freq = 1
    sorted_counts = counts.orderBy(F.desc("freq"), "item")
    seed_items = sorted(row.item for row in sorted_counts.take(_FULLY_COMBINED_ITEMS))
    seed_candidates = [
        (items,)
        for size in range(3, 1 + len(seed_items))
        for items in combinations(seed_items, size)
    ]
    seed_candidates = create_local_df(
        baskets.sparkSession, seed_candidates, "items array<string>"
    )
    for item_limit in (*_LEADING_ITEMS, None):
        items = sorted_counts.limit(item_limit) if item_limit else counts
        pruned_baskets = keep_items(baskets, items.filter(F.col("freq") >= min_freq))
        top_itemsets = _search_top_itemsets(
            materialize(merge_duplicate_baskets(pruned_baskets)),
            seed_candidates,
            places,
        )
        num_found, lowest_freq = top_itemsets.agg(F.count("*"), F.min("freq")).first()
        min_freq = lowest_freq if num_found == places else 1
        if (
            item_limit
            and counts.filter(F.col("freq") >= min_freq).count() <= item_limit
        ):
            break
    rank = F.row_number().over(
        Window.partitionBy(F.isnull("items")).orderBy(*_ranking_order())
    )
    return top_itemsets.select(rank.alias("place"), "items", "freq")


def _search_top_itemsets(
    distinct_baskets: DataFrame, seed_candidates: DataFrame, places: int
) -> DataFrame:
    """Count all pairs and seed candidates, then extend the top k until no new candidates remain."""
    top_itemsets = _count_pairs(distinct_baskets)
    candidates = visited = seed_candidates
    while True:
        counts = top_itemsets.union(count_itemsets(distinct_baskets, candidates))
        top_itemsets = materialize(counts.orderBy(*_ranking_order()).limit(places))
        candidates = materialize(
            generate_candidate_itemsets(top_itemsets).join(
                visited, "items", "left_anti"
            )
        )
        if candidates.isEmpty():
            return top_itemsets
        visited = visited.union(candidates)


def _count_pairs(distinct_baskets: DataFrame) -> DataFrame:
    """Count the item pairs in deduplicated baskets. Map-side aggregation prevents key skew."""
    remaining_items = F.slice(
        "items", F.col("at") + 2, F.size("items") - F.col("at") - 1
    )
    exploded_df = distinct_baskets.select(
        "*", F.posexplode("items").alias("at", "first")
    )
    pairs = exploded_df.select(
        "copies", "first", F.explode(remaining_items).alias("second")
    )
    counts = pairs.groupBy("first", "second").agg(F.sum("copies").alias("freq"))
    return counts.select(F.array("first", "second").alias("items"), "freq")


def _ranking_order() -> list[Column]:
    return [F.desc("freq"), F.size("items"), format_itemset("items")]
