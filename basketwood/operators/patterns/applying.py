"""Evaluate association rules against baskets and generate item recommendations."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.functions.columns import with_columns_evaluated_once
from basketwood.operators.joins import Lookup
from basketwood.operators.patterns.counting import (
    count_itemsets,
    explode_items,
    count_items,
    merge_duplicate_baskets,
    with_rarest_item,
)
from basketwood.storage.scratch import materialize


def evaluate_rules(
    rules: DataFrame, baskets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate stored rules on another set of baskets, grouped by the non-null ``by`` columns.

    Returns ``antecedent_baskets``, the number of baskets containing the antecedent, and
    ``confidence``, the fraction of those that also contain the consequent. Rules whose antecedent
    matches no basket are omitted.
    """
    full_itemset = F.sort_array(F.array_append("antecedent", F.col("consequent")))
    rule_items = rules.select("antecedent", "consequent", full_itemset.alias("items"))
    itemsets = rule_items.select(
        F.explode(F.array("antecedent", "items")).alias("items")
    )
    counts = materialize(count_itemsets(baskets, materialize(itemsets.distinct()), by))
    antecedents = counts.withColumnsRenamed(
        {"items": "antecedent", "freq": "antecedent_baskets"}
    )
    confidence = F.coalesce("freq", F.lit(0)) / F.col("antecedent_baskets")
    return (
        rule_items.join(antecedents, "antecedent")
        .join(counts, [*by, "items"], "left")
        .select(
            "antecedent",
            "consequent",
            *by,
            "antecedent_baskets",
            confidence.alias("confidence"),
        )
    )


def recommend(
    baskets: DataFrame, key: str, rules: DataFrame, item_freqs: DataFrame
) -> DataFrame:
    """Recommend each ``item`` that is the consequent of a matching rule and not yet in the basket.

    ``key`` must uniquely identify a basket. Returns the maximum ``confidence`` and the number of
    ``fired_rules`` for each basket and item.
    """
    return (
        _join_matching_rules(baskets.select(key, "items"), key, rules, item_freqs)
        .filter(~F.array_contains("items", F.col("item")))
        .groupBy(key, "item")
        .agg(F.max("confidence").alias("confidence"), F.count("*").alias("fired_rules"))
    )


def backtest(baskets: DataFrame, rules: DataFrame, item_freqs: DataFrame) -> DataFrame:
    """Run a leave-one-out evaluation of the rules, holding out each item of each basket in turn.

    For each ``item``, counts all ``trials``, those with any recommendation (``answered``), those
    that recommend it (``hits``) and those that rank it first (``first_hits``). Ranking is by
    confidence, with ties broken in code point order. Rules are matched once per full basket rather
    than once per held-out item.
    """
    deduped = merge_duplicate_baskets(baskets).withColumn(
        "basket", F.monotonically_increasing_id()
    )
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    deduped = materialize(deduped).repartition(num_partitions, "basket")
    item, held_out = F.col("item"), F.col("hidden")
    # A rule whose consequent is already in the basket fires only when that item is held out.
    holdout_items = F.when(F.array_contains("items", item), F.array(item)).otherwise(
        F.array_except("items", "antecedent")
    )
    matches = _join_matching_rules(deduped, "basket", rules, item_freqs)
    fired_rules = matches.withColumn("hidden", F.explode(holdout_items))

    def max_confidence(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("confidence")).otherwise(-1.0))

    score = max_confidence(item == held_out)
    outcomes = fired_rules.groupBy("basket", "copies", "hidden").agg(
        F.lit(True).alias("answered"),
        (score >= 0).alias("hits"),
        (
            (score > max_confidence(item < held_out))
            & (score >= max_confidence(item > held_out))
        ).alias("first_hits"),
    )
    sums = (
        F.sum(F.col(name).cast("int") * F.col("copies"))
        for name in outcomes.columns[3:]
    )
    metrics = outcomes.groupBy("hidden").agg(*sums).toDF("item", *outcomes.columns[3:])
    return (
        count_items(deduped)
        .toDF("item", "trials")
        .join(metrics, "item", "left")
        .fillna(0)
    )


def _join_matching_rules(
    baskets: DataFrame, key: str, rules: DataFrame, item_freqs: DataFrame
) -> DataFrame:
    """Join each basket to the stored rules whose antecedent it contains.

    The consequent is returned as ``item``. The join key is the antecedent's rarest item according
    to ``item_freqs``, and a bitmask prefilter discards most candidates before the exact check.
    """
    antecedents = rules.select(F.col("antecedent").alias("items"))
    join_keys = with_rarest_item(antecedents, item_freqs).select(
        F.col("items").alias("antecedent"), F.col("item").alias("anchor")
    )
    keyed_rules = rules.join(join_keys, "antecedent").select(
        "anchor",
        "antecedent",
        _itemset_bitmask("antecedent").alias("needed"),
        F.col("consequent").alias("item"),
        "confidence",
    )
    with_bitmask = with_columns_evaluated_once(
        baskets, signature=_itemset_bitmask("items")
    )
    bitmask_matches = F.col("signature").bitwiseAND(F.col("needed")) == F.col("needed")
    # One predicate per position keeps the join in whole-stage codegen, which a lambda would not.
    max_antecedent_size = rules.agg(F.max(F.size("antecedent"))).first()[0] or 0
    membership_checks = [
        F.coalesce(F.array_contains("items", F.get("antecedent", i)), F.lit(True))
        for i in range(max_antecedent_size)
    ]
    lookup = Lookup.of(keyed_rules)
    exploded = with_bitmask.withColumn("anchor", explode_items())
    if lookup.is_small:
        candidates = lookup.join(exploded, ["anchor"])
    else:
        # Shuffle only the basket key and bitmask per item; the full basket is shuffled once.
        basket_keys = exploded.select(key, "signature", "anchor")
        candidates = lookup.join(basket_keys, ["anchor"]).join(baskets, key)
    return candidates.filter(reduce(operator.and_, membership_checks, bitmask_matches))


def _itemset_bitmask(items_col: str) -> Column:
    """Hash items into a 64-bit mask. Every bit set for a subset is also set for its superset."""
    return F.expr(
        f"aggregate({items_col}, 0L, (bits, item) -> bits | shiftleft(1L, hash(item) & 63))"
    )
