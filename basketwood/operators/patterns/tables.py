"""Pattern mining on tabular data, treating each row as a basket of ``column=value`` items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.functions.columns import named
from basketwood.functions.items import row_to_items, format_row_items, get_item_prefix
from basketwood.operators.patterns.counting import (
    count_itemsets,
    merge_duplicate_baskets,
)
from basketwood.operators.patterns.mining import SupportThreshold, mine_distinct
from basketwood.operators.patterns.rules import (
    rules_from_itemsets,
    with_support_and_lift,
)
from basketwood.storage.scratch import materialize


def mine_class_rules(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: SupportThreshold,
    min_confidence: float,
) -> DataFrame:
    """Mine class association rules (feature values that imply a class) from the labelled rows.

    Returns the formatted ``antecedent``, the class in a column named after the label, and the
    rule's ``freq``, ``confidence`` and ``lift``.
    """
    columns = [*features, label]
    labelled_df = df.filter(named(label).isNotNull())
    baskets = materialize(
        merge_duplicate_baskets(
            labelled_df.select(row_to_items(columns).alias("items"))
        )
    )
    itemsets = materialize(mine_distinct(baskets, threshold))
    label_prefix = get_item_prefix(columns, label)
    rules = rules_from_itemsets(itemsets, min_confidence)
    rules = rules.filter(F.col("consequent").startswith(label_prefix))
    return with_support_and_lift(rules, itemsets).select(
        format_row_items("antecedent").alias("antecedent"),
        F.substr("consequent", F.lit(len(label_prefix) + 1)).alias(label),
        "freq",
        "confidence",
        "lift",
    )


def mine_error_patterns(
    df: DataFrame,
    features: Sequence[str],
    is_misclassified: Column,
    threshold: SupportThreshold,
) -> DataFrame:
    """Find each ``pattern`` of feature values that is frequent among the misclassified rows.

    Returns its misclassified (``wrong``) and total (``records``) row counts and its ``error_rate``.
    """
    baskets = df.select(
        is_misclassified.alias("is_wrong"), row_to_items(features).alias("items")
    )
    baskets = materialize(merge_duplicate_baskets(baskets, ["is_wrong"]))
    patterns = materialize(mine_distinct(baskets.filter("is_wrong"), threshold))
    error_count = F.sum(F.when(F.col("is_wrong"), F.col("freq")))
    record_count = F.sum("freq")
    return (
        count_itemsets(baskets, patterns, ["is_wrong"])
        .groupBy("items")
        .agg(
            error_count.alias("wrong"),
            record_count.alias("records"),
            (error_count / record_count).alias("error_rate"),
        )
        .select(
            format_row_items("items").alias("pattern"), "wrong", "records", "error_rate"
        )
    )
