"""Association rules and condensed representations, derived from itemsets without the baskets.

Most of these functions scan their itemsets more than once, so pass a stored or materialized table.
The ``by`` columns identify groups, such as stores or mining runs, that are processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.operators.joins import lookup_join
from basketwood.operators.patterns.mining import SupportThreshold


def deduplicate_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort each itemset's items and deduplicate the itemsets, keeping the largest ``freq``."""
    grouped = itemsets.groupBy(*by, F.sort_array("items").alias("items"))
    return grouped.agg(F.max("freq").alias("freq"))


def generate_rule_candidates(itemsets: DataFrame) -> DataFrame:
    """Split each itemset of two or more items into every ``antecedent`` and ``consequent``."""
    exploded_df = itemsets.filter(F.size("items") > 1).withColumn(
        "consequent", F.explode("items")
    )
    antecedent = F.array_remove("items", F.col("consequent"))
    return exploded_df.withColumn("antecedent", antecedent).drop("items")


def score_candidates(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each candidate rule's ``confidence``, or null if its antecedent isn't in the table.

    The join can't be skewed: an antecedent occurs at most once per item.
    """
    antecedents = itemsets.select(
        *by, F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq")
    )
    scored = generate_rule_candidates(itemsets).join(
        antecedents, [*by, "antecedent"], "left"
    )
    confidence = F.col("freq") / F.col("antecedent_freq")
    return scored.withColumn("confidence", confidence).drop("antecedent_freq")


def filter_by_confidence(scored: DataFrame, min_confidence: float) -> DataFrame:
    """Keep the scored candidates that meet ``min_confidence``."""
    if not 0 <= min_confidence <= 1:
        raise ValueError("confidence must be from 0 to 1")
    return scored.filter(F.col("confidence") >= min_confidence)


def rules_from_itemsets(
    itemsets: DataFrame, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rules with a single-item consequent that meet ``min_confidence``."""
    return filter_by_confidence(score_candidates(itemsets, by), min_confidence)


def get_singleton_items(itemsets: DataFrame) -> DataFrame:
    """Return the ``item`` and ``freq`` of the itemsets with one item."""
    return itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), "freq"
    )


def with_support_and_lift(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add each rule's ``support`` and ``lift`` (confidence divided by consequent support)."""
    consequents = get_singleton_items(itemsets).toDF("consequent", "consequent_freq")
    metrics = {
        "support": F.col("freq") / F.col("baskets"),
        "lift": F.col("confidence") / (F.col("consequent_freq") / F.col("baskets")),
    }
    joined_df = lookup_join(rules, consequents, ["consequent"])
    return joined_df.withColumns(metrics).drop("consequent_freq")


def with_improvement(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return rules that meet ``min_confidence``, with their ``improvement`` over the best sub-rule.

    A sub-rule omits one item of the antecedent. With an empty antecedent, its confidence is the
    consequent's support. A rule without a positive improvement is redundant.
    """
    scored = score_candidates(itemsets)
    base_rates = itemsets.filter(F.size("items") == 1).select(
        F.slice("items", 1, 0), F.col("items")[0], F.col("freq") / F.col("baskets")
    )
    subrules = scored.select("antecedent", "consequent", "confidence").union(base_rates)
    antecedent_subsets = F.transform(
        "antecedent", lambda item: F.array_remove("antecedent", item)
    )
    return (
        filter_by_confidence(scored, min_confidence)
        .withColumn("simpler", F.explode(antecedent_subsets))
        .join(
            subrules.toDF("simpler", "consequent", "simpler_confidence"),
            ["simpler", "consequent"],
        )
        .groupBy("antecedent", "consequent", "freq", "confidence")
        .agg(
            F.min(F.col("confidence") - F.col("simpler_confidence")).alias(
                "improvement"
            )
        )
    )


def count_by_stage(
    itemsets: DataFrame,
    scored: DataFrame,
    min_confidence: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``itemsets``, ``candidates``, ``scored_rules`` and ``kept_rules``.

    ``scored`` is the result of ``score_candidates`` for the itemsets.
    """
    combined_df = itemsets.select(*by, F.lit(True).alias("is_itemset")).unionByName(
        scored.select(*by, F.lit(False).alias("is_itemset"), "confidence"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(*by).agg(
        F.count_if("is_itemset").alias("itemsets"),
        F.count_if(~F.col("is_itemset")).alias("candidates"),
        F.count("confidence").alias("scored_rules"),
        F.count_if(F.col("confidence") >= min_confidence).alias("kept_rules"),
    )


def sweep_thresholds(
    itemsets: DataFrame, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Count the ``itemsets`` and ``kept_rules`` for each ``support`` and ``confidence`` pair.

    A single mining run at the lowest support covers every pair, since a rule's confidence doesn't
    depend on the support threshold it was mined at.
    """
    rules = score_candidates(itemsets).select("freq", "baskets", "confidence")
    combined_df = itemsets.select("freq", "baskets").unionByName(
        rules, allowMissingColumns=True
    )

    def count_at_thresholds(support: float, confidence: float) -> Column:
        is_frequent = F.col("freq") >= SupportThreshold(support).column(
            F.col("baskets")
        )
        return F.struct(
            F.lit(support).alias("support"),
            F.lit(confidence).alias("confidence"),
            F.count_if(is_frequent & F.isnull("confidence")).alias("itemsets"),
            F.count_if(is_frequent & (F.col("confidence") >= confidence)).alias(
                "kept_rules"
            ),
        )

    count_exprs = [
        count_at_thresholds(support, confidence)
        for support in supports
        for confidence in confidences
    ]
    return combined_df.agg(F.array(*count_exprs).alias("settings")).select(
        F.inline("settings")
    )


def find_closed_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the frequent itemsets that have no superset of equal ``freq``, and flag ``is_maximal``.

    A maximal itemset has no frequent superset at all. Both properties depend only on immediate
    supersets, so each itemset's count is propagated to its immediate subsets in one aggregation.
    """
    supersets = generate_rule_candidates(itemsets).select(
        *by, F.col("antecedent").alias("items"), F.col("freq").alias("superset_freq")
    )
    combined_df = itemsets.select(*by, "items", "freq").unionByName(
        supersets, allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*by, "items")
        .agg(F.max("freq").alias("freq"), F.max("superset_freq").alias("superset_freq"))
        .filter(~F.col("freq").eqNullSafe(F.col("superset_freq")))
        .select(*by, "items", "freq", F.isnull("superset_freq").alias("is_maximal"))
    )
