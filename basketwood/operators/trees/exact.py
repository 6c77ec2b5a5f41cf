"""Exact Gini splits, computed with aggregations and running totals.

``pyspark.ml`` derives its bins from a sample, so its trees can change with the partitioning. Here
every distinct value is a candidate threshold and the counts are integers, so the result depends
only on the data. The cost is a shuffle of the distinct values for each level of the tree.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from basketwood.functions.columns import named
from basketwood.functions.numbers import as_number
from basketwood.operators.encoding.cells import unpivot_cells, column_name
from basketwood.operators.totals import with_running_totals
from basketwood.operators.trees.routing import apply_tree
from basketwood.operators.trees.tree import ROOT, Node, Tree

# Gains within this tolerance are tied, and a node is split only if its best gain exceeds it.
GAIN_TOLERANCE = 1e-12


def _sum_counts(counts: Sequence[Column]) -> Column:
    return reduce(operator.add, counts)


def _weighted_gini(counts: Sequence[Column]) -> Column:
    """Return the Gini impurity multiplied by the row count, or 0 if there are no rows."""
    sum_of_squares = _sum_counts([F.pow(count, 2) for count in counts])
    return F.coalesce(
        _sum_counts(counts) - F.try_divide(sum_of_squares, _sum_counts(counts)),
        F.lit(0.0),
    )


def _compute_impurities(left_count_cols: Sequence[str]) -> tuple[Column, Column]:
    """Return the impurity before and after a split, from running totals per class."""
    left = [F.col(name) for name in left_count_cols]
    parent = [F.col(f"{name}_total") for name in left_count_cols]
    right = [total - left_count for total, left_count in zip(parent, left)]
    return _weighted_gini(parent) / _sum_counts(parent), (
        _weighted_gini(left) + _weighted_gini(right)
    ) / _sum_counts(parent)


def screen_features(
    df: DataFrame,
    features: Sequence[str],
    categorical_features: Sequence[str],
    is_positive: Column,
    null_category: str,
) -> DataFrame:
    """Return each feature's ``distinct_values`` and the impurity before and after its best split.

    A numeric feature may split at any threshold, with non-numeric values treated as 0. A
    categorical feature may split into any two subsets. With two classes, the best split is a
    threshold on the categories ordered by positive rate (Breiman et al., 1984), so one sort
    handles both feature types.
    """
    is_categorical = F.col("column_index").isin(
        [features.index(name) for name in categorical_features]
    )
    category = F.when(
        is_categorical, F.coalesce("cell", F.lit(null_category))
    ).otherwise("")
    numeric_value = F.coalesce(
        F.when(~is_categorical, as_number(F.col("cell"))), F.lit(0.0)
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    histogram = (
        unpivot_cells(df, features, is_positive.alias("is_positive"))
        .groupBy(
            "column_index", category.alias("category"), numeric_value.alias("number")
        )
        .agg(
            F.count_if("is_positive").alias("positives"),
            F.count_if(~F.col("is_positive")).alias("negatives"),
        )
    )
    sort_key = F.when(is_categorical, positives / (positives + negatives)).otherwise(
        F.col("number")
    )
    measures = {"left_positives": positives, "left_negatives": negatives}
    candidate_splits = with_running_totals(
        histogram.withColumn("place", sort_key),
        ["column_index"],
        ["place", "category"],
        measures,
    )
    impurity_before, impurity_after = _compute_impurities(list(measures))
    feature_stats = candidate_splits.groupBy("column_index").agg(
        F.count("*").alias("distinct_values"),
        F.min(impurity_before).alias("impurity_before"),
        F.min(impurity_after).alias("impurity_after"),
    )
    return feature_stats.select(
        column_name(features), *map(named, feature_stats.columns[1:])
    )


def grow_exact_tree(
    examples: DataFrame, classes: int, max_depth: int = 5, name: str = "tree"
) -> Tree:
    """Grow a greedy Gini tree from materialized examples with continuous ``features``.

    Thresholds are observed feature values. Ties are broken by the lowest feature index, then the
    lowest threshold. The children of node n are 2n+1 and 2n+2.
    """
    class_count_exprs = [
        F.count_if(F.col("label") == code).alias(f"n{code}") for code in range(classes)
    ]
    nodes = {ROOT: Node.leaf(ROOT, list(examples.agg(*class_count_exprs).first()))}
    frontier = [nodes[ROOT]]
    for _ in range(max_depth):
        impure_nodes = [
            node for node in frontier if max(node.class_counts) < sum(node.class_counts)
        ]
        if not impure_nodes:
            break
        routed_df = apply_tree(examples, Tree(name, nodes.values()))
        histogram = (
            routed_df.filter(F.col("leaf").isin([node.node for node in impure_nodes]))
            .select("leaf", "label", F.posexplode("features").alias("feature", "value"))
            .groupBy("leaf", "feature", "value")
            .agg(*class_count_exprs)
        )
        frontier = []
        max_node_rows = max(sum(node.class_counts) for node in impure_nodes)
        for node_id, feature, threshold, *left_counts in _find_best_splits(
            histogram, classes, max_node_rows
        ):
            right_counts = [
                total - left_count
                for total, left_count in zip(nodes[node_id].class_counts, left_counts)
            ]
            left = Node.leaf(2 * node_id + 1, left_counts)
            right = Node.leaf(2 * node_id + 2, right_counts)
            nodes[node_id] = nodes[node_id]._replace(
                left_node=left.node,
                right_node=right.node,
                feature=feature,
                threshold=threshold,
            )
            nodes |= {left.node: left, right.node: right}
            frontier += [left, right]
    return Tree(name, nodes.values())


def _find_best_splits(
    histogram: DataFrame, classes: int, max_node_rows: int
) -> list[Row]:
    """Return at most one row per leaf: its best feature, threshold and left-child class counts."""
    measures = {f"left{code}": F.col(f"n{code}") for code in range(classes)}
    candidate_splits = with_running_totals(
        histogram, ["leaf", "feature"], ["value"], measures, max_node_rows
    )
    impurity_before, impurity_after = _compute_impurities(list(measures))
    gain, best_gain = F.col("gain"), F.col("best")
    is_tied_for_best = (gain >= best_gain - GAIN_TOLERANCE) & (gain > 0)

    # Drop suboptimal splits within each slice first, so that few rows are shuffled per leaf. A
    # split is also dropped if a lower threshold has at least the same gain.
    slice_window = Window.partitionBy("leaf", "feature", "slice").orderBy("value")
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    local_best_splits = (
        candidate_splits.withColumn("gain", impurity_before - impurity_after)
        .withColumns(
            {
                "best": F.max(gain).over(full_window),
                "best_lower": F.max(gain).over(preceding_window),
            }
        )
        .filter(is_tied_for_best & (gain > F.coalesce("best_lower", F.lit(0.0))))
    )
    return (
        local_best_splits.withColumn(
            "best", F.max(gain).over(Window.partitionBy("leaf"))
        )
        .filter(is_tied_for_best & (best_gain > GAIN_TOLERANCE))
        .groupBy("leaf")
        .agg(F.min(F.struct("feature", "value", *measures)).alias("split"))
        .select("leaf", "split.*")
        .collect()
    )
