"""Tree depth tuning with k-fold cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwood.concurrency import run_concurrently
from basketwood.functions.columns import collection_literal
from basketwood.operators.trees.routing import apply_named_trees
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.training import fit_tree
from basketwood.operators.trees.tree import ROOT
from basketwood.sources.tables import create_local_df
from basketwood.storage.scratch import materialize


def cross_validate_depths(
    examples: DataFrame,
    width: int,
    classes: int,
    depths: Sequence[int],
    num_folds: int,
    settings: TreeSettings = TreeSettings(),
) -> tuple[int, DataFrame]:
    """Cross-validate each depth on materialized examples with a zero-based ``fold`` column.

    Returns the smallest depth with the fewest misclassifications, and metrics per depth and fold.
    Truncating a greedy tree gives the same result as fitting a shallower one, so each fold needs
    only one fit for all depths. All trees are evaluated in a single pass.
    """
    spark = examples.sparkSession
    fit_settings = replace(settings, max_depth=max(depths))
    fit_tasks = [
        partial(
            fit_tree,
            examples.filter(F.col("fold") != fold),
            width,
            classes,
            fit_settings,
        )
        for fold in range(num_folds)
    ]
    trees, trials = [], []
    for fold, tree in enumerate(run_concurrently(spark, fit_tasks)):
        for depth in depths:
            cutoff_ids = {
                node_id for node_id, level in tree.levels.items() if level == depth
            }
            trees.append(tree.cut_at(cutoff_ids, name=f"{depth}/{fold}"))
            trials.append((depth, fold, sum(tree.nodes[ROOT].class_counts)))

    test_df = examples.withColumn(
        "max_depth", F.explode(collection_literal(depths, "array<int>"))
    )
    test_df = test_df.withColumn("model_name", F.concat_ws("/", "max_depth", "fold"))
    counts = (
        apply_named_trees(test_df, trees)
        .groupBy("max_depth", "fold")
        .agg(
            F.count("*").alias("test_rows"),
            F.count_if(F.col("label") != F.col("predicted")).alias("wrong"),
        )
    )
    metrics = materialize(
        create_local_df(spark, trials, "max_depth int, fold int, train_rows bigint")
        .join(counts, ["max_depth", "fold"], "left")
        .fillna(0)
        .withColumn("test_error", F.try_divide("wrong", "test_rows"))
    )
    errors_by_depth = metrics.groupBy("max_depth").agg(F.sum("wrong").alias("wrong"))
    return errors_by_depth.orderBy("wrong", "max_depth").first().max_depth, metrics
