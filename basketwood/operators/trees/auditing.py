"""Auditing the leaves and splits of a saved tree against current data.

The rows are scored once and aggregated to counts per leaf. Later steps scale only with the size
of the tree, because a node's counts are the sum of those of its descendant leaves.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwood.functions.columns import named
from basketwood.operators.totals import with_running_totals
from basketwood.operators.trees.evaluation import compute_error_rates
from basketwood.operators.trees.model import TreeModel, decode_predictions
from basketwood.operators.trees.routing import apply_tree
from basketwood.operators.trees.tree import ROOT, Tree
from basketwood.sources.tables import create_local_df

# Summed gains below this are floating-point noise.
_NEGLIGIBLE_GAIN = 1e-9


def score_labelled(model: TreeModel, df: DataFrame, *keep_cols: str) -> DataFrame:
    """Score the labelled rows, keeping the label as ``actual``."""
    label = named(model.encoder.label)
    return model.score(df.filter(label.isNotNull()), *keep_cols, label.alias("actual"))


def _with_class_codes(model: TreeModel, df: DataFrame) -> DataFrame:
    """Return each labelled row's ``leaf``, and its encoded ``label`` if known to the model."""
    labelled_df = df.filter(named(model.encoder.label).isNotNull())
    examples = model.encoder.encode(
        labelled_df, with_label=True, only=model.tree.used_features
    )
    return apply_tree(examples, model.tree)


def compute_leaf_calibration(model: TreeModel, df: DataFrame) -> DataFrame:
    """Compare each leaf's saved ``probability`` with its ``observed`` accuracy."""
    leaves = create_local_df(
        df.sparkSession,
        [(leaf.node, leaf.predicted, leaf.probability) for leaf in model.tree.leaves],
        "leaf int, predicted int, probability double",
    )
    # Safe to broadcast: there is at most one row of counts per leaf.
    counts = F.broadcast(compute_error_rates(score_labelled(model, df), "leaf"))
    record_count = F.coalesce("records", F.lit(0))
    correct_count = record_count - F.coalesce("wrong", F.lit(0))
    return (
        decode_predictions(leaves, model.encoder)
        .join(counts, "leaf", "left")
        .select(
            *leaves.columns,
            record_count.alias("records"),
            correct_count.alias("correct"),
            F.try_divide(correct_count, record_count).alias("observed"),
        )
    )


def compute_roc_curve(
    model: TreeModel, df: DataFrame, positive_class: int
) -> DataFrame:
    """Compute the ROC curve for ``positive_class``, with one row per probability ``cutoff``.

    Returns the predicted positives (``flagged``), the true positives (``hits``), and the true and
    false positive rates.
    """
    tree = model.tree
    leaf_probs = [(leaf.node, leaf.share_of(positive_class)) for leaf in tree.leaves]
    cutoff_counts = (
        _with_class_codes(model, df)
        .groupBy("leaf")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("label") == positive_class).alias("hits"),
        )
        .join(
            create_local_df(df.sparkSession, leaf_probs, "leaf int, cutoff double"),
            "leaf",
        )
        .groupBy(
            F.lit(tree.name).alias("model_name"),
            "cutoff",
            (-F.col("cutoff")).alias("place"),
        )
        .agg(F.sum("rows").alias("step_rows"), F.sum("hits").alias("step_hits"))
    )
    measures = {"flagged": F.col("step_rows"), "hits": F.col("step_hits")}
    return with_running_totals(
        cutoff_counts, ["model_name"], ["place"], measures, len(leaf_probs)
    ).selectExpr(
        "cutoff",
        "flagged",
        "hits",
        "try_divide(hits, hits_total) AS true_positive_rate",
        "try_divide(flagged - hits, flagged_total - hits_total) AS false_positive_rate",
    )


def compute_leaf_drift(tree: Tree, scored: DataFrame, period_col: str) -> DataFrame:
    """Measure, per period, how far the leaf distribution has drifted from the training data.

    ``drift`` is the total variation distance: the fraction of the period's ``records`` that would
    have to change leaf to match. It needs no labels, so it can warn before the error is known.
    """
    train_count = sum(sum(leaf.class_counts) for leaf in tree.leaves)
    expected_shares = [
        (leaf.node, sum(leaf.class_counts) / train_count) for leaf in tree.leaves
    ]
    # Window partitions stay small: a period has at most one row of counts per leaf.
    observed_share = F.col("count") / F.sum("count").over(
        Window.partitionBy(period_col)
    )
    return (
        scored.groupBy(period_col, "leaf")
        .count()
        .join(
            create_local_df(
                scored.sparkSession, expected_shares, "leaf int, expected double"
            ),
            "leaf",
        )
        .withColumn(
            "excess", F.greatest(observed_share - F.col("expected"), F.lit(0.0))
        )
        .groupBy(period_col)
        .agg(F.sum("count").alias("records"), F.sum("excess").alias("drift"))
    )


def compute_feature_importance(model: TreeModel, df: DataFrame) -> DataFrame:
    """Return each feature's number of ``splits`` and their Gini ``gain``, weighted by row count.

    Every distinct label in ``df`` is treated as a class, even if unseen by the model.
    """
    spark, tree = df.sparkSession, model.tree
    leaf_path_nodes = [
        (leaf.node, node_id)
        for leaf in tree.leaves
        for node_id in (ROOT, *tree.path_to(leaf.node))
    ]
    # A node's weighted impurity adds to its own split's gain and subtracts from its parent's.
    signs = [
        (node_id, split.feature, sign)
        for split in tree.splits
        for node_id, sign in (
            (split.node, 1),
            (split.left_node, -1),
            (split.right_node, -1),
        )
    ]
    split_counts = [
        (index, name, sum(split.feature == index for split in tree.splits))
        for index, name in enumerate(model.encoder.features)
    ]
    count = F.col("count")
    node_impurities = (
        score_labelled(model, df)
        .groupBy("leaf", "actual")
        .count()
        .join(create_local_df(spark, leaf_path_nodes, "leaf int, node int"), "leaf")
        .groupBy("node", "actual")
        .agg(F.sum(count).alias("count"))
        .groupBy("node")
        .agg((F.sum(count) - F.sum(F.pow(count, 2)) / F.sum(count)).alias("cost"))
    )
    gains = (
        node_impurities.join(
            create_local_df(spark, signs, "node int, feature int, sign int"), "node"
        )
        .groupBy("feature")
        .agg(F.sum(F.col("sign") * F.col("cost")).alias("gain"))
    )
    gain = F.when(F.col("gain") >= _NEGLIGIBLE_GAIN, F.col("gain")).otherwise(0.0)
    return (
        create_local_df(
            spark, split_counts, "feature int, column_name string, splits int"
        )
        .join(gains, "feature", "left")
        .select("column_name", "splits", gain.alias("gain"))
    )


def prune_tree(model: TreeModel, df: DataFrame) -> tuple[Tree, DataFrame]:
    """Prune every subtree that makes at least as many errors on ``df`` as its root would as a leaf.

    This is reduced-error pruning (Quinlan, 1987). Returns the pruned tree, and for each of its
    nodes ``is_leaf``, the ``records`` that reach it and the ``errors`` of the leaves below it.
    """
    tree = model.tree
    num_classes = max(len(node.class_counts) for node in tree.nodes.values())
    class_count_exprs = (
        F.count_if(F.col("label") == code) for code in range(num_classes)
    )
    leaf_counts = (
        _with_class_codes(model, df)
        .groupBy("leaf")
        .agg(F.array(*class_count_exprs, F.count("*")))
    )

    # Per node: the row count of each class known to the tree, followed by the total row count.
    counts = {leaf.node: [0] * (num_classes + 1) for leaf in tree.leaves} | dict(
        leaf_counts.collect()
    )
    errors, nodes_to_collapse = {}, set()
    for node_id, node in reversed(tree.nodes.items()):
        if not node.is_leaf:
            counts[node_id] = list(
                map(sum, zip(counts[node.left_node], counts[node.right_node]))
            )
        leaf_errors = counts[node_id][-1] - counts[node_id][node.predicted]
        subtree_errors = (
            leaf_errors
            if node.is_leaf
            else errors[node.left_node] + errors[node.right_node]
        )
        errors[node_id] = min(leaf_errors, subtree_errors)
        if leaf_errors <= subtree_errors:
            nodes_to_collapse.add(node_id)

    pruned = tree.cut_at(nodes_to_collapse)
    node_stats = [
        (node_id, node.is_leaf, counts[node_id][-1], errors[node_id])
        for node_id, node in pruned.nodes.items()
    ]
    schema = "node int, is_leaf boolean, records bigint, errors bigint"
    return pruned, create_local_df(df.sparkSession, node_stats, schema)
