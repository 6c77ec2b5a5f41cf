"""Traversal and validation of node tables containing any number of models of any depth."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.functions.classes import (
    commonest_class,
    commonest_share,
    gini,
    total_rows,
)
from basketwood.operators.joins import fits_broadcast
from basketwood.operators.trees.tree import NONE, ROOT, InvalidModel
from basketwood.storage.scratch import materialize

NODE_KEY = ["model_name", "node"]

# Pointer jumps towards the root per iteration. One iteration covers a tree of depth 5.
_POINTER_JUMPS_PER_ITERATION = 5


def is_leaf() -> Column:
    """True for the rows of a node table that have no split."""
    return F.col("left_node") == NONE


def node_stat_columns() -> list[Column]:
    """Return statistics derived from a node's own row, such as its kind, class and impurity."""
    counts = F.col("class_counts")
    kind = F.when(is_leaf(), "leaf").when(F.size("left_codes") > 0, "categorical")
    return [
        kind.otherwise("continuous").alias("kind"),
        F.when(~is_leaf(), F.col("feature")).alias("feature"),
        total_rows(counts).alias("train_rows"),
        commonest_class(counts).alias("predicted"),
        commonest_share(counts).alias("probability"),
        gini(counts).alias("gini"),
    ]


def build_parent_links(nodes: DataFrame) -> DataFrame:
    """Return each node's ``parent`` (null for a root), raising ``InvalidModel`` on invalid links.

    Every node must be stored exactly once and, unless it is the root, have exactly one parent.
    Cycles can pass these checks; ``aggregate_from_root`` detects them.
    """
    stored_nodes = nodes.select(*NODE_KEY, F.lit(None).cast("int").alias("parent"))
    child_links = nodes.filter(~is_leaf() | (F.col("right_node") != NONE)).select(
        "model_name",
        F.explode(F.array("left_node", "right_node")).alias("child"),
        F.col("node").alias("parent"),
    )
    is_valid = (F.count_if(F.isnull("parent")) == 1) & (
        F.count("parent") == (F.col("node") != ROOT).cast("long")
    )
    by_node = stored_nodes.union(child_links).groupBy(*NODE_KEY)
    links = materialize(
        by_node.agg(F.max("parent").alias("parent"), is_valid.alias("is_sound"))
    )
    invalid_row = links.filter(~F.col("is_sound")).first()
    if invalid_row:
        raise InvalidModel(
            f"node {invalid_row.node} of {invalid_row.model_name} is missing, repeated or wrongly linked"
        )
    return links.drop("is_sound")


def aggregate_from_root(
    links: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Aggregate ``value`` along the path from the root to each node, using pointer jumping.

    ``links`` is the output of ``build_parent_links`` plus a ``value`` column. ``combine`` takes the
    aggregates of a path's prefix and suffix, in that order, and must be associative. Each node
    points to its nearest ancestor not yet included, and merges in that ancestor's partial
    aggregate. The covered path length multiplies in every iteration, so the number of iterations
    is logarithmic in the depth.
    """
    partials = links.select(*NODE_KEY, "parent", "value")
    previous_count = None
    while unresolved_count := partials.filter(F.isnotnull("parent")).count():
        if unresolved_count == previous_count:
            unresolved_row = partials.filter(F.isnotnull("parent")).first()
            raise InvalidModel(f"the links of {unresolved_row.model_name} form a cycle")
        previous_count = unresolved_count
        ancestors = partials.toDF("model_name", "target", "upper_parent", "upper_value")
        ancestors = F.broadcast(ancestors) if fits_broadcast(ancestors) else ancestors
        has_parent = F.isnotnull("parent")
        combined_value = F.when(
            has_parent, combine(F.col("upper_value"), F.col("value"))
        )
        for _ in range(_POINTER_JUMPS_PER_ITERATION):
            # Resolved nodes join to themselves to avoid skew on a null join key.
            partials = (
                partials.withColumn("target", F.coalesce("parent", "node"))
                .join(ancestors, ["model_name", "target"])
                .select(
                    *NODE_KEY,
                    F.when(has_parent, F.col("upper_parent")).alias("parent"),
                    combined_value.otherwise(F.col("value")).alias("value"),
                )
            )
        partials = materialize(partials)
    return partials.drop("parent")


def build_node_paths(nodes: DataFrame) -> DataFrame:
    """Return each node's ``path``: the node IDs from the root (exclusive) to itself (inclusive)."""
    path_segment = F.array_remove(F.array("node"), ROOT)
    paths = aggregate_from_root(
        build_parent_links(nodes).withColumn("value", path_segment), F.concat
    )
    return paths.withColumnRenamed("value", "path")


def with_parent_and_depth(nodes: DataFrame) -> DataFrame:
    """Add each node's ``parent`` and ``depth``, failing if a model isn't a single valid tree."""
    links = build_parent_links(nodes)
    increments = links.withColumn("value", F.isnotnull("parent").cast("int"))
    depths = aggregate_from_root(increments, lambda prefix, suffix: prefix + suffix)
    return nodes.join(links, NODE_KEY).join(
        depths.withColumnRenamed("value", "depth"), NODE_KEY
    )


def describe_nodes(nodes: DataFrame) -> DataFrame:
    """Return each node's ``parent``, ``depth`` and ``node_stat_columns``."""
    return with_parent_and_depth(nodes).select(
        *NODE_KEY, "parent", "depth", *node_stat_columns()
    )


def summarize_trees(nodes: DataFrame) -> DataFrame:
    """Return each model's ``depth`` and its counts of ``nodes``, ``leaves`` and features used."""
    features_used = F.count_distinct(F.when(~is_leaf(), F.col("feature")))
    return (
        with_parent_and_depth(nodes)
        .groupBy("model_name")
        .agg(
            F.max("depth").alias("depth"),
            F.count("*").alias("nodes"),
            F.count_if(is_leaf()).alias("leaves"),
            features_used.cast("int").alias("features_used"),
        )
    )
