"""Tree inference with native column expressions, requiring no join, shuffle or Python worker.

The splits of each level form one array literal, which a row indexes to advance one level. This
keeps the generated code small enough for the JVM to optimize, regardless of node count. Nested
CASE expressions exceed that limit at about sixty nodes. Above ``INLINE_NODES``, traversal falls
back to one join per level.

Classification adds the ``leaf`` reached, the ``predicted`` class code and its ``probability``.
Regression adds the ``leaf`` and the ``predicted`` mean.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood import limits
from basketwood.functions.classes import commonest_class, commonest_share
from basketwood.functions.columns import (
    collection_literal,
    named,
    add_codegen_barrier,
    with_columns_evaluated_once,
)
from basketwood.operators.joins import Lookup, lookup_join
from basketwood.operators.trees.structure import is_leaf
from basketwood.operators.trees.tree import ROOT, Node, Tree
from basketwood.storage.scratch import materialize

# Levels up to this depth are unrolled in the query plan. Deeper levels share a slower loop.
MAX_UNROLLED_LEVELS = 24

# The join key identifying a row's model and current node during join-based routing.
ROUTING_KEY = ("_model", "_node")

_LEVELS_PER_METHOD = 7
_SPLITS_SCHEMA = "array<struct<feature: int, bound: double, codes: array<double>, left: int, right: int>>"


def apply_tree(examples: DataFrame, tree: Tree) -> DataFrame:
    """Add the tree's prediction columns for each example's ``features``."""
    spark = examples.sparkSession
    if len(tree.nodes) > limits.INLINE_NODES.of(spark):
        return apply_stored_trees(
            examples, tree.table(spark), tree.depth, F.lit(tree.name)
        )
    layout = _LevelLayout([tree])
    return layout.apply(examples, F.lit(layout.roots[tree.name]))


def apply_named_trees(examples: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Classify each example with the tree for its ``model_name``. Unknown names yield nulls."""
    layout = _LevelLayout(trees)
    return layout.apply(
        examples,
        collection_literal(layout.roots, "map<string, int>")[F.col("model_name")],
    )


def apply_stored_trees(
    examples: DataFrame, nodes: DataFrame, max_depth: int, model_name: Column
) -> DataFrame:
    """Score each example with the tree matching ``model_name`` in a node table of any size.

    ``max_depth`` is the depth of the deepest tree. Unknown names yield nulls.
    """
    df = examples.withColumns({"_model": model_name, "_node": F.lit(ROOT)})
    splits = Lookup.of(prepare_routing_splits(nodes))
    for _ in range(max_depth):
        df = descend(df, splits)
    counts = F.col("class_counts")
    predictions = [
        commonest_class(counts).alias("predicted"),
        commonest_share(counts).alias("probability"),
    ]
    if "mean" in nodes.columns:
        predictions = [F.col("mean").alias("predicted")]
    leaves = nodes.filter(is_leaf()).select(
        *_routing_key_columns(), F.col("node").alias("leaf"), *predictions
    )
    return lookup_join(df, leaves, ROUTING_KEY, "left").drop(*ROUTING_KEY)


def prepare_routing_splits(nodes: DataFrame) -> DataFrame:
    """Prepare the splits of a node table for ``descend``."""
    split = F.struct(
        "feature",
        F.when(F.size("left_codes") == 0, F.col("threshold")).alias("bound"),
        F.col("left_codes").cast("array<double>").alias("codes"),
        F.col("left_node").alias("left"),
        F.col("right_node").alias("right"),
    )
    return nodes.filter(~is_leaf()).select(
        *_routing_key_columns(), split.alias("_split")
    )


def descend(df: DataFrame, splits: Lookup, how: str = "left") -> DataFrame:
    """Route each row one level down from its ``ROUTING_KEY``. An inner join drops rows at leaves.

    If the splits are too large to broadcast, the join salts the skewed keys near the roots.
    """
    joined = splits.join(df, ROUTING_KEY, how)
    routed = joined.withColumn(
        "_node", _next_slot(F.col("_split"), F.col("_node"))
    ).drop("_split")
    return add_codegen_barrier(routed) if splits.is_small else materialize(routed)


def _routing_key_columns() -> list[Column]:
    return [F.col("model_name").alias("_model"), F.col("node").alias("_node")]


class _LevelLayout:
    """Trees flattened into one array of splits per level.

    A row's slot identifies its current node. A non-negative slot indexes the current level's
    splits. A negative slot indexes the leaves from the end, and means that traversal is complete.
    """

    def __init__(self, trees: Sequence[Tree]):
        self.roots: dict[str, int] = {}
        self._splits: dict[int, list[dict]] = defaultdict(list)
        self._leaves: list[Node] = []
        self._depth = max((tree.depth for tree in trees), default=0)
        self._regresses = any(tree.is_regression for tree in trees)
        for tree in trees:
            self.roots[tree.name] = self._add(tree)
        self._leaves.reverse()

    def _add(self, tree: Tree) -> int:
        """Assign slots to a tree's nodes, children before parents, and return the root's slot."""
        slots = {}
        for node_id, node in reversed(tree.nodes.items()):
            if node.is_leaf:
                self._leaves.append(node)
                slots[node_id] = -len(self._leaves)
                continue
            level_splits = self._splits[min(tree.levels[node_id], MAX_UNROLLED_LEVELS)]
            slots[node_id] = len(level_splits)
            condition = (
                {"codes": node.left_codes}
                if node.left_codes
                else {"bound": node.threshold}
            )
            children = {"left": slots[node.left_node], "right": slots[node.right_node]}
            level_splits.append({"feature": node.feature, **condition, **children})
        return slots[ROOT]

    def apply(self, examples: DataFrame, root_slot: Column) -> DataFrame:
        """Route each example from ``root_slot`` to a leaf, and add the prediction columns."""
        slot = F.col("_slot")
        df = examples.withColumn("_slot", root_slot)
        next_slot = _next_slot(F.col("_split"), slot)
        for level in range(min(self._depth, MAX_UNROLLED_LEVELS)):
            split = F.get(collection_literal(self._splits[level], _SPLITS_SCHEMA), slot)
            df = df.withColumn("_split", split).withColumn("_slot", next_slot)
            if (level + 1) % _LEVELS_PER_METHOD == 0:
                df = add_codegen_barrier(df.drop("_split"))
        if self._depth > MAX_UNROLLED_LEVELS:
            deep_splits = collection_literal(
                self._splits[MAX_UNROLLED_LEVELS], _SPLITS_SCHEMA
            )
            iterations = F.array_repeat(F.lit(0), self._depth - MAX_UNROLLED_LEVELS)
            slot = F.aggregate(
                iterations,
                slot,
                lambda acc, _: _next_slot(F.get(deep_splits, acc), acc),
            )

        def get_leaf_field(field: str, data_type: str) -> Column:
            values = [getattr(leaf, field) for leaf in self._leaves]
            return F.element_at(
                collection_literal(values, f"array<{data_type}>"), F.col("_leaf")
            )

        if self._regresses:
            predictions = [get_leaf_field("mean", "double").alias("predicted")]
        else:
            predictions = [
                get_leaf_field("predicted", "int").alias("predicted"),
                get_leaf_field("probability", "double").alias("probability"),
            ]
        leaf = get_leaf_field("node", "int").alias("leaf")
        return with_columns_evaluated_once(df, _leaf=slot).select(
            *map(named, examples.columns), leaf, *predictions
        )


def _next_slot(split: Column, slot: Column) -> Column:
    """Return the child slot selected by a split, or the current slot if the split is null."""
    value = F.coalesce(F.col("features")[split["feature"]], F.lit(0.0))
    goes_left = F.coalesce(
        value <= split["bound"], F.array_contains(split["codes"], value)
    )
    return (
        F.when(split.isNull(), slot)
        .when(goes_left, split["left"])
        .otherwise(split["right"])
    )
