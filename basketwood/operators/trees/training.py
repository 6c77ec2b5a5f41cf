"""Single-tree training: ``pyspark.ml`` if dense histograms fit, otherwise grouped aggregations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwood.functions.columns import collection_literal
from basketwood.functions.vectors import sparse_vector
from basketwood.operators.trees.growing import grow_trees
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.tree import ROOT, Node, Tree, load_trees
from basketwood.storage.scratch import materialize

# Every ``pyspark.ml`` task holds a bin per node, feature and category. Above these limits on
# categories per feature and on sparse features, the counts are kept in a distributed table instead.
MAX_DENSE_CATEGORIES = 255
DENSE_FEATURES = 512

# Fallback bin for categorical values that are not valid codes, such as fractions.
_OTHER_BIN = 0


def fit_tree(
    examples: DataFrame,
    width: int,
    classes: int | None,
    settings: TreeSettings = TreeSettings(),
    categorical: Mapping[int, int | Sequence[int] | None] | None = None,
) -> Tree:
    """Train a tree on materialized examples whose ``features`` are arrays of ``width`` values.

    ``classes`` is the number of class codes, or None for regression. ``categorical`` maps each
    categorical feature index to its cardinality, to its codes, or to None to infer the codes from
    the data. Categories are never merged, regardless of cardinality. Any other value goes to the
    right child.
    """
    categorical = categorical or {}
    codes = {
        i: range(spec) if isinstance(spec, int) else spec
        for i, spec in categorical.items()
    }
    if positions_to_infer := [
        i for i, feature_codes in codes.items() if feature_codes is None
    ]:
        codes |= leading_codes(
            explode_category_codes(examples, positions_to_infer), positions_to_infer
        )
    if any(
        len(feature_codes) > MAX_DENSE_CATEGORIES for feature_codes in codes.values()
    ):
        return _grow_tree(
            examples, classes, settings, collection_literal(list(codes), "array<int>")
        )
    codes = {i: list(feature_codes) for i, feature_codes in codes.items()}
    values = F.col("features")
    if codes:
        values = F.array(
            *(_category_bin_index(values[i], codes.get(i)) for i in range(width))
        )
    return _fit(examples, array_to_vector(values), width, codes, classes, settings)


def fit_sparse_tree(
    examples: DataFrame, classes: int | None, settings: TreeSettings = TreeSettings()
) -> Tree:
    """Train a tree on materialized examples whose ``features`` map ascending indices to values.

    Above ``DENSE_FEATURES`` features, only explicit entries are aggregated, so training supports
    any number of features.
    """
    indices = F.map_keys("features")
    width = 1 + (examples.agg(F.max(F.array_max(indices))).first()[0] or 0)
    if width > DENSE_FEATURES:
        return _grow_tree(examples, classes, settings)
    vector = sparse_vector(width, indices, F.map_values("features"))
    # The estimator scans its input three times, and these vectors are expensive to build.
    vectors = materialize(examples.select("label", vector.alias("features")))
    return _fit(vectors, F.col("features"), width, {}, classes, settings)


def _grow_tree(
    examples: DataFrame,
    classes: int | None,
    settings: TreeSettings,
    categorical: Column | None = None,
) -> Tree:
    if examples.isEmpty():
        return _empty_tree(classes, settings)
    named_examples = examples.withColumn("model_name", F.lit(settings.name))
    nodes = grow_trees(named_examples, classes, settings, categorical)
    return load_trees(nodes, [settings.name])[settings.name]


def _empty_tree(classes: int | None, settings: TreeSettings) -> Tree:
    mean = 0.0 if classes is None else None
    return Tree(settings.name, [Node.leaf(ROOT, [0] * (classes or 1), mean)])


def explode_category_codes(
    examples: DataFrame, positions: Sequence[int], *keep: Column | str
) -> DataFrame:
    """Return a row with ``feature`` and ``code`` for each integer value at the given positions."""
    exploded = examples.select(
        "*",
        F.explode(collection_literal(list(positions), "array<int>")).alias("feature"),
    )
    value = F.col("features")[F.col("feature")]
    code = value.try_cast("long")
    return exploded.filter(code == value).select(*keep, "feature", code.alias("code"))


def leading_codes(cells: DataFrame, positions: Sequence[int]) -> dict[int, list[int]]:
    """Collect each feature's smallest distinct codes from the output of ``explode_category_codes``.

    Returns up to ``MAX_DENSE_CATEGORIES + 1`` codes per feature, enough to detect too many.
    """
    # Spark applies this limit within each task before it shuffles for the window.
    rank = F.row_number().over(Window.partitionBy("feature").orderBy("code"))
    ranked = cells.select("feature", "code").distinct().withColumn("rank", rank)
    codes = {position: [] for position in positions}
    for feature, code, _ in sorted(
        ranked.filter(F.col("rank") <= MAX_DENSE_CATEGORIES + 1).collect()
    ):
        codes[feature].append(code)
    return codes


def _category_bin_index(value: Column, codes: list[int] | None) -> Column:
    """Map a categorical feature's codes to 1-based bins, and other values to ``_OTHER_BIN``."""
    if codes is None:
        return value
    return F.array_position(collection_literal(codes, "array<double>"), value).cast(
        "double"
    )


def _fit(
    examples: DataFrame,
    vector: Column,
    width: int,
    codes: Mapping[int, list[int]],
    classes: int | None,
    settings: TreeSettings,
) -> Tree:
    """Train with ``pyspark.ml`` on a ``vector`` whose categories are encoded as bin indices."""
    bin_counts = {
        position: max(2, len(feature_codes) + 1)
        for position, feature_codes in codes.items()
    }
    required_bins = max(bin_counts.values(), default=2)
    sample_size = len(examples.select("label").take(required_bins))
    if not sample_size:
        return _empty_tree(classes, settings)

    attributes = {
        "nominal": [
            {"idx": position, "num_vals": count}
            for position, count in bin_counts.items()
        ],
        "numeric": [{"idx": i} for i in range(width) if i not in bin_counts],
    }
    attributes = {kind: attrs for kind, attrs in attributes.items() if attrs}
    feature_metadata = {"ml_attr": {"attrs": attributes, "num_attrs": width}}
    label_metadata = (
        {}
        if classes is None
        else {"ml_attr": {"type": "nominal", "num_vals": max(2, classes)}}
    )
    train_df = examples.select(
        F.col("label").cast("double").alias("label", metadata=label_metadata),
        vector.alias("features", metadata=feature_metadata),
    )
    # The estimator requires at least as many rows as bins. Replicating every row changes no split.
    repeats = math.ceil(required_bins / sample_size)
    if repeats > 1:
        train_df = train_df.withColumn(
            "repeat", F.explode(F.array_repeat(F.lit(0), repeats))
        )

    common_params = {
        "maxDepth": settings.max_depth,
        "maxBins": max(settings.max_bins, required_bins),
        "seed": settings.seed,
    }
    if classes is None:
        estimator = DecisionTreeRegressor(**common_params)
    else:
        estimator = DecisionTreeClassifier(impurity=settings.impurity, **common_params)
    root = estimator.fit(train_df)._java_obj.rootNode()
    return Tree(settings.name, _TreeReader(codes, classes, repeats).read(root))


@dataclass(frozen=True)
class _TreeReader:
    """Reads a fitted model's nodes from the JVM, since the Python API doesn't expose them."""

    codes: Mapping[int, list[int]]
    classes: int | None
    repeats: int

    def read(self, java_node: JavaObject, node_id: int = ROOT) -> list[Node]:
        """Return a subtree's nodes, numbered in preorder from ``node_id``."""
        stats = java_node.impurityStats()
        if self.classes is None:
            node = Node.leaf(
                node_id, [stats.rawCount() // self.repeats], java_node.prediction()
            )
        else:
            counts = islice(stats.stats(), self.classes)
            node = Node.leaf(node_id, [int(count) // self.repeats for count in counts])
        if not java_node.numDescendants():
            return [node]

        split = java_node.split()
        children = [java_node.leftChild(), java_node.rightChild()]
        node = node._replace(feature=split.featureIndex())
        if node.feature in self.codes:
            left_bins = set(split.leftCategories())
            # Only listed codes go left, so the fallback bin must belong to the right child.
            should_swap = _OTHER_BIN in left_bins
            indexed_codes = enumerate(self.codes[node.feature], start=1)
            left_codes = [
                code for i, code in indexed_codes if (i in left_bins) != should_swap
            ]
            node = node._replace(left_codes=left_codes)
            children = children[::-1] if should_swap else children
        else:
            node = node._replace(threshold=split.threshold())
        left = self.read(children[0], node_id + 1)
        right = self.read(children[1], node_id + 1 + len(left))
        return [
            node._replace(left_node=left[0].node, right_node=right[0].node),
            *left,
            *right,
        ]
