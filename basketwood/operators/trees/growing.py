"""Level-wise training of any number of decision trees at once, using grouped aggregations.

Each level aggregates label statistics by model, node, feature and bin into one histogram table,
and finds all splits from its cumulative sums. No data structure is sized by the number of models,
features or categories. Zeros are implicit: their statistics are the node totals minus those of the
explicit entries.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from basketwood.concurrency import run_concurrently
from basketwood.functions.classes import commonest_class
from basketwood.operators.joins import Lookup
from basketwood.operators.totals import with_running_totals
from basketwood.operators.trees.routing import (
    ROUTING_KEY,
    descend,
    prepare_routing_splits,
)
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.tree import NONE, ROOT
from basketwood.storage.scratch import materialize

_FEATURE_KEY = (*ROUTING_KEY, "feature")

# Minimum gain relative to the node's score, so that rounding error alone can't cause a split.
_MIN_GAIN = 1e-12


def grow_trees(
    examples: DataFrame,
    classes: int | None,
    settings: TreeSettings = TreeSettings(),
    categorical: Column | None = None,
) -> DataFrame:
    """Train one greedy tree per ``model_name`` on materialized examples and return the node table.

    ``features`` is an array, or a map in which missing indices are 0. ``classes`` is the number of
    class codes, or None for regression. ``categorical`` is an array of the categorical feature
    indices, and may differ between models.

    Categories are sorted by mean label, or by their proportion of the node's majority class. Every
    split point in that order is evaluated, which is optimal for binary classification and
    regression, as is every one-vs-rest split. A multi-category split must gain more than this
    sorting would by chance; otherwise the tree would overfit to ID columns.
    """
    grower = _TreeGrower(classes, settings, has_categories=categorical is not None)
    rows = examples.select(
        F.col("model_name").alias("_model"),
        F.lit(ROOT).alias("_node"),
        "label",
        "features",
        (F.array().cast("array<int>") if categorical is None else categorical).alias(
            "categorical"
        ),
    )
    roots = rows.groupBy(*ROUTING_KEY).agg(F.array(*grower.label_sums()).alias("whole"))
    tables = roots, _compute_bin_edges(_entries(rows), settings.max_bins)
    level, bin_edges = run_concurrently(
        rows.sparkSession, [partial(Lookup.of, table) for table in tables]
    )
    levels, splits = [level.table], []
    for depth in range(1, settings.max_depth + 1):
        level_splits = Lookup.of(
            grower.best_splits(
                level.join(grower.histogram(rows, bin_edges), ROUTING_KEY)
            )
        )
        if not level_splits.size:
            break
        # Derive lookup sizes from the size of the splits to avoid measuring them again.
        level = Lookup(_explode_child_nodes(level_splits.table), 2 * level_splits.size)
        levels.append(level.table)
        splits.append(level_splits.table)
        if depth < settings.max_depth:
            rows = descend(
                rows,
                Lookup(prepare_routing_splits(level_splits.table), level_splits.size),
                "inner",
            )
    return grower.node_table(levels, splits)


def _entries(df: DataFrame) -> DataFrame:
    """Explode the features, keeping integer category codes and nonzero continuous values."""
    explode_fn = (
        F.explode
        if isinstance(df.schema["features"].dataType, MapType)
        else F.posexplode
    )
    exploded = df.select(
        *ROUTING_KEY,
        "label",
        "categorical",
        explode_fn("features").alias("feature", "value"),
    )
    is_category = F.array_contains("categorical", F.col("feature"))
    value = F.col("value")
    is_included = F.when(is_category, value == value.try_cast("long")).otherwise(
        value != 0
    )
    return (
        exploded.filter(is_included)
        .withColumn("is_category", is_category)
        .drop("categorical")
    )


def _compute_bin_edges(entries: DataFrame, num_bins: int) -> DataFrame:
    """Bin each continuous feature at quantiles of its nonzero values, and on both sides of 0."""
    value = F.col("value")
    quantiles = F.percentile_approx(
        value, [i / num_bins for i in range(1, num_bins)], 32 * num_bins
    )
    zero_edges = F.array_compact(F.array(F.max(F.when(value < 0, value)), F.lit(0.0)))
    by_feature = entries.filter(~F.col("is_category")).groupBy("_model", "feature")
    return by_feature.agg(
        F.sort_array(F.array_union(quantiles, zero_edges)).alias("edges")
    )


def _explode_child_nodes(splits: DataFrame) -> DataFrame:
    children = (
        F.struct(F.col(f"{side}_node").alias("_node"), F.col(side).alias("whole"))
        for side in ("left", "right")
    )
    return splits.select(
        F.col("model_name").alias("_model"), F.inline(F.array(*children))
    )


def _sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


class _TreeGrower:
    """Computes the histograms and best splits for each tree level.

    The label statistics of a set of rows are its row count, followed by the per-class counts or,
    for regression, the sum and sum of squares of its labels.
    """

    def __init__(
        self, classes: int | None, settings: TreeSettings, has_categories: bool
    ):
        self._classes = classes
        self._settings = settings
        self._has_categories = has_categories
        self._labels = classes or 1
        self._sums = [
            f"sum{i}" for i in range(3 if classes is None else 1 + self._labels)
        ]

    def label_sums(self) -> list[Column]:
        label, codes = F.col("label"), range(self._labels)
        terms = (
            [label, label * label]
            if self._classes is None
            else [label == code for code in codes]
        )
        return [F.sum(term.cast("double")) for term in (F.lit(1), *terms)]

    def histogram(self, df: DataFrame, bin_edges: Lookup) -> DataFrame:
        """Aggregate label statistics per bin, keying continuous bins by the edge closest to 0."""
        value, bin_index = F.col("value"), F.col("below")
        entries = bin_edges.join(_entries(df), ["_model", "feature"], "left")
        entries = entries.withColumn("below", F.lit(0))
        for bit in reversed(range((self._settings.max_bins + 1).bit_length())):
            next_index = bin_index + (1 << bit)
            exceeds_edge = F.get("edges", next_index - 1) < value
            entries = entries.withColumn(
                "below", F.when(exceeds_edge, next_index).otherwise(bin_index)
            )
        edge = F.get("edges", bin_index - (value > 0).cast("int"))
        bound = F.when(F.col("is_category"), value).otherwise(edge).alias("bound")
        sums = (total.alias(name) for total, name in zip(self.label_sums(), self._sums))
        return entries.groupBy(*_FEATURE_KEY, "is_category", bound).agg(*sums)

    def best_splits(self, histogram: DataFrame) -> DataFrame:
        """Return the best split and its child statistics for each node with sufficient gain."""
        ranked_bins = self._cuts(histogram)
        left = [F.col("left")[i] for i in range(len(self._sums))]
        parent = [F.col("whole")[i] for i in range(len(self._sums))]
        right = [total - left_sum for total, left_sum in zip(parent, left, strict=True)]
        gain = self._score(left) + self._score(right) - self._score(parent)
        if self._has_categories:
            gain -= F.when(
                F.col("first") < F.col("last"), self._luck(parent)
            ).otherwise(0.0)
        sort_keys = [(-gain).alias("loss"), "feature", "first", "last"]
        candidate = F.struct(
            *sort_keys, "is_category", "bound", "left", F.array(*right).alias("right")
        )
        best = (
            ranked_bins.select("*", F.inline(self._candidates))
            .filter(F.col("last") - F.col("first") < self._settings.max_listed)
            .filter(gain > F.abs(self._score(parent)) * _MIN_GAIN)
            .groupBy(*ROUTING_KEY)
            .agg(F.min(candidate).alias("choice"))
            .select(*ROUTING_KEY, "choice.*")
        )
        codes = F.array().cast("array<bigint>")
        if self._has_categories:
            split_lookup = Lookup.of(best)
            ranked_codes = ranked_bins.filter("is_category").select(
                *_FEATURE_KEY, "rank", F.col("bound").alias("code")
            )
            left_codes = split_lookup.join(ranked_codes, _FEATURE_KEY).filter(
                "rank BETWEEN first AND last"
            )
            codes_by_node = left_codes.groupBy(*ROUTING_KEY).agg(
                F.collect_list("code").alias("codes")
            )
            best = split_lookup.table.join(codes_by_node, list(ROUTING_KEY), "left")
            codes = F.coalesce(F.sort_array("codes").cast("array<bigint>"), codes)
        node = F.col("_node")
        return best.select(
            F.col("_model").alias("model_name"),
            node.alias("node"),
            (2 * node + 1).alias("left_node"),
            (2 * node + 2).alias("right_node"),
            "feature",
            F.when(F.col("is_category"), 0.0)
            .otherwise(F.col("bound"))
            .alias("threshold"),
            codes.alias("left_codes"),
            "left",
            "right",
        )

    def node_table(
        self, levels: Sequence[DataFrame], splits: Sequence[DataFrame]
    ) -> DataFrame:
        nodes = reduce(DataFrame.union, levels).toDF("model_name", "node", "whole")
        split_columns = {
            "left_node": F.lit(NONE),
            "right_node": F.lit(NONE),
            "feature": F.lit(NONE),
            "threshold": F.lit(0.0),
            "left_codes": F.array().cast("array<bigint>"),
        }
        if splits:
            nodes = nodes.join(
                reduce(DataFrame.union, splits), ["model_name", "node"], "left"
            )
            split_columns = {
                name: F.coalesce(name, default)
                for name, default in split_columns.items()
            }
        node_stats = F.col("whole")
        is_regression = self._classes is None
        counts = F.slice(node_stats, 1 if is_regression else 2, self._labels)
        return nodes.select(
            "model_name",
            "node",
            *(value.alias(name) for name, value in split_columns.items()),
            counts.cast("array<bigint>").alias("class_counts"),
            *([(node_stats[1] / node_stats[0]).alias("mean")] if is_regression else []),
        )

    def _cuts(self, histogram: DataFrame) -> DataFrame:
        """Add each bin's ``rank`` and cumulative statistics within its node and feature."""
        label_sums = F.array(*self._sums[1 : 1 + self._labels])
        target_mean = label_sums[
            commonest_class(F.slice("whole", 2, self._labels))
        ] / F.col("sum0")
        sortable_bins = histogram.withColumns(
            {
                "place": F.when(F.col("is_category"), target_mean).otherwise(
                    F.col("bound")
                ),
                "own_class": commonest_class(label_sums),
            }
        )
        increments = {"rank": F.lit(1)} | {
            f"{name}_so_far": F.col(name) for name in self._sums
        }
        max_bins = None if self._has_categories else self._settings.max_bins + 2
        ranked_bins = with_running_totals(
            sortable_bins,
            _FEATURE_KEY,
            ["place", "own_class", "bound"],
            increments,
            max_bins,
        )
        return materialize(ranked_bins) if self._has_categories else ranked_bins

    @cached_property
    def _candidates(self) -> Column:
        """A bin's candidate splits, each given by the left child's rank range and statistics."""
        bin_sums = [F.col(name) for name in self._sums]
        prefix_sums = [F.col(f"{name}_so_far") for name in self._sums]
        sums_above = [
            F.col(f"{name}_so_far_total") - F.col(f"{name}_so_far")
            for name in self._sums
        ]
        suffix_sums = list(map(operator.add, sums_above, bin_sums))
        # Subtract from the node totals to include the implicit zeros below a positive bin.
        sums_below = [
            F.col("whole")[i] - suffix_sum for i, suffix_sum in enumerate(suffix_sums)
        ]
        first = F.lit(1).cast("long")
        rank = F.col("rank")
        last = F.col("rank_total")

        def make_split(start: Column, end: Column, sums: list[Column]) -> Column:
            return F.struct(
                start.alias("first"), end.alias("last"), F.array(*sums).alias("left")
            )

        category_splits = (
            make_split(first, rank, prefix_sums),
            make_split(rank, last, suffix_sums),
            make_split(rank, rank, bin_sums),
        )
        return (
            F.when(F.col("is_category"), F.array(*category_splits))
            .when(F.col("bound") < 0, F.array(make_split(rank, rank, prefix_sums)))
            .otherwise(F.array(make_split(rank, rank, sums_below)))
        )

    def _luck(self, node_stats: list[Column]) -> Column:
        """Estimate the gain that uninformative categories would achieve by chance.

        With one category per row, this equals the gain of a perfect split.
        """
        row_count = node_stats[0]
        score = self._score(node_stats)
        if self._classes is None:
            perfect_score = node_stats[2]
        elif self._settings.impurity == "entropy":
            perfect_score = F.lit(0.0)
        else:
            majority_count = F.array_max(F.array(*node_stats[1:]))
            perfect_score = majority_count + F.try_divide(
                score * row_count - majority_count**2, row_count - majority_count
            )
        return (perfect_score - score) * F.try_divide(
            F.col("rank_total") - 1, row_count - 1
        )

    def _score(self, stats: list[Column]) -> Column:
        """Compute a purity score. Split gain is the sum of the child scores minus the parent's."""
        row_count, *label_sums = stats[: 1 + self._labels]
        if self._classes is not None and self._settings.impurity == "entropy":
            entropy_terms = (
                F.coalesce(count * F.log(F.try_divide(count, row_count)), F.lit(0.0))
                for count in label_sums
            )
            return F.when(row_count > 0, _sum_columns(entropy_terms))
        return F.try_divide(
            _sum_columns(total * total for total in label_sums), row_count
        )
