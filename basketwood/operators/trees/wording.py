"""Human-readable formatting of trees using column, category and class names."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwood.functions.classes import commonest_class, commonest_share, total_rows
from basketwood.functions.columns import collection_literal
from basketwood.functions.numbers import plain_decimal
from basketwood.operators.encoding.encoder import Encoder
from basketwood.operators.trees.model import TreeModel, decode_predictions
from basketwood.operators.trees.structure import NODE_KEY, is_leaf, build_node_paths
from basketwood.sources.tables import create_local_df

# Format strings for a listing's header and for the two branches of a split. Conditions take the
# column name, the comparison operator, and the threshold or categories.
HEADER_FORMAT = "%s of depth %d with %d nodes"
LEFT_CONDITION_FORMAT = "(feature %s %s %s)"
RIGHT_CONDITION_FORMAT = "(feature %s %s %s )"

_STEP_SCHEMA = "struct<turn: int, rule: string, condition: string>"


def decode_splits(nodes: DataFrame, encoder: Encoder | None) -> DataFrame:
    """Decode each split to its ``column_name`` and either a ``threshold`` or ``left_categories``.

    Categories keep the order of the node's codes. If feature names are unavailable, the feature
    index is used as the name.
    """
    feature_name = F.col("feature").cast("string")
    if _has_feature_names(encoder):
        feature_name = collection_literal(encoder.features, "array<string>")[
            F.col("feature")
        ]
    splits = nodes.filter(~is_leaf()).select(
        *NODE_KEY,
        "left_node",
        "right_node",
        feature_name.alias("column_name"),
        F.when(F.size("left_codes") == 0, F.col("threshold")).alias("threshold"),
        F.posexplode_outer("left_codes").alias("at", "code"),
    )
    if encoder is None:
        splits = splits.withColumn("category", F.col("code").cast("string"))
    else:
        entries = encoder.dictionary.table.select("column_name", "code", "category")
        splits = splits.join(entries, ["column_name", "code"], "left")
    ordered_categories = F.sort_array(F.collect_list(F.struct("at", "category")))[
        "category"
    ]
    return splits.groupBy(*NODE_KEY, "left_node", "right_node", "column_name").agg(
        F.first("threshold").alias("threshold"),
        F.when(F.count("at") > 0, ordered_categories).alias("left_categories"),
    )


def _has_feature_names(encoder: Encoder | None) -> bool:
    return encoder is not None and bool(encoder.features)


def _comparison_operator(left: bool) -> Column:
    continuous_op, categorical_op = ("<=", "in") if left else (">", "not in")
    return F.when(F.isnotnull("threshold"), continuous_op).otherwise(categorical_op)


def _format_operand(categories: Column) -> Column:
    return F.when(
        F.isnotnull("threshold"), plain_decimal(F.col("threshold"))
    ).otherwise(categories)


def _format_condition(left: bool) -> Column:
    """Format one branch of a decoded split as a condition for a tree listing."""
    template = LEFT_CONDITION_FORMAT if left else RIGHT_CONDITION_FORMAT
    operand = _format_operand(F.array_join("left_categories", ","))
    return F.format_string(template, "column_name", _comparison_operator(left), operand)


def _format_rule_step(left: bool, has_names: bool) -> Column:
    """Format one branch of a decoded split as a rule step, such as ``race not in (A, B)``."""
    categories = F.format_string(
        "(%s)", F.array_join(F.sort_array("left_categories"), ", ")
    )
    name_parts = ["column_name"] if has_names else [F.lit("feature"), "column_name"]
    return F.concat_ws(
        " ", *name_parts, _comparison_operator(left), _format_operand(categories)
    )


def format_split_conditions(nodes: DataFrame, encoder: Encoder) -> DataFrame:
    """Format the ``left_condition`` and ``right_condition`` of every split."""
    return decode_splits(nodes, encoder).select(
        *NODE_KEY,
        _format_condition(left=True).alias("left_condition"),
        _format_condition(left=False).alias("right_condition"),
    )


class WordedTrees:
    """Formatted decision paths for every node, used to build rules, listings and node tables.

    Predictions are means for regression trees, and class codes for classifiers without an encoder.
    """

    def __init__(self, nodes: DataFrame, paths: DataFrame, encoder: Encoder | None):
        def build_branch(child_col: str, left: bool) -> Column:
            rule = _format_rule_step(left, _has_feature_names(encoder))
            step = F.struct(F.lit(0 if left else 1), rule, _format_condition(left))
            return F.struct(
                F.col(child_col).alias("child"), step.cast(_STEP_SCHEMA).alias("step")
            )

        self._splits = decode_splits(nodes, encoder)
        branches = self._splits.select(
            "model_name",
            F.inline(
                F.array(
                    build_branch("left_node", True), build_branch("right_node", False)
                )
            ),
        )
        counts = F.col("class_counts")
        self._regresses = "mean" in nodes.columns
        node_stats = [
            is_leaf().alias("is_leaf"),
            total_rows(counts).alias("records"),
            (F.col("mean") if self._regresses else commonest_class(counts)).alias(
                "predicted"
            ),
            F.when(F.lit(not self._regresses), commonest_share(counts)).alias(
                "probability"
            ),
        ]
        exploded_paths = nodes.join(paths, NODE_KEY).select(
            *NODE_KEY, *node_stats, F.posexplode_outer("path").alias("at", "child")
        )
        path_steps = F.collect_list(F.when(F.isnotnull("at"), F.struct("at", "step")))
        formatted = (
            exploded_paths.join(branches, ["model_name", "child"], "left")
            .groupBy(exploded_paths.columns[:-2])
            .agg(F.sort_array(path_steps)["step"].alias("steps"))
        )
        has_class_names = encoder is not None and not self._regresses
        self._nodes = (
            decode_predictions(formatted, encoder) if has_class_names else formatted
        )

    @classmethod
    def of_table(cls, nodes: DataFrame, encoder: Encoder) -> "WordedTrees":
        """Create an instance for all models in a node table."""
        return cls(nodes, build_node_paths(nodes), encoder)

    @classmethod
    def of_model(cls, spark: SparkSession, model: TreeModel) -> "WordedTrees":
        """Create an instance for one loaded model, taking the paths from its in-memory tree."""
        tree = model.tree
        paths = [(tree.name, node_id, tree.path_to(node_id)) for node_id in tree.nodes]
        schema = "model_name string, node int, path array<int>"
        return cls(
            tree.table(spark), create_local_df(spark, paths, schema), model.encoder
        )

    def leaf_rules(self) -> DataFrame:
        """Return each ``leaf`` with its ``rule_text``, prediction and training row count."""
        return self._nodes.filter("is_leaf").select(
            "model_name",
            F.col("node").alias("leaf"),
            F.array_join("steps.rule", " and ").alias("rule_text"),
            "predicted",
            "probability",
            "records",
        )

    def listing(self) -> DataFrame:
        """Render each model as numbered lines: a size header, then ``If``/``Else``/``Predict``.

        Except on the header, ``records`` counts the training rows that reach the branch or leaf.
        """
        depth = F.size("steps")
        last_step = F.try_element_at("steps", F.lit(-1))
        keyword = F.when(last_step["turn"] == 0, "If ").otherwise("Else ")
        branch_line = F.concat(
            F.repeat(F.lit("\t"), depth - 1), keyword, last_step["condition"]
        )
        prediction = F.col("predicted").cast("string")
        predict_line = F.concat(
            F.repeat(F.lit("\t"), depth), F.lit("Predict "), prediction
        )
        node_lines = F.array_compact(
            F.array(branch_line, F.when(F.col("is_leaf"), predict_line))
        )
        directions = F.col("steps.turn").alias("turns")
        lines = self._nodes.select(
            "model_name",
            directions,
            "records",
            F.posexplode(node_lines).alias("at", "line"),
        )
        # Header rows have a null "turns" column, so they sort before the root's lines.
        model_type = F.lit("Regressor" if self._regresses else "Classifier")
        header = F.format_string(
            HEADER_FORMAT, model_type, F.max(depth), F.count("*")
        ).alias("line")
        headers = self._nodes.groupBy("model_name").agg(header)
        lines = lines.unionByName(headers, allowMissingColumns=True)
        line_no = F.row_number().over(
            Window.partitionBy("model_name").orderBy("turns", "at")
        )
        return lines.select("model_name", line_no.alias("line_no"), "line", "records")

    def heap_nodes(self) -> DataFrame:
        """Return all nodes with decoded splits and heap indices (root 1, children 2n and 2n+1)."""
        heap_index = F.aggregate(
            "steps.turn", F.lit(1), lambda acc, direction: acc * 2 + direction
        )
        return self._nodes.join(self._splits, NODE_KEY, "left").select(
            "model_name",
            heap_index.alias("node"),
            "column_name",
            "threshold",
            "left_categories",
            "records",
            "predicted",
            "probability",
        )
