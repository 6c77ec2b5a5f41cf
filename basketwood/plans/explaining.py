"""Explainability queries for saved trees: structure, split conditions and leaf rules."""

from pyspark.sql import DataFrame, SparkSession

from basketwood.operators.joins import lookup_join
from basketwood.operators.trees.structure import describe_nodes, summarize_trees
from basketwood.operators.trees.wording import WordedTrees, format_split_conditions
from basketwood.plans.inputs import LIVE_MODEL, read_records, open_model_store
from basketwood.sources.tables import read_table
from basketwood.storage.runs import as_table, publish
from basketwood.storage.scratch import scratch_path


def tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each saved model is a single tree, and describe every node."""
    return describe_nodes(read_table(spark, data_dir, "saved_trees"))


def tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth and size of every saved tree."""
    return summarize_trees(read_table(spark, data_dir, "saved_trees"))


def named_split_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format both branch conditions of every saved split using column and category names."""
    store = open_model_store(spark, data_dir)
    return format_split_conditions(store.nodes, store.encoder)


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, save and return the decision rule for each leaf of every saved tree."""
    store = open_model_store(spark, data_dir)
    with publish(spark, scratch_path(spark, "rules")) as run:
        run.write(
            rules=as_table(
                WordedTrees.of_table(store.nodes, store.encoder).leaf_rules()
            )
        )
    return run.read("rules").drop("records")


def record_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record with the live model and join the rule that produced its prediction."""
    model = open_model_store(spark, data_dir).model(LIVE_MODEL)
    rules = WordedTrees.of_model(spark, model).leaf_rules()
    scored = model.score(read_records(spark, data_dir), "record_id")
    explained = lookup_join(scored, rules.select("leaf", "rule_text"), ["leaf"])
    return explained.select("record_id", "leaf", "predicted", "rule_text")
