"""Frequent itemset and association rule queries over baskets, order lines and census records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood import census
from basketwood.functions.items import format_itemset
from basketwood.jobs.mining import (
    backtest_rules,
    merge_monthly_loads,
    mine_itemsets,
    mine_rules,
)
from basketwood.operators.joins import lookup_join
from basketwood.operators.patterns import applying, mining, rules, tables, top
from basketwood.operators.patterns.counting import merge_duplicate_baskets
from basketwood.operators.patterns.mining import SupportThreshold
from basketwood.operators.splits import TEST, TRAIN, TrainTestSplit
from basketwood.plans.inputs import MIN_CONFIDENCE, read_baskets, read_records
from basketwood.sources.baskets import (
    format_itemset_lines,
    parse_baskets,
    format_rule_lines,
)
from basketwood.sources.lines import export_lines, read_lines_without_ids
from basketwood.sources.tables import read_table, table_path
from basketwood.storage.runs import as_text, publish
from basketwood.storage.scratch import materialize, scratch_path

REPORT_SUPPORT = 0.3


def _mine(baskets: DataFrame, support: float) -> DataFrame:
    return materialize(
        mining.mine_frequent_itemsets(baskets, SupportThreshold(support))
    )


def _mine_confident_rules(baskets: DataFrame, support: float) -> DataFrame:
    return rules.rules_from_itemsets(_mine(baskets, support), MIN_CONFIDENCE)


def _itemset() -> Column:
    return format_itemset("items").alias("itemset")


def _item_count() -> Column:
    return F.size("items").alias("item_count")


def _antecedent(separator: str = " ") -> Column:
    return format_itemset("antecedent", separator).alias("antecedent")


def basket_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read basket text files and count the baskets with each distinct set of items."""
    input_dir = export_lines(read_table(spark, data_dir, "basket_lines"))
    distinct = merge_duplicate_baskets(
        parse_baskets(read_lines_without_ids(spark, input_dir))
    )
    return distinct.select(_itemset(), _item_count(), F.col("copies").alias("baskets"))


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule mining job end to end on basket text files and return the stored rules."""
    input_dir = export_lines(read_table(spark, data_dir, "basket_lines"))
    run = mine_rules(
        spark, input_dir, scratch_path(spark, "rules"), REPORT_SUPPORT, MIN_CONFIDENCE
    )
    return run.read("rules").select(_antecedent(), "consequent", "freq", "confidence")


def itemset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frequent itemsets at 30% support to a text report and read it back."""
    itemsets = mining.mine_frequent_itemsets(
        read_baskets(spark, data_dir), SupportThreshold(REPORT_SUPPORT)
    )
    with publish(spark, scratch_path(spark, "report")) as run:
        run.write(itemset_report=as_text(format_itemset_lines(itemsets)))
    return run.read("itemset_report").toDF("report_line")


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the high-confidence rules as text, partitioned by line style, and read them back."""
    rules_df = _mine_confident_rules(read_baskets(spark, data_dir), REPORT_SUPPORT)
    with publish(spark, scratch_path(spark, "report")) as run:
        run.write(rule_report=as_text(format_rule_lines(rules_df), "style"))
    return run.read("rule_report").select("style", F.col("line").alias("report_line"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and store frequent itemsets of all sizes at 0.5% support."""
    source = table_path(data_dir, "basket_lines")
    run = mine_itemsets(spark, source, scratch_path(spark, "itemsets"), support=0.005)
    return run.read("itemsets").select(_itemset(), _item_count(), "freq")


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets at 2% support, each within 0.002 plus 5% of its true support."""
    estimates = mining.estimate_frequent_itemsets(
        read_baskets(spark, data_dir), support=0.02
    )
    return estimates.select(_itemset(), _item_count(), "support")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the high-confidence rules at 1% support, with their support and lift."""
    itemsets = _mine(read_baskets(spark, data_dir), 0.01)
    rules_df = rules.rules_from_itemsets(itemsets, MIN_CONFIDENCE)
    rule_metrics = rules.with_support_and_lift(rules_df, itemsets)
    return rule_metrics.select(
        _antecedent(), "consequent", "confidence", "support", "lift"
    )


def fp_growth_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the high-confidence rules at 30% support with Spark's built-in FP-growth."""
    _, rules_df = mining.run_fp_growth(
        read_baskets(spark, data_dir), REPORT_SUPPORT, MIN_CONFIDENCE
    )
    return rules_df.select(_antecedent(), "consequent", "confidence", "support", "lift")


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules at 1% support where each antecedent item adds at least 0.05 confidence."""
    rules_df = rules.with_improvement(
        _mine(read_baskets(spark, data_dir), 0.01), MIN_CONFIDENCE
    )
    return rules_df.filter(F.col("improvement") >= 0.05).withColumn(
        "antecedent", _antecedent()
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules for 16 combinations of support and confidence thresholds."""
    supports = (0.3, 0.1, 0.03, 0.01)
    confidences = (0.4, 0.6, 0.75, 0.9)
    itemsets = _mine(read_baskets(spark, data_dir), min(supports))
    pct_columns = [
        F.round(F.col(name) * 100).cast("int").alias(f"{name}_pct")
        for name in ("support", "confidence")
    ]
    sweep = rules.sweep_thresholds(itemsets, supports, confidences)
    return sweep.select(*pct_columns, "itemsets", "kept_rules")


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed itemsets at 0.5% support and flag the maximal ones."""
    closed = rules.find_closed_itemsets(_mine(read_baskets(spark, data_dir), 0.005))
    return closed.select(_itemset(), "freq", "is_maximal")


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 500 most frequent itemsets with two or more items."""
    ranked_itemsets = top.mine_top_itemsets(read_baskets(spark, data_dir), places=500)
    return ranked_itemsets.select("place", _itemset(), "freq")


def rules_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules per store at 5% support, with a minimum count of 10 baskets."""
    baskets = read_baskets(spark, data_dir, "store_id").filter(F.isnotnull("store_id"))
    itemsets = materialize(
        mining.mine_frequent_itemsets(baskets, SupportThreshold(0.05, 10), ["store_id"])
    )
    rules_df = rules.rules_from_itemsets(itemsets, MIN_CONFIDENCE, ["store_id"])
    return rules_df.select(
        "store_id", _antecedent(), "consequent", "freq", "confidence"
    )


def order_part_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between part types, treating each order as a basket."""
    line_items = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey"
    )
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_type").dropna()
    # collect_set aggregates map-side, and each order's set is bounded by the number of part types.
    baskets = (
        lookup_join(
            line_items, parts.withColumnRenamed("p_partkey", "l_partkey"), ["l_partkey"]
        )
        .groupBy("l_orderkey")
        .agg(F.collect_set("p_type").alias("items"))
    )
    itemsets = mining.mine_distinct(
        materialize(merge_duplicate_baskets(baskets)), SupportThreshold(0.1)
    )
    rules_df = rules.rules_from_itemsets(materialize(itemsets), min_confidence=0.48)
    return rules_df.select(_antecedent(","), "consequent", "freq", "confidence")


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend additional items for each distinct basket using the rules at 2% support."""
    itemsets = _mine(read_baskets(spark, data_dir), 0.02)
    rules_df = materialize(rules.rules_from_itemsets(itemsets, MIN_CONFIDENCE))
    lines = read_table(spark, data_dir, "basket_lines").select("basket_id", "line")
    baskets = parse_baskets(lines.dropDuplicates(["basket_id"]), "basket_id")
    return applying.recommend(
        baskets, "basket_id", rules_df, rules.get_singleton_items(itemsets)
    )


def recommendation_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hit rate of rules from before May 2025 on items held out of later baskets."""
    source = table_path(data_dir, "basket_lines")
    output = scratch_path(spark, "backtest")
    return backtest_rules(
        spark, source, output, "2025-05-01", 0.01, MIN_CONFIDENCE
    ).read("items")


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules at 1% support on a 70% training split and evaluate them on the 30% holdout."""
    baskets = read_baskets(spark, data_dir, TrainTestSplit().by_key(F.col("basket_id")))
    rules_df = materialize(
        _mine_confident_rules(baskets.filter(F.col("side") == TRAIN), 0.01)
    )
    test_metrics = applying.evaluate_rules(
        rules_df, baskets.filter(F.col("side") == TEST)
    )
    train_metrics = rules_df.withColumnRenamed("confidence", "train_confidence")
    return train_metrics.join(
        test_metrics, ["antecedent", "consequent"], "left"
    ).select(
        _antecedent(),
        "consequent",
        "train_confidence",
        F.coalesce("antecedent_baskets", F.lit(0)).alias("test_baskets"),
        F.col("confidence").alias("test_confidence"),
    )


def rule_monthly_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules at 2% support and compute their confidence for each sales month."""
    threshold = SupportThreshold(0.02)
    month = F.trunc("sold_at", "month").alias("month_start")
    baskets = mining.drop_rare_items(read_baskets(spark, data_dir, month), threshold)
    baskets = materialize(merge_duplicate_baskets(baskets, ["month_start"]))
    itemsets = materialize(
        mining.mine_distinct(materialize(merge_duplicate_baskets(baskets)), threshold)
    )
    rules_df = materialize(rules.rules_from_itemsets(itemsets, MIN_CONFIDENCE))
    monthly_metrics = applying.evaluate_rules(
        rules_df, baskets.dropna(), ["month_start"]
    )
    return monthly_metrics.withColumn("antecedent", _antecedent())


def itemsets_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge monthly loads into the itemsets at 2% support; return the change log."""
    source = table_path(data_dir, "basket_lines")
    output = scratch_path(spark, "itemsets")
    table = merge_monthly_loads(spark, source, output, support=0.02, min_count=10)
    month = F.expr("make_date(load div 100, load % 100, 1)").alias("load_month")
    return table.changes().select(month, _itemset(), "action", "old_freq", "new_freq")


def census_class_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine class association rules that predict income from categorical census features."""
    records = read_records(spark, data_dir)
    return tables.mine_class_rules(
        records,
        census.TEXT_FEATURES,
        census.LABEL,
        SupportThreshold(0.02),
        MIN_CONFIDENCE,
    )
