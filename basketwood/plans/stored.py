"""Rules and counts from the stored itemsets of past runs whose source baskets are unavailable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.functions.items import format_itemset
from basketwood.jobs.mining import derive_rules
from basketwood.operators.joins import lookup_join
from basketwood.operators.patterns import counting, rules
from basketwood.plans.inputs import MIN_CONFIDENCE, read_baskets
from basketwood.sources.tables import read_table, table_path
from basketwood.storage.scratch import materialize, scratch_path

_RUN_KEY = ["run_id"]


def _itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_itemsets = read_table(spark, data_dir, "stored_itemsets").withColumnRenamed(
        "itemset", "items"
    )
    return rules.deduplicate_itemsets(stored_itemsets, _RUN_KEY)


def stored_itemset_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule derivation job end to end and return each run's high-confidence rules."""
    source = table_path(data_dir, "stored_itemsets")
    run = derive_rules(spark, source, scratch_path(spark, "rules"), MIN_CONFIDENCE)
    return (
        run.read("rules")
        .withColumn("antecedent", format_itemset("antecedent"))
        .drop("freq")
    )


def rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every stored itemset into each possible antecedent and single-item consequent."""
    candidates = rules.generate_rule_candidates(_itemsets(spark, data_dir))
    antecedent = format_itemset("antecedent").alias("antecedent")
    return candidates.select(*_RUN_KEY, antecedent, "consequent", "freq")


def itemset_support_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and support of each itemset, keyed by run and sorted items."""
    stored_itemsets = read_table(spark, data_dir, "stored_itemsets")
    basket_counts = stored_itemsets.groupBy(*_RUN_KEY).agg(
        F.max("run_baskets").alias("baskets")
    )
    return lookup_join(_itemsets(spark, data_dir), basket_counts, _RUN_KEY).select(
        *_RUN_KEY,
        format_itemset("items").alias("itemset"),
        F.size("items").alias("item_count"),
        "freq",
        (F.col("freq") / F.col("baskets")).alias("support"),
    )


def rule_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's itemsets, candidates, scored and kept rules to show drop-off by stage."""
    itemsets = materialize(_itemsets(spark, data_dir))
    scored_rules = rules.score_candidates(itemsets, _RUN_KEY)
    return rules.count_by_stage(itemsets, scored_rules, MIN_CONFIDENCE, _RUN_KEY)


def stored_itemset_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the frequency and support of every stored itemset against the current baskets."""
    run_count = F.count("*").alias("runs")
    stored_itemsets = materialize(
        _itemsets(spark, data_dir).groupBy("items").agg(run_count)
    )
    baskets = read_baskets(spark, data_dir)
    freq = F.coalesce("freq", F.lit(0))
    return stored_itemsets.join(
        counting.count_itemsets(baskets, stored_itemsets), "items", "left"
    ).select(
        format_itemset("items").alias("itemset"),
        "runs",
        freq.alias("freq_now"),
        F.try_divide(freq, F.lit(counting.count_baskets(baskets))).alias("support_now"),
    )
