"""Jobs that mine frequent itemsets and derive association rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.concurrency import run_concurrently
from basketwood.operators.patterns.applying import backtest, evaluate_rules
from basketwood.operators.patterns.counting import merge_duplicate_baskets
from basketwood.operators.patterns.incremental import IncrementalItemsets
from basketwood.operators.patterns.mining import (
    SupportThreshold,
    drop_rare_items,
    mine_frequent_itemsets,
    mine_distinct,
)
from basketwood.operators.patterns.rules import (
    filter_by_confidence,
    deduplicate_itemsets,
    generate_rule_candidates,
    rules_from_itemsets,
    score_candidates,
    get_singleton_items,
    count_by_stage,
)
from basketwood.sources.baskets import (
    format_itemset_lines,
    parse_baskets,
    format_rule_lines,
)
from basketwood.sources.lines import read_lines_without_ids
from basketwood.sources.tables import read_parquet
from basketwood.storage.runs import Run, as_table, as_text, publish
from basketwood.storage.scratch import materialize

_RULE_COLUMNS = ("antecedent", "consequent", "freq", "confidence")


def mine_itemsets(
    spark: SparkSession,
    source: str,
    output: str,
    support: float = 0.3,
    separator: str = " ",
) -> Run:
    """Mine frequent itemsets from basket files and store them for later rule generation.

    Writes the ``itemsets`` table. Each row also includes the total number of baskets mined.
    """
    baskets = parse_baskets(read_lines_without_ids(spark, source), separator=separator)
    with publish(spark, output) as run:
        run.write(
            itemsets=as_table(
                mine_frequent_itemsets(baskets, SupportThreshold(support))
            )
        )
        run.report["support"] = support
    return run


def mine_rules(
    spark: SparkSession,
    source: str,
    output: str,
    support: float = 0.3,
    confidence: float = 0.6,
    separator: str = " ",
) -> Run:
    """Mine basket files for frequent itemsets and association rules.

    Writes the ``itemsets`` and ``rules`` tables and the ``itemset_report`` and ``rule_report``
    text outputs. Reports the counts of itemsets, candidates, scored rules and retained rules.
    As a cross-check, rules are computed both from the baskets and from the stored itemsets alone.
    Nothing is published unless the results match.
    """
    threshold = SupportThreshold(support)
    baskets = parse_baskets(read_lines_without_ids(spark, source), separator=separator)
    baskets = materialize(merge_duplicate_baskets(drop_rare_items(baskets, threshold)))
    with publish(spark, output) as run:
        run.write(itemsets=as_table(mine_distinct(baskets, threshold)))
        itemsets = run.read("itemsets")
        scored_from_baskets, scored_from_itemsets = run_concurrently(
            spark,
            [
                lambda: evaluate_rules(generate_rule_candidates(itemsets), baskets),
                lambda: materialize(score_candidates(itemsets)),
            ],
        )
        rules = filter_by_confidence(scored_from_itemsets, confidence)
        require_same_rules(filter_by_confidence(scored_from_baskets, confidence), rules)
        run.write(
            rules=as_table(rules.select(*_RULE_COLUMNS)),
            itemset_report=as_text(format_itemset_lines(itemsets)),
            rule_report=as_text(format_rule_lines(rules), "style"),
        )
        run.report |= (
            count_by_stage(itemsets, scored_from_itemsets, confidence).first().asDict()
        )
    return run


def require_same_rules(left: DataFrame, right: DataFrame) -> None:
    """Raise ``RuntimeError`` unless both DataFrames have the same rules and confidences."""
    rule_columns = ("antecedent", "consequent", "confidence")
    signed_rules = left.select(*rule_columns, F.lit(1).alias("sign")).union(
        right.select(*rule_columns, F.lit(-1))
    )
    mismatch = (
        signed_rules.groupBy(*rule_columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"the two derivations disagree on {mismatch.antecedent} => {mismatch.consequent}"
        )


def derive_rules(
    spark: SparkSession, source: str, output: str, confidence: float = 0.6
) -> Run:
    """Derive association rules from a table of stored itemsets, without mining again.

    The table needs ``items`` (or ``itemset``), with items in any order, and ``freq``. If it has a
    ``run_id``, each run is processed independently. Writes the ``rules`` table and reports how many
    candidates were dropped because their antecedent wasn't stored.
    """
    stored_itemsets = spark.read.parquet(source).withColumnRenamed("itemset", "items")
    group_columns = [name for name in stored_itemsets.columns if name == "run_id"]
    itemsets = materialize(deduplicate_itemsets(stored_itemsets, group_columns))
    scored = materialize(score_candidates(itemsets, group_columns))
    with publish(spark, output) as run:
        run.write(
            rules=as_table(
                filter_by_confidence(scored, confidence).select(
                    *group_columns, *_RULE_COLUMNS
                )
            )
        )
        run.report |= count_by_stage(itemsets, scored, confidence).first().asDict()
        run.report["lacking_antecedent"] = (
            run.report["candidates"] - run.report["scored_rules"]
        )
    return run


def backtest_rules(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: str,
    support: float = 0.01,
    confidence: float = 0.6,
    min_count: int = 10,
) -> Run:
    """Mine rules from baskets received before ``cutoff`` and backtest them on the rest.

    Uses leave-one-out evaluation on the items of each test basket. Writes the ``rules`` and
    ``items`` tables, and reports the share of all trials that produced any recommendation,
    recommended the held-out item, and ranked that item first.
    """
    lines = read_parquet(spark, source)
    is_before_cutoff = F.col("received_at") < date.fromisoformat(cutoff)
    train_baskets, test_baskets = (
        parse_baskets(lines.filter(condition))
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    itemsets = materialize(
        mine_frequent_itemsets(train_baskets, SupportThreshold(support, min_count))
    )
    with publish(spark, output) as run:
        run.write(
            rules=as_table(
                rules_from_itemsets(itemsets, confidence).select(*_RULE_COLUMNS)
            )
        )
        run.write(
            items=as_table(
                backtest(test_baskets, run.read("rules"), get_singleton_items(itemsets))
            )
        )
        shares = (
            F.try_divide(F.sum(name), F.sum("trials")).alias(f"{name}_share")
            for name in ("answered", "hits", "first_hits")
        )
        run.report |= run.read("items").agg(*shares).first().asDict()
    return run


def merge_monthly_loads(
    spark: SparkSession,
    source: str,
    output: str,
    support: float = 0.02,
    min_count: int = 10,
) -> IncrementalItemsets:
    """Incrementally update a stored itemset table and its change log from a table of basket lines.

    Each calendar month of ``received_at`` is one load, numbered like 202501, and must be complete
    when it is first processed. Months that are already merged are skipped.
    """
    table = IncrementalItemsets(
        spark, output, SupportThreshold(support, min_count), log_changes=True
    )
    year, month = divmod(table.last_load, 100)
    # Filter on the raw column so that predicate pushdown can skip the files of merged months.
    next_month = date(year + month // 12, month % 12 + 1, 1) if year > 0 else None
    is_new = F.col("received_at") >= next_month if next_month else F.lit(True)
    load_id = (F.year("received_at") * 100 + F.month("received_at")).alias("load")
    lines = read_parquet(spark, source)
    table.merge(
        parse_baskets(lines.filter(is_new), load_id),
        parse_baskets(lines.filter(~is_new)),
    )
    return table
