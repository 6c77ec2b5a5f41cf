"""Tests for itemset mining, counting and rules against hand-computed and brute-force results."""

import heapq
import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketwood import limits
from basketwood.operators.patterns import bitmaps, top
from basketwood.operators.patterns.counting import count_itemsets
from basketwood.operators.patterns.incremental import IncrementalItemsets
from basketwood.operators.patterns.mining import (
    SupportThreshold,
    run_fp_growth,
    mine_frequent_itemsets,
    estimate_frequent_itemsets,
)
from basketwood.operators.patterns.rules import rules_from_itemsets
from basketwood.plans import mining
from basketwood.plans.mining_sql import FREQUENT_ITEMSETS, RANKED_FREQUENT_ITEMSETS
from basketwood.sources.tables import create_local_df, table_path
from basketwood.storage.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_baskets_df,
    collect_itemset_counts,
    enumerate_itemsets,
    run_sql,
)

TEN_BASKETS = ["abc", "abc", "abcd", "ab", "ad", "bc", "bd", "c", "de", "e"]
LONG_BASKET = [f"i{number:03d}" for number in range(300)]


def generate_random_baskets(count, seed=0, items="abcdefghij"):
    rng = random.Random(seed)
    return [
        [item for rank, item in enumerate(items) if rng.random() < 0.7 * 0.85**rank]
        for _ in range(count)
    ]


weighted_baskets = st.lists(
    st.tuples(st.lists(st.sampled_from("abcdef"), unique=True), st.integers(1, 70)),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(weighted_baskets, st.integers(1, 80))
def test_bitmap_mining_and_counting_match_brute_force(weighted, min_count):
    items, weights = zip(*weighted)
    table = pa.table({"items": pa.array(items, bitmaps.ITEMS_TYPE), "copies": weights})
    all_counts = enumerate_itemsets(
        basket for basket, count in weighted for _ in range(count)
    )
    mined = {
        tuple(sorted(itemset)): count
        for itemset, count in bitmaps.mine(table, min_count, None)
    }
    assert mined == {
        itemset: count for itemset, count in all_counts.items() if count >= min_count
    }
    counts = bitmaps.ItemsetCounter(
        pa.array([*all_counts, ["z"]], bitmaps.ITEMS_TYPE)
    ).count(table)
    assert {
        tuple(row["items"]): row["freq"] for row in counts.to_pylist()
    } == all_counts


def test_support_and_confidence_thresholds_are_inclusive(spark):
    itemsets = materialize(
        mine_frequent_itemsets(
            create_baskets_df(spark, TEN_BASKETS), SupportThreshold(0.3)
        )
    )
    expected = {"a": 5, "b": 6, "c": 5, "d": 4, "ab": 4, "ac": 3, "bc": 4, "abc": 3}
    assert collect_itemset_counts(itemsets) == {
        tuple(items): freq for items, freq in expected.items()
    }
    rules = rules_from_itemsets(itemsets, 0.75).collect()
    confidences = {
        ("".join(rule.antecedent), rule.consequent): rule.confidence for rule in rules
    }
    assert confidences == {
        ("ac", "b"): 1.0,
        ("a", "b"): 0.8,
        ("c", "b"): 0.8,
        ("ab", "c"): 0.75,
        ("bc", "a"): 0.75,
    }


def test_support_threshold_uses_floating_point_multiplication():
    assert SupportThreshold(0.07).of(100) == 8
    assert SupportThreshold(0.01, count=10).of(100) == 10
    with pytest.raises(ValueError, match="support"):
        SupportThreshold(30)


@pytest.mark.parametrize("baskets", [[], ["", ""], ["a", "", ""]])
def test_empty_baskets_count_toward_total_but_yield_no_itemsets(spark, baskets):
    assert mine_frequent_itemsets(
        create_baskets_df(spark, baskets), SupportThreshold(0.5)
    ).isEmpty()


def test_sharded_mining_matches_brute_force_and_fp_growth(spark, set_limit):
    set_limit(limits.SHARD_ITEMS, 300)
    baskets = generate_random_baskets(4000) + [list("cj")] * 2000
    baskets_df = create_baskets_df(spark, baskets)
    itemsets = materialize(mine_frequent_itemsets(baskets_df, SupportThreshold(0.02)))
    assert collect_itemset_counts(itemsets) == enumerate_itemsets(baskets, 120)

    fp_growth_itemsets, fp_growth_rules = run_fp_growth(
        baskets_df, 0.02, 0.6, partitions=3
    )
    assert collect_itemset_counts(fp_growth_itemsets) == collect_itemset_counts(
        itemsets
    )
    actual, expected = (
        rules.select("antecedent", "consequent", "confidence").collect()
        for rules in (rules_from_itemsets(itemsets, 0.6), fp_growth_rules)
    )
    assert_same_rows(actual, expected)


def test_repeated_long_basket_is_not_frequent_in_any_shard(spark, set_limit):
    set_limit(limits.SHARD_ITEMS, 300)
    short_baskets = generate_random_baskets(4000)
    baskets_df = create_baskets_df(
        spark, short_baskets + [LONG_BASKET] * 150
    ).withColumn("store", F.lit(1))
    itemsets = mine_frequent_itemsets(
        baskets_df, SupportThreshold(count=200), by=["store"]
    )
    assert collect_itemset_counts(itemsets) == enumerate_itemsets(short_baskets, 200)


def test_skewed_groups_are_mined_independently(spark, set_limit):
    set_limit(limits.SHARD_ITEMS, 300)
    stores = {
        1: generate_random_baskets(3000),
        2: generate_random_baskets(40, items="jihgf"),
        3: [["a"]],
    }
    rows = [(store, basket) for store, baskets in stores.items() for basket in baskets]
    baskets_df = create_local_df(spark, rows, "store int, items array<string>")
    threshold = SupportThreshold(0.05, 4)
    itemsets = materialize(mine_frequent_itemsets(baskets_df, threshold, by=["store"]))
    for store, baskets in stores.items():
        expected = enumerate_itemsets(baskets, threshold.of(len(baskets)))
        assert (
            collect_itemset_counts(itemsets.filter(F.col("store") == store)) == expected
        )


@pytest.mark.parametrize("shuffled", [False, True])
def test_counts_candidate_itemsets(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("as_if_large")
    baskets = generate_random_baskets(500)
    expected = enumerate_itemsets(baskets, 3)
    candidates = create_baskets_df(spark, [*expected, "az", "z"])
    assert (
        collect_itemset_counts(
            count_itemsets(create_baskets_df(spark, baskets), candidates)
        )
        == expected
    )


@pytest.mark.parametrize("ranked", [0, 4, 100])
def test_shuffled_group_counts_are_independent_of_ranked_item_limit(
    spark, as_if_large, set_limit, ranked
):
    set_limit(limits.RANKED_ITEMS, ranked)
    months = {
        1: generate_random_baskets(300),
        None: [*generate_random_baskets(200, seed=1), list("abcdefghij")],
    }
    rows = [
        (month, [*items, "unwanted"], 3) for month in months for items in months[month]
    ]
    schema = "month long, items array<string>, copies long"
    baskets_df = create_local_df(spark, [*rows, (2, [], 1)], schema).repartition(3)
    candidates = create_baskets_df(
        spark, [*enumerate_itemsets(["abcdefghij"], 1), "az", "z"]
    )
    counts = materialize(count_itemsets(baskets_df, candidates, ["month"]))
    for month, baskets in {**months, 2: []}.items():
        expected = {
            items: 3 * freq for items, freq in enumerate_itemsets(baskets, 1).items()
        }
        assert (
            collect_itemset_counts(counts.filter(F.col("month").eqNullSafe(month)))
            == expected
        )
    assert count_itemsets(baskets_df, create_baskets_df(spark, ["z"])).collect() == []
    assert count_itemsets(baskets_df.limit(0), candidates).collect() == []


def test_shuffle_volume_does_not_scale_with_basket_count(spark, as_if_large):
    sc = spark.sparkContext
    itemsets = list(enumerate_itemsets(["abcdefghij"], 1))

    def count_shuffle_records(num_baskets):
        tag = f"counting in {num_baskets} baskets"
        baskets_df = create_baskets_df(spark, generate_random_baskets(num_baskets))
        sc.addJobTag(tag)
        try:
            count_itemsets(baskets_df, create_baskets_df(spark, itemsets)).collect()
        finally:
            sc.removeJobTag(tag)
        jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = jvm_sc.statusTracker().getJobIdsForTag(tag)
        stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
        attempts = map(jvm_sc.statusStore().lastStageAttempt, stages)
        return sum(attempt.shuffleWriteRecords() for attempt in attempts)

    assert count_shuffle_records(20_000) < 1.5 * count_shuffle_records(200)


def test_sampled_supports_are_within_error_bounds(spark):
    baskets = sorted(generate_random_baskets(20_000, items="abcde"))
    bounds = {"absolute_error": 0.02, "relative_error": 0.1}
    estimates = estimate_frequent_itemsets(
        create_baskets_df(spark, baskets), 0.2, **bounds
    ).collect()
    estimates = {tuple(items): support for items, support in estimates}
    for itemset, count in enumerate_itemsets(baskets).items():
        support = count / len(baskets)
        if itemset in estimates:
            assert abs(estimates[itemset] - support) <= 0.02 + 0.1 * support
        else:
            assert support < 0.25


@pytest.mark.parametrize("leading_items", [(100,), (4, 11)])
def test_top_itemsets_match_brute_force(spark, monkeypatch, leading_items):
    monkeypatch.setattr(top, "_LEADING_ITEMS", leading_items)
    baskets = generate_random_baskets(200) + [list("wxyz")] * 50
    candidates = [
        (items, freq)
        for items, freq in enumerate_itemsets(baskets).items()
        if items[1:]
    ]
    expected = sorted(
        candidates, key=lambda entry: (-entry[1], len(entry[0]), entry[0])
    )[:40]
    ranked = top.mine_top_itemsets(create_baskets_df(spark, baskets), 40).collect()
    assert ranked == [
        (i + 1, list(items), freq) for i, (items, freq) in enumerate(expected)
    ]


def test_top_itemsets_of_one_long_basket_are_its_first_pairs(spark):
    ranked = top.mine_top_itemsets(
        create_baskets_df(spark, [LONG_BASKET]), 200
    ).collect()
    assert [row["items"] for row in ranked] == [
        ["i000", item] for item in LONG_BASKET[1:201]
    ]


def test_top_itemsets_with_large_k_and_uniformly_rare_items(spark, set_limit, tmp_path):
    set_limit(limits.SHARD_ITEMS, 50_000)
    rng = random.Random(0)
    baskets = [
        [f"{item:05d}" for item in rng.sample(range(30_000), 3)] for _ in range(300_000)
    ]
    candidates = (
        (-freq, len(items), items)
        for items, freq in enumerate_itemsets(baskets).items()
    )
    expected = heapq.nsmallest(2_500, (entry for entry in candidates if entry[1] > 1))
    pq.write_table(pa.table({"items": baskets}), tmp_path / "baskets.parquet")
    ranked = top.mine_top_itemsets(spark.read.parquet(str(tmp_path)), 2_500).collect()
    assert ranked == [
        (i + 1, list(items), -freq) for i, (freq, _, items) in enumerate(expected)
    ]


def test_top_500_itemsets_match_ranked_low_support_itemsets(spark, medium_tables):
    ranked = mining.top_itemsets(spark, medium_tables)
    assert_matches_sql(ranked, medium_tables, RANKED_FREQUENT_ITEMSETS)


@pytest.mark.parametrize("repeats", [1, 40])
def test_approximate_mining_finds_all_itemsets_well_above_threshold(
    spark, medium_tables, tmp_path, repeats
):
    lines = pq.read_table(table_path(medium_tables, "basket_lines"))
    pq.write_table(
        pa.concat_tables([lines] * repeats), tmp_path / "basket_lines.parquet"
    )
    (total,) = run_sql(medium_tables, "SELECT count(line) FROM basket_lines").fetchone()
    mined = run_sql(medium_tables, FREQUENT_ITEMSETS).fetchall()
    exact = {itemset: freq / total for itemset, _, freq in mined}
    estimates = (
        mining.approx_frequent_itemsets(spark, str(tmp_path))
        .drop("item_count")
        .collect()
    )
    assert {itemset for itemset in exact if exact[itemset] >= 0.025} <= dict(
        estimates
    ).keys()
    for itemset, support in estimates:
        assert exact[itemset] >= 0.015
        assert abs(support - exact[itemset]) <= 0.002 + 0.05 * exact[itemset]


def test_incremental_itemsets_stay_exact_and_read_history_only_when_needed(
    spark, tmp_path
):
    threshold, seen = SupportThreshold(0.2, 5), []
    loads = [
        (generate_random_baskets(3000, items="abcde"), False),
        (generate_random_baskets(600, seed=1, items="abcde"), False),
        ([["a", "x"]], False),
        ([list("dexy")] * 1200, True),
    ]
    for load_id, (baskets, needs_history) in enumerate(loads):
        history = create_baskets_df(spark, seen).coalesce(1)
        if not needs_history:
            history = history.filter(F.raise_error(F.lit("history was read")).isNull())
        table = IncrementalItemsets(spark, str(tmp_path), threshold)
        table.merge(
            create_baskets_df(spark, baskets).withColumn("load", F.lit(load_id)),
            history,
        )
        seen += baskets
        assert collect_itemset_counts(table.itemsets()) == enumerate_itemsets(
            seen, threshold.of(len(seen))
        )


def test_long_basket_repeated_in_one_load_is_counted_without_enumeration(
    spark, tmp_path
):
    table = IncrementalItemsets(spark, str(tmp_path), SupportThreshold(0.2))
    pair = LONG_BASKET[:2]
    first_load = create_baskets_df(spark, [["a"]] * 850 + [pair] * 150)
    table.merge(first_load.withColumn("load", F.lit(0)), create_baskets_df(spark, []))
    table.merge(
        create_baskets_df(spark, [LONG_BASKET] * 100).withColumn("load", F.lit(1)),
        first_load,
    )
    assert collect_itemset_counts(table.itemsets()) == {
        ("a",): 850
    } | enumerate_itemsets([pair] * 250)


@pytest.mark.parametrize("arrivals", [[1], [0, 1]])
def test_long_baskets_frequent_only_within_one_load_yield_no_itemsets(
    spark, tmp_path, arrivals
):
    rows = [(0, ["a", "b"])] * 5_000 + [
        (1, [*LONG_BASKET[:40], str(i)]) for i in range(10)
    ]
    loads = create_local_df(spark, rows, "load int, items array<string>")
    table = IncrementalItemsets(spark, str(tmp_path), SupportThreshold(0.02, 10))
    for max_load_id in arrivals:
        history = loads.filter(F.col("load") <= table.last_load)
        table.merge(loads.filter(F.col("load") <= max_load_id), history)
    assert collect_itemset_counts(table.itemsets()) == enumerate_itemsets(
        ["ab"] * 5_000
    )


def test_backtest_matches_leave_one_out_evaluation(spark, tmp_path):
    train = generate_random_baskets(400)
    test = [*generate_random_baskets(150, seed=1), [], ["z"], ["a", "z"]]
    rows = [(datetime(2025, 4, 30, 23), basket) for basket in train]
    rows += [(datetime(2025, 5, 1), basket) for basket in test]
    lines = [
        {"received_at": timestamp, "line": " ".join(basket)}
        for timestamp, basket in rows
    ]
    pq.write_table(pa.Table.from_pylist(lines), tmp_path / "basket_lines.parquet")

    counts = {
        frozenset(items): freq for items, freq in enumerate_itemsets(train, 10).items()
    }
    candidates = [(items, item) for items in counts for item in items if len(items) > 1]
    rules = [
        (-counts[items] / counts[items - {item}], item, items - {item})
        for items, item in candidates
    ]
    rules = sorted(rule for rule in rules if -rule[0] >= 0.6)
    metrics = [Counter() for _ in range(4)]
    for basket in test:
        for held_out in basket:
            rest = set(basket) - {held_out}
            suggested = [
                item
                for _, item, antecedent in rules
                if antecedent <= rest and item not in rest
            ]
            outcomes = (
                True,
                bool(suggested),
                held_out in suggested,
                held_out in suggested[:1],
            )
            for counter, outcome in zip(metrics, outcomes):
                counter[held_out] += outcome
    expected = [(item, *(counter[item] for counter in metrics)) for item in metrics[0]]
    assert_same_rows(
        mining.recommendation_backtest_job(spark, str(tmp_path)).collect(), expected
    )
    assert metrics[1].total() > metrics[2].total() > metrics[3].total() > 0


def test_incremental_loads_are_idempotent_and_log_changes(spark, tmp_path):
    rows = (
        [(0, ["a"])] * 3 + [(1, ["a", "b"])] * 2 + [(1, LONG_BASKET)] + [(5, ["b"])] * 9
    )
    loads = create_local_df(spark, rows, "load int, items array<string>")
    table = IncrementalItemsets(
        spark, str(tmp_path), SupportThreshold(0.5, 2), log_changes=True
    )
    for max_load_id in (0, 5, 5):
        history = loads.filter(F.col("load") <= table.last_load)
        table.merge(loads.filter(F.col("load") <= max_load_id), history)
    expected = [
        (0, ["a"], "insert", None, 3),
        (1, ["a"], "update", 3, 5),
        (5, ["a"], "delete", 5, None),
        (5, ["b"], "insert", None, 11),
    ]
    assert_same_rows(table.changes().collect(), expected)
