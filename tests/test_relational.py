"""Tests for lookup joins, running totals and train/test splits."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketwood.operators.joins import lookup_join
from basketwood.operators.splits import TrainTestSplit
from basketwood.operators.totals import with_running_totals
from basketwood.sources.tables import create_local_df
from tests.support import assert_same_rows, column, physical_plan


@pytest.fixture
def skewed(spark):
    """Return rows with skewed keys: a third are 0, a third null, and the rest span 50 values."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END")
    return spark.range(900, numPartitions=8).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    rows = [(0, "hot"), (0, "hot too"), (7, "cold"), (99, "unused"), (None, "never")]
    return create_local_df(spark, rows, "key bigint, value string")


def test_small_lookup_table_is_broadcast(skewed, lookup):
    assert "Exchange hashpartitioning" not in physical_plan(
        lookup_join(skewed, lookup, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, lookup, as_if_large, how):
    joined = lookup_join(skewed, lookup, ["key"], how)
    assert "_salt" in physical_plan(joined)
    assert_same_rows(joined.collect(), skewed.join(lookup, "key", how).collect())


def test_salted_join_matches_int_and_bigint_keys(skewed, lookup, as_if_large):
    int_key_lookup = lookup.withColumn("key", F.col("key").cast("int"))
    joined = lookup_join(skewed, int_key_lookup, ["key"])
    assert_same_rows(joined.collect(), skewed.join(int_key_lookup, "key").collect())


def test_sliced_running_totals_match_window_sums(skewed, as_if_large):
    df = skewed.dropna()
    window = Window.partitionBy("key")
    totals = with_running_totals(df, ["key"], ["id"], {"sum": F.col("id")})
    assert max(column(totals.groupBy("slice").count().select("count"))) < 100
    expected = df.select(
        "*", F.sum("id").over(window.orderBy("id")), F.sum("id").over(window)
    )
    assert_same_rows(totals.drop("slice").collect(), expected.collect())


def test_keyed_split_depends_only_on_key_seed_and_weights(spark):
    def collect_train_keys(df, split):
        return set(column(df.filter(split.by_key(F.col("id")) == "train")))

    initial_keys = collect_train_keys(
        spark.range(4000, numPartitions=1), TrainTestSplit()
    )
    extended_keys = collect_train_keys(
        spark.range(8000).repartition(7), TrainTestSplit(7, 3)
    )
    assert initial_keys == {key for key in extended_keys if key < 4000}
    assert len(initial_keys) == pytest.approx(2800, abs=120)
    assert initial_keys != collect_train_keys(spark.range(4000), TrainTestSplit(seed=1))
    assert len(collect_train_keys(spark.range(4000), TrainTestSplit(1, 0))) == 4000
