"""Streaming jobs over basket lines. Redelivered baskets are deduplicated by ``basket_id``."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.operators.patterns.counting import count_items, merge_duplicate_baskets
from basketwood.operators.patterns.incremental import IncrementalItemsets
from basketwood.operators.patterns.mining import (
    SupportThreshold,
    drop_rare_items,
    frequent_items,
    mine_frequent_itemsets,
)
from basketwood.operators.patterns.rules import rules_from_itemsets
from basketwood.sources.baskets import parse_baskets
from basketwood.sources.tables import SCHEMAS
from basketwood.storage.versioned import KeyedTable, VersionedTable, month_partition
from basketwood.streaming.ledger import Ledger

# A threshold is a product of doubles, so rounding can push it just above an integer basket count.
_JUST_UNDER_ONE = 1 - 1e-9


def _open_basket_ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger(spark, f"{folder}/baskets", SCHEMAS["basket_lines"], key="basket_id")


def _drop_null_lines(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(F.isnotnull("line"))


class CurrentRulesJob:
    """Maintains a table of association rules over all baskets received so far.

    While the minimum support count is 1, every subset of every basket is frequent. The first write
    is deferred until that count exceeds 1, so that a large early basket can't stall the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        support: float = 0.05,
        confidence: float = 0.6,
    ):
        self.folder = folder
        self._threshold = SupportThreshold(support)
        self._confidence = confidence
        self._ledger = _open_basket_ledger(spark, folder)
        self._itemsets = IncrementalItemsets(
            spark, f"{folder}/itemsets", self._threshold
        )
        schema = "antecedent array<string>, consequent string, freq bigint, confidence double"
        self._rules = VersionedTable(spark, f"{folder}/rules", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge new baskets into the itemset counts and recompute the rules."""
        new_df = self._ledger.admit(batch_id, _drop_null_lines(batch_df))
        if self._itemsets.last_load < 0:
            new_df = self._ledger.rows()
            if self._threshold.of(new_df.count()) == 1:
                return
        history_df = parse_baskets(self._ledger.rows_before(batch_id))
        self._itemsets.merge(
            parse_baskets(new_df, F.lit(batch_id).alias("load")), history_df
        )
        rules_df = rules_from_itemsets(self._itemsets.itemsets(), self._confidence)
        self._rules.replace(batch_id, rules_df)

    def rules(self) -> DataFrame:
        """Return the stored rules, or mine them on demand if the table hasn't been written yet."""
        if self._rules.version < 0:
            itemsets_df = mine_frequent_itemsets(
                parse_baskets(self._ledger.rows()), self._threshold
            )
            return rules_from_itemsets(itemsets_df, self._confidence).select(
                self._rules.columns
            )
        return self._rules.read()


class DailyItemCountsJob:
    """Counts baskets and items per sale date, quarantining undated and late-arriving baskets."""

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int = 168):
        self.folder = folder
        self._max_delay = timedelta(hours=max_delay_hours)
        self._ledger = _open_basket_ledger(spark, folder)
        # The row with a null item holds the day's total basket count.
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "sold_day date, item string, freq bigint",
            lambda df: df.groupBy("sold_day", "item").agg(F.sum("freq").alias("freq")),
            partition=month_partition("sold_day"),
        )
        self._set_aside = VersionedTable(
            spark, f"{folder}/set_aside", f"{SCHEMAS['basket_lines']}, reason string"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add new baskets to the daily counts."""
        is_late = F.col("received_at") - F.col("sold_at") > F.lit(self._max_delay)
        reason = F.when(F.isnull("sold_at"), "undated").when(is_late, "late")
        new_df = self._ledger.admit(batch_id, _drop_null_lines(batch_df)).withColumn(
            "reason", reason
        )
        self._set_aside.append(batch_id, new_df.filter(F.isnotnull("reason")))

        sold_day = F.to_date("sold_at").alias("sold_day")
        valid_df = parse_baskets(new_df.filter(F.isnull("reason")), sold_day)
        self._counts.upsert(
            batch_id, count_items(valid_df, ["sold_day"], with_total=True)
        )

    def frequent_items(self, support: float) -> DataFrame:
        """Return each day's items that meet the minimum support, with the ``day_baskets`` total."""
        items_df = frequent_items(
            self._counts.current(), SupportThreshold(support), ["sold_day"]
        )
        return items_df.withColumnRenamed("baskets", "day_baskets")

    def set_aside(self) -> DataFrame:
        """Return the quarantined baskets, with the ``reason`` they weren't counted."""
        return self._set_aside.read()


class SlidingItemsetsJob:
    """Maintains frequent itemsets over sliding windows of whole weeks, starting every Monday."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: SupportThreshold = SupportThreshold(support=0.05, count=10),
        weeks: int = 4,
    ):
        self.folder = folder
        self._threshold = threshold
        self._span = range(weeks)
        self._ledger = _open_basket_ledger(spark, folder)
        weekly_schema = "week date, items array<string>, copies bigint"
        self._weekly = VersionedTable(spark, f"{folder}/weeks", weekly_schema, "week")
        itemset_schema = (
            "window_start date, items array<string>, freq bigint, baskets bigint"
        )
        self._itemsets = VersionedTable(
            spark, f"{folder}/itemsets", itemset_schema, "window_start"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute itemsets only for windows with new baskets, however late they arrive."""
        new_df = self._ledger.admit(
            batch_id, _drop_null_lines(batch_df).filter(F.isnotnull("sold_at"))
        )
        if batch_id <= self._itemsets.version:
            return
        merged_df = merge_duplicate_baskets(parse_baskets(new_df, _week()), ["week"])
        self._weekly.append(batch_id, merged_df.hint("rebalance", "week"))
        weeks = map(date.fromisoformat, self._weekly.partitions_written_by(batch_id))
        affected_windows = sorted(
            {week - timedelta(weeks=offset) for week in weeks for offset in self._span}
        )
        if affected_windows:
            partitions = [start.isoformat() for start in affected_windows]
            self._itemsets.replace(batch_id, self._mine(affected_windows), partitions)

    def itemsets(self) -> DataFrame:
        """Return the stored itemsets, with ``window_start`` and the window's ``baskets`` count."""
        return self._itemsets.read()

    def _mine(self, window_starts: list[date]) -> DataFrame:
        weeks = {
            start + timedelta(weeks=offset)
            for start in window_starts
            for offset in self._span
        }
        baskets_df = self._weekly.read([week.isoformat() for week in weeks])
        # An item that meets the minimum support in a window meets it in at least one of its weeks.
        # Pruning the other items leaves few distinct baskets per week to explode into windows.
        weekly_threshold = SupportThreshold(self._threshold.support * _JUST_UNDER_ONE)
        pruned_df = drop_rare_items(baskets_df, weekly_threshold, ["week"])
        weekly_df = merge_duplicate_baskets(pruned_df, ["week"])
        windowed_df = weekly_df.select(self._window_start(), "items", "copies")
        affected_df = windowed_df.filter(F.col("window_start").isin(window_starts))
        return mine_frequent_itemsets(affected_df, self._threshold, by=["window_start"])

    def _window_start(self) -> Column:
        """Explode each row into one row per window that contains its ``week``."""
        window_starts = (F.date_sub("week", 7 * offset) for offset in self._span)
        return F.explode(F.array(*window_starts)).alias("window_start")


def _week() -> Column:
    return F.trunc("sold_at", "week").alias("week")
