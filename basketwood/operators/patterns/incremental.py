"""Incrementally maintain exact frequent itemsets, mostly without rescanning historical baskets.

The stored table has exact counts for all items, the frequent itemsets, and their *negative border*:
infrequent itemsets whose proper subsets are all frequent. No other itemset can become frequent
unless a border itemset does first. A load therefore only increments the stored counts, and history
is scanned only for itemsets that are new to the border. Only globally frequent itemsets are
extended, so the cost scales with the result size regardless of skew in any single load.

The border covers every pair of frequent items, so this suits up to a few thousand frequent items.
"""

import operator
from collections.abc import Mapping
from functools import cache, partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.functions.columns import collection_literal
from basketwood.operators.patterns.counting import (
    count_itemsets,
    generate_candidate_itemsets,
    count_items,
    keep_items,
    merge_duplicate_baskets,
)
from basketwood.operators.patterns.mining import SupportThreshold, mine_distinct
from basketwood.operators.patterns.rules import generate_rule_candidates
from basketwood.storage.scratch import materialize
from basketwood.storage.versioned import VersionedTable

# Sentinel load number for data already included in the stored table.
_BASELINE_LOAD = -1


class _PendingLoads:
    """Uncommitted loads. ``freqs`` holds a baseline count, then a running total per load."""

    def __init__(
        self,
        baseline_count: int,
        load_sizes: Mapping[int, int],
        threshold: SupportThreshold,
    ):
        self.numbers = [_BASELINE_LOAD, *sorted(load_sizes)]
        self.baskets = list(
            accumulate(map(load_sizes.get, self.numbers[1:]), initial=baseline_count)
        )
        self._threshold = threshold

    def totals(self, *counts: DataFrame) -> DataFrame:
        """Aggregate DataFrames of ``load``, ``items`` and ``freq`` into cumulative ``freqs``."""
        freqs_through_load = (
            F.when(F.col("load") <= load, F.col("freq")).otherwise(0)
            for load in self.numbers
        )
        grouped = reduce(DataFrame.unionByName, counts).groupBy("items")
        return materialize(
            grouped.agg(F.array(*map(F.sum, freqs_through_load)).alias("freqs"))
        )

    def frequent_count(self, step: int) -> Column:
        """Return an itemset's count after ``step`` loads, or null if it is below the threshold."""
        freq = F.col("freqs")[step]
        return F.when(freq >= self._threshold.of(self.baskets[step]), freq)

    def ever_frequent(self, totals: DataFrame) -> DataFrame:
        """Return the itemsets that are frequent after at least one pending load."""
        conditions = (
            self.frequent_count(step).isNotNull()
            for step in range(1, len(self.numbers))
        )
        return totals.filter(reduce(operator.or_, conditions)).select("items")


class IncrementalItemsets:
    """An incrementally updated table of frequent itemsets, with an optional change log."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: SupportThreshold,
        log_changes: bool = False,
    ):
        self._threshold = threshold
        self._log_changes = log_changes
        self._table = VersionedTable(
            spark, f"{folder}/counts", "items array<string>, freq bigint"
        )
        self._log = VersionedTable(
            spark,
            f"{folder}/changes",
            "load bigint, items array<string>, action string, old_freq bigint, new_freq bigint",
        )

    @property
    def last_load(self) -> int:
        """The last committed load number, or -1 if none has been committed."""
        return self._table.version

    def itemsets(self) -> DataFrame:
        """Return the frequent itemsets across all committed loads."""
        return self._table.read().filter(
            F.col("freq") >= self._threshold.of(self._baskets())
        )

    def changes(self) -> DataFrame:
        """Return the change log of frequent itemset inserts, updates and deletes per load."""
        return self._log.read()

    def merge(self, loads: DataFrame, history: DataFrame) -> None:
        """Apply pending loads in order, committing after each.

        ``loads`` contains baskets with a zero-based ``load`` number; committed loads are skipped.
        ``history`` contains the baskets of all committed loads. Pending loads share the same scans,
        so backfilling many costs little more than applying one.
        """
        pending = loads.filter(F.col("load") > self.last_load)
        counts = materialize(count_items(pending, ["load"], with_total=True))
        load_sizes = dict(
            counts.filter(F.isnull("item")).select("load", "freq").collect()
        )
        if not load_sizes:
            return
        pending_loads = _PendingLoads(self._baskets(), load_sizes, self._threshold)
        item_totals = pending_loads.totals(
            counts.dropna().select("load", F.array("item").alias("items"), "freq"),
            _mark_as_baseline(self._table.read().filter(F.size("items") == 1)),
        )
        totals = self._count_combinations(pending, history, item_totals, pending_loads)
        for step in range(1, len(pending_loads.numbers)):
            self._commit(totals, pending_loads, step)

    def _baskets(self) -> int:
        return self._table.notes.get("baskets", 0)

    def _count_combinations(
        self,
        pending: DataFrame,
        history: DataFrame,
        item_totals: DataFrame,
        loads: _PendingLoads,
    ) -> DataFrame:
        """Extend ``item_totals`` with totals for all itemsets up to each load's negative border."""
        frequent_items = loads.ever_frequent(item_totals)
        has_history = loads.baskets[0] > 0
        if has_history:
            tracked = materialize(self._worth_watching())
            new_baskets = _compact_baskets(
                pending, frequent_items.union(tracked.select("items"))
            )
        else:
            new_baskets = _compact_baskets(pending, frequent_items)
            tracked = materialize(_with_zero_freq(self._head_start(new_baskets, loads)))

        @cache
        def get_all_baskets() -> DataFrame:
            return (
                new_baskets.union(
                    _compact_baskets(_mark_as_baseline(history), frequent_items)
                )
                if has_history
                else new_baskets
            )

        count_by_load = partial(count_itemsets, by=["load"])
        totals = item_totals.union(
            loads.totals(
                _mark_as_baseline(tracked), count_by_load(new_baskets, tracked)
            )
        )
        while True:
            candidates = generate_candidate_itemsets(loads.ever_frequent(totals))
            uncounted = materialize(candidates.join(totals, "items", "left_anti"))
            if uncounted.isEmpty():
                return totals
            totals = totals.union(
                loads.totals(
                    _mark_as_baseline(_with_zero_freq(uncounted)),
                    count_by_load(get_all_baskets(), uncounted),
                )
            )

    def _worth_watching(self) -> DataFrame:
        """Return stored multi-item itemsets whose immediate subsets all reach half the threshold.

        Tracking these avoids rescanning history when support fluctuates around the threshold.
        """
        stored = self._table.read()
        near_frequent = stored.filter(
            2 * F.col("freq") >= self._threshold.of(self._baskets())
        )
        matches = generate_rule_candidates(stored).join(
            near_frequent.toDF("antecedent", "subset_freq"), "antecedent"
        )
        items = F.sort_array(F.array_append("antecedent", F.col("consequent"))).alias(
            "items"
        )
        subset_counts = matches.groupBy(items, "freq").count()
        return subset_counts.filter(F.col("count") == F.size("items")).drop("count")

    def _head_start(self, new_baskets: DataFrame, loads: _PendingLoads) -> DataFrame:
        """Seed candidates by mining the first 1, 2, 4, ... and all loads, avoiding most passes."""
        last_step = len(loads.numbers) - 1
        seed_steps = {last_step, *(1 << bit for bit in range(last_step.bit_length()))}
        cutoffs = collection_literal(
            [loads.numbers[step] for step in sorted(seed_steps)], "array<bigint>"
        )
        prefixes = new_baskets.withColumn("end", F.explode(cutoffs)).filter(
            F.col("load") <= F.col("end")
        )
        frequent_itemsets = mine_distinct(
            materialize(merge_duplicate_baskets(prefixes, ["end"])),
            self._threshold,
            ["end"],
        )
        return frequent_itemsets.filter(F.size("items") > 1).select("items").distinct()

    def _commit(self, totals: DataFrame, loads: _PendingLoads, step: int) -> None:
        load = loads.numbers[step]
        # Write the change log first, because the table commit marks the load as complete.
        if self._log_changes:
            old = loads.frequent_count(step - 1)
            new = loads.frequent_count(step)
            action = (
                F.when(old.isNull(), "insert")
                .when(new.isNull(), "delete")
                .otherwise("update")
            )
            changes = totals.filter(~old.eqNullSafe(new)).select(
                F.lit(load).cast("long"), "items", action, old, new
            )
            self._log.append(load, changes.toDF(*self._log.columns))
        counts = totals.select("items", F.col("freqs")[step].alias("freq"))
        self._table.replace(load, counts, notes={"baskets": loads.baskets[step]})


def _mark_as_baseline(df: DataFrame) -> DataFrame:
    return df.withColumn("load", F.lit(_BASELINE_LOAD))


def _with_zero_freq(itemsets: DataFrame) -> DataFrame:
    return itemsets.withColumn("freq", F.lit(0).cast("long"))


def _compact_baskets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Filter baskets to the items in ``itemsets``, then merge duplicates within each load."""
    items = itemsets.select(F.explode("items").alias("item")).distinct()
    return materialize(merge_duplicate_baskets(keep_items(baskets, items), ["load"]))
