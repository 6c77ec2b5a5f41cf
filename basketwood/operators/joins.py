"""Skew-aware joins between a large table and a lookup table of unknown size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood import limits
from basketwood.storage.scratch import materialize

# Salt at most this many of the most frequent keys. Any other key has under 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000

_PROBES_PER_SALT = 100
_ROW_OVERHEAD_BYTES = 48
_LOCAL_ROWS = 10_000


def fits_broadcast(stored_df: DataFrame) -> bool:
    """Return whether a stored table's estimated size is within the broadcast threshold."""
    return _probe_size_bytes(stored_df) <= limits.BROADCAST_BYTES.of(
        stored_df.sparkSession
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` using an inner or left join.

    The lookup table's size is estimated first. A small table is broadcast to avoid shuffling
    ``df``; otherwise the join falls back to ``salted_join``.
    """
    return Lookup.of(lookup_df).join(df, join_keys, how)


class Lookup(NamedTuple):
    """A lookup table materialized and sized once, for reuse across ``lookup_join``-style joins."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize a table and estimate its size. Small local relations need no Spark job."""
        plan = df._jdf.queryExecution().optimizedPlan()
        if plan.nodeName() == "LocalRelation" and plan.data().size() <= _LOCAL_ROWS:
            return cls(
                df, sum(size for (size,) in df.select(_estimate_row_bytes()).collect())
            )
        stored_df = materialize(df)
        return cls(stored_df, _probe_size_bytes(stored_df))

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= limits.BROADCAST_BYTES.of(self.table.sparkSession)

    def join(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the lookup table using a broadcast or salted join."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(join_keys), how)
        return salted_join(df, self.table, join_keys, how)


def _probe_size_bytes(stored_df: DataFrame) -> int:
    """Estimate a table's size, reading only enough rows to check the broadcast threshold.

    A single task reads until the per-row overhead alone exceeds the threshold, so the check
    needs no shuffle and its cost is bounded regardless of table size.
    """
    threshold_bytes = limits.BROADCAST_BYTES.of(stored_df.sparkSession)
    head_df = stored_df.coalesce(1).limit(threshold_bytes // _ROW_OVERHEAD_BYTES + 1)
    return head_df.agg(F.sum(_estimate_row_bytes())).first()[0] or 0


def _estimate_row_bytes() -> Column:
    return F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle equi-join, salting hot keys (including null) to spread them across tasks.

    Each hot key gets one salt per ``GROUP_ROWS`` rows, and its lookup rows are replicated once
    per salt. The salt is derived from the input partition ID rather than a random number, so a
    retried task sends every row to the same shuffle partition.
    """
    # Equal values of different types hash differently, so cast both sides to df's key types.
    cast_keys = (
        F.col(key).try_cast(df.schema[key].dataType.simpleString()) for key in join_keys
    )
    key_hash = F.xxhash64(*cast_keys).alias("_key_hash")
    salt_counts_df = _estimate_hot_key_salts(df.select(key_hash))

    def with_salt_counts(side_df: DataFrame) -> DataFrame:
        return side_df.select("*", key_hash).join(
            F.broadcast(salt_counts_df), "_key_hash", "left"
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    left_df = with_salt_counts(df).withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    right_df = with_salt_counts(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left_df.join(right_df, [*join_keys, "_salt"], how).drop(
        "_key_hash", "_salts", "_salt"
    )


def _estimate_hot_key_salts(hashes_df: DataFrame) -> DataFrame:
    """Estimate each hot key's salt count from a sample. This doesn't affect join correctness."""
    rows_per_salt = limits.GROUP_ROWS.of(hashes_df.sparkSession)
    samples_per_salt = min(rows_per_salt, _PROBES_PER_SALT)
    counts_df = (
        hashes_df.sample(fraction=samples_per_salt / rows_per_salt, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    num_salts = F.ceil(F.col("count") / samples_per_salt).cast("int").alias("_salts")
    hot_keys_df = counts_df.select("_key_hash", num_salts).filter(F.col("_salts") > 1)
    return materialize(hot_keys_df.orderBy(F.desc("_salts")).limit(MAX_SALTED_KEYS))
