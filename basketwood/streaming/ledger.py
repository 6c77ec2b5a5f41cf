"""Stream deduplication, regardless of how late or how often a row is redelivered.

A watermark would expire old keys, and without one the state store would grow without bound. The
ledger uses a table instead. Duplicates share the same ``received_at``, so each batch is compared
only with the ledger rows in its own time range.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.storage.versioned import VersionedTable, month_partition


class Ledger:
    """An append-only table with one row per ``key``. Its schema must include ``received_at``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        self._table = VersionedTable(
            spark, folder, schema, month_partition("received_at")
        )
        self._key = key

    def rows(self) -> DataFrame:
        """Return all rows committed so far."""
        return self._table.read()

    def rows_before(self, batch_id: int) -> DataFrame:
        """Return the rows committed before the given batch."""
        return self._table.read_before(batch_id)

    def months_of(self, batch_id: int) -> list[date]:
        """Return the start date of each month in which the batch's new rows were received."""
        return sorted(
            map(date.fromisoformat, self._table.partitions_written_by(batch_id))
        )

    def admit(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Deduplicate by key, then append and return new rows. A replay returns the same rows."""
        version = self._table.version
        if batch_id > version:
            new_df = batch_df.select(self._table.columns).dropDuplicates([self._key])
            if version >= 0:
                new_df = new_df.join(
                    self._overlapping(batch_df), self._key, "left_anti"
                )
            self._table.append(batch_id, new_df)
        return self._table.written_by(batch_id)

    def _overlapping(self, batch_df: DataFrame) -> DataFrame:
        # Collect the bounds as strings to avoid time zone shifts on the round trip through Python.
        bounds = (agg_fn("received_at").cast("string") for agg_fn in (F.min, F.max))
        min_ts, max_ts = batch_df.agg(*bounds).first()
        existing_df = self._table.read(self._table.partitions_of(batch_df))
        return existing_df.filter(F.col("received_at").between(min_ts, max_ts))
