"""Streaming jobs that ingest raw rows and incrementally build category dictionaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood import census
from basketwood.functions.columns import named, build_string_columns_ddl
from basketwood.operators.encoding.cells import unpivot_categories
from basketwood.operators.encoding.dictionary import ENTRY_SCHEMA, build_new_entries
from basketwood.operators.joins import lookup_join
from basketwood.sources.delimited import CsvLayout, parse_csv
from basketwood.sources.lines import get_accepted_lines, get_rejected_lines
from basketwood.storage.scratch import materialize
from basketwood.storage.versioned import KeyedTable, VersionedTable
from basketwood.streaming.ledger import Ledger

_SOURCE_COLUMNS_DDL = "line_id bigint, file_name string, line_no bigint"
_CATEGORY_KEY = ("column_index", "column_name", "category")


class CsvIngestJob:
    """Parses incoming CSV lines, appends valid records to a table and quarantines the rest."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        header: str = census.HEADER,
        separator: str = ",",
    ):
        self.folder = folder
        self._layout = CsvLayout(header, separator)
        columns_ddl = build_string_columns_ddl(self._layout.columns)
        self._records = VersionedTable(
            spark, f"{folder}/records", f"{_SOURCE_COLUMNS_DDL}, {columns_ddl}"
        )
        self._quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            f"{_SOURCE_COLUMNS_DDL}, line string, reason string",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's valid records and quarantine its rejected lines."""
        parsed_df = parse_csv(batch_df, self._layout)
        self._records.append(batch_id, get_accepted_lines(parsed_df))
        self._quarantine.append(batch_id, get_rejected_lines(parsed_df))

    def records(self) -> DataFrame:
        """Return the stored records."""
        return self._records.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, with the ``reason``."""
        return self._quarantine.read()

    def class_counts(self) -> DataFrame:
        """Count ``records`` per file and class, with each file's total in ``file_records``."""
        label = named(self._layout.label)
        counts_df = (
            self.records()
            .groupBy("file_name", label)
            .agg(F.count("*").alias("records"))
        )
        counts_df = materialize(counts_df)
        totals_df = counts_df.groupBy("file_name").agg(
            F.sum("records").alias("file_records")
        )
        return lookup_join(
            counts_df.filter(label.isNotNull()), totals_df, ["file_name"]
        )


class CategoryDiscoveryJob:
    """Builds a category dictionary from a stream of requests. Stored codes never change."""

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = census.COLUMNS
    ):
        self.folder = folder
        self._columns = columns
        request_schema = f"request_id bigint, received_at timestamp_ntz, {build_string_columns_ddl(columns)}"
        self._ledger = Ledger(
            spark, f"{folder}/requests", request_schema, key="request_id"
        )
        dictionary_schema = f"{ENTRY_SCHEMA}, requests bigint, first_day date"
        self._entries = KeyedTable(
            spark, f"{folder}/dictionary", dictionary_schema, _merge_entries
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Assign the next available codes to new categories and update per-category counts."""
        new_df = self._ledger.admit(batch_id, batch_df)
        if batch_id <= self._entries.version:
            return
        categories_df = unpivot_categories(
            new_df, self._columns, self._columns[-1:], "received_at"
        )
        stats_df = materialize(
            categories_df.groupBy(*_CATEGORY_KEY).agg(
                F.count("*").alias("requests"),
                F.to_date(F.min("received_at")).alias("first_day"),
            )
        )
        # A code is stored only by the batch that first saw its category, so no merge is needed.
        existing_df = self._entries.read().filter(F.isnotnull("code"))
        new_entries_df = build_new_entries(existing_df, stats_df.select(*_CATEGORY_KEY))
        self._entries.upsert(
            batch_id, stats_df.unionByName(new_entries_df, allowMissingColumns=True)
        )

    def entries(self) -> DataFrame:
        """Return the dictionary, with each category's ``requests`` and ``first_day``."""
        return self._entries.current()


def _merge_entries(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_CATEGORY_KEY).agg(
        F.max("code").alias("code"),
        F.sum("requests").alias("requests"),
        F.min("first_day").alias("first_day"),
    )
