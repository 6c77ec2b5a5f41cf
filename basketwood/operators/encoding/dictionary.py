"""Category dictionaries: tables of ``column_index``, ``column_name``, ``category`` and ``code``.

Within a column, codes are unique and contiguous from 0. Dictionaries are not assumed to be small:
a column's cardinality can be as high as the row count of its source table.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood import limits
from basketwood.functions.columns import collection_literal
from basketwood.operators.encoding.cells import unpivot_categories, count_categories
from basketwood.operators.joins import lookup_join
from basketwood.operators.totals import with_running_totals
from basketwood.storage.scratch import materialize

ENTRY_COLUMNS = ("column_index", "column_name", "category", "code")
ENTRY_SCHEMA = "column_index int, column_name string, category string, code bigint"


def assign_category_codes(
    categories: DataFrame, max_cardinality: int | None = None
) -> DataFrame:
    """Assign a sequential ``code`` to each column's distinct categories in code point order.

    ``max_cardinality`` is an upper bound on categories per column. It can save a counting pass.
    """
    ranked_df = with_running_totals(
        categories, ["column_index"], ["category"], {"rank": F.lit(1)}, max_cardinality
    )
    return ranked_df.select(*categories.columns, (F.col("rank") - 1).alias("code"))


def build_new_entries(dictionary_df: DataFrame, categories: DataFrame) -> DataFrame:
    """Assign codes to distinct unseen categories, starting at each column's next unused code."""
    unseen_df = categories.join(
        dictionary_df, ["column_index", "category"], "left_anti"
    )
    # Safe to broadcast: there is only one row per column.
    offsets_df = F.broadcast(
        dictionary_df.groupBy("column_index").agg(F.count("*").alias("taken"))
    )
    code = F.col("code") + F.coalesce("taken", F.lit(0))
    entries_df = assign_category_codes(unseen_df).join(
        offsets_df, "column_index", "left"
    )
    return entries_df.select(*categories.columns, code.alias("code"))


def find_unseen_categories(
    df: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    key_col: str,
    time_col: str,
) -> DataFrame:
    """Return each ``category`` missing from the dictionary, counting rows by distinct ``key_col``.

    Includes its count (``rows``), its ``share`` of all rows and its earliest date (``first_day``).
    """
    observed_df = unpivot_categories(df, columns, (), key_col, time_col)
    known_df = dictionary_df.select("column_name", "category", "code")
    key_count = F.count_distinct(key_col)
    return (
        lookup_join(observed_df, known_df, ["column_name", "category"], "left")
        .filter(F.isnull("code"))
        .groupBy("column_name", "category")
        .agg(
            key_count.alias("rows"),
            (key_count / df.agg(key_count).scalar()).alias("share"),
            F.to_date(F.min(time_col)).alias("first_day"),
        )
    )


def class_histogram(df: DataFrame, label: str) -> DataFrame:
    """Return each class's ``code``, ``records`` and ``share``, plus the number of ``classes``."""
    measures = {"rank": F.lit(1), "rows": F.col("occurrences")}
    class_counts_df = count_categories(df, [label], [label])
    return with_running_totals(
        class_counts_df, ["column_index"], ["category"], measures
    ).select(
        F.col("category").alias(label),
        (F.col("rank") - 1).cast("int").alias("code"),
        F.col("occurrences").alias("records"),
        (F.col("occurrences") / F.col("rows_total")).alias("share"),
        F.col("rank_total").cast("int").alias("classes"),
    )


class Dictionary:
    """Maps between categories and codes using a stored or materialized dictionary table.

    Low-cardinality columns are inlined as literals in the query plan, so their lookups need no
    join and also work on streams. High-cardinality columns require a join, so lookups return the
    DataFrame to use downstream along with the result expressions.
    """

    def __init__(self, dictionary_df: DataFrame):
        self.table = dictionary_df.select(*ENTRY_COLUMNS)

    @classmethod
    def discover(
        cls, df: DataFrame, columns: Sequence[str], text_columns: Collection[str] = ()
    ) -> "Dictionary":
        """Build a dictionary from the distinct categories in a DataFrame."""
        return cls(
            materialize(
                assign_category_codes(count_categories(df, columns, text_columns))
            )
        )

    @cached_property
    def _short_columns(self) -> dict[str, list[str] | None]:
        """Each column's categories ordered by code, or None if there are too many to inline."""
        limit = limits.INLINE_CATEGORIES.of(self.table.sparkSession)
        # Codes are contiguous, so this collects at most limit + 1 entries per column.
        entries = self.table.filter(F.col("code") <= limit).collect()
        by_column = {}
        for entry in sorted(entries, key=lambda entry: entry.code):
            values = by_column.setdefault(entry.column_name, [])
            if entry.code != len(values):
                raise ValueError(
                    f"the codes of {entry.column_name} have a gap or a repeat"
                )
            values.append(entry.category)
        return {
            name: values if len(values) <= limit else None
            for name, values in by_column.items()
        }

    def size(self, column: str) -> int:
        """Return the number of categories in a column."""
        inline_values = self._short_columns.get(column, [])
        return (
            self._entries(column).count()
            if inline_values is None
            else len(inline_values)
        )

    def codes(
        self, df: DataFrame, cells: Mapping[str, Column]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Map each named column's cells to their codes as doubles, or null if unknown."""
        return self._look_up(df, cells, "category", "code")

    def categories(
        self, df: DataFrame, codes: Mapping[str, Column]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Map each named column's numeric codes back to their categories, or null if unknown."""
        double_codes = {name: code.cast("double") for name, code in codes.items()}
        return self._look_up(df, double_codes, "code", "category")

    def _look_up(
        self, df: DataFrame, keys: Mapping[str, Column], source: str, target: str
    ) -> tuple[DataFrame, dict[str, Column]]:
        results = {}
        for name, key in keys.items():
            inline_values = self._short_columns.get(name, [])
            if inline_values is None:
                result_col = f"_{target}_{len(df.columns)}"
                entries_df = (
                    self._entries(name).select(source, target).toDF("_key", result_col)
                )
                df = lookup_join(
                    df.withColumn("_key", key), entries_df, ["_key"], "left"
                )
                df, results[name] = df.drop("_key"), F.col(result_col)
            else:
                results[name] = _inline_lookup(inline_values, source, target, key)
        return df, results

    def _entries(self, column: str) -> DataFrame:
        entries_df = self.table.filter(F.col("column_name") == column)
        return entries_df.select("category", F.col("code").cast("double").alias("code"))


def _inline_lookup(
    categories: list[str], source: str, target: str, key: Column
) -> Column:
    if not categories:
        return F.lit(None).cast("double" if target == "code" else "string")
    if source == "category":
        codes = {category: code for code, category in enumerate(categories)}
        return collection_literal(codes, "map<string, double>")[key]
    codes = collection_literal(list(range(len(categories))), "array<double>")
    return F.map_from_arrays(codes, collection_literal(categories, "array<string>"))[
        key
    ]
