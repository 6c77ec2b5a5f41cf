"""Classification of string cells as categorical or numeric.

Each cell is classified independently: it is categorical if it is non-null and non-numeric. In
``text_columns``, such as a class label, every non-null cell is categorical.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.functions.columns import collection_literal, named
from basketwood.functions.numbers import is_number


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], *passthrough: Column | str
) -> DataFrame:
    """Unpivot to one row per ``cell``, including nulls, with its ``column_index`` in ``columns``."""
    cells = F.posexplode(F.array(*(named(name).cast("string") for name in columns)))
    return df.select(*passthrough, cells.alias("column_index", "cell"))


def is_category(columns: Sequence[str], text_columns: Collection[str]) -> Column:
    """Return a predicate that matches the categorical rows of ``unpivot_cells`` output."""
    is_text_column = F.col("column_index").isin(
        [columns.index(name) for name in text_columns]
    )
    return F.isnotnull("cell") & (is_text_column | ~is_number(F.col("cell")))


def column_name(columns: Sequence[str]) -> Column:
    """Return an expression that maps ``column_index`` to ``column_name``."""
    return collection_literal(columns, "array<string>")[F.col("column_index")].alias(
        "column_name"
    )


def unpivot_categories(
    df: DataFrame,
    columns: Sequence[str],
    text_columns: Collection[str],
    *passthrough: Column | str
) -> DataFrame:
    """Unpivot to one ``category`` row per categorical cell, with its column index and name."""
    cells_df = unpivot_cells(df, columns, *passthrough).filter(
        is_category(columns, text_columns)
    )
    passthrough_names = cells_df.columns[: len(passthrough)]
    return cells_df.select(
        *passthrough_names,
        "column_index",
        column_name(columns),
        F.col("cell").alias("category")
    )


def count_categories(
    df: DataFrame, columns: Sequence[str], text_columns: Collection[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each distinct category per column in a single pass."""
    return (
        unpivot_categories(df, columns, text_columns)
        .groupBy("column_index", "category")
        .agg(F.count("*").alias("occurrences"))
        .select("column_index", column_name(columns), "category", "occurrences")
    )


def count_cells(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``cell`` value per column, including null."""
    grouped = unpivot_cells(df, columns, *by).groupBy(*by, "column_index", "cell")
    return grouped.agg(F.count("*").alias("occurrences"))


def nullify_missing_markers(
    df: DataFrame, columns: Sequence[str], markers: Collection[str]
) -> DataFrame:
    """Replace missing-value markers in the given columns with null."""
    return df.withColumns(
        {
            name: F.when(~named(name).isin(list(markers)), named(name))
            for name in columns
        }
    )


def fill_nulls(df: DataFrame, columns: Collection[str], fill_value: str) -> DataFrame:
    """Replace nulls in the given columns with ``fill_value``."""
    return df.withColumns(
        {name: F.coalesce(named(name), F.lit(fill_value)) for name in columns}
    )
