"""Exact and sketch-based profiling of string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.functions.numbers import as_number, is_number
from basketwood.operators.encoding.cells import unpivot_cells, column_name, is_category
from basketwood.operators.totals import with_running_totals
from basketwood.sources.tables import create_local_df

# A column with a single category, such as a missing-value marker, is still continuous.
MIN_CATEGORIES = 2

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(
    df: DataFrame, columns: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each column's null, numeric and text cells and ``categories``, and infer its ``kind``.

    The kind is ``label``, ``categorical`` or ``continuous``. Without ``by``, the result has one
    row per column even if the input is empty.
    """
    cell = F.col("cell")
    cell_type = (
        F.when(cell.isNull(), "null").when(is_number(cell), "number").otherwise("text")
    )
    cells_df = unpivot_cells(df, columns, *by).withColumn("form", cell_type)
    is_label = F.col("column_index") == columns.index(label)
    category = F.when(is_label | (F.col("form") == "text"), cell).alias("category")

    def count_type(type_name: str) -> Column:
        counts = F.when(F.col("form") == type_name, F.col("count")).otherwise(0)
        return F.sum(counts).alias(f"{type_name}_cells")

    profile_df = (
        cells_df.groupBy(*by, "column_index", "form", category)
        .count()
        .groupBy(*by, "column_index")
        .agg(
            *map(count_type, ("null", "number", "text")),
            F.count("category").alias("categories"),
        )
    )
    kind = (
        F.when(is_label, "label")
        .when(F.col("categories") >= MIN_CATEGORIES, "categorical")
        .otherwise("continuous")
    )
    stats = profile_df.columns[len(by) + 1 :]
    profile_df = profile_df if by else _fill_missing_column_counts(profile_df, columns)
    return profile_df.select(
        *by, "column_index", column_name(columns), *stats, kind.alias("kind")
    )


def derive_tree_parameters(
    profile_df: DataFrame, by: Sequence[str] = (), min_bins: int = 2
) -> DataFrame:
    """Derive a decision tree's class, categorical feature and bin counts from a column profile.

    ``max_bins`` allows one bin per category of the highest-cardinality column.
    """
    kind = F.col("kind")
    categories = F.col("categories")
    return profile_df.groupBy(*by).agg(
        F.max(F.col("null_cells") + F.col("number_cells") + F.col("text_cells")).alias(
            "records"
        ),
        F.max(F.when(kind == "label", categories)).cast("int").alias("classes"),
        F.count_if(kind == "categorical").cast("int").alias("categorical_features"),
        F.greatest(F.max(categories), F.lit(min_bins)).cast("int").alias("max_bins"),
    )


def find_text_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the names of columns with at least one non-null, non-numeric value."""
    cells_df = unpivot_cells(df, columns).filter(is_category(columns, ()))
    return [
        columns[i]
        for (i,) in sorted(cells_df.select("column_index").distinct().collect())
    ]


def build_vocabularies(categories: DataFrame, separator: str = "|") -> DataFrame:
    """Concatenate each column's categories, in code point order, into a ``vocabulary`` string.

    High-cardinality columns are sorted and concatenated in parallel slices, and only the partial
    strings are merged in a single task. The output is for display; use a dictionary table at scale.
    """
    group_keys = ("column_index", "column_name")
    sliced_df = with_running_totals(
        categories, ["column_index"], ["category"], {"rank": F.lit(1)}
    )
    text = F.array_join(F.sort_array(F.collect_list("category")), separator).alias(
        "text"
    )
    partial_df = sliced_df.groupBy(*group_keys, "slice").agg(
        F.count("*").alias("categories"), text
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("slice", "text")))["text"]
    return partial_df.groupBy(*group_keys).agg(
        F.sum("categories").alias("categories"),
        F.array_join(sorted_texts, separator).alias("vocabulary"),
    )


def estimate_cardinality(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Count each column's ``filled_cells``, and estimate its ``distinct_cells`` and ``categories``.

    Only fixed-size HyperLogLog sketches are shuffled, regardless of cardinality.
    """

    def estimate_distinct(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_BITS))

    # Hash the values first because the sketch ignores empty strings.
    cell_hash = F.xxhash64("cell")
    estimates_df = (
        unpivot_cells(df, columns)
        .filter(F.isnotnull("cell"))
        .select(
            "column_index",
            cell_hash.alias("any_cell"),
            F.when(is_category(columns, [label]), cell_hash).alias("category"),
        )
        .groupBy("column_index")
        .agg(
            F.count("*").alias("filled_cells"),
            estimate_distinct(F.col("any_cell")).alias("distinct_cells"),
            estimate_distinct(F.col("category")).alias("categories"),
        )
    )
    stats = estimates_df.columns[1:]
    return _fill_missing_column_counts(estimates_df, columns).select(
        column_name(columns), *stats
    )


def estimate_bin_edges(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int = 32,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate equal-frequency bin edges for each column that contains numeric values.

    Each ``edge`` is a column value whose rank is within ``relative_error`` of the exact quantile.
    """
    numeric_df = unpivot_cells(df, columns).select(
        "column_index", as_number(F.col("cell")).alias("number")
    )
    probabilities = [i / num_bins for i in range(1, num_bins)]
    edges = F.percentile_approx("number", probabilities, round(1 / relative_error))
    return (
        numeric_df.groupBy("column_index")
        .agg(edges.alias("edges"), F.count("number").alias("numbers"))
        .select(
            column_name(columns), F.posexplode("edges").alias("at", "edge"), "numbers"
        )
        .select("column_name", (F.col("at") + 1).alias("edge_no"), "edge", "numbers")
    )


def _fill_missing_column_counts(
    counts_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a row of zeros for each column that has no counts."""
    indices = [(i,) for i in range(len(columns))]
    all_columns_df = create_local_df(
        counts_df.sparkSession, indices, "column_index int"
    )
    # Safe to broadcast: there is at most one row of counts per column.
    return all_columns_df.join(F.broadcast(counts_df), "column_index", "left").fillna(0)
