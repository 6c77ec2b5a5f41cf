"""Sparse examples in the LIBSVM text format: ``label index:value ...``, with 1-based indices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.functions.columns import with_columns_evaluated_once
from basketwood.functions.numbers import NUMBER_PATTERN, all_finite, as_number

# Rejection reasons for lines that contain no data, as opposed to malformed data.
NON_DATA_REASONS = ("unreadable", "blank", "comment")

_SPARSE_LINE_PATTERN = (
    rf"\A *+{NUMBER_PATTERN}(?: ++[0-9]{{1,9}}+:{NUMBER_PATTERN})*+ *+\z"
)


def parse_sparse(lines: DataFrame) -> DataFrame:
    """Add ``label``, 0-based ``positions``, ``values`` and a rejection ``reason`` to every line.

    The first matching reason is used, in this order: ``NON_DATA_REASONS``, ``bad_label``,
    ``bad_entry``, ``zero_index`` and ``not_rising``. Spark's built-in LIBSVM reader fails the
    whole job on any of the last four.
    """
    line = F.col("line")
    indices = F.col("indices")
    values = F.col("values")
    trimmed = F.trim(line)
    validated = with_columns_evaluated_once(
        lines, entries=F.when(line.rlike(_SPARSE_LINE_PATTERN), line)
    )
    parsed = with_columns_evaluated_once(
        validated.withColumn("label", as_number(F.substring_index(trimmed, " ", 1))),
        indices=F.regexp_extract_all("entries", F.lit(" ([0-9]++):")).cast(
            "array<int>"
        ),
        values=F.regexp_extract_all("entries", F.lit(":([^ ]++)")).cast(
            "array<double>"
        ),
    )
    reason = (
        F.when(line.isNull(), "unreadable")
        .when(trimmed == "", "blank")
        .when(trimmed.startswith("#"), "comment")
        .when(F.isnull("label"), "bad_label")
        .when(values.isNull() | ~all_finite(values), "bad_entry")
        .when(F.array_min(indices) == 0, "zero_index")
        .when(F.sort_array(F.array_distinct(indices)) != indices, "not_rising")
    )
    positions = F.transform(indices, lambda index: index - 1).alias("positions")
    return parsed.select(
        *lines.columns, reason.alias("reason"), "label", positions, values
    )


def sparse_features() -> Column:
    """Return the ``features`` of an accepted line as a map from position to value."""
    return F.map_from_arrays("positions", "values").alias("features")


def infer_vector_width(examples: DataFrame) -> int:
    """Return the feature vector size (highest position + 1), or 0 if there are no positions."""
    return examples.agg(F.max(F.array_max("positions")) + 1).first()[0] or 0


def sparse_lines(examples: DataFrame, width: int) -> DataFrame:
    """Format each encoded label and its ``width`` features as a LIBSVM ``line``, omitting zeros."""
    entries = [
        F.expr(f"'{i + 1}:' || string(nullif(features[{i}], 0))") for i in range(width)
    ]
    label = F.col("label").cast("int").cast("string")
    return examples.select(F.concat_ws(" ", label, *entries).alias("line"))
