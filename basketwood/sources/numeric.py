"""Parse headerless CSV in which every field is numeric and the last field is the label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwood.functions.columns import with_columns_evaluated_once
from basketwood.functions.numbers import PADDED_NUMBER_PATTERN, all_finite

_NUMERIC_LINE_PATTERN = rf"\A{PADDED_NUMBER_PATTERN}(?:,{PADDED_NUMBER_PATTERN})*+\z"


def parse_numeric(lines: DataFrame, feature_count: int) -> DataFrame:
    """Add ``label``, the ``features`` array and a rejection ``reason`` to every line.

    Rejection reasons are ``unreadable`` (null line), ``not_numeric`` and ``wrong_width``.
    """
    line, values = F.col("line"), F.col("values")
    parsed_values = F.when(
        line.rlike(_NUMERIC_LINE_PATTERN), F.split(line, ",").cast("array<double>")
    )
    reason = (
        F.when(line.isNull(), "unreadable")
        .when(values.isNull() | ~all_finite(values), "not_numeric")
        .when(F.size(values) != feature_count + 1, "wrong_width")
    )
    return with_columns_evaluated_once(lines, values=parsed_values).select(
        *lines.columns,
        reason.alias("reason"),
        F.get(values, feature_count).alias("label"),
        F.slice(values, 1, feature_count).alias("features"),
    )
