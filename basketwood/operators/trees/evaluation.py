"""Model evaluation metrics. Scored rows have an ``actual`` and a ``predicted`` value."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwood.operators.encoding.cells import unpivot_cells, column_name
from basketwood.operators.joins import lookup_join
from basketwood.operators.splits import TEST
from basketwood.storage.scratch import materialize


def is_misclassified() -> Column:
    """Return whether the prediction differs from the actual class, or null for unlabelled rows."""
    return F.col("actual") != F.col("predicted")


def compute_error_rates(scored: DataFrame, *by: Column | str) -> DataFrame:
    """Count labelled (``records``) and misclassified (``wrong``) rows, with the ``error_rate``."""
    record_count = F.count("actual")
    error_count = F.count_if(is_misclassified())
    return scored.groupBy(*by).agg(
        record_count.alias("records"),
        error_count.alias("wrong"),
        F.try_divide(error_count, record_count).alias("error_rate"),
    )


def compute_holdout_error(scored: DataFrame) -> dict[str, Any]:
    """Return the row count for each ``side`` and the misclassification rate on the test set."""
    is_test = F.col("side") == TEST
    test_count = F.count_if(is_test)
    error_count = F.count_if(is_test & is_misclassified())
    metrics = scored.agg(
        F.count_if(~is_test).alias("train_rows"),
        test_count.alias("test_rows"),
        error_count.alias("wrong"),
        F.try_divide(error_count, test_count).alias("test_error"),
    )
    return metrics.first().asDict()


def compute_holdout_rmse(scored: DataFrame) -> dict[str, Any]:
    """Return the row count and root mean squared error for each ``side``."""
    is_test = F.col("side") == TEST
    squared_error = F.pow(F.col("actual") - F.col("predicted"), 2)
    metrics = scored.agg(
        F.count_if(~is_test).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.sqrt(F.avg(F.when(~is_test, squared_error))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(is_test, squared_error))).alias("test_rmse"),
    )
    return metrics.first().asDict()


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count the ``records`` per actual and predicted class, also normalized by row and by column.

    On the diagonal, ``share_of_actual`` is recall and ``share_of_predicted`` is precision.
    """
    record_count = F.col("records")
    pair_counts = materialize(
        scored.groupBy("actual", "predicted").agg(F.count("*").alias("records"))
    )
    # An actual class pairs only with the model's classes, but a predicted class can pair with any
    # number of actual ones, so its total is joined to avoid an unbounded window partition.
    predicted_totals = pair_counts.groupBy("predicted").agg(
        F.sum(record_count).alias("total")
    )
    return lookup_join(pair_counts, predicted_totals, ["predicted"]).select(
        "actual",
        "predicted",
        record_count,
        (record_count / F.sum(record_count).over(Window.partitionBy("actual"))).alias(
            "share_of_actual"
        ),
        (record_count / F.col("total")).alias("share_of_predicted"),
    )


def compute_error_by_category(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the error rates for each non-null ``category`` of each column, in one pass."""
    cells = unpivot_cells(scored, columns, "actual", "predicted").filter(
        F.isnotnull("cell")
    )
    rates = compute_error_rates(cells, "column_index", F.col("cell").alias("category"))
    return rates.select(column_name(columns), *rates.columns[1:])
