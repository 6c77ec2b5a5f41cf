"""Running totals within groups that may be too large for one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwood import limits
from basketwood.storage.scratch import materialize

# Slices are not split below this fraction of the maximum size just to increase parallelism.
_MIN_SLICE_FRACTION = 1 / 10


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add each measure's inclusive running total, and its group total as ``<name>_total``.

    The keys must not be null, and ``order_by`` must be unique within a group. A plain window sorts
    a whole group in one task, so large inputs are first range-partitioned into slices of bounded
    size; each slice is summed independently and offset by the totals of the preceding slices. The
    result includes the ``slice`` ID, so that downstream windows can keep their partitions as small.

    ``max_group_rows`` is an upper bound on the rows per group. Passing it can save a counting pass.
    """
    spark = df.sparkSession
    max_slice_rows = limits.GROUP_ROWS.of(spark)
    min_slice_rows = math.ceil(max_slice_rows * _MIN_SLICE_FRACTION)
    if max_group_rows is None or max_group_rows > min_slice_rows:
        df = materialize(df)
        if df.coalesce(1).limit(min_slice_rows + 1).count() > min_slice_rows:
            row_count = df.count()
            rows_per_core = row_count / spark.sparkContext.defaultParallelism
            num_slices = math.ceil(
                row_count / min(max_slice_rows, max(min_slice_rows, rows_per_core))
            )
            return _with_sliced_totals(df, by, order_by, measures, num_slices)

    group_window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        F.lit(0).alias("slice"),
        *(
            F.sum(measure).over(running_window).alias(name)
            for name, measure in measures.items()
        ),
        *(
            F.sum(measure).over(full_window).alias(f"{name}_total")
            for name, measure in measures.items()
        ),
    )


def _with_sliced_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    num_slices: int,
) -> DataFrame:
    # The range bounds come from a sample, so materialize the slices before using them twice.
    partitioned_df = df.repartitionByRange(num_slices, *by, *order_by)
    sliced_df = materialize(partitioned_df.withColumn("slice", F.spark_partition_id()))

    group_window = Window.partitionBy(*by)
    slice_totals = sliced_df.groupBy(*by, "slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = slice_totals.select(
        *by,
        "slice",
        *(
            (F.sum(name).over(group_window.orderBy("slice")) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    slice_window = Window.partitionBy(*by, "slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sliced_df.join(offsets, [*by, "slice"]).select(
        *sliced_df.columns,
        *(
            (F.col(f"{name}_before") + F.sum(measure).over(running_window)).alias(name)
            for name, measure in measures.items()
        ),
        *(f"{name}_total" for name in measures),
    )
