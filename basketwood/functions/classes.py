"""Statistics computed from an array of per-class row counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_rows(counts: Column) -> Column:
    """Sum the class counts."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def commonest_class(counts: Column) -> Column:
    """Return the code of the majority class, breaking ties by the lowest code."""
    return (F.array_position(counts, F.array_max(counts)) - 1).cast("int")


def commonest_share(counts: Column) -> Column:
    """Return the fraction of rows in the majority class."""
    return F.try_divide(F.array_max(counts), total_rows(counts))


def gini(counts: Column) -> Column:
    """Return the Gini impurity: 1 minus the sum of the squared class proportions."""
    sum_of_squares = F.aggregate(
        counts, F.lit(0.0), lambda acc, count: acc + F.pow(count, 2)
    )
    return 1 - F.try_divide(sum_of_squares, F.pow(total_rows(counts), 2))
