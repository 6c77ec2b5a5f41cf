"""Helpers for building query plans."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return F.col(_quote_identifier(name))


def build_string_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema of string columns with these exact names."""
    return ", ".join(f"{_quote_identifier(name)} string" for name in names)


def collection_literal(values: list | tuple | dict, data_type: str) -> Column:
    """Return an array or map literal.

    ``lit`` makes one JVM call per element. This sends a single JSON string, which the optimizer
    constant-folds into a literal before any row is read.
    """
    return F.from_json(F.lit(json.dumps(values)), data_type)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once per row, even if a filter uses them.

    Predicate pushdown copies a projection's expressions into the filter. A filter on a generator's
    output can't be pushed down, so the columns are produced by a single-row generator.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Make whole-stage codegen start a new Java method here, leaving the rows unchanged.

    Spark fuses a chain of projections into one Java method, and the JVM won't JIT-compile a method
    over 8000 bytes, which makes it about five times slower. Spark starts a new method for an
    operator that consumes all its input columns, such as this single-row generator.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
