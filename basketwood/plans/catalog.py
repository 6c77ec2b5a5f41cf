"""Discover named queries and run them as jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketwood.plans import (
    encoding,
    explaining,
    loading,
    mining,
    scoring,
    stored,
    streams,
    training,
)
from basketwood.storage.runs import Run, as_table, publish

_QUERY_MODULES = (
    mining,
    stored,
    loading,
    encoding,
    training,
    scoring,
    explaining,
    streams,
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries() -> str:
    """List each query with the first line of its docstring."""
    docstrings = {name: inspect.getdoc(query) for name, query in get_queries().items()}
    return "\n".join(
        f"{name}: {doc.splitlines()[0]}" for name, doc in docstrings.items()
    )


def run_query(spark: SparkSession, source: str, output: str, name: str) -> Run:
    """Run a named query on a directory of tables.

    Writes the ``result`` table.
    """
    queries = get_queries()
    if name not in queries:
        raise ValueError(f"there is no query named {name}")
    with publish(spark, output) as run:
        run.write(result=as_table(queries[name](spark, source)))
        run.report["rows"] = run.read("result").count()
    return run
