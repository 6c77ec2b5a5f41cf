"""Test helpers for building small inputs and comparing results."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from basketwood import limits
from basketwood.sources.tables import create_local_df

# Low thresholds that force small inputs through the code paths for large datasets.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES: 1,
    limits.GROUP_ROWS: 40,
    limits.SHARD_ITEMS: 400,
    limits.INLINE_ITEMS: 3,
}


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a statement in DuckDB, with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.execute(statement)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order."""

    def sort_key(row: Sequence) -> list[str]:
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, statement)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_operators(spark: SparkSession, folder: Path) -> Iterator[set[str]]:
    """Log Spark events to `folder` and, on exit, add all planned operator names to the yielded set."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    operators = set()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tests", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield operators
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    for log in folder.rglob("events_*"):
        with log.open(encoding="utf-8") as events:
            operators.update(
                *(re.findall(r'"nodeName":"(\w+)', event) for event in events)
            )


def create_baskets_df(
    spark: SparkSession, baskets: Iterable[Iterable[str]]
) -> DataFrame:
    """Create a DataFrame with one `items` array per basket."""
    return create_local_df(
        spark, [(list(basket),) for basket in baskets], "items array<string>"
    )


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of text lines with a zero-based `line_id`."""
    return create_local_df(spark, enumerate(lines), "line_id bigint, line string")


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def column(df: DataFrame) -> list:
    """Collect the values of a single-column DataFrame into a list."""
    return [value for (value,) in df.collect()]


def collect_itemset_counts(itemsets: DataFrame) -> dict[tuple[str, ...], int]:
    """Collect an itemset-to-frequency mapping, asserting that there are no duplicate itemsets."""
    rows = itemsets.select("items", "freq").collect()
    counts = {tuple(items): freq for items, freq in rows}
    assert len(counts) == len(rows)
    return counts


def enumerate_itemsets(
    baskets: Iterable[Iterable[str]], min_count: int = 1
) -> dict[tuple, int]:
    """Count all itemsets by brute force, keeping those that occur at least `min_count` times."""
    counts = Counter(
        subset
        for basket in map(sorted, baskets)
        for size in range(1, len(basket) + 1)
        for subset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}
