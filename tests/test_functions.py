"""Tests for column expression helpers."""

import random
import sys

import numpy as np
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from basketwood.functions.classes import commonest_class, commonest_share, gini
from basketwood.functions.columns import (
    collection_literal,
    named,
    with_columns_evaluated_once,
)
from basketwood.functions.items import (
    row_to_items,
    format_row_items,
    line_items,
    split_exactly,
)
from basketwood.functions.numbers import (
    as_number,
    is_number,
    plain_decimal,
    six_decimals,
)
from basketwood.functions.vectors import sparse_vector
from basketwood.sources.tables import create_local_df
from tests.awkward_rows import NOT_NUMBERS, NUMBERS, TRICKY_STRINGS
from tests.support import column, physical_plan


def evaluate(spark, function, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return column(df.coalesce(1).select(function(F.col("value"))))


def test_detects_and_parses_numeric_strings(spark):
    texts = [*NUMBERS, *NOT_NUMBERS, "9" * 400, None]
    expected = [float(text) for text in NUMBERS] + [None] * (len(NOT_NUMBERS) + 2)
    assert evaluate(spark, as_number, texts, "string") == expected
    numeric_flags = evaluate(spark, is_number, texts, "string")
    assert numeric_flags == [number is not None for number in expected[:-1]] + [None]


def test_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        35.0,
        11.5,
        -0.5,
        1e-4,
        1e7,
        12345678.5,
        2e23,
        5e-324,
        sys.float_info.max,
    ]
    values += [rng.randint(1, 10**6) / rng.randint(1, 10**6) for _ in range(3000)]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(spark, plain_decimal, values, "double") == expected


def test_six_decimals_rounds_half_to_even(spark):
    formatted = evaluate(spark, six_decimals, [1 / 128, 3 / 128, 2 / 3, 1.0], "double")
    assert formatted == ["0.007812", "0.023438", "0.666667", "1.000000"]


def test_line_items_splits_on_spaces_and_deduplicates(spark):
    lines = ["a  a b ", "", "a\tb A"]
    assert evaluate(spark, line_items, lines, "string") == [
        ["a", "b"],
        [],
        ["a\tb", "A"],
    ]


def test_separators_are_literal(spark):
    for separator in ("|", ".", "\\", "\t", "||"):
        line = separator.join(["a", "", "b", ""])
        fields = evaluate(
            spark, lambda text: split_exactly(text, separator), [line], "string"
        )
        assert fields == [["a", "", "b", ""]]


def test_row_items_sort_in_column_order(spark):
    df = create_local_df(spark, [("1", None, "")], "`z.z` string, m string, a string")
    formatted = format_row_items(F.sort_array(row_to_items(df.columns)))
    assert column(df.select(formatted)) == ["z.z=1 & a="]


def test_class_metrics_support_64_bit_counts(spark):
    counts = [[2**40, 2**40, 0], [1, 3], [0, 0]]
    assert evaluate(spark, commonest_class, counts, "array<bigint>") == [0, 1, 0]
    assert evaluate(spark, commonest_share, counts, "array<bigint>") == [
        0.5,
        0.75,
        None,
    ]
    assert evaluate(spark, gini, counts, "array<bigint>") == [0.5, 0.375, None]


def test_sparse_vector_preserves_exact_values(spark):
    values = [0.1 + 0.2, 0.0, -1e300]
    vector = sparse_vector(10**9, F.lit([0, 5, 10**9 - 1]), F.lit(values))
    assert column(spark.range(1).select(vector)) == [
        SparseVector(10**9, [0, 5, 10**9 - 1], values)
    ]


def test_literals_and_column_names_support_special_characters(spark):
    df = spark.range(1).select(
        collection_literal(TRICKY_STRINGS, "array<string>").alias("a.`b")
    )
    assert column(df.select(named("a.`b"))) == [TRICKY_STRINGS]


def test_filter_does_not_reevaluate_computed_column(spark):
    df = with_columns_evaluated_once(
        spark.range(9), digest=F.md5(F.col("id").cast("string"))
    )
    assert physical_plan(df.filter("digest > 'a' or digest < '1'")).count("md5") == 1
