"""Tests for category dictionaries, column profiling and feature encoders."""

import bisect

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketwood import census, limits
from basketwood.jobs.encoding import StoredDictionary
from basketwood.operators.encoding.cells import count_categories
from basketwood.operators.encoding.dictionary import Dictionary
from basketwood.operators.encoding.encoder import Encoder
from basketwood.operators.encoding.profile import (
    profile_columns,
    derive_tree_parameters,
    build_vocabularies,
)
from basketwood.plans import encoding, encoding_sql
from basketwood.sources.tables import SCHEMAS, create_local_df
from tests.awkward_rows import TRICKY_STRINGS
from tests.support import column, run_sql

SCHEMA = "size string, label string, place string"
ROWS = [("10", "1", "NATION_0"), ("?", "0", "b"), ("3e1", "0", "7"), (None, None, None)]


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_df(spark, ROWS, SCHEMA)


def test_by_cell_keeps_numeric_values_and_encodes_categories(rows):
    examples = Encoder.by_cell(rows, rows.columns, "label").encode(
        rows, with_label=True
    )
    assert examples.collect() == [
        ([10, 0], 1),
        ([0, 1], 0),
        ([30, 7], 0),
        ([0, 0], None),
    ]


def test_by_column_encodes_all_values_in_categorical_column(rows):
    encoder = Encoder.by_column(
        rows, rows.columns, "label", ["place"], null_category="?"
    )
    assert encoder.category_counts() == {1: 4}
    examples = encoder.encode(rows, with_label=True, on_unknown="null")
    assert examples.collect() == [
        ([10, 2], 1),
        ([None, 3], 0),
        ([30, 0], 0),
        ([None, 1], None),
    ]


def test_unknown_categories_are_dropped_or_raise(spark, rows):
    encoder = Encoder.by_cell(rows, rows.columns, "label")
    new_df = create_local_df(spark, [("1", None, "b"), ("2", None, "new")], SCHEMA)
    assert column(encoder.encode(new_df, on_unknown="drop")) == [[1, 1]]
    with pytest.raises(PySparkException, match="can't encode new in column place"):
        encoder.encode(new_df, on_unknown="error").collect()


def test_column_with_single_missing_value_marker_stays_continuous(rows):
    profile = profile_columns(rows, rows.columns, "label")
    kinds = dict(profile.select("column_name", "kind").collect())
    assert kinds == {"size": "continuous", "label": "label", "place": "categorical"}
    assert derive_tree_parameters(profile, min_bins=32).collect() == [(4, 2, 1, 32)]


@pytest.mark.parametrize("inline", [100, 2])
def test_encoding_uses_code_point_order_and_round_trips(spark, set_limit, inline):
    set_limit(limits.INLINE_CATEGORIES, inline)
    df = create_local_df(
        spark, [(value,) for value in (*TRICKY_STRINGS, "")], "cell string"
    )
    dictionary = Dictionary.discover(df, ["cell"])
    df, codes = dictionary.codes(df, {"cell": F.col("cell")})
    df, decoded = dictionary.categories(df, codes)
    result = sorted(df.select(codes["cell"], "cell", decoded["cell"]).collect())
    assert result == [
        (code, value, value) for code, value in enumerate(sorted([*TRICKY_STRINGS, ""]))
    ]
    assert dictionary.size("cell") == len(result)


def test_dictionary_rejects_non_contiguous_codes(spark):
    entries = create_local_df(
        spark, [(0, "cell", "a", 0), (0, "cell", "b", 2)], SCHEMAS["saved_codes"]
    )
    with pytest.raises(ValueError, match="gap"):
        Dictionary(entries).size("cell")


def test_high_cardinality_vocabulary_is_concatenated_from_chunks(spark, as_if_large):
    categories = [f"cell {i}" for i in range(300)]
    df = create_local_df(
        spark, [(category,) for category in categories], "place string"
    )
    (actual,) = build_vocabularies(count_categories(df, df.columns)).collect()
    assert actual == (0, "place", 300, "|".join(sorted(categories)))


def test_codes_are_bigint(spark, rows, tmp_path):
    stored = StoredDictionary(spark, str(tmp_path))
    stored.merge(rows, ["place"], "place")
    for entries in (Dictionary.discover(rows, rows.columns).table, stored.entries()):
        assert dict(entries.dtypes)["code"] == "bigint"


def test_merge_preserves_existing_codes_and_is_idempotent(spark, rows, tmp_path):
    stored = StoredDictionary(spark, str(tmp_path))
    stored.merge(rows, ["place"], "place")
    for _ in range(2):
        stored.merge(
            create_local_df(spark, [("a",), ("b",)], "place string"), ["place"], "place"
        )
    entries = stored.entries().select("code", "category", "added_in").collect()
    assert sorted(entries) == [
        (0, "7", 0),
        (1, "NATION_0", 0),
        (2, "b", 0),
        (3, "a", 1),
    ]


def test_cardinality_estimates_are_within_tolerance(spark, awkward_tables):
    estimates = sorted(
        encoding.approx_column_cardinality(spark, awkward_tables).collect()
    )
    counts = sorted(run_sql(awkward_tables, encoding_sql.CARDINALITIES).fetchall())
    for estimate, exact in zip(estimates, counts, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_bin_edge_ranks_are_within_tolerance(spark, medium_tables):
    sorted_values = dict(run_sql(medium_tables, encoding_sql.SORTED_NUMBERS).fetchall())
    edges = encoding.approx_bin_edges(spark, medium_tables).collect()
    assert len(edges) == 31 * len(census.NUMERIC_FEATURES)
    for name, edge_no, edge, count in edges:
        assert count == len(sorted_values[name]) and edge in sorted_values[name]
        assert (
            bisect.bisect_left(sorted_values[name], edge)
            <= (edge_no / 32 + 0.002) * count + 1
        )
        assert (
            bisect.bisect_right(sorted_values[name], edge)
            >= (edge_no / 32 - 0.002) * count - 1
        )
