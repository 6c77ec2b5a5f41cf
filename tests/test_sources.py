"""Tests for text format readers and writers."""

import gzip

import pytest

from basketwood.sources.baskets import format_itemset_lines, format_rule_lines
from basketwood.sources.delimited import CsvLayout, parse_csv
from basketwood.sources.lines import (
    get_accepted_lines,
    read_lines,
    get_rejected_lines,
    reject_non_binary_labels,
)
from basketwood.sources.numeric import parse_numeric
from basketwood.sources.sparse import parse_sparse, sparse_lines, infer_vector_width
from basketwood.sources.tables import create_local_df
from tests.support import column, create_lines_df, write_lines


def collect_reject_reasons(parsed):
    return {row.line: row.reason for row in parsed.collect()}


def test_read_lines_preserves_blank_lines_and_assigns_unique_ids(spark, tmp_path):
    write_lines(tmp_path / "a.txt", ["x", "", "x"])
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"y\r\nz"))
    lines = read_lines(spark, str(tmp_path)).collect()
    assert sorted(row.line for row in lines) == ["", "x", "x", "y", "z"]
    assert {row.file_name for row in lines} == {"a.txt", "b.txt.gz"}
    assert len({row.line_id for row in lines}) == 5


@pytest.mark.parametrize("split_bytes", [700, 1 << 20])
def test_line_ids_are_independent_of_input_splits(spark, tmp_path, split_bytes):
    lines = [f"line {i % 7}" for i in range(600)]
    write_lines(tmp_path / "a.txt", lines[:450])
    write_lines(tmp_path / "b.txt", lines[450:])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lines_df = read_lines(session, str(tmp_path)).select("line_id", "line")
    assert sorted(lines_df.collect()) == list(enumerate(lines))


def test_detects_header_and_sanitizes_column_names(spark, tmp_path):
    path = write_lines(tmp_path / "a.csv", ["a.b;;line;A.B;label", "1;2;3;4;5"])
    layout = CsvLayout.of(spark, path, separator=";")
    assert layout.columns == ("a.b", "_1", "line_2", "A.B_3", "label")
    assert get_accepted_lines(parse_csv(read_lines(spark, path), layout)).first()[
        2:
    ] == tuple("12345")


def test_header_detection_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="no lines"):
        CsvLayout.of(spark, write_lines(tmp_path / "a.csv", []))


def test_unquoted_csv_drops_all_headers_and_rejects_wrong_column_counts(spark):
    lines = ["a,fields", " 1,", "a,fields", '"x,y"', "1,2,3", "", None]
    parsed = parse_csv(create_lines_df(spark, lines), CsvLayout("a,fields"))
    assert get_accepted_lines(parsed).collect() == [(1, " 1", None), (3, '"x', 'y"')]
    expected = {"1,2,3": "wrong_width", "": "wrong_width", None: "unreadable"}
    assert collect_reject_reasons(get_rejected_lines(parsed)) == expected


def test_quoted_csv(spark):
    many_quotes = '"' + 'a""' * 20_000 + '",b'
    lines = [
        '2,"y,z"',
        '"say ""hi""",""',
        'a"b,c',
        many_quotes,
        '"open,b',
        '"a"x,b',
        '"a,b"',
    ]
    parsed = parse_csv(create_lines_df(spark, lines), CsvLayout("a,b"), quoted=True)
    records = [row[1:] for row in get_accepted_lines(parsed).collect()]
    assert records == [
        ("2", "y,z"),
        ('say "hi"', None),
        ('a"b', "c"),
        ('a"' * 20_000, "b"),
    ]
    assert column(get_rejected_lines(parsed).select("reason")) == [
        "bad_quoting"
    ] * 2 + ["wrong_width"]


def test_invalid_numeric_lines_are_rejected_with_reason(spark):
    expected = {
        "1, 2.5e0,1": None,
        "1,2,0.5": "bad_class",
        "1,NaN,1": "not_numeric",
        "1,1e999,1": "not_numeric",
        "1,2": "wrong_width",
        None: "unreadable",
    }
    assert (
        collect_reject_reasons(
            reject_non_binary_labels(parse_numeric(create_lines_df(spark, expected), 2))
        )
        == expected
    )


def test_invalid_sparse_lines_are_rejected_with_first_matching_reason(spark):
    expected = {
        " 1  2:0 10:-1e2 ": None,
        "0": None,
        " ": "blank",
        " #1 1:1": "comment",
        "yes 0:x": "bad_label",
        "1 0:1 2:x": "bad_entry",
        "1 2:1 0:1": "zero_index",
        "2 2:1 2:1": "not_rising",
        "2 1:1": "bad_class",
    }
    parsed = reject_non_binary_labels(parse_sparse(create_lines_df(spark, expected)))
    assert collect_reject_reasons(parsed) == expected
    assert get_accepted_lines(parsed).collect() == [
        (0, 1.0, [1, 9], [0.0, -100.0]),
        (1, 0.0, [], []),
    ]
    assert infer_vector_width(get_accepted_lines(parsed)) == 10


def test_sparse_lines_round_trip_through_libsvm_reader(spark, tmp_path):
    examples = [(1.0, [0.1 + 0.2, 0.0, 1e21]), (0.0, [0.0, 0.0, 0.0])]
    examples_df = create_local_df(
        spark, examples, "label double, features array<double>"
    )
    path = write_lines(tmp_path / "a.txt", column(sparse_lines(examples_df, 3)))
    rows = spark.read.format("libsvm").option("numFeatures", 3).load(path).collect()
    assert [(label, list(vector.toArray())) for label, vector in rows] == examples


def test_formats_itemset_and_rule_lines(spark):
    itemsets = create_local_df(
        spark, [(["a", "b"], 4)], "items array<string>, freq bigint"
    )
    assert column(format_itemset_lines(itemsets)) == ["[[a, b]], 4"]
    schema = "antecedent array<string>, consequent string, confidence double"
    lines = format_rule_lines(create_local_df(spark, [(["a", "b"], "c", 0.8)], schema))
    assert dict(lines.collect()) == {
        "spaced": "[a, b] => [c], 0.8",
        "compact": "[a, b]=>[c]  0.8",
    }
