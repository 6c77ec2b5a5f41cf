"""End-to-end job tests that run the CLI on small input files."""

import json
import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.ml.linalg import DenseVector

from basketwood import census, cli
from basketwood.jobs.csv_training import load_file_model
from basketwood.jobs.mining import merge_monthly_loads, require_same_rules
from basketwood.operators.trees.model import load_published_model
from basketwood.operators.trees.tree import InvalidModel
from basketwood.plans import encoding
from basketwood.plans.inputs import LIVE_MODEL, open_model_store
from basketwood.plans.loading import random_train_test_split
from basketwood.sources.tables import create_local_df, table_path
from basketwood.storage.runs import get_latest_run
from tests.support import column, run_sql, write_lines


@pytest.fixture
def run_job(spark, tmp_path, capsys):
    """Provide a function that runs a job with output in `tmp_path / job` and returns the published run."""

    def run(job, source, *options):
        output = str(tmp_path / job)
        cli.main([job, "--source", source, "--output", output, *options])
        published_run = get_latest_run(spark, output)
        printed_report = json.loads(capsys.readouterr().out)
        assert printed_report == {
            "folder": published_run.folder,
            **published_run.report,
        }
        return published_run

    return run


def read_output_lines(folder):
    return [
        line
        for path in Path(folder).glob("part-*")
        for line in path.read_text().splitlines()
    ]


def test_every_job_has_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit):
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert "--source" in capsys.readouterr().out


def test_named_queries_can_be_listed_and_run(run_job, small_tables, capsys):
    cli.main(["list-queries"])
    assert "class_histogram: Count the records" in capsys.readouterr().out
    assert run_job("run-query", small_tables, "--name", "column_profile").report == {
        "rows": 15
    }


def test_mine_rules_writes_reports_and_derive_rules_reuses_itemsets(run_job, tmp_path):
    baskets = ["a b c", "a b c", "a b c d", "a b", "a d", "b c", "b d", "c", "d e", "e"]
    run = run_job("mine-rules", write_lines(tmp_path / "baskets.txt", baskets))
    assert run.report == {
        "itemsets": 8,
        "candidates": 9,
        "scored_rules": 9,
        "kept_rules": 9,
    }
    assert "[[a, b, c]], 3" in read_output_lines(run.path("itemset_report"))
    assert "[a, c] => [b], 1.0" in read_output_lines(
        run.path("rule_report/style=spaced")
    )
    assert "[a]=>[b]  0.8" in read_output_lines(run.path("rule_report/style=compact"))

    stricter_run = run_job("derive-rules", run.path("itemsets"), "--confidence", "0.75")
    assert (
        stricter_run.report["kept_rules"],
        stricter_run.report["lacking_antecedent"],
    ) == (5, 0)


def test_require_same_rules_raises_on_mismatch(spark):
    schema = "antecedent array<string>, consequent string, confidence double"
    first, second = (
        create_local_df(spark, [(["a"], "b", confidence)], schema)
        for confidence in (0.7, 0.8)
    )
    with pytest.raises(RuntimeError, match="disagree"):
        require_same_rules(first, second)


def test_train_csv_publishes_reports_and_model_for_table_scoring(
    spark, run_job, tmp_path
):
    header = "size.cm;side;label"
    lines = [f"{i % 7};{'ab'[i % 2]}_x;{i % 2}" for i in range(60)]
    write_lines(tmp_path / "csv" / "a.csv", [header, *lines, header, "1;2", "1;c_x;"])
    write_lines(tmp_path / "csv" / "b.csv", [header])
    run = run_job(
        "train-csv", str(tmp_path / "csv"), "--separator", ";", "--max-depth", "3"
    )

    metrics = {
        name: run.report[name] for name in ("classes", "depth", "nodes", "test_error")
    }
    assert metrics == {"classes": 2, "depth": 1, "nodes": 3, "test_error": 0.0}
    assert (
        run.report["train_rows"] + len(read_output_lines(run.path("predictions"))) == 60
    )
    assert set(read_output_lines(run.path("predictions"))) == {
        "0,0,1.000000",
        "1,1,1.000000",
    }
    assert sorted(read_output_lines(run.path("categories"))) == [
        "1_a_x",
        "1_b_x",
        "2_0",
        "2_1",
    ]
    assert len(read_output_lines(run.path("occurrences"))) == 120
    assert read_output_lines(run.path("tree"))[1:3] == [
        "If (feature side in a_x)",
        "\tPredict 0",
    ]
    assert dict(run.read("quarantine").select("line", "reason").collect()) == {
        "1;2": "wrong_width",
        "1;c_x;": "no_label",
    }

    table = str(tmp_path / "new.parquet")
    create_local_df(
        spark, [(1, "b_x"), (1, "b_x")], "id int, side string"
    ).write.parquet(table)
    scoring_run = run_job(
        "score-table", table, "--model", str(tmp_path / "train-csv"), "--key", "id"
    )
    assert scoring_run.read("scored").select("id", "predicted").collect() == [(1, "1")]


def test_trained_trees_score_new_csv_rows(run_job, tmp_path):
    lines = [
        f"{10 * (i % 2)},{'ab'[i % 2]},{'no yes'.split()[i % 2]}" for i in range(40)
    ]
    source = write_lines(tmp_path / "old.csv", ["hours,side,label", *lines, "?,a,no"])
    new_csv = write_lines(tmp_path / "new.csv", ["hours,side,label", "10,b,yes"])
    run = run_job("train-csv", source, "--label", "hours", "--task", "regression")
    assert (run.report["train_rmse"], run.report["test_rmse"]) == (0, 0)
    assert column(run.read("quarantine").select("reason")) == ["no_label"]
    store = run_job("publish-csv", source, "--text-features", "side")
    assert dict(store.read("saved_codes").dtypes)["code"] == "int"

    for job, line in (("train-csv", "10,10.0"), ("publish-csv", "yes,yes,1.000000")):
        model_args = ("--models", str(tmp_path / job), "--model-name", "tree")
        assert read_output_lines(
            run_job("score-csv", new_csv, *model_args).path("predictions")
        ) == [line]
    Path(store.path("manifest.json")).unlink()
    with pytest.raises(InvalidModel, match="no complete model"):
        run_job("score-csv", new_csv, *model_args)


def test_per_file_model_can_be_loaded_from_store(spark, run_job, tmp_path):
    write_lines(
        tmp_path / "csv" / "words.csv",
        ["x,label", "a,no", "b,yes", "7,yes", "7,no", "7,no"],
    )
    write_lines(
        tmp_path / "csv" / "numbers.csv", ["x,label", "b,no", "0.2,no", "0.8,yes"]
    )
    run = run_job("train-per-file", str(tmp_path / "csv"), "--max-depth", "1")
    assert sorted(run.read("trees").collect()) == [
        ("numbers.csv", [], 1, 3, 3, 0),
        ("words.csv", [0], 1, 3, 5, pytest.approx(0.2)),
    ]
    df = create_local_df(spark, [("7",), ("b",)], "x string")
    for name, expected in (
        ("words.csv", ["no", "yes"]),
        ("numbers.csv", ["yes", "no"]),
    ):
        model = load_file_model(spark, str(tmp_path / "train-per-file"), name)
        assert column(model.score(df).select("predicted")) == expected


def test_imputation_changes_only_missing_values(spark, run_job, tmp_path):
    table = str(tmp_path / "people.parquet")
    rows = [(i, "?" if i < 2 else "ab"[i % 2], None, i % 2, "?") for i in range(12)]
    schema = "id int, kind string, never string, size int, note string"
    create_local_df(spark, rows, schema).write.parquet(table)
    column_args = ("--columns", "kind", "never", "--numeric-features", "size")
    run = run_job("fill-missing", table, "--key", "id", *column_args)
    expected = [(i, "ab"[i % 2], *rest) for i, _, *rest in rows]
    assert sorted(run.read("completed").collect()) == expected
    assert run.report["columns"] == {
        "kind": {"filled": 2, "error": 0},
        "never": {"filled": 0, "error": None},
    }


def test_choose_depth_saves_selected_model(spark, run_job, tmp_path):
    lines = [f"{i % 10},{int(3 <= i % 10 < 7)}" for i in range(90)]
    options = ("--feature-count", "1", "--depths", "1", "2", "4")
    run = run_job("choose-depth", write_lines(tmp_path / "a.csv", lines), *options)
    tree = load_published_model(spark, str(tmp_path / "choose-depth")).tree
    assert (run.report["chosen_depth"], tree.depth, tree.nodes[0].class_counts) == (
        2,
        2,
        [54, 36],
    )


def test_prune_model_stores_smaller_tree_without_increasing_errors(
    spark, run_job, small_tables, tmp_path
):
    source = table_path(small_tables, "census_records")
    run = run_job(
        "prune-model", source, "--models", small_tables, "--model-name", LIVE_MODEL
    )
    records, metrics = spark.read.parquet(source), []
    for folder in (small_tables, str(tmp_path / "prune-model")):
        model = open_model_store(spark, folder).model(LIVE_MODEL)
        error_count = (
            model.score(records, "income").filter("income != predicted").count()
        )
        metrics.append((len(model.tree.nodes), error_count))
    (nodes_before, errors_before), (nodes_after, errors_after) = metrics
    assert run.report == {"nodes_before": nodes_before, "nodes_after": nodes_after}
    assert nodes_after < nodes_before and errors_after <= errors_before


def test_export_sparse_reports_dropped_row_count(spark, run_job, awkward_tables):
    source, codes = (
        table_path(awkward_tables, name) for name in ("census_records", "saved_codes")
    )
    run = run_job(
        "export-sparse", source, "--codes", codes, "--columns", *census.COLUMNS
    )
    dropped_count = spark.read.parquet(source).count() - len(
        read_output_lines(run.path("examples"))
    )
    assert run.report["without_usable_label"] == dropped_count > 0


def test_encode_by_column_kind_persists_column_kinds(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(encoding, "scratch_path", lambda *_: str(tmp_path))
    encoding.encode_by_column_kind(spark, small_tables)
    run = get_latest_run(spark, str(tmp_path))
    encoded_columns = set(column(run.read("dictionary").select("column_name")))
    assert encoded_columns >= set(census.TEXT_FEATURES)
    assert dict(run.read("kinds").collect()) == {
        name: "categorical" if name in encoded_columns else "continuous"
        for name in census.FEATURES
    }


def test_train_numeric_reports_null_test_error_for_empty_test_set(
    spark, run_job, tmp_path
):
    source = write_lines(
        tmp_path / "a.csv", ["1,5,0", "2,5,0", "8,5,1", "9,5,1", "1,1,7", "x"]
    )
    run = run_job("train-numeric", source, "--feature-count", "2", "--test-weight", "0")
    assert [run.report[name] for name in ("train_rows", "test_rows", "test_error")] == [
        4,
        0,
        None,
    ]
    assert sorted(column(run.read("quarantine").select("reason"))) == [
        "bad_class",
        "not_numeric",
    ]
    assert run.read("nodes").count() == 3

    model_path = str(tmp_path / "train-numeric")
    assert load_published_model(spark, model_path).tree.nodes[0].threshold == 5.0
    sparse_path = write_lines(tmp_path / "a.txt", ["0 2:9", "1 1:5.1", "1 1:5"])
    scoring_run = run_job(
        "score-numbers", sparse_path, "--model", model_path, "--sparse"
    )
    assert scoring_run.report == {"records": 3, "wrong": 1, "error_rate": 1 / 3}


def test_all_numeric_regression_input_has_empty_dictionary(run_job, tmp_path):
    source = write_lines(tmp_path / "a.csv", ["y,a,b", "2.5,1,2", ",3,4"])
    run = run_job("encode-csv", source, "--label", "y", "--regression")
    assert run.read("examples").drop("line_id").collect() == [
        (DenseVector([1, 2]), 2.5)
    ]
    assert run.read("feature_names").collect() == [(0, "a"), (1, "b")]
    assert run.read("dictionary").isEmpty()


def test_training_and_scoring_are_separate_jobs(spark, run_job, tmp_path):
    table = str(tmp_path / "people.parquet")
    rows = [(i, i % 3, ["a", None][i % 2], "xy"[i % 2]) for i in range(12)]
    create_local_df(
        spark, rows, "id int, size int, kind string, answer string"
    ).write.parquet(table)
    with pytest.raises(ValueError, match="knid"):
        run_job(
            "train-model",
            table,
            "--key",
            "id",
            "--label",
            "answer",
            "--text-features",
            "knid",
        )
    run_job(
        "train-model",
        table,
        "--key",
        "id",
        "--label",
        "answer",
        "--text-features",
        "kind",
    )
    run = run_job(
        "score-table", table, "--model", str(tmp_path / "train-model"), "--key", "id"
    )
    predicted = sorted(run.read("scored").select("id", "predicted").collect())
    assert predicted == [(row[0], row[-1]) for row in rows]


def test_loaded_vectors_support_training_and_scoring(run_job, tmp_path):
    source = write_lines(
        tmp_path / "a.csv", [f"{i % 3},{i % 3 * 5}" for i in range(60)]
    )
    examples = run_job("load-numeric", source, "--feature-count", "1").path("examples")
    column_args = [
        "--key",
        "line_id",
        "--label",
        "label",
        "--vector",
        "features",
        "--width",
        "1",
    ]
    run = run_job("train-vectors", examples, *column_args)
    assert (run.report["classes"], run.report["test_error"]) == (3, 0.0)
    scoring_run = run_job(
        "score-table", examples, "--model", run.path("model"), "--key", "line_id"
    )
    assert set(column(scoring_run.read("scored").select("predicted"))) == {
        "0.0",
        "5.0",
        "10.0",
    }


def test_monthly_loads_resume_across_year_boundary(spark, tmp_path):
    source = str(tmp_path / "baskets.parquet")
    output = str(tmp_path / "itemsets")
    for received_at in (datetime(2024, 12, 31, 23, 59), datetime(2025, 1, 1)):
        rows = [(received_at, "a")] * 10
        batch_df = create_local_df(
            spark, rows, "received_at timestamp_ntz, line string"
        )
        batch_df.write.mode("append").parquet(source)
        table = merge_monthly_loads(spark, source, output)
    expected = [(202412, ["a"], "insert", None, 10), (202501, ["a"], "update", 10, 20)]
    assert sorted(table.changes().collect()) == expected


def test_scoring_with_missing_model_fails_before_writing(
    run_job, small_tables, tmp_path
):
    source = write_lines(tmp_path / "a.csv", [census.HEADER])
    with pytest.raises(InvalidModel, match="no saved model named absent"):
        run_job("score-csv", source, "--models", small_tables, "--model-name", "absent")
    assert not (tmp_path / "score-csv").exists()


def test_score_requests_partitions_by_model_and_quarantines_unmatched(
    run_job, awkward_tables
):
    source = table_path(awkward_tables, "scoring_requests")
    run = run_job("score-requests", source, "--models", awkward_tables)
    scored = run.read("scored").collect()
    lines = [row.scored_line for row in scored if row.model_name == "income_flat"]
    assert read_output_lines(run.path("predictions/model_name=income_flat")) == lines
    rejected_ids = sorted(row.request_id for row in scored if row.status == "no_model")
    assert sorted(column(run.read("quarantine").select("request_id"))) == rejected_ids


def test_random_split_does_not_drop_or_duplicate_rows(spark, medium_tables):
    counts = random_train_test_split(spark, medium_tables).toPandas().set_index("line")
    statement = (
        "SELECT line, count(*) FROM numeric_lines WHERE line IS NOT NULL GROUP BY line"
    )
    expected = dict(run_sql(medium_tables, statement).fetchall())
    assert counts.copies.to_dict() == expected
    assert counts.copies.equals(counts.train_copies + counts.test_copies)
    for subset in (counts, counts[counts.index.str.endswith(",1")]):
        line_count = subset.copies.sum()
        assert abs(subset.train_copies.sum() / line_count - 0.7) <= 2 / math.sqrt(
            line_count
        )
