"""Tests for trees with high-cardinality or high-dimensional features, and for large model stores."""

import random
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketwood import limits
from basketwood.jobs.training import train_sparse
from basketwood.operators.trees.routing import apply_tree
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.training import fit_sparse_tree, fit_tree
from basketwood.plans.inputs import LIVE_MODEL, open_model_store
from basketwood.sources.tables import create_local_df, read_table
from tests.greedy_tree import greedy_predictions
from tests.support import assert_same_rows, write_lines

EXAMPLES_SCHEMA = "label double, features array<double>"


@pytest.fixture(scope="module")
def large_store(small_tables, tmp_path_factory):
    """Build a store with eight census records and enough live model copies to exceed 270,000 nodes."""
    folder = tmp_path_factory.mktemp("store")
    for name in ("saved_codes", "scoring_requests"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", folder / f"{name}.parquet")
    records = pq.read_table(f"{small_tables}/census_records.parquet")
    pq.write_table(records.slice(0, 8), folder / "census_records.parquet")
    nodes = pq.read_table(f"{small_tables}/saved_trees.parquet")
    live_nodes = nodes.filter(pc.field("model_name") == LIVE_MODEL)
    copy_ids, node_indices = np.divmod(
        np.arange((270_000 // len(live_nodes) + 1) * len(live_nodes)), len(live_nodes)
    )
    copies = live_nodes.take(node_indices).set_column(
        0, nodes.field(0), pa.array(copy_ids).cast("string")
    )
    pq.write_table(pa.concat_tables([nodes, copies]), folder / "saved_trees.parquet")
    return str(folder)


@pytest.fixture
def always_grouped(monkeypatch):
    monkeypatch.setattr("basketwood.operators.trees.training.DENSE_FEATURES", 0)


@pytest.mark.parametrize(("classes", "codes"), [(2, 1_000), (3, None), (None, 1_000)])
def test_fits_label_determined_by_high_cardinality_feature(spark, classes, codes):
    rng = random.Random(1)
    rows = [(rng.randrange(classes or 2), [code % 7, code]) for code in range(1_000)]
    examples = create_local_df(spark, rows * 2, EXAMPLES_SCHEMA)
    tree = fit_tree(examples, 2, classes, categorical={1: codes})
    assert apply_tree(examples, tree).filter("label != predicted").isEmpty()


def test_high_cardinality_split_finds_predictive_category_within_max_listed(spark):
    rows = [(code % 2, [code]) for code in range(20_000)] + [(1, [19_999])] * 500
    settings = TreeSettings(max_depth=1, max_listed=10)
    tree = fit_tree(
        create_local_df(spark, rows, EXAMPLES_SCHEMA), 1, 2, settings, {0: 20_000}
    )
    assert 19_999 in tree.nodes[0].left_codes and len(tree.nodes[0].left_codes) <= 10


@pytest.mark.parametrize("classes", [2, None])
def test_does_not_overfit_id_column(spark, classes):
    rows = [((code + (code % 7 == 0)) % 2, [code % 2, code]) for code in range(1_000)]
    tree = fit_tree(
        create_local_df(spark, rows, EXAMPLES_SCHEMA),
        2,
        classes,
        TreeSettings(1),
        {1: 1_000},
    )
    assert tree.used_features == {0}


def test_grouped_training_matches_exhaustive_split_search(spark, always_grouped):
    rng = np.random.default_rng(0)
    features = rng.integers(-3, 4, (400, 3)) * rng.integers(0, 2, (400, 3))
    labels = np.abs(features[:, 0]) + features[:, 1] + rng.normal(size=400)
    rows = [
        (y, [(i, x) for i, x in enumerate(row) if x])
        for y, row in zip(labels, features.tolist())
    ]
    examples = create_local_df(spark, rows, "label double, features map<int, double>")
    tree = fit_sparse_tree(examples, None, TreeSettings(max_depth=3))
    expected = greedy_predictions(
        features, labels, np.ones(400, bool), depth=3, regression=True
    )
    scored_df = apply_tree(examples, tree).select("label", "predicted")
    assert_same_rows(scored_df.collect(), zip(labels, expected))


def test_grouped_training_with_entropy_matches_built_in_learner(spark, always_grouped):
    rng = random.Random(3)
    points = [[rng.randrange(8) for _ in range(2)] for _ in range(600)]
    rows = [((x + 2 * y + rng.randrange(6)) // 9, [x, y]) for x, y in points]
    dense_df = create_local_df(spark, rows, EXAMPLES_SCHEMA)
    settings = TreeSettings(2, impurity="entropy")
    sparse_df = dense_df.withColumn(
        "features", F.map_from_arrays(F.lit([0, 1]), "features")
    )
    trees = fit_tree(dense_df, 2, 3, settings), fit_sparse_tree(sparse_df, 3, settings)
    built_in, grouped = (
        apply_tree(dense_df, tree).select("predicted").collect() for tree in trees
    )
    assert built_in == grouped


def test_trains_on_high_dimensional_sparse_features(spark, tmp_path):
    noise = (
        " ".join(f"{i * 100 + offset}:1" for offset in range(1, 101))
        for i in range(3_000)
    )
    lines = [
        f"{i % 2} {noise_features} 999999999:{i % 2}"
        for i, noise_features in enumerate(noise)
    ]
    run = train_sparse(
        spark, write_lines(tmp_path / "a.txt", lines), str(tmp_path / "tree")
    )
    assert [run.report[name] for name in ("features", "nodes", "test_error")] == [
        999_999_999,
        3,
        0,
    ]


def test_salted_join_routing_matches_expression_routing(spark, small_tables, request):
    model = open_model_store(spark, small_tables).model(LIVE_MODEL)
    records = read_table(spark, small_tables, "census_records")
    expected = model.score(records, "record_id").collect()
    request.getfixturevalue("as_if_large")
    request.getfixturevalue("set_limit")(limits.INLINE_NODES, 1)
    assert_same_rows(model.score(records, "record_id").collect(), expected)
