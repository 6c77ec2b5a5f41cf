"""Tests for training, persistence, scoring and text rendering of single decision trees."""

import random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from basketwood.operators.encoding.encoder import Encoder
from basketwood.operators.trees.evaluation import compute_error_rates
from basketwood.operators.trees.exact import grow_exact_tree
from basketwood.operators.trees.model import TreeModel
from basketwood.operators.trees.routing import apply_tree
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.structure import describe_nodes, summarize_trees
from basketwood.operators.trees.training import fit_tree
from basketwood.operators.trees.tree import NODE_SCHEMA, InvalidModel, Node, Tree
from basketwood.operators.trees.wording import WordedTrees
from basketwood.plans.inputs import open_model_store
from basketwood.sources.tables import create_local_df, read_table
from tests.support import column, physical_plan

EXAMPLES_SCHEMA = "label double, features array<double>"

PEOPLE = [
    *[("20", "gov", "low")] * 2,
    ("20", "private", "low"),
    *[("20", "self", "low")] * 3,
    *[("50", "gov", "high")] * 2,
    *[("50", "self", "high")] * 2,
    *[("50", "private", "low")] * 2,
    ("50", "private", "high"),
]


def split(node_id, left, right, threshold=0.0):
    return Node(node_id, left, right, 0, threshold, [], [1, 1])


def leaves(*node_ids):
    return [Node.leaf(node_id, [1, 0]) for node_id in node_ids]


@pytest.fixture(scope="module")
def people(spark):
    return create_local_df(spark, PEOPLE, "age string, workclass string, income string")


@pytest.fixture(scope="module")
def model(people):
    encoder = Encoder.by_column(
        people, people.columns, "income", ["workclass", "income"]
    )
    return TreeModel.fit(encoder.encode(people, with_label=True), encoder)


def test_small_tree_matches_hand_computed_results(spark, people, model):
    assert (model.tree.depth, len(model.tree.nodes)) == (2, 5)
    scored_df = model.score(people, F.col("income").alias("actual"))
    assert compute_error_rates(scored_df).collect() == [(13, 1, 1 / 13)]

    worded_trees = WordedTrees.of_model(spark, model)
    assert sorted(worded_trees.leaf_rules().drop("model_name").collect()) == [
        (1, "age <= 35.0", "low", 1.0, 6),
        (3, "age > 35.0 and workclass in (gov, self)", "high", 1.0, 4),
        (4, "age > 35.0 and workclass not in (gov, self)", "low", 2 / 3, 3),
    ]
    assert column(worded_trees.listing().orderBy("line_no").select("line")) == [
        "Classifier of depth 2 with 5 nodes",
        "If (feature age <= 35.0)",
        "\tPredict low",
        "Else (feature age > 35.0 )",
        "\tIf (feature workclass in gov,self)",
        "\t\tPredict high",
        "\tElse (feature workclass not in gov,self )",
        "\t\tPredict low",
    ]


def test_load_restores_model_and_rejects_incomplete_save(
    spark, people, model, tmp_path
):
    model.save(spark, str(tmp_path))
    loaded_model = TreeModel.load(spark, str(tmp_path))
    assert loaded_model.tree.nodes == model.tree.nodes
    assert loaded_model.encoder.settings() == model.encoder.settings()
    assert loaded_model.score(people).collect() == model.score(people).collect()
    (tmp_path / "model.json").unlink()
    with pytest.raises(InvalidModel, match="no complete model"):
        TreeModel.load(spark, str(tmp_path))


def test_expression_scoring_matches_mllib(spark):
    rng = random.Random(3)
    points = [[float(rng.randrange(20)) for _ in range(3)] for _ in range(600)]
    rows = [((x + y + rng.randrange(6)) // 15, [x, y, z]) for x, y, z in points]
    examples_df = create_local_df(spark, rows, EXAMPLES_SCHEMA).coalesce(1)
    scored_df = apply_tree(
        examples_df, fit_tree(examples_df, 3, 3, TreeSettings(impurity="entropy"))
    )
    vectors_df = scored_df.withColumn("features", array_to_vector("features"))
    mllib_model = DecisionTreeClassifier(
        impurity="entropy", probabilityCol="shares"
    ).fit(vectors_df)
    comparison_df = mllib_model.transform(vectors_df).select(
        "predicted", "probability", "prediction", F.array_max(vector_to_array("shares"))
    )
    assert all(row[:2] == row[2:] for row in comparison_df.collect())


def test_unseen_and_fractional_category_codes_route_to_right_child(spark):
    examples_df = create_local_df(
        spark, [(code, [code]) for code in range(2) for _ in range(30)], EXAMPLES_SCHEMA
    )
    tree = fit_tree(examples_df, 1, 2, categorical={0: None})
    unseen_df = create_local_df(spark, [(0.0, [999.0]), (0.0, [0.5])], EXAMPLES_SCHEMA)
    assert set(column(apply_tree(unseen_df, tree).select("leaf"))) == {
        tree.nodes[0].right_node
    }


@pytest.mark.parametrize("rows", [0, 1, 40])
def test_more_categories_than_rows(spark, rows):
    examples_df = create_local_df(
        spark, [(i % 2, [i]) for i in range(rows)], EXAMPLES_SCHEMA
    )
    tree = fit_tree(examples_df, 1, 2, categorical={0: 100})
    assert tree.nodes[0].class_counts == [(rows + 1) // 2, rows // 2]
    assert apply_tree(examples_df, tree).filter("label != predicted").isEmpty()


def test_exact_tree_tie_breaking_is_independent_of_partitioning(spark, as_if_large):
    rows = [(20 <= i < 40, [i, i]) for i in range(60)]
    examples_df = create_local_df(
        spark, [(float(label), features) for label, features in rows], EXAMPLES_SCHEMA
    )
    tree = grow_exact_tree(examples_df.repartition(5), classes=2)
    assert [(node.node, node.feature, node.threshold) for node in tree.splits] == [
        (0, 0, 19.0),
        (2, 0, 39.0),
    ]
    assert [leaf.class_counts for leaf in tree.leaves] == [[20, 0], [0, 20], [20, 0]]


def test_summarizes_and_applies_very_deep_tree(spark):
    depth = 1200
    split_nodes = [
        split(2 * level, 2 * level + 1, 2 * level + 2, float(level))
        for level in range(depth)
    ]
    tree = Tree("chain", split_nodes + leaves(*range(1, 2 * depth, 2), 2 * depth))
    summary = summarize_trees(tree.table(spark)).collect()
    assert summary == [("chain", depth, 2 * depth + 1, depth + 1, 1)]
    examples_df = create_local_df(
        spark, [(0, [value]) for value in (0, 23, 24, 700, 5000)], EXAMPLES_SCHEMA
    )
    assert column(apply_tree(examples_df, tree).select("leaf")) == [
        1,
        47,
        49,
        1401,
        2 * depth,
    ]


@pytest.mark.parametrize(
    "nodes",
    [
        pytest.param([split(0, 1, 2), *leaves(1)], id="missing child"),
        pytest.param([split(0, 1, 1), *leaves(1)], id="two parents"),
        pytest.param([split(0, 1, -1), *leaves(1)], id="one child"),
        pytest.param(leaves(0, 0), id="repeated node"),
        pytest.param(leaves(1), id="no root"),
        pytest.param([split(1, 2, 3), split(2, 1, 4), *leaves(0, 3, 4)], id="cycle"),
    ],
)
def test_rejects_invalid_tree_structure(spark, nodes):
    with pytest.raises(InvalidModel):
        Tree("broken", nodes)
    with pytest.raises(InvalidModel, match="broken"):
        describe_nodes(
            create_local_df(
                spark, [("broken", *node[:-1]) for node in nodes], NODE_SCHEMA
            )
        )


def test_scoring_prunes_unused_columns_and_avoids_shuffle(spark, small_tables):
    model = open_model_store(spark, small_tables).model("income_old")
    plan = physical_plan(model.score(read_table(spark, small_tables, "census_records")))
    assert "Exchange" not in plan and "Python" not in plan
    for feature_index, name in enumerate(model.encoder.features):
        assert (f"{name}#" in plan) == (feature_index in model.tree.used_features)
