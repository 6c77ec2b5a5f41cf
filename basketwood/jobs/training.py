"""Jobs that train a decision tree, evaluate it on a holdout set and save it."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.concurrency import run_concurrently
from basketwood.functions.columns import named
from basketwood.functions.numbers import is_finite
from basketwood.functions.vectors import to_double_array
from basketwood.operators.encoding.dictionary import Dictionary
from basketwood.operators.encoding.encoder import Encoder
from basketwood.operators.splits import TRAIN, TrainTestSplit
from basketwood.operators.trees.evaluation import (
    compute_holdout_error,
    compute_holdout_rmse,
)
from basketwood.operators.trees.model import (
    TreeModel,
    load_published_model,
    save_in_run,
)
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.structure import node_stat_columns
from basketwood.operators.trees.training import fit_sparse_tree, fit_tree
from basketwood.operators.trees.tree import ROOT, Tree
from basketwood.operators.trees.tuning import cross_validate_depths
from basketwood.operators.trees.wording import WordedTrees
from basketwood.sources.lines import (
    get_accepted_lines,
    materialize_parsed,
    read_lines,
    get_rejected_lines,
    reject_non_binary_labels,
)
from basketwood.sources.numeric import parse_numeric
from basketwood.sources.sparse import parse_sparse, sparse_features, infer_vector_width
from basketwood.sources.tables import read_parquet
from basketwood.storage.runs import Output, Run, as_table, as_text, publish
from basketwood.storage.scratch import materialize

# Placeholder category for null values in categorical features.
NULL_CATEGORY = "?"


def train_sparse(
    spark: SparkSession,
    source: str,
    output: str,
    settings: TreeSettings = TreeSettings(),
    split: TrainTestSplit = TrainTestSplit(),
) -> Run:
    """Train a binary classifier on ``label index:value`` lines and report its holdout error.

    Writes the ``scored``, ``nodes`` and ``quarantine`` tables and the ``model``.
    """
    parsed = materialize_parsed(
        reject_non_binary_labels(parse_sparse(read_lines(spark, source)))
    )
    examples = get_accepted_lines(parsed).select("line_id", "label", sparse_features())
    with publish(spark, output) as run:
        run.report["features"] = infer_vector_width(get_accepted_lines(parsed))
        fit = partial(fit_sparse_tree, classes=2, settings=settings)
        _train_on_numeric_features(
            run, examples, get_rejected_lines(parsed), fit, split
        )
    return run


def train_numeric(
    spark: SparkSession,
    source: str,
    output: str,
    feature_count: int = 14,
    settings: TreeSettings = TreeSettings(),
    split: TrainTestSplit = TrainTestSplit(),
) -> Run:
    """Train a binary classifier on headerless numeric CSV and report its holdout error.

    Writes the ``scored``, ``nodes`` and ``quarantine`` tables and the ``model``.
    """
    parsed = _load_binary_numeric_data(spark, source, feature_count)
    examples = get_accepted_lines(parsed).select("line_id", "label", "features")
    with publish(spark, output) as run:
        fit = partial(fit_tree, width=feature_count, classes=2, settings=settings)
        _train_on_numeric_features(
            run, examples, get_rejected_lines(parsed), fit, split
        )
    return run


def choose_depth(
    spark: SparkSession,
    source: str,
    output: str,
    feature_count: int = 14,
    depths: tuple[int, ...] = (1, 3, 5, 8),
    folds: int = 3,
    settings: TreeSettings = TreeSettings(),
) -> Run:
    """Cross-validate tree depths on numeric CSV, then refit on all examples with the best depth.

    Writes the ``trials`` table, with one row per depth and fold, and the ``model``.
    """
    examples = get_accepted_lines(
        _load_binary_numeric_data(spark, source, feature_count)
    )
    examples = examples.withColumn("fold", F.pmod("line_id", F.lit(folds)).cast("int"))
    best_depth, trials = cross_validate_depths(
        examples, feature_count, 2, depths, folds, settings
    )
    with publish(spark, output) as run:
        run.write(
            trials=as_table(
                trials.withColumn("chosen", F.col("max_depth") == best_depth)
            )
        )
        tree = fit_tree(
            examples, feature_count, 2, replace(settings, max_depth=best_depth)
        )
        save_in_run(run, TreeModel(tree))
        run.report["chosen_depth"] = best_depth
    return run


def train_table(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    label: str,
    text_features: tuple[str, ...] = (),
    regression: bool = False,
    settings: TreeSettings = TreeSettings(),
    split: TrainTestSplit = TrainTestSplit(),
) -> Run:
    """Train a tree to predict any column of a table and evaluate it on a holdout set.

    All columns except the key and the label are features, treated as continuous unless listed in
    ``text_features``. Rows with a missing label, or a non-numeric one for regression, are dropped.
    Writes the ``scored`` table and the ``model``.
    """
    rows, encoder = _prepare_labelled_data(
        spark, source, key, label, text_features, regression, NULL_CATEGORY
    )
    with publish(spark, output) as run:
        record_model(run, *fit_and_score(rows, key, encoder, settings, split))
    return run


def train_vectors(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    label: str,
    vector: str,
    width: int,
    settings: TreeSettings = TreeSettings(),
    split: TrainTestSplit = TrainTestSplit(),
) -> Run:
    """Train a classifier on an array or vector column and evaluate it on a holdout set.

    Only rows with a label and exactly ``width`` values, all finite, are used. Writes the
    ``scored`` table and the ``model``.
    """
    rows = read_parquet(spark, source)
    features = to_double_array(rows, vector)
    has_valid_features = (F.size(features) == width) & F.forall(features, is_finite)
    rows = rows.filter(has_valid_features & named(label).isNotNull())
    label_dictionary = Dictionary.discover(rows, [label], [label])
    rows, codes = label_dictionary.codes(rows, {label: named(label).cast("string")})
    examples = materialize(
        rows.select(
            named(key),
            named(label).alias("actual"),
            split.by_key(named(key)),
            codes[label].alias("label"),
            features.alias("features"),
        )
    )
    tree = fit_tree(
        examples.filter(F.col("side") == TRAIN),
        width,
        label_dictionary.size(label),
        settings,
    )
    model = TreeModel(tree, Encoder.from_saved(label_dictionary, [label]))
    scored = model.score_examples(examples.drop("label"))
    predicted = F.col("predicted").cast(examples.schema["actual"].dataType)
    with publish(spark, output) as run:
        record_model(run, model, scored.withColumn("predicted", predicted))
    return run


def train_model(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    label: str,
    text_features: tuple[str, ...] = (),
    settings: TreeSettings = TreeSettings(),
) -> Run:
    """Train a classifier on all labelled rows of a table, for later use by ``score_table``.

    Writes the ``model``: the tree, dictionaries and column order in one directory.
    """
    with publish(spark, output) as run:
        save_in_run(
            run,
            fit_table_classifier(spark, source, key, label, text_features, settings),
        )
    return run


def fit_table_classifier(
    spark: SparkSession,
    source: str,
    key: str,
    label: str,
    text_features: tuple[str, ...] = (),
    settings: TreeSettings = TreeSettings(),
    null_category: str | None = NULL_CATEGORY,
) -> TreeModel:
    """Fit a classifier on all labelled rows of a table, with no holdout set.

    Without a ``null_category``, a null text feature is encoded as 0 like an unseen category.
    """
    rows, encoder = _prepare_labelled_data(
        spark, source, key, label, text_features, False, null_category
    )
    return TreeModel.fit(
        materialize(encoder.encode(rows, with_label=True)), encoder, settings
    )


def explain_model(spark: SparkSession, source: str, output: str) -> Run:
    """Write a human-readable description of the tree that any training job saved in ``source``.

    Writes the ``rules`` and ``listing`` tables, and the listing as the ``tree`` text output.
    """
    model = load_published_model(spark, source)
    with publish(spark, output) as run:
        write_explanation(run, model)
        run.report |= {"depth": model.tree.depth, "nodes": len(model.tree.nodes)}
    return run


def write_explanation(run: Run, model: TreeModel) -> None:
    """Add the outputs of ``explain_model`` to a run."""
    explanation = WordedTrees.of_model(run.spark, model)
    run.write(
        rules=as_table(explanation.leaf_rules()),
        listing=as_table(explanation.listing()),
    )
    lines = run.read("listing").coalesce(1).sortWithinPartitions("line_no")
    run.write(tree=as_text(lines.select("line")))


def fit_and_score(
    rows: DataFrame,
    key: str,
    encoder: Encoder,
    settings: TreeSettings,
    split: TrainTestSplit,
) -> tuple[TreeModel, DataFrame]:
    """Encode and split labelled rows, fit on the training split and score both splits."""
    actual = named(encoder.label).cast("string").alias("actual")
    examples = encoder.encode(
        rows, named(key), actual, split.by_key(named(key)), with_label=True
    )
    examples = materialize(examples).filter(F.isnotnull("label"))
    model = TreeModel.fit(examples.filter(F.col("side") == TRAIN), encoder, settings)
    if model.tree.is_regression:
        examples = examples.withColumn("actual", F.col("label"))
    return model, model.score_examples(examples.drop("label"))


def _load_binary_numeric_data(
    spark: SparkSession, source: str, feature_count: int
) -> DataFrame:
    return materialize_parsed(
        reject_non_binary_labels(
            parse_numeric(read_lines(spark, source), feature_count)
        )
    )


def _prepare_labelled_data(
    spark: SparkSession,
    source: str,
    key: str,
    label: str,
    text_features: tuple[str, ...],
    regression: bool,
    null_category: str | None,
) -> tuple[DataFrame, Encoder]:
    """Return the labelled rows of a table and an encoder fitted to them."""
    rows = read_parquet(spark, source).filter(named(label).isNotNull())
    columns = [name for name in rows.columns if name != key]
    text_columns = text_features if regression else (*text_features, label)
    return rows, Encoder.by_column(rows, columns, label, text_columns, null_category)


def _train_on_numeric_features(
    run: Run,
    examples: DataFrame,
    quarantine: DataFrame,
    fit: Callable[[DataFrame], Tree],
    split: TrainTestSplit,
) -> None:
    split_examples = examples.select("*", split.by_key(F.col("line_id")))
    model = TreeModel(fit(split_examples.filter(F.col("side") == TRAIN)))
    nodes = model.tree.table(run.spark).coalesce(1)
    structure_columns = ("node", "left_node", "right_node", "threshold")
    record_model(
        run,
        model,
        model.score_examples(
            split_examples.withColumn("actual", F.col("label").cast("int")).drop(
                "label"
            )
        ),
        nodes=as_table(nodes.select(*structure_columns, *node_stat_columns())),
        quarantine=as_table(quarantine),
    )


def record_model(
    run: Run, model: TreeModel, scored: DataFrame, **others: Output
) -> None:
    """Write a model, its scored rows and any other outputs, and report its holdout error."""
    write_outputs = partial(run.write, scored=as_table(scored), **others)
    run_concurrently(run.spark, [write_outputs, partial(save_in_run, run, model)])
    if model.tree.is_regression:
        run.report |= compute_holdout_rmse(run.read("scored"))
    else:
        run.report |= compute_holdout_error(run.read("scored"))
        run.report["classes"] = len(model.tree.nodes[ROOT].class_counts)
