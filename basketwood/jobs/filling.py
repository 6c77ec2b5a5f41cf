"""Imputation of a table's missing values using predictions from its other columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.concurrency import run_concurrently
from basketwood.functions.columns import named, add_codegen_barrier
from basketwood.operators.encoding.cells import nullify_missing_markers
from basketwood.operators.encoding.dictionary import Dictionary
from basketwood.operators.encoding.encoder import Encoder
from basketwood.operators.trees.routing import apply_tree
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.training import fit_tree
from basketwood.operators.trees.tree import ROOT, Tree
from basketwood.sources.tables import read_parquet
from basketwood.storage.runs import Run, as_table, publish
from basketwood.storage.scratch import materialize


def fill_missing(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    columns: tuple[str, ...],
    numeric_features: tuple[str, ...] = (),
    markers: tuple[str, ...] = ("?",),
    settings: TreeSettings = TreeSettings(),
) -> Run:
    """Impute values in the given string columns that are null or match one of the ``markers``.

    One tree is trained for each of ``columns``, on the rows where that column is observed. Its
    features are the ``numeric_features`` and the other columns before imputation, with missing
    values treated as a separate category. A column with no observed values is filled with nulls.

    Writes the table ``completed`` with all rows and columns, and ``cells`` with one row per key
    and column. Reports each column's imputed value count and its tree's training error.
    """
    source_df = read_parquet(spark, source)
    features = (*columns, *numeric_features)
    null_category = markers[0]
    normalized_df = nullify_missing_markers(
        source_df.withColumn("_row", F.struct("*")), columns, markers
    )
    categorical_df = normalized_df.select(
        *(F.coalesce(named(name), F.lit(null_category)).alias(name) for name in columns)
    )
    encoder = Encoder(
        Dictionary.discover(categorical_df, columns, columns),
        features,
        None,
        columns,
        null_category,
    )
    missing_mask = F.array(*(named(name).isNull() for name in columns)).alias("gaps")
    examples_df = materialize(encoder.encode(normalized_df, missing_mask))
    fit_actions = [
        partial(_fit_imputation_tree, examples_df, encoder, i, settings)
        for i in range(len(columns))
    ]
    trees = dict(zip(columns, run_concurrently(spark, fit_actions), strict=True))

    df = encoder.encode(normalized_df, "_row", missing_mask)
    for i, (name, tree) in enumerate(trees.items()):
        df = _impute_column(df, encoder, i, name, tree)
    imputations = {name: F.col(f"cell{i}") for i, name in enumerate(columns)}
    output_columns = (
        (
            imputations[name]["filled"] if name in imputations else F.col("_row")[name]
        ).alias(name)
        for name in source_df.columns
    )
    unpivoted_df = df.select(
        F.col("_row")[key].alias(key), F.inline(F.array(*imputations.values()))
    )
    with publish(spark, output) as run:
        run.write(
            completed=as_table(df.select(*output_columns)), cells=as_table(unpivoted_df)
        )
        num_rows = examples_df.count()
        run.report["columns"] = {
            name: _compute_imputation_metrics(tree, num_rows)
            for name, tree in trees.items()
        }
    return run


def _fit_imputation_tree(
    examples: DataFrame, encoder: Encoder, at: int, settings: TreeSettings
) -> Tree:
    """Fit a tree to predict the feature at index ``at``, zeroing it out to avoid target leakage."""
    num_features = len(encoder.features)
    features = F.col("features")
    masked_features = F.array(
        *(F.lit(0.0) if i == at else features[i] for i in range(num_features))
    )
    observed_df = examples.filter(~F.col("gaps")[at])
    cardinalities = encoder.category_counts()
    num_classes = cardinalities.pop(at)
    observed_df = observed_df.select(
        features[at].alias("label"), masked_features.alias("features")
    )
    return fit_tree(observed_df, num_features, num_classes, settings, cardinalities)


def _impute_column(
    df: DataFrame, encoder: Encoder, at: int, name: str, tree: Tree
) -> DataFrame:
    scored_df, predictions = encoder.dictionary.categories(
        apply_tree(df, tree), {name: F.col("predicted")}
    )
    has_training_rows = F.lit(any(tree.nodes[ROOT].class_counts))
    was_missing = F.col("gaps")[at]
    filled = F.when(~was_missing, F.col("_row")[name]).when(
        has_training_rows, predictions[name]
    )
    imputation = F.struct(
        F.lit(name).alias("column_name"),
        was_missing.alias("was_missing"),
        F.when(has_training_rows, F.col("leaf")).alias("leaf"),
        filled.alias("filled"),
    )
    return add_codegen_barrier(
        scored_df.select(*df.columns, imputation.alias(f"cell{at}"))
    )


def _compute_imputation_metrics(tree: Tree, num_rows: int) -> dict:
    num_observed = sum(tree.nodes[ROOT].class_counts)
    num_correct = sum(max(leaf.class_counts) for leaf in tree.leaves)
    return {
        "filled": num_rows - num_observed if num_observed else 0,
        "error": 1 - num_correct / num_observed if num_observed else None,
    }
