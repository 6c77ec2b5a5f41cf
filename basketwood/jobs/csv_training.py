"""Jobs that train decision trees directly on mixed-type CSV files with a header."""

from dataclasses import replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.concurrency import run_concurrently
from basketwood.functions.classes import total_rows
from basketwood.functions.columns import named, add_codegen_barrier
from basketwood.functions.numbers import as_number, is_number
from basketwood.jobs.training import (
    NULL_CATEGORY,
    fit_and_score,
    record_model,
    write_explanation,
)
from basketwood.operators.encoding.cells import (
    unpivot_categories,
    column_name,
    count_cells,
    is_category,
)
from basketwood.operators.encoding.dictionary import Dictionary, assign_category_codes
from basketwood.operators.encoding.encoder import Encoder
from basketwood.operators.encoding.profile import MIN_CATEGORIES
from basketwood.operators.joins import Lookup
from basketwood.operators.splits import TEST, TRAIN, TrainTestSplit
from basketwood.operators.trees.growing import grow_trees
from basketwood.operators.trees.model import ModelStore, TreeModel
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.structure import is_leaf
from basketwood.operators.trees.training import fit_tree
from basketwood.sources.delimited import CsvLayout, parse_csv
from basketwood.sources.lines import (
    get_accepted_lines,
    materialize_parsed,
    read_lines,
    get_rejected_lines,
)
from basketwood.sources.tokens import category_tokens, scored_line
from basketwood.storage.runs import Run, as_table, as_text, get_latest_run, publish
from basketwood.storage.scratch import materialize

Task = Literal["classification", "regression"]


def train_csv(
    spark: SparkSession,
    source: str,
    output: str,
    header: str | None = None,
    separator: str = ",",
    label: str | None = None,
    task: Task = "classification",
    settings: TreeSettings = TreeSettings(),
    split: TrainTestSplit = TrainTestSplit(),
) -> Run:
    """Train, score and explain a decision tree on mixed-type CSV files.

    The label defaults to the last column. A feature with two or more distinct non-numeric values
    is categorical. Dictionaries, classes and bins are computed before the train/test split, so
    they cover the test rows too. The input is parsed once and its value counts are computed once.

    Writes the tables ``scored``, ``rules``, ``listing`` and ``quarantine``, and the ``model``. The
    text outputs are the category ``occurrences``, the distinct ``categories``, the test set
    ``predictions`` and the formatted ``tree``.
    """
    layout = CsvLayout.of(spark, source, header, separator)
    columns = layout.columns
    label = label or layout.label
    class_columns = [label] if task == "classification" else []
    parsed_df = _parse_labelled_lines(spark, source, layout, label, task)
    valid_df = get_accepted_lines(parsed_df)
    counts_df = materialize(count_cells(valid_df, columns))
    encoder, max_cardinality = _fit_encoder(counts_df, columns, label, class_columns)

    with publish(spark, output) as run:
        categories_df = counts_df.filter(
            is_category(columns, class_columns)
        ).withColumnRenamed("cell", "category")
        write_input_profile = partial(
            run.write,
            occurrences=as_text(
                category_tokens(unpivot_categories(valid_df, columns, class_columns))
            ),
            categories=as_text(category_tokens(categories_df)),
            quarantine=as_table(get_rejected_lines(parsed_df)),
        )
        train = partial(fit_and_score, valid_df, "line_id", encoder, settings, split)
        _, (model, scored_df) = run_concurrently(spark, [write_input_profile, train])
        line = scored_line(
            include_actual=True, with_probability=bool(class_columns)
        ).alias("line")
        predictions = as_text(scored_df.filter(F.col("side") == TEST).select(line))
        save_model = partial(
            record_model, run, model, scored_df, predictions=predictions
        )
        run_concurrently(spark, [save_model, partial(write_explanation, run, model)])
        run.report |= {
            "label": label,
            "task": task,
            "max_bins": max(settings.max_bins, max_cardinality),
        }
    return run


def publish_csv(
    spark: SparkSession,
    source: str,
    output: str,
    text_features: tuple[str, ...] = (),
    header: str | None = None,
    separator: str = ",",
    settings: TreeSettings = TreeSettings(),
    split: TrainTestSplit = TrainTestSplit(),
) -> Run:
    """Train a classifier to predict the last CSV column, and publish it for all scoring jobs.

    The tree and its dictionary are fitted on the training set only. Values are encoded as saved
    models expect: numbers are parsed, and anything else maps to its category code.
    ``text_features`` use categorical splits.

    Writes the tables ``saved_trees``, ``saved_codes`` and ``quarantine``. Pass the output folder
    as ``models`` to ``score_csv``, ``score_requests``, ``prune_model`` and the streaming jobs.
    """
    layout = CsvLayout.of(spark, source, header, separator)
    parsed_df = _parse_labelled_lines(
        spark, source, layout, layout.label, "classification"
    )
    train_df = get_accepted_lines(parsed_df).filter(
        split.by_key(F.col("line_id")) == TRAIN
    )
    encoder = Encoder.by_cell(train_df, layout.columns, layout.label)
    examples_df = materialize(encoder.encode(train_df, with_label=True))
    categorical_features = {
        encoder.features.index(name): None for name in text_features
    }
    num_classes = encoder.dictionary.size(layout.label)
    tree = fit_tree(
        examples_df, len(encoder.features), num_classes, settings, categorical_features
    )
    with publish(spark, output) as run:
        store = ModelStore(tree.table(spark).coalesce(1), encoder)
        run.write(**store.outputs(), quarantine=as_table(get_rejected_lines(parsed_df)))
        run.report |= {
            "classes": num_classes,
            "depth": tree.depth,
            "nodes": len(tree.nodes),
        }
    return run


def train_per_file(
    spark: SparkSession,
    source: str,
    output: str,
    header: str | None = None,
    separator: str = ",",
    settings: TreeSettings = TreeSettings(),
) -> Run:
    """Train a separate classifier on each CSV file, using the last column as the label.

    All trees are trained together, so the number of passes over the data doesn't depend on the
    file count or size skew. Categorical features are inferred per file; category codes are shared.

    Writes the tables ``saved_trees``, ``saved_codes`` and ``quarantine``, and ``trees`` with each
    file's categorical features, depth, node count and training error. Use ``load_file_model`` to
    load a single tree.
    """
    layout = CsvLayout.of(spark, source, header, separator)
    columns = layout.columns
    features = layout.columns[:-1]
    parsed_df = _parse_labelled_lines(
        spark, source, layout, layout.label, "classification"
    )
    valid_df = get_accepted_lines(parsed_df)
    counts_df = materialize(count_cells(valid_df, columns, ["file_name"]))
    type_lookup = Lookup.of(_get_categorical_indices(counts_df, columns))
    index = F.col("column_index")
    categorical_indices = F.col("_categorical")
    needs_encoding = F.array_contains(categorical_indices, index) | (
        index == len(features)
    )
    dictionary = _build_dictionary(
        type_lookup.join(counts_df, ["file_name"]).filter(needs_encoding), columns
    )
    encoder = Encoder(dictionary, features, layout.label, columns, NULL_CATEGORY)

    joined_df, codes = encoder.values(
        type_lookup.join(valid_df, ["file_name"]), columns
    )
    feature_values = [
        F.when(F.array_contains(categorical_indices, i), codes[name]).otherwise(
            as_number(named(name))
        )
        for i, name in enumerate(features)
    ]
    examples_df = joined_df.select(
        F.col("file_name").alias("model_name"),
        categorical_indices,
        codes[layout.label].alias("label"),
        F.array(*(F.coalesce(value, F.lit(0.0)) for value in feature_values)).alias(
            "features"
        ),
    )
    examples_df = materialize(add_codegen_barrier(examples_df))
    nodes_df = grow_trees(
        examples_df, dictionary.size(layout.label), settings, categorical_indices
    )
    with publish(spark, output) as run:
        run.write(
            **ModelStore(nodes_df, encoder).outputs(),
            quarantine=as_table(get_rejected_lines(parsed_df)),
        )
        metadata_df = type_lookup.table.toDF("model_name", "categorical")
        run.write(
            trees=as_table(
                metadata_df.join(
                    _compute_tree_metrics(run.read("saved_trees")), "model_name"
                )
            )
        )
        run.report |= {"columns": list(columns), "trees": run.read("trees").count()}
    return run


def load_file_model(spark: SparkSession, output: str, file_name: str) -> TreeModel:
    """Load one file's tree from the output folder of ``train_per_file``, ready to score rows."""
    run = get_latest_run(spark, output)
    store = ModelStore.open(spark, output, run.report["columns"])
    model = store.model(file_name)
    metadata = run.read("trees").filter(F.col("model_name") == file_name).first()
    text_columns = (
        *(store.encoder.features[i] for i in metadata.categorical),
        store.encoder.label,
    )
    codes_df = store.encoder.dictionary.table.filter(
        F.col("column_name").isin(*text_columns)
    )
    overrides = {"text_columns": text_columns, "null_category": NULL_CATEGORY}
    return replace(
        model,
        encoder=replace(store.encoder, dictionary=Dictionary(codes_df), **overrides),
    )


def _parse_labelled_lines(
    spark: SparkSession, source: str, layout: CsvLayout, label: str, task: Task
) -> DataFrame:
    """Parse and materialize the lines, also rejecting missing or invalid labels as ``no_label``."""
    if label not in layout.columns:
        raise ValueError(f"the label {label!r} is not one of the columns")
    has_valid_label = (
        is_number(named(label)) if task == "regression" else named(label).isNotNull()
    )
    label_error = F.when(~has_valid_label.eqNullSafe(True), "no_label")
    parsed_df = parse_csv(read_lines(spark, source), layout)
    return materialize_parsed(
        parsed_df.withColumn("reason", F.coalesce("reason", label_error))
    )


def _fit_encoder(
    counts_df: DataFrame, columns: tuple[str, ...], label: str, classes: list[str]
) -> tuple[Encoder, int]:
    """Fit an encoder from value counts, and return it with its maximum column cardinality."""
    non_numeric_count = F.count_if(is_category(columns, ()))
    column_stats = (
        counts_df.groupBy("column_index").agg(non_numeric_count, F.count("*")).collect()
    )
    cardinalities = {
        columns[i]: num_distinct
        for i, num_non_numeric, num_distinct in sorted(column_stats)
        if num_non_numeric >= MIN_CATEGORIES or columns[i] in classes
    }
    categorical_df = counts_df.filter(
        F.col("column_index").isin([columns.index(name) for name in cardinalities])
    )
    dictionary = _build_dictionary(
        categorical_df, columns, max(cardinalities.values(), default=0)
    )
    features = tuple(name for name in columns if name != label)
    text_columns = tuple(dict.fromkeys([*cardinalities, *classes]))
    encoder = Encoder(dictionary, features, label, text_columns, NULL_CATEGORY)
    return encoder, max(map(dictionary.size, cardinalities), default=0)


def _build_dictionary(
    counts_df: DataFrame, columns: tuple[str, ...], max_cardinality: int | None = None
) -> Dictionary:
    category = F.coalesce("cell", F.lit(NULL_CATEGORY)).alias("category")
    categories_df = counts_df.select(
        "column_index", column_name(columns), category
    ).distinct()
    return Dictionary(
        materialize(assign_category_codes(categories_df, max_cardinality))
    )


def _get_categorical_indices(
    counts_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    index = F.col("column_index")
    non_numeric_count = F.count_if(
        is_category(columns, ()) & (index < len(columns) - 1)
    ).alias("texts")
    categorical_indices = F.collect_list(
        F.when(F.col("texts") >= MIN_CATEGORIES, index)
    )
    by_file = (
        counts_df.groupBy("file_name", index)
        .agg(non_numeric_count)
        .groupBy("file_name")
    )
    return by_file.agg(F.sort_array(categorical_indices).alias("_categorical"))


def _compute_tree_metrics(nodes_df: DataFrame) -> DataFrame:
    """Compute each tree's size and training error. Node IDs must use binary heap indexing."""

    def sum_over_leaves(row_count: Column) -> Column:
        return F.sum(F.when(is_leaf(), row_count))

    num_records = sum_over_leaves(total_rows(F.col("class_counts")))
    return nodes_df.groupBy("model_name").agg(
        (F.length(F.bin(F.max("node") + 1)) - 1).alias("depth"),
        F.count("*").alias("nodes"),
        num_records.alias("records"),
        (1 - sum_over_leaves(F.array_max("class_counts")) / num_records).alias("error"),
    )
