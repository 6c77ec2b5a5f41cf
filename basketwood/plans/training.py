"""Decision tree training on sparse, numeric and mixed-type data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood import census
from basketwood.concurrency import run_concurrently
from basketwood.jobs import csv_training, training
from basketwood.jobs.filling import fill_missing
from basketwood.jobs.scoring import score_csv, score_table
from basketwood.jobs.streams import stream_predictions
from basketwood.operators.splits import TrainTestSplit
from basketwood.operators.trees.exact import grow_exact_tree, screen_features
from basketwood.operators.trees.model import ModelStore, TreeModel
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.structure import is_leaf, node_stat_columns
from basketwood.operators.trees.wording import WordedTrees
from basketwood.plans.inputs import read_records
from basketwood.sources.lines import get_accepted_lines, reject_non_binary_labels
from basketwood.sources.numeric import parse_numeric
from basketwood.sources.tables import read_repartitioned, table_path
from basketwood.storage.runs import Run
from basketwood.storage.scratch import materialize, scratch_path

_TRAIN_ONLY_SPLIT = TrainTestSplit(train_weight=1, test_weight=0)


def _read_binary_predictions(run: Run) -> DataFrame:
    label = F.col("actual").alias("label")
    return run.read("scored").select("line_id", label, "side", "leaf", "predicted")


def _train_income_model(
    spark: SparkSession, data_dir: str, null_category: str | None
) -> TreeModel:
    source = table_path(data_dir, "census_records")
    return training.fit_table_classifier(
        spark,
        source,
        "record_id",
        census.LABEL,
        census.TEXT_FEATURES,
        null_category=null_category,
    )


def _train_and_score_records(
    spark: SparkSession, data_dir: str, label: str, regression: bool
) -> DataFrame:
    source = table_path(data_dir, "census_records")
    output = scratch_path(spark, "tree")
    categorical_cols = tuple(
        name for name in (*census.TEXT_FEATURES, census.LABEL) if name != label
    )
    run = training.train_table(
        spark, source, output, "record_id", label, categorical_cols, regression
    )
    return run.read("scored")


def sparse_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the sparse lines and return predictions for all examples."""
    source = table_path(data_dir, "sparse_lines")
    output = scratch_path(spark, "tree")
    return _read_binary_predictions(training.train_sparse(spark, source, output))


def numeric_csv_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the numeric lines and return predictions for all examples."""
    source = table_path(data_dir, "numeric_lines")
    output = scratch_path(spark, "tree")
    return _read_binary_predictions(
        training.train_numeric(spark, source, output, len(census.FEATURES))
    )


def census_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and explain a tree from raw census lines, and return all scored records."""
    source = table_path(data_dir, "census_lines")
    output = scratch_path(spark, "tree")
    return csv_training.train_csv(spark, source, output, census.HEADER).read("scored")


def csv_regression_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an hours-per-week regressor on all raw census lines and return one rule per leaf."""
    source = table_path(data_dir, "census_lines")
    output = scratch_path(spark, "tree")
    task_kwargs = {"label": "hoursperweek", "task": "regression"}
    run = csv_training.train_csv(
        spark, source, output, census.HEADER, split=_TRAIN_ONLY_SPLIT, **task_kwargs
    )
    rules = run.read("rules").filter(F.col("records") > 0)
    return rules.select("rule_text", "records", "predicted")


def tree_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an income tree on all raw census lines and list its branches with their row counts."""
    source = table_path(data_dir, "census_lines")
    output = scratch_path(spark, "tree")
    run = csv_training.train_csv(
        spark, source, output, census.HEADER, split=_TRAIN_ONLY_SPLIT
    )
    listing_body = run.read("listing").filter(F.col("records") > 0)
    line_no = (F.col("line_no") - 1).alias("line_no")
    return listing_body.select(line_no, F.col("line").alias("listing_line"), "records")


def numeric_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one tree on all numeric lines and one on all sparse lines; return their leaf rules."""

    def build_leaf_rules(source: str, train_fn: Callable[..., Run]) -> DataFrame:
        model_path = scratch_path(spark, "tree")
        train_fn(
            spark,
            table_path(data_dir, f"{source}_lines"),
            model_path,
            split=_TRAIN_ONLY_SPLIT,
        )
        rules = training.explain_model(
            spark, model_path, scratch_path(spark, "rules")
        ).read("rules")
        columns = ("rule_text", "records", "predicted", "probability")
        return rules.filter(F.col("records") > 0).select(
            F.lit(source).alias("source"), *columns
        )

    jobs = {"numeric": training.train_numeric, "sparse": training.train_sparse}
    numeric_rules, sparse_rules = run_concurrently(
        spark, [partial(build_leaf_rules, *job) for job in jobs.items()]
    )
    return numeric_rules.union(sparse_rules)


def train_publish_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a tree from raw CSV, then score the same lines and a request stream."""
    lines_path, requests_path = (
        table_path(data_dir, name) for name in ("census_lines", "scoring_requests")
    )
    models_dir, csv_output, stream_output = (
        scratch_path(spark, name) for name in ("models", "csv", "stream")
    )
    model_name, header = "income_fresh", census.HEADER
    settings = TreeSettings(name=model_name)
    csv_training.publish_csv(
        spark, lines_path, models_dir, census.TEXT_FEATURES, header, settings=settings
    )
    csv_run, stream_job = run_concurrently(
        spark,
        [
            partial(
                score_csv,
                spark,
                lines_path,
                csv_output,
                models_dir,
                model_name,
                header,
                mark_trained=True,
            ),
            partial(
                stream_predictions,
                spark,
                requests_path,
                stream_output,
                models_dir,
                model_name,
            ),
        ],
    )
    score_cols = ("leaf", "predicted", "probability")
    csv_scores = csv_run.read("scored").select(
        F.lit("csv"), "line_id", "trained", *score_cols
    )
    stream_scores = stream_job.predictions().select(
        F.lit("stream"), "request_id", F.lit(False), *score_cols
    )
    return csv_scores.union(stream_scores).toDF(
        "source", "row_id", "trained", *score_cols
    )


def trees_per_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one income tree per raw census file and return all nodes, labelled by file name."""
    source = table_path(data_dir, "census_lines")
    output = scratch_path(spark, "trees")
    csv_training.train_per_file(spark, source, output, census.HEADER)
    store = ModelStore.open(spark, output, census.COLUMNS)
    nodes = WordedTrees.of_table(store.nodes, store.encoder).heap_nodes()
    nodes = nodes.withColumnRenamed("model_name", "file_name")
    return nodes.withColumn("left_categories", F.to_json("left_categories"))


def missing_cell_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values from the other features; return all categorical cells."""
    source = table_path(data_dir, "census_records")
    output = scratch_path(spark, "filled")
    features = census.TEXT_FEATURES, census.NUMERIC_FEATURES
    run = fill_missing(
        spark, source, output, "record_id", *features, census.MISSING_MARKERS
    )
    return run.read("cells")


def model_save_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests with a newly trained tree and with its saved and reloaded copy."""
    model = _train_income_model(spark, data_dir, null_category=None)
    model_path = scratch_path(spark, "model")
    model.save(spark, model_path)
    source = table_path(data_dir, "scoring_requests")
    output = scratch_path(spark, "scored")
    reloaded_scores = (
        score_table(spark, source, output, model_path, "request_id")
        .read("scored")
        .drop("leaf")
    )
    requests = read_repartitioned(spark, data_dir, "scoring_requests")
    original_scores = (
        model.score(requests, "request_id").drop("leaf").dropDuplicates(["request_id"])
    )
    renamed_scores = reloaded_scores.toDF(
        "request_id", "reloaded_predicted", "reloaded_probability"
    )
    return original_scores.join(renamed_scores, "request_id")


def mixed_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an income tree on all records and return its nodes with column and category names."""
    model = _train_income_model(spark, data_dir, null_category=census.UNKNOWN_MARKER)
    nodes = WordedTrees.of_model(spark, model).heap_nodes().filter(F.col("records") > 0)
    return nodes.withColumn("left_categories", F.to_json("left_categories")).drop(
        "model_name"
    )


def multiclass_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an occupation classifier on the other columns and score every record."""
    return _train_and_score_records(spark, data_dir, "occupation", regression=False)


def regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an hours-per-week regressor on the other columns and score every record."""
    scored = _train_and_score_records(spark, data_dir, "hoursperweek", regression=True)
    return scored.withColumnRenamed("actual", "label")


def embedding_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multiclass tree on the complete, labelled embeddings and score each of them."""
    source = table_path(data_dir, "embeddings")
    output = scratch_path(spark, "tree")
    run = training.train_vectors(
        spark, source, output, "vec_id", "label", "embedding", width=64
    )
    return run.read("scored").withColumnRenamed("actual", "label").drop("probability")


def depth_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose among depths 1, 3, 5 and 8 by three-fold cross-validation on the numeric lines."""
    source = table_path(data_dir, "numeric_lines")
    output = scratch_path(spark, "tree")
    return training.choose_depth(spark, source, output, len(census.FEATURES)).read(
        "trials"
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each feature by its best single split between low and high incomes."""
    income = F.col(census.LABEL)
    records = read_records(spark, data_dir).filter(income.isin("low", "high"))
    return screen_features(
        records,
        census.FEATURES,
        census.TEXT_FEATURES,
        income == "high",
        census.UNKNOWN_MARKER,
    )


def repeatable_tree_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a deterministic tree on the numeric lines, independent of partitioning and row order.

    Nodes use heap numbering: the root is 1, and the children of node n are 2n and 2n+1.
    """
    parsed = parse_numeric(
        read_repartitioned(spark, data_dir, "numeric_lines"), len(census.FEATURES)
    )
    examples = materialize(
        get_accepted_lines(reject_non_binary_labels(parsed)).select("label", "features")
    )
    nodes = grow_exact_tree(examples, classes=2).table(spark)
    node_stats = nodes.select(
        (F.col("node") + 1).alias("node"),
        F.when(~is_leaf(), F.col("threshold")).alias("threshold"),
        F.col("class_counts")[0].alias("zeros"),
        F.col("class_counts")[1].alias("ones"),
        *node_stat_columns(),
    )
    non_empty_nodes = node_stats.filter(F.col("train_rows") > 0)
    return non_empty_nodes.select(
        "node", "feature", "threshold", "zeros", "ones", "predicted"
    )
