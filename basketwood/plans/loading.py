"""Queries for census, numeric and sparse data ingestion, train/test splits and sparse export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwood import census
from basketwood.functions.vectors import with_feature_columns
from basketwood.jobs import loading
from basketwood.operators.splits import TEST, TRAIN, TrainTestSplit
from basketwood.sources.delimited import describe_files
from basketwood.sources.lines import (
    get_accepted_lines,
    export_lines,
    read_lines_without_ids,
    get_rejected_lines,
    reject_non_binary_labels,
)
from basketwood.sources.sparse import NON_DATA_REASONS, parse_sparse
from basketwood.sources.tables import read_repartitioned, read_table, table_path
from basketwood.storage.runs import as_table, publish
from basketwood.storage.scratch import scratch_path


def csv_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each census file's column count and label; count repeated headers and ragged lines."""
    return describe_files(read_table(spark, data_dir, "census_lines"))


def census_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unquoted census CSV files into a table, and return its records."""
    csv_dir = export_lines(read_table(spark, data_dir, "census_lines"))
    run = loading.load_csv(
        spark, csv_dir, scratch_path(spark, "records"), census.HEADER
    )
    return run.read("records").select(*census.COLUMNS)


def quoted_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load census lines with optionally quoted fields, and flag lines that fail to parse."""
    source = table_path(data_dir, "census_lines")
    output = scratch_path(spark, "records")
    run = loading.load_csv(spark, source, output, census.HEADER, quoted=True)
    records = run.read("records").select(
        "line_id", F.lit(True).alias("accepted"), *census.COLUMNS
    )
    rejected = run.read("quarantine").filter(F.isnotnull("line"))
    flagged = rejected.select("line_id", F.lit(False).alias("accepted"))
    return records.unionByName(flagged, allowMissingColumns=True)


def numeric_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numeric lines as labelled vectors, and expand them into census columns."""
    source = table_path(data_dir, "numeric_lines")
    output = scratch_path(spark, "examples")
    run = loading.load_numeric(spark, source, output, len(census.FEATURES))
    return with_feature_columns(run.read("examples"), census.FEATURES)


def sparse_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sparse lines as labelled vectors, and return their entries and shared vector size.

    A label-only line produces one row with feature -1.
    """
    source = table_path(data_dir, "sparse_lines")
    output = scratch_path(spark, "examples")
    examples = loading.load_sparse(spark, source, output).read("examples")
    unwrapped = examples.select(
        "line_id", "label", F.unwrap_udt("features").alias("vector")
    )
    entries = F.inline_outer(F.arrays_zip("vector.indices", "vector.values"))
    return unwrapped.select("line_id", "label", "vector.size", entries).select(
        "line_id",
        "label",
        F.coalesce("indices", F.lit(-1)).alias("feature"),
        F.col("values").alias("feature_value"),
        F.col("size").alias("width"),
    )


def sparse_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each sparse line invalid for binary classification."""
    parsed = reject_non_binary_labels(
        parse_sparse(read_repartitioned(spark, data_dir, "sparse_lines"))
    )
    with publish(spark, scratch_path(spark, "rejects")) as run:
        run.write(
            refused=as_table(
                get_rejected_lines(parsed).filter(
                    ~F.col("reason").isin(*NON_DATA_REASONS)
                )
            )
        )
    return run.read("refused").select("line_id", "reason")


def census_to_sparse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export census records as sparse files, read them back and aggregate by label and index."""
    source = table_path(data_dir, "census_records")
    codes = table_path(data_dir, "saved_codes")
    run = loading.export_sparse(
        spark, source, scratch_path(spark, "sparse"), codes, census.COLUMNS
    )
    examples = get_accepted_lines(
        parse_sparse(read_lines_without_ids(spark, run.path("examples")))
    )
    entries = examples.select(
        F.col("label").cast("int"),
        F.posexplode_outer(F.arrays_zip("positions", "values")).alias("at", "entry"),
    )
    # Count lines by their first entry: each has exactly one, which is null for label-only lines.
    totals = entries.groupBy(
        "label", (F.col("entry.positions") + 1).alias("feature_index")
    ).agg(
        F.count("*").alias("entries"),
        F.sum("entry.values").alias("total"),
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("first_entries"),
    )
    lines_per_label = F.sum("first_entries").over(Window.partitionBy("label"))
    summary = totals.withColumn("label_lines", lines_per_label).drop("first_entries")
    return summary.filter(F.isnotnull("feature_index"))


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the census records 70/30 by ID, so that each record's assignment is deterministic."""
    source = table_path(data_dir, "census_records")
    output = scratch_path(spark, "split")
    run = loading.split_table(spark, source, output, key="record_id")
    return run.read("sides").select("record_id", "side", census.LABEL)


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the numeric lines 70/30, and count each line's occurrences per split."""
    lines = read_table(spark, data_dir, "numeric_lines").select("line").dropna()
    with publish(spark, scratch_path(spark, "split")) as run:
        run.write(
            sides=as_table(lines.select("line", TrainTestSplit().at_random()), "side")
        )
    counts = [
        F.count_if(F.col("side") == split).alias(f"{split}_copies")
        for split in (TRAIN, TEST)
    ]
    return run.read("sides").groupBy("line").agg(F.count("*").alias("copies"), *counts)
