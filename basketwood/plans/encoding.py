"""Category extraction, profiling and encoding queries for the census tables."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.census import (
    COLUMNS,
    FEATURES,
    HEADER,
    LABEL,
    MISSING_MARKERS,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from basketwood.functions.numbers import is_number
from basketwood.functions.vectors import with_feature_columns
from basketwood.jobs.encoding import (
    encode_csv,
    encode_table,
    list_categories,
    merge_dictionary,
)
from basketwood.operators.encoding import cells, dictionary, profile
from basketwood.operators.encoding.dictionary import Dictionary
from basketwood.operators.encoding.encoder import Encoder
from basketwood.plans.inputs import read_records
from basketwood.sources.delimited import CsvLayout, parse_csv
from basketwood.sources.lines import get_accepted_lines, export_lines
from basketwood.sources.numeric import parse_numeric
from basketwood.sources.tables import (
    create_local_df,
    read_repartitioned,
    read_table,
    table_path,
)
from basketwood.sources.tokens import parse_tokens
from basketwood.storage.runs import as_table, publish
from basketwood.storage.scratch import scratch_path


def _load_saved_dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    return Dictionary(read_table(spark, data_dir, "saved_codes"))


def category_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job from CSV files to category files, and read both outputs back."""
    csv_dir = export_lines(read_table(spark, data_dir, "census_lines"))
    run = list_categories(spark, csv_dir, scratch_path(spark, "categories"), HEADER)
    counts = (
        run.read("occurrences").groupBy("token").agg(F.count("*").alias("occurrences"))
    )
    return parse_tokens(run.read("categories")).join(counts, "token", "left")


def census_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job from raw CSV to labelled vectors, expanded into census columns."""
    source = table_path(data_dir, "census_lines")
    output = scratch_path(spark, "encoded")
    examples = encode_csv(spark, source, output, HEADER).read("examples")
    return with_feature_columns(
        examples.select("line_id", "label", "features"), FEATURES
    )


def categorical_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot non-numeric feature values and all income labels into one row per cell."""
    return cells.unpivot_categories(
        read_records(spark, data_dir), COLUMNS, [LABEL], "record_id"
    )


def column_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each column's distinct categories into a delimited string."""
    categories = cells.count_categories(read_records(spark, data_dir), COLUMNS, [LABEL])
    return profile.build_vocabularies(categories)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign category codes per column, save them for later runs and return the saved table."""
    categories = cells.count_categories(read_records(spark, data_dir), COLUMNS, [LABEL])
    with publish(spark, scratch_path(spark, "dictionary")) as run:
        run.write(dictionary=as_table(dictionary.assign_category_codes(categories)))
    entries = run.read("dictionary").select(*dictionary.ENTRY_COLUMNS, "occurrences")
    return entries.withColumn("code", F.col("code").cast("int"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which columns are categorical, and report the supporting cell counts."""
    return profile.profile_columns(read_records(spark, data_dir), COLUMNS, LABEL)


def tree_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the class, categorical feature and bin counts for fitting a tree on each raw file."""
    records = get_accepted_lines(
        parse_csv(
            read_repartitioned(spark, data_dir, "census_lines"), CsvLayout(HEADER)
        )
    )
    file_profiles = profile.profile_columns(records, COLUMNS, LABEL, by=["file_name"])
    return profile.derive_tree_parameters(file_profiles, by=["file_name"])


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count per income class and the number of classes."""
    return dictionary.class_histogram(
        read_table(spark, data_dir, "census_records"), LABEL
    )


def high_cardinality_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the high-cardinality customer name column along with the market segment."""
    customers = read_table(spark, data_dir, "customer")
    aliases = {"c_name": "name_value", "c_mktsegment": "segment_value"}
    categories = cells.count_categories(customers, list(aliases))
    with publish(spark, scratch_path(spark, "dictionary")) as run:
        run.write(dictionary=as_table(dictionary.assign_category_codes(categories)))
    encoder = Encoder(Dictionary(run.read("dictionary")), tuple(aliases))
    return with_feature_columns(
        encoder.encode(customers, "c_custkey"), list(aliases.values())
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request categories that are missing from the saved dictionary and so encode as 0."""
    requests = read_repartitioned(spark, data_dir, "scoring_requests")
    codes = read_table(spark, data_dir, "saved_codes")
    unseen = dictionary.find_unseen_categories(
        requests, codes, FEATURES, "request_id", "received_at"
    )
    return unseen.withColumnRenamed("rows", "requests")


def dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new request categories into a copy of the saved dictionary, keeping existing codes."""
    source = table_path(data_dir, "scoring_requests")
    codes = table_path(data_dir, "saved_codes")
    merged = merge_dictionary(
        spark, source, scratch_path(spark, "dictionary"), COLUMNS, codes
    )
    is_new = (F.col("added_in") > 0).alias("is_new")
    return merged.entries().select(
        "column_index", "category", F.col("code").cast("int"), is_new
    )


def encode_with_inner_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the records with occupation as the label, keeping the other columns in order."""
    source = table_path(data_dir, "census_records")
    output = scratch_path(spark, "encoded")
    run = encode_table(spark, source, output, key="record_id", label="occupation")
    return with_feature_columns(
        run.read("examples"), [f"f{i}" for i in range(len(FEATURES))]
    )


def encode_regression_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode hours per week as a regression label, keeping numbers and mapping text to codes."""
    label = "hoursperweek"
    records = read_table(spark, data_dir, "census_records").filter(F.isnotnull(label))
    encoder = Encoder.by_cell(records, [label], label, regression=True)
    is_coded = (~is_number(F.col(label))).alias("is_coded")
    examples = encoder.encode(records, "record_id", is_coded, with_label=True)
    return examples.select("record_id", "label", "is_coded")


def encode_by_column_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature column as continuous or categorical, leaving missing values null."""
    records = cells.nullify_missing_markers(
        read_records(spark, data_dir), FEATURES, MISSING_MARKERS
    )
    categorical = profile.find_text_columns(records, FEATURES)
    encoder = Encoder.by_column(records, COLUMNS, LABEL, categorical)
    kinds = [
        (name, "categorical" if name in categorical else "continuous")
        for name in FEATURES
    ]
    kinds = create_local_df(spark, kinds, "column_name string, kind string").coalesce(1)
    with publish(spark, scratch_path(spark, "encoding")) as run:
        run.write(kinds=as_table(kinds), dictionary=as_table(encoder.dictionary.table))
    return with_feature_columns(
        encoder.encode(records, "record_id", on_unknown="null"), FEATURES
    )


def encode_with_saved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct request with the saved dictionary, counting cells that default to 0."""
    encoder = Encoder.from_saved(_load_saved_dictionary(spark, data_dir), COLUMNS)
    requests = read_repartitioned(spark, data_dir, "scoring_requests")
    examples = encoder.encode(
        requests, "request_id", with_label=True, on_unknown="null"
    )
    null_count = reduce(operator.add, (F.isnull(name).cast("int") for name in FEATURES))
    encoded = with_feature_columns(examples, FEATURES).distinct()
    return encoded.withColumn("failed_cells", null_count).fillna(
        0.0, subset=list(FEATURES)
    )


def decode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the codes in the numeric lines to category and class names."""
    lines = read_repartitioned(spark, data_dir, "numeric_lines")
    code_cols = {
        name: F.col("features")[FEATURES.index(name)] for name in TEXT_FEATURES
    }
    examples, decoded = _load_saved_dictionary(spark, data_dir).categories(
        get_accepted_lines(parse_numeric(lines, len(FEATURES))),
        code_cols | {LABEL: F.col("label")},
    )
    return examples.select(
        "line_id", *(category.alias(name) for name, category in decoded.items())
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request column's cardinality, to detect when it is too high for a tree."""
    requests = read_repartitioned(spark, data_dir, "scoring_requests")
    return profile.estimate_cardinality(requests, COLUMNS, LABEL)


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 equal-frequency bins for each numeric feature."""
    return profile.estimate_bin_edges(read_records(spark, data_dir), NUMERIC_FEATURES)
