"""Schemas and readers for Parquet tables."""

from collections.abc import Iterable, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketwood import census
from basketwood.functions.columns import named, build_string_columns_ddl
from basketwood.storage import files

_CENSUS_COLUMNS_DDL = build_string_columns_ddl(census.COLUMNS)

SCHEMAS = {
    "basket_lines": (
        "basket_id bigint, store_id bigint, sold_at timestamp_ntz, received_at timestamp_ntz, "
        "line string"
    ),
    "stored_itemsets": "run_id bigint, itemset array<string>, freq bigint, run_baskets bigint",
    "census_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "census_records": f"record_id bigint, {_CENSUS_COLUMNS_DDL}",
    "scoring_requests": (
        "request_id bigint, person_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        f"model_name string, {_CENSUS_COLUMNS_DDL}"
    ),
    "numeric_lines": "line_id bigint, line string",
    "sparse_lines": "line_id bigint, line string",
    "saved_codes": "column_index int, column_name string, category string, code int",
    "saved_trees": (
        "model_name string, node int, left_node int, right_node int, feature int, "
        "threshold double, left_codes array<int>, class_counts array<bigint>"
    ),
}

# Between these input sizes per core, the extra parallelism justifies a shuffle.
_MIN_BYTES_PER_TASK = 128 << 10
_SUFFICIENT_BYTES_PER_TASK = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small inputs to parallelize expensive per-row processing."""
    return repartition_small_input(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_repartitioned``, but for a Parquet table at an arbitrary path."""
    return repartition_small_input(spark.read.parquet(path), path)


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small input across the available cores; return larger inputs unchanged.

    A few compressed files may yield too few input splits to parse on all cores in parallel.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = list(islice(files.iter_file_sizes(spark, path), num_cores))
    num_partitions = min(num_cores, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    if (
        num_partitions <= len(file_sizes)
        or sum(file_sizes) >= num_cores * _SUFFICIENT_BYTES_PER_TASK
    ):
        return df
    # Hash-partition on the first column, usually an ID, to avoid the sort that round-robin needs.
    return df.repartition(num_partitions, named(df.columns[0]))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few in-memory rows, such as a model's nodes."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
