"""Read text lines from files or tables, and separate accepted lines from rejected ones.

The parsers in this package keep every line and add a rejection ``reason``, which is null for valid
lines. This lets a single parse feed both the result and the quarantine output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.functions.columns import add_codegen_barrier
from basketwood.operators.joins import lookup_join
from basketwood.operators.totals import with_running_totals
from basketwood.sources.tables import read_parquet, repartition_small_input
from basketwood.storage.scratch import scratch_path, materialize_parquet


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id`` and ``line`` from text files, or from a table if the path ends in .parquet.

    Lines from text files also get a ``file_name`` and are numbered from 0, ordered by file path
    and then position in the file. The IDs are therefore deterministic on any cluster, regardless
    of input splits. Assigning them requires one copy of the lines in scratch space.
    """
    if _is_parquet_path(path):
        return read_parquet(spark, path)
    metadata = F.col("_metadata")
    lines = spark.read.text(path).select(
        F.struct(metadata["file_path"], metadata["file_block_start"]).alias("split"),
        metadata["file_name"].alias("file_name"),
        F.col("value").alias("line"),
    )
    # The generated IDs are consecutive within each file split.
    lines = materialize_parquet(
        lines.withColumn("number", F.monotonically_increasing_id())
    )
    split_stats = lines.groupBy(F.lit(0).alias("all"), "split").agg(
        F.count("*").alias("lines"), F.max("number").alias("last")
    )
    cumulative_counts = with_running_totals(
        split_stats, ["all"], ["split"], {"end": F.col("lines")}
    )
    offsets = cumulative_counts.select(
        "split", (F.col("end") - 1 - F.col("last")).alias("shift")
    )
    line_id = (F.col("number") + F.col("shift")).alias("line_id")
    return repartition_small_input(
        lookup_join(lines, offsets, ["split"]).select(line_id, "file_name", "line"),
        path,
    )


def read_lines_without_ids(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but skip assigning IDs to text file lines to avoid the scratch copy."""
    if _is_parquet_path(path):
        return read_parquet(spark, path)
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), "_metadata.file_name"
    )
    return repartition_small_input(lines, path)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of one of the input files. Parquet input requires ``line_no``."""
    if _is_parquet_path(path):
        lines = spark.read.parquet(path).dropna(subset=["line"])
        first_row = lines.orderBy("line_no", "line_id").select("line").first()
    else:
        first_row = (
            spark.read.text(path)
            .filter(F.col("_metadata.file_block_start") == 0)
            .first()
        )
    if first_row is None:
        raise ValueError(f"{path} has no lines")
    return first_row[0]


def export_lines(lines: DataFrame) -> str:
    """Write the non-null lines as text files in scratch space and return the directory."""
    output_dir = scratch_path(lines.sparkSession, "lines")
    lines.select("line").dropna().write.text(output_dir)
    return output_dir


def materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse, keeping the raw text only for rejected lines."""
    return materialize_parquet(
        parsed.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines, without their raw text."""
    return add_codegen_barrier(parsed.filter(F.isnull("reason")).drop("reason", "line"))


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location, raw text and rejection reason."""
    location_cols = [
        name for name in ("line_id", "file_name", "line_no") if name in parsed.columns
    ]
    return parsed.filter(F.isnotnull("reason")).select(*location_cols, "line", "reason")


def reject_non_binary_labels(parsed: DataFrame) -> DataFrame:
    """Mark otherwise valid lines as ``bad_class`` if their label is neither 0 nor 1."""
    bad_class = F.when((F.col("label") != 0) & (F.col("label") != 1), "bad_class")
    return parsed.withColumn("reason", F.coalesce("reason", bad_class))
