"""Jobs that load text files into tables, split tables, and export tables as text."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from basketwood.functions.columns import named
from basketwood.functions.vectors import sparse_vector, with_dense_vectors
from basketwood.operators.encoding.dictionary import Dictionary
from basketwood.operators.encoding.encoder import Encoder
from basketwood.operators.splits import TrainTestSplit
from basketwood.sources.delimited import CsvLayout, parse_csv
from basketwood.sources.lines import (
    get_accepted_lines,
    materialize_parsed,
    read_lines,
    get_rejected_lines,
)
from basketwood.sources.numeric import parse_numeric
from basketwood.sources.sparse import parse_sparse, sparse_lines, infer_vector_width
from basketwood.sources.tables import read_parquet
from basketwood.storage.runs import Run, as_table, as_text, publish


def load_csv(
    spark: SparkSession,
    source: str,
    output: str,
    header: str | None = None,
    separator: str = ",",
    quoted: bool = False,
) -> Run:
    """Load delimited files into a table of string columns, dropping all header rows.

    Writes the tables ``records`` and ``quarantine``.
    """
    layout = CsvLayout.of(spark, source, header, separator)
    parsed_df = parse_csv(read_lines(spark, source), layout, quoted)
    with publish(spark, output) as run:
        run.write(
            records=as_table(get_accepted_lines(parsed_df)),
            quarantine=as_table(get_rejected_lines(parsed_df)),
        )
    return run


def load_numeric(
    spark: SparkSession, source: str, output: str, feature_count: int = 14
) -> Run:
    """Load headerless numeric CSV as labelled dense vectors.

    Writes the tables ``examples`` and ``quarantine``.
    """
    parsed_df = parse_numeric(read_lines(spark, source), feature_count)
    with publish(spark, output) as run:
        examples_df = with_dense_vectors(get_accepted_lines(parsed_df))
        run.write(
            examples=as_table(examples_df),
            quarantine=as_table(get_rejected_lines(parsed_df)),
        )
    return run


def load_sparse(spark: SparkSession, source: str, output: str) -> Run:
    """Load ``label index:value`` lines as labelled sparse vectors of equal width.

    Writes the tables ``examples`` and ``quarantine``, and reports the vector width.
    """
    parsed_df = materialize_parsed(parse_sparse(read_lines(spark, source)))
    valid_df = get_accepted_lines(parsed_df)
    with publish(spark, output) as run:
        width = run.report["width"] = infer_vector_width(valid_df)
        vector = sparse_vector(width, F.col("positions"), F.col("values"))
        examples_df = valid_df.withColumn("features", vector).drop(
            "positions", "values"
        )
        run.write(
            examples=as_table(examples_df),
            quarantine=as_table(get_rejected_lines(parsed_df)),
        )
    return run


def export_sparse(
    spark: SparkSession, source: str, output: str, codes: str, columns: tuple[str, ...]
) -> Run:
    """Encode a table with a saved dictionary and write it as ``label index:value`` lines.

    The last of ``columns`` is the label. Writes the text output ``examples``, and reports how many
    rows were dropped because their label could not be encoded.
    """
    encoder = Encoder.from_saved(Dictionary(spark.read.parquet(codes)), columns)
    examples_df = encoder.encode(read_parquet(spark, source), with_label=True)
    with publish(spark, output) as run:
        lines_df = sparse_lines(
            examples_df.filter(F.isnotnull("label")), len(encoder.features)
        )
        run.write(examples=as_text(lines_df))
        run.report["without_usable_label"] = examples_df.filter(
            F.isnull("label")
        ).count()
    return run


def split_table(
    spark: SparkSession,
    source: str,
    output: str,
    key: str | None = None,
    split: TrainTestSplit = TrainTestSplit(),
) -> Run:
    """Split a table into training and test sets, by a key column if given or otherwise at random.

    Writes the table ``sides`` with all source columns, partitioned by ``side``.
    """
    split_column = split.by_key(named(key)) if key else split.at_random()
    with publish(spark, output) as run:
        run.write(
            sides=as_table(spark.read.parquet(source).select("*", split_column), "side")
        )
    return run
