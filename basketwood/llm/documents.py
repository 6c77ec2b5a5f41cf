"""Ways to identify the rows of a table of documents, and to add results to them."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketwood.llm.words import chunk_slices


def content_key(id_column: str = "doc_id") -> Column:
    """Identify a row by its id and text, so that null and repeated ids join like any other."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Of rows that share a ``doc_id``, keep one with the greatest text. Null ids all stay.

    The ids are checked on their own first, so that no text is shuffled if they are unique.
    """
    named = documents.filter(F.col("doc_id").isNotNull())
    if named.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return documents
    place = _make_temp_column_name(documents)
    versions = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    chosen = named.withColumn(place, F.row_number().over(versions)).filter(
        F.col(place) == 1
    )
    return chosen.drop(place).union(documents.filter(F.col("doc_id").isNull()))


def map_chunks(
    rows: DataFrame, convert: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Turn each chunk of rows, which holds a bounded amount of ``text``, into new rows.

    ``convert`` returns the columns of the new rows by name.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(convert(batch[chunk]), arrow_schema)

    return rows.mapInArrow(task, schema)


def annotate(
    documents: DataFrame, describe: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns that ``describe`` computes for each chunk of texts, without a shuffle.

    They replace any columns of the same names.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                columns = describe(texts[chunk])
                yield pa.RecordBatch.from_pydict(
                    columns, arrow_schema
                ).to_struct_array()

    # A later filter can't be pushed through the generator, where it would repeat the task.
    spare = _make_temp_column_name(documents)
    described = documents.withColumn(spare, F.explode(F.array(task("text"))))
    return _flatten_struct(described, spare)


def join_annotations(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Add to each row the columns that ``findings`` holds for its ``content_key``, or nulls.

    ``findings`` has at most one row per ``key``. Its columns replace any of the same names.
    """
    key = _make_temp_column_name(documents)
    keyed = documents.withColumn(key, content_key())
    spare = _make_temp_column_name(keyed)
    values = F.struct(*findings.drop("key").columns)
    packed = findings.select(F.col("key").alias(key), values.alias(spare))
    return _flatten_struct(keyed.join(packed, key, "left").drop(key), spare)


def _flatten_struct(rows: DataFrame, struct: str) -> DataFrame:
    names = rows.schema[struct].dataType.names
    return rows.withColumns({name: F.col(struct)[name] for name in names}).drop(struct)


def _make_temp_column_name(rows: DataFrame) -> str:
    return "_" * (max(map(len, rows.columns)) + 1)
