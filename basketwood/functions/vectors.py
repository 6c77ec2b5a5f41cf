"""Building ``pyspark.ml`` vectors and taking feature arrays apart."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwood.functions.columns import named

# The tag of a sparse vector in the stored form of ``VectorUDT``.
_SPARSE_TAG = 0


def sparse_vector(width: int, positions: Column, values: Column) -> Column:
    """Build a sparse vector from rising positions and their values.

    SQL has no constructor for one and can't cast a struct to it, but the JSON reader accepts its
    stored form. That keeps the rows out of Python, and costs nothing per absent position.
    """
    stored = F.struct(
        F.lit(_SPARSE_TAG).alias("type"),
        F.lit(width).alias("size"),
        positions.alias("indices"),
        values.alias("values"),
    )
    holder = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(stored.alias("vector"))), holder)["vector"]


def with_dense_vectors(examples: DataFrame) -> DataFrame:
    """Turn the ``features`` array into a dense vector."""
    return examples.withColumn("features", array_to_vector(F.col("features")))


def to_double_array(rows: DataFrame, name: str) -> Column:
    """Return a column of vectors, or of arrays of any numbers, as arrays of doubles."""
    if isinstance(rows.schema[name].dataType, VectorUDT):
        return F.when(named(name).isNotNull(), vector_to_array(named(name)))
    return named(name).cast("array<double>")


def with_feature_columns(examples: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``features``, an array or a vector, by one named column per position."""
    examples = examples.withColumn("features", to_double_array(examples, "features"))
    at = examples.columns.index("features")
    features = [
        F.col("features")[position].alias(name) for position, name in enumerate(names)
    ]
    return examples.select(
        *examples.columns[:at], *features, *examples.columns[at + 1 :]
    )
