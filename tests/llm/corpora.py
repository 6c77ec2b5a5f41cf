"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces and   wide ones\x1c \n\n at the end ",
    "日本語のテキスト 😀😀 é İ ß \x00 nul",
    "12345 67890 !!!",
    "x" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key row label bucket load bag class_id probes centre count score lang_pred spans seeds item
    item_id coverage contaminated n_words n_tokens piece start end length ids offset part speaker
    turns mask position anchor _label _salt a.b
""".split()


def random_words(seed: int, length: int, vocab_size: int = 5_000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, where text is a string or a list of words."""
    records = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return create_local_df(spark, records, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's own columns."""
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )
