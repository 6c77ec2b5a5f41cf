"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the folder of input tables.
Its result is checkpointed to Parquet before the next starts, limiting recomputation on failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.llm import queries
from basketwood.llm.credentials import find_secrets, mask_spans
from basketwood.llm.decontamination import flag_contaminated
from basketwood.llm.language import UNDETERMINED, fit_language_model
from basketwood.llm.near_duplicates import (
    deduplicate_by_cluster,
    cluster_near_duplicates,
)
from basketwood.llm.packing import pack_documents
from basketwood.sources.tables import read_repartitioned
from basketwood.storage.scratch import materialize_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own ``lang`` labels, and null labels are filled with its
    predictions. If no document is labelled, all documents that contain a letter are kept.
    Duplicate rows are treated identically, and other columns are unchanged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    identified_df = model.identify(_wrap_in_struct(docs)).filter(is_known)
    return _unwrap_struct(identified_df, lang=F.coalesce("row.lang", "lang_pred"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest ID. Rows with a null ID are kept."""
    return deduplicate_by_cluster(docs, cluster_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Rows with null text are kept."""
    flagged_df = flag_contaminated(
        _wrap_in_struct(docs), read_repartitioned(spark, sf_dir, "benchmark")
    )
    return _unwrap_struct(flagged_df.filter(~F.col("contaminated")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in ``text`` and update ``n_chars``. Rows without secrets are unchanged."""
    masked_df = find_secrets(_wrap_in_struct(docs)).withColumn(
        "text", mask_spans("text", "spans")
    )
    length = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return _unwrap_struct(masked_df, text=F.col("text"), n_chars=length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences, and return each piece with its token IDs and their checksum.

    Null text is encoded as just the end-of-document token.
    """
    tokenizer_path = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = pack_documents(
        docs, tokenizer_path, queries.END_OF_DOCUMENT_ID, queries.SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces no rows."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the original columns in a ``row`` struct so that operators can't overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_struct(df: DataFrame, **overrides) -> DataFrame:
    row = F.col("row")
    for name, value in overrides.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
