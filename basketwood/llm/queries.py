"""Named queries that apply the corpus operators to a directory of tables.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.llm.chat import render_perspectives
from basketwood.llm.credentials import DETECTORS, find_secrets
from basketwood.llm.decontamination import flag_contaminated
from basketwood.llm.language import fit_language_model
from basketwood.llm.near_duplicates import cluster_near_duplicates
from basketwood.llm.packing import pack_documents
from basketwood.llm.quality import fit_quality_model
from basketwood.llm.substrings import remove_repeats
from basketwood.llm.token_counts import count_tokens, read_vocabulary
from basketwood.sources.tables import read_repartitioned, read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Deliberately low so that borderline documents are kept.
MIN_QUALITY = 0.3


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    documents = read_repartitioned(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    pieces = pack_documents(
        documents, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduplicated = remove_repeats(read_repartitioned(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word-piece tokens in each document."""
    vocabulary = read_vocabulary(tokenizer_path(COUNTING_VOCABULARY))
    token_counts = count_tokens(
        read_repartitioned(spark, data_dir, "documents"), vocabulary
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item."""
    documents = read_repartitioned(spark, data_dir, "documents")
    flagged = flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is labelled high quality."""
    documents = read_repartitioned(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = fit_quality_model(documents, labels).score(documents)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the documents to keep."""
    clusters = cluster_near_duplicates(read_repartitioned(spark, data_dir, "documents"))
    is_duplicate = F.col("doc_id") != F.col("class_id")
    return clusters.withColumn("keep", ~F.coalesce(is_duplicate, F.lit(False)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    documents = read_repartitioned(spark, data_dir, "documents")
    predictions = fit_language_model(documents.filter(~is_held_out())).identify(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts for kinds that need no supporting match."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]
    return find_secrets(
        read_repartitioned(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
