"""Jobs that apply one corpus operator to a Parquet table and publish its results.

A job that modifies the corpus writes it to the ``documents`` table, whose directory can be the
``source`` of the next job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.llm import (
    chat,
    credentials,
    decontamination,
    packing,
    substrings,
    token_counts,
)
from basketwood.llm.fingerprints import order_minhash
from basketwood.llm.language import fit_language_model
from basketwood.llm.near_duplicates import (
    SimilaritySettings,
    deduplicate_by_cluster,
    cluster_near_duplicates,
)
from basketwood.llm.quality import fit_quality_model
from basketwood.sources.tables import read_parquet
from basketwood.storage.runs import Run, as_table, publish


def identify_languages(
    spark: SparkSession, source: str, output: str, labelled: str | None = None
) -> Run:
    """Add ``lang_pred`` and ``score``, training on ``lang`` in ``labelled`` or else ``source``."""
    model = fit_language_model(read_parquet(spark, labelled or source))
    return _publish_output(
        output, "documents", model.identify(read_parquet(spark, source))
    )


def score_quality(
    spark: SparkSession,
    source: str,
    output: str,
    labels: str,
    label: str = "quality",
    max_labelled: int = 10_000,
    neighbours: int = 25,
) -> Run:
    """Add a quality ``score`` by k-nearest-neighbour voting over the labelled documents."""
    documents = read_parquet(spark, source)
    model = fit_quality_model(
        documents, spark.read.parquet(labels), label, max_labelled
    )
    return _publish_output(output, "documents", model.score(documents, neighbours))


def drop_near_duplicates(
    spark: SparkSession,
    source: str,
    output: str,
    similarity: SimilaritySettings = SimilaritySettings(),
) -> Run:
    """Keep one document per near-duplicate cluster, and write the clusters to ``classes``."""
    documents = read_parquet(spark, source)
    with publish(spark, output) as run:
        run.write(classes=as_table(cluster_near_duplicates(documents, similarity)))
        run.write(
            documents=as_table(deduplicate_by_cluster(documents, run.read("classes")))
        )
        run.report["rows"] = run.read("documents").count()
    return run


def remove_repeats(
    spark: SparkSession, source: str, output: str, min_words: int = 13
) -> Run:
    """Remove passages that also appear in a document with a smaller id."""
    deduplicated = substrings.remove_repeats(
        read_parquet(spark, source), min_words, max(min_words // 2, 1)
    )
    return _publish_output(output, "documents", deduplicated, "n_words", "n_removed")


def decontaminate(
    spark: SparkSession,
    source: str,
    output: str,
    benchmark: str,
    min_coverage: float = 0.5,
    min_match: int = 4,
) -> Run:
    """Drop documents contaminated by a benchmark item, and write the matches to ``overlaps``."""
    documents = read_parquet(spark, source)
    items = spark.read.parquet(benchmark)
    overlaps = decontamination.find_benchmark_overlaps(
        documents, items, min_coverage, min_match
    )
    with publish(spark, output) as run:
        run.write(overlaps=as_table(overlaps))
        saved_overlaps = run.read("overlaps")
        clean_docs = documents.join(
            saved_overlaps,
            documents["doc_id"].eqNullSafe(saved_overlaps["doc_id"]),
            "left_anti",
        )
        run.write(documents=as_table(clean_docs))
        run.report["rows"] = run.read("documents").count()
    return run


def mask_secrets(
    spark: SparkSession, source: str, output: str, reach: int = 200
) -> Run:
    """Mask the secrets in each text, and record their original positions in ``spans``."""
    with_spans = credentials.find_secrets(read_parquet(spark, source), reach)
    masked = with_spans.withColumn("text", credentials.mask_spans("text", "spans"))
    return _publish_output(output, "documents", masked)


def fingerprint(spark: SparkSession, source: str, output: str, slots: int = 64) -> Run:
    """Write the Order MinHash of each text to the ``fingerprints`` table."""
    signature = order_minhash("text", slots=slots).alias("fingerprint")
    fingerprints = read_parquet(spark, source).select("doc_id", signature)
    return _publish_output(output, "fingerprints", fingerprints)


def count_tokens(spark: SparkSession, source: str, output: str, vocabulary: str) -> Run:
    """Write WordPiece token counts to the ``counts`` table, and report their totals."""
    count_columns = ("n_words", "n_tokens", "n_unknown")
    word_pieces = token_counts.read_vocabulary(vocabulary)
    with_counts = token_counts.count_tokens(read_parquet(spark, source), word_pieces)
    return _publish_output(
        output, "counts", with_counts.select("doc_id", *count_columns), *count_columns
    )


def pack_sequences(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
) -> Run:
    """Tokenize and pack documents into the ``sequences`` table for a training data loader."""
    segments = packing.pack_documents(
        read_parquet(spark, source), tokenizer, end_id, capacity
    )
    return _publish_output(output, "sequences", packing.assemble_sequences(segments))


def render_chats(
    spark: SparkSession, source: str, output: str, speaker: str = "role"
) -> Run:
    """Render each conversation from every participant's perspective into the ``views`` table."""
    views = chat.render_perspectives(spark.read.parquet(source), speaker)
    return _publish_output(output, "views", views)


def _publish_output(
    output: str, table_name: str, df: DataFrame, *sum_columns: str
) -> Run:
    with publish(df.sparkSession, output) as run:
        run.write(**{table_name: as_table(df)})
        sums = (F.sum(column).alias(column) for column in sum_columns)
        run.report |= (
            run.read(table_name).agg(F.count("*").alias("rows"), *sums).first().asDict()
        )
    return run


JOBS = (
    identify_languages,
    score_quality,
    drop_near_duplicates,
    remove_repeats,
    decontaminate,
    mask_secrets,
    fingerprint,
    count_tokens,
    pack_sequences,
    render_chats,
)
