"""Test that each pipeline stage applies its changes and leaves clean documents unchanged."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from basketwood.llm import queries
from basketwood.sources.tables import create_local_df
from basketwood.storage.scratch import materialize_parquet
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def decode_documents(chunks):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    tokens_by_doc = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.piece):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4")
        )
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }


def test_pipeline_cleans_sample_documents(spark, small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"], strict=True))
    items = pq.read_table(f"{small_tables}/benchmark.parquet")["text"].to_pylist()
    cleaned = decode_documents(corpus_pipeline.run(spark, small_tables).collect())
    assert 0.8 * len(texts) < len(set(cleaned.values())) == len(cleaned) < len(texts)
    assert not any(item in text for item in items for text in cleaned.values())
    assert all(
        text == texts[doc_id] or "[REDACTED]" in text
        for doc_id, text in cleaned.items()
    )


def test_each_stage_handles_edge_cases(spark, small_tables):
    benchmark_item = pq.read_table(f"{small_tables}/benchmark.parquet")["text"][
        0
    ].as_py()
    # Synthetic test data, including the fake secret token.
    long_text = " ".join(f"the walk number {i} was long" for i in range(20_000))
    texts = [
        (1, long_text),
        (2, f"{long_text} indeed"),
        (3, None),
        (4, ""),
        (5, "123 456"),
        (6, f"the answer is {benchmark_item}"),
        (7, "the token = madeUpForTheTest stays private"),
        *[(8, "the same row twice")] * 2,
        (None, "the row without an id"),
    ]
    rows = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in texts
    ]
    rows += [
        (9, "the walk was long", None, "web", 17),
        (10, "der Weg ist weit", "de", "web", 16),
    ]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[3, 4, 5], [2, 8], [6], []]
    ):
        output_df = materialize_parquet(stage(spark, docs_df, small_tables))
        assert output_df.dtypes == docs_df.dtypes
        before, after = (
            Counter(row.doc_id for row in df.collect()) for df in (docs_df, output_df)
        )
        assert before == after + Counter(dropped_ids)
        docs_df = output_df

    result = {row.doc_id: row for row in docs_df.collect()}
    assert result[7].text == "the token = [REDACTED] stays private"
    assert result[9].lang == "en" and result[1].text == long_text
    assert all(
        row.n_chars == len(row.text) and row.score == "my score"
        for row in result.values()
    )
    chunks = corpus_pipeline.pack(spark, docs_df, small_tables).collect()
    assert decode_documents(chunks) == {
        doc_id: row.text for doc_id, row in result.items()
    }


def test_handles_empty_input(spark, small_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, create_local_df(spark, [], SCHEMA), small_tables).collect()
            == []
        )
