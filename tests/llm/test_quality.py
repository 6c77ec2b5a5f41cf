"""Test that k-NN scoring matches a brute-force search and is accurate on held-out documents."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketwood.llm import quality, queries
from basketwood.llm.quality import fit_quality_model
from basketwood.sources.tables import create_local_df, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import column


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_held_out_accuracy(spark, medium_tables):
    table = pq.read_table(f"{medium_tables}/labels.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["quality"], strict=True))
    result = queries.quality_scores(spark, medium_tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in result if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_blockwise_knn_matches_brute_force(
    spark, medium_tables, given_texts, monkeypatch
):
    monkeypatch.setattr(quality, "_BLOCK_CELLS", 1_000)
    docs_df, labels_df = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df, "toxic", max_labelled=150)
    assert len(model.labels) == 150
    scores = dict(
        model.score(docs_df, neighbours=7).select("doc_id", "score").collect()
    )
    for doc_id, text in given_texts.items():
        similarities = model.vectors @ model.embed(pa.array([text]))[0]
        is_neighbour = similarities > sorted(similarities)[-7] - 1e-9
        expected = np.average(
            model.labels[is_neighbour], weights=similarities[is_neighbour] ** 4
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-8)


def test_handles_edge_cases_and_tied_neighbours(spark, tiny_chunks):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_words(1, 200_000)),
        (None, "Twin text."),
    ]
    rows += [(doc_id, "Twin text.") for doc_id in (30, 30, 31, 32, 33)]
    labels = [
        (30, 1),
        (30, 1),
        (31, 0),
        (32, 0),
        (33, 0),
        (33, None),
        (None, 1),
        (0, 1),
        (99, 1),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    model = fit_quality_model(
        docs_df, with_conflicting_columns(create_labels_df(spark, labels))
    )
    result = model.score(docs_df, neighbours=1).select("doc_id", "score").collect()
    scores = dict(result)
    assert len(result) == len(rows)
    assert scores[None] == scores[30] == scores[33] == 0.25
    assert scores[0] == scores[1] == scores[2] == 0.4


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "Some text.")])
    model = fit_quality_model(docs_df, create_labels_df(spark, []))
    assert column(model.score(docs_df).select("score")) == [0.5]
    assert model.score(make_documents_df(spark, [])).collect() == []
