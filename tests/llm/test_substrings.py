"""Test seed-and-extend substring deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from basketwood.llm import queries, queries_sql
from basketwood.llm.substrings import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_retained_words(texts, window):
    seen_ngrams, retained = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for i in range(window)
        }
        retained[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        seen_ngrams.update(ngrams)
    return retained


def assert_matches_reference(spark, texts, window=13, anchor=6):
    result = remove_repeats(
        make_documents_df(spark, texts.items()), window, anchor
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == reference_retained_words(texts, window)
    for row in result:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.repeats)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )


def test_repeated_passages_matches_sql(spark, medium_tables):
    result = queries.repeated_passages(spark, medium_tables)
    assert_matches_sql(result, medium_tables, queries_sql.WORDS_LEFT_AFTER_REPEATS)


@pytest.mark.parametrize(
    "window, anchor, vocabulary", [(13, 6, 2), (6, 2, 4), (4, 4, 8)]
)
def test_handles_anchor_collisions_with_small_vocabulary(
    spark, tiny_chunks, window, anchor, vocabulary
):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(random_words(doc_id, rng.randrange(120), vocabulary))
        for doc_id in rng.sample(range(-500, 500), 80)
    }
    assert_matches_reference(spark, texts, window, anchor)


def test_deduplicates_frequent_passage_when_anchors_first_occur_elsewhere(spark):
    passage = random_words(0, 60)
    fragment_words = [
        word for i in range(54) for word in [*passage[i : i + 7], f"gap{i}"]
    ]
    texts = {
        0: " ".join(fragment_words),
        1: " ".join(["la"] * 3_000),
        2: " ".join(["la"] * 14),
    }
    texts |= {
        i: " ".join(random_words(i, 9) + passage + random_words(-i, 9))
        for i in range(3, 300)
    }
    texts |= {i: " ".join(random_words(1, 100_000)[i:]) for i in (300, 301)}
    assert_matches_reference(spark, texts)


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    passage = " ".join(random_words(1, 13))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{passage} {passage}"),
        (20, f"{passage} {passage}"),
        (20, "a lesser text"),
        (21, f"\tbefore\n\n{passage.replace(' ', chr(10))}  after\n"),
        (None, passage),
    ]
    result = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert len(result) == len(EDGE_CASE_TEXTS) + 3
    assert {row.doc_id: row.text for row in result} == {
        **{doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)},
        20: f"{passage} {passage}",
        21: "\tbefore\n\nafter\n",
        None: passage,
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert remove_repeats(make_documents_df(spark, rows)).count() == len(rows)
