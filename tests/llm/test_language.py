"""Test that word-to-n-gram backoff matches a reference and is accurate on held-out documents."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from basketwood.llm import queries
from basketwood.llm.language import fit_language_model
from basketwood.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

# Synthetic training sentences.
SENTENCES = [
    ("en", "The weather was nothing to write home about, and the walking was worse."),
    ("en", "Was the singing in the morning any better?"),
    ("de", "Was die Zeitung über die Wanderung schreibt, ist nicht richtig."),
]


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


def features(word, order):
    return (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_prediction(text, languages=("en", "de")):
    words = re.findall(r"[^\W\d_]+", text.lower())
    scores = dict.fromkeys(languages, 0.0)
    for word in words:
        for order in (0, 5, 4, 3, 2, 1):
            counts = {lang: Counter() for lang in languages}
            for lang, sentence in SENTENCES:
                for train_word in re.findall(r"\w+", sentence.lower()):
                    counts[lang].update(features(train_word, order))
            floor = (
                min(
                    math.log(min(freqs.values()) / freqs.total())
                    for freqs in counts.values()
                )
                - 1
            )
            in_vocab = [
                f
                for f in features(word, order)
                if any(f in freqs for freqs in counts.values())
            ]
            for lang, freqs in counts.items():
                log_probs = (
                    math.log(freqs[f] / freqs.total()) if f in freqs else floor
                    for f in in_vocab
                )
                scores[lang] += sum(log_probs) / max(len(in_vocab), 1)
            if in_vocab:
                break
    best_lang = max(scores, key=scores.get)
    odds = (
        math.exp((score - scores[best_lang]) / math.sqrt(len(words)))
        for score in scores.values()
    )
    return best_lang, pytest.approx(1 / sum(odds), abs=1e-5)


def test_held_out_accuracy(spark, medium_tables):
    table = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    languages = dict(zip(table["doc_id"], table["lang"], strict=True))
    result = queries.document_languages(spark, medium_tables).collect()
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in result if row.held_out
    ]
    assert len(result) == len(languages) and all(0 <= row.score <= 1 for row in result)
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)


def test_predictions_match_reference_on_edge_cases(spark, tiny_chunks):
    train_df = make_labelled_df(
        spark, [*SENTENCES, (None, "zzz"), ("fr", None), ("es", "123")]
    )
    model = fit_language_model(with_conflicting_columns(train_df))
    test_texts = [
        "was",
        "Rechnung",
        "talking",
        "Ü-z",
        "жж",
        "the Zeitung 7 schreiben " * 500,
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *test_texts]), (None, "was"), (3, "one")]
    result = model.identify(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        expected = reference_prediction(row.text) if has_letter else ("und", 0)
        assert row.lang_pred == expected[0]
        assert "́" in (row.text or "") or row.score == expected[1]
    predictions = {row.text: row.lang_pred for row in result}
    assert [predictions[word] for word in ("Rechnung", "talking", "жж")] == [
        "de",
        "en",
        "en",
    ]


def test_model_respects_max_entries(spark):
    model = fit_language_model(make_labelled_df(spark, SENTENCES), max_entries=60)
    assert 20 < len(model.gains) <= 60


def test_handles_empty_input(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert model.identify(make_documents_df(spark, [(1, "word")])).first()[2:] == (
        "und",
        0,
    )
    assert model.identify(make_documents_df(spark, [])).collect() == []
