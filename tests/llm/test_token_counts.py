"""Test automaton token counts against greedy longest-match-first WordPiece tokenization."""

import unicodedata
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from basketwood.llm import queries
from basketwood.llm.token_counts import Automaton, count_tokens, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def greedy_tokenize(word, vocabulary):
    pieces, start = [], 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(min(len(word), start + 30), start, -1)
        end = next(
            (end for end in ends if prefix + word[start:end] in vocabulary), None
        )
        if end is None:
            return []
        pieces.append(word[start:end])
        start = end
    return pieces


def reference_token_counts(text, vocabulary):
    padded_text = "".join(
        f" {c} " if unicodedata.category(c)[0] in "PS" else c for c in text or ""
    )
    counts = [
        len(greedy_tokenize(word, vocabulary))
        for word in padded_text.replace("\x1c", "\0").split()
    ]
    return len(counts), sum(count or 1 for count in counts), counts.count(0)


@settings(max_examples=500)
@given(
    st.sets(st.from_regex(r"(##)?[abc]{1,4}", fullmatch=True), max_size=25),
    st.text("abc", min_size=1, max_size=12),
)
def test_automaton_matches_greedy_tokenizer(vocabulary, word):
    assert Automaton.of(vocabulary).count_pieces(word) == len(
        greedy_tokenize(word, vocabulary)
    )


def test_word_piece_counts_match_reference(spark, medium_tables, given_texts):
    vocabulary = set(
        read_vocabulary(queries.tokenizer_path(queries.COUNTING_VOCABULARY))
    )
    assert {"the", "##ing", "ß", "##ß"} <= vocabulary
    counts = {
        row[0]: row[1:]
        for row in queries.word_piece_counts(spark, medium_tables).collect()
    }
    assert counts == {
        key: reference_token_counts(text, vocabulary)
        for key, text in given_texts.items()
    }


def test_handles_edge_case_rows(spark, tiny_chunks, tmp_path):
    vocab_path = tmp_path / "vocab.txt"
    vocab_path.write_text("x\n##x\n##xxx\non\n##e\n!\n#\n##\n")
    vocabulary = read_vocabulary(str(vocab_path))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 300_000, "##x one!on"]),
        (None, "one"),
        (3, "one"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    actual = counts_df.select(
        "doc_id", "key", "n_words", "n_tokens", "n_unknown"
    ).collect()
    assert Counter(actual) == Counter(
        (doc_id, "my key", *reference_token_counts(text, vocabulary))
        for doc_id, text in rows
    )
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []
