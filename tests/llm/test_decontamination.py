"""Test that greedy tiling matches a reference and the seed join has no false negatives."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwood import limits
from basketwood.llm import queries
from basketwood.llm.decontamination import (
    find_benchmark_overlaps,
    flag_contaminated,
    find_greedy_tiles,
)
from basketwood.llm.words import mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                length = 0
                while (
                    item[i + length : i + length + 1]
                    == text[j + length : j + length + 1]
                    != []
                ):
                    length += 1
                best = max(best, (i, j, length), key=lambda tile: tile[2])
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[i : i + length], text[j : j + length] = ["used"] * length, [
            "taken"
        ] * length


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_tiles_match_reference(item, text, min_match):
    hashed = (mix64(np.array(words, np.uint64)) for words in (item, text))
    assert find_greedy_tiles(*hashed, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_overlaps_match_brute_force_with_boilerplate(
    spark, set_limit, tiny_chunks, filter_bytes
):
    set_limit(limits.BROADCAST_BYTES, filter_bytes)
    rng = random.Random(1)
    boilerplate = random_words(0, 7)
    items = {
        i: boilerplate[: i % 8] + random_words(i, rng.randrange(3, 14), 3)
        for i in range(1, 25)
    }
    texts = {
        i: random_words(-i, rng.randrange(40), 3) + boilerplate[: i % 9]
        for i in range(40)
    }
    tilings = {
        (doc_id, item_id): reference_greedy_tiling(item, text, 4)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
    }
    expected = {
        pair: tiles
        for pair, tiles in tilings.items()
        if sum(length for *_, length in tiles) >= len(items[pair[1]]) / 2
    }
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, texts.items()), make_benchmark_df(spark, items.items())
    )
    assert {
        (row.doc_id, row.item_id): row.tiles for row in overlaps_df.collect()
    } == expected
    assert 100 < len(expected) < len(tilings) - 100


def test_flags_sample_documents_containing_benchmark_items(
    spark, medium_tables, given_texts
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = pq.read_table(f"{medium_tables}/benchmark.parquet")["text"].to_pylist()
    items = [normalize(item) for item in items]
    texts = {doc_id: normalize(text) for doc_id, text in given_texts.items()}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = queries.benchmark_contamination(spark, medium_tables).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(texts)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= len(verbatim_ids) + 2
    )


def test_handles_reordered_passages_and_edge_cases(spark):
    item = random_words(1, 30)
    reordered = (
        item[20:]
        + random_words(2, 5)
        + [f"{word.upper()}," for word in item[:10]]
        + item[10:20]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, reordered),
        (20, reordered),
        (20, item[:14] * 3),
        (21, random_words(3, 100_000) + item[:15]),
        (None, item),
    ]
    items = [
        (7, item),
        (7, item),
        (8, item),
        (None, random_words(4, 9)),
        (1, None),
        (2, "one"),
    ]
    benchmark_df = with_conflicting_columns(make_documents_df(spark, items)).drop(
        "item_id"
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    flagged_df = flag_contaminated(
        docs_df, benchmark_df.withColumnRenamed("doc_id", "item_id")
    )
    result = flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage"
    ).collect()
    clean = [
        (doc_id, False, 0, None, 0.0) for doc_id in [*range(len(EDGE_CASE_TEXTS)), 20]
    ]
    contaminated = [
        (doc_id, True, 2, 7, coverage)
        for doc_id, coverage in [(20, 1), (20, 1), (21, 0.5), (None, 1)]
    ]
    assert Counter(result) == Counter(clean + contaminated)


def test_handles_empty_input(spark):
    rows = [(1, random_words(1, 20))]
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    (row,) = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).collect()
    assert not row.contaminated
