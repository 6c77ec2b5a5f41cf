"""Test that Order MinHash matches its definition and, unlike MinHash, reflects order and repeats."""

import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from basketwood.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    order_minhash,
)
from basketwood.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import column, physical_plan


def chained_hash(*values: bytes) -> int:
    """Hash the values the same way as Spark's ``xxhash64``."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest


def reference_tuples(words, k=2, tuple_size=2, slots=64):
    """Rank every k-mer occurrence in every slot and return each slot's lowest in text order."""
    starts = range(max(len(words) - k + 1, 1))
    kmers = [
        chained_hash(*(word.encode() for word in words[i : i + k])) for i in starts
    ]
    counts = Counter()
    ranked = [[] for _ in range(slots)]
    for position, kmer in enumerate(kmers):
        key = (
            chained_hash(
                struct.pack("<q", kmer % 2**36), struct.pack("<i", counts[kmer])
            )
            % 2**36
        )
        counts[kmer] += 1
        for probe in range(slots):
            probe_hash = chained_hash(struct.pack("<q", key), struct.pack("<i", probe))
            ranked[(key + probe * (key // slots | 1)) % slots].append(
                (probe, probe_hash, position)
            )
    lowest = (
        sorted(position for *_, position in sorted(ranks)[:tuple_size])
        for ranks in ranked
    )
    return [
        [(kmers[i] + 2**63) % 2**64 - 2**63 for i in positions] for positions in lowest
    ]


def compute_similarities(spark, pairs, **settings):
    rows = [(" ".join(left), " ".join(right)) for left, right in pairs]
    fingerprints = (order_minhash(col_name, **settings) for col_name in "ab")
    return column(
        create_local_df(spark, rows, "a string, b string").select(
            fingerprint_similarity(*fingerprints)
        )
    )


@pytest.mark.parametrize("settings", [{}, {"k": 3, "tuple_size": 3, "slots": 16}])
def test_fingerprints_match_reference(spark, settings):
    lengths = [0, 1, 2, 3, 4, 9, 30, *range(100, 700, 20), 3_000]
    texts = [
        random_words(length, length, vocab_size)
        for length in lengths
        for vocab_size in (3, 500)
    ]
    rows = [(" ".join(words), reference_tuples(words, **settings)) for words in texts]
    df = create_local_df(spark, rows, "text string, tuples array<array<long>>")
    expected = F.transform("tuples", lambda kmers: F.hash(kmers))
    assert all(column(df.select(order_minhash("text", **settings) == expected)))


def test_similarity_decreases_with_edit_count(spark):
    words = random_words(1, 2_000)
    variants = [
        [word if i % step else "new" for i, word in enumerate(words)]
        for step in (100, 10, 3, 1)
    ]
    similarities = compute_similarities(
        spark, [(words, other) for other in [words, *variants]], slots=256
    )
    assert similarities[0] == 1 and similarities[-1] == 0
    assert all(
        previous > current for previous, current in zip(similarities, similarities[1:])
    )


def test_reordering_and_repetition_reduce_similarity(spark):
    words = random_words(2, 2_000)
    pairs = [(words, words[1_000:] + words[:1_000]), (words, words + words)]
    assert compute_similarities(spark, pairs, slots=256) == pytest.approx(
        [0.5, 0.25], abs=0.1
    )


def test_handles_edge_cases(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_words(3, 300_000), ["same"] * 100_000]),
        (None, "one"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows + rows[:4]))
    fingerprints_df = docs_df.select(
        "doc_id", fingerprint_to_hex(order_minhash("text"))
    )
    assert "Python" not in physical_plan(fingerprints_df)
    distinct_rows = set(fingerprints_df.collect())
    fingerprints = dict(distinct_rows)
    assert len(distinct_rows) == len(rows)
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {512}
    assert fingerprints[0] == fingerprints[1] == fingerprints[2]
    assert fingerprints[None] == fingerprints[3]
    assert len(set(fingerprints.values())) == len(rows) - 3
    assert make_documents_df(spark, []).select(order_minhash("text")).collect() == []
