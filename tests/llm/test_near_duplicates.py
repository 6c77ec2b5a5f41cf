"""Test that MinHash signatures are unbiased and clusters match an all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from basketwood.llm import queries
from basketwood.llm.bag_minhash import Bags, compute_signatures
from basketwood.llm.components import connected_components
from basketwood.llm.near_duplicates import (
    SimilaritySettings,
    deduplicate_by_cluster,
    cluster_near_duplicates,
)
from basketwood.llm.words import mix64
from basketwood.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)


def make_bags(*counters):
    rows = [
        (i, *entry) for i, counter in enumerate(counters) for entry in counter.items()
    ]
    bag_ids, elements, weights = np.array(rows).T
    return Bags(bag_ids, mix64(elements.astype(np.uint64)), weights)


def reference_clusters(texts):
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        if (
            b not in clusters[a]
            and (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total() >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


@pytest.mark.parametrize(
    "left, right",
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 100}, {1: 6, 2: 77, 3: 9}),
        ({1: 1_000_000}, {1: 700_001}),
        (dict.fromkeys(range(300), 1), dict.fromkeys(range(100, 400), 2)),
    ],
)
def test_slot_match_rate_approximates_weighted_jaccard(left, right):
    left = Counter(left)
    right = Counter(right)
    n_slots = 20_000
    left_signature, right_signature = compute_signatures(
        make_bags(left, right), n_slots
    )
    expected = (left & right).total() / (left | right).total()
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.015
    )


def test_signature_is_independent_of_other_bags_in_chunk():
    bags = [
        Counter(random.Random(size).choices(range(900), k=size))
        for size in range(1, 600, 7)
    ]
    batched = compute_signatures(make_bags(*bags), 160)
    assert all(
        (compute_signatures(make_bags(bag), 160) == row).all()
        for bag, row in zip(bags, batched)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(60)] + [(500, i) for i in range(100, 400)] + [(9, 9)]
    )
    components = defaultdict(set)
    for node, label in connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len) == [
        set(range(61)),
        {500, *range(100, 400)},
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_clusters_match_reference_on_sample_documents(
    spark, medium_tables, given_texts
):
    result = queries.near_duplicates(spark, medium_tables).collect()
    assert {row.doc_id: row.class_id for row in result} == reference_clusters(
        given_texts
    )
    assert (
        sum(row.keep for row in result)
        == len({row.class_id for row in result})
        < len(result)
    )


def test_handles_skewed_buckets_with_small_blocks(spark, tiny_chunks):
    rng = random.Random(1)
    original = random_words(1, 150)
    boilerplate = random_words(2, 60)

    def apply_random_edits(words, n_edits):
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            f"e{rng.randrange(3)}" if i in positions else w for i, w in enumerate(words)
        ]

    texts = [apply_random_edits(original, rng.randrange(2, 5)) for _ in range(120)]
    texts += [
        boilerplate + random_words(100 + i // 2, 20) + [str(i)] for i in range(80)
    ]
    texts += [["la"] * length for length in (20, 24, 29, 60)] + [
        random_words(3, 12),
        random_words(3, 14),
    ]
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts.items()), SimilaritySettings(block_load=9_000)
    )
    expected = reference_clusters(texts)
    assert dict(clusters_df.collect()) == expected
    assert 50 < len(set(expected.values())) < 150


def test_handles_edge_cases(spark):
    long_doc = random_words(1, 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, long_doc),
        (20, long_doc[9:]),
        (None, "one"),
        (None, "one"),
    ]
    rows += [(30, "ONE"), (31, "twice"), (31, "twice"), (31, "a lesser text")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = deduplicate_by_cluster(docs_df, cluster_near_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    result = deduplicated_df.collect()
    assert Counter(row.doc_id for row in result) == Counter(
        [0, 3, 4, 5, 6, 7, 20, 31, None, None]
    )
    assert [row.text for row in result if row.doc_id == 31] == ["twice"]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
