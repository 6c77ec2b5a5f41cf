"""Test that sequence packing preserves token ids exactly and fills sequences efficiently."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketwood.llm import queries
from basketwood.llm.packing import assemble_sequences, pack_best_two_fit, pack_documents
from basketwood.llm.tokenizing import TaskTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)


def expected_chunks(tokenizer_file, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, end in enumerate(ends):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def packed_lengths(chunks):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return list(sequence_lengths.values())


def reference_best_two_fit(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        bin_items = []
        for length in list(remaining):
            if sum(bin_items) + length <= capacity:
                bin_items.append(remaining.pop(remaining.index(length)))
        swap_capacity = capacity - sum(bin_items[:-1])
        candidates = [length for length in remaining if length > capacity / 6]
        pairs = [
            pair
            for pair in combinations(candidates, 2)
            if bin_items[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(bin_items) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted([*remaining, bin_items.pop()], reverse=True)
            bin_items += [
                remaining.pop(remaining.index(length)) for length in best_pair
            ]
        yield bin_items


@given(st.lists(st.integers(1, 30), max_size=40))
def test_bins_match_reference(lengths):
    bins = list(pack_best_two_fit(lengths, 30))
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert [[lengths[i] for i in indices] for indices in bins] == [
        *reference_best_two_fit(lengths, 30)
    ]


def test_rank_based_encoding_matches_reference_tokenizer(spark):
    path = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    encode = TaskTokenizer(spark, path).encode
    edge_cases = st.sampled_from(
        [*"  \n\t\r\x1c\x85\xa0\xad'sé1²_.😀", "<|endoftext|>", "'ll", " the"]
    )

    @settings(max_examples=1_000, deadline=None)
    @given(
        st.lists(edge_cases | st.characters(codec="utf-8"), max_size=12).map("".join)
    )
    @example("a" + " " * 9_000 + "b" * 4_000 + " c")
    @example(" " * 1_100_000 + "a")
    def check_encoding(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == expected

    check_encoding()


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert len(list(pack_best_two_fit([4, 4, 3, 3, 3, 3], 10))) == 2


def test_packs_sample_documents_losslessly_and_efficiently(
    spark, medium_tables, given_texts
):
    chunks = queries.packed_pieces(spark, medium_tables).collect()
    tokenizer_file = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    expected = expected_chunks(tokenizer_file, given_texts.items(), 1024)
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lengths = packed_lengths(chunks)
    assert max(lengths) <= 1024
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 1024)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_handles_edge_cases_across_multiple_pools(spark, tiny_chunks, name):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 20_000)),
        "it 's a\n \n b  c  d <|endoftext|> e\n <|endoftext|>f _g 1 2",
        *(" a" * length for length in (14, 15, 16, 31, 32, 7, 7, 7)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "another text")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_documents(
        docs_df, queries.tokenizer_path(name), 2, capacity=16, pool_size=6
    )
    chunks = packed_df.collect()
    expected = expected_chunks(queries.tokenizer_path(name), rows, 16)
    assert Counter((*chunk[:4], bytes(chunk.ids)) for chunk in chunks) == Counter(
        expected
    )
    assert max(packed_lengths(chunks)) == 16

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_handles_empty_input(spark):
    tokenizer_file = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer_file, 2).collect() == []
    )
