"""Cross-document substring deduplication using seed-and-extend matching.

1. Winnowing selects an *anchor* in every window of ``min_words``: the n-gram with the lowest hash.
   Identical windows select the same anchor, and only about a fifth of all positions are anchors.
2. Anchors are joined to their first occurrence in the corpus, producing one *seed* per later
   occurrence regardless of how many documents share the anchor.
3. Each seed is extended word by word in both directions against an excerpt of that source document.
4. Later documents may share a window that the source lacks. To avoid missing these repeats, seeded
   windows not covered by the extended match are compared with one another by hash.
5. Matches of at least ``min_words`` are merged into maximal spans and removed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwood.llm.documents import map_chunks, deduplicate_by_id
from basketwood.llm.words import (
    Words,
    lengths_to_offsets,
    build_interval_mask,
    hash_ngrams,
    find_ngram_starts,
    concat_ranges,
    mark_run_starts,
    split_words,
)
from basketwood.storage.scratch import materialize_parquet

# Excerpts are fetched for blocks of this many anchor positions, so that nearby seeds share one.
_BLOCK_WORDS = 32

_LOCATION_SCHEMA = "struct<doc_id: long, position: int>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


class _MatchLengths(NamedTuple):
    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond its anchor on either side."""
        return self.window - self.anchor


def remove_repeats(
    documents: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, always against the original input. The
    result has ``doc_id``, the remaining ``text`` with its formatting preserved, ``n_words``,
    ``n_removed``, and the maximal ``repeats`` as half-open ranges of word positions.

    Null texts become empty strings, and repeats within a single document are kept. Rows are
    deduplicated by id, keeping the maximum text. Rows with a null id cannot be ordered, so they are
    excluded from matching and kept intact. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    lengths = _MatchLengths(min_words, anchor_words)
    deduplicated = deduplicate_by_id(documents.select("doc_id", "text"))
    texts = deduplicated.filter(F.col("doc_id").isNotNull())

    # The rest runs as a single query, so its three joins with the texts reuse one shuffle.
    seeded = texts.join(
        _with_excerpts(
            materialize_parquet(_find_seeds(texts, lengths)), texts, lengths
        ),
        "doc_id",
    )
    schema = "doc_id long, start int, end int, words struct<anchor: long, window: long>"
    matches = _confirm_matches(
        map_chunks(seeded, partial(_extend_matches, lengths), schema)
    )
    spans = matches.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    null_id_rows = deduplicated.filter(F.col("doc_id").isNull())
    with_spans = texts.join(spans, "doc_id", "left").unionByName(
        null_id_rows, allowMissingColumns=True
    )
    schema = f"doc_id long, text string, n_words long, n_removed long, repeats {_SPANS_SCHEMA}"
    return map_chunks(with_spans, _remove_spans, schema)


def _find_seeds(texts: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Pair anchors shared by multiple documents with their first occurrence.

    To avoid skew from hot anchors, only an anchor's first occurrence in each chunk (the *head*) is
    shuffled to that anchor's partition. The other occurrences get their source from the head.
    """
    schema = f"anchor long, doc_id long, position int, shared boolean, follower {_LOCATION_SCHEMA}"
    anchors = map_chunks(texts, partial(_extract_anchors, lengths), schema)
    head_location = F.struct("doc_id", "position")
    anchor_window = Window.partitionBy("anchor", "follower")
    is_shared = F.col("shared") | (F.count("*").over(anchor_window) > 1)
    seeds = (
        anchors.withColumn(
            "source", F.when(is_shared, F.min(head_location).over(anchor_window))
        )
        .filter(F.col("source").isNotNull() | F.col("follower").isNotNull())
        .select(
            F.coalesce("follower", head_location).alias("place"),
            F.min("source")
            .over(Window.partitionBy("doc_id", "position"))
            .alias("source"),
        )
        .filter(F.col("place") != F.col("source"))
    )
    seed = F.struct(
        "place.position", (F.col("source.position") % _BLOCK_WORDS).alias("in_block")
    )
    return seeds.groupBy(
        "place.doc_id",
        F.col("source.doc_id").alias("source_id"),
        (F.col("source.position") / _BLOCK_WORDS).cast("int").alias("block"),
    ).agg(F.collect_list(seed).alias("seeds"))


def _with_excerpts(
    seeds: DataFrame, texts: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    """Join seeds to the excerpts around their source positions and group them by document."""
    source_blocks = seeds.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )
    schema = "source_id long, block int, excerpt string"
    excerpts = map_chunks(
        texts.join(source_blocks, "doc_id"), partial(_extract_excerpts, lengths), schema
    )
    sources = F.collect_list(F.struct("source_id", "block", "excerpt", "seeds")).alias(
        "sources"
    )
    return seeds.join(excerpts, ["source_id", "block"]).groupBy("doc_id").agg(sources)


def _confirm_matches(candidates: DataFrame) -> DataFrame:
    """Keep extended matches, plus unresolved windows that also occur in an earlier document."""
    is_match = F.col("words").isNull()
    window_spec = Window.partitionBy("words", F.when(is_match, F.col("doc_id")))
    with_earliest = candidates.withColumn("earliest", F.min("doc_id").over(window_spec))
    return with_earliest.filter(is_match | (F.col("earliest") < F.col("doc_id")))


def _winnow(
    hashes: np.ndarray, starts: np.ndarray, lengths: _MatchLengths
) -> tuple[np.ndarray, ...]:
    """Return the position and hash of each window's anchor."""
    ngram_hashes = hash_ngrams(hashes, lengths.anchor).view(np.int64)
    if not len(starts):
        return starts, ngram_hashes[:0]
    windows = np.lib.stride_tricks.sliding_window_view(ngram_hashes, lengths.reach + 1)
    positions = starts + windows.argmin(axis=1)[starts]
    return positions, ngram_hashes[positions]


def _extract_anchors(lengths: _MatchLengths, chunk: pa.RecordBatch) -> dict:
    chunk = chunk.sort_by("doc_id")
    words = split_words(chunk["text"])
    starts, doc_indices = find_ngram_starts(words.bounds, lengths.window)
    positions, anchors = _winnow(words.hashes(), starts, lengths)
    selected = np.flatnonzero(mark_run_starts(positions))
    selected = selected[np.argsort(anchors[selected], kind="stable")]
    anchors = anchors[selected]
    doc_indices = doc_indices[selected]
    doc_ids = chunk["doc_id"].to_numpy()[doc_indices]
    positions = positions[selected] - words.bounds[doc_indices]

    is_head = mark_run_starts(anchors)
    run_ids = np.cumsum(is_head) - 1
    head_indices = np.flatnonzero(is_head)[run_ids]
    tail_indices = np.flatnonzero(np.roll(is_head, -1))[run_ids]
    return {
        "anchor": anchors,
        "doc_id": doc_ids[head_indices],
        "position": positions[head_indices],
        "shared": is_head & (doc_ids != doc_ids[tail_indices]),
        "follower": _build_struct_array(is_head, doc_id=doc_ids, position=positions),
    }


def _extract_excerpts(lengths: _MatchLengths, chunk: pa.RecordBatch) -> dict:
    words = split_words(chunk["text"])
    doc_indices, blocks = _unnest(chunk["blocks"])
    block_starts = (
        words.bounds[doc_indices] + blocks.to_numpy().astype(np.int64) * _BLOCK_WORDS
    )
    starts = np.maximum(block_starts - lengths.reach, words.bounds[doc_indices])
    ends = np.minimum(
        block_starts + _BLOCK_WORDS - 1 + lengths.window, words.bounds[doc_indices + 1]
    )
    excerpt_words = words.vocabulary.take(
        words.codes[concat_ranges(starts, ends - starts)]
    )
    excerpts = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(ends - starts), excerpt_words), " "
    )
    return {
        "source_id": chunk["doc_id"].take(doc_indices),
        "block": blocks,
        "excerpt": excerpts,
    }


def _extend_matches(lengths: _MatchLengths, chunk: pa.RecordBatch) -> dict:
    """Extend seeds and return each document's matched spans and unresolved seeded windows."""
    doc_ids = chunk["doc_id"].to_numpy()
    parent_indices, sources = _unnest(chunk["sources"])
    excerpt_indices, seeds = _unnest(sources.field("seeds"))
    seed_docs = parent_indices[excerpt_indices]
    # Encode documents and excerpts with one vocabulary so that their word codes are comparable.
    words = split_words(pa.concat_arrays([chunk["text"], sources.field("excerpt")]))
    bounds = words.bounds[: len(chunk) + 1]
    prefix_lengths = np.minimum(
        sources.field("block").to_numpy() * _BLOCK_WORDS, lengths.reach
    )
    doc_positions = seeds.field("position").to_numpy()
    excerpt_positions = (
        seeds.field("in_block").to_numpy() + prefix_lengths[excerpt_indices]
    )

    locations = (seed_docs, doc_positions), (
        len(chunk) + excerpt_indices,
        excerpt_positions,
    )
    left_lengths = _count_matching_words(
        words, *locations, -1 - np.arange(lengths.reach)
    )
    right_lengths = _count_matching_words(words, *locations, np.arange(lengths.window))
    is_earlier = (
        sources.field("source_id").to_numpy()[excerpt_indices] < doc_ids[seed_docs]
    )
    is_match = is_earlier & (left_lengths + right_lengths >= lengths.window)
    seed_offsets = bounds[seed_docs] + doc_positions
    is_repeat = build_interval_mask(
        (seed_offsets - left_lengths)[is_match],
        (seed_offsets + right_lengths - lengths.window + 1)[is_match],
        bounds[-1],
    )

    hashes = words.hashes()[: bounds[-1]]
    starts, window_docs = find_ngram_starts(bounds, lengths.window)
    positions, anchors = _winnow(hashes, starts, lengths)
    unresolved = np.flatnonzero(
        build_interval_mask(seed_offsets, seed_offsets + 1, bounds[-1])[positions]
        & ~is_repeat[starts]
    )
    window_hashes = hash_ngrams(hashes, lengths.window).view(np.int64)[starts]
    unresolved = unresolved[
        np.lexsort((doc_ids[window_docs[unresolved]], window_hashes[unresolved]))
    ]

    # Resolve duplicate windows within the chunk, so only one document emits each for the shuffle.
    is_first = mark_run_starts(window_hashes[unresolved], anchors[unresolved])
    is_later = (
        window_docs[unresolved]
        != window_docs[unresolved[is_first]][np.cumsum(is_first) - 1]
    )
    is_repeat[starts[unresolved[is_later]]] = True
    unresolved = unresolved[~is_later]

    match_docs, run_starts, run_ends = _find_marked_runs(is_repeat, bounds)
    unresolved_starts = (starts - bounds[window_docs])[unresolved]
    pad_width = (len(match_docs), 0)
    return {
        "doc_id": doc_ids[np.concatenate([match_docs, window_docs[unresolved]])],
        "start": np.concatenate([run_starts, unresolved_starts]),
        "end": np.concatenate([run_ends - 1, unresolved_starts]) + lengths.window,
        "words": _build_struct_array(
            np.arange(len(match_docs) + len(unresolved)) < len(match_docs),
            anchor=np.pad(anchors[unresolved], pad_width),
            window=np.pad(window_hashes[unresolved], pad_width),
        ),
    }


def _count_matching_words(
    words: Words, target: tuple, source: tuple, offsets: np.ndarray
) -> np.ndarray:
    """Count consecutive matching words at ``offsets`` from two (text index, position) locations."""
    codes = []
    for (text_indices, positions), sentinel in ((target, -1), (source, -2)):
        indices = (words.bounds[text_indices] + positions)[:, None] + offsets
        in_bounds = (words.bounds[text_indices, None] <= indices) & (
            indices < words.bounds[text_indices + 1, None]
        )
        codes.append(
            np.where(in_bounds, words.codes.take(indices, mode="clip"), sentinel)
        )
    return np.logical_and.accumulate(codes[0] == codes[1], axis=1).sum(axis=1)


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    """Remove the words in each span, along with their trailing whitespace."""
    texts = chunk["text"].fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_space = np.concatenate([[True], is_space])
    after_space[offsets] = True
    word_offsets = np.append(np.flatnonzero(after_space[:-1] & ~is_space), len(data))
    bounds = np.searchsorted(word_offsets, offsets)

    doc_indices, spans = _unnest(chunk["spans"])
    starts, ends = (
        bounds[doc_indices] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    doc_indices, starts, ends = _find_marked_runs(
        build_interval_mask(starts, ends, bounds[-1]), bounds
    )
    byte_starts = word_offsets[bounds[doc_indices] + starts]
    byte_lengths = (
        np.minimum(word_offsets[bounds[doc_indices] + ends], offsets[doc_indices + 1])
        - byte_starts
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    output_buffers = offsets - lengths_to_offsets(byte_lengths)[
        span_offsets
    ], np.delete(data, concat_ranges(byte_starts, byte_lengths))
    repeats = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "doc_id": chunk["doc_id"],
        "text": pa.LargeStringArray.from_buffers(
            len(texts), *map(pa.py_buffer, output_buffers)
        ),
        "n_words": np.diff(bounds),
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "repeats": pa.ListArray.from_arrays(span_offsets, repeats),
    }


def _find_marked_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the document index, start and end of each maximal run of true values per document."""
    marked = np.flatnonzero(mask)
    doc_indices = np.searchsorted(bounds, marked, side="right") - 1
    is_first = mark_run_starts(doc_indices, marked - np.arange(len(marked)))
    positions = marked - bounds[doc_indices]
    return (
        doc_indices[is_first],
        positions[is_first],
        positions[np.roll(is_first, -1)] + 1,
    )


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten()


def _build_struct_array(is_null: np.ndarray, **fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(is_null)
    )
