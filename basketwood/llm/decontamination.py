"""Detect benchmark contamination with greedy string tiling, including reordered passages."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwood import limits
from basketwood.llm.documents import join_annotations, content_key, map_chunks
from basketwood.llm.words import (
    Words,
    lengths_to_offsets,
    split_lowercase_words,
    hash_ngrams,
    find_ngram_starts,
    mix64,
    concat_ranges,
)
from basketwood.storage.scratch import materialize_parquet

_KEY_SCHEMA = "struct<id: long, text_hash: long>"
_TILES_SCHEMA = "array<struct<item_start: int, start: int, length: int>>"

# Bit offsets into a seed's hash, one per Bloom filter probe.
_PROBE_SHIFTS = (0, 12, 24, 36)
_BLOOM_BITS_PER_SEED = 256

# Approximate limit on the candidate items grouped with a document in a single row.
_ITEMS_PER_ROW = 2_000

_ROLLING_HASH_BASE = 0xD1342543DE82EF95


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best ``item_id`` and ``coverage`` to each row.

    See ``find_benchmark_overlaps``. The best item has the highest coverage, with ties broken by
    smallest id. Uncontaminated rows get a null item and a coverage of 0. Existing columns with
    these names are replaced. Every input row is returned exactly once, including duplicates.
    """
    overlaps_by_key = _tile_candidate_pairs(
        documents, benchmark, min_coverage, min_match
    ).groupBy("key")
    best_item = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
        "item_id"
    )
    annotations = overlaps_by_key.agg(
        F.count("*").alias("n_items"), best_item, F.max("coverage").alias("coverage")
    )
    return join_annotations(documents, materialize_parquet(annotations)).withColumns(
        {
            "contaminated": F.col("n_items").isNotNull(),
            "n_items": F.coalesce("n_items", F.lit(0)),
            "coverage": F.coalesce("coverage", F.lit(0.0)),
        }
    )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
) -> DataFrame:
    """List the documents whose tiles cover at least ``min_coverage`` of a benchmark item's words.

    Words are lowercased runs of letters and digits. A tile is a run of at least ``min_match``
    words present in both texts; tiles don't overlap and may appear in any order. The result has
    ``doc_id``, ``item_id``, ``coverage`` and the ``tiles``, as word positions.

    Texts and items that are null or shorter than ``min_match`` words never match. Each distinct
    row is evaluated on its own text, even if its id is null or duplicated. Other columns are
    ignored. The result is empty if either input is empty.
    """
    overlaps = _tile_candidate_pairs(documents, benchmark, min_coverage, min_match)
    return overlaps.select(
        F.col("key.id").alias("doc_id"), "item_id", "coverage", "tiles"
    )


def find_greedy_tiles(
    item_hashes: np.ndarray, doc_hashes: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile two arrays of word hashes and return ``(item_start, doc_start, length)`` per tile.

    Repeatedly marks the longest match between unmarked words, leftmost first. The match length
    is found by binary search, comparing the rolling Karp-Rabin hashes of both arrays.
    """
    states = _TilingState(item_hashes), _TilingState(doc_hashes)
    tiles = []
    max_length = min(len(item_hashes), len(doc_hashes))

    def has_match(length: int) -> bool:
        return np.isin(*(state.windows(length)[1] for state in states)).any()

    while max_length >= min_match and has_match(min_match):
        length = max_length if has_match(max_length) else min_match
        while length < max_length:
            middle = (length + max_length + 1) // 2
            length, max_length = (
                (middle, max_length) if has_match(middle) else (length, middle - 1)
            )
        (item_starts, item_windows), (doc_starts, doc_windows) = (
            state.windows(length) for state in states
        )
        for idx in np.flatnonzero(np.isin(item_windows, doc_windows)):
            item_span = slice(item_starts[idx], item_starts[idx] + length)
            if states[0].marked[item_span].any():
                continue
            for doc_start in doc_starts[doc_windows == item_windows[idx]]:
                doc_span = slice(doc_start, doc_start + length)
                if not states[1].marked[doc_span].any() and np.array_equal(
                    item_hashes[item_span], doc_hashes[doc_span]
                ):
                    states[0].marked[item_span] = states[1].marked[doc_span] = True
                    tiles.append((int(item_span.start), int(doc_start), length))
                    break
        max_length = length - 1
    return tiles


class _TilingState:
    """Tracks a text's marked words and the prefix sums for Karp-Rabin hashing of any window."""

    def __init__(self, hashes: np.ndarray):
        self.marked = np.zeros(len(hashes), bool)
        powers = np.cumprod(np.full(len(hashes), _ROLLING_HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and the hash of each window that has no marked word."""
        cumulative_marked = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts],
        )


def _tile_candidate_pairs(
    documents: DataFrame, benchmark: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Prefilter the documents, join them to items on shared seeds, and tile the candidate pairs.

    A seed is an n-gram of ``min_match`` words. Only documents with a seed that passes the Bloom
    filter are shuffled.
    """
    items = benchmark.select(content_key("item_id").alias("item"), "text").distinct()
    schema = f"item {_KEY_SCHEMA}, n_words int, position int, seed long"
    seeds = materialize_parquet(
        map_chunks(items, partial(_extract_item_seeds, min_match), schema)
    )
    candidate_docs = materialize_parquet(
        _apply_bloom_filter(documents, seeds, min_match).dropDuplicates(["key"])
    )

    # Tiles consist of shared seeds, so the words in those seeds give an upper bound on coverage.
    doc_seeds = candidate_docs.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    seed_index = materialize_parquet(
        _prune_common_seeds(seeds, min_coverage, min_match)
    )
    seeds_by_pair = doc_seeds.join(seed_index, "seed").groupBy(
        "key", "item", "n_words", "unindexed_words"
    )
    seed_spans = F.transform(
        F.collect_set("position"),
        lambda start: F.sequence(start, start + min_match - 1),
    )
    pair_counts = seeds_by_pair.agg(
        F.size(F.array_distinct(F.flatten(seed_spans))).alias("seeded_words")
    )
    max_coverage = (F.col("seeded_words") + F.col("unindexed_words")) / F.col("n_words")
    candidates = pair_counts.filter(max_coverage >= min_coverage).select("key", "item")

    rows_per_document = max(1, math.ceil(benchmark.count() / _ITEMS_PER_ROW))
    item_batches = (
        candidates.join(materialize_parquet(items), "item")
        .groupBy("key", F.pmod(F.xxhash64("item"), F.lit(rows_per_document)))
        .agg(F.collect_list(F.struct("item.id", "text")).alias("items"))
    )
    pairs = item_batches.join(candidate_docs, "key").select("key", "text", "items")
    schema = f"key {_KEY_SCHEMA}, item_id long, coverage double, tiles {_TILES_SCHEMA}"
    tiled = map_chunks(pairs, partial(_tile_chunk, min_match), schema)
    return tiled.filter(F.col("coverage") >= min_coverage)


def _prune_common_seeds(
    seeds: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Prune each item's most frequent seeds while their total coverage stays below the threshold.

    A boilerplate phrase would cause a many-to-many join between all documents and items that
    contain it. Any document that reaches the threshold still shares one of the remaining seeds.
    """
    common_seeds = (
        seeds.groupBy("seed").agg(F.count("*").alias("uses")).filter(F.col("uses") > 1)
    )
    with_counts = seeds.join(materialize_parquet(common_seeds), "seed", "left").fillna(
        {"uses": 1}
    )

    # A seed adds one pruned word if the previous seed is also pruned, else at most min_match.
    item_window = Window.partitionBy("item")
    extends_previous = F.lag("uses").over(item_window.orderBy("position")) >= F.col(
        "uses"
    )
    with_increments = with_counts.withColumn(
        "added", F.when(extends_previous, 1).otherwise(min_match)
    )
    cumulative_words = F.sum("added").over(
        item_window.orderBy(F.desc("uses"), "position")
    )
    is_prunable = (F.col("uses") > 1) & (
        cumulative_words / F.col("n_words") < min_coverage
    )
    with_pruned_words = with_increments.withColumn(
        "spare_words", F.when(is_prunable, cumulative_words).otherwise(0)
    )
    with_bounds = with_pruned_words.withColumn(
        "unindexed_words", F.max("spare_words").over(item_window)
    )
    return with_bounds.filter(F.col("spare_words") == 0).select(
        *seeds.columns, "unindexed_words"
    )


def _apply_bloom_filter(
    documents: DataFrame, seeds: DataFrame, min_match: int
) -> DataFrame:
    """Keep the documents, and their seeds, that pass a Bloom filter of the benchmark's seeds."""
    spark = documents.sparkSession
    bit_budget = min(
        _BLOOM_BITS_PER_SEED * seeds.count(), 8 * limits.BROADCAST_BYTES.of(spark)
    )
    n_bits = 1 << (max(bit_budget, 64).bit_length() - 1)
    probes = (
        F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    cells = (
        seeds.select(F.explode(F.array(*probes)).alias("probe"))
        .groupBy(F.shiftright("probe", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(probe & 63)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, "<i8")
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    bloom = spark.sparkContext.broadcast(bits.view(np.uint8))

    def filter_chunk(chunk: pa.RecordBatch) -> dict:
        _, row_indices, hashes = _extract_seeds(_tokenize(chunk["text"]), min_match)
        for shift in _PROBE_SHIFTS:
            bit_indices = (hashes >> np.uint64(shift)).view(np.int64) & (n_bits - 1)
            hits = np.flatnonzero(
                bloom.value[bit_indices >> 3] >> (bit_indices & 7) & 1
            )
            row_indices = row_indices[hits]
            hashes = hashes[hits]
        matched_rows, counts = np.unique(row_indices, return_counts=True)
        return {
            "key": chunk["key"].take(matched_rows),
            "text": chunk["text"].take(matched_rows),
            "seeds": pa.ListArray.from_arrays(
                lengths_to_offsets(counts), hashes.view(np.int64)
            ),
        }

    keyed_docs = documents.select(content_key().alias("key"), "text")
    return map_chunks(
        keyed_docs, filter_chunk, f"key {_KEY_SCHEMA}, text string, seeds array<long>"
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_lowercase_words(texts, r"[^\pL\pM\pN]+")


def _extract_seeds(words: Words, min_match: int) -> tuple[np.ndarray, ...]:
    starts, row_indices = find_ngram_starts(words.bounds, min_match)
    return starts, row_indices, hash_ngrams(words.hashes(), min_match)[starts]


def _extract_item_seeds(min_match: int, chunk: pa.RecordBatch) -> dict:
    words = _tokenize(chunk["text"])
    starts, row_indices, hashes = _extract_seeds(words, min_match)
    return {
        "item": chunk["item"].take(row_indices),
        "n_words": words.counts()[row_indices],
        "position": starts - words.bounds[row_indices],
        "seed": hashes.view(np.int64),
    }


def _tile_chunk(min_match: int, chunk: pa.RecordBatch) -> dict:
    items = chunk["items"].flatten()
    words = _tokenize(pa.concat_arrays([chunk["text"], items.field("text")]))
    hashes = np.split(words.hashes(), words.bounds[1:-1])
    item_offsets = len(chunk) + lengths_to_offsets(
        pc.list_value_length(chunk["items"]).to_numpy()
    )
    tilings = [
        tiles
        for doc_hashes, (start, end) in zip(hashes, pairwise(item_offsets))
        for tiles in _iter_tilings(doc_hashes, hashes[start:end], min_match)
    ]
    tiled_words = np.array([sum(length for *_, length in tiles) for tiles in tilings])
    return {
        "key": chunk["key"].take(pc.list_parent_indices(chunk["items"])),
        "item_id": items.field("id"),
        "coverage": tiled_words / words.counts()[len(chunk) :],
        "tiles": tilings,
    }


def _iter_tilings(
    doc_hashes: np.ndarray, items: list[np.ndarray], min_match: int
) -> Iterator[list[tuple]]:
    """Tile each item against only the spans matching its seeds, as documents can be much longer."""
    ngrams = hash_ngrams(doc_hashes, min_match)
    sort_order = np.argsort(ngrams)
    ngrams = ngrams[sort_order]
    for item_hashes in items:
        seeds = np.unique(hash_ngrams(item_hashes, min_match))
        starts = np.searchsorted(ngrams, seeds)
        ends = np.searchsorted(ngrams, seeds, side="right")
        matched_positions = np.unique(
            sort_order[concat_ranges(starts, ends - starts), None]
            + np.arange(min_match)
        )
        # Separate spans with a sentinel that matches no word, so tiles can't cross between them.
        gaps = np.flatnonzero(np.diff(matched_positions) > 1) + 1
        span_hashes = np.insert(
            doc_hashes[matched_positions], gaps, mix64(gaps.astype(np.uint64))
        )
        doc_positions = np.insert(matched_positions, gaps, -1)
        tiles = find_greedy_tiles(item_hashes, span_hashes, min_match)
        yield [
            (item_start, int(doc_positions[idx]), length)
            for item_start, idx, length in tiles
        ]
