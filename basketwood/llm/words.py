"""Splitting and hashing a chunk of texts as whole arrays, inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on about this much text at once, or on one document if that is longer.
CHUNK_BYTES = 3 << 20

# What a row counts for besides its text, which bounds the rows of a chunk too.
_ROW_BYTES = 1 << 10

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts: text i has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the number of the text that each word is in."""
        return lengths_to_parent_indices(self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def totals(self, per_entry: np.ndarray) -> np.ndarray:
        """Sum, over the words of each text, a number that is given per vocabulary entry."""
        sums = np.zeros(len(self.bounds) - 1, per_entry.dtype)
        filled = self.counts() > 0
        sums[filled] = np.add.reduceat(per_entry[self.codes], self.bounds[:-1][filled])
        return sums


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch of texts into runs of about ``CHUNK_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    )
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(texts)]))


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space and leave the words as they are. A null text has none."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts.fill_null("")))


def split_lowercase_words(texts: pa.Array, separator: str) -> Words:
    """Split in lower case, at white space and at a pattern that matches no letter."""
    words = split_words(texts)
    lowered = pc.utf8_lower(words.vocabulary)
    # Most entries hold only letters, and needn't be shown to the far slower pattern.
    plain = pc.utf8_is_alpha(lowered).to_numpy(zero_copy_only=False)
    whole = pc.ascii_split_whitespace(lowered.filter(plain))
    parts = _dictionary_encode(
        pa.concat_arrays(
            [whole, pc.split_pattern_regex(lowered.filter(~plain), separator)]
        )
    )
    entries = (np.where(plain, np.cumsum(plain), len(whole) + np.cumsum(~plain)) - 1)[
        words.codes
    ]
    counts = parts.counts()[entries]
    codes = parts.codes[concat_ranges(parts.bounds[entries], counts)]
    return Words(parts.vocabulary, codes, lengths_to_offsets(counts)[words.bounds])


def _dictionary_encode(pieces: pa.ListArray) -> Words:
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(filled).dictionary_encode()
    bounds = lengths_to_offsets(filled)[pieces.offsets.to_numpy()]
    return Words(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), bounds
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, with the constants of the SplitMix64 generator."""
    values = values + _HASH_MULTIPLIER
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` consecutive values that start at each position, where there are any."""
    count = max(len(hashes) - length + 1, 0)
    grams = np.full(count, length, np.uint64)
    for step in range(length):
        grams *= _HASH_MULTIPLIER
        grams += hashes[step : step + count]
    return mix64(grams)


def find_ngram_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return where the grams start that lie within one text, and the number of that text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_parent_indices(counts)


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def lengths_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return, for each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges that have these starts and lengths."""
    bounds = lengths_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the positions where any of the columns differs from the position before."""
    marks = np.ones(len(columns[0]), bool)
    marks[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return marks


def build_interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark the positions below ``size`` that lie in any of the half-open intervals."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0
