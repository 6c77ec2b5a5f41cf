"""BagMinHash signatures for estimating the weighted Jaccard similarity of multisets.

Two signatures match in a slot with probability equal to that similarity. Every element has a
rate-one Poisson process per unit of weight, and each point is assigned to a random slot. A slot
stores its earliest point across all of the multiset's units. Processes are sampled top-down by
recursively halving weight ranges, so a whole range can be pruned if its first point is too late.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketwood.llm.words import (
    lengths_to_offsets,
    hash_ngrams,
    find_ngram_starts,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    split_words,
    hash_strings,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max

# When few processes are still active, each samples several points at once, up to this total.
_POINTS_PER_BATCH = 1 << 15


class Bags(NamedTuple):
    """Multisets stored contiguously: the bag index, hash and weight of each distinct element."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element values within each bag."""
        return np.add.reduceat(values, np.flatnonzero(mark_run_starts(self.owners)))

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return self.sums(self.weights)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per bag. Equal bags have equal digests."""
        weighted_hashes = mix64(self.elements + self.weights.astype(np.uint64))
        digest_halves = np.column_stack(
            [
                self.sums(weighted_hashes),
                self.sums(mix64(weighted_hashes ^ self.elements)),
            ]
        )
        return [digest.tobytes() for digest in digest_halves]


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count the lowercase word shingles in each text. Short texts are padded to one shingle."""
    words = split_words(texts)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    pad_lengths = np.maximum(shingle_size - words.counts(), 0)
    padded = np.insert(hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
    starts, bag_ids = find_ngram_starts(
        lengths_to_offsets(words.counts() + pad_lengths), shingle_size
    )
    shingles = hash_ngrams(padded, shingle_size)[starts]
    for text_shingles in np.split(
        shingles, np.flatnonzero(mark_run_starts(bag_ids))[1:]
    ):
        text_shingles.sort()
    run_starts = np.flatnonzero(mark_run_starts(bag_ids, shingles))
    return Bags(
        bag_ids[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return a signature of ``num_slots`` 32-bit values per bag, one bag per row.

    Points are sampled up to a time limit by which nearly every bag has filled all its slots. The
    remaining bags are retried with a doubled limit until full, so the result doesn't depend on it.
    """
    time_limits = num_slots * (np.log(num_slots) + 3) / bags.sizes()
    slot_minima = np.full((len(time_limits), num_slots), _EMPTY_SLOT)
    while len(bags.owners):
        _update_slot_minima(
            slot_minima, time_limits, *_init_poisson_processes(bags, time_limits)
        )
        has_empty_slots = (slot_minima == _EMPTY_SLOT).any(axis=1)[bags.owners]
        bags, time_limits = (
            Bags(*(column[has_empty_slots] for column in bags)),
            2 * time_limits,
        )
    return slot_minima.astype(np.uint32)


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert random bits to exponentially distributed waiting times."""
    return -np.log(((random_bits >> np.uint64(12)).view(np.int64) + 1) * 2.0**-52)


def _init_poisson_processes(
    bags: Bags, time_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bag, seed and first arrival time of each weight unit with a point within the limit.

    The top-level weight ranges are (0, 1], (1, 2], (2, 4] and so on. When a range is split, a
    random half inherits its first point, and the other half adds an exponential delay to that time.
    """
    level_counts = np.frexp(bags.weights - 1)[1] + 1
    element_indices = lengths_to_parent_indices(level_counts)
    levels = concat_ranges(0, level_counts)
    lower_bounds = (1 << levels) >> 1
    bag_ids = bags.owners[element_indices]
    remaining_weights = bags.weights[element_indices] - lower_bounds
    widths = np.maximum(lower_bounds, 1)
    seeds = mix64(bags.elements[element_indices] + levels.astype(np.uint64))
    times = _to_exponential(seeds) / widths
    unit_processes = []
    while len(bag_ids):
        is_active = (remaining_weights > 0) & (times <= time_limits[bag_ids])
        is_unit = is_active & (widths == 1)
        is_range = is_active & (widths > 1)
        unit_processes.append((bag_ids[is_unit], seeds[is_unit], times[is_unit]))

        parents = np.repeat(np.flatnonzero(is_range), 2)
        half_indices = np.arange(len(parents)) % 2
        random_bits = mix64(seeds[parents])
        bag_ids = bag_ids[parents]
        widths = widths[parents] // 2
        remaining_weights = remaining_weights[parents] - half_indices * widths
        seeds = mix64(random_bits + half_indices.astype(np.uint64))
        inherits_point = (random_bits >> np.uint64(63)) == half_indices
        times = times[parents] + np.where(
            inherits_point, 0, _to_exponential(seeds) / widths
        )
    return tuple(map(np.concatenate, zip(*unit_processes, strict=True)))


def _update_slot_minima(
    slot_minima: np.ndarray,
    time_limits: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
) -> None:
    """Advance the processes to their time limits, updating ``slot_minima`` in place.

    Each slot packs its point's arrival time into the high 32 bits and its hash into the low 32.
    """
    num_slots, num_sampled = slot_minima.shape[1], 0
    while len(bag_ids):
        points_per_process = int(
            np.clip(_POINTS_PER_BATCH // len(bag_ids), 1, num_slots)
        )
        random_bits = mix64(
            seeds[:, None]
            + np.arange(num_sampled, num_sampled + points_per_process, dtype=np.uint64)
        )
        arrival_times = np.cumsum(
            np.column_stack([times, _to_exponential(mix64(random_bits))]), axis=1
        )
        rows, columns = np.nonzero(arrival_times[:, :-1] <= time_limits[bag_ids, None])
        point_hashes = random_bits[rows, columns]
        flat_indices = bag_ids[rows] * num_slots + (
            (point_hashes >> np.uint64(32)).view(np.int64) * num_slots >> 32
        )
        time_bits = (
            arrival_times[rows, columns]
            .astype(np.float32)
            .view(np.uint32)
            .astype(np.uint64)
        )
        np.minimum.at(
            slot_minima.reshape(-1),
            flat_indices,
            time_bits << np.uint64(32) | point_hashes.astype(np.uint32),
        )

        active_indices = np.flatnonzero(arrival_times[:, -1] <= time_limits[bag_ids])
        bag_ids = bag_ids[active_indices]
        seeds = seeds[active_indices]
        times = arrival_times[active_indices, -1]
        num_sampled += points_per_process
