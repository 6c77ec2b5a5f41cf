"""Bitmap-based itemset counting for a block of baskets within a single task.

Each item has one bit per basket, so counting an itemset takes a bitwise AND and a popcount, which
process 64 baskets per instruction. The SQL equivalent needs a row per basket and itemset.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEMS_TYPE = pa.list_(pa.string())

# Large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
_WORDS_PER_STEP = 1 << 16

# Limits bitmaps to about 128 MB by counting fewer baskets per batch when there are many items.
_MAX_BITS_PER_BATCH = 1 << 30


class Bitmaps:
    """Bitmap index from items to baskets, built from parallel arrays of item and basket indices.

    Weights are bit-sliced: a basket uses one bit for each set bit of its ``copies``, in words
    weighted by that power of two. A billion identical baskets need at most 30 bits per item.
    """

    def __init__(
        self,
        items: int,
        item_ids: np.ndarray,
        basket_ids: np.ndarray,
        copies: np.ndarray,
    ):
        planes, word_weights = [], []
        for bit_pos in range(int(copies.max()).bit_length()):
            basket_mask = (copies >> bit_pos) & 1 == 1
            num_words = (int(basket_mask.sum()) + 63) // 64
            entry_mask = basket_mask[basket_ids]
            bit_offsets = (np.cumsum(basket_mask) - 1)[basket_ids[entry_mask]]
            plane = np.zeros(items * num_words, np.uint64)
            bits = np.uint64(1) << (bit_offsets & 63).astype(np.uint64)
            np.add.at(
                plane, item_ids[entry_mask] * num_words + (bit_offsets >> 6), bits
            )
            planes.append(plane.reshape(items, num_words))
            word_weights.append(np.full(num_words, 1 << bit_pos, np.int64))
        self.words = np.hstack(planes)
        self._worth = np.concatenate(word_weights)

    def count(self, words: np.ndarray) -> np.ndarray:
        """Return the weighted basket count for each row of bitmap words."""
        return np.bitwise_count(words) @ self._worth


def mine(
    baskets: pa.Table, min_count: int, max_size: int | None
) -> Iterator[tuple[list, int]]:
    """Yield ``(itemset, count)`` for each itemset found in at least ``min_count`` baskets.

    Each itemset is grown from its rarest item, using bitmaps of only the baskets containing that
    item. This keeps the bitmaps narrow even with tens of thousands of frequent items.
    """
    item_lists = baskets["items"].combine_chunks()
    copies = baskets["copies"].to_numpy()
    encoded = item_lists.flatten().dictionary_encode()
    basket_ids = _get_basket_indices(item_lists)
    item_ids = encoded.indices.to_numpy()
    frequent_ids, counts, ranks = _rank_frequent(
        item_ids, copies[basket_ids], min_count
    )
    names = np.array(encoded.dictionary.take(frequent_ids).to_pylist(), object)

    # Sort each basket by rank so that every item is directly followed by the more frequent ones.
    entries = np.sort((basket_ids * len(names) + ranks)[ranks >= 0])
    basket_ids, ranks = np.divmod(entries, len(names))
    basket_ends = np.cumsum(np.bincount(basket_ids))
    occurrences = np.split(
        np.argsort(ranks, kind="stable"), np.cumsum(np.bincount(ranks))
    )

    for name, count, positions in zip(names, counts.tolist(), occurrences):
        yield [name], count
        rows = basket_ids[positions]
        lengths = basket_ends[rows] - positions - 1
        local_rows = np.repeat(np.arange(len(positions)), lengths)
        suffix_idx = (
            np.arange(len(local_rows))
            + (basket_ends[rows] - lengths.cumsum())[local_rows]
        )
        weights = copies[rows]
        extensions, _, local_ranks = _rank_frequent(
            ranks[suffix_idx], weights[local_rows], min_count
        )
        if len(extensions) and max_size != 1:
            is_frequent = local_ranks >= 0
            bitmaps = Bitmaps(
                len(extensions),
                local_ranks[is_frequent],
                local_rows[is_frequent],
                weights,
            )
            yield from _extend_prefix(
                [name], names[extensions], bitmaps.words, bitmaps, min_count, max_size
            )


def _get_basket_indices(item_lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(item_lists)), item_lists.value_lengths())


def _rank_frequent(
    item_ids: np.ndarray, weights: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return frequent items (rarest first), their counts and per-entry ranks (-1 if infrequent)."""
    counts = np.bincount(item_ids, weights).astype(np.int64)
    frequent_ids = np.flatnonzero(counts >= min_count)
    frequent_ids = frequent_ids[np.argsort(counts[frequent_ids], kind="stable")]
    ranks = np.full(len(counts), -1)
    ranks[frequent_ids] = np.arange(len(frequent_ids))
    return frequent_ids, counts[frequent_ids], ranks[item_ids]


def _extend_prefix(
    prefix: list,
    names: np.ndarray,
    words: np.ndarray,
    bitmaps: Bitmaps,
    min_count: int,
    max_size: int | None,
) -> Iterator[tuple[list, int]]:
    """Yield the frequent extensions of a prefix, given its bitmap ANDed with each named item's."""
    counts = bitmaps.count(words)
    is_frequent = counts >= min_count
    names = names[is_frequent]
    words = words[is_frequent]
    for i, count in enumerate(counts[is_frequent].tolist()):
        itemset = [*prefix, names[i]]
        yield itemset, count
        if i + 1 < len(names) and len(itemset) != max_size:
            intersections = words[i + 1 :] & words[i]
            yield from _extend_prefix(
                itemset, names[i + 1 :], intersections, bitmaps, min_count, max_size
            )


class ItemsetCounter:
    """Counts a fixed list of non-empty itemsets in any number of blocks of baskets."""

    def __init__(self, itemsets: pa.ListArray):
        encoded = itemsets.flatten().dictionary_encode()
        self._itemsets = itemsets
        self._items = encoded.dictionary
        sizes = itemsets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        item_ids = encoded.indices.to_numpy()
        self._by_size = []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            self._by_size.append((rows, item_ids[starts[rows, None] + np.arange(size)]))

    def count(self, baskets: pa.Table) -> pa.Table:
        """Return ``items`` and ``freq`` for the itemsets that occur in the block."""
        return self.held(self.freqs(baskets))

    def freqs(self, baskets: pa.Table) -> np.ndarray:
        """Return the number of baskets in the block that contain each itemset."""
        batch_size = max(64, _MAX_BITS_PER_BATCH // len(self._items))
        return sum(
            self._freqs(baskets.slice(i, batch_size))
            for i in range(0, len(baskets), batch_size)
        )

    def held(self, freq: np.ndarray) -> pa.Table:
        """Return ``items`` and ``freq`` for the itemsets with a nonzero count."""
        return pa.table(
            {"items": self._itemsets.cast(ITEMS_TYPE), "freq": freq}
        ).filter(freq > 0)

    def _freqs(self, baskets: pa.Table) -> np.ndarray:
        item_lists = baskets["items"].combine_chunks()
        copies = baskets["copies"].to_numpy()
        item_ids = (
            pc.index_in(item_lists.flatten(), self._items).fill_null(-1).to_numpy()
        )
        is_known = item_ids >= 0
        bitmaps = Bitmaps(
            len(self._items),
            item_ids[is_known],
            _get_basket_indices(item_lists)[is_known],
            copies,
        )

        step = max(1, _WORDS_PER_STEP // bitmaps.words.shape[1])
        freq = np.zeros(len(self._itemsets), np.int64)
        for rows, member_ids in self._by_size:
            for start in range(0, len(rows), step):
                first_ids, *remaining_ids = member_ids[start : start + step].T
                words = bitmaps.words[first_ids]
                for ids in remaining_ids:
                    words &= bitmaps.words[ids]
                freq[rows[start : start + step]] = bitmaps.count(words)
        return freq

    def count_by(self, baskets: pa.Table, by: list[str]) -> pa.Table:
        """Count itemsets grouped by the ``by`` columns, which come first in the result."""
        groups = iter_groups(baskets, by)
        return pa.concat_tables(
            prepend_key_columns(self.count(group), key) for key, group in groups
        )


def iter_groups(
    baskets: pa.Table, by: list[str]
) -> Iterator[tuple[dict[str, pa.Scalar], pa.Table]]:
    """Group by the ``by`` columns and yield ``(key, baskets)`` for each group."""
    if not by:
        yield {}, baskets
        return
    indexed_keys = baskets.select(by).append_column(
        "row", pa.array(np.arange(len(baskets)))
    )
    groups = indexed_keys.group_by(by, use_threads=False).aggregate([("row", "list")])
    for i, rows in enumerate(groups["row_list"]):
        yield {name: groups[name][i] for name in by}, baskets.take(rows.values)


def prepend_key_columns(table: pa.Table, key: dict[str, pa.Scalar]) -> pa.Table:
    """Prepend the group key to the table as constant columns."""
    key_columns = {name: pa.repeat(value, len(table)) for name, value in key.items()}
    return pa.table(key_columns | dict(zip(table.column_names, table.columns)))
