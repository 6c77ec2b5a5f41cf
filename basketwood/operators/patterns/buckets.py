"""Map- and reduce-side helpers for co-partitioning baskets and itemsets by rarest item.

Baskets are shuffled as Parquet-serialized blocks. Dictionary encoding stores each item once per
block, whereas Spark rows would repeat it in every basket.
"""

import sys
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from basketwood.operators.patterns.bitmaps import (
    ItemsetCounter,
    iter_groups,
    prepend_key_columns,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ItemRanking(NamedTuple):
    """Items ranked by descending frequency. The order affects performance, not correctness.

    If ``complete`` is true, items not in ``listed`` are ignored. Otherwise they are ranked after
    the listed items, in hash order.
    """

    listed: pa.Array
    complete: bool

    def ranks(self, items: pa.Array) -> np.ndarray:
        """Return each item's rank, which fits in 32 bits, or -1 for ignored items."""
        encoded = items.dictionary_encode()
        ranks = np.array(
            pc.index_in(encoded.dictionary, self.listed).fill_null(-1), np.int64
        )
        if not self.complete:
            unlisted = (
                encoded.dictionary.filter(ranks < 0).cast(pa.binary()).to_pylist()
            )
            ranks[ranks < 0] = [
                len(self.listed) + zlib.crc32(item) // 2 for item in unlisted
            ]
        return pa.array(ranks).take(encoded.indices).fill_null(-1).to_numpy()

    def buckets_of(self, itemsets: pa.ListArray, num_buckets: int) -> np.ndarray:
        """Return the bucket of each non-empty itemset's rarest item."""
        sizes = itemsets.value_lengths().to_numpy()
        return (
            np.maximum.reduceat(self.ranks(itemsets.flatten()), sizes.cumsum() - sizes)
            % num_buckets
        )

    def deal(
        self, baskets: pa.Table, num_buckets: int, active_buckets: list[int]
    ) -> Iterator[tuple[int, pa.Table]]:
        """Yield each of the ``active_buckets`` with the baskets that contain any of its items.

        Each basket is truncated after its rarest item in that bucket, since no itemset it can
        match there contains a rarer one.
        """
        item_lists = baskets["items"].combine_chunks()
        other_columns = baskets.drop_columns("items")
        items = item_lists.flatten()
        basket_ids = np.repeat(np.arange(len(item_lists)), item_lists.value_lengths())
        ranks = self.ranks(items)
        indices = np.flatnonzero(ranks >= 0)
        indices = indices[
            np.argsort(basket_ids[indices] << 32 | ranks[indices], kind="stable")
        ]
        items = items.take(indices)
        basket_ids = basket_ids[indices]
        bucket_ids = ranks[indices] % num_buckets
        starts = np.searchsorted(basket_ids, np.arange(len(item_lists)))

        entries = np.flatnonzero(np.isin(bucket_ids, active_buckets))
        entries = entries[np.argsort(bucket_ids[entries], kind="stable")]
        bucket_starts = np.flatnonzero(np.diff(bucket_ids[entries], prepend=-1))
        for positions in np.split(entries, bucket_starts)[1:]:
            ends = positions[np.diff(basket_ids[positions], append=-1) != 0]
            rows = basket_ids[ends]
            lengths = ends + 1 - starts[rows]
            offsets = np.append(0, lengths.cumsum())
            prefix_idx = np.arange(offsets[-1]) + np.repeat(
                starts[rows] - offsets[:-1], lengths
            )
            prefixes = pa.ListArray.from_arrays(offsets, items.take(prefix_idx))
            yield int(bucket_ids[ends[0]]), other_columns.take(rows).append_column(
                "items", prefixes
            )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], items_per_block: int
) -> Iterator[pa.Table]:
    """Combine record batches of baskets into blocks of about ``items_per_block`` items."""
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += len(batch) + len(batch["items"].flatten())
        if size >= items_per_block:
            yield pa.Table.from_batches(block)
            block, size = [], 0
    if size:
        yield pa.Table.from_batches(block)


def serialize_block(baskets: pa.Table) -> bytes:
    """Serialize a block of baskets to zstd-compressed Parquet bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(baskets, sink, compression="zstd", write_statistics=False)
    return sink.getvalue().to_pybytes()


def deserialize_blocks(
    serialized_blocks: Iterable[pa.BinaryScalar],
) -> Iterator[pa.RecordBatch]:
    """Deserialize Parquet blocks into record batches of baskets."""
    for block in serialized_blocks:
        yield from pq.ParquetFile(block.as_buffer()).read(
            use_threads=False
        ).to_batches()


def count_bucket(
    itemsets: pa.ListArray,
    basket_blocks: Iterable[pa.Table],
    by: list[str],
    ranking: ItemRanking,
    num_sub_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Count itemsets over a stream of basket blocks, keeping one block in memory at a time.

    Itemsets and baskets are further partitioned into ``num_sub_buckets``, so each itemset is
    compared with few baskets that lack its rarest item.
    """
    bucket_ids = ranking.buckets_of(itemsets, num_sub_buckets)
    active_buckets = np.unique(bucket_ids).tolist()
    counters = {
        bucket: ItemsetCounter(itemsets.filter(bucket_ids == bucket))
        for bucket in active_buckets
    }
    totals = defaultdict(int)
    for block in basket_blocks:
        for key, group in iter_groups(block, by):
            for bucket, baskets in ranking.deal(group, num_sub_buckets, active_buckets):
                totals[bucket, tuple(key.items())] += counters[bucket].freqs(baskets)
    for (bucket, key), freq in totals.items():
        yield from prepend_key_columns(
            counters[bucket].held(freq), dict(key)
        ).to_batches()
