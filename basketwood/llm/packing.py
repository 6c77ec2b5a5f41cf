"""Best-two-fit bin packing of tokenized documents into fixed-length training sequences."""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwood.llm.documents import map_chunks
from basketwood.llm.tokenizing import ID_TYPE, TaskTokenizer
from basketwood.llm.words import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from basketwood.storage.scratch import materialize_parquet


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 1024,
    pool_size: int = 65_536,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, with little unused space.

    Each document is tokenized and terminated with ``eos_token_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full length. The
    result has one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset``. Full pieces are already complete
    sequences and are never shuffled. The others are hash-partitioned into pools of about
    ``pool_size`` pieces, and each pool is packed using only the piece lengths.

    A null or empty text yields only the EOS token. Every row is packed, including those with null
    or duplicate ids. Pieces of equal length are placed in ``doc_id`` order. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    tokenized = _tokenize_and_split(documents, tokenizer_file, eos_token_id, capacity)
    # Materialize the generated ids so that they stay stable when downstream tasks are rerun.
    pieces = materialize_parquet(
        tokenized.withColumn("piece_id", F.monotonically_increasing_id())
    )
    is_full = F.col("length") == capacity
    short_pieces = pieces.filter(~is_full)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("piece_id", "ascending")])
        piece_ids = pool["piece_id"].to_numpy()
        lengths = pool["length"].to_numpy()
        bins = list(pack_best_two_fit(lengths.tolist(), capacity))
        order = np.concatenate(bins)
        bin_sizes = [len(bin_items) for bin_items in bins]
        bin_starts = np.repeat(lengths_to_offsets(bin_sizes)[:-1], bin_sizes)
        offsets = lengths_to_offsets(lengths[order])[:-1]
        columns = [
            piece_ids[order],
            piece_ids[order[bin_starts]],
            offsets - offsets[bin_starts],
        ]
        return pa.table(columns, names=["piece_id", "sequence_id", "offset"])

    num_pools = max(1, math.ceil(short_pieces.count() / pool_size))
    pool_id = F.pmod(F.xxhash64("piece_id"), F.lit(num_pools)).alias("pool")
    assignments = (
        short_pieces.select(pool_id, "piece_id", "doc_id", "length")
        .groupBy("pool")
        .applyInArrow(pack_pool, "piece_id long, sequence_id long, offset long")
    )
    full_pieces = pieces.filter(is_full).withColumns(
        {"sequence_id": F.col("piece_id"), "offset": F.lit(0).cast("long")}
    )
    return full_pieces.unionByName(short_pieces.join(assignments, "piece_id")).drop(
        "piece_id"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the boundaries at which the attention mask must be reset.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("placed")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "placed.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("placed.doc_id").alias("doc_ids"),
            F.col("placed.offset").alias("offsets"),
        )
    )


def pack_best_two_fit(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``.

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then swapped
    for the best-fitting pair of unpacked pieces, if that leaves less free space. Both must exceed a
    sixth of the capacity (Friesen and Langston, 1991), which reserves small pieces for later gaps.
    """
    pending_by_size = defaultdict(list)
    for index in reversed(range(len(lengths))):
        pending_by_size[lengths[index]].append(index)
    sizes = sorted(pending_by_size)

    def pop_piece(size: int) -> int:
        if len(pending_by_size[size]) == 1:
            sizes.remove(size)
        return pending_by_size[size].pop()

    while sizes:
        bin_items, free_space = [], capacity
        while num_fitting := bisect_right(sizes, free_space):
            shortest = sizes[num_fitting - 1]
            bin_items.append(pop_piece(shortest))
            free_space -= shortest
        if free_space and len(bin_items) > 1:
            eligible_sizes = sizes[bisect_right(sizes, capacity / 6) :]
            pair = _find_best_fit_pair(
                eligible_sizes, pending_by_size, free_space + shortest
            )
            if sum(pair) > shortest:
                bin_items[-1:], evicted = [pop_piece(size) for size in pair], bin_items[
                    -1
                ]
                if not pending_by_size[shortest]:
                    sizes.insert(bisect_right(sizes, shortest), shortest)
                pending_by_size[shortest].append(evicted)
        yield bin_items


def _find_best_fit_pair(
    sizes: list[int], pending_by_size: dict[int, list], free_space: int
) -> tuple[int, ...]:
    """Return the two pending sizes with the largest sum that fits; ties go to the closest pair."""
    best_pair = ()
    low = 0
    high = bisect_right(sizes, free_space) - 1
    while low < high or (low == high and len(pending_by_size[sizes[low]]) > 1):
        if sizes[low] + sizes[high] > free_space:
            high -= 1
            continue
        if sizes[low] + sizes[high] >= sum(best_pair):
            best_pair = sizes[high], sizes[low]
        low += 1
    return best_pair


def _tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int
) -> DataFrame:
    tokenizer = TaskTokenizer(documents.sparkSession, tokenizer_file)
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def split_into_pieces(chunk: pa.RecordBatch) -> dict:
        encoded = [
            tokenizer.encode(text or "") + eos_bytes
            for text in chunk["text"].to_pylist()
        ]
        token_counts = np.array([len(ids) // bytes_per_id for ids in encoded])
        piece_counts = -(-token_counts // capacity)
        doc_indices = lengths_to_parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        byte_spans = zip(
            doc_indices, starts * bytes_per_id, ends * bytes_per_id, strict=True
        )
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": starts,
            "length": ends - starts,
            "ids": [
                encoded[doc_index][start:end] for doc_index, start, end in byte_spans
            ],
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(documents.select("doc_id", "text"), split_into_pieces, schema)
