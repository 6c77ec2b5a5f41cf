"""Order MinHash fingerprints that approximate edit similarity, using only Spark built-ins.

A text's k-mers are numbered by occurrence so that repeats stay distinct. Each fingerprint slot
ranks them in its own random order, selects the lowest ranked, sorts those by position and hashes
them. Two texts match in a slot only if they contain these k-mers in the same order.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each k-mer is packed into a long for fast sorting: key in the high bits, position in the low bits.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Extra candidates per slot, enough for about 90% of texts to fill all slots on the first attempt.
_SPARE_CANDIDATES = 7


def order_minhash(
    text: Column | str,
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
    token_pattern: str = r"\S+",
) -> Column:
    """Return the fingerprint of a whole text, as an array of ``slots`` integers.

    A k-mer is ``k`` consecutive matches of ``token_pattern``: words by default, characters with
    ``(?s).``. A text with fewer tokens is a single k-mer, so null, empty and blank texts share one
    fingerprint. The result is deterministic, with rank ties broken by the earlier k-mer. This is
    a column expression that needs no shuffle and depends on no other row or column.
    """
    if slots & (slots - 1) or not 1 <= slots <= 256:
        raise ValueError("slots must be a power of two, up to 256")

    def compute_fingerprint(kmers: Column) -> Column:
        kmers_per_slot = F.least(F.size(kmers), F.lit(tuple_size))

        def hash_tuple(positions: Column, slot: Column) -> Column:
            sorted_positions = F.sort_array(
                F.slice(positions, slot * kmers_per_slot + 1, kmers_per_slot)
            )
            return F.hash(
                F.transform(sorted_positions, lambda position: kmers[position])
            )

        return _evaluate_once(
            _evaluate_once(
                _key_by_occurrence(kmers),
                lambda keyed_kmers: _select_lowest_ranked(
                    keyed_kmers, tuple_size, slots
                ),
            ),
            lambda positions: F.transform(
                _index_range(F.lit(slots)), lambda slot: hash_tuple(positions, slot)
            ),
        )

    tokens_expr = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(token_pattern), 0
    )
    return _evaluate_once(
        _evaluate_once(tokens_expr, lambda tokens: _hash_kmers(tokens, k)),
        compute_fingerprint,
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints, or null if either is null."""
    matches = F.zip_with(left, right, lambda a, b: a == b)
    return F.array_size(F.array_remove(matches, False)) / F.array_size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with eight hexadecimal digits per slot."""
    digits = F.transform(
        fingerprint, lambda slot: F.hex(slot.cast("long").bitwiseAND(0xFFFFFFFF))
    )
    return F.lower(
        F.array_join(F.transform(digits, lambda slot: F.lpad(slot, 8, "0")), "")
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``fn``, so lambdas don't recompute it per element."""
    return F.transform(F.array(value), fn)[0]


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _key(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, _POSITION_BITS)


def _pack_key_position(key: Column, position: Column) -> Column:
    return F.shiftleft(key, _POSITION_BITS).bitwiseOR(
        position.bitwiseAND(_POSITION_MASK)
    )


def _hash_kmers(tokens: Column, k: int) -> Column:
    starts = _index_range(F.greatest(F.size(tokens) - k + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.xxhash64(*(F.get(tokens, start + i) for i in range(k)))
    )


def _key_by_occurrence(kmers: Column) -> Column:
    """Key each k-mer by its hash and its occurrence index among identical k-mers."""

    def assign_occurrence_keys(sorted_kmers: Column) -> Column:
        def expand_run_starts(run_starts: Column) -> Column:
            def repeat_run_start(run_start: Column, run_idx: Column) -> Column:
                run_end = F.coalesce(
                    F.get(run_starts, run_idx + 1), F.size(sorted_kmers)
                )
                return F.array_repeat(run_start, run_end - run_start)

            return F.flatten(F.transform(run_starts, repeat_run_start))

        def rekey_kmer(run_start: Column, idx: Column) -> Column:
            return _pack_key_position(
                F.xxhash64(_key(sorted_kmers[idx]), idx - run_start), sorted_kmers[idx]
            )

        def is_run_start(idx: Column) -> Column:
            return (idx == 0) | (
                _key(sorted_kmers[idx].bitwiseXOR(F.get(sorted_kmers, idx - 1))) != 0
            )

        return F.transform(
            _evaluate_once(
                F.filter(_index_range(F.size(sorted_kmers)), is_run_start),
                expand_run_starts,
            ),
            rekey_kmer,
        )

    return _evaluate_once(
        F.sort_array(F.transform(kmers, _pack_key_position)), assign_occurrence_keys
    )


def _select_lowest_ranked(keyed_kmers: Column, tuple_size: int, slots: int) -> Column:
    """Return the positions of each slot's lowest-ranked k-mers, concatenated in slot order.

    Each k-mer probes all slots in its own order, and earlier probes rank lower. The first few
    probes per k-mer usually fill every slot, and later probes can't change the result. This
    costs about one hash per k-mer instead of one per (k-mer, slot) pair.
    """
    slot_bits = slots.bit_length() - 1
    hash_bits = 63 - _POSITION_BITS - 2 * slot_bits

    def compute_rank(kmer: Column, probe: Column) -> Column:
        stride = F.shiftrightunsigned(kmer, _POSITION_BITS + slot_bits).bitwiseOR(1)
        slot = (_key(kmer) + probe * stride).bitwiseAND(slots - 1)
        probe_hash = F.shiftrightunsigned(F.xxhash64(_key(kmer), probe), 64 - hash_bits)
        return _pack_key_position(
            F.shiftleft(slot * slots + probe, hash_bits).bitwiseOR(probe_hash), kmer
        )

    def select_positions(sorted_ranks: Column) -> Column:
        def is_among_lowest(rank: Column, idx: Column) -> Column:
            differing_bits = rank.bitwiseXOR(F.get(sorted_ranks, idx - tuple_size))
            return (idx < tuple_size) | (
                F.shiftright(differing_bits, 63 - slot_bits) != 0
            )

        lowest_ranks = F.filter(sorted_ranks, is_among_lowest)
        return F.transform(
            lowest_ranks, lambda rank: rank.bitwiseAND(_POSITION_MASK).cast("int")
        )

    def retry_if_incomplete(positions: Column, n_probes: Column) -> Column:
        ranks = F.transform(
            _index_range(F.least(n_probes, F.lit(slots))),
            lambda probe: F.transform(
                keyed_kmers, lambda kmer: compute_rank(kmer, probe)
            ),
        )
        is_complete = F.size(positions) == slots * F.least(
            F.size(keyed_kmers), F.lit(tuple_size)
        )
        return F.when(is_complete, positions).otherwise(
            _evaluate_once(F.sort_array(F.flatten(ranks)), select_positions)
        )

    initial_probes = F.ceil(
        slots * (tuple_size + _SPARE_CANDIDATES) / F.size(keyed_kmers)
    ).cast("int")
    probe_counts = F.array(initial_probes, 2 * initial_probes, F.lit(slots))
    return F.aggregate(probe_counts, F.array().cast("array<int>"), retry_if_incomplete)
