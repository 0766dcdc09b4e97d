"""Join helpers that minimize shuffling of wide rows, such as full documents, and handle key skew."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOT_BITS = 20
_BITS_PER_KEY = 3


class BloomFilter:
    """A Bloom filter on the keys of ``build_side``, stored as a table of at most 2^20 64-bit words.

    The bounded table is broadcast so that unmatched rows can skip the shuffle of an exact join.
    Beyond a few tens of millions of keys the filter saturates and most rows pass, which affects
    performance but not correctness. Null is treated as a regular key.
    """

    def __init__(self, rows: DataFrame, build_side: DataFrame, key: str) -> None:
        slot, mask = _get_slot_and_mask(F.col(key).try_cast(rows.schema[key].dataType))
        bitset = build_side.groupBy(slot.alias("slot")).agg(
            F.bit_or(mask).alias("bits")
        )
        slot, mask = _get_slot_and_mask(F.col(key))
        self._rows = rows
        self._words = F.broadcast(bitset)
        self._passes = (bitset.slot == slot) & (bitset.bits.bitwiseAND(mask) == mask)

    def passed(self) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._rows.join(self._words, self._passes, "left_semi")

    def rejected(self) -> DataFrame:
        """Return the rows that fail the filter and are guaranteed to have no matching key."""
        return self._rows.join(self._words, self._passes, "left_anti")


def bloom_filter_join(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, prefiltering ``rows`` so that only likely matches are shuffled.

    ``build_side`` grows with the corpus, so only its Bloom filter is ever broadcast.
    """
    return (
        BloomFilter(rows, build_side, key).passed().join(build_side.hint("merge"), key)
    )


def skew_join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Wrapping the key in a no-op expression hides the aggregate's partitioning and forces a shuffle.
    """
    return rows.join(aggregated.withColumn(key, F.greatest(key, key)), key, how)


def _get_slot_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the index of the key's 64-bit word and the bitmask it sets in that word."""
    key_hash = F.xxhash64(key)
    bit_offsets = (
        F.shiftright(key_hash, _SLOT_BITS + 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return key_hash.bitwiseAND((1 << _SLOT_BITS) - 1), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
