"""Sets of word shingles per document, and filters for passes that need only some of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigframe.llm.word_hashes import hash_runs, hash_words, mix, text_slices

# Bits of a key filter: 8 MB unless the caller has counted more keys than these can tell apart, and 64 MB at most.
FILTER_BITS = 1 << 26
MOST_FILTER_BITS = 1 << 29


def filter_bits(keys: int) -> int:
    """Bits of a filter for so many keys: at least four a key, within the bounds."""
    return min(max(1 << (4 * keys - 1).bit_length(), FILTER_BITS), MOST_FILTER_BITS)


class KeyFilter:
    """A fixed-size set of 64-bit keys: holds every key it was made from, and a few others by chance.

    It only saves work: callers join with the exact keys afterwards. With more
    keys than bits it lets most rows pass, which costs time but no result.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = FILTER_BITS):
        self.bits = bits
        place = F.pmod(column, F.lit(bits)) + 1  # the functions number places from 1
        rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")
        )
        self.bitmap = np.zeros(max(bits // 8, 4096), np.uint8)
        for bucket, bitmap in rows.toLocalIterator():
            at = (bucket - 1) * 4096
            self.bitmap[at : at + len(bitmap)] = np.frombuffer(bitmap, np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys.view(np.uint64) & np.uint64(self.bits - 1)
        return (self.bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def split_by_keys(rows: DataFrame, key: str, wanted: DataFrame, others: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(sure, rest)``: rows whose key only ``wanted`` has, and those for which a join has to tell.

    Each key of ``rows``, a 64-bit number, is in ``wanted``, in ``others`` or in
    both. Filters of both tables go to the rows, so wide rows stay where they
    are; ``rest`` has those with a key in both tables and a few by chance. Rows
    in neither result have no key of ``wanted``.
    """
    of_wanted, of_others = (KeyFilter(t, key, filter_bits(t.count())) for t in (wanted, others))

    @F.arrow_udf("boolean")
    def sure(keys: pa.Array) -> pa.Array:
        return pa.array(~of_others.holds(keys.to_numpy(zero_copy_only=False)))

    @F.arrow_udf("boolean")
    def unsure(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        return pa.array(of_others.holds(keys) & of_wanted.holds(keys))

    return rows.where(sure(key)), rows.where(unsure(key))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z.

    A text with fewer than ``words`` words has its whole sequence as its one
    shingle; one without words, or null, has none.
    """
    for _, data, offsets in text_slices(texts):
        found = hash_words(data, offsets, lower=True)
        runs = hash_runs(found.hashes, words)
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                yield hash_runs(found.hashes[a:b], int(b - a)) + np.uint64(b - a)
            else:
                yield runs[:0]


def set_hash(values: np.ndarray) -> int:
    """One signed 64-bit hash for a set of hashes."""
    return int(mix(mix(values).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(values))).view(np.int64)[0])
