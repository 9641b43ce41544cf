"""Word frequencies of a corpus in a table of fixed size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigframe.llm.word_hashes import hash_words, text_slices

TABLE = 1 << 16


def word_places(hashes: np.ndarray) -> np.ndarray:
    """Place of each word in the table; rare words may share one."""
    return (hashes & np.uint64(TABLE - 1)).astype(np.int64)


def count_words(texts: DataFrame, lower: bool = True) -> np.ndarray:
    """How often the words of each table place occur in all texts of the one-column frame."""

    def count(batches):
        total = np.zeros(TABLE, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                total += np.bincount(word_places(hash_words(data, offsets, lower).hashes), minlength=TABLE)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "n"])

    out = np.zeros(TABLE)
    for place, n in texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        out[place] = n
    return out
