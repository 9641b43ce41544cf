"""Benchmark items inside documents, up to a few edits, by the q-gram lemma.

Texts are compared as lower-case letters and digits with one space between
words. A pattern of ``m`` characters that occurs with at most ``e`` edits
shares at least ``m + 1 - q - q * e`` of its character q-grams with the
document, all in a band of ``e + 1`` neighbouring diagonals. Shared q-grams
are counted in overlapping bands of twice that width, and only bands that
reach the count are verified, by an alignment within the band.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.word_hashes import SLICE_BYTES, mix, text_slices
from sigframe.session import table_path

Q = 10
# Edits allowed per character of a pattern.
EDITS = 0.08
# Long items are searched in overlapping parts, so that a part of an item is found too.
PART = 160
# Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20

# Shared q-grams held at once; a stretch of text with more is searched in halves.
MATCHES = 1 << 22

_TABLE_BITS = 22


def _fold_table() -> np.ndarray:
    """Letters in lower case, digits and bytes of non-ASCII characters as they are; all else is a space."""
    table = np.full(256, 32, np.uint8)
    table[48:58] = np.arange(48, 58)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_FOLD = _fold_table()


def folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fold UTF-8 rows to single-spaced lower case; returns the bytes and the rows' offsets in them."""
    data = _FOLD[data]
    space = data == 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    places = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], places[offsets]


def q_grams(data: np.ndarray) -> np.ndarray:
    """Hash of the Q bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    wide = data.astype(np.uint64)
    pair = wide[:-1] << np.uint64(8) | wide[1:]
    four = pair[:-2] << np.uint64(16) | pair[2:]
    eight = four[:-4] << np.uint64(32) | four[4:]
    return mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + pair[8 : 8 + n])


class Patterns(NamedTuple):
    """Parts of benchmark items and an index of their q-grams."""

    item: np.ndarray
    text: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    flags: np.ndarray
    grams: np.ndarray
    pattern: np.ndarray
    place: np.ndarray


def compile_patterns(items: list[tuple[int, str]]) -> Patterns:
    """Index the items; those with fewer than Q characters after folding cannot be told from chance and are left out."""
    item, text = [], []
    for key, value in items:
        data = np.frombuffer(value.encode(), np.uint8)
        line, _ = folded(data, np.array([0, len(data)]))
        line = np.frombuffer(line.tobytes().strip(), np.uint8)
        if len(line) < Q:
            continue
        starts = [0] if len(line) <= PART else [*range(0, len(line) - PART, PART // 2), len(line) - PART]
        for a in starts:
            item.append(key)
            text.append(line[a : a + PART])
    size = np.array([len(t) for t in text], np.int64)
    edits = np.minimum((EDITS * size).astype(np.int64), (size - Q) // Q)
    grams = [q_grams(t) for t in text]
    all_grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
    pattern = np.repeat(np.arange(len(text)), [len(g) for g in grams]) if grams else np.zeros(0, np.int64)
    place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64)
    order = np.argsort(all_grams, kind="stable")
    flags = np.zeros(1 << _TABLE_BITS, bool)
    flags[all_grams >> np.uint64(64 - _TABLE_BITS)] = True
    return Patterns(
        np.array(item, np.int64), text, edits, size + 1 - Q - Q * edits, flags, all_grams[order], pattern[order], place[order]
    )


def edit_distance_in(pattern: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``pattern`` into a part of ``text``, and that part's end; None beyond ``most``.

    ``text`` is the band's stretch of the document, a few edits longer than the pattern.
    """
    width = len(text) + 1
    step = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, c in enumerate(pattern, 1):
        new = np.empty(width, np.int64)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (text != c), row[1:] + 1)
        row = np.minimum.accumulate(new - step) + step
        if row.min() > most:
            return None
    end = int(row.argmin())
    return (int(row[end]), end) if row[end] <= most else None


def find_leaks(data: np.ndarray, offsets: np.ndarray, patterns: Patterns) -> list[tuple[int, int, int]]:
    """Items in folded rows: row, item, and the edits within the first part of the item that was found."""
    grams = q_grams(data)
    at = np.flatnonzero(patterns.flags[grams >> np.uint64(64 - _TABLE_BITS)])
    low = np.searchsorted(patterns.grams, grams[at], "left")
    count = np.searchsorted(patterns.grams, grams[at], "right") - low
    if count.sum() > MATCHES and len(data) > 8 * PART:
        # The halves overlap by more than a pattern with its edits.
        middle, best = len(data) // 2, {}
        for a, b in ((0, middle + PART), (middle - PART, len(data))):
            for row, item, edits in find_leaks(data[a:b], np.clip(offsets, a, b) - a, patterns):
                best[row, item] = min(edits, best.get((row, item), edits))
        return [(row, item, edits) for (row, item), edits in best.items()]
    hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    at = np.repeat(at, count)
    pattern = patterns.pattern[hit]
    row = np.searchsorted(offsets, at, "right") - 1
    diagonal = at - patterns.place[hit] + PART
    found = {}
    # Bands of width 2 (e + 1) that start every e + 1 diagonals: each shift of e lies whole in one.
    band = diagonal // (patterns.edits[pattern] + 1)
    width = int(diagonal.max(initial=0)) + 2
    for shift in (0, 1):
        key = (row * len(patterns.text) + pattern) * width + (band + shift) // 2
        order = np.argsort(key, kind="stable")
        begin = np.flatnonzero(np.append(True, np.diff(key[order]) > 0)) if len(key) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(begin, len(key)))
        for b in begin[sizes >= patterns.least[pattern[order[begin]]]]:
            first = order[b]
            p, r, e = int(pattern[first]), int(row[first]), int(patterns.edits[pattern[first]])
            if (r, int(patterns.item[p])) in found:
                continue
            start = ((int(band[first]) + shift) // 2 * 2 - shift) * (e + 1) - PART
            stretch = data[max(start - e, offsets[r]) : min(start + 3 * e + 2 + len(patterns.text[p]), offsets[r + 1])]
            match = edit_distance_in(patterns.text[p], stretch, e)
            if match:
                found[r, int(patterns.item[p])] = match[0]
    return [(r, item, edits) for (r, item), edits in found.items()]


def leaked_items(text: Column, items: list[tuple[int, str]]) -> Column:
    """Array of structs ``item_id``, ``edits``: the items that each whole text holds."""
    patterns = compile_patterns(items)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

    @F.arrow_udf("array<struct<item_id:long,edits:int>>")
    def leaks(texts: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(texts))]
        for at, data, offsets in text_slices(texts, SLICE_BYTES):
            for row, item, edits in find_leaks(*folded(data, offsets), patterns):
                out[at + row].append({"item_id": item, "edits": edits})
        return pa.array([sorted(x, key=lambda y: y["item_id"]) for x in out], kind)

    return leaks(text)


def item_blocks(benchmark: DataFrame, key: str, text: str):
    """The benchmark in blocks of about ``BLOCK_BYTES``, one at a time; null items and keys are left out."""
    block, size = [], 0
    for k, value in benchmark.select(key, text).where(F.col(key).isNotNull() & F.col(text).isNotNull()).toLocalIterator():
        block.append((k, value))
        size += len(value.encode())
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", name: str = "leaks"
) -> DataFrame:
    """Add ``name``: the benchmark items each document holds, whole or (if long) a part of ``PART`` characters.

    ``edits`` counts those within the part found, not in the rest of the item.
    The array is empty for clean, null and empty texts. Items equal to each
    other are each reported. All rows and columns stay; a column already
    called ``name`` is replaced. A benchmark beyond ``BLOCK_BYTES`` is searched
    in blocks.
    """
    found = [leaked_items(F.col(text), block) for block in item_blocks(benchmark, item_key, item_text)]
    none = F.array().cast("array<struct<item_id:long,edits:int>>")
    return docs.withColumn(name, F.array_distinct(F.concat(*found)) if found else none)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item, with the edits between them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    # A plain explode would first filter on the array, which searches every text twice.
    found = marked.select("doc_id", F.explode_outer("leaks").alias("leak"))
    return found.where("leak is not null").select("doc_id", "leak.*")
