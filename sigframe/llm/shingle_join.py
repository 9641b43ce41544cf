"""Similarity join of documents on their sets of word shingles, exact, with signature trees.

Documents with equal sets are merged first. Sets are cut into more parts than
two similar ones can differ in shingles, so these have a known number of parts
in common. A set's most frequent parts, one fewer than that number, need not be
looked up: similar sets still meet in a rarer one. This keeps passages that
many documents share from tying them together. Equal parts tie documents into
candidate groups. Within a group a signature tree holds OR-combined bitmaps and
size ranges, and a dual traversal drops every pair of nodes whose largest
possible overlap is too small. What is left is compared exactly. Groups larger than one task should
hold are dealt into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigframe.llm.components import connected_components
from sigframe.llm.joins import join_measured, short_batches, stored
from sigframe.llm.shingles import KeyFilter, filter_bits, set_hash, shingle_sets
from sigframe.llm.word_hashes import mix
from sigframe.session import shared_dir, table_path

# Shingles that one block of a candidate group holds, about 8 MB.
BLOCK_SHINGLES = 1 << 20
_FAN = 8


def part_keys(s: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """Keys of a sorted set, and how many of them any set that links with it has as well.

    Sizes fall into bands so wide that linked sets are in the same or in
    neighbouring bands. A set is cut by hash value into parts, once as in its
    own band and once as in the next; each cut gives one entry. A key is the
    content of a part, and empty parts have theirs too. Every shingle in which
    two sets differ spoils at most one part, and there are more parts than
    linked sets can differ in, so the others are equal.
    """
    if not len(s):
        return []
    share = percent / 100
    band = int(np.log(len(s)) / -np.log(share) + 1e-9) if percent < 100 else 0
    out = []
    for scheme in (band, band + 1) if percent < 100 else (0,):
        differ = int(2 * (1 - share) / (1 + share) * share ** -(scheme + 1)) + 1 if percent < 100 else 0
        parts = differ + differ // 4 + 3
        part = (s >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        content = np.zeros(parts, np.uint64)
        content[part[begin]] = np.add.reduceat(mix(s), begin)
        keys = mix(content + mix(np.arange(parts, dtype=np.uint64) + np.uint64(scheme << 32)))
        out.append((keys, parts - min(differ, len(s) * (100 - percent) // percent)))
    return out


def in_batches(rows: Iterable[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Gather groups of rows, each a tuple of equally long columns of 64-bit numbers, into batches of fair size."""
    waiting, size = [], 0

    def batch():
        columns = [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*waiting, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    for columns in rows:
        waiting.append(columns)
        size += len(columns[0])
        if size >= 1 << 16:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def count_keys(keys: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``(key, n)``: how often each key occurs in a run of about a million; a very frequent one takes one row per run."""
    waiting, size = [], 0

    def counted() -> Iterator[pa.RecordBatch]:
        key, n = np.unique(np.concatenate(waiting), return_counts=True)
        for k in range(0, len(key), 1 << 16):
            columns = [pa.array(x[k : k + (1 << 16)].view(np.int64)) for x in (key, n)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n"])

    for some in keys:
        waiting.append(some)
        size += len(some)
        if size >= 1 << 20:
            yield from counted()
            waiting, size = [], 0
    if waiting:
        yield from counted()


class SignatureTree:
    """Levels of nodes over documents in a given order, from the leaves to the root."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        size = np.array([len(s) for s in sets], np.int64)
        bitmap = np.zeros((len(sets), bits // 64), np.uint64)
        for row, s in zip(bitmap, sets, strict=True):
            place = s & np.uint64(bits - 1)
            np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        # A set has so many shingles more than bits; no bitmap can tell these apart.
        hidden = size - np.bitwise_count(bitmap).sum(1, dtype=np.int64)
        self.levels = [(bitmap, size, size, hidden)]
        while len(self.levels[-1][1]) > 1:
            bitmap, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), _FAN)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmap, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(hidden, at),
                )
            )

    def may_link(self, level: int, other: SignatureTree, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs can hold documents whose Jaccard similarity reaches ``percent``."""
        bitmap, low, high, hidden = self.levels[level]
        bitmap_b, low_b, high_b, hidden_b = other.levels[level]
        keep = np.zeros(len(a), bool)
        step = max(1, (1 << 22) // bitmap.shape[1])
        for k in range(0, len(a), step):
            x, y = a[k : k + step], b[k : k + step]
            common = np.bitwise_count(bitmap[x] & bitmap_b[y]).sum(1, dtype=np.int64)
            overlap = np.minimum(common + np.minimum(hidden[x], hidden_b[y]), np.minimum(high[x], high_b[y]))
            keep[k : k + step] = (100 + percent) * overlap >= percent * (low[x] + low_b[y])
        return keep


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach a Jaccard similarity of ``percent`` / 100, in whole numbers."""
    if percent * max(len(a), len(b)) > 100 * min(len(a), len(b)):
        return False
    overlap = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * overlap >= percent * (len(a) + len(b) - overlap)


def _children(nodes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Children of each node, and which entry of ``nodes`` each belongs to."""
    child = nodes[:, None] * _FAN + np.arange(_FAN)
    parent, place = np.nonzero(child < count)
    return child[parent, place], parent


def link_sets(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links between sets that connect all that similar pairs connect.

    Pairs are between ``left`` and ``right``, or within ``left`` if ``right``
    is None; the second index counts on from the length of ``left``. A pair
    already connected by other links is not compared.
    """
    sets = left + (right or [])
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []

    def try_pair(i: int, j: int) -> None:
        a, b = root(i), root(j)
        if a != b and linked(sets[i], sets[j], percent):
            parent[max(a, b)] = min(a, b)
            links.append((i, j))

    mean = sum(map(len, sets)) // len(sets)
    bits = 1 << min(max(10, (2 * mean).bit_length()), 16)
    tree = SignatureTree(left, bits)
    other = tree if right is None else SignatureTree(right, bits)
    shift = 0 if right is None else len(left)
    if right is None:
        for i in range(len(left) - 1):  # neighbours in the order of the leaves are the likeliest links
            try_pair(i, i + 1)
    while len(tree.levels) != len(other.levels):  # a lone root stands for itself on each level above
        low = min(tree, other, key=lambda t: len(t.levels))
        low.levels.append(low.levels[-1])
    work = [(len(tree.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while work:
        level, a, b = work.pop()
        keep = tree.may_link(level, other, a, b, percent)
        a, b = a[keep], b[keep]
        if not level:
            roots = np.array([root(x) for x in range(len(sets))])
            apart = roots[a] != roots[b + shift]
            for i, j in zip(a[apart].tolist(), (b[apart] + shift).tolist(), strict=True):
                try_pair(i, j)
            continue
        for k in range(0, len(a), 256):
            x, of = _children(a[k : k + 256], len(tree.levels[level - 1][1]))
            y, pair = _children(b[k : k + 256][of], len(other.levels[level - 1][1]))
            x = x[pair]
            once = x < y if right is None and level == 1 else x <= y if right is None else np.ones(len(x), bool)
            if once.any():
                work.append((level - 1, x[once], y[once]))
    return links


def shingle_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Connected components of documents with similar shingle sets: ``(key, n_shingles, component_id)``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a
    set holds the distinct runs of ``words`` words, or the whole text if it is
    shorter. Two documents link if ``100 * |A and B| >= percent * |A or B|``.
    ``component_id`` is the smallest key that links lead to. Documents without
    words link with nothing. One row per input row; repeated keys share their
    component.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    with short_batches(docs.sparkSession):
        return _components(docs, words, percent).withColumnRenamed("id", key)


def _components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``shingle_components`` for the columns ``id`` and ``text``; what is left to do on return needs no Python."""

    @F.arrow_udf("n_shingles long, set long")
    def summary(texts: pa.Array) -> pa.Array:
        rows = [(len(s), set_hash(s)) for s in shingle_sets(texts, words)]
        n, h = np.array(rows, np.int64).reshape(-1, 2).T
        return pa.StructArray.from_arrays([pa.array(n), pa.array(h)], ["n_shingles", "set"])

    described = docs.select("id", summary("text").alias("s")).select("id", "s.*").checkpoint()
    sets = described.where("n_shingles > 0").groupBy("set").agg(F.min("id").alias("first"), F.max("n_shingles").alias("n"))
    sets = sets.checkpoint()

    # Equal sets are looked up once, by the document with the smallest key.
    foremost = KeyFilter(sets, "first")

    def first_sets(batches):
        for batch in batches:
            ids = np.asarray(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False), np.int64)
            yield from shingle_sets(batch.filter(pa.array(foremost.holds(ids))).column(1), words)

    def all_keys(batches):
        yield from count_keys(keys for s in first_sets(batches) for keys, _ in part_keys(s, percent))

    # Parts that sets with different content have in common, then the sets that have them.
    # Most keys occur once: adding up before the shuffle again would only fill memory.
    counts = docs.mapInArrow(all_keys, "key long, n long").repartition("key")
    shared = counts.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    shared = stored(shared)
    wanted = KeyFilter(shared, "key", filter_bits(shared.count()))

    def enough_shared(sets):
        for s in sets:
            for cut, (keys, common) in enumerate(part_keys(s, percent)):
                keys = keys[wanted.holds(keys)]
                if len(keys) >= common:
                    yield keys, *(np.full(len(keys), x, np.int64) for x in (set_hash(s), cut, common))

    def shared_keys(batches):
        yield from in_batches(enough_shared(first_sets(batches)), ["key", "set", "cut", "common"])

    found = docs.mapInArrow(shared_keys, "key long, set long, cut long, common long").join(shared, "key")
    frequent_first = Window.partitionBy("set", "cut").orderBy(F.desc("n"), "key")
    found = found.withColumn("place", F.row_number().over(frequent_first)).where("place >= common")
    found = stored(found.select("key", "set"))
    low = found.groupBy("key").agg(F.min("set").alias("low"))
    ties = found.join(low, "key").select(F.col("set").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
    groups = connected_components(ties).toDF("set", "group")

    members = groups.join(sets, "set").select("set", "group", "first", "n")
    members = stored(members)
    chosen = KeyFilter(members, "first")
    schema = pa.schema([("first", pa.int64()), ("set", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def contents(batches):
        for batch in batches:
            ids = np.asarray(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False), np.int64)
            keep = chosen.holds(ids)
            batch, ids = batch.filter(pa.array(keep)), ids[keep]
            found = list(shingle_sets(batch.column(1), words))
            for k in range(0, len(found), 256):
                part = found[k : k + 256]
                names = pa.array([set_hash(s) for s in part], pa.int64())
                lists = pa.array([s.view(np.int64) for s in part], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(ids[k : k + 256]), names, lists], schema=schema)

    blocks = members.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(blocks, "group").withColumn("own", F.pmod("set", "blocks"))
    full = docs.mapInArrow(contents, "first long, set long, shingles array<long>")
    full = join_measured(full, members, ["first", "set"], "inner")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = full.select("set", "group", "shingles", "own", other).select(
        "set", "group", "shingles", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")
    )

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        content = [np.asarray(s, np.int64).view(np.uint64) for s in pair.shingles]
        order = sorted(range(len(content)), key=lambda i: (int(content[i][0]), len(content[i])))
        own, x, y = (pair[c].to_numpy() for c in ("own", "x", "y"))
        left = [i for i in order if own[i] == x[i]]
        right = None if (x == y).all() else [i for i in order if own[i] != x[i]]
        names = pair["set"].to_numpy()[left + (right or [])]
        if not left or right == []:
            return pd.DataFrame({"a": names[:0], "b": names[:0]})
        links = link_sets([content[i] for i in left], None if right is None else [content[i] for i in right], percent)
        links = np.array(links, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": names[links[:, 0]], "b": names[links[:, 1]]})

    links = dealt.groupBy("group", "x", "y").applyInPandas(compare, "a long, b long")
    parts = connected_components(links).toDF("set", "part")
    placed = sets.join(parts, "set", "left").select("set", "first", F.coalesce("part", "set").alias("part"))
    smallest = placed.groupBy("part").agg(F.min("first").alias("component_id"))
    placed = placed.join(smallest, "part").select("set", "component_id")
    found = described.join(placed, "set", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return found.select("id", "n_shingles", F.coalesce(own, "id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return shingle_components(docs, words=4, percent=85)
