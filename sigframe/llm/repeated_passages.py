"""Removal of passages that an earlier document already has, with an FM-index per shard.

Every window of ``length`` consecutive words is tied to one four-word run in
it, its anchor, not one of common words only if there is another, picked the same way wherever the window occurs. Stretches of
windows with one anchor that also occurs in another document are gathered by
anchor, equal ones as one. Each shard of anchors indexes its stretches and
searches all their windows backwards in the index; an interval of the index
that reaches an earlier document marks the window as repeated. Windows of
anchors with too many words for one shard are compared by the hash of all their
words instead, so no shard grows with how often a phrase occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.fm_index import FMIndex, smallest_in
from sigframe.llm.joins import stored
from sigframe.llm.shingles import KeyFilter
from sigframe.llm.word_counts import count_words, word_places
from sigframe.llm.word_hashes import hash_runs, hash_words, text_slices
from sigframe.session import shared_dir, table_path

ANCHOR_WORDS = 4
# Words per shard, on average, and per index; a larger shard gets several indexes.
SHARD_WORDS = 1 << 19
INDEX_WORDS = 1 << 21
# An anchor with more than this part of a shard's words is heavy.
HEAVY_PART = 4
# Share of all words from which on a word is common.
COMMON = 1e-4
# Stands for all windows of a text.
WHOLE = -1


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, common: np.ndarray):
    """Stretches of windows with one anchor: word hashes, anchors, row, first word in the row, position and windows."""
    words = hash_words(data, offsets)
    none = np.zeros(0, np.int64)
    if len(words.hashes) < length:
        return words, none.view(np.uint64), none, none, none, none
    runs = hash_runs(words.hashes, ANCHOR_WORDS)
    late = _window_minima(common[word_places(words.hashes)].astype(np.int8), ANCHOR_WORDS)
    anchor = _window_minima(runs >> np.uint64(1) | late.astype(np.uint64) << np.uint64(63), length - ANCHOR_WORDS + 1)
    row = np.searchsorted(words.first, np.arange(len(anchor)), "right") - 1
    whole = np.arange(len(anchor)) + length <= words.first[row + 1]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new & whole)
    # A row's last windows run over its end; they follow the whole ones.
    change = np.flatnonzero(np.append(new | ~whole, True))
    end = change[np.searchsorted(change, begin, "right")]
    return words, anchor[begin], row[begin], begin - words.first[row[begin]], begin, end - begin


def earlier_windows(tokens: list[np.ndarray], owner: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch the windows that also occur in a stretch of an owner with a smaller number."""
    sizes = np.array([len(t) for t in tokens])
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    names, numbers = np.unique(np.concatenate(tokens), return_inverse=True)
    text = np.zeros(first[-1], np.int64)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    text[inside] = numbers + 1
    of = np.repeat(np.arange(len(tokens)), sizes + 1)
    place = np.arange(len(text)) - first[of]
    starts = np.flatnonzero(place <= sizes[of] - length)
    earliest = owner[of[starts]].copy()
    cuts = [0]
    while cuts[-1] < len(tokens):  # whole stretches for each index
        cuts.append(max(int(np.searchsorted(first, first[cuts[-1]] + INDEX_WORDS, "right")) - 1, cuts[-1] + 1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = text[first[a] : first[b]]
        index = FMIndex(part)
        known = np.where(text < len(index.begin) - 1, text, 0)
        # With one index for all, a window found once is only itself.
        found, low, high = index.find_windows(known, starts, length, least=2 if len(cuts) == 2 else 1)
        owners = owner[of[first[a] + index.order]]
        earliest[found] = np.minimum(earliest[found], smallest_in(owners, low, high))
    repeated = starts[earliest < owner[of[starts]]]
    return np.split(place[repeated], np.searchsorted(of[repeated], np.arange(1, len(tokens))))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 13) -> DataFrame:
    """Cut out what earlier documents have: ``(key, n_words, n_removed, kept_text)``, one row per input row.

    Words are runs of bytes between ASCII white space. A word goes if some
    window of ``length`` words over it has the same words as a window of a
    document with a smaller key; windows are judged on the input. Kept words
    are joined by one space. Null and empty texts have no words; a document
    with a null key loses nothing and takes nothing from others.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    keyed = docs.where("id is not null")
    counts = count_words(keyed.select("text"), lower=False)
    common = counts > COMMON * counts.sum()
    # All words of a copy go; only the first of equal texts is searched.
    texts = keyed.select("id", "row", F.xxhash64("text").alias("content"), F.length("text").alias("size"))
    first = texts.groupBy("content", "size").agg(F.min("id").alias("first")).checkpoint()
    texts = texts.join(first, ["content", "size"])
    searched = KeyFilter(texts.where("id = first"), "row")
    copies = texts.where("id > first").select("row", F.array(F.lit(WHOLE)).alias("starts"))

    def anchors(batches):
        for batch in batches:
            batch = batch.filter(pa.array(searched.holds(batch.column(1).to_numpy())))
            ids = batch.column(0).to_numpy()
            for at, data, offsets in text_slices(batch.column(2)):
                _, anchor, row, _, _, windows = stretches(data, offsets, length, common)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(ids[at + row]), pa.array(windows + length - 1)], names=["anchor", "id", "words"]
                )

    seen = keyed.select(F.col("id").cast("long").alias("id"), "row", "text").mapInArrow(anchors, "anchor long, id long, words long")
    shared = seen.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.sum("words").alias("words"))
    shared = shared.where("low < high").select("anchor", "words").checkpoint()
    wanted = KeyFilter(shared, "anchor")
    is_heavy = F.col("words") > SHARD_WORDS // HEAVY_PART
    n_heavy, light_words = shared.agg(F.count_if(is_heavy), F.sum(F.when(~is_heavy, F.col("words")))).first()
    # An anchor that the filter holds by chance is treated as heavy everywhere, with the same result.
    heavy = KeyFilter(shared.where(is_heavy), "anchor") if n_heavy else None

    def gather(batches):
        for batch in batches:
            batch = batch.filter(pa.array(searched.holds(batch.column(1).to_numpy())))
            ids, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, data, offsets in text_slices(batch.column(2)):
                words, anchor, row, place, begin, windows = stretches(data, offsets, length, common)
                keep = wanted.holds(anchor)
                if heavy:
                    keep &= ~heavy.holds(anchor)
                anchor, row, place, begin, windows = (x[keep] for x in (anchor, row, place, begin, windows))
                size = windows + length - 1 if len(windows) else windows
                ends = np.concatenate([[0], np.cumsum(size)])
                # Half a hash tells words apart well enough where 13 in a row must agree.
                flat = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
                tokens = (words.hashes[flat] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(ids[at + row]), pa.array(rows[at + row]), pa.array(place.astype(np.int32)), lists],
                    names=["anchor", "id", "row", "place", "tokens"],
                )

    schema = "anchor long, id long, row long, place int, tokens array<int>"
    found = keyed.select(F.col("id").cast("long").alias("id"), "row", "text").mapInArrow(gather, schema)
    # Read twice, not stored: the words of all stretches take more room than finding them takes time.
    found = found.withColumn("stretch", F.xxhash64("anchor", "tokens"))
    places = found.select("stretch", "id", "row", "place", (F.size("tokens") - (length - 1)).alias("windows"))
    distinct = found.groupBy("stretch").agg(F.min("id").alias("owner"), F.first("anchor").alias("anchor"), F.first("tokens").alias("tokens"))
    shards = (light_words or 0) // SHARD_WORDS + 1

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        tokens = [np.asarray(t) for t in shard.column("tokens").to_numpy()]
        repeated = earlier_windows(tokens, shard.column("owner").to_numpy(), length)
        return pa.table(
            {"stretch": shard.column("stretch"), "owner": shard.column("owner"), "repeated": pa.array([r.astype(np.int32) for r in repeated], pa.list_(pa.int32()))}
        )

    judged = distinct.withColumn("shard", F.pmod("anchor", F.lit(shards))).groupBy("shard").applyInArrow(
        search, "stretch long, owner long, repeated array<int>"
    )
    def single_windows(batches):
        for batch in batches:
            batch = batch.filter(pa.array(searched.holds(batch.column(1).to_numpy())))
            ids, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, data, offsets in text_slices(batch.column(2)):
                words, anchor, row, place, begin, windows = stretches(data, offsets, length, common)
                keep = heavy.holds(anchor)
                anchor, row, place, begin, windows = (x[keep] for x in (anchor, row, place, begin, windows))
                step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                of = np.repeat(np.arange(len(windows)), windows)
                window = hash_runs(words.hashes, length)[begin[of] + step]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[of].view(np.int64)),
                        pa.array(window.view(np.int64)),
                        pa.array(ids[at + row[of]]),
                        pa.array(rows[at + row[of]]),
                        pa.array((place[of] + step).astype(np.int32)),
                    ],
                    names=["anchor", "window", "id", "row", "place"],
                )

    def repeated_heavy() -> DataFrame:
        """Starts of the windows of heavy anchors that an earlier document has."""
        if not heavy:
            return copies.limit(0)
        schema = "anchor long, window long, id long, row long, place int"
        single = keyed.select(F.col("id").cast("long").alias("id"), "row", "text").mapInArrow(single_windows, schema)
        owners = single.groupBy("anchor", "window").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
        # Stored, so that the join can split a window that very many documents have.
        owners = stored(owners.where("owner < last").select("anchor", "window", "owner"))
        return single.join(owners, ["anchor", "window"]).where("id > owner").select("row", F.array("place").alias("starts"))

    every = F.sequence(F.lit(0), F.col("windows") - 1)
    windows = F.when(F.col("id") > F.col("owner"), every).otherwise(F.col("repeated"))
    cuts = (
        places.join(judged, "stretch")
        .select("row", F.transform(windows, lambda w: w + F.col("place")).alias("starts"))
        .where(F.size("starts") > 0)
        .union(copies)
        .union(repeated_heavy())
        .groupBy("row")
        .agg(F.array_sort(F.flatten(F.collect_set("starts"))).alias("starts"))
    )

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for t, s in zip(texts, starts, strict=True):
            words = (t.as_py() or "").encode().split()
            removed = 0
            if s.is_valid and s.values[0].as_py() == WHOLE:
                removed = len(words) if len(words) >= length else 0
                kept = b" ".join(words[removed:])
            elif s.is_valid:
                step = np.zeros(len(words) + 1, np.int64)
                at = np.unique(s.values.to_numpy())
                np.add.at(step, at, 1)
                np.add.at(step, at + length, -1)
                keep = np.cumsum(step[:-1]) == 0
                removed = len(words) - int(keep.sum())
                kept = b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k])
            else:
                kept = b" ".join(words)
            out.append({"n_words": len(words), "n_removed": removed, "kept_text": kept.decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))

    return docs.join(cuts, "row", "left").select(F.col("id").alias(key), cut("text", "starts").alias("c")).select(key, "c.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many an earlier document already has, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
