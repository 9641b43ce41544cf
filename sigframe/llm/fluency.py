"""Fluency of documents as masked pseudo-likelihood under a small bidirectional network.

The network sees the two words on either side of a masked word and predicts
the word itself, by hierarchical softmax: all words of the corpus are ranked
by frequency, and the network decides first how far down the ranking the word
is and then halves that band until one place is left. The corpus counts are
the prior of every decision, so the network only has to learn what the context
changes. Words beyond the ranking share places by hash; their own counts, from
a table of all words that grows with the corpus, tell them apart there.

A document's score sums the log-probabilities of all its words, each predicted
with only that word hidden. Counts come from every document, and the network
is trained on a share of masked words of every document: each partition trains
on its own rows, and Spark averages the parameters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.joins import short_batches, stored
from sigframe.llm.shingle_join import count_keys
from sigframe.llm.word_hashes import hash_words, mix, text_slices
from sigframe.session import table_path

# Band k holds 2**k places of the ranking; the last band is for the words beyond it.
BANDS = 17
RANKED = (1 << (BANDS - 1)) - 1
PLACES = (1 << BANDS) - 1
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
# Rows of parameters for words seen and for decisions: the first half one each, the second half shared by hash.
SEEN_ROWS = 1024
NODE_ROWS = 2048
MASKED = 0.15
ROUNDS = 2
_BATCH = 512
_BLOCK = 1 << 12
_CHUNK = 4096


def _rows(n: int, rows: int) -> np.ndarray:
    """Parameter row of each of ``n`` numbers."""
    own, number = rows // 2, np.arange(n)
    return np.where(number < own, number, own + (mix(number.astype(np.uint64)) % np.uint64(own)).astype(np.int64))


_SEEN = np.append(_rows(PLACES, SEEN_ROWS), SEEN_ROWS)  # the last is the text's edge
_NODE = _rows(1 << BANDS, NODE_ROWS)


class Vocabulary(NamedTuple):
    """Ranked words as sorted hashes with their ranks, how often each place occurs, and the prior log-odds."""

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    bands: np.ndarray
    odds: np.ndarray

    def places(self, words: np.ndarray) -> np.ndarray:
        out = RANKED + (words & np.uint64(RANKED)).astype(np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
            out = np.where(self.hashes[at] == words, self.ranks[at], out)
        return out


class Network(NamedTuple):
    """Vectors of the words seen by offset, of the bands, and of the decisions within bands."""

    seen: np.ndarray
    bands: np.ndarray
    nodes: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self])


SHAPES = ((len(OFFSETS), SEEN_ROWS + 1, HIDDEN), (HIDDEN, BANDS), (NODE_ROWS, HIDDEN))
SIZE = sum(int(np.prod(s)) for s in SHAPES)


def _network(values: np.ndarray) -> Network:
    cuts = np.cumsum([np.prod(s) for s in SHAPES])[:-1]
    return Network(*(x.reshape(s).astype(np.float32) for x, s in zip(np.split(values, cuts), SHAPES, strict=True)))


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: every word of the one-column frame by its hash, A-Z taken as a-z, and how often it occurs."""

    def count(batches):
        return count_keys(
            hash_words(data, offsets, lower=True).hashes for batch in batches for _, data, offsets in text_slices(batch.column(0))
        )

    return texts.mapInArrow(count, "key long, n long").groupBy(F.col("key").alias("word")).agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The ranking and the least count of words in it.

    It takes words from the top, all of about one frequency or none, as long
    as there is room for ``RANKED``. So at most that many words and as many
    sums for the places beyond are collected, whatever the corpus.
    """
    step = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("step"))
    least, room = (1 << 63) - 1, RANKED
    for row in steps.collect():  # some hundred rows
        room -= row.words
        if room < 0:
            break
        least = row.least
    top = counts.where(F.col("n") >= least).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.lexsort((words, -n))
    place = np.zeros(PLACES)
    place[: len(n)] = n[order]
    beyond = counts.where(F.col("n") < least).groupBy(F.col("word").bitwiseAND(RANKED).alias("place")).agg(F.sum("n").alias("n")).toArrow()
    place[RANKED + beyond["place"].to_numpy()] = beyond["n"].to_numpy()
    ranks = np.empty(len(n), np.int64)
    ranks[order] = np.arange(len(n))
    by_hash = np.argsort(words)
    bands, odds = np.zeros(BANDS), np.zeros(1 << BANDS)
    for k in range(BANDS):
        band = place[(1 << k) - 1 : (2 << k) - 1] + 1e-3
        bands[k] = band.sum()
        for level in range(k):
            halves = band.reshape(1 << level, 2, -1).sum(2)
            odds[(1 << k) + (1 << level) + np.arange(1 << level)] = np.log(halves[:, 1] / halves[:, 0])
    logs = np.log(bands / bands.sum())
    return Vocabulary(words[by_hash], ranks[by_hash], place, logs.astype(np.float32), odds.astype(np.float32)), least


def contexts(places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Parameter rows of the words around each word; beyond the row's ends that of the edge."""
    n = len(places)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at, seen = np.arange(n), _SEEN[places]
    out = np.full((n, len(OFFSETS)), SEEN_ROWS)
    for k, offset in enumerate(OFFSETS):
        other = at + offset
        inside = (other >= first[row]) & (other < first[row + 1])
        out[inside, k] = seen[other[inside]]
    return out


def _decisions(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Band of each place, and for all halvings down to it: which place, node, and whether the upper half is right."""
    number = places + 1
    band = np.frexp(number.astype(np.float64))[1].astype(np.int64) - 1
    of = np.repeat(np.arange(len(places)), band)
    level = np.arange(len(of)) - np.repeat(np.cumsum(band) - band, band)
    below = band[of] - level
    node = (1 << band[of]) + (number[of] >> below)  # the leading one of the number is the root's
    return band, of, node, (number[of] >> (below - 1)) & 1


def _hidden(net: Network, around: np.ndarray) -> np.ndarray:
    hidden = net.seen[0].take(around[:, 0], 0)
    for k in range(1, len(OFFSETS)):
        hidden += net.seen[k].take(around[:, k], 0)
    return np.tanh(hidden, out=hidden)


def _band_logs(net: Network, words: Vocabulary, hidden: np.ndarray) -> np.ndarray:
    logits = hidden @ net.bands + words.bands
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def word_logs(net: Network, words: Vocabulary, around: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log-probability of each place given the words around it."""
    hidden = _hidden(net, around)
    band, of, node, upper = _decisions(places)
    logit = np.einsum("ij,ij->i", hidden.take(of, 0), net.nodes.take(_NODE.take(node), 0)) + words.odds[node]
    logs = np.minimum(np.where(upper, logit, -logit), 0) - np.log(1 + np.exp(-np.abs(logit)))
    return _band_logs(net, words, hidden)[np.arange(len(places)), band] + np.bincount(of, logs, len(places))


def _summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the values of each of ``n`` rows."""
    width = values.shape[1]
    flat = (rows[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat, values.ravel(), n * width).reshape(n, width)


class Trainer:
    """Adagrad on batches of masked words."""

    def __init__(self, net: Network, words: Vocabulary, rate: float = 0.1):
        self.net = Network(*(x.copy() for x in net))
        self.squares = Network(*(np.full_like(x, 1e-4) for x in net))
        self.words, self.rate, self.seen = words, rate, 0

    def step(self, around: np.ndarray, places: np.ndarray) -> None:
        net, n = self.net, len(places)
        hidden = _hidden(net, around)
        band, of, node, upper = _decisions(places)
        error = np.exp(_band_logs(net, self.words, hidden))
        error[np.arange(n), band] -= 1
        row = _NODE[node]
        vectors = net.nodes.take(row, 0)
        logit = np.einsum("ij,ij->i", hidden.take(of, 0), vectors) + self.words.odds[node]
        wrong = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - upper)[:, None]
        back = (error @ net.bands.T + _summed(of, wrong * vectors, n)) * (1 - hidden**2)
        seen = np.stack([_summed(around[:, k], back, SEEN_ROWS + 1) for k in range(len(OFFSETS))])
        slopes = seen, hidden.T @ error, _summed(row, wrong * hidden[of], NODE_ROWS)
        for value, square, slope in zip(net, self.squares, slopes, strict=True):
            slope = slope / n
            square += slope**2
            value -= self.rate * slope / np.sqrt(square)
        self.seen += n


def train(texts: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Train on masked words of all texts of the one-column frame, a share of the texts in each round."""
    start = np.random.default_rng(7).normal(0, 0.1, SIZE)
    start[-NODE_ROWS * HIDDEN :] = 0  # decisions start at their prior
    net = _network(start)
    text = texts.columns[0]
    for turn in range(rounds):

        def fit(batches, net=net):
            trainer = Trainer(net, words)
            for batch in batches:
                for _, data, offsets in text_slices(batch.column(0)):
                    found = hash_words(data, offsets, lower=True)
                    places = words.places(found.hashes)
                    masked = np.flatnonzero(mix(found.hashes + np.arange(len(places), dtype=np.uint64)) < np.uint64(int(MASKED * 2**64)))
                    around = contexts(places, found.first)[masked]
                    for k in range(0, len(masked), _BATCH):
                        trainer.step(around[k : k + _BATCH], places[masked[k : k + _BATCH]])
            if trainer.seen:
                values = trainer.net.flat().astype(np.float64) * trainer.seen
                chunks = [values[k : k + _CHUNK] for k in range(0, SIZE, _CHUNK)]
                columns = [pa.array(range(len(chunks))), pa.array(chunks), pa.array([float(trainer.seen)] * len(chunks))]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "part", "seen"])

        part = texts.where(F.pmod(F.xxhash64(text), F.lit(rounds)) == turn)
        fitted = part.mapInArrow(fit, "chunk long, part array<double>, seen double").groupBy("chunk")
        sums = fitted.agg(vector_to_array(Summarizer.sum(array_to_vector(F.col("part")))).alias("part"), F.sum("seen").alias("seen"))
        mean = sums.orderBy("chunk").collect()  # the network, whose size is fixed
        if mean:
            net = _network(np.concatenate([np.array(r.part) / r.seen for r in mean]))
    return net


def score_fluency(docs: DataFrame, text: str = "text", name: str = "fluency") -> DataFrame:
    """Score every text: ``name`` is a struct of ``n_words``, ``log_likelihood`` and ``per_word``.

    The model is made from the same texts. Null and wordless texts score 0
    over 0 words, with ``per_word`` null. All rows stay, and all columns but
    the text; a column already called ``name`` is replaced.
    """
    spark, texts = docs.sparkSession, docs.select(text)
    with short_batches(spark):
        counts = stored(count_words(texts))
        words, least = vocabulary(counts)
        net = train(texts, words)
        within = np.log(np.maximum(words.counts[RANKED:], 1))

        @F.arrow_udf("n_words long, log_likelihood double, beyond array<long>")
        def score(column: pa.Array) -> pa.Array:
            size, total, beyond = np.zeros(len(column), np.int64), np.zeros(len(column)), []
            for at, data, offsets in text_slices(column):
                found = hash_words(data, offsets, lower=True)
                places = words.places(found.hashes)
                around = contexts(places, found.first)
                blocks = [slice(k, k + _BLOCK) for k in range(0, len(places), _BLOCK)]
                logs = np.concatenate([np.zeros(1), *(word_logs(net, words, around[b], places[b]) for b in blocks)])
                rare = places >= RANKED
                logs[1:][rare] -= within[places[rare] - RANKED]
                sums, rares = np.cumsum(logs), np.concatenate([[0], np.cumsum(rare)])[found.first]
                n = np.diff(found.first)
                size[at : at + len(n)], total[at : at + len(n)] = n, sums[found.first[1:]] - sums[found.first[:-1]]
                beyond.append((np.diff(rares), found.hashes[rare].view(np.int64)))
            ends = np.concatenate([[0], *(n for n, _ in beyond)]).cumsum().astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int64), *(x for _, x in beyond)])
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            return pa.StructArray.from_arrays([pa.array(size), pa.array(total), lists], ["n_words", "log_likelihood", "beyond"])

        others = [F.col(c) for c in docs.columns if c not in (text, name)]
        # Stored, so that the row numbers last.
        rows = stored(docs.select(F.struct(*others, F.lit(0)).alias("doc"), score(F.col(text)).alias("s"), F.monotonically_increasing_id().alias("row")))
    rare = rows.select("row", F.explode("s.beyond").alias("word")).join(counts.where(F.col("n") < least), "word")
    more = rare.groupBy("row").agg(F.sum(F.log("n")).alias("more"))
    n, total = F.col("s.n_words"), F.col("s.log_likelihood") + F.coalesce("more", F.lit(0.0))
    per_word = F.when(n > 0, total / n)
    fluency = F.struct(n.alias("n_words"), total.alias("log_likelihood"), per_word.alias("per_word"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in (text, name)]
    return rows.join(more, "row", "left").select(*kept, fluency.alias(name))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return score_fluency(docs).select("doc_id", "fluency.*")
