"""Language of texts, from all evidence at once.

Four sources are multiplied as independent evidence: the text's likelihood
under a byte-trigram model of each language, the language that the markup or
metadata declares, the country suffix of the address, and how often the host
(smoothed towards its address suffix, and that towards all rows) declares each
language. Long texts settle the matter by themselves; short and empty ones
lean on the rest.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.joins import join_measured
from sigframe.llm.word_hashes import _LOWER, text_slices
from sigframe.session import shared_dir, table_path

UNKNOWN = "und"
# Country suffixes of addresses and the language most of their pages use.
SUFFIXES = {
    "at": "de", "au": "en", "br": "pt", "de": "de", "es": "es", "fr": "fr", "ie": "en", "it": "it", "jp": "ja",
    "mx": "es", "nl": "nl", "nz": "en", "pl": "pl", "pt": "pt", "ru": "ru", "uk": "en", "us": "en",
}

# Share of rows expected in none of the known languages; no host or declaration speaks for them.
UNKNOWN_SHARE = 1e-4

_BUCKETS = 1 << 16
# Neighbouring trigrams share two of three bytes, so each counts as a third of a sighting.
_OVERLAP = 1 / 3


class TrigramModel(NamedTuple):
    """Log-probability of each hashed byte trigram (rows) in each language; the last column is unknown text."""

    languages: list[str]
    table: np.ndarray


def _trigrams(data: np.ndarray) -> np.ndarray:
    data = _LOWER[data].astype(np.uint32)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def train_trigrams(texts: list[str], labels: list[str]) -> TrigramModel:
    """Fit the text model; unknown text takes every trigram as equally likely."""
    languages = sorted(set(labels))
    counts = np.full((_BUCKETS, len(languages) + 1), 0.05)
    for text, label in zip(texts, labels, strict=True):
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data) >= 3:
            counts[:, languages.index(label)] += np.bincount(_trigrams(data), minlength=_BUCKETS)
    counts[:, -1] = 1
    return TrigramModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def sample_model(docs: DataFrame, text: str, label: str, per_language: int = 300) -> TrigramModel:
    """Fit the text model on about ``per_language`` labelled rows of each language, chosen by a hash of the text."""
    labelled = docs.where(F.col(label).isNotNull() & (F.length(label) > 0) & (F.length(text) > 0))
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / float(1 << 30)
    share = reduce(
        lambda rest, x: F.when(F.col(label) == x[0], per_language / x[1]).otherwise(rest), sizes.items(), F.lit(0.0)
    )
    rows = labelled.where(place < share).select(text, label).collect()
    return train_trigrams([r[0] for r in rows], [r[1] for r in rows])


def text_likelihoods(texts: pa.Array, model: TrigramModel) -> np.ndarray:
    """Log-likelihood of each whole text (rows) under each class of the model; 0 for null and very short texts."""
    classes = model.table.shape[1]
    out = np.zeros((len(texts), classes))
    for row, data, offsets in text_slices(texts):
        if len(data) < 3:
            continue
        codes = _trigrams(data)
        first = np.minimum(offsets[:-1], len(codes))
        last = np.clip(offsets[1:] - 2, first, len(codes))
        for c in range(classes):
            sums = np.concatenate([[0.0], np.cumsum(model.table[codes, c], dtype=np.float64)])
            out[row : row + len(last), c] = sums[last] - sums[first]
    return out * _OVERLAP


def _counts(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)


def _one_hot(column: pa.Array, languages: list[str]) -> np.ndarray:
    """1 for the language that a row names; a row of zeros if it names none of them."""
    place = {x: i for i, x in enumerate(languages)}
    at = np.array([place.get(x, -1) for x in column.to_pylist()], int)
    return (at[:, None] == np.arange(len(languages))).astype(float)


def identify_language(
    docs: DataFrame,
    text: str = "text",
    declared: str | None = "lang",
    host: str | None = "source",
    url: str | None = None,
    model: TrigramModel | None = None,
    name: str = "language",
    trust: float = 0.9,
    smoothing: float = 20.0,
) -> DataFrame:
    """Add a column ``name``: struct of ``code``, ``probability`` and ``accepted``.

    ``trust`` is the chance that a declaration or a country suffix is right.
    ``smoothing`` is how many rows the wider group counts for in a host's
    shares; a row's own declaration is left out of them. ``url`` gives the
    address suffix, and the host too if ``host`` is None. Without ``model``,
    one is fitted on a sample of the rows that declare a language. A row is
    accepted if a known language, not ``und``, has at least half of the
    probability and the text has a word. Null texts, declarations, hosts and
    addresses are missing evidence. All rows and columns stay; a column that
    is already called ``name`` is replaced.
    """
    model = model or sample_model(docs, text, declared)
    languages = model.languages
    if not languages:
        none = F.struct(F.lit(UNKNOWN).alias("code"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
        return docs.withColumn(name, none)
    none = F.lit(None).cast("string")
    said = F.col(declared) if declared else none
    address = F.lower(F.regexp_extract(F.col(url), r"://([^/?#:]*)", 1)) if url else none
    site = F.coalesce(F.col(host) if host else address, F.lit(""))
    suffix = F.coalesce(F.regexp_extract(address, r"\.([a-z]+)$", 1), F.lit(""))
    rows = docs.withColumns({"_said": said, "_site": site, "_suffix": suffix})

    hosts = rows.groupBy("_suffix", "_site").agg(
        F.array(*(F.count_if(F.col("_said") == x) for x in languages)).alias("_host")
    )
    shared_dir(docs.sparkSession)
    hosts = hosts.checkpoint()
    count = [F.sum(F.col("_host")[i]) for i in range(len(languages))]
    totals = np.array([x or 0 for x in hosts.agg(*count).first()], float) + 1
    overall = totals / totals.sum()
    wider = hosts.groupBy("_suffix").agg(F.array(*count).alias("_wide"))
    by_suffix = F.create_map(*(F.lit(x) for pair in SUFFIXES.items() for x in pair))

    def shares(counts: np.ndarray, parent: np.ndarray) -> np.ndarray:
        return (counts + smoothing * parent) / (counts.sum(1, keepdims=True) + smoothing)

    def claim(says: np.ndarray) -> np.ndarray:
        wrong = (1 - trust) / max(len(languages), 2)
        return np.where(says.any(1, keepdims=True), np.log(np.where(says > 0, trust, wrong)), 0.0)

    @F.arrow_udf("code string, probability double, accepted boolean")
    def fused(texts: pa.Array, said: pa.Array, home: pa.Array, at_host: pa.Array, at_suffix: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.struct([("code", pa.string()), ("probability", pa.float64()), ("accepted", pa.bool_())]))
        own, width = _one_hot(said, languages), len(languages)
        prior = shares(_counts(at_host, width) - own, shares(_counts(at_suffix, width), overall))
        scores = text_likelihoods(texts, model)
        scores[:, :-1] += np.log(prior) + claim(own) + claim(_one_hot(home, languages))
        scores[:, -1] += np.log(UNKNOWN_SHARE)
        best = scores.argmax(1)
        probability = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
        has_word = pc.fill_null(pc.match_substring_regex(texts, r"[\pL\pN]"), False).to_numpy(zero_copy_only=False)
        accepted = has_word & (best < width) & (probability >= 0.5)
        code = np.array([*languages, UNKNOWN], object)[best]
        return pa.StructArray.from_arrays(
            [pa.array(code, pa.string()), pa.array(probability), pa.array(accepted)], ["code", "probability", "accepted"]
        )

    found = join_measured(rows, hosts.join(wider, "_suffix"), ["_suffix", "_site"])
    # Otherwise a filter on the result would have every text judged twice.
    fused = fused.asNondeterministic()
    result = fused(F.col(text), F.col("_said"), by_suffix[F.col("_suffix")], F.col("_host"), F.col("_wide"))
    return found.withColumn(name, result).select(*(c for c in docs.columns if c != name), name)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, its probability, and whether the document is kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang", "source")
    found = identify_language(docs)
    return found.select("doc_id", F.col("lang").alias("declared"), "language.*")
