"""Alignment of two tokenizers over a corpus: where their tokens end together, and which tokens pair up most.

Equal texts are shuffled together and tokenised once, however often they occur;
their pairs count as often. The counts of all pairs then rate the links of each
text, and the measures go back to the documents by a hash of the text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.joins import short_batches, stored
from sigframe.session import table_path

BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# How byte-level vocabularies of this kind cut a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pairs whose counts a task holds at a time (24 bytes each); more of them are worked off in several passes.
PAIR_BLOCK = 1 << 20
# Token pairs that a task gathers before it counts them.
_GATHER = 1 << 20


def model_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Tokenizers(NamedTuple):
    """Both encoders with the bytes of each of their tokens."""

    byte_model: object
    piece_model: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    length_a: np.ndarray
    length_b: np.ndarray


@lru_cache(maxsize=2)
def load_tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    import sentencepiece
    import tiktoken

    with open(byte_path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"] for t in model["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    byte_model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        bytes_a[i] = token

    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    bytes_b = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            bytes_b.append(bytes([int(piece[1:-1], 16)]))
        elif pieces.is_control(i) or pieces.is_unknown(i):
            bytes_b.append(b"")
        else:
            bytes_b.append(piece.replace("▁", " ").encode())
    lengths = [np.array([len(t) for t in table], np.int64) for table in (bytes_a, bytes_b)]
    return Tokenizers(byte_model, pieces, bytes_a, bytes_b, *lengths)


class Aligned(NamedTuple):
    """Token ids of one text, and for each token whether one of the other tokenizer ends with it."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray


_NOTHING = Aligned(*[np.zeros(0, t) for t in (np.int64, np.int64, bool, bool)])


def align(text: str | None, models: Tokenizers) -> Aligned:
    """Tokens of a text by both models; none if either does not give the text back byte by byte."""
    if not text:
        return _NOTHING
    whole = (" " + text).encode("utf-8", "surrogatepass")
    a = models.byte_model.encode_ordinary(" " + text)
    b = models.piece_model.encode(text)
    if b"".join([models.bytes_a[i] for i in a]) != whole or b"".join([models.bytes_b[i] for i in b]) != whole:
        return _NOTHING
    a, b = np.array(a, np.int64), np.array(b, np.int64)
    end = np.zeros(len(whole) + 1, np.int8)
    stop_a, stop_b = np.cumsum(models.length_a[a]), np.cumsum(models.length_b[b])
    end[stop_a] = 1
    end[stop_b] += 2
    return Aligned(a, b, end[stop_a] == 3, end[stop_b] == 3)


def groups_text(found: Aligned) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers between the places where both end a token."""
    if not len(found.a):
        return ""
    # Tokens of a group stand together, those of the byte model first.
    group_a = np.cumsum(found.ends_a) - found.ends_a
    group_b = np.cumsum(found.ends_b) - found.ends_b
    upto_a = np.append(np.flatnonzero(found.ends_a) + 1, len(found.a))
    upto_b = np.append(0, np.flatnonzero(found.ends_b) + 1)
    code = np.empty(len(found.a) + len(found.b), np.int64)
    code[np.arange(len(found.a)) + upto_b[group_a]] = 3 * found.a + found.ends_a
    code[np.arange(len(found.b)) + upto_a[group_b]] = 3 * found.b + 2 * found.ends_b
    names = _names(int(code.max()) // 3 + 1)
    return "".join([names[c] for c in code.tolist()])[:-1]


_NAMES: list[str] = []


def _names(ids: int) -> list[str]:
    """Each id followed by a comma, a bar and a semicolon, in turn."""
    while len(_NAMES) < 3 * ids:
        i = len(_NAMES) // 3
        _NAMES.extend((f"{i},", f"{i}|", f"{i};"))
    return _NAMES


ALIGNED = pa.schema(
    [
        ("text_hash", pa.binary()),
        ("copies", pa.int64()),
        ("n_a", pa.int64()),
        ("n_b", pa.int64()),
        ("n_groups", pa.int64()),
        ("groups_sha256", pa.string()),
        ("link_a", pa.list_(pa.int32())),
        ("link_b", pa.list_(pa.int32())),
    ]
)
_ALIGNED_DDL = (
    "text_hash binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "link_a array<int>, link_b array<int>"
)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def _pair_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Links of all texts of a batch, each as one number, and how many links each text has."""
    lists_a, lists_b = batch.column("link_a"), batch.column("link_b")
    a, b = (np.asarray(x.flatten(), np.int64) for x in (lists_a, lists_b))
    return b << 32 | a, np.asarray(lists_a.value_lengths(), np.int64)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(pair, n)``: occurrences of the token pairs, added up over many texts and weighted by their copies."""
    waiting, size = [], 0

    def summed() -> pa.RecordBatch:
        pairs, weights = (np.concatenate(x) for x in zip(*waiting, strict=True))
        pair, at = np.unique(pairs, return_inverse=True)
        n = np.zeros(len(pair), np.int64)
        np.add.at(n, at, weights)
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    for batch in batches:
        pairs, lengths = _pair_codes(batch)
        waiting.append((pairs, np.repeat(np.asarray(batch.column("copies"), np.int64), lengths)))
        size += len(pairs)
        if size >= _GATHER:
            total = summed()
            if len(total) > _GATHER // 2:
                yield total
                waiting, size = [], 0
            else:
                waiting = [(np.asarray(total.column(0)), np.asarray(total.column(1)))]
                size = len(total)
    if waiting:
        yield summed()


def _rate(texts: DataFrame, block: pa.Table) -> DataFrame:
    """Add up, for each text, the counts of its links that are in ``block``: ``(text_hash, n_best, count_sum)``."""
    pair, n, best = (block.column(c).to_numpy() for c in ("pair", "n", "best"))

    def add(batches):
        for batch in batches:
            links, lengths = _pair_codes(batch)
            at = np.minimum(np.searchsorted(pair, links), len(pair) - 1)
            held = pair[at] == links
            sums = []
            for value in (held & best[at], np.where(held, n[at], 0)):
                total = np.append(0, np.cumsum(value, dtype=np.int64))
                ends = np.cumsum(lengths)
                sums.append(pa.array(total[ends] - total[ends - lengths]))
            yield pa.RecordBatch.from_arrays([batch.column("text_hash"), *sums], names=["text_hash", "n_best", "count_sum"])

    columns = texts.select("text_hash", "link_a", "link_b")
    return columns.mapInArrow(add, "text_hash binary, n_best long, count_sum long")


def _rate_all(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add up the counts of all links of each text, one pass over the texts for every ``PAIR_BLOCK`` pairs."""
    piece = F.shiftright("pair", 32).alias("piece")
    highest = pairs.groupBy(piece).agg(F.max("n").alias("most"))
    blocks = max(1, -(-pairs.count() // PAIR_BLOCK))
    block_of = F.pmod(F.xxhash64("pair"), F.lit(blocks)).alias("block")
    rated = pairs.select("pair", "n", piece, block_of).join(highest, "piece")
    rated = stored(rated.select("pair", "n", (F.col("n") == F.col("most")).alias("best"), "block"))
    parts = [texts.select("text_hash", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).limit(0)]
    for block in range(blocks):
        table = rated.where(F.col("block") == block).select("pair", "n", "best").toArrow().sort_by("pair")
        if len(table):
            parts.append(_rate(texts, table))
    measures = reduce(DataFrame.union, parts)
    if len(parts) > 2:
        measures = measures.groupBy("text_hash").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return measures


def align_tokenizers(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    byte_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Measures of how two tokenizers agree on each text, one row per input row.

    A byte-level model encodes a space and the text, a SentencePiece model the
    text, to which it adds that space. Where a token of each ends at the same
    byte, the text is cut into groups, and the two tokens are linked. Columns:
    ``key``; ``n_a``, ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``,
    links whose pair is as frequent in the whole corpus as any with the same
    piece; ``count_sum``, the corpus-wide counts of the text's links added up;
    ``groups_sha256``, a digest of the groups, empty without tokens.

    Null and empty texts, and those that a model does not give back unchanged,
    have no tokens. Strings of special tokens are plain text. Repeated rows and
    null keys are kept; other columns are not read.
    """
    spark = docs.sparkSession
    byte_path, piece_path = byte_path or model_path(BYTE_MODEL), piece_path or model_path(PIECE_MODEL)
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    distinct = rows.where("_text != ''").groupBy("_text").agg(F.count(F.lit(1)).alias("copies"))
    text_hash = F.unhex(F.sha2("_text", 256)).alias("text_hash")

    def tokenise(batches):
        models = load_tokenizers(byte_path, piece_path)

        def batch_of(done):
            hashes, copies, n_a, n_b, n_groups, digests, a, b = zip(*done, strict=True)
            columns = [
                pa.array(x, t) for x, t in zip((hashes, copies, n_a, n_b, n_groups, digests), ALIGNED.types, strict=False)
            ]
            return pa.RecordBatch.from_arrays([*columns, _lists(list(a)), _lists(list(b))], schema=ALIGNED)

        for batch in batches:
            done, size = [], 0
            for hashed, copies, value in zip(*batch.columns, strict=True):
                found = align(value.as_py(), models)
                digest = hashlib.sha256(groups_text(found).encode()).hexdigest() if len(found.a) else ""
                link_a, link_b = found.a[found.ends_a], found.b[found.ends_b]
                done.append(
                    (hashed.as_py(), copies.as_py(), len(found.a), len(found.b), len(link_a), digest, link_a, link_b)
                )
                size += len(link_a)
                if size >= 1 << 17:
                    yield batch_of(done)
                    done, size = [], 0
            if done:
                yield batch_of(done)

    with short_batches(spark):
        texts = stored(distinct.select(text_hash, "copies", "_text").mapInArrow(tokenise, _ALIGNED_DDL))
        pairs = texts.select("copies", "link_a", "link_b").mapInArrow(count_pairs, "pair long, n long")
        pairs = stored(pairs.groupBy("pair").agg(F.sum("n").alias("n")))
        measures = stored(_rate_all(texts, pairs))
    counts = texts.select("text_hash", "n_a", "n_b", "n_groups", "groups_sha256")
    found = rows.select("_key", text_hash).join(counts, "text_hash", "left").join(measures, "text_hash", "left")
    zero = F.lit(0).cast("long")
    return found.select(
        F.col("_key").alias(key),
        *[F.coalesce(c, zero).alias(c) for c in ("n_a", "n_b", "n_groups")],
        F.coalesce("n_groups", zero).alias("n_links"),
        *[F.coalesce(c, zero).alias(c) for c in ("n_best", "count_sum")],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer agree on every document."""
    return align_tokenizers(spark.read.parquet(table_path(data_dir, "documents")))
