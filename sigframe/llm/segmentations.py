"""Sampled SentencePiece segmentations of texts, without replacement, and their decoding.

A text's lattice has an edge for every vocabulary piece that stands in it.
Segmentations are drawn by a perturbed A* search: a set of segmentations has
one Gumbel-perturbed maximum; once its best member is drawn, the rest is split
by the first piece that differs, and the part with the highest bound is
searched next. So the members come out in falling order of their perturbed
log-probabilities, which is sampling without replacement. All random numbers
are hashes of the row's key, so a row always gets the same segmentations.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.word_hashes import mix, text_slices
from sigframe.session import table_path

MODEL = "piece_bpe_32k.model"
SPACE = 0x2581
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FLAG_BITS = 18
_SLICE = 1 << 18
_NEVER = -45.0


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


class Vocabulary(NamedTuple):
    """Pieces by length as sorted hashes with their ids; weights by id; ids of the 256 byte pieces."""

    hashes: list[np.ndarray]
    ids: list[np.ndarray]
    flags: list[np.ndarray]
    weight: np.ndarray
    byte_ids: np.ndarray


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def read_vocabulary(model: bytes, sharpness: float = 1.0) -> Vocabulary:
    """Index the pieces of a byte-pair model with byte fallback.

    Such a model scores a piece by its merge rank only. Zipf's law turns the
    rank into a frequency: its log-probability falls with the log of the rank,
    times ``sharpness``.
    """
    sp = spm.SentencePieceProcessor(model_proto=model)
    weight = np.zeros(sp.vocab_size())
    byte_ids = np.zeros(256, np.int64)
    by_length: dict[int, list[tuple[int, int]]] = {}
    for i in range(sp.vocab_size()):
        piece = sp.id_to_piece(i)
        if sp.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"piece {piece!r} spans words")
            value = np.zeros(1, np.uint64)
            for c in _codes(piece):
                value = value * _BASE + c + np.uint64(1)
            by_length.setdefault(len(piece), []).append((int(mix(value)[0]), i))
            weight[i] = -sharpness * np.log(2 - sp.get_score(i))
    weight[byte_ids] = weight.min() - 1
    hashes, ids, flags = [], [], []
    for length in range(1, max(by_length) + 1):
        rows = sorted(by_length.get(length, []))
        hashes.append(np.array([h for h, _ in rows], np.uint64))
        ids.append(np.array([i for _, i in rows], np.int64))
        flag = np.zeros(1 << _FLAG_BITS, bool)
        flag[hashes[-1] >> np.uint64(64 - _FLAG_BITS)] = True
        flags.append(flag)
    return Vocabulary(hashes, ids, flags, weight, byte_ids)


class Lattice:
    """Edges from every position of some chunks of text, each position's edges side by side.

    ``chance`` is the probability of an edge among those of its position when
    whole segmentations are drawn in proportion to their weight.
    """

    def __init__(self, codes: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary):
        n = len(codes)
        left = ends - np.arange(n)  # characters up to the end of the chunk
        start, size, piece = [], [], []
        value, live = np.zeros(n, np.uint64), np.arange(n)
        covered = np.zeros(n, bool)
        for length, (hashes, ids, flags) in enumerate(zip(vocabulary.hashes, vocabulary.ids, vocabulary.flags, strict=True), 1):
            keep = left[live] >= length
            live, value = live[keep], value[keep]
            value = value * _BASE + codes[live + (length - 1)] + np.uint64(1)
            if not len(hashes):
                continue
            key = mix(value)
            maybe = np.flatnonzero(flags[key >> np.uint64(64 - _FLAG_BITS)])
            place = np.minimum(np.searchsorted(hashes, key[maybe]), len(hashes) - 1)
            hit = hashes[place] == key[maybe]
            at = live[maybe[hit]]
            start.append(at)
            size.append(np.full(len(at), length))
            piece.append(ids[place[hit]])
            if length == 1:
                covered[at] = True
        bare = np.flatnonzero(~covered)  # characters without a piece are spelt in bytes
        start.append(bare)
        size.append(np.ones(len(bare), np.int64))
        piece.append(-1 - codes[bare].astype(np.int64))
        start, size, piece = np.concatenate(start), np.concatenate(size), np.concatenate(piece)
        order = np.argsort(start, kind="stable")
        self.start, self.size, self.piece = start[order], size[order], piece[order]
        weight = np.where(self.piece >= 0, vocabulary.weight[np.maximum(self.piece, 0)], vocabulary.weight[vocabulary.byte_ids[0]])
        number = np.bincount(self.start, minlength=n)
        self.first = np.concatenate([[0], np.cumsum(number)])
        self.ways = number[self.start]
        # Weight of all ways from a position to its chunk's end, from the ends backwards.
        total = np.zeros(n + 1)
        edge_left = left[self.start]
        longest = int(left.max(initial=0))
        by_left = np.argsort(edge_left.astype(np.uint16 if longest < 1 << 16 else np.int64), kind="stable")
        cuts = np.searchsorted(edge_left[by_left], np.arange(1, longest + 2))
        target = self.start + self.size
        inner = edge_left > self.size
        score = weight.copy()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            edges = by_left[a:b]
            score[edges] += np.where(inner[edges], total[target[edges]], 0.0)
            begin = np.flatnonzero(np.append(True, np.diff(self.start[edges]) > 0))
            top = np.maximum.reduceat(score[edges], begin)
            spread = np.repeat(top, np.diff(np.append(begin, b - a)))
            total[self.start[edges[begin]]] = top + np.log(np.add.reduceat(np.exp(score[edges] - spread), begin))
        self.log_chance = score - total[self.start]
        self.chance = np.exp(self.log_chance)
        before = np.cumsum(self.chance)
        self.upto = before - np.repeat(np.append(0.0, before)[self.first[:-1]], np.diff(self.first))
        self.inner = inner

    def draw(self, at: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A way from each position to its chunk's end: all edges in order, and how many for each."""
        live, steps = np.arange(len(at)), []
        count = np.zeros(len(at), np.int64)
        turn = 0
        while len(live):
            u = uniform(seeds[live] + np.uint64(turn))
            edge = self.first[at]
            last = self.first[at + 1] - 1
            more = np.flatnonzero((self.upto[edge] < u) & (edge < last))
            while len(more):
                edge[more] += 1
                more = more[(self.upto[edge[more]] < u[more]) & (edge[more] < last[more])]
            steps.append((live, edge))
            count[live] += 1
            go = self.inner[edge]
            live, at = live[go], self.start[edge[go]] + self.size[edge[go]]
            turn += 1
        begin = np.cumsum(count) - count
        out = np.empty(int(count.sum()), np.int64)
        for turn, (who, edge) in enumerate(steps):
            out[begin[who] + turn] = edge
        return out, count


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit seeds."""
    return ((mix(seeds * _BASE + np.uint64(0xD1B54A32D192ED03)) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _below(log_mass: np.ndarray, bound: float, u: np.ndarray) -> np.ndarray:
    """Maxima of the Gumbel-perturbed members of sets with the given log-masses, given that they are below ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(u)) - log_mass)


class Search:
    """The A* queue of one text: every part of the lattice not yet drawn from, with its bound."""

    def __init__(self, lattice: Lattice, seed: int):
        self.lattice, self.seed = lattice, seed
        self.paths: list[np.ndarray] = []
        self.scores: list[float] = []
        self.perturbed: list[float] = []
        self.bounds: list[np.ndarray] = []
        self.taken: list[tuple[int, list[int]]] = []

    def add(self, path: np.ndarray, score: float, value: float, free: int, taken: list[int]) -> None:
        """Take in a drawn path: pieces before ``free`` were given, and edges ``taken`` were ruled out at it.

        Parts are bounded from ``free`` on until all later ones together have a
        share below ``exp(_NEVER)`` of this one, less than rounding loses.
        """
        stop = free + 64
        while stop < len(path) and self.lattice.log_chance[path[free:stop]].sum() > _NEVER:
            stop = free + 2 * (stop - free)
        head = path[free:stop]
        logs = self.lattice.log_chance[head]
        out = self.lattice.chance[head]
        ways = self.lattice.ways[head]
        if taken:
            out[0] += self.lattice.chance[taken].sum()
            ways[0] -= len(taken)
        mass = np.cumsum(logs) - logs + self.lattice.log_chance[path[:free]].sum()
        open_ = np.flatnonzero((ways > 1) & (out < 1 - 1e-12))
        salt = np.uint64(self.seed) + np.uint64((len(self.paths) + 1) << 40)
        bounds = np.full(len(head), -np.inf)
        mass = mass[open_] + np.log(1 - out[open_])
        bounds[open_] = _below(mass, value, uniform(salt + open_.astype(np.uint64)))
        self.paths.append(path)
        self.scores.append(score)
        self.perturbed.append(value)
        self.bounds.append(bounds)
        self.taken.append((free, taken))

    def top(self) -> tuple[float, int, int]:
        """The highest bound left, and the path and piece it belongs to."""
        return max(((float(b.max()), s, int(b.argmax())) for s, b in enumerate(self.bounds) if len(b)), default=(-np.inf, 0, 0))

    def split(self) -> tuple[float, np.ndarray, int, list[int]] | None:
        """Take the part with the highest bound: the bound, its given pieces with a new last one, and what was ruled out."""
        value, s, i = self.top()
        if value == -np.inf:
            return None
        self.bounds[s][i] = -np.inf
        path, (free, taken) = self.paths[s], self.taken[s]
        i += free
        out = [int(path[i]), *(taken if i == free else [])]
        first = self.lattice.first[self.lattice.start[path[i]]]
        edges = np.arange(first, self.lattice.first[self.lattice.start[path[i]] + 1])
        edges = edges[~np.isin(edges, out)]
        chance = np.cumsum(self.lattice.chance[edges])
        u = uniform(np.array([self.seed + (len(self.paths) << 40) + (1 << 39)], np.uint64))[0] * chance[-1]
        new = edges[min(int(np.searchsorted(chance, u)), len(edges) - 1)]
        return value, np.append(path[:i], new), i, out


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring cuts."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[cuts[1:]] - total[cuts[:-1]]


def _chunks(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Starts of chunks: a space or run of spaces with the word after it; rows start chunks too."""
    space = codes == SPACE
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[rows[:-1]] = True
    return np.flatnonzero(start)


def sample_texts(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary, k: int) -> list[list[dict]]:
    """Up to ``k`` distinct segmentations of each text, best first."""
    filled = [i for i, t in enumerate(texts) if t]
    out: list[list[dict]] = [[] for _ in texts]
    if not filled:
        return out
    codes = [_codes("▁" + texts[i].replace(" ", "▁")) for i in filled]
    rows = np.concatenate([[0], np.cumsum([len(c) for c in codes])])
    codes = np.concatenate(codes)
    start = _chunks(codes, rows)
    size = np.diff(np.append(start, len(codes)))
    # Equal chunks share their lattice.
    powers = np.full(int(size.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    place = np.arange(len(codes)) - np.repeat(start, size)
    value = mix(np.add.reduceat(mix(codes + np.uint64(7)) * powers[place], start) + size.astype(np.uint64))
    _, first, which = np.unique(value, return_index=True, return_inverse=True)
    length = size[first]
    ends = np.cumsum(length)
    begin = ends - length
    distinct = codes[np.repeat(start[first] - begin, length) + np.arange(ends[-1])]
    lattice = Lattice(distinct, np.repeat(ends, length), vocabulary)

    row_of = np.searchsorted(rows, start, "right") - 1
    chunk_rows = np.searchsorted(row_of, np.arange(len(filled) + 1))
    seeds = mix(keys[filled].astype(np.int64).view(np.uint64))
    number = (np.arange(len(start)) - chunk_rows[row_of]).astype(np.uint64)
    at = begin[which]
    chunk_seed = mix(seeds[row_of] + (number + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
    edges, count = lattice.draw(at, chunk_seed)
    bounds = np.concatenate([[0], np.cumsum(count)])
    scores = _sums(lattice.log_chance[edges], bounds[chunk_rows])
    searches = []
    for i in range(len(filled)):
        path = edges[bounds[chunk_rows[i]] : bounds[chunk_rows[i + 1]]]
        search = Search(lattice, int(seeds[i] >> np.uint64(2)))
        search.add(path, float(scores[i]), float(-np.log(-np.log(uniform(seeds[i : i + 1] ^ _BASE)[0]))), 0, [])
        searches.append(search)
    for turn in range(1, k):
        parts = [(i, p) for i, s in enumerate(searches) if (p := s.split())]
        if not parts:
            break
        places, salts, cuts = [], [], [0]
        for i, (_, given, _, _) in parts:
            # Chunks begun by the given pieces: every edge that ends one closes it.
            done = chunk_rows[i] + int((~lattice.inner[given]).sum())
            last = given[-1]
            todo = at[done : chunk_rows[i + 1]]
            if lattice.inner[last]:
                todo = todo.copy()
                todo[0] = lattice.start[last] + lattice.size[last]
            places.append(todo)
            salts.append(chunk_seed[done : chunk_rows[i + 1]] + np.uint64(turn << 40))
            cuts.append(cuts[-1] + len(todo))
        edges, count = lattice.draw(np.concatenate(places), np.concatenate(salts))
        bounds = np.concatenate([[0], np.cumsum(count)])[cuts]
        scores = _sums(lattice.log_chance[edges], bounds)
        for (i, (value, given, free, taken)), rest, a, b in zip(parts, scores, bounds[:-1], bounds[1:], strict=True):
            score = float(lattice.log_chance[given].sum() + rest)
            searches[i].add(np.concatenate([given, edges[a:b]]), score, value, free, taken)
    for i, search in zip(filled, searches, strict=True):
        limit = search.top()[0]
        for path, score, value in zip(search.paths, search.scores, search.perturbed, strict=True):
            inclusion = 1.0 if limit == -np.inf else float(-np.expm1(-np.exp(min(score - limit, 50.0))))
            out[i].append({"ids": _ids(lattice.piece[path], vocabulary), "log_prob": score, "perturbed": value, "inclusion": inclusion})
    return out


def _ids(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Vocabulary ids of a path; a character without a piece becomes the ids of its UTF-8 bytes."""
    code = -1 - pieces
    plain = np.where(pieces >= 0, pieces, vocabulary.byte_ids[np.clip(code, 0, 127)])
    wide = np.flatnonzero(code > 127)
    if not len(wide):
        return plain.astype(np.int32)
    parts, a = [], 0
    for b in wide:
        parts += [plain[a:b], vocabulary.byte_ids[list(chr(code[b]).encode("utf-8", "replace"))]]
        a = b + 1
    return np.concatenate([*parts, plain[a:]]).astype(np.int32)


SAMPLES = "array<struct<ids:array<int>,log_prob:double,perturbed:double,inclusion:double>>"


def sample_segmentations(text: Column, key: Column, k: int = 2, model: bytes | None = None, sharpness: float = 1.0) -> Column:
    """Up to ``k`` distinct segmentations of each whole text, as an array in sampled order.

    Each has the vocabulary ``ids``, its ``log_prob``, its ``perturbed``
    log-probability, and ``inclusion``, the chance that a draw of this size
    holds it given the best one left out (for unbiased sums over samples).
    Rows with equal ``key`` (any integer) and text get equal samples; a null key
    counts as 0. Null and empty texts get an empty array.
    """
    vocabulary = read_vocabulary(model or model_bytes(), sharpness)
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("perturbed", pa.float64()), ("inclusion", pa.float64())])

    @F.arrow_udf(SAMPLES)
    def samples(texts: pa.Array, keys: pa.Array) -> pa.Array:
        seeds = keys.fill_null(0).to_numpy(zero_copy_only=False)
        sizes, ids, numbers = [], [], []
        for at, data, offsets in text_slices(texts, _SLICE):
            part = [t.as_py() or "" for t in texts[at : at + len(offsets) - 1]]
            for row in sample_texts(part, seeds[at : at + len(part)], vocabulary, k):
                sizes.append(len(row))
                ids += [s["ids"] for s in row]
                numbers += [(s["log_prob"], s["perturbed"], s["inclusion"]) for s in row]
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32)), pa.array(flat))
        values = np.array(numbers, float).reshape(-1, 3)
        rows = pa.StructArray.from_arrays([lists, *(pa.array(v) for v in values.T)], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), rows)

    return samples(text, key.cast("long"))


def decode_pieces(ids: Column, model: bytes | None = None) -> Column:
    """The text that an array of vocabulary ids stands for; null for null."""
    model = model or model_bytes()

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        sp = spm.SentencePieceProcessor(model_proto=model)
        return pa.array([None if r is None else sp.decode(r) for r in rows.to_pylist()], pa.string())

    return decoded(ids)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", sample_segmentations(F.col("text"), F.col("doc_id")).alias("samples"))
