"""Secrets in whole texts, also below layers of URL, Unicode, base64 and compressed encoding.

The text itself is the first layer. Each layer is scanned, then every
encoding found in it is unwrapped into a new layer that remembers, for each of
its characters, the part of the text it came from. Layers already seen for the
same part are not visited again. Base64 may be wrapped to lines of a usual
width and may follow other characters of its alphabet directly. Compressed
payloads (gzip, zlib, bzip2, xz) are unpacked to their end in blocks and visited
piece by piece, so their size does not count in memory.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import itertools
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.session import table_path

KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
# The shortest secret has 16 characters, which base64 writes as 22 without padding.
# Further lines may belong to it.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{22,}(?:\r?\n[\t ]*[A-Za-z0-9+/_-]+)*")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
# Characters a line in wrapped base64.
LINE_WIDTHS = (60, 64, 72, 76)
# How gzip, bzip2, xz and zlib data begin in base64.
PACKED = re.compile(rb"H4sI|Qlpo[MNO]|[/_]Td6WFoA|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]")
# Memory for unpacking xz; its strongest usual setting takes half as much.
XZ_MEMORY = 1 << 27
# Secrets and encodings are ASCII, so that of a payload is read, as single bytes or as UTF-16 of either byte order.
READABLE = re.compile(rb"(?:[\t-\r -~]\x00){16,}|(?:\x00[\t-\r -~]){16,}|[\t-\r -~]{16,}")
# Ends after the last byte that no secret and no encoding has inside, or that no base64 has.
LAST_BREAK = re.compile(rb"""(?s:.*)(?:[^A-Za-z0-9+/_.=%\\"' :\x00-]|\x00\x00)""")
LAST_OTHER = re.compile(rb"(?s:.*)[^A-Za-z0-9+/_-]")
OTHER = re.compile(rb"[^A-Za-z0-9+/_-]")
# Bytes of a payload in memory at once, and those read again where a piece had to end without a break.
BLOCK = 1 << 20
OVERLAP = 1 << 12

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


class Layer:
    """Decoded text; character ``i`` stands for characters ``start[i]`` to ``end[i]`` of the document."""

    def __init__(self, text: str, start: np.ndarray, end: np.ndarray):
        self.text, self.start, self.end = text, start, end

    def key(self) -> tuple[bytes, int, int]:
        return _digest(self.text), int(self.start[0]), int(self.end[-1])


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets that stand plainly in a text: kind, start and end."""
    low = text.lower()
    if any(name in low for name in NAMES):
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 12:
                yield "assign", m.start(), m.end()
    for m in ACCESS.finditer(text):
        yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _replaced(layer: Layer, runs: list[tuple[int, int, str, np.ndarray, np.ndarray]]) -> Layer:
    """The layer with each run ``(start, end, text, from, to)`` put in place of what it decodes."""
    texts, starts, ends, at = [], [], [], 0
    for a, b, text, from_, to in runs:
        texts += [layer.text[at:a], text]
        starts += [layer.start[at:a], layer.start[a + from_]]
        ends += [layer.end[at:a], layer.end[a + to - 1]]
        at = b
    return Layer(
        "".join([*texts, layer.text[at:]]),
        np.concatenate([*starts, layer.start[at:]]),
        np.concatenate([*ends, layer.end[at:]]),
    )


def _percent(layer: Layer) -> Layer | None:
    """Each byte as one character: secrets and encodings are ASCII, so the rest may be UTF-8 or anything else."""
    runs = []
    for m in PERCENT.finditer(layer.text):
        text = bytes.fromhex(m[0].replace("%", "")).decode("latin-1")
        at = 3 * np.arange(len(text))
        runs.append((m.start(), m.end(), text, at, at + 3))
    return _replaced(layer, runs) if runs else None


def _escapes(layer: Layer) -> Layer | None:
    runs = []
    for m in ESCAPE.finditer(layer.text):
        size = 6 if m[0][1] == "u" else 4
        units = np.array([int(m[0][i + 2 : i + size], 16) for i in range(0, len(m[0]), size)], np.uint16)
        text = units.tobytes().decode("utf-16-le", "replace")
        wide = np.array([1 + (ord(c) > 0xFFFF) for c in text])
        to = np.cumsum(wide)
        runs.append((m.start(), m.end(), text, size * (to - wide), size * to))
    return _replaced(layer, runs) if runs else None


class Blocks:
    """Bytes from an iterator in blocks of even size; what was read too far can be held for the next read."""

    def __init__(self, parts: Iterable[bytes]):
        self.parts, self.held = iter(parts), b""

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.read, b"")

    def read(self) -> bytes:
        parts, size = [self.held], len(self.held)
        while size < BLOCK and (part := next(self.parts, None)) is not None:
            parts.append(part)
            size += len(part)
        data = b"".join(parts)
        self.held = data[BLOCK:]
        return data[:BLOCK]


def _unpacker(data: bytes) -> Callable | None:
    """What makes a reader for data that begins like this; None if it isn't packed."""
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and (data[0] * 256 + data[1]) % 31 == 0):
        return lambda: zlib.decompressobj(wbits=47)
    if data[:3] == b"BZh" and data[4:10] == b"1AY&SY":
        return bz2.BZ2Decompressor
    if data[:6] == b"\xfd7zXZ\0":
        return lambda: lzma.LZMADecompressor(memlimit=XZ_MEMORY)
    return None


def _unpacked(parts: Iterable[bytes]) -> Iterator[bytes]:
    """Content of packed data, of one member after the other, up to the end or the first damage."""
    parts = iter(parts)
    first = next(parts, b"")
    if not (make := _unpacker(first)):
        return
    reader = make()
    for data in itertools.chain([first], parts):
        while data or not (reader.eof or getattr(reader, "needs_input", True)):
            if reader.eof:
                reader = make()
            try:
                out = reader.decompress(data, BLOCK)
            except (zlib.error, lzma.LZMAError, OSError):
                return
            if out:
                yield out
            data = getattr(reader, "unconsumed_tail", b"") or reader.unused_data
    if not reader.eof and hasattr(reader, "flush"):
        yield reader.flush()


def _decoded(run: bytes) -> bytes:
    """Bytes of a base64 run without padding, of either alphabet."""
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + b"=" * (-len(run) % 4), b"-_" if b"-" in run or b"_" in run else None)


def _long_run(source: Blocks, passed: list[bytes]) -> Iterator[bytes]:
    """Decode the base64 run that ``source`` is at, up to its end; its own characters go to ``passed``."""
    left = last = b""
    for data in source:
        end = m.start() if (m := OTHER.search(data)) else len(data)
        passed.append(last + data[:end])
        last = data[:end][-OVERLAP:]
        left += data[:end].replace(b"-", b"+").replace(b"_", b"/")
        whole = len(left) // 4 * 4
        yield _decoded(left[:whole])
        left = left[whole:]
        if m:
            source.held = data[end:] + source.held
            break
    yield _decoded(left)


def _payload_texts(parts: Iterable[bytes]) -> Iterator[str]:
    """Readable text of a payload, unpacked as often as it is packed, in pieces that split no secret and no encoding."""
    source, above = Blocks(parts), set()
    data = source.read()
    while _unpacker(data) and data not in above:  # some payloads unpack to themselves
        above.add(data)
        source.held = data + source.held
        inner = Blocks(_unpacked(source))
        if not (first := inner.read()):
            break
        data, source = first, inner if len(first) == BLOCK else Blocks(())
    while more := source.read():
        if m := LAST_BREAK.match(data):
            yield from _readable(data[: m.end()])
            data = data[m.end() :] + more
        elif len(data) < BLOCK:
            data += more
        else:
            at = m.end() if (m := LAST_OTHER.match(data)) else 0
            yield from _readable(data[: at + OVERLAP])
            if len(data) - at < BLOCK // 2:
                data = data[min(at, len(data) - OVERLAP) :] + more
                continue
            source.held = data[at:] + more + source.held
            passed = []
            run = _long_run(source, passed)
            for text in _payload_texts(run):
                yield text
                while passed:
                    yield passed.pop().decode()
            for _ in run:
                while passed:
                    yield passed.pop().decode()
            yield from (p.decode() for p in passed)
            data = source.read()
    yield from _readable(data)


def _readable(data: bytes) -> Iterator[str]:
    for m in READABLE.finditer(data):
        yield m[0].replace(b"\0", b"").decode()


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Start and end of every base64 run, line by line where it is wrapped."""
    for block in BASE64.finditer(text):
        run = []
        for span in (m.span() for m in BASE64_LINE.finditer(text, *block.span())):
            size = span[1] - span[0]
            before = run[-1][1] - run[-1][0] if run else 0
            # The first line may start within its line, the last may be shorter.
            if run and not (size <= before in LINE_WIDTHS or (len(run) == 1 and size in LINE_WIDTHS)):
                if run[0][1] - run[0][0] >= 22:
                    yield run
                run = []
            run.append(span)
        if run[0][1] - run[0][0] >= 22:
            yield run


def _base64(layer: Layer, opened: set) -> Iterator[Layer]:
    for spans in _runs(layer.text):
        run = "".join(layer.text[a:b] for a, b in spans).encode()
        at = np.concatenate([np.arange(a, b) for a, b in spans])
        end = spans[-1][1]
        last = layer.end[end - 1 + len(layer.text[end : end + 2]) - len(layer.text[end : end + 2].lstrip("="))]
        plain = len(run)
        for m in PACKED.finditer(run):
            # A short piece tells chance matches from gzip and zlib data; the others' marks are long.
            if m[0][:1] in b"He" and not next(_unpacked([_decoded(run[m.start() : m.start() + OVERLAP])]), b""):
                continue
            data = _decoded(run[m.start() :])
            first = layer.start[at[m.start()]]
            payload = hashlib.blake2b(data, digest_size=16).digest(), int(first), int(last)
            if payload not in opened and not next(_unpacked([data]), b""):
                continue
            plain = min(plain, m.start())  # packed data can look like secrets
            if payload in opened:
                continue
            opened.add(payload)
            for text in _payload_texts([data]):  # no byte of the packed data stands for one character alone
                yield Layer(text, np.broadcast_to(first, len(text)), np.broadcast_to(last, len(text)))
        for shift in range(4):  # what stands before the encoded part may belong to the alphabet too
            data = _decoded(run[shift:plain])
            for part in READABLE.finditer(data):
                a = np.arange(part.start(), part.end(), 1 + (b"\0" in part[0]))
                b = np.append(a[1:], part.end())
                a, b = at[shift + a * 4 // 3], at[np.minimum(shift - (-b * 4 // 3), len(run)) - 1]
                yield Layer(part[0].replace(b"\0", b"").decode(), layer.start[a], layer.end[b])


def _inner(layer: Layer, opened: set) -> Iterator[Layer]:
    """Layers directly below one, made as they are asked for."""
    for decode in (_percent, _escapes):
        if inner := decode(layer):
            yield inner
    yield from _base64(layer, opened)


def layers(text: str) -> Iterator[Layer]:
    """Every decoded layer below a text, each part and content once."""
    if not ("%" in text or "\\" in text or BASE64.search(text)):
        return
    seen, opened = set(), set()
    work = [_inner(Layer(text, np.arange(len(text)), np.arange(1, len(text) + 1)), opened)]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and layer.key() not in seen:
            seen.add(layer.key())
            yield layer
            work.append(_inner(layer, opened))


def find(text: str | None) -> list[dict]:
    """All secrets of a text by start, then kind, then end; ``base`` marks those in plain sight."""
    if not text:
        return []
    base = set(scan(text))
    found = set(base)
    for layer in layers(text):
        found |= {(kind, int(layer.start[a]), int(layer.end[b - 1])) for kind, a, b in scan(layer.text)}
    return [
        {"kind": k, "start": a, "end": b, "base": (k, a, b) in base}
        for k, a, b in sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
    ]


def secret_spans(text: Column) -> Column:
    """Array of the secrets in a text column; offsets count code points, ends are exclusive.

    Null and empty texts have none. Texts of any length are read whole.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        return pa.array([find(t.as_py()) for t in texts], pa.list_(kind))

    return spans(text)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every secret of the text column, overlapping ones as one.

    All other columns and rows stay; null stays null.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            t = value.as_py()
            parts, at = [], 0
            for s in find(t):
                if s["start"] >= at:
                    parts += [t[at : s["start"]], mark]
                at = max(at, s["end"])
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pa.array(out, pa.string())

    return docs.withColumn(text, redacted(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of those in plain sight by kind, their digest, and all spans as text."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s.base)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
