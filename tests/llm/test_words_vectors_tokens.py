"""Spelling variants, nearest vectors and aligned tokenizers against brute force, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from sigframe.llm import nearest_vectors, spelling_variants, token_alignment


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def variants(texts: list[str | None], length: int, least: int, ratio: int) -> set[tuple]:
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= length and n >= least}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


@pytest.mark.parametrize(("length", "least", "ratio"), [(6, 2, 2), (2, 1, 3)])
def test_spelling_variants(spark, length, least, ratio):
    rng = random.Random(4)
    words = ["aaaaaa", "aaaaaaa", "éclairs", "Éclairs", "straße", "colour", "color", "colours", "cölour", "ab", "abc", "bc"]
    for _ in range(60):
        w = rng.choice(words)
        at = rng.randrange(len(w))
        words.append(rng.choice([w[:at] + w[at + 1 :], w[:at] + "b" + w[at:], w[:at] + "c" + w[at + 1 :]]) or "a")
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=40)) for _ in range(30)]
    texts += [None, "", "  1 2 !", "colour," * 3000, texts[0], texts[0].upper()]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = spelling_variants.spelling_variants(docs, least_length=length, least_count=least, ratio=ratio)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    expected = variants(texts, length, least, ratio)
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    assert any(r.form and r.root != r.form for r in rows)


def test_grams_of_a_small_word_table_are_not_broadcast(spark, scratch):
    path = os.path.join(scratch, "words")
    spark.createDataFrame([("colour", 9), ("color", 3), ("colours", 1)], "word string, n long").write.parquet(path)
    near = spelling_variants.near_words(spark.read.parquet(path))
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {(r.word, r.other) for r in near.collect()} == {
        ("colour", "color"), ("color", "colour"), ("colour", "colours"), ("colours", "colour")
    }


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling_variants.spelling_variants(docs).collect() == []
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(docs, ratio=1)


def exact_neighbours(rows: list[tuple], queries: list[tuple], k: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for q, x in queries:
        near = [(-sum(a * b for a, b in zip(x, y, strict=True)) / math.hypot(*x) / math.hypot(*y), i) for i, y in rows if i != q]
        out[q] = [(i, -s) for s, i in sorted(near)[:k]]
    return out


@pytest.mark.parametrize("block", [nearest_vectors.BLOCK, 20])
def test_nearest_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(nearest_vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(150, 6)), 2).tolist()
    rows = list(enumerate(x)) + [(200 + i, x[7]) for i in range(40)]  # a vector with many copies
    odd = [(300, None), (301, [0.0] * 6), (302, [float("nan")] * 6), (303, [None] * 6), (304, [1.0, 2.0]), (305, []), (None, x[3])]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows + odd], "vec_id long, embedding array<double>, id string, rank int")
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id % 5 = 0"), k=5, recall=1.0)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    expected = exact_neighbours(rows, [r for r in rows if r[0] % 5 == 0], 5)
    assert got.keys() == expected.keys()
    for q, near in expected.items():
        assert [i for i, _ in got[q]] == [i for i, _ in near]
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in near], abs=1e-12)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id = 1")).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(1, 1, 2)] and found[0].score == pytest.approx(0.5**0.5)
    assert nearest_vectors.nearest_vectors(table.where("false"), table).collect() == []
    assert nearest_vectors.nearest_vectors(table, table.where("false")).collect() == []


def test_forest_visits_every_leaf_once_and_its_own_first():
    x = nearest_vectors.to_unit(np.random.default_rng(1).normal(size=(300, 8)))
    forest = nearest_vectors.Forest(x, 4)
    held = forest.leaves(x)
    for i in range(0, 300, 37):
        order = list(forest.visit(x[i]))
        assert sorted(order) == list(range(forest.trees * 16)) and set(order[: forest.trees]) == set(held[i].tolist())


def aligned(text: str, models) -> tuple[list[int], list[int], list[tuple[int, int]], str]:
    """Tokens, links and groups of one text, found with the tokenizers' own files."""
    byte_model, pieces, letters = models
    a = byte_model.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    bytes_a = [bytes(letters[c] for c in byte_model.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return [], [], [], ""
    ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
    links, groups, last = [], [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        own = [[i for i, e in zip(ids, ends, strict=True) if last < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))]
        links.append((own[0][-1], own[1][-1]))
        groups.append("|".join(",".join(map(str, x)) for x in own))
        last = end
    return a, b, links, ";".join(groups)


TEXTS = [
    "The colour of money, isn't it?", "The colour of money, isn't it?", "naïve café – 日本語 текст 👩‍👩‍👧 ​", "  two  spaces\n\n\tand tabs \r\n",
    "<|endoftext|> <s> </s> <unk> [INST]", "▁ already marked", "x", " ", "", None, "0123456789" * 300, "ａｂｃ ﬁ Å Å", "a\x00b\x07", "'S 'll don'T",
]


@pytest.mark.parametrize("pair_block", [token_alignment.PAIR_BLOCK, 20])
def test_alignment(spark, monkeypatch, pair_block):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "PAIR_BLOCK", pair_block)
    folder = os.environ["TOKENIZER_DIR"]
    byte_model = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_MODEL))
    byte_model.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))
    models = byte_model, pieces, token_alignment._byte_letters()
    texts = [aligned(t, models) if t else ([], [], [], "") for t in TEXTS]
    counts = Counter(link for _, _, links, _ in texts for link in links)
    most: Counter = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = [(i, t, 5, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies int, n_a string")
    found = token_alignment.align_tokenizers(docs).orderBy("doc_id").collect()
    assert len(found) == len(TEXTS) and sum(r.n_a > 0 for r in found) >= 9
    for r, (a, b, links, groups) in zip(found, texts, strict=True):
        best = sum(counts[x] == most[x[1]] for x in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        numbers = (len(a), len(b), len(links), len(links), best, sum(counts[x] for x in links))
        assert tuple(r)[1:] == (*numbers, digest), TEXTS[r.doc_id]


def test_alignment_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(docs).collect() == []
