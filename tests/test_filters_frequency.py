"""Filters, frequency subsets and rankings on small hand-made frames."""

from __future__ import annotations

import math
import warnings
from collections import Counter

import pytest

from sigframe import schema as S
from sigframe.operators import filters, frequency, stats
from sigframe.operators.ordering import with_position
from pyspark.sql import functions as F

NAN = float("nan")


def sigs(spark, rows):
    """Signature rows from ``(sig_id, cell, compound, dose, time)`` tuples, line_no in given order."""
    full = [
        (sid, pid, "name", "trt_cp", cell, dose, "um", time, "h", sid, i + 1)
        for i, (sid, cell, pid, dose, time) in enumerate(rows)
    ]
    return spark.createDataFrame(full, S.SIGNATURE_INFO)


def ids(df):
    return sorted(r["sig_id"] for r in df.select("sig_id").collect())


@pytest.fixture
def mixed(spark):
    return sigs(
        spark,
        [
            ("s1", "MCF7", "p1", 10.0, 24.0),
            ("s2", "mcf7", "p2", 0.37, 6.0),
            ("s3", "MCF7 ", "p1", NAN, 24.0),
            ("s4", None, None, None, None),
            ("s5", "A375", "p3", -666.0, 24.0),
            ("s6", "A375", "p3", 5.0, 48.0),
        ],
    )


def test_membership_strings_exact(mixed):
    assert ids(filters.filter_values(mixed, "cell", ["MCF7"])) == ["s1"]
    assert ids(filters.filter_values(mixed, "cell", ["MCF7", None])) == ["s1", "s4"]
    assert ids(filters.filter_values(mixed, "cell", [])) == []
    # Elements of the other kind match nothing instead of failing.
    assert ids(filters.filter_values(mixed, "cell", [5, 24.0])) == []


def test_membership_numbers_by_value(mixed):
    assert ids(filters.filter_values(mixed, "time", [24])) == ["s1", "s3", "s5"]
    assert ids(filters.filter_values(mixed, "dose", [NAN])) == []
    assert ids(filters.filter_values(mixed, "dose", [None, 10])) == ["s1", "s4"]
    assert ids(filters.filter_values(mixed, "dose", ["10"])) == []
    with pytest.raises(TypeError):
        filters.filter_values(mixed, "cell", "MCF7")


def test_range_open_ends(mixed):
    assert ids(filters.filter_range(mixed, "dose", 0, 10)) == ["s2", "s6"]
    assert ids(filters.filter_range(mixed, "dose", -1000, 5)) == ["s2", "s5"]
    with pytest.raises(ValueError):
        filters.filter_range(mixed, "dose", 5, 5)


def test_chain_and_funnel(mixed):
    out = filters.filter_signatures(mixed, cells=["MCF7", "A375"], times=[24])
    assert ids(out) == ["s1", "s5"]
    funnel = filters.filter_funnel(mixed, cells=["MCF7", "A375"], times=[24]).orderBy("step").collect()
    assert [(r.step, r.stage, r.n_rows) for r in funnel] == [(0, "input", 6), (1, "cell", 3), (2, "time", 2)]
    assert filters.filter_signatures(mixed, compounds=[]).count() == 0
    assert filters.filter_signatures(mixed).count() == 6


def test_ties_follow_first_occurrence(spark):
    # Values b a c b a c: b and a tie with c, b appears first.
    df = sigs(spark, [(f"s{i}", c, "p", 1.0, 1.0) for i, c in enumerate("bacbac")])
    assert [v for v, _ in frequency.top_values(df, "cell_id", 3)] == ["b", "a", "c"]
    assert sorted(r.cell_id for r in frequency.filter_top_n(df, "cell", 2).collect()) == ["a", "a", "b", "b"]


def test_top_n_edges(spark):
    df = sigs(spark, [("s1", "x", "p", 1.0, 1.0), ("s2", "x", "p", 1.0, 1.0), ("s3", None, "p", 1.0, 1.0)])
    assert frequency.filter_top_n(df, "cell", 0).count() == 0
    assert frequency.filter_top_n(df, "cell", -1).count() == 0
    assert ids(frequency.filter_top_n(df, "cell", 2)) == ["s1", "s2", "s3"]
    with pytest.raises(ValueError):
        frequency.filter_top_n(df, "cell", 3)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert frequency.filter_top_n_cells(df, 5).count() == 3
    assert caught


def test_nan_is_one_key(spark):
    df = sigs(spark, [("s1", "c", "p", NAN, 1.0), ("s2", "c", "p", NAN, 1.0), ("s3", "c", "p", 2.0, 1.0)])
    top = frequency.top_values(df, "pert_dose", 1)
    assert math.isnan(top[0][0]) and top[0][1] == 2
    assert ids(frequency.filter_top_n(df, "dose", 1)) == ["s1", "s2"]
    row = stats.signature_stats(df).collect()[0]
    assert row.n_doses == 2


def test_rank_slice_python_rules(spark):
    # Five cells with distinct frequencies 5..1: e d c b a by rank.
    rows = []
    for k, cell in enumerate("edcba"):
        rows += [(f"{cell}{j}", cell, "p", 1.0, 1.0) for j in range(5 - k)]
    df = sigs(spark, rows)

    def cells(out):
        return sorted({r.cell_id for r in out.collect()})

    assert cells(frequency.filter_rank_slice(df, "cell", 1, 3)) == ["c", "d"]
    assert cells(frequency.filter_rank_slice(df, "cell", -3, -1)) == ["b", "c"]
    assert cells(frequency.filter_rank_slice(df, "cell", 0, 0)) == []
    with pytest.raises(ValueError):
        frequency.filter_rank_slice(df, "cell", 0, 5)
    with pytest.raises(ValueError):
        frequency.filter_rank_slice(df, "cell", 3, 1)
    with pytest.raises(ValueError):
        frequency.filter_rank_slice(df, "time", 0, 1)
    top = frequency.filter_top_n(df, "cell", 3)
    assert ids(top) == ids(frequency.filter_rank_slice(df, "cell", 0, 3))


def test_full_ranking_matches_sorting(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"s{i}", f"c{rnd.randint(0, 60)}", "p", 1.0, 1.0) for i in range(600)]
    df = sigs(spark, rows).repartition(7)
    got = [(r["rank"], r["value"], r["n_rows"]) for r in frequency.frequency_ranking(df, "cell").orderBy("rank").collect()]
    counts = Counter(c for _, c, *_ in rows)
    first = {}
    for i, (_, c, *_) in enumerate(rows):
        first.setdefault(c, i)
    expected = sorted(counts, key=lambda c: (-counts[c], first[c]))
    assert got == [(i, c, counts[c]) for i, c in enumerate(expected)]


def test_with_position_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 9).select((F.col("id") * 7 % 1000).alias("k"))
    out = with_position(df, [F.col("k").desc()], "pos").collect()
    assert sorted((r.pos, r.k) for r in out) == [(i, 999 - i) for i in range(1000)]


def test_most_frequent_report(spark):
    df = sigs(spark, [("s1", "a", "p", 10.0, 1.0), ("s2", "a", "q", 10.0, 1.0), ("s3", "b", "q", 0.37, 1.0)])
    rows = {(r.role, r.rank): (r.value, r.n_rows) for r in frequency.most_frequent(df, 2).collect()}
    assert rows[("cell", 1)] == ("a", 2)
    assert rows[("compound", 1)] == ("q", 2)
    assert rows[("dose", 1)] == ("10.0", 2)
    assert rows[("dose", 2)] == ("0.37", 1)
    assert frequency.most_frequent(df, 0).count() == 0


def test_top_compounds_in_top_cell(spark):
    df = sigs(
        spark,
        [("s1", "a", "p", 1.0, 1.0), ("s2", "a", "q", 1.0, 1.0), ("s3", "a", "q", 1.0, 1.0), ("s4", "b", "p", 1.0, 1.0)],
    )
    assert ids(frequency.top_compounds_in_top_cell(df, 1)) == ["s2", "s3"]
    assert ids(frequency.top_compounds_in_top_cell(df, 9)) == ["s1", "s2", "s3"]


def test_signature_stats_null_is_one_value(mixed):
    row = stats.signature_stats(mixed).collect()[0]
    assert row.n_rows == 6
    assert row.n_cells == 5  # MCF7, mcf7, "MCF7 ", A375, null
    assert row.n_compounds == 4  # p1, p2, p3, null
    assert row.n_doses == 6  # 10, 0.37, NaN, null, -666, 5
    assert row.n_times == 4  # 24, 6, null, 48
