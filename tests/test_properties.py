"""Randomised checks of filters and frequency subsets against plain-Python rules."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sigframe import schema as S
from sigframe.operators import filters, frequency

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cells = st.sampled_from(["MCF7", "mcf7", "MCF7 ", "A375", "PC3", None])
doses = st.one_of(st.sampled_from([0.37, 10.0, 24.0, -666.0, 5.0]), st.just(float("nan")), st.none())
rows = st.lists(st.tuples(cells, doses), min_size=1, max_size=30)


def frame(spark, data):
    full = [
        (f"s{i}", "p", "n", "trt_cp", cell, dose, "um", 24.0, "h", "x", i) for i, (cell, dose) in enumerate(data)
    ]
    return spark.createDataFrame(full, S.SIGNATURE_INFO)


def kept(df):
    return sorted(int(r.sig_id[1:]) for r in df.select("sig_id").collect())


def text_in(value, values):
    return any((v is None and value is None) or (isinstance(v, str) and v == value) for v in values)


def number_in(value, values):
    if value is None:
        return any(v is None for v in values)
    if math.isnan(value):
        return False
    return any(isinstance(v, (int, float)) and not isinstance(v, bool) and v == value for v in values)


@SETTINGS
@given(data=rows, values=st.lists(st.one_of(cells, st.integers(0, 3)), max_size=4))
def test_cell_membership(spark, data, values):
    got = kept(filters.filter_values(frame(spark, data), "cell", values))
    assert got == [i for i, (c, _) in enumerate(data) if text_in(c, values)]


@SETTINGS
@given(data=rows, values=st.lists(st.one_of(doses, st.integers(0, 24), st.sampled_from(["10", "x"])), max_size=4))
def test_dose_membership(spark, data, values):
    got = kept(filters.filter_values(frame(spark, data), "dose", values))
    assert got == [i for i, (_, d) in enumerate(data) if number_in(d, values)]


@SETTINGS
@given(data=rows, low=st.integers(-700, 10), width=st.integers(1, 30))
def test_open_range(spark, data, low, width):
    high = low + width
    got = kept(filters.filter_range(frame(spark, data), "dose", low, high))
    assert got == [i for i, (_, d) in enumerate(data) if d is not None and not math.isnan(d) and low < d < high]


@SETTINGS
@given(data=rows, n=st.integers(0, 4))
def test_top_n_cells(spark, data, n):
    counts = Counter(c for c, _ in data)
    first = {}
    for i, (c, _) in enumerate(data):
        first.setdefault(c, i)
    order = sorted(counts, key=lambda c: (-counts[c], first[c]))
    top = set(order[:n])
    got = kept(frequency.filter_top_n(frame(spark, data), "cell", n, on_excess="ignore"))
    assert got == [i for i, (c, _) in enumerate(data) if c in top]


def frequency_order(data):
    counts = Counter(c for c, _ in data)
    first = {}
    for i, (c, _) in enumerate(data):
        first.setdefault(c, i)
    return sorted(counts, key=lambda c: (-counts[c], first[c]))


@SETTINGS
@given(data=rows, n=st.integers(1, 7), literal=st.booleans())
def test_top_n_same_with_distributed_keys(spark, monkeypatch, data, n, literal):
    # Large key sets are ranked and joined in a distributed way; forcing that
    # path on small data must give the same rows as the literal filter.
    monkeypatch.setattr(frequency, "MAX_LITERAL_KEYS", 10_000 if literal else 0)
    top = set(frequency_order(data)[:n])
    got = kept(frequency.filter_top_n(frame(spark, data), "cell", n, on_excess="ignore"))
    assert got == [i for i, (c, _) in enumerate(data) if c in top]


@SETTINGS
@given(data=rows, start=st.integers(-4, 4), end=st.integers(-4, 6), literal=st.booleans())
def test_rank_slice_follows_python_slicing(spark, monkeypatch, data, start, end, literal):
    monkeypatch.setattr(frequency, "MAX_LITERAL_KEYS", 10_000 if literal else 0)
    df = frame(spark, data)
    if start > end:
        try:
            frequency.filter_rank_slice(df, "cell", start, end, strict=False)
        except ValueError:
            return
        raise AssertionError("start > end must fail")
    keys = set(frequency_order(data)[start:end])
    got = kept(frequency.filter_rank_slice(df, "cell", start, end, strict=False))
    assert got == [i for i, (c, _) in enumerate(data) if c in keys]


@SETTINGS
@given(
    data=rows,
    cell_list=st.one_of(st.none(), st.lists(cells, max_size=3)),
    dose_list=st.one_of(st.none(), st.lists(doses, max_size=3)),
)
def test_funnel_never_rises_and_ends_at_the_chain(spark, data, cell_list, dose_list):
    df = frame(spark, data)
    steps = [r.n_rows for r in filters.filter_funnel(df, cells=cell_list, doses=dose_list).orderBy("step").collect()]
    assert steps[0] == len(data)
    assert all(a >= b for a, b in zip(steps, steps[1:]))
    assert steps[-1] == filters.filter_signatures(df, cells=cell_list, doses=dose_list).count()


@SETTINGS
@given(
    data=rows,
    cell_list=st.lists(cells, max_size=4),
    dose_list=st.one_of(st.none(), st.lists(st.one_of(doses, st.integers(0, 24)), max_size=4)),
)
def test_long_lists_are_joined_with_the_same_result(spark, monkeypatch, data, cell_list, dose_list):
    # Lists above the literal limit are joined as a value table; with the
    # limit at zero every list takes that path and must keep the same rows.
    df = frame(spark, data)
    literal = kept(filters.filter_signatures(df, cells=cell_list, doses=dose_list))
    funnel = [r.n_rows for r in filters.filter_funnel(df, cells=cell_list, doses=dose_list).orderBy("step").collect()]
    by_value = kept(filters.filter_values(df, "cell", cell_list))
    monkeypatch.setattr(filters, "MAX_LITERAL_VALUES", 0)
    assert kept(filters.filter_signatures(df, cells=cell_list, doses=dose_list)) == literal
    assert [r.n_rows for r in filters.filter_funnel(df, cells=cell_list, doses=dose_list).orderBy("step").collect()] == funnel
    assert kept(filters.filter_values(df, "cell", cell_list)) == by_value
    assert filters.filter_values(df, "cell", cell_list).columns == df.columns
    # Beyond the broadcast limit the value table is joined by a shuffle.
    monkeypatch.setattr(filters, "MAX_BROADCAST_VALUES", 0)
    assert kept(filters.filter_signatures(df, cells=cell_list, doses=dose_list)) == literal


signed_doses = st.one_of(st.sampled_from([0.0, -0.0, 10.0, 0.37, -666.0]), st.just(float("nan")), st.none())


@SETTINGS
@given(data=st.lists(st.tuples(cells, signed_doses), min_size=1, max_size=30), n=st.integers(0, 4))
def test_most_frequent_report_matches_counting(spark, data, n):
    def key(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else str(0.0 if value == 0 else value)
        return value

    want = set()
    for role, pick in (("cell", 0), ("dose", 1)):
        values = [key(row[pick]) for row in data]
        counts = Counter(values)
        first = {}
        for i, v in enumerate(values):
            first.setdefault(v, i)
        order = sorted(counts, key=lambda v: (-counts[v], first[v]))
        want |= {(role, rank, v, counts[v]) for rank, v in enumerate(order[:n], start=1)}
    report = frequency.most_frequent(frame(spark, data), n, role_list=("cell", "dose"))
    assert {tuple(r) for r in report.collect()} == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lines=st.lists(st.text(alphabet="ab \té", max_size=40), min_size=1, max_size=300),
    split_bytes=st.integers(64, 4096),
)
def test_line_positions_follow_the_file(spark, tmp_path_factory, lines, split_bytes):
    import os

    from sigframe.sources import text_files

    # Made-up text lines, blank ones included, read in splits of random size.
    path = os.path.join(str(tmp_path_factory.mktemp("lines")), "f.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = text_files.with_line_positions(spark.read.text(path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.line_no, r.value) for r in got) == list(enumerate(lines))
