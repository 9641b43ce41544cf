"""Dose/time text parsing against a plain-Python statement of the rule."""

from __future__ import annotations

import math
import os

import pytest

from sigframe import schema as S
from sigframe.operators import dose_time
from sigframe.plans import assembly_jobs, data, stream_jobs


def plain_parse(text):
    """The rule in plain Python: exact sentinel, else split on white space, float() the first token."""
    if text is None:
        return None
    if text == "-666":
        return (-666.0, "-666")
    toks = text.split()
    if len(toks) < 2:
        return None
    try:
        value = float(toks[0])
    except ValueError:
        return None
    return (value, toks[1])


# Text forms, including made-up malformed ones: extra spaces, trailing
# tokens, no unit, bad numbers, a no-break space, underscores, exponents,
# non-ASCII decimal digits and a superscript digit (not a decimal digit).
CASES = [
    "10 um",
    "0.37 um",
    "  10   um x",
    "10",
    "1d um",
    "nan um",
    "NaN h",
    "-inf um",
    "Infinity h",
    "1_000 um",
    "1__0 um",
    "_1 um",
    "1e3 um",
    "1E-2 um",
    ".5 um",
    "5. um",
    "+3 h",
    "-666",
    " -666",
    "-666 um",
    "10 um",
    "24\th",
    "",
    "   ",
    None,
    "1.5.2 um",
    "0x10 um",
    "e5 um",
    "1e um",
    "12 　h",
    "3 um",
    "\u00a010\u00a0um\u00a0",
    "2\u2009um",
    "4\x1cum",
    "5\u200bum",
    "\u0663 um",
    "\uff11\uff10 h",
    "\u0661.\u0665e\u0662 um",
    "\u00b3 um",
]


def same(a, b):
    if a is None or b is None:
        return a is b
    va, ua = a
    vb, ub = b
    return ua == ub and ((math.isnan(va) and math.isnan(vb)) or va == vb)


def test_parse_matches_plain_rule(spark):
    rows = [(f"s{i}", "p", "n", "trt_cp", "c", t, "24 h") for i, t in enumerate(CASES)]
    df = spark.createDataFrame(rows, S.SIGNATURE_INFO_TEXT)
    parsed = {r.sig_id: r for r in dose_time.parse_dose_time(df).collect()}
    for i, text in enumerate(CASES):
        r = parsed[f"s{i}"]
        got = (r.pert_dose, r.pert_dose_unit) if r.parse_ok else None
        assert same(got, plain_parse(text)), (text, got, plain_parse(text))
        if not r.parse_ok:
            assert r.failed_column == "pert_idose"


def test_split_routes_failures(spark):
    rows = [("a", "p", "n", "t", "c", "10 um", "24 h"), ("b", "p", "n", "t", "c", "10", "x"), ("a", "p", "n", "t", "c", "10 um", "24 h")]
    split = dose_time.split_dose_time(spark.createDataFrame(rows, S.SIGNATURE_INFO_TEXT))
    assert split.rows.count() == 2
    bad = split.quarantine.collect()
    assert len(bad) == 1 and bad[0].failed_column == "pert_idose|pert_itime"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_table_matches_plain_rule(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    text = data.signature_info_text(spark, data_dir)
    expected = []
    for r in text.collect():
        d, t = plain_parse(r.pert_idose), plain_parse(r.pert_itime)
        if d is not None and t is not None:
            expected.append((r.sig_id, r.pert_idose, r.pert_itime, d, t))
    got = assembly_jobs.augment_sig_dose_time(spark, data_dir).collect()
    assert len(got) == len(expected)
    key = {(e[0], e[1], e[2]): e for e in expected}
    for r in got:
        e = key[(r.sig_id, r.pert_idose, r.pert_itime)]
        assert same((r.pert_dose, r.pert_dose_unit), e[3]) and same((r.pert_time, r.pert_time_unit), e[4])
    streamed = stream_jobs.stream_augment_dose_time(spark, data_dir).collect()
    assert sorted((r.sig_id, r.pert_idose, r.pert_itime) for r in streamed) == sorted(
        (e[0], e[1], e[2]) for e in expected
    )
    in_range = assembly_jobs.text_release_dose_range(spark, data_dir).collect()
    assert len(in_range) == sum(1 for e in expected if 0 < e[3][0] < 5)


def test_parse_without_sentinel_rule(spark):
    rows = [("a", "p", "n", "t", "c", "-666", "24 h"), ("b", "p", "n", "t", "c", "10 um", "-666")]
    df = spark.createDataFrame(rows, S.SIGNATURE_INFO_TEXT)
    plain = {r.sig_id: r for r in dose_time.parse_dose_time(df, sentinel=None).collect()}
    assert not plain["a"].parse_ok and plain["a"].failed_column == "pert_idose"
    assert not plain["b"].parse_ok and plain["b"].failed_column == "pert_itime"
    default = {r.sig_id: r for r in dose_time.parse_dose_time(df).collect()}
    assert default["a"].parse_ok and default["a"].pert_dose == -666.0 and default["a"].pert_dose_unit == "-666"
