"""Consensus profiles and per-group summaries on small hand-made frames."""

from __future__ import annotations

import math
import random

import numpy as np

from sigframe import schema as S
from sigframe.operators import stats

NAN = float("nan")


def sig_rows(spark, rows):
    """Signature metadata ``(sig_id, distil_id)`` with filler columns."""
    full = [
        (sid, "p1", "n", "trt_cp", "MCF7", 10.0, "um", 24.0, "h", distil, i)
        for i, (sid, distil) in enumerate(rows)
    ]
    return spark.createDataFrame(full, S.SIGNATURE_INFO)


def brute_force(sig_list, profiles, positions):
    """Mean per position over each signature's distinct replicates, in plain Python."""
    out = {}
    for sid, distil in sig_list:
        if distil is None:
            continue
        reps = [profiles[r] for r in dict.fromkeys(distil.split("|")) if profiles.get(r) is not None]
        if not reps:
            continue
        means = []
        for p in positions:
            vals = [r[p] for r in reps if p < len(r) and r[p] is not None and not math.isnan(r[p])]
            means.append(float(np.mean(vals)) if vals else None)
        out[sid] = (len(reps), means)
    return out


def test_cell_compound_counts(spark):
    rows = [
        ("s1", "p1", "n", "trt_cp", "MCF7", 10.0, "um", 24.0, "h", "x", 0),
        ("s2", "p1", "n", "trt_cp", "MCF7", 10.0, "um", 6.0, "h", "x", 1),
        ("s3", "p1", "n", "trt_cp", "MCF7", NAN, "um", 6.0, "h", "x", 2),
        ("s4", "p1", "n", "trt_cp", "A375", 1.0, "-666", 6.0, "h", "x", 3),  # sentinel unit: dropped
        ("s5", "p2", "n", "trt_cp", None, None, None, None, None, "x", 4),
        ("s6", "p1", "n", "ctl_vehicle", "MCF7", 1.0, "um", 6.0, "h", "x", 5),  # not a compound
    ]
    sigs = spark.createDataFrame(rows, S.SIGNATURE_INFO)
    got = {(r.cell_id, r.pert_id): (r.n_signatures, r.n_doses, r.n_times) for r in stats.cell_compound_counts(sigs).collect()}
    assert got == {("MCF7", "p1"): (3, 1, 2), (None, "p2"): (1, 0, 0)}


def test_plate_summary(spark):
    samples = spark.createDataFrame(
        [
            ("a", "P1", "MCF7", "p1", "n", "trt_cp", 1.0, "um", 24.0, "h", 0),
            ("b", "P1", "A375", "p1", "n", "ctl_vehicle", -666.0, "-666", 24.0, "h", 1),
            ("c", "P1", "MCF7", "p2", "n", "trt_cp", 1.0, "um", 24.0, "h", 2),
            ("d", "P2", None, "p2", "n", "trt_cp", 1.0, "um", 24.0, "h", 3),
        ],
        S.SAMPLE_INFO,
    )
    matrix = spark.createDataFrame([("a", [1.0]), ("d", [2.0]), ("zz", [3.0])], S.MATRIX)
    got = {r.rna_plate: tuple(r)[1:] for r in stats.plate_summary(samples, matrix).collect()}
    assert got == {"P1": (3, 2, 2, 1), "P2": (1, 0, 1, 1)}


def test_touchstone_cell_coverage(spark):
    from sigframe.operators import annotate

    perts = spark.createDataFrame(
        [
            ("p1", "a", "trt_cp", 1, "C", 0),
            ("p2", "b", "trt_cp", 1, "C", 1),
            ("p2", "b", "trt_cp", 0, "C", 5),  # a later line drops the flag
            ("p3", "c", "trt_cp", 0, "C", 2),
            ("p3", "c", "trt_cp", 1, "C", 6),  # a later line sets it
            ("p4", "d", "trt_sh", 1, "-666", 3),  # touchstone, but not a compound
            ("p5", "e", "trt_cp", None, "C", 4),
        ],
        S.PERT_INFO,
    )

    def sig(sid, cell, pid):
        return (sid, pid, "n", "trt_cp", cell, 1.0, "um", 24.0, "h", "x", 0)

    sigs = spark.createDataFrame(
        [sig("s1", "A", "p1"), sig("s2", "A", "p1"), sig("s3", "A", "p3"), sig("s4", "B", "p2"), sig("s5", None, "p3"),
         sig("s6", "B", "p4"), sig("s7", "B", "p5")],
        S.SIGNATURE_INFO,
    )
    got = {r.cell_id: tuple(r)[1:] for r in annotate.touchstone_cell_coverage(sigs, perts, "trt_cp").collect()}
    assert got == {"A": (3, 2, 2, 1.0), None: (1, 1, 2, 0.5)}
    no_flag = perts.drop("is_touchstone")
    assert annotate.touchstone_cell_coverage(sigs, no_flag, "trt_cp").count() == 0
