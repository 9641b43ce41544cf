"""Profile jobs against reference SQL or a plain computation of the same results."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from compare import diff, duck
from sigframe.operators import releases, replicates, similarity
from sigframe.operators.replicates import mean_correlation
from sigframe.operators.treatment_effects import two_sided_p
from sigframe.plans import assembly_jobs as aj


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def landmark_profiles(data_dir: str) -> dict[str, tuple[str, str, np.ndarray]]:
    """Compound signatures as ``sig_id -> (pert_id, cell_id, profile)``; gaps are NaN."""
    rows = duck(data_dir).execute(f"SELECT sig_id, pert_id, cell_id, profile FROM ({aj.BUILD_SIGNATURES_LEVEL5_SQL})")
    return {s: (p, c, np.array([math.nan if v is None else v for v in x], float)) for s, p, c, x in rows.fetchall()}


def test_plate_medians_take_more_tasks_for_more_values(spark, monkeypatch):
    monkeypatch.setattr(replicates, "TASK_VALUES", 20)
    rng = np.random.default_rng(5)
    values = {plate: rng.normal(size=(n, 4)) for plate, n in (("a", 30), ("b", 7), (None, 2), ("c", 1))}
    rows = [(plate, row.tolist()) for plate, found in values.items() for row in found]
    medians = replicates.plate_medians(spark.createDataFrame(rows, "rna_plate string, profile array<double>"), 4)
    assert ", 9), REPARTITION_BY_NUM" in medians._jdf.queryExecution().executedPlan().toString()
    found = {r.rna_plate: [(s.m, s.d) for s in r.stats] for r in medians.collect()}
    assert found.keys() == values.keys()
    for plate, x in values.items():
        m = np.median(x, axis=0)
        assert np.allclose(found[plate], np.stack([m, np.median(abs(x - m), axis=0)], axis=1))


def test_correlation_of_few_values():
    assert mean_correlation([np.array([1.0, 2.0])]) is None
    assert mean_correlation([np.array([0.1, 0.1, 0.1]), np.array([1.0, 2.0, 3.0])]) is None
    assert mean_correlation([np.array([1.0, 2.0, np.nan]), np.array([2.0, 4.0, 0.0])]) == pytest.approx(1)


def running_sum(values: list[tuple[float, int]], listed: set[int]) -> float:
    total = sum(abs(v) for v, g in values if g in listed)
    others = sum(g not in listed for _, g in values)
    if not total or not others:
        return 0.0
    now = high = low = 0.0
    for v, g in values:
        now += abs(v) / total if g in listed else -1 / others
        high, low = max(high, now), min(low, now)
    return high if high >= -low else low


def test_components_of_too_few_signatures(spark):
    one = spark.createDataFrame([("a", [1.0, 2.0])], "sig_id string, profile array<float>")
    components, coordinates = similarity.principal_components(one, 2, 1)
    assert components.count() == 0 and coordinates.collect()[0].coordinates == []


def test_current_release_wins_in_any_order(spark):
    meta = "pert_type string, pert_dose double, pert_dose_unit string, pert_time double, pert_time_unit string, pert_iname string"
    current = spark.createDataFrame(
        [("s1", "A", "p", "t", None, "-666", 24.0, None, "n")] * 2, f"sig_id string, cell_id string, pert_id string, {meta}"
    )
    older = spark.createDataFrame(
        [("s1", "B", "p", "t", "n", "1 um", "6 h"), ("s2", "C", "p", "t", "n", "-666", "6 h"), ("s2", "C", "p", "t", "n", "-666", "6 h"),
         ("s3", "D", "p", "t", "n", "1", "6 h")],
        "sig_id string, cell_id string, pert_id string, pert_type string, pert_iname string, pert_idose string, pert_itime string",
    )
    for a in (older, older.orderBy("sig_id", ascending=False)):
        rows = releases.unify_releases(current, a).rows.orderBy("sig_id").collect()
        assert [(r.sig_id, r.cell_id, r.pert_dose, r.pert_dose_unit, r.release) for r in rows] == [
            ("s1", "A", None, "-666", "sig_info"), ("s2", "C", -666.0, "-666", "sig_info_v1")
        ]


def test_students_t():
    # The density summed over a fine grid.
    x = np.linspace(0, 1, 200_001)
    for freedom in (1.0, 2.5, 7.0, 60.0):
        for t in (0.0, 0.3, 1.1, 2.7, 9.0):
            angle = np.arctan(t / math.sqrt(freedom)) * x
            scale = 2 * math.exp(math.lgamma(freedom / 2 + 0.5) - math.lgamma(freedom / 2)) / math.sqrt(math.pi)
            inside = scale * np.trapezoid(np.cos(angle) ** (freedom - 1), angle)
            assert two_sided_p([t], [freedom])[0] == pytest.approx(1 - inside, abs=1e-8)
