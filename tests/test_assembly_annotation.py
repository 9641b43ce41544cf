"""Assembly, annotation, lookups and exports on small hand-made frames."""

from __future__ import annotations

import math

import pytest

from sigframe import schema as S
from sigframe.operators import annotate, assemble, export, filters, lookup, stats

NAN = float("nan")


def genes(spark, n=6, landmarks=(1, 3, 5)):
    rows = [(f"g{i}", f"S{i}", "title", "1" if i in landmarks else "0", i) for i in range(n)]
    # A look-alike flag that must not count as a landmark.
    rows.append(("g99", "S99", "title", " 1", 99))
    return spark.createDataFrame(rows, S.GENE_INFO)


def samples(spark, rows):
    full = [(iid, "plate", cell, pid, "n", ptype, dose, unit, 24.0, "h", i) for i, (iid, cell, pid, ptype, dose, unit) in enumerate(rows)]
    return spark.createDataFrame(full, S.SAMPLE_INFO)


def matrix(spark, rows):
    return spark.createDataFrame(rows, S.MATRIX)


def test_level3_assembly_rules(spark):
    meta = samples(
        spark,
        [
            ("a", "MCF7", "p1", "trt_cp", 10.0, "um"),
            ("b", "MCF7", "p1", "trt_cp", 10.0, "uM"),
            ("c", "MCF7", "p1", "trt_cp", 10.0, "um "),
            ("d", "MCF7", "p1", "trt_cp", -666.0, "-666"),
            ("e", None, "p2", "trt_cp", None, "um"),
            ("f", "MCF7", "p1", "ctl_vehicle", -666.0, "-666"),
            ("g", "MCF7", "p1", "trt_cp", 1.0, "um"),
        ],
    )
    mat = matrix(
        spark,
        [
            ("a", [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]),
            ("e", [0.0, NAN, 2.0, 3.0]),
            ("z", [9.0] * 6),
            ("b", [1.0] * 6),
        ],
    )
    out = {r.sample_id: r for r in assemble.build_signatures(meta, genes(spark), mat, level=3).collect()}
    assert sorted(out) == ["a", "e"]
    assert out["a"].profile == [1.0, 3.0, 5.0]
    assert math.isnan(out["e"].profile[0]) and out["e"].profile[1] == 3.0 and out["e"].profile[2] is None
    assert out["e"].cell_id is None
    full = {r.sample_id: r for r in assemble.build_signatures(meta, genes(spark), mat, level=3, landmarks=False).collect()}
    assert len(full["a"].profile) == 6
    controls = assemble.build_signatures(meta, genes(spark), mat, level=3, pert_type="ctl_vehicle").collect()
    assert controls == []
    with pytest.raises(ValueError):
        assemble.build_signatures(meta, genes(spark), mat, level=3, pert_type="trt_xx")


def test_repeated_ids_fail(spark):
    meta = samples(spark, [("a", "c", "p", "trt_cp", 1.0, "um")])
    mat = matrix(spark, [("a", [1.0]), ("a", [2.0])])
    with pytest.raises(ValueError, match="matrix id"):
        assemble.build_signatures(meta, genes(spark), mat, level=3)
    meta2 = samples(spark, [("a", "c", "p", "trt_cp", 1.0, "um"), ("a", "c", "p", "trt_cp", 1.0, "um")])
    with pytest.raises(ValueError, match="metadata id"):
        assemble.build_signatures(meta2, genes(spark), matrix(spark, [("a", [1.0])]), level=3)


def test_level5_unit_rule_and_cell(spark):
    rows = [
        ("s1", "p", "n", "trt_cp", "MCF7", 1.0, "um", 24.0, "h", "x", 1),
        ("s2", "p", "n", "trt_cp", "MCF7", 1.0, "-666", 24.0, "h", "x", 2),
        ("s3", "p", "n", "trt_cp", "MCF7", 1.0, None, 24.0, "h", "x", 3),
        ("s4", "p", "n", "trt_cp", "mcf7", 1.0, "um", 24.0, "h", "x", 4),
    ]
    sig = spark.createDataFrame(rows, S.SIGNATURE_INFO)
    mat = matrix(spark, [(s, [0.0] * 6) for s in ("s1", "s2", "s3", "s4")])
    all_cells = assemble.build_signatures(sig, genes(spark), mat, level=5)
    assert sorted(r.sig_id for r in all_cells.collect()) == ["s1", "s3", "s4"]
    one = assemble.build_signatures(sig, genes(spark), mat, level=5, cell_line="MCF7")
    assert sorted(r.sig_id for r in one.collect()) == ["s1", "s3"]
    assert all_cells.columns[-1] == "sig_id"


def test_landmarks_exact_text(spark):
    assert assemble.landmark_positions(genes(spark)) == [1, 3, 5]


def test_missing_and_orphans(spark):
    meta = samples(spark, [("a", "c", "p", "trt_cp", 1.0, "um"), ("b", "c", "p", "trt_cp", 1.0, "um")])
    mat = matrix(spark, [("a", [1.0, 2.0]), ("z", [1.0]), ("y", None)])
    assert [r.inst_id for r in assemble.missing_matrix_samples(meta, mat).collect()] == ["b"]
    orphans = {r.sample_id: r.n_values for r in assemble.orphan_matrix_samples(mat, meta).collect()}
    assert orphans == {"z": 1, "y": None}


def pert_rows(spark, rows, with_flag=True):
    df = spark.createDataFrame(
        [(pid, name, ptype, flag, "C", line) for pid, name, ptype, flag, line in rows], S.PERT_INFO
    )
    return df if with_flag else df.drop("is_touchstone")


def drug_rows(spark, rows):
    return spark.createDataFrame(
        [(name, phase, moa, target, None, None, line) for name, phase, moa, target, line in rows], S.DRUG_INFO
    )


def test_last_line_wins_and_touchstone(spark):
    perts = pert_rows(
        spark,
        [
            ("p1", "alpha", "trt_cp", 1, 1),
            ("p1", "alpha2", "trt_cp", None, 5),
            ("p2", "alpha", "trt_cp", 0, 2),
            ("p3", "beta", "trt_cp", 1, 3),
            ("p3", "beta", "trt_cp", 1, 4),
            ("p4", "gamma", "trt_sh", 1, 6),
        ],
    )
    by_id = {r.pert_id: r.is_touchstone for r in lookup.touchstone_by(perts, "pert_id").collect()}
    assert by_id == {"p1": None, "p2": 0, "p3": 1}
    by_name = {r.pert_iname: r.is_touchstone for r in lookup.touchstone_by(perts, "pert_iname").collect()}
    assert by_name == {"alpha": 0, "alpha2": None, "beta": 1}
    names = {r.pert_id: r.pert_iname for r in lookup.id_name_map(perts).collect()}
    assert names["p1"] == "alpha2" and names["p4"] == "gamma"
    assert sorted(r.line_no for r in filters.filter_touchstone(perts).collect()) == [1, 3, 4]
    no_flag = pert_rows(spark, [("p1", "a", "trt_cp", 1, 1), ("p2", "b", "trt_sh", 1, 2)], with_flag=False)
    assert [r.pert_id for r in filters.filter_touchstone(no_flag).collect()] == ["p1"]
    with pytest.raises(ValueError):
        filters.filter_touchstone(perts, "trt_xx")
    row = stats.pert_stats(perts).collect()[0]
    assert (row.n_rows, row.n_touchstone, row.n_rows_type, row.n_touchstone_type) == (6, 4, 5, 3)


def test_drugs_for_perts_semi_join(spark):
    perts = pert_rows(spark, [("p1", "alpha", "trt_cp", 1, 1), ("p2", "alpha", "trt_cp", 1, 2), ("p3", "Alpha", "trt_cp", 0, 3)])
    drugs = drug_rows(
        spark,
        [("alpha", "Launched", "m", "T", 10), ("alpha", "Phase 1", "m", "T", 11), ("Alpha", "Launched", "m", "T", 12), ("zeta", None, None, None, 13)],
    )
    rows, names = lookup.drugs_for_perts(drugs, perts)
    assert sorted(r.line_no for r in rows.collect()) == [10, 11]
    assert [r.pert_iname for r in names.collect()] == ["alpha"]
    counts = {r.pert_iname: r.n_drug_rows for r in lookup.matched_drug_names(drugs, perts).collect()}
    assert counts == {"alpha": 2}


def test_annotation_never_multiplies(spark):
    sig = spark.createDataFrame(
        [
            ("s1", "p1", "n", "trt_cp", "c", 1.0, "um", 24.0, "h", "x", 1),
            ("s2", "p9", "n", "trt_cp", "c", 1.0, "um", 24.0, "h", "x", 2),
            ("s3", "p2", "n", "trt_cp", "c", 1.0, "um", 24.0, "h", "x", 3),
        ],
        S.SIGNATURE_INFO,
    )
    perts = pert_rows(spark, [("p1", "alpha", "trt_cp", 1, 1), ("p2", "alpha", "trt_cp", None, 2), ("p1", "alpha", "trt_cp", 0, 3)])
    drugs = drug_rows(
        spark,
        [
            ("alpha", "Phase 2", "kinase inhibitor|agonist", "A|B", 20),
            ("alpha", "Launched", None, "C", 10),
        ],
    )
    out = {r.sig_id: r for r in annotate.annotate_signatures(sig, perts, drugs).collect()}
    assert len(out) == 3
    assert out["s1"].touchstone == 0
    assert out["s1"].clinical_phase == ["Launched", "Phase 2"]
    assert out["s1"].moa == [None, "kinase inhibitor|agonist"]
    assert out["s2"].touchstone is None and out["s2"].moa == []
    assert out["s3"].touchstone is None and out["s3"].target == ["C", "A|B"]
    annotated = annotate.annotate_signatures(sig, perts, drugs)
    # Element 0 of moa is null for every matched row, so no token matches.
    assert annotate.filter_annotation_tokens(annotated, "moa", ["agonist"]).count() == 0
    assert sorted(r.sig_id for r in annotate.filter_annotation_tokens(annotated, "target", ["C"]).collect()) == ["s1", "s3"]
    assert annotate.filter_annotation_tokens(annotated, "target", ["A"]).count() == 0
    assert annotate.filter_annotation_tokens(annotated, "target", []).count() == 0
    assert sorted(r.sig_id for r in annotate.filter_touchstone_flags(annotated, [None]).collect()) == ["s2", "s3"]
    assert annotate.filter_touchstone_flags(annotated, []).count() == 0
    with pytest.raises(ValueError):
        annotate.filter_annotation_tokens(annotated, "indication", ["x"])


def test_drug_summaries(spark):
    drugs = drug_rows(
        spark,
        [
            ("a", "Launched", "m1", "T1|T2", 10),
            ("b", "", "", "NA", 11),
            ("c", "NA", None, None, 12),
            ("d", "Launched", "m1", "T2||T1", 13),
        ],
    )
    row = stats.drug_stats(drugs).collect()[0]
    assert (row.n_drugs, row.n_moa, row.n_targets) == (4, 2, 4)  # tokens T1, T2, "", nan
    tokens = {r.token: r.n_rows for r in stats.drug_target_tokens(drugs).collect()}
    assert tokens == {"T1": 2, "T2": 2, "": 1, "nan": 2}
    phases = {r.clinical_phase: r.n_rows for r in stats.clinical_phase_counts(drugs).collect()}
    assert phases == {"Launched": 2, None: 2}


def test_long_and_wide_round_trip(spark, monkeypatch):
    sigs = spark.createDataFrame(
        [
            ("s1", "c1", "p1", "trt_cp", 1.0, "um", 24.0, "h", [0.5, 1.5, NAN, 3.5, 4.5, 5.5]),
            ("s2", "c2", "p2", "trt_cp", 2.0, "um", 6.0, "h", [7.0, 8.0]),
        ],
        "sig_id string, cell_id string, pert_id string, pert_type string, pert_dose double, pert_dose_unit string,"
        " pert_time double, pert_time_unit string, profile array<float>",
    )
    long = {(r.sig_id, r.gene_idx): r.value for r in export.to_long(sigs, genes(spark)).collect()}
    assert sorted(long) == [("s1", 1), ("s1", 3), ("s1", 5), ("s2", 1)]
    assert long[("s2", 1)] == 8.0
    wide = {r["cell_lines"]: r for r in export.to_wide(sigs, 6).collect()}
    assert [wide["c1"][str(i)] for i in (0, 1, 3)] == [0.5, 1.5, 3.5]
    assert math.isnan(wide["c1"]["2"]) and wide["c2"]["2"] is None
    monkeypatch.setattr(export, "MAX_SELECT_COLUMNS", 2)
    monkeypatch.setattr(export, "MAX_BLOCK_VALUES", 6)
    arrow = {r["cell_lines"]: r for r in export.to_wide(sigs, 6).collect()}
    for cell in ("c1", "c2"):
        for i in range(6):
            a, b = wide[cell][str(i)], arrow[cell][str(i)]
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b
        assert arrow[cell]["doses"] == wide[cell]["doses"]


def test_token_filter_edges(spark):
    ddl = "sig_id string, touchstone int, clinical_phase array<string>, moa array<string>, target array<string>"
    rows = [
        ("a", 1, ["Launched"], ["A|B"], ["T1"]),
        ("b", 0, ["Phase 1"], ["C", "A"], ["T2"]),
        ("c", None, [], [], []),
        ("d", 1, [None], [None, "A"], [None]),
        ("e", 1, [""], [""], [""]),
        ("f", 1, ["Launched"], ["A|A|B"], ["T1|"]),
    ]
    annotated = spark.createDataFrame(rows, ddl)

    def ids(field, values):
        return sorted(r.sig_id for r in annotate.filter_annotation_tokens(annotated, field, values).collect())

    assert ids("moa", ["A"]) == ["a", "f"]
    assert ids("moa", [""]) == ["e"]
    assert ids("target", [""]) == ["e", "f"]
    assert ids("moa", ["a"]) == []
    assert ids("clinical_phase", ["Launched", None]) == ["a", "f"]
    assert ids("moa", []) == []
