"""Sinks, upserts, source-file readers, approximate summaries and stream restarts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sigframe import schema as S
from sigframe.operators import approx, filters, stats
from sigframe.plans import stream_jobs
from sigframe.sources import sinks, text_files
from sigframe.streaming import streams

SIG_DDL = (
    "sig_id string, cell_id string, pert_id string, pert_type string, pert_dose double, pert_dose_unit string,"
    " pert_time double, pert_time_unit string, profile array<float>"
)


def sig_rows(spark, rows):
    return spark.createDataFrame(
        [(sid, cell, "p", "trt_cp", dose, "um", 24.0, "h", prof) for sid, cell, dose, prof in rows], SIG_DDL
    )


def test_partitioned_round_trip_keeps_odd_cells(spark, scratch):
    df = sig_rows(
        spark,
        [
            ("a", "MCF7", 1.0, [1.0, float("nan")]),
            ("b", "MCF7 ", 2.0, [None, 2.0]),
            ("c", "mcf7", 3.0, []),
            ("d", None, 4.0, None),
            ("e", "A/B=1", 5.0, [5.0]),
        ],
    )
    path = os.path.join(scratch, "table")
    sinks.write_signatures(df, path)
    with pytest.raises(Exception):
        sinks.write_signatures(df, path)
    sinks.write_signatures(df, path, mode="overwrite")
    back = {r.sig_id: r for r in sinks.read_signatures(spark, path).collect()}
    assert {k: v.cell_id for k, v in back.items()} == {"a": "MCF7", "b": "MCF7 ", "c": "mcf7", "d": None, "e": "A/B=1"}
    assert back["b"].profile == [None, 2.0] and back["d"].profile is None and back["c"].profile == []


def test_hot_cell_line_is_written_by_several_tasks(spark, scratch):
    # One cell line holds most rows; with a small advisory size the
    # rebalanced write splits it into several files instead of one task.
    rows = [(f"s{i}", "HOT" if i % 10 else f"C{i % 7}", float(i), [float(i)] * 32) for i in range(3000)]
    df = sig_rows(spark, rows).repartition(8)
    path = os.path.join(scratch, "table")
    conf = spark.conf
    previous = conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        sinks.write_signatures(df, path)
    finally:
        conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    hot = [f for f in os.listdir(os.path.join(path, "cell_id=HOT")) if f.endswith(".parquet")]
    assert len(hot) > 1
    assert sinks.read_signatures(spark, path).count() == 3000


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "table")
    first = sig_rows(spark, [("a", "X", 1.0, [1.0]), ("b", "X", 2.0, [2.0]), ("c", "Y", 3.0, [3.0])])
    sinks.upsert_signatures(spark, table, first)
    batch = sig_rows(spark, [("b", "Y", 20.0, [20.0]), ("d", "Z", 4.0, [4.0])])
    sinks.upsert_signatures(spark, table, batch)
    once = sorted((r.sig_id, r.cell_id, r.pert_dose) for r in sinks.read_signatures(spark, table).collect())
    sinks.upsert_signatures(spark, table, batch)
    twice = sorted((r.sig_id, r.cell_id, r.pert_dose) for r in sinks.read_signatures(spark, table).collect())
    assert once == twice == [("a", "X", 1.0), ("b", "Y", 20.0), ("c", "Y", 3.0), ("d", "Z", 4.0)]
    dup = sig_rows(spark, [("e", "X", 1.0, [1.0]), ("e", "X", 2.0, [2.0])])
    with pytest.raises(ValueError):
        sinks.upsert_signatures(spark, table, dup)


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    table = os.path.join(scratch, "table")
    first = sig_rows(
        spark,
        [("a", "X", 1.0, [1.0]), ("b", "X", 2.0, [2.0]), ("c", "Y", 3.0, [3.0]), ("n", None, 5.0, [5.0])],
    )
    sinks.upsert_signatures(spark, table, first)

    def files(cell_folder):
        folder = os.path.join(table, cell_folder)
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    y_before = files("cell_id=Y")
    # "a" moves from X to the null cell; X keeps "b", Y is not touched.
    batch = sig_rows(spark, [("a", None, 10.0, [10.0]), ("n", None, 50.0, [50.0])])
    sinks.upsert_signatures(spark, table, batch)
    got = sorted((r.sig_id, r.cell_id, r.pert_dose) for r in sinks.read_signatures(spark, table).collect())
    assert got == [("a", None, 10.0), ("b", "X", 2.0), ("c", "Y", 3.0), ("n", None, 50.0)]
    assert files("cell_id=Y") == y_before
    # "c", the only row of Y, moves away; a second merge of the same batch changes nothing.
    for _ in range(2):
        sinks.upsert_signatures(spark, table, sig_rows(spark, [("c", "X", 3.0, [3.0])]))
        after = sorted((r.sig_id, r.cell_id, r.pert_dose) for r in sinks.read_signatures(spark, table).collect())
        assert after == [("a", None, 10.0), ("b", "X", 2.0), ("c", "X", 3.0), ("n", None, 50.0)]


@pytest.mark.parametrize("named", [10_000, 1])
def test_upsert_keeps_rows_beside_empty_and_missing_cells(spark, scratch, monkeypatch, named):
    monkeypatch.setattr(sinks, "MAX_NAMED_CELLS", named)
    table = os.path.join(scratch, "table")
    rows = [("a", "", 1.0, [1.0]), ("n", None, 2.0, [2.0]), ("p", "X ", 3.0, [3.0]), ("x", "X", 4.0, [4.0])]
    sinks.upsert_signatures(spark, table, sig_rows(spark, rows))
    sinks.upsert_signatures(spark, table, sig_rows(spark, [("c", "", 5.0, [5.0]), ("x", None, 6.0, [6.0])]))
    got = {r.sig_id: (r.cell_id, r.pert_dose) for r in sinks.read_signatures(spark, table).collect()}
    assert got == {"a": ("", 1.0), "n": (None, 2.0), "p": ("X ", 3.0), "c": ("", 5.0), "x": (None, 6.0)}


def test_cell_filter_reads_few_folders(spark, scratch):
    table = os.path.join(scratch, "table")
    sinks.write_signatures(sig_rows(spark, [(c, c, 1.0, [1.0]) for c in "ABCD"]), table)
    one = sinks.read_signatures(spark, table).filter("cell_id = 'B'")
    assert [r.sig_id for r in one.collect()] == ["B"]
    assert "(cell_id" in one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]


def test_drug_file_reader(spark, scratch):
    # A made-up drug annotation file: nine preamble lines (one blank), a
    # header on line ten, latin-1 letters, a quoted field and NA tokens.
    preamble = ["!comment line"] * 4 + [""] + ["!comment line"] * 4
    header = "pert_iname\tclinical_phase\tmoa\ttarget\tdisease_area\tindication"
    body = [
        "caféine\tLaunched\tadenosine receptor antagonist\tADORA1|ADORA2A\tneurology\tfatigue",
        '"quoted ""name"""\tPhase 2\tNA\t\tNA\t',
        "",
        "zeta\tPreclinical\tkinase inhibitor\tNA\t\t",
    ]
    path = os.path.join(scratch, "drugs.txt")
    with open(path, "wb") as fh:
        fh.write("\n".join(preamble + [header] + body).encode("latin-1"))
    rows = {r.line_no: r for r in text_files.read_drug_file(spark, path).collect()}
    assert sorted(rows) == [10, 11, 13]
    assert rows[10].pert_iname == "caféine" and rows[10].target == "ADORA1|ADORA2A"
    assert rows[11].pert_iname == 'quoted "name"' and rows[11].moa is None and rows[11].target is None
    assert rows[13].target is None and rows[13].disease_area is None


def test_line_positions_are_exact_across_splits(spark, scratch):
    # A made-up drug file of a few thousand lines, read in many small splits:
    # positions must still be the physical line numbers.
    preamble = ["!comment line"] * 3 + [""] + ["!comment line"] * 5
    header = "pert_iname\tclinical_phase\tmoa\ttarget\tdisease_area\tindication"
    body = []
    for i in range(3000):
        body.append("" if i % 97 == 5 else f"drüg{i}\tPhase {i % 4}\tmoa {i}\tT{i}|U{i}\tarea\tNA")
    path = os.path.join(scratch, "drugs.txt")
    with open(path, "wb") as fh:
        fh.write("\r\n".join(preamble + [header] + body).encode("latin-1"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {r.line_no: (r.pert_iname, r.target) for r in text_files.read_drug_file(spark, path).collect()}
        n_splits = spark.read.text(path).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert n_splits > 10
    want = {10 + i: (f"drüg{i}", f"T{i}|U{i}") for i in range(3000) if i % 97 != 5}
    assert got == want


def test_tsv_positions_are_consecutive(spark, scratch):
    header = "\t".join(f.name for f in S.PERT_INFO.fields if f.name != "line_no")
    lines = [header] + [f"BRD-{i}\tname{i}\ttrt_cp\t{i % 2}\tC" for i in range(2000)]
    path = os.path.join(scratch, "perts.tsv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {r.pert_id: r.line_no for r in text_files.read_pert_info_tsv(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {f"BRD-{i}": i for i in range(2000)}


def test_gene_tsv_positions_feed_the_assembly(spark, scratch):
    from sigframe.operators import assemble

    # A made-up gene file; its row order is the order of values in a profile.
    lines = ["gene_id\tgene_symbol\tgene_title\tis_lm"] + [
        f"{100 + i}\tS{i}\ttitle {i}\t{'1' if i % 3 == 0 else '0'}" for i in range(50)
    ]
    path = os.path.join(scratch, "genes.tsv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        genes = text_files.read_gene_info_tsv(spark, path)
        assert genes.schema == S.GENE_INFO
        got = {r.gene_id: r.gene_idx for r in genes.collect()}
        positions = assemble.landmark_positions(genes)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {str(100 + i): i for i in range(50)}
    assert positions == [i for i in range(50) if i % 3 == 0]


def test_tsv_reader_takes_columns_by_header_name(spark, scratch):
    # A made-up perturbation file with extra columns in another order.
    path = os.path.join(scratch, "perts.tsv")
    with open(path, "w") as fh:
        fh.write("pert_iname\tnote\tpert_id\tpert_type\tis_touchstone\tcanonical_smiles\tinchi_key\n")
        fh.write("name1\tx\tBRD-1\ttrt_cp\t1\tC\tK1\n")
        fh.write("name2\ty\tBRD-2\ttrt_sh\tNA\t-666\tK2\n")
    rows = [tuple(r) for r in text_files.read_pert_info_tsv(spark, path).orderBy("line_no").collect()]
    assert rows == [("BRD-1", "name1", "trt_cp", 1, "C", 0), ("BRD-2", "name2", "trt_sh", None, "-666", 1)]
    short = os.path.join(scratch, "short.tsv")
    with open(short, "w") as fh:
        fh.write("pert_id\tpert_iname\nBRD-1\tname1\n")
    with pytest.raises(ValueError, match="lacks columns"):
        text_files.read_pert_info_tsv(spark, short)


def test_drug_file_fields_by_header_name(spark, scratch):
    # A made-up drug file whose header has an extra column and another order.
    preamble = ["!comment line"] * 9
    header = "target\tpert_iname\tnote\tmoa\tclinical_phase\tindication\tdisease_area"
    body = ["T1|T2\tdrug a\tx\tkinase inhibitor\tPhase 1\tNA\tonco"]
    path = os.path.join(scratch, "drugs.txt")
    with open(path, "wb") as fh:
        fh.write("\n".join(preamble + [header] + body).encode("latin-1"))
    rows = [r.asDict() for r in text_files.read_drug_file(spark, path).collect()]
    assert rows == [
        {"pert_iname": "drug a", "clinical_phase": "Phase 1", "moa": "kinase inhibitor", "target": "T1|T2",
         "disease_area": "onco", "indication": None, "line_no": 10}
    ]
    bad = os.path.join(scratch, "bad.txt")
    with open(bad, "wb") as fh:
        fh.write("\n".join(preamble + ["pert_iname\tmoa"] + ["a\tb"]).encode("latin-1"))
    with pytest.raises(ValueError, match="lacks columns"):
        text_files.read_drug_file(spark, bad)


def test_tsv_reader_keeps_sentinel_text(spark, scratch):
    # A made-up sample file with the text sentinel and missing-value tokens.
    header = "inst_id\trna_plate\tcell_id\tpert_id\tpert_iname\tpert_type\tpert_dose\tpert_dose_unit\tpert_time\tpert_time_unit"
    lines = [
        "a:1\tP\tMCF7\tp1\tn\ttrt_cp\t10\tum\t24\th",
        "a:2\tP\tMCF7\tp1\tn\tctl_vehicle\t-666\t-666\t24\th",
        "a:3\tP\tMCF7\tp1\tn\ttrt_cp\tNaN\t\tNA\th",
    ]
    path = os.path.join(scratch, "inst.tsv")
    with open(path, "w") as fh:
        fh.write("\n".join([header] + lines) + "\n")
    rows = {r.inst_id: r for r in text_files.read_sample_info_tsv(spark, path).collect()}
    assert rows["a:2"].pert_dose_unit == "-666" and rows["a:2"].pert_dose == -666.0
    assert rows["a:3"].pert_dose is None and rows["a:3"].pert_time is None and rows["a:3"].pert_dose_unit is None
    assert rows["a:1"].line_no < rows["a:2"].line_no < rows["a:3"].line_no


def test_theta_sketch_counts_close(spark):
    df = spark.range(0, 60000).select(
        F.col("id").cast("string").alias("cell_id"),
        (F.col("id") % 50).cast("string").alias("pert_id"),
        (F.col("id") % 20000).cast("double").alias("pert_dose"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 3).cast("double").alias("pert_time"),
    )
    exact = stats.signature_stats(df).collect()[0]
    est = approx.approx_signature_stats(df).collect()[0]
    assert est.n_rows == exact.n_rows
    assert est.n_compounds == exact.n_compounds == 50
    assert est.n_times == exact.n_times == 4
    for col in ("n_cells", "n_doses"):
        assert abs(est[col] - exact[col]) <= 0.05 * exact[col]


def test_sketches_count_empty_text_and_null(spark):
    rows = [("", "a", 1.0, None), (None, "", 2.0, 6.0), ("A375", "", 2.0, 6.0)]
    df = spark.createDataFrame(rows, "cell_id string, pert_id string, pert_dose double, pert_time double")
    assert approx.approx_signature_stats(df).collect() == stats.signature_stats(df).collect()


def test_running_counts_of_an_empty_table(spark, tmp_path):
    for name, schema in (("sig_info", S.SIGNATURE_INFO), ("inst_info", S.SAMPLE_INFO)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert list(stream_jobs.stream_signature_statistics(spark, str(tmp_path)).first()) == [0, 0, 0, 0, 0]
    assert stream_jobs.stream_dose_unit_counts(spark, str(tmp_path)).collect() == []


def test_misra_gries_bounds(spark):
    rnd = random.Random(3)
    values = [f"v{min(int(rnd.paretovariate(1.2)), 3000)}" for _ in range(30000)]
    df = spark.createDataFrame([(v,) for v in values], "pert_id string").repartition(6)
    k = 200
    out = approx.approx_frequent(df, "pert_id", n=10, k=k).collect()
    exact = Counter(values)
    n = len(values)
    for r in out:
        assert 0 <= exact[r.value] - r.n_rows_est <= n / (k + 1) * 6
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {v for v, c in exact.items() if c > tenth + 2 * 6 * n / (k + 1)}
    assert must <= {r.value for r in out}
    assert [r.rank for r in out] == list(range(1, len(out) + 1))


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    rows = [
        (f"s{i}", "p", "n", "trt_cp", "MCF7" if i % 2 else "A375", float(i % 3), "um", 24.0, "h", "x", i)
        for i in range(40)
    ]
    spark.createDataFrame(rows[:20], S.SIGNATURE_INFO).write.parquet(os.path.join(src, "part1"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stats_out, stats_ckpt = os.path.join(scratch, "stats"), os.path.join(scratch, "stats_ckpt")

    def run():
        stream = streams.read_stream(spark, os.path.join(src, "*"), S.SIGNATURE_INFO)
        streams.stream_filter_signatures(stream, out, ckpt, cells=["MCF7"])
        stream = streams.read_stream(spark, os.path.join(src, "*"), S.SIGNATURE_INFO)
        streams.stream_signature_stats(stream, stats_out, stats_ckpt)

    run()
    run()
    assert sorted(r.sig_id for r in spark.read.parquet(out).collect()) == sorted(r[0] for r in rows[:20] if r[4] == "MCF7")
    spark.createDataFrame(rows[20:], S.SIGNATURE_INFO).write.parquet(os.path.join(src, "part2"))
    run()
    run()
    got = sorted(r.sig_id for r in spark.read.parquet(out).collect())
    assert got == sorted(r[0] for r in rows if r[4] == "MCF7")
    batch = spark.createDataFrame(rows, S.SIGNATURE_INFO)
    assert streams.signature_stats_from_counts(spark, stats_out).collect() == stats.signature_stats(batch).collect()
    assert filters.filter_values(batch, "cell", ["MCF7"]).count() == len(got)


def test_signature_dataset_rerun_replaces(spark, data_root, scratch):
    from sigframe.plans import assembly_jobs

    data_dir = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "dataset")
    first = assembly_jobs.write_signature_dataset(spark, data_dir, out_path=out).count()
    again = assembly_jobs.write_signature_dataset(spark, data_dir, out_path=out)
    assert again.count() == first
    assert again.select("sig_id").distinct().count() == first


def test_stream_job_with_plate_layout_matches_sql(spark, data_root, scratch):
    from compare import duck, rows_of_spark, rows_of_sql
    from sigframe.plans import assembly_jobs, stream_jobs

    data_dir = os.path.join(data_root, "odd")
    matrix_path = os.path.join(scratch, "matrix")
    stored = stream_jobs.store_matrix_by_plate(spark, data_dir, matrix_path, n_buckets=32)
    assert stored.count() == spark.read.parquet(os.path.join(data_dir, "expression_l3.parquet")).count()
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    got = stream_jobs.stream_build_signatures(spark, data_dir, out_path=out, checkpoint=ckpt, matrix_by_plate=matrix_path)
    assert rows_of_spark(got) == rows_of_sql(duck(data_dir), assembly_jobs.BUILD_SIGNATURES_LEVEL3_SQL)


def test_plate_buckets_prune_the_matrix_read(spark, data_root, scratch):
    from sigframe.plans import data

    data_dir = os.path.join(data_root, "sf0.01")
    matrix_path = os.path.join(scratch, "matrix")
    streams.write_matrix_by_plate(data.matrix_level3(spark, data_dir), matrix_path, n_buckets=16)
    stored, n_buckets = streams.read_matrix_by_plate(spark, matrix_path)
    assert n_buckets == 16
    assert len([d for d in os.listdir(matrix_path) if d.startswith("plate_bucket=")]) <= 16
    samples = data.sample_info(spark, data_dir).orderBy("line_no").limit(3).select("inst_id")
    wanted = {r.inst_id for r in samples.collect()}
    pruned = streams.matrix_for_samples(stored, n_buckets, samples)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [plate_bucket" in plan
    got = {r.sample_id for r in pruned.collect()}
    full = {r.sample_id for r in data.matrix_level3(spark, data_dir).collect()}
    # Every wanted sample that has a profile is in the pruned read, which is a small part of the matrix.
    assert wanted & full <= got
    assert len(got) < len(full)


def test_plate_pruned_stream_assembly(spark, data_root, scratch):
    from compare import duck, rows_of_spark, rows_of_sql
    from sigframe.plans import assembly_jobs, data

    data_dir = os.path.join(data_root, "sf0.01")
    matrix_path = os.path.join(scratch, "matrix")
    streams.write_matrix_by_plate(data.matrix_level3(spark, data_dir), matrix_path)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        stream = streams.read_stream(spark, os.path.join(data_dir, "inst_info.parquet"), S.SAMPLE_INFO)
        streams.stream_build_signatures_by_plate(stream, matrix_path, data.gene_info(spark, data_dir), out, ckpt)
    got = rows_of_spark(streams.read_plate_signatures(spark, out))
    assert got == rows_of_sql(duck(data_dir), assembly_jobs.BUILD_SIGNATURES_LEVEL3_SQL)
