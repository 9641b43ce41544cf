"""The command-line job runner: parameters, output and errors."""

from __future__ import annotations

import os

import pytest

from sigframe.plans import run


def test_parse_param_reads_json_then_text():
    assert run.parse_param("n=5") == ("n", 5)
    assert run.parse_param('cells=["MCF7", "A375"]') == ("cells", ["MCF7", "A375"])
    assert run.parse_param("role=compound") == ("role", "compound")
    assert run.parse_param("x=null") == ("x", None)
    with pytest.raises(ValueError):
        run.parse_param("novalue")


def test_runner_writes_a_job_result(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "top")
    code = run.main(["top_n_by_role", "--data-dir", data_dir, "--output", out, "--param", "role=compound", "--param", "n=2"])
    assert code == 0
    stored = spark.read.parquet(out)
    direct = run.run(spark, "top_n_by_role", data_dir, {"role": "compound", "n": 2})
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))
    # The output folder is never replaced unless asked.
    with pytest.raises(Exception):
        run.main(["top_n_by_role", "--data-dir", data_dir, "--output", out])


def test_runner_refuses_unknown_jobs_and_missing_arguments(spark, data_root):
    with pytest.raises(ValueError):
        run.run(spark, "no_such_job", os.path.join(data_root, "sf0.001"))
    assert run.main(["signature_statistics"]) == 2


def test_filter_cli_parquet_and_tsv(spark, data_root, scratch, capsys):
    from sigframe.operators import filters
    from sigframe.plans import cli
    from sigframe.sources import tables

    table = os.path.join(data_root, "sf0.001", "sig_info.parquet")
    sigs = tables.read_signature_info(spark, table)
    cells = [r.cell_id for r in sigs.groupBy("cell_id").count().orderBy("count", ascending=False).limit(2).collect()]
    out = os.path.join(scratch, "out")
    assert cli.main(["--input", table, "--output", out, "--cells", *cells, "--doses", "10", "0.37"]) == 0
    printed = capsys.readouterr().out
    assert "input:" in printed and "dose:" in printed
    want = filters.filter_signatures(sigs, cells=cells, doses=[10.0, 0.37])
    assert sorted(r.sig_id for r in spark.read.parquet(out).collect()) == sorted(r.sig_id for r in want.collect())

    # The same rows from a tab-separated copy of the table.
    tsv = os.path.join(scratch, "sig_info.tsv")
    with open(tsv, "w") as fh:
        columns = [c for c in sigs.columns if c != "line_no"]
        fh.write("\t".join(columns) + "\n")
        for r in sigs.orderBy("line_no").collect():
            fh.write("\t".join("" if r[c] is None else str(r[c]) for c in columns) + "\n")
    out_tsv = os.path.join(scratch, "out_tsv")
    assert cli.main(["--input", tsv, "--tsv", "--output", out_tsv, "--cells", *cells, "--doses", "10", "0.37"]) == 0
    assert sorted(r.sig_id for r in spark.read.parquet(out_tsv).collect()) == sorted(r.sig_id for r in want.collect())


def test_runner_previews_rows(spark, data_root, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    assert run.main(["signature_statistics", "--data-dir", data_dir, "--show", "5"]) == 0
    printed = capsys.readouterr().out
    assert "n_rows" in printed and "n_cells" in printed
    # --output and --show together are refused.
    assert run.main(["signature_statistics", "--data-dir", data_dir, "--show", "5", "--output", "/nowhere"]) == 2
