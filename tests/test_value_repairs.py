"""Values that are easily lost: whole numbers beyond 2**53, missing tokens and absent columns in files, many repeated ids."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sigframe.operators import filters, frequency
from sigframe.plans import catalog_jobs, run
from sigframe.sources import sinks, tables, text_files


@pytest.mark.parametrize("extra", [0, filters.MAX_LITERAL_VALUES])
def test_large_whole_numbers_match_exactly(spark, extra):
    big = 2**53
    df = spark.createDataFrame([(big,), (big + 1,)], "n long")
    for fractions in ([], [0.5, float("inf"), 1e300]):
        frame, found = filters.with_membership(df, "n", [big, *fractions, *range(extra)], "_found")
        assert [r.n for r in frame.filter(found).select("n").collect()] == [big]


def test_time_column_is_refused_by_any_name(spark):
    df = spark.createDataFrame([("A", 24.0, 1)], "cell_id string, pert_time double, line_no long")
    with pytest.raises(ValueError, match="rank slices"):
        frequency.filter_rank_slice(df, "pert_time", 0, 0)


def test_every_repeated_id_is_reported(spark):
    df = spark.createDataFrame([(f"s{i % 30}",) for i in range(61)], "sig_id string")
    assert tables.repeated_keys(df, "sig_id").count() == 30


def test_perturbation_file_without_flag_and_with_missing_text(spark, scratch):
    path = os.path.join(scratch, "perts.txt")
    with open(path, "w") as f:
        f.write("pert_id\tpert_iname\tpert_type\tcanonical_smiles\np1\tNA\ttrt_cp\t-666\n")
    row = text_files.read_pert_info_tsv(spark, path).first()
    assert (row.pert_id, row.pert_iname, row.is_touchstone, row.canonical_smiles) == ("p1", None, None, "-666")


def test_matched_names_are_stored_beside_the_drug_rows(spark, data_root, scratch):
    rows = catalog_jobs.drugs_for_perturbations(spark, os.path.join(data_root, "odd"), out_path=f"{scratch}/drugs")
    names = [r.pert_iname for r in spark.read.parquet(f"{scratch}/drugs-names").collect()]
    assert names and sorted(names) == sorted({r.pert_iname for r in rows.collect()})


def test_runner_keeps_empty_cell_lines(spark, data_root, scratch):
    tables_dir = f"{scratch}/tables"
    for name in ("sig_info", "gene_info", "expression_l5"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        if name == "sig_info":
            table = table.withColumn("cell_id", F.lit(""))
        table.write.parquet(f"{tables_dir}/{name}.parquet")
    args = ["build_signatures_level5", "--data-dir", tables_dir, "--output", f"{scratch}/out", "--partition-by", "cell_id"]
    assert run.main(args) == 0
    stored = sinks.read_signatures(spark, f"{scratch}/out")
    assert [r.cell_id for r in stored.select("cell_id").distinct().collect()] == [""]
