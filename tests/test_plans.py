"""Plan shapes the jobs rely on to scale: pushdown, map-side work, bounded steps."""

from __future__ import annotations

import os

import pytest

from sigframe import schema as S
from sigframe.operators import filters
from sigframe.plans import assembly_jobs as aj
from sigframe.plans import signature_jobs as sj


def plan_of(df) -> str:
    """The physical plan as text, with scan details written out in full."""
    conf = df.sparkSession.conf
    previous = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.fixture
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def scan_lines(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line]


def test_membership_and_range_filters_reach_the_scan(spark, data_dir):
    cells = scan_lines(plan_of(sj.filter_cell_lines(spark, data_dir)), "sig_info.parquet")
    assert cells and "In(cell_id" in cells[0]
    doses = scan_lines(plan_of(sj.filter_dose_range(spark, data_dir)), "sig_info.parquet")
    assert doses and "GreaterThan(pert_dose" in doses[0] and "LessThan(pert_dose" in doses[0]


def test_unit_rules_reach_the_scan(spark, data_dir):
    from sigframe.plans import catalog_jobs as cj

    level3 = scan_lines(plan_of(cj.filter_dose_unit_level3(spark, data_dir)), "inst_info.parquet")
    assert level3 and "EqualTo(pert_dose_unit" in level3[0]
    level5 = scan_lines(plan_of(sj.filter_dose_unit_level5(spark, data_dir)), "sig_info.parquet")
    assert level5 and "Or(IsNull(pert_dose_unit)" in level5[0]


def test_frequency_report_limits_each_role_before_the_shuffle(spark, data_dir):
    plan = plan_of(sj.most_frequent_values(spark, data_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert len(scan_lines(plan, "sig_info.parquet")) == 1


def test_mean_profiles_sum_map_side_without_gathering(spark, data_dir):
    jobs = (aj.compound_mean_profiles, aj.cell_mean_profiles, aj.condition_mean_profiles, aj.replicate_consensus_profiles)
    for df in (job(spark, data_dir) for job in jobs):
        plan = plan_of(df)
        assert "partial_aggregate_metrics" in plan
        assert "collect_list" not in plan and "Generate" not in plan.split("ObjectHashAggregate")[0]


def test_profiles_are_sliced_before_leaving_the_scan_stage(spark, data_dir):
    plan = plan_of(aj.replicate_consensus_profiles(spark, data_dir))
    matrix_scan = [i for i, line in enumerate(plan.splitlines()) if "FileScan" in line and "expression_l3" in line]
    lines = plan.splitlines()
    # The slicing projection sits directly above the matrix scan, below any exchange.
    above = "\n".join(lines[max(0, matrix_scan[0] - 4): matrix_scan[0]])
    assert "transform([" in above


def test_long_lists_join_a_broadcast_value_table(spark, monkeypatch):
    monkeypatch.setattr(filters, "MAX_LITERAL_VALUES", 2)
    rows = [(f"s{i}", "p", "n", "trt_cp", f"C{i % 5}", 1.0, "um", 24.0, "h", "x", i) for i in range(20)]
    df = spark.createDataFrame(rows, S.SIGNATURE_INFO)
    plan = plan_of(filters.filter_values(df, "cell", ["C1", "C2", "C3"]))
    assert "BroadcastHashJoin" in plan and "InSet" not in plan and " IN (" not in plan
