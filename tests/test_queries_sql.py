"""Every job with a reference SQL statement returns exactly the SQL's rows."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from sigframe.plans import assembly_jobs as aj
from sigframe.plans import catalog_jobs as cj
from sigframe.plans import load_jobs as lj
from sigframe.plans import signature_jobs as sj
from sigframe.plans import stream_jobs as st

PAIRS = {
    "slice_landmark_profiles": (aj.slice_landmark_profiles, aj.SLICE_LANDMARK_PROFILES_SQL),
    "select_profiles_by_metadata": (aj.select_profiles_by_metadata, aj.SELECT_PROFILES_BY_METADATA_SQL),
    "missing_matrix_samples": (aj.missing_matrix_samples, aj.MISSING_MATRIX_SAMPLES_SQL),
    "orphan_matrix_samples": (aj.orphan_matrix_samples, aj.ORPHAN_MATRIX_SAMPLES_SQL),
    "export_long": (aj.export_long, aj.EXPORT_LONG_SQL),
    "annotate_signatures": (aj.annotate_signatures, aj.ANNOTATE_SIGNATURES_SQL),
    "filter_touchstone_signatures": (aj.filter_touchstone_signatures, aj.FILTER_TOUCHSTONE_SIGNATURES_SQL),
    "filter_annotation_tokens": (aj.filter_annotation_tokens, aj.FILTER_ANNOTATION_TOKENS_SQL),
    "write_signature_dataset": (aj.write_signature_dataset, aj.WRITE_SIGNATURE_DATASET_SQL),
    "build_signatures_level3": (aj.build_signatures_level3, aj.BUILD_SIGNATURES_LEVEL3_SQL),
    "build_signatures_level5": (aj.build_signatures_level5, aj.BUILD_SIGNATURES_LEVEL5_SQL),
    "level3_signature_statistics": (aj.level3_signature_statistics, aj.LEVEL3_SIGNATURE_STATISTICS_SQL),
    "assembly_report": (aj.assembly_report, aj.ASSEMBLY_REPORT_SQL),
    "touchstone_signature_profiles": (aj.touchstone_signature_profiles, aj.TOUCHSTONE_SIGNATURE_PROFILES_SQL),
    "moa_signature_counts": (aj.moa_signature_counts, aj.MOA_SIGNATURE_COUNTS_SQL),
    "signature_replicate_coverage": (aj.signature_replicate_coverage, aj.SIGNATURE_REPLICATE_COVERAGE_SQL),
    "landmark_value_summary": (aj.landmark_value_summary, aj.LANDMARK_VALUE_SUMMARY_SQL),
    "replicate_consensus_profiles": (aj.replicate_consensus_profiles, aj.REPLICATE_CONSENSUS_PROFILES_SQL),
    "plate_summary": (aj.plate_summary, aj.PLATE_SUMMARY_SQL),
    "compound_mean_profiles": (aj.compound_mean_profiles, aj.COMPOUND_MEAN_PROFILES_SQL),
    "touchstone_cell_coverage": (aj.touchstone_cell_coverage, aj.TOUCHSTONE_CELL_COVERAGE_SQL),
    "cell_mean_profiles": (aj.cell_mean_profiles, aj.CELL_MEAN_PROFILES_SQL),
    "condition_mean_profiles": (aj.condition_mean_profiles, aj.CONDITION_MEAN_PROFILES_SQL),
    "drug_target_tokens": (cj.drug_target_tokens, cj.DRUG_TARGET_TOKENS_SQL),
    "drugs_for_perturbations": (cj.drugs_for_perturbations, cj.DRUGS_FOR_PERTURBATIONS_SQL),
    "matched_drug_names": (cj.matched_drug_names, cj.MATCHED_DRUG_NAMES_SQL),
    "drug_statistics": (cj.drug_statistics, cj.DRUG_STATISTICS_SQL),
    "pert_statistics": (cj.pert_statistics, cj.PERT_STATISTICS_SQL),
    "duplicate_pert_names": (cj.duplicate_pert_names, cj.DUPLICATE_PERT_NAMES_SQL),
    "touchstone_by_pert_id": (cj.touchstone_by_pert_id, cj.TOUCHSTONE_BY_PERT_ID_SQL),
    "touchstone_by_pert_name": (cj.touchstone_by_pert_name, cj.TOUCHSTONE_BY_PERT_NAME_SQL),
    "pert_id_name_map": (cj.pert_id_name_map, cj.PERT_ID_NAME_MAP_SQL),
    "compound_identities": (cj.compound_identities, cj.COMPOUND_IDENTITIES_SQL),
    "current_pert_catalog": (cj.current_pert_catalog, cj.CURRENT_PERT_CATALOG_SQL),
    "filter_pert_type": (cj.filter_pert_type, cj.FILTER_PERT_TYPE_SQL),
    "filter_dose_unit_level3": (cj.filter_dose_unit_level3, cj.FILTER_DOSE_UNIT_LEVEL3_SQL),
    "touchstone_perturbations": (cj.touchstone_perturbations, cj.TOUCHSTONE_PERTURBATIONS_SQL),
    "landmark_genes": (cj.landmark_genes, cj.LANDMARK_GENES_SQL),
    "distinct_pert_types": (cj.distinct_pert_types, cj.DISTINCT_PERT_TYPES_SQL),
    "dose_unit_counts": (cj.dose_unit_counts, cj.DOSE_UNIT_COUNTS_SQL),
    "clinical_phase_counts": (cj.clinical_phase_counts, cj.CLINICAL_PHASE_COUNTS_SQL),
    "sentinel_profile": (cj.sentinel_profile, cj.SENTINEL_PROFILE_SQL),
    "pert_type_summary": (cj.pert_type_summary, cj.PERT_TYPE_SUMMARY_SQL),
    "filter_cell_lines": (sj.filter_cell_lines, sj.FILTER_CELL_LINES_SQL),
    "filter_compounds": (sj.filter_compounds, sj.FILTER_COMPOUNDS_SQL),
    "filter_doses": (sj.filter_doses, sj.FILTER_DOSES_SQL),
    "filter_times": (sj.filter_times, sj.FILTER_TIMES_SQL),
    "filter_dose_range": (sj.filter_dose_range, sj.FILTER_DOSE_RANGE_SQL),
    "filter_signature_chain": (sj.filter_signature_chain, sj.FILTER_SIGNATURE_CHAIN_SQL),
    "signature_filter_funnel": (sj.signature_filter_funnel, sj.SIGNATURE_FILTER_FUNNEL_SQL),
    "filter_dose_unit_level5": (sj.filter_dose_unit_level5, sj.FILTER_DOSE_UNIT_LEVEL5_SQL),
    "filter_single_cell_line": (sj.filter_single_cell_line, sj.FILTER_SINGLE_CELL_LINE_SQL),
    "signature_statistics": (sj.signature_statistics, sj.SIGNATURE_STATISTICS_SQL),
    "approx_signature_statistics": (sj.approx_signature_statistics, sj.APPROX_SIGNATURE_STATISTICS_SQL),
    "approx_frequent_compounds": (sj.approx_frequent_compounds, sj.APPROX_FREQUENT_COMPOUNDS_SQL),
    "most_frequent_values": (sj.most_frequent_values, sj.MOST_FREQUENT_VALUES_SQL),
    "top_n_cell_lines": (sj.top_n_cell_lines, sj.TOP_N_CELL_LINES_SQL),
    "top_n_by_role": (sj.top_n_by_role, sj.TOP_N_BY_ROLE_SQL),
    "frequency_rank_slice": (sj.frequency_rank_slice, sj.FREQUENCY_RANK_SLICE_SQL),
    "role_frequency_ranking": (sj.role_frequency_ranking, sj.ROLE_FREQUENCY_RANKING_SQL),
    "flagship_top_cells_low_dose": (sj.flagship_top_cells_low_dose, sj.FLAGSHIP_TOP_CELLS_LOW_DOSE_SQL),
    "top_compounds_in_top_cell": (sj.top_compounds_in_top_cell, sj.TOP_COMPOUNDS_IN_TOP_CELL_SQL),
    "compound_cell_coverage": (sj.compound_cell_coverage, sj.COMPOUND_CELL_COVERAGE_SQL),
    "dose_time_grid": (sj.dose_time_grid, sj.DOSE_TIME_GRID_SQL),
    "cell_compound_counts": (sj.cell_compound_counts, sj.CELL_COMPOUND_COUNTS_SQL),
    "load_sample_info": (lj.load_sample_info, lj.LOAD_SAMPLE_INFO_SQL),
    "load_signature_info": (lj.load_signature_info, lj.LOAD_SIGNATURE_INFO_SQL),
    "load_signature_info_text": (lj.load_signature_info_text, lj.LOAD_SIGNATURE_INFO_TEXT_SQL),
    "load_gene_info": (lj.load_gene_info, lj.LOAD_GENE_INFO_SQL),
    "load_pert_info": (lj.load_pert_info, lj.LOAD_PERT_INFO_SQL),
    "load_drug_info": (lj.load_drug_info, lj.LOAD_DRUG_INFO_SQL),
    "stream_filter_signatures": (st.stream_filter_signatures, sj.FILTER_SIGNATURE_CHAIN_SQL),
    "stream_build_signatures": (st.stream_build_signatures, aj.BUILD_SIGNATURES_LEVEL3_SQL),
    "stream_signature_statistics": (st.stream_signature_statistics, sj.SIGNATURE_STATISTICS_SQL),
    "stream_dose_unit_counts": (st.stream_dose_unit_counts, st.STREAM_DOSE_UNIT_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    job, sql = PAIRS[name]
    got = rows_of_spark(job(spark, data_dir))
    expected = rows_of_sql(duck(data_dir), sql)
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wide_export_equals_assembled_profiles(spark, data_root, folder):
    from collections import Counter

    from compare import norm

    data_dir = os.path.join(data_root, folder)
    wide = aj.export_wide(spark, data_dir)
    n_genes = len(wide.columns) - 4
    assert wide.columns[n_genes:] == ["cell_lines", "compounds", "doses", "times"]
    got = Counter(norm(tuple(r)) for r in wide.collect())
    rows = duck(data_dir).execute(
        f"SELECT profile, cell_id, pert_id, pert_dose, pert_time FROM ({aj.WRITE_SIGNATURE_DATASET_SQL})"
    ).fetchall()
    expected = Counter(norm(tuple(p) + (c, k, d, t)) for p, c, k, d, t in rows)
    assert all(len(p) == n_genes for p, *_ in rows)
    assert got == expected, diff(got, expected)
