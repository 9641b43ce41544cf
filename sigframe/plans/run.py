"""Run one ready-made job over a folder of tables and store its result.

    spark-submit --py-files sigframe.zip sigframe/plans/run.py JOB \\
        --data-dir /data/tables --output /data/out/JOB [--param name=VALUE ...]

    python -m sigframe.plans.run JOB --data-dir DIR --show 20

``JOB`` is one of ``JOBS``. Each ``--param`` is passed to the job as a
keyword argument; its value is read as JSON when it parses (numbers, lists
such as ``'["MCF7","A375"]'``, ``null``) and as text otherwise. The result
is written as Parquet to ``--output`` (``--partition-by`` names a column to
partition by), or its first rows are printed with ``--show`` (a bounded
preview; only those rows reach the driver). ``--list`` prints the jobs
with their purpose.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sigframe.plans import assembly_jobs as aj
from sigframe.plans import catalog_jobs as cj
from sigframe.plans import ingest_jobs as ij
from sigframe.plans import load_jobs as lj
from sigframe.plans import profile_jobs as pj
from sigframe.plans import signature_jobs as sj
from sigframe.plans import stream_jobs as st
from sigframe.session import build_session
from sigframe.sources.sinks import write_signatures, write_table

# Every ready-made job of the package by name; each takes (spark, data_dir, **params).
JOBS: dict[str, Callable[..., DataFrame]] = {
    "filter_cell_lines": sj.filter_cell_lines,
    "filter_compounds": sj.filter_compounds,
    "filter_doses": sj.filter_doses,
    "filter_times": sj.filter_times,
    "filter_dose_range": sj.filter_dose_range,
    "filter_signature_chain": sj.filter_signature_chain,
    "signature_filter_funnel": sj.signature_filter_funnel,
    "signature_statistics": sj.signature_statistics,
    "approx_signature_statistics": sj.approx_signature_statistics,
    "approx_frequent_compounds": sj.approx_frequent_compounds,
    "most_frequent_values": sj.most_frequent_values,
    "top_n_cell_lines": sj.top_n_cell_lines,
    "top_n_by_role": sj.top_n_by_role,
    "frequency_rank_slice": sj.frequency_rank_slice,
    "role_frequency_ranking": sj.role_frequency_ranking,
    "flagship_top_cells_low_dose": sj.flagship_top_cells_low_dose,
    "top_compounds_in_top_cell": sj.top_compounds_in_top_cell,
    "compound_cell_coverage": sj.compound_cell_coverage,
    "cell_compound_counts": sj.cell_compound_counts,
    "dose_time_grid": sj.dose_time_grid,
    "filter_dose_unit_level5": sj.filter_dose_unit_level5,
    "filter_single_cell_line": sj.filter_single_cell_line,
    "filter_pert_type": cj.filter_pert_type,
    "filter_dose_unit_level3": cj.filter_dose_unit_level3,
    "distinct_pert_types": cj.distinct_pert_types,
    "dose_unit_counts": cj.dose_unit_counts,
    "sentinel_profile": cj.sentinel_profile,
    "pert_type_summary": cj.pert_type_summary,
    "landmark_genes": cj.landmark_genes,
    "touchstone_perturbations": cj.touchstone_perturbations,
    "pert_statistics": cj.pert_statistics,
    "duplicate_pert_names": cj.duplicate_pert_names,
    "touchstone_by_pert_id": cj.touchstone_by_pert_id,
    "touchstone_by_pert_name": cj.touchstone_by_pert_name,
    "pert_id_name_map": cj.pert_id_name_map,
    "current_pert_catalog": cj.current_pert_catalog,
    "drugs_for_perturbations": cj.drugs_for_perturbations,
    "matched_drug_names": cj.matched_drug_names,
    "drug_statistics": cj.drug_statistics,
    "drug_target_tokens": cj.drug_target_tokens,
    "clinical_phase_counts": cj.clinical_phase_counts,
    "slice_landmark_profiles": aj.slice_landmark_profiles,
    "select_profiles_by_metadata": aj.select_profiles_by_metadata,
    "missing_matrix_samples": aj.missing_matrix_samples,
    "orphan_matrix_samples": aj.orphan_matrix_samples,
    "build_signatures_level3": aj.build_signatures_level3,
    "build_signatures_level5": aj.build_signatures_level5,
    "write_signature_dataset": aj.write_signature_dataset,
    "landmark_value_summary": aj.landmark_value_summary,
    "signature_replicate_coverage": aj.signature_replicate_coverage,
    "replicate_consensus_profiles": aj.replicate_consensus_profiles,
    "plate_summary": aj.plate_summary,
    "compound_mean_profiles": aj.compound_mean_profiles,
    "touchstone_cell_coverage": aj.touchstone_cell_coverage,
    "cell_mean_profiles": aj.cell_mean_profiles,
    "condition_mean_profiles": aj.condition_mean_profiles,
    "level3_signature_statistics": aj.level3_signature_statistics,
    "assembly_report": aj.assembly_report,
    "touchstone_signature_profiles": aj.touchstone_signature_profiles,
    "export_long": aj.export_long,
    "export_wide": aj.export_wide,
    "annotate_signatures": aj.annotate_signatures,
    "filter_touchstone_signatures": aj.filter_touchstone_signatures,
    "filter_annotation_tokens": aj.filter_annotation_tokens,
    "moa_signature_counts": aj.moa_signature_counts,
    "augment_sig_dose_time": aj.augment_sig_dose_time,
    "text_release_dose_range": aj.text_release_dose_range,
    "load_sample_info": lj.load_sample_info,
    "load_signature_info": lj.load_signature_info,
    "load_signature_info_text": lj.load_signature_info_text,
    "load_gene_info": lj.load_gene_info,
    "load_pert_info": lj.load_pert_info,
    "load_drug_info": lj.load_drug_info,
    "ingest_sample_files": ij.ingest_sample_files,
    "ingest_perturbation_files": ij.ingest_perturbation_files,
    "ingest_drug_files": ij.ingest_drug_files,
    "unify_signature_releases": pj.unify_signature_releases,
    "annotated_signature_profiles": pj.annotated_signature_profiles,
    "target_gene_response": pj.target_gene_response,
    "signatures_from_samples": pj.signatures_from_samples,
    "signature_quality": pj.signature_quality,
    "rank_signatures_for_gene_query": pj.rank_signatures_for_gene_query,
    "compound_neighbours": pj.compound_neighbours,
    "profile_components": pj.profile_components,
    "audit_release": pj.audit_release,
    "dose_response_genes": pj.dose_response_genes,
    "compound_identities": cj.compound_identities,
    "differential_expression": pj.differential_expression,
    "stream_filter_signatures": st.stream_filter_signatures,
    "stream_build_signatures": st.stream_build_signatures,
    "stream_signature_statistics": st.stream_signature_statistics,
    "stream_dose_unit_counts": st.stream_dose_unit_counts,
    "stream_augment_dose_time": st.stream_augment_dose_time,
    "store_matrix_by_plate": st.store_matrix_by_plate,
}


def parse_param(text: str) -> tuple[str, object]:
    """``name=value`` with ``value`` read as JSON when it parses, else as text."""
    name, sep, raw = text.partition("=")
    if not sep or not name:
        raise ValueError(f"--param expects name=value, got {text!r}")
    try:
        return name, json.loads(raw)
    except json.JSONDecodeError:
        return name, raw


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("--data-dir")
    p.add_argument("--output")
    p.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    p.add_argument("--partition-by")
    p.add_argument("--show", type=int)
    p.add_argument("--param", action="append", default=[])
    p.add_argument("--master", default=None, help="default: the launcher's master, else local[*]")
    p.add_argument("--list", action="store_true")
    return p.parse_args(argv)


def run(spark: SparkSession, job: str, data_dir: str, params: dict | None = None) -> DataFrame:
    """The result of ``job`` over ``data_dir`` with keyword ``params``."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; see --list")
    return JOBS[job](spark, data_dir, **(params or {}))


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir or (args.output is None) == (args.show is None):
        print("give JOB, --data-dir and exactly one of --output or --show", file=sys.stderr)
        return 2
    params = dict(parse_param(p) for p in args.param)
    spark = build_session(args.master, f"sigframe-{args.job}")
    result = run(spark, args.job, args.data_dir, params)
    if args.show is not None:
        result.show(args.show, truncate=False)
    elif args.partition_by == "cell_id":
        # Keeps empty cell lines apart from missing ones; see ``sinks.read_signatures``.
        write_signatures(result, args.output, mode=args.mode)
    else:
        write_table(result, args.output, partition_by=args.partition_by, mode=args.mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())
