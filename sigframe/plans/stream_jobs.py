"""Streaming jobs: a table of ``data_dir`` read as arriving files.

Each job runs its stream until everything available is processed (an
``availableNow`` trigger) with a checkpoint below the shared folder, then
returns the output table as it stands. Calling a job again with the same
``out_path`` and ``checkpoint`` resumes from the checkpoint: rows already
processed are neither lost nor repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sigframe import schema as S
from sigframe.operators.filters import COMPOUND_TYPE
from sigframe.plans import data
from sigframe.plans.assembly_jobs import LEVEL3_COLUMNS, read_parsed_table
from sigframe.plans.signature_jobs import DEFAULT_DOSES, DEFAULT_TIMES, SIGNATURE_COLUMNS, most_frequent_of
from sigframe.session import run_folder, table_path
from sigframe.sources.sinks import read_signatures, table_exists
from sigframe.streaming import streams


def _folders(spark: SparkSession, job: str, out_path: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = run_folder(spark, job) if out_path is None or checkpoint is None else None
    return out_path or f"{base}/table", checkpoint or f"{base}/checkpoint"


def stream_filter_signatures(
    spark: SparkSession,
    data_dir: str,
    cells: Sequence | str | None = "top",
    compounds: Sequence | None = None,
    doses: Sequence | None = DEFAULT_DOSES,
    times: Sequence | None = DEFAULT_TIMES,
    out_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Filter arriving signature metadata into an append-only table (lists as the filter chain)."""
    if cells == "top":
        cells = most_frequent_of(data.signature_info(spark, data_dir), "cell", 3)
    out_path, checkpoint = _folders(spark, "stream-filter", out_path, checkpoint)
    stream = streams.read_stream(spark, table_path(data_dir, "sig_info"), S.SIGNATURE_INFO)
    streams.stream_filter_signatures(stream, out_path, checkpoint, cells, compounds, doses, times)
    if not table_exists(spark, out_path):
        return spark.createDataFrame([], S.SIGNATURE_INFO).select(*SIGNATURE_COLUMNS)
    return spark.read.schema(S.SIGNATURE_INFO).parquet(out_path).select(*SIGNATURE_COLUMNS)


def stream_build_signatures(
    spark: SparkSession,
    data_dir: str,
    pert_type: str = COMPOUND_TYPE,
    landmarks: bool = True,
    out_path: str | None = None,
    checkpoint: str | None = None,
    matrix_by_plate: str | None = None,
) -> DataFrame:
    """Level-3 assembly of arriving sample metadata against the stored matrix.

    By default each micro-batch joins the level-3 table of ``data_dir`` as
    it is (a stream-static join, which reads the whole matrix per batch).
    With ``matrix_by_plate``, the path of a copy made by
    ``store_matrix_by_plate``, each batch reads only its plates' buckets:
    the layout for a long-running stream of small batches.
    """
    out_path, checkpoint = _folders(spark, "stream-build", out_path, checkpoint)
    stream = streams.read_stream(spark, table_path(data_dir, "inst_info"), S.SAMPLE_INFO)
    genes = data.gene_info(spark, data_dir)
    if matrix_by_plate is not None:
        streams.stream_build_signatures_by_plate(stream, matrix_by_plate, genes, out_path, checkpoint, pert_type, landmarks)
        if not table_exists(spark, out_path):
            return spark.createDataFrame([], streams.PLATE_SIGNATURES).select(*LEVEL3_COLUMNS)
        return streams.read_plate_signatures(spark, out_path).select(*LEVEL3_COLUMNS)
    streams.stream_build_signatures(
        stream, data.matrix_level3(spark, data_dir), genes, out_path, checkpoint, pert_type, landmarks
    )
    return read_signatures(spark, out_path, key="sample_id").select(*LEVEL3_COLUMNS)


def store_matrix_by_plate(
    spark: SparkSession, data_dir: str, out_path: str | None = None, n_buckets: int = streams.PLATE_BUCKETS
) -> DataFrame:
    """Store the level-3 matrix by plate bucket for plate-pruned streaming; return the stored rows.

    A layout job, run once per matrix: ``stream_build_signatures`` given the
    path then reads only the buckets of each batch's plates.
    """
    out_path = out_path or f"{run_folder(spark, 'matrix-by-plate')}/matrix"
    streams.write_matrix_by_plate(data.matrix_level3(spark, data_dir), out_path, n_buckets=n_buckets)
    return streams.read_matrix_by_plate(spark, out_path)[0]


def stream_signature_statistics(
    spark: SparkSession, data_dir: str, out_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running size and diversity summary of arriving signature metadata."""
    out_path, checkpoint = _folders(spark, "stream-stats", out_path, checkpoint)
    stream = streams.read_stream(spark, table_path(data_dir, "sig_info"), S.SIGNATURE_INFO)
    streams.stream_signature_stats(stream, out_path, checkpoint)
    return streams.signature_stats_from_counts(spark, out_path)


def stream_dose_unit_counts(
    spark: SparkSession, data_dir: str, out_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running count of arriving samples per perturbation type and dose unit."""
    out_path, checkpoint = _folders(spark, "stream-units", out_path, checkpoint)
    stream = streams.read_stream(spark, table_path(data_dir, "inst_info"), S.SAMPLE_INFO)
    keys = ["pert_type", "pert_dose_unit"]
    streams.stream_running_counts(stream.select(*keys), keys, out_path, checkpoint)
    return streams.current_counts(spark, out_path, keys)


STREAM_DOSE_UNIT_COUNTS_SQL = """
SELECT pert_type, pert_dose_unit, count(*) AS n_rows FROM inst_info GROUP BY pert_type, pert_dose_unit
"""


def stream_augment_dose_time(
    spark: SparkSession, data_dir: str, out_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming parse of the older release's dose and time; bad lines go to the quarantine partition."""
    out_path, checkpoint = _folders(spark, "stream-dose-time", out_path, checkpoint)
    stream = streams.read_stream(spark, table_path(data_dir, "sig_info_v1"), S.SIGNATURE_INFO_TEXT)
    streams.stream_parse_dose_time(stream, out_path, checkpoint)
    rows, _ = read_parsed_table(spark, out_path, S.SIGNATURE_INFO_TEXT.names)
    return rows.select("sig_id", "pert_idose", "pert_itime", "pert_dose", "pert_dose_unit", "pert_time", "pert_time_unit")
