"""Load jobs: read a table with its fixed schema, validate it, store it.

Each job reads one table of ``data_dir``, checks what its consumers rely on
(keys present and unique, columns present), writes it as Parquet below the
shared folder (or to ``out_path``) and returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe import schema as S
from sigframe.functions.tokens import missing_to_null
from sigframe.plans import data
from sigframe.session import run_folder, table_path
from sigframe.sources import tables
from sigframe.sources.sinks import write_table


def _store(spark: SparkSession, df: DataFrame, job: str, out_path: str | None) -> DataFrame:
    out_path = out_path or run_folder(spark, job)
    write_table(df, out_path)
    return spark.read.schema(df.schema).parquet(out_path)


def load_sample_info(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Sample metadata: every column present, ``inst_id`` never null nor repeated."""
    path = table_path(data_dir, "inst_info")
    tables.require_columns(spark, path, S.SAMPLE_INFO)
    df = tables.read_sample_info(spark, path)
    tables.check_key(df, "inst_id", "inst_info")
    return _store(spark, df, "sample-info", out_path)


LOAD_SAMPLE_INFO_SQL = "SELECT * FROM inst_info"

SIGNATURE_INFO_ORDER = (
    "sig_id",
    "cell_id",
    "pert_id",
    "pert_type",
    "pert_dose",
    "pert_dose_unit",
    "pert_time",
    "pert_time_unit",
    "pert_iname",
    "distil_id",
    "line_no",
)


def load_signature_info(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Level-5 signature metadata: ``sig_id`` never null nor repeated."""
    path = table_path(data_dir, "sig_info")
    tables.require_columns(spark, path, S.SIGNATURE_INFO)
    df = tables.read_signature_info(spark, path).select(*SIGNATURE_INFO_ORDER)
    tables.check_key(df, "sig_id", "sig_info")
    return _store(spark, df, "signature-info", out_path)


LOAD_SIGNATURE_INFO_SQL = f"SELECT {', '.join(SIGNATURE_INFO_ORDER)} FROM sig_info"


def load_signature_info_text(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Older signature release, all text, lines as they are.

    The ``sig_id`` values on more than one line, with their counts, are stored
    as a table of their own in the folder ``<out_path>-repeated``.
    """
    df = data.signature_info_text(spark, data_dir)
    out_path = out_path or run_folder(spark, "signature-info-text")
    write_table(tables.repeated_keys(df, "sig_id"), f"{out_path}-repeated")
    return _store(spark, df, "signature-info-text", out_path)


LOAD_SIGNATURE_INFO_TEXT_SQL = "SELECT * FROM sig_info_v1"


def load_gene_info(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Gene annotations as text; ``gene_id`` and ``gene_idx`` must be unique."""
    df = data.gene_info(spark, data_dir)
    tables.check_key(df, "gene_id", "gene_info")
    tables.check_key(df, "gene_idx", "gene_info")
    return _store(spark, df, "gene-info", out_path)


LOAD_GENE_INFO_SQL = "SELECT * FROM gene_info"


def load_pert_info(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Perturbation table; a file without ``is_touchstone`` gets it as nulls."""
    df = data.pert_info(spark, data_dir)
    if "is_touchstone" not in df.columns:
        df = df.withColumn("is_touchstone", F.lit(None).cast("int"))
    df = df.select("pert_id", "pert_iname", "pert_type", "is_touchstone", "canonical_smiles", "line_no")
    return _store(spark, df, "pert-info", out_path)


LOAD_PERT_INFO_SQL = "SELECT pert_id, pert_iname, pert_type, is_touchstone, canonical_smiles, line_no FROM pert_info"

DRUG_TEXT_FIELDS = ("clinical_phase", "moa", "target", "disease_area", "indication")


def load_drug_info(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Drug annotations with empty and ``'NA'`` values turned into nulls."""
    df = data.drug_info(spark, data_dir)
    clean = df.select("pert_iname", *[missing_to_null(c).alias(c) for c in DRUG_TEXT_FIELDS], "line_no")
    return _store(spark, clean, "drug-info", out_path)


LOAD_DRUG_INFO_SQL = "SELECT pert_iname, " + ", ".join(
    f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END AS {c}" for c in DRUG_TEXT_FIELDS
) + ", line_no FROM drug_info"
