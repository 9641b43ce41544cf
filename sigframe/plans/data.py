"""Access to a folder of perturbation tables, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigframe import schema as S
from sigframe.session import table_path
from sigframe.sources import tables


def sample_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_sample_info(spark, table_path(data_dir, "inst_info"))


def signature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_signature_info(spark, table_path(data_dir, "sig_info"))


def signature_info_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_signature_info_text(spark, table_path(data_dir, "sig_info_v1"))


def gene_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_gene_info(spark, table_path(data_dir, "gene_info"))


def pert_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_pert_info(spark, table_path(data_dir, "pert_info"))


def drug_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_drug_info(spark, table_path(data_dir, "drug_info"))


def matrix_level3(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_matrix(spark, table_path(data_dir, "expression_l3"))


def matrix_level5(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_matrix(spark, table_path(data_dir, "expression_l5"))


def source_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lines of source files, kept as a table ``(file, line_id, line)``."""
    return tables.read_parquet(spark, table_path(data_dir, name), S.SOURCE_LINES)
