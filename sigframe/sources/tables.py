"""Readers of the Parquet tables, each with its fixed schema, and their checks.

Reading with an explicit schema skips inference, keeps text as text and lets
the Parquet scan prune columns and push filters for every later operator. A
column the file lacks comes back as nulls; the loaders that must not accept
that check the file's own column list first (a footer read, no job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe import schema as S


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def file_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names stored in the Parquet files at ``path``."""
    return spark.read.parquet(path).columns


def require_columns(spark: SparkSession, path: str, schema: T.StructType, optional: tuple[str, ...] = ()) -> None:
    present = set(file_columns(spark, path))
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Every value of ``key`` that occurs more than once, with its ``count``."""
    return df.groupBy(key).count().filter(F.col("count") > 1)


def check_key(df: DataFrame, key: str, name: str) -> None:
    """Fail if ``key`` is null or repeated in ``df``; one aggregation job."""
    row = (
        df.groupBy(key)
        .count()
        .agg(
            F.count_if(F.col(key).isNull()).alias("nulls"),
            F.count_if(F.col("count") > 1).alias("repeats"),
            F.min_by(F.col(key), F.when(F.col("count") > 1, F.col("count"))).alias("example"),
        )
        .collect()[0]
    )
    if row["nulls"]:
        raise ValueError(f"{name}: {key} is null on some rows")
    if row["repeats"]:
        raise ValueError(f"{name}: {row['repeats']} values of {key} occur more than once, e.g. {row['example']!r}")


def read_sample_info(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, S.SAMPLE_INFO)


def read_signature_info(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, S.SIGNATURE_INFO)


def read_signature_info_text(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, S.SIGNATURE_INFO_TEXT)


def read_gene_info(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, S.GENE_INFO)


def read_pert_info(spark: SparkSession, path: str) -> DataFrame:
    """Perturbation table; ``is_touchstone`` is optional.

    A file without the flag gives a frame without the column, so that
    operators can tell "no flag" from "flag is null"; ``load_pert_info`` adds
    it back as nulls.
    """
    present = set(file_columns(spark, path))
    fields = [f for f in S.PERT_INFO.fields if f.name != "is_touchstone" or f.name in present]
    return read_parquet(spark, path, T.StructType(fields))


def read_drug_info(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, S.DRUG_INFO)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Expression matrix, one row per sample: ``(sample_id, profile)``."""
    return read_parquet(spark, path, S.MATRIX)


def has_column(df: DataFrame, name: str) -> bool:
    return name in df.columns
