"""Jobs that turn source files into the typed tables that all other jobs read.

Each reads a table of lines of ``data_dir`` (or, with ``files``, text files),
parses it, and stores good records and rejected lines in one pass at
``out_path``; ``read_quarantine`` returns the rejected ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sigframe import schema as S
from sigframe.plans import data
from sigframe.session import run_folder
from sigframe.sources.line_tables import parse_lines, read_lines, store_parsed

DRUG_PREAMBLE = 9


def _without_position(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "line_no"])


def ingest_sample_files(
    spark: SparkSession, data_dir: str, files: str | None = None, out_path: str | None = None
) -> DataFrame:
    """Sample metadata of files with differing columns as one table; ``line_no`` is the record's line."""
    lines = read_lines(spark, files) if files else data.source_lines(spark, data_dir, "sample_lines")
    schema = _without_position(S.SAMPLE_INFO)
    return store_parsed(parse_lines(lines, schema), schema, out_path or run_folder(spark, "ingest-samples"))[0]


def ingest_perturbation_files(
    spark: SparkSession, data_dir: str, files: str | None = None, out_path: str | None = None
) -> DataFrame:
    """Perturbation catalogs, with or without the touchstone column, as one table.

    Every line of an id is kept: the one with the greatest ``line_no`` is its latest.
    """
    lines = read_lines(spark, files) if files else data.source_lines(spark, data_dir, "pert_lines")
    schema = _without_position(S.PERT_INFO)
    return store_parsed(parse_lines(lines, schema), schema, out_path or run_folder(spark, "ingest-perturbations"))[0]


def ingest_drug_files(
    spark: SparkSession, data_dir: str, files: str | None = None, out_path: str | None = None
) -> DataFrame:
    """Drug annotations of files with nine lines of other text before the header; ``files`` are in ISO-8859-1."""
    lines = read_lines(spark, files, "ISO-8859-1") if files else data.source_lines(spark, data_dir, "drug_lines")
    schema = _without_position(S.DRUG_INFO)
    parsed = parse_lines(lines, schema, preamble=DRUG_PREAMBLE, carriage_return=True)
    return store_parsed(parsed, schema, out_path or run_folder(spark, "ingest-drugs"))[0]


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Lines that an ingest job stored at ``path`` as rejected: ``(file, line_id, reason, line)``."""
    table = spark.read.parquet(path)
    return table.where("not accepted").select("file", "line_id", "reason", "line")
