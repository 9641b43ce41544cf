"""Readers of the tab-separated source files of the perturbation dataset.

The metadata files are TSV with a header line. Missing values appear as a
set of tokens (empty, ``NA``, ``NaN``, ...), which a single CSV ``nullValue``
cannot express, so text columns are read as written and the tokens are mapped
to null afterwards; the sentinel ``'-666'`` stays a value.

The drug annotation file is latin-1 encoded and starts with a preamble: the
header is its tenth physical line. It is read with the line-based text source
(blank lines kept) and decoded from the raw bytes of each line.

Line positions are exact and consecutive without reading a file in one task:
every line is tagged, at the scan, with its file, the start of its split and
a per-task increasing id; a table with one row per split (bounded by file
size over split size) gives each split's offset within its file.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe import schema as S
from sigframe.session import shared_dir

# Texts that stand for a missing value in the source files.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "N/A",
    "n/a",
    "NA",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    na_tokens: Sequence[str] = NA_TOKENS,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read a TSV file with a header line, keeping the columns of ``schema`` by header name.

    Source files carry more columns than the operators use, in any order:
    the header names the columns, every column is read as text, and only the
    schema's columns are selected (the CSV reader then parses only those).
    A schema column missing from the header fails, or is null if it is named
    in ``optional``. Missing-value tokens become null in every column, then
    numbers are parsed; a token that is neither a number
    nor missing makes the row fail loudly.
    """
    raw = (
        spark.read.option("sep", "\t")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns and f.name not in optional]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in raw.columns else F.lit(None).cast("string")
        value = F.when(~c.isin(*na_tokens), c) if na_tokens else c
        cols.append(value.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def _without(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name])


def with_line_positions(df: DataFrame, name: str = "line_no", across_files: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each record within its file.

    With ``across_files`` positions count on from file to file, in the order
    of their paths, and the path is added as ``file``.

    ``df`` must be a file scan with no operator in between, so that each
    task reads whole splits in file order. Positions count the records the
    source yields (the text source yields every physical line, blank ones
    included). One reading of the files (checkpointed), one small aggregate
    per split and a join on the split; no file passes through a single task.
    """
    shared_dir(df.sparkSession)
    # Spark sizes file splits from the cluster's parallelism when a scan
    # runs, so two scans of one file may cut it differently. The tagged
    # lines are checkpointed to the shared folder once; the per-split counts
    # and the rows they apply to both come from that one reading.
    tagged = df.select(
        "*",
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per split: few enough for one task even when all files count as one.
    rows = Window.orderBy("_file", "_block") if across_files else Window.partitionBy("_file").orderBy("_block")
    before = rows.rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(offsets, ["_file", "_block"])
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
        .withColumnsRenamed({"_file": "file"} if across_files else {})
        .drop("_file", "_block", "_mid", "_first", "_offset")
    )


def with_file_order(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Add ``name``: 0-based data-row position in file order (header not counted)."""
    return with_line_positions(df, name)


def read_sample_info_tsv(spark: SparkSession, path: str) -> DataFrame:
    return with_file_order(read_tsv(spark, path, _without(S.SAMPLE_INFO, "line_no")))


def read_signature_info_tsv(spark: SparkSession, path: str) -> DataFrame:
    return with_file_order(read_tsv(spark, path, _without(S.SIGNATURE_INFO, "line_no")))


def read_pert_info_tsv(spark: SparkSession, path: str) -> DataFrame:
    return with_file_order(read_tsv(spark, path, _without(S.PERT_INFO, "line_no"), optional=("is_touchstone",)))


def read_signature_info_text_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Older signature release: every column as text, lines kept as they are."""
    return read_tsv(spark, path, S.SIGNATURE_INFO_TEXT, na_tokens=())


def read_gene_info_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Gene file: descriptive columns as text, as stored (``is_lm`` stays ``'1'``).

    ``gene_idx`` is the gene's 0-based data-row position in the file: the
    position of its value in profiles stored in the gene file's order.
    """
    text = T.StructType([T.StructField(n, T.StringType(), True) for n in ("gene_id", "gene_symbol", "gene_title", "is_lm")])
    genes = with_line_positions(read_tsv(spark, path, text), "gene_idx")
    return genes.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.GENE_INFO.fields])


DRUG_FIELDS = ("pert_iname", "clinical_phase", "moa", "target", "disease_area", "indication")


def read_drug_file(
    spark: SparkSession,
    path: str,
    header_line: int = 10,
    encoding: str = "ISO-8859-1",
    missing: Sequence[str] = NA_TOKENS,
) -> DataFrame:
    """Read the drug annotation file whose header is physical line ``header_line`` (1-based).

    Lines before the header are a preamble; blank lines count. Each data
    line keeps its 0-based physical position as ``line_no``. Lines are read
    by the text source in parallel splits; each line's raw bytes are decoded
    with ``encoding``. Fields are tab-separated and may be quoted, and are
    taken by header name (extra columns and any order are accepted; a
    missing one fails); ``missing`` tokens become null; blank data lines are
    skipped.
    """
    lines = with_line_positions(spark.read.text(path), "line_no").select(
        F.decode(F.col("value").cast("binary"), encoding).alias("line"), "line_no"
    )
    # The header is one line: it is read on its own and parsed here.
    found = lines.filter(F.col("line_no") == F.lit(header_line - 1)).select("line").first()
    header = next(csv.reader([found[0] if found else ""], delimiter="\t", quotechar='"'), [])
    absent = [f for f in DRUG_FIELDS if f not in header]
    if absent:
        raise ValueError(f"{path}: header on line {header_line} lacks columns {absent}")
    parsed = F.from_csv(
        F.col("line"),
        ", ".join(f"`_c{i}` STRING" for i in range(len(header))),
        {"sep": "\t", "quote": '"', "escape": '"'},
    )
    body = lines.filter((F.col("line_no") >= header_line) & (F.length(F.trim("line")) > 0))
    rows = body.select(parsed.alias("r"), "line_no")

    def field(name: str) -> Column:
        return F.col(f"r._c{header.index(name)}")

    out = [field("pert_iname").alias("pert_iname")]
    out += [F.when(~field(f).isin(*missing), field(f)).alias(f) for f in DRUG_FIELDS[1:]]
    return rows.select(*out, "line_no")
