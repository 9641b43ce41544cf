"""Typed tables from the lines of tab-separated source files.

The input is a table of lines ``(file, line_id, line)``: many files together,
each with a header of its own, so that columns may come in any order, be absent
or be further ones. ``read_lines`` makes such a table from text files. Every
line is parsed where it is read; only the headers, one row per file, are joined
to them. Lines that don't fit are kept apart with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe.sources.sinks import write_split
from sigframe.sources.text_files import NA_TOKENS, with_line_positions

# A quoted field: no quote inside but doubled ones.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"\t({_QUOTED}(?=\t|\z)|[^\t]*)"
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE = r"\A[+-]?[0-9]+\z"


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Lines of all text files at ``path``: ``(file, line_id, line)``.

    ``line_id`` rises with the position in a file and from file to file, in
    the order of their paths. Blank lines count; a carriage return stays.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    placed = with_line_positions(text.select("value"), "line_id", across_files=True)
    line = F.decode(F.col("value").cast("binary"), encoding)
    return placed.select(F.regexp_extract("file", r"[^/]*\z", 0).alias("file"), "line_id", line.alias("line"))


def split_fields(line: str | Column) -> Column:
    """Fields of a tab-separated line.

    A field in double quotes loses them; inside, a doubled quote is one quote
    and a tab is text. All other quotes are text.
    """
    fields = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD), F.lit(1))

    def unquoted(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.rlike(rf"\A{_QUOTED}\z"), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(fields, unquoted)


def file_headers(lines: DataFrame, preamble: int = 0) -> DataFrame:
    """``(file, header_id, header)``: the line after the first ``preamble`` ones of each file, split into names.

    Each task keeps only the first few lines of a file before they are
    brought together, so a large file is never ranked in one task.
    """
    order = Window.partitionBy("file").orderBy("line_id")
    first = lines.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= preamble + 1)
    header = first.where(F.col("_rank") == preamble + 1)
    return header.select("file", F.col("line_id").alias("header_id"), split_fields("line").alias("header"))


def _typed(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """The value of a text in its column's type, and whether it has one; null is fine in all."""
    if isinstance(data_type, T.StringType):
        return text, F.lit(True)
    pattern = DECIMAL if isinstance(data_type, T.DoubleType) else WHOLE
    value = F.when(text.rlike(pattern), text.try_cast(data_type))
    return value, text.isNull() | value.isNotNull()


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    preamble: int = 0,
    carriage_return: bool = False,
    na_tokens: Sequence[str] = NA_TOKENS,
) -> DataFrame:
    """Records of all files: ``file``, ``line_id``, ``line``, ``reason`` and the columns of ``schema``.

    ``reason`` is null for a good record; otherwise it says what is wrong:
    more fields than the header has, or a text in a column of numbers. Columns
    go by their names in the file's header; absent ones and missing last
    fields are null, as are fields that are one of ``na_tokens``. Blank lines
    and the ``preamble`` give no records, nor does a file without a header.
    ``carriage_return`` takes one off the end of every line.
    """
    rows = lines.select("file", "line_id", "line")
    if carriage_return:
        rows = rows.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    headers = file_headers(rows, preamble)
    places = [F.array_position("header", name).cast("int").alias(f"_at_{name}") for name in schema.names]
    headers = headers.select(F.col("file").alias("_file"), "header_id", F.size("header").alias("_width"), *places)
    records = rows.where(F.col("line") != "").join(headers, F.col("file") == F.col("_file"))
    records = records.where(F.col("line_id") > F.col("header_id")).withColumn("_fields", split_fields("line"))

    columns, wrong = [], [F.when(F.size("_fields") > F.col("_width"), F.lit("more fields than the header"))]
    for field in schema.fields:
        place = F.col(f"_at_{field.name}")
        text = F.when(place > 0, F.get("_fields", place - 1))
        text = F.when(~text.isin(*na_tokens), text)
        value, fits = _typed(text, field.dataType)
        columns.append(value.alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            wrong.append(F.when(~fits, F.lit(f"{field.name} is no number")))
    return records.select("file", "line_id", "line", F.coalesce(*wrong).alias("reason"), *columns)


def store_parsed(parsed: DataFrame, schema: T.StructType, path: str) -> tuple[DataFrame, DataFrame]:
    """Store the records of ``parse_lines`` in one pass; return ``(rows, quarantine)`` as read back.

    ``rows`` has the columns of ``schema`` and ``line_no``, the record's
    ``line_id``; ``quarantine`` has ``file``, ``line_id``, ``reason`` and ``line``.
    """
    accepted = F.isnull("reason")
    kept = [F.when(accepted, F.col(c)).alias(c) for c in schema.names]
    source = [F.when(~accepted, F.col(c)).alias(c) for c in ("file", "line")]
    write_split(parsed.select("line_id", *source, "reason", *kept, accepted.alias("accepted")), path, "accepted")
    text = [T.StructField(c, T.StringType()) for c in ("file", "line", "reason")]
    stored = T.StructType(
        [T.StructField("line_id", T.LongType()), *text, *schema.fields, T.StructField("accepted", T.BooleanType())]
    )
    table = parsed.sparkSession.read.schema(stored).parquet(path)
    rows = table.where("accepted").select(*schema.names, F.col("line_id").alias("line_no"))
    return rows, table.where("not accepted").select("file", "line_id", "reason", "line")
