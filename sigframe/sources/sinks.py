"""Signature tables on storage: partitioned writes and idempotent merges.

Signature tables are Parquet folders partitioned by ``cell_id``, so a filter
on a cell line reads only that line's files. Values with characters that are
unsafe in a path (spaces, case variants) are escaped by Spark's partition
writer and read back unchanged; null and the empty text go to the default
partition, and a stored mark tells them apart.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe import schema as S
from sigframe.functions.membership import key_match
from sigframe.sources.tables import check_key

SIGNATURE_TABLE = T.StructType(
    [
        T.StructField("sig_id", S.STR, True),
        T.StructField("cell_id", S.STR, True),
        T.StructField("pert_id", S.STR, True),
        T.StructField("pert_type", S.STR, True),
        T.StructField("pert_dose", S.DBL, True),
        T.StructField("pert_dose_unit", S.STR, True),
        T.StructField("pert_time", S.DBL, True),
        T.StructField("pert_time_unit", S.STR, True),
        T.StructField("profile", S.PROFILE, True),
    ]
)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``, optionally partitioned by one column.

    A partitioned write first rebalances rows by the partition column: AQE
    then merges small shuffle partitions and splits a skewed one (a cell
    line may hold a tenth of all rows), so each partition folder gets a few
    well-sized files instead of one file per writing task.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_split(df: DataFrame, path: str, flag: str) -> None:
    """Write ``df`` with a folder for each value of the yes-or-no column ``flag``, without moving rows between tasks."""
    df.write.partitionBy(flag).parquet(path)


# Stored beside the rows: a folder name cannot tell an empty cell_id from a
# missing one, nor can a folder be overwritten with no rows.
STATE = "_state"
BLANK_CELL, PLACEHOLDER = 1, 2


def with_state(sigs: DataFrame) -> DataFrame:
    """Signature rows with the column that lets an empty ``cell_id`` survive a write partitioned by it."""
    return sigs.withColumn(STATE, F.when(F.col("cell_id") == "", BLANK_CELL).otherwise(0))


def write_signatures(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write signature rows partitioned by ``cell_id``; ``mode='overwrite'`` replaces what ``path`` held."""
    write_table(with_state(df), path, partition_by="cell_id", mode=mode)


def read_signatures(spark: SparkSession, path: str, key: str = "sig_id") -> DataFrame:
    """Read a signature table written by ``write_signatures``: the rows that were written, in table order.

    The partition column is read back as text with the stored schema (no
    type inference turns ``'01'`` into 1). Rows with an empty or missing cell
    line share one folder; they are read apart from the others, so a filter on
    a cell line still reads only its folder and that one.
    """
    schema = SIGNATURE_TABLE if key == "sig_id" else _with_key(key)
    stored = T.StructType([*schema.fields, T.StructField(STATE, T.IntegerType(), True)])
    rows = spark.read.schema(stored).option("basePath", path).parquet(path)
    rows = rows.filter(F.coalesce(STATE, F.lit(0)) != PLACEHOLDER)
    named = rows.filter(F.col("cell_id").isNotNull())
    blank = F.when(F.col(STATE) == BLANK_CELL, F.lit(""))
    nameless = rows.filter(F.col("cell_id").isNull()).withColumn("cell_id", blank)
    return named.select(*schema.names).unionByName(nameless.select(*schema.names))


def _with_key(key: str) -> T.StructType:
    fields = [T.StructField(key, S.STR, True)] + [f for f in SIGNATURE_TABLE.fields if f.name != "sig_id"]
    return T.StructType(fields)


def merge_by_key(stored: DataFrame, batch: DataFrame, key: str = "sig_id") -> DataFrame:
    """Upsert: batch rows replace stored rows with the same ``key``; others are kept.

    A left anti join removes the replaced stored rows, then the batch is
    appended. The result depends only on the set of batch rows, so applying
    the same batch again changes nothing. Keys must be unique in the batch.
    """
    cols = stored.columns
    keep = stored.join(batch.select(key), key, "left_anti")
    return keep.unionByName(batch.select(*cols))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


# Up to this many touched cell lines are named in the plan, so that only their folders are read.
MAX_NAMED_CELLS = 10_000


def upsert_signatures(spark: SparkSession, path: str, batch: DataFrame, key: str = "sig_id") -> None:
    """Merge ``batch`` into the cell-partitioned signature table at ``path``.

    Only the partitions the merge changes are rewritten: the cells of the
    batch rows and the cells that held rows the batch replaces (a key may
    move to another cell). Their merged rows are written with dynamic
    partition overwrite: tasks write below a staging folder of the write
    itself, and the old files of exactly those partitions are swapped out
    only when the whole job commits, after every read of them has finished,
    so a lost executor only reruns tasks. Every other partition is left as
    it is. A partition whose last row moves away gets a placeholder that
    readers skip. Re-running the same batch rewrites the same partitions with
    the same rows.
    """
    # The batch is read by the key check, the list of touched cells and the
    # merge; it is kept for the length of this call so it is computed once
    # (lost blocks are recomputed from the plan).
    batch = batch.select(*SIGNATURE_TABLE.names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _upsert(spark, path, batch, key)
    finally:
        batch.unpersist()


def _folders(rows: DataFrame) -> DataFrame:
    """The partitions that hold the rows; an empty and a missing cell line share one."""
    return rows.select(F.nullif("cell_id", F.lit("")).alias("_folder")).distinct()


def _upsert(spark: SparkSession, path: str, batch: DataFrame, key: str) -> None:
    check_key(batch, key, "batch")
    if not table_exists(spark, path):
        write_signatures(batch, path, mode="errorifexists")
        return
    stored = read_signatures(spark, path)
    touched = _folders(batch).union(_folders(stored.join(batch.select(key), key, "left_semi"))).distinct()
    names = [r[0] for r in touched.limit(MAX_NAMED_CELLS + 1).collect()]
    if len(names) <= MAX_NAMED_CELLS:
        affected = stored.filter(key_match("cell_id", [*names, ""] if None in names else names))
    else:
        same = F.nullif(stored["cell_id"], F.lit("")).eqNullSafe(touched["_folder"])
        affected = stored.join(touched, same, "left_semi")
    merged = merge_by_key(affected, batch, key)
    filled = _folders(merged).withColumnRenamed("_folder", "_filled")
    emptied = touched.join(filled, F.col("_folder").eqNullSafe(F.col("_filled")), "left_anti")
    placeholders = emptied.select(F.col("_folder").alias("cell_id"), F.lit(PLACEHOLDER).alias(STATE))
    (
        with_state(merged)
        .unionByName(placeholders, allowMissingColumns=True)
        .hint("rebalance", "cell_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cell_id")
        .parquet(path)
    )
