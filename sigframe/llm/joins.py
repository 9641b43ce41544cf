"""Joins of a large table with one that is small only as long as it is measured to be."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.session import run_folder, shared_dir

BROADCAST_ROWS = 100_000
BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def short_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Hand at most ``rows`` texts at a time to Python in jobs that start within the block.

    Spark's own batches of 10,000 rows are meant for numbers; as many texts,
    each held several times on the way, fill an executor's memory.
    """
    before = spark.conf.get(BATCH_KEY)
    spark.conf.set(BATCH_KEY, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_KEY, before)


def stored(rows: DataFrame) -> DataFrame:
    """Write the rows as Parquet below the shared folder and read them back: cuts lineage in less room than a checkpoint."""
    spark = rows.sparkSession
    path = run_folder(spark, "intermediate")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def join_measured(rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join ``table`` to ``rows``; it is broadcast only if it has at most ``BROADCAST_ROWS`` short rows.

    The table is checkpointed and counted first. Beyond the bound the join
    shuffles both sides, with the same result.
    """
    shared_dir(rows.sparkSession)
    table = table.checkpoint()
    return rows.join(F.broadcast(table) if table.count() <= BROADCAST_ROWS else table, on, how)
