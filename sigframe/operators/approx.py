"""Approximate summaries for very large signature sets.

Distinct counts use Spark's built-in theta sketches (``theta_sketch_agg``):
mergeable per task, exact while a column has fewer distinct values than the
sketch's nominal entries, and with relative standard error about
``1/sqrt(2**lg_entries)`` above that. Null is added exactly, as one value.

Frequent values use Misra-Gries summaries (mergeable summaries, Agarwal et
al., PODS 2012). Each task keeps at most ``k`` counters over its rows in an
Arrow batch function; the per-task summaries (``k`` rows each) are summed by
value in one shuffle. Every estimate undercounts by at most ``N / (k + 1)``
where ``N`` is the row count, whatever the number of distinct values, and
memory per task stays ``O(k)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe.schema import DEFAULT_ROLES, Roles

# 2**14 nominal entries: exact below 16,384 distinct values, about 0.8%
# relative standard error above.
LG_ENTRIES = 14


def approx_distinct_with_null(column: str, lg_entries: int = LG_ENTRIES) -> Column:
    """Distinct values of a column; null and empty text, which sketches skip, count as one value each."""
    c = F.col(column)
    sketch = F.theta_sketch_agg(c, lg_entries)
    null = F.max(F.when(c.isNull(), 1).otherwise(0))
    empty = F.max(F.when(c.cast("string") == "", 1).otherwise(0))
    return F.theta_sketch_estimate(sketch) + null + empty


def approx_signature_stats(df: DataFrame, roles: Roles = DEFAULT_ROLES, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """``signature_stats`` with sketch-based distinct counts; ``n_rows`` is exact."""
    cols = ("n_rows", "n_cells", "n_compounds", "n_doses", "n_times")
    out = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct_with_null(roles.cell, lg_entries).alias("n_cells"),
        approx_distinct_with_null(roles.compound, lg_entries).alias("n_compounds"),
        approx_distinct_with_null(roles.dose, lg_entries).alias("n_doses"),
        approx_distinct_with_null(roles.time, lg_entries).alias("n_times"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def _summary_schema() -> T.StructType:
    return T.StructType([T.StructField("value", T.StringType(), True), T.StructField("n", T.LongType(), False)])


def _misra_gries(k: int):
    """Arrow batch function: one Misra-Gries summary (at most ``k`` counters) per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = pd.Series(dtype="int64")
        null_count = 0
        for batch in batches:
            col = batch.column(0)
            null_count += col.null_count
            counts = pd.Series(col.drop_null().to_pandas()).value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from every counter and
                # drop the ones that reach zero: the Misra-Gries reduction.
                cut = int(np.partition(counters.to_numpy(), len(counters) - k - 1)[len(counters) - k - 1])
                counters = counters - cut
                counters = counters[counters > 0]
        values = [None] + list(counters.index) if null_count else list(counters.index)
        ns = [null_count] + list(counters.to_numpy()) if null_count else list(counters.to_numpy())
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, type=pa.string()), pa.array(ns, type=pa.int64())], names=["value", "n"]
        )

    return run


def approx_frequent(df: DataFrame, column: str, n: int = 10, k: int = 4000) -> DataFrame:
    """Up to ``n`` values of ``column`` with the largest estimated counts.

    Returns ``(rank, value, n_rows_est)``; rank 1 first, ties by value.
    Estimates undercount by at most ``N / (k + 1)``; every value whose true
    count exceeds the ``n``-th largest true count by more than twice that
    bound is present.
    """
    if n <= 0:
        return df.sparkSession.createDataFrame([], "rank int, value string, n_rows_est long")
    summaries = df.select(F.col(column).cast("string")).mapInArrow(_misra_gries(k), _summary_schema())
    merged = summaries.groupBy("value").agg(F.sum("n").alias("n_rows_est"))
    top = merged.orderBy(F.col("n_rows_est").desc(), F.col("value").asc_nulls_first()).limit(n)
    return top.select(
        # At most n rows, already reduced by the top-k.
        F.row_number().over(Window.orderBy(F.col("n_rows_est").desc(), F.col("value").asc_nulls_first()))
        .cast("int")
        .alias("rank"),
        "value",
        F.col("n_rows_est").cast("long").alias("n_rows_est"),
    )

