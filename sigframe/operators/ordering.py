"""Global positions in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the frame is range-sorted across many tasks, each row gets its
partition index and in-partition offset from ``monotonically_increasing_id``,
and a per-partition count (one row per partition) turns that into a global
position. The sorted frame is checkpointed to the shared folder first, so a
recomputation after a lost executor cannot re-split the ranges differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigframe.session import shared_dir

_LOCAL_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 0-based ``name`` column giving each row's place in ``order``.

    ``order`` must be a total order (no two rows equal on it) for the result
    to be deterministic.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    # One row per partition of the sorted frame: bounded by the partition count.
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + local)
        .drop("_mid", "_part", "_offset")
    )
