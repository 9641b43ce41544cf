"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigframe.llm.joins import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each end of the edges ``(a, b)`` with the smallest id it can reach.

    Returns ``(id, component)``, one row per id that has an edge to another id;
    edges with a null end or with equal ends count for nothing. Every round
    replaces edges by edges to smaller ids until only stars around the smallest
    ids are left, a logarithmic number of rounds for all but contrived graphs.
    Minima are combined before each shuffle and the joins back are plain joins,
    which adaptive execution splits for an id with very many edges. Each round
    is stored in the shared folder.
    """
    pairs = (
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
    )
    pairs = stored(pairs)
    before = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or now[0] == 0:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct()
            )
        before = now
        both = pairs.union(pairs.select("v", "u"))
        low = both.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        large = pairs.join(low, "v").select("u", F.least("v", "m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        kept = large.join(low, "u")
        pairs = (
            kept.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(low.select("u", "m"))
            .distinct()
        )
        pairs = stored(pairs)
