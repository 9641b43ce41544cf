"""Near duplicates among embedding vectors of one label, by int8 tile products with exact bounds.

Equal vectors are merged first. The rest of each label is dealt into tiles of
bounded size and every pair of tiles is one task group. There, products of
int8-quantised vectors come with a rigorous bound on their error; only pairs
that the bound leaves open are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.components import connected_components
from sigframe.llm.joins import join_measured
from sigframe.session import shared_dir, table_path

TILE = 1024
_BAND = 256
_PAIRS = 1 << 15
# More than the rounding error of a product of unit vectors in double precision.
_ROUNDING = 1e-9


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors (as float32, whose products of codes are exact), their scales, lengths and errors."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None])
    near = codes * scale[:, None]
    return codes.astype(np.float32), scale, np.linalg.norm(near, axis=1), np.linalg.norm(unit - near, axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of unit vectors ``a`` and ``b`` whose cosine is at least ``threshold``, in blocks.

    For a quantised pair, ``|xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|``. The
    sums of up to 1,000 code products are exact in float32.
    """
    codes_b, scale_b, _, error_b = quantise(b)
    for top in range(0, len(a), _BAND):
        codes, scale, length, error = quantise(a[top : top + _BAND])
        product = np.zeros((len(codes), len(b)))
        for k in range(0, codes.shape[1], 1000):
            product += codes[:, k : k + 1000] @ codes_b[:, k : k + 1000].T
        product *= scale[:, None] * scale_b
        bound = error[:, None] + length[:, None] * error_b + _ROUNDING
        sure = product - bound >= threshold
        i, j = np.nonzero(sure)
        yield i + top, j
        i, j = np.nonzero((product + bound >= threshold) & ~sure)
        for k in range(0, len(i), _PAIRS):
            x, y = i[k : k + _PAIRS] + top, j[k : k + _PAIRS]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
            yield x[near], y[near]


def _smallest_reachable(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` rows the first row it reaches by pairs."""
    label = np.arange(n)
    while True:
        old = label.copy()
        for i, j in pairs:
            low = np.minimum(label[i], label[j])
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
        label = label[label]
        if (label == old).all():
            return label


def vector_links(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.93,
    tile: int = TILE,
) -> DataFrame:
    """Links and components of the vectors: ``(key, n_links, component_id, kept)``, one row per input row.

    Two rows link if their labels are equal and not null and the cosine of
    their vectors is at least ``threshold``. Vectors that are null, zero or
    hold a null or non-finite value link with nothing, nor do vectors of
    different lengths. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest key reachable, and ``kept`` marks the row
    that has it. A row with a null key takes no part in links.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("id is not null and label is not null and size(vector) > 0").where(
        finite & F.exists("vector", lambda x: x != 0)
    )
    # One row per distinct vector: equal ones link with each other and alike with all else.
    rows_of = usable.withColumn("hash", F.xxhash64("label", "vector"))
    merged = rows_of.groupBy("hash").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("weight"))
    merged = merged.checkpoint()
    whole = rows_of.join(merged, "hash").where("id = first").dropDuplicates(["hash"])
    sizes = whole.groupBy("label", F.size("vector").alias("width")).agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles"))
    dealt = join_measured(whole.withColumn("width", F.size("vector")), sizes, ["label", "width"], "inner")
    own = F.pmod("hash", "tiles")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    dealt = dealt.withColumn("own", own).withColumn("other", other)
    dealt = dealt.select(
        "label", "width", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "hash", "weight", "vector"
    )

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("hash")
        unit = np.array(pair.vector.tolist(), np.float64)
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        left = np.flatnonzero(pair.own == pair.a)
        right = np.flatnonzero(pair.own == pair.b)
        same = bool((pair.a == pair.b).all())
        weight, links = pair.weight.to_numpy(), np.zeros(len(pair), np.int64)
        found = []
        for i, j in similar_pairs(unit[left], unit[right], threshold):
            i, j = left[i], right[j]
            i, j = (i[i < j], j[i < j]) if same else (i, j)
            np.add.at(links, i, weight[j])
            np.add.at(links, j, weight[i])
            found.append((i, j))
        hashes = pair["hash"].to_numpy()
        linked = links > 0
        root = hashes[_smallest_reachable(len(pair), found)]
        return pd.DataFrame({"hash": hashes[linked], "root": root[linked], "links": links[linked]})

    pairs = dealt.groupBy("label", "width", "a", "b").applyInPandas(compare, "hash long, root long, links long").checkpoint()
    direct = pairs.groupBy("hash").agg(F.sum("links").alias("links"))
    groups = connected_components(pairs.select(F.col("hash").alias("a"), F.col("root").alias("b")))
    members = merged.join(direct, "hash", "left").join(groups.withColumnRenamed("id", "hash"), "hash", "left")
    members = members.withColumn("component", F.coalesce("component", "hash"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    members = members.join(smallest, "component").select(
        "hash", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    usable_hash = F.when(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0),
        F.xxhash64("label", "vector"),
    )
    result = rows.select("id", usable_hash.alias("hash")).join(members, "hash", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and survivor flag of every embedding vector."""
    return vector_links(spark.read.parquet(table_path(data_dir, "embeddings")))
