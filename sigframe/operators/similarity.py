"""Searches over expression profiles: gene-set queries, similar compounds, principal components.

Numpy works on batches and blocks of bounded size inside tasks; Spark deals
them out and ranks what they find.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigframe.operators.consensus import mean_from_sum, sum_aggregate
from sigframe.operators.ordering import with_position

# Rows of profiles that a task works on at a time.
_ROWS = 512
BLOCK = 2048


def enrichment(ordered: np.ndarray, listed: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Enrichment of listed genes at either end of each row's order.

    ``ordered`` has the values of each row from the highest to the lowest,
    ``listed`` and ``known`` say which are in the list and which are no gaps. A
    sum runs down the row, rising by the share of the list's values at listed
    genes and falling evenly at others; the result is its value farthest from 0.
    """
    hit = listed & known
    weight = np.where(hit, np.abs(np.where(known, ordered, 0)), 0)
    total, others = weight.sum(1), (known & ~listed).sum(1)
    defined = (total > 0) & (others > 0)
    steps = weight / np.where(defined, total, 1)[:, None] - (known & ~listed) / np.where(defined, others, 1)[:, None]
    runs = np.cumsum(steps, axis=1)
    high, low = np.maximum(runs.max(1), 0), np.minimum(runs.min(1), 0)
    return np.where(defined, np.where(high >= -low, high, low), 0)


def query_scores(profiles: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Connectivity of each profile with a query: half the difference of both enrichments if their signs differ, else 0."""
    known = ~np.isnan(profiles)
    order = np.argsort(np.where(known, -profiles, np.inf), axis=1, kind="stable")
    ordered, known = np.take_along_axis(profiles, order, 1), np.take_along_axis(known, order, 1)
    a, b = (enrichment(ordered, genes[order], known) for genes in (up, down))
    return np.where(a * b < 0, (a - b) / 2, 0)


def rank_for_query(sigs: DataFrame, up: Sequence[int], down: Sequence[int], length: int) -> DataFrame:
    """``(rank, sig_id, pert_id, cell_id, score)``: signatures by how well they match a query of genes.

    ``up`` and ``down`` are positions of the profile, which has ``length`` of
    them. Rank 1 is the best match, the last ranks reverse the query; equal
    scores go by ``sig_id``. Ranks are given in many tasks.
    """
    if set(up) & set(down):
        raise ValueError("a gene can't be in both lists")
    lists = np.zeros((2, length), bool)
    lists[0, list(up)] = lists[1, list(down)] = True

    @F.pandas_udf("double")
    def score(profiles: pd.Series) -> pd.Series:
        parts = [profiles[k : k + _ROWS] for k in range(0, len(profiles), _ROWS)]
        found = [query_scores(np.array([*p], np.float64).reshape(len(p), length), *lists) for p in parts]
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    scored = sigs.select("sig_id", "pert_id", "cell_id", score("profile").alias("score"))
    placed = with_position(scored, [F.desc("score"), F.asc("sig_id")])
    return placed.select((F.col("position") + 1).alias("rank"), "sig_id", "pert_id", "cell_id", "score")


def shared_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of every row of ``a`` with every row of ``b`` over the positions where both have a value; NaN if undefined."""
    known_a, known_b = ~np.isnan(a), ~np.isnan(b)
    a, b = np.where(known_a, a, 0), np.where(known_b, b, 0)
    sizes = ((a * a) @ known_b.T.astype(float)) * (known_a.astype(float) @ (b * b).T)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(sizes > 0, (a @ b.T) / np.sqrt(sizes), np.nan)


def _nearest(near: np.ndarray, ids: np.ndarray, others: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest values of each row of ``near``, ties by id."""
    near = np.where(np.isnan(near), -np.inf, near)
    if near.shape[1] > k:
        least = np.partition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k, None]
        i, j = np.nonzero((near >= least) & (near > -np.inf))
    else:
        i, j = np.nonzero(near > -np.inf)
    found = pd.DataFrame({"id": ids[i], "neighbour_id": others[j], "similarity": near[i, j]})
    return found.sort_values(["id", "similarity", "neighbour_id"], ascending=[True, False, True]).groupby("id").head(k)


def nearest_profiles(means: DataFrame, k: int = 10, key: str = "pert_id", block: int = BLOCK) -> DataFrame:
    """``(key, rank, neighbour_id, similarity)``: for each mean profile the ``k`` most similar others.

    ``means`` has one row per key; profiles have one length and may have gaps.
    Similarity is the cosine over positions where both have a value. Profiles
    are dealt into blocks, each pair of blocks is compared once, and only ``k``
    rows per profile leave it.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = means.select(F.col(key).alias("id"), "profile")
    blocks = max(1, -(-rows.count() // block))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = rows.select("id", "profile", own.alias("own"), other)
    dealt = dealt.select("id", "profile", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        x = np.array([*pair.profile], np.float64)
        ids = pair.id.to_numpy()
        left, right = (np.flatnonzero(pair.own == pair[side]) for side in "ab")
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "neighbour_id": [], "similarity": []})
        near = shared_cosines(x[left], x[right])
        if pair.a.iloc[0] == pair.b.iloc[0]:
            near = np.triu(near, 1)
            near = near + near.T
            np.fill_diagonal(near, np.nan)
            return _nearest(near, ids[left], ids[left], k)
        return pd.concat([_nearest(near, ids[left], ids[right], k), _nearest(near.T, ids[right], ids[left], k)])

    found = dealt.groupBy("a", "b").applyInPandas(compare, "id string, neighbour_id string, similarity double")
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select(F.col("id").alias(key), F.col("rank").cast("int").alias("rank"), "neighbour_id", "similarity")


def centred(sigs: DataFrame, length: int) -> DataFrame:
    """``(sig_id, centred)``: profiles less the mean of each position, as vectors; gaps count as 0."""
    means = sigs.agg(sum_aggregate("profile")).select(mean_from_sum(length).alias("m")).first()[0]
    middle = F.array(*[F.lit(0.0 if m is None else m) for m in means])

    def less(value: Column, mean: Column) -> Column:
        return F.when(value.isNotNull() & ~F.isnan(value), value.cast("double") - mean).otherwise(F.lit(0.0))

    return sigs.select("sig_id", array_to_vector(F.zip_with("profile", middle, less)).alias("centred"))


def principal_components(sigs: DataFrame, length: int, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """``(components, coordinates)`` of the profiles, both as DataFrames.

    ``components`` has ``component``, ``variance``, ``share`` and ``loadings``,
    at most ``k`` rows; ``coordinates`` has ``sig_id`` and the products of its
    centred profile with the loadings. The covariance is summed in the tasks,
    so only a matrix of genes by genes reaches the driver.
    """
    if not 1 <= k <= length:
        raise ValueError(f"k must be from 1 to {length}")
    spark = sigs.sparkSession
    schema = "component int, variance double, share double, loadings array<double>"
    if sigs.limit(2).count() < 2:
        nothing = F.array().cast("array<double>").alias("coordinates")
        return spark.createDataFrame([], schema), sigs.select("sig_id", nothing)
    rows = centred(sigs, length)
    total = float(np.sum(rows.agg(Summarizer.variance(F.col("centred"))).first()[0].toArray()))
    model = PCA(k=k, inputCol="centred", outputCol="coordinates").fit(rows)
    shares, loadings = model.explainedVariance.toArray(), model.pc.toArray()
    kept = [i for i in range(k) if total > 0 and shares[i] >= 1e-9]
    found = [(i + 1, float(shares[i] * total), float(shares[i]), loadings[:, i].tolist()) for i in kept]
    places = F.slice(vector_to_array("coordinates"), 1, len(kept))
    return spark.createDataFrame(found, schema), model.transform(rows).select("sig_id", places.alias("coordinates"))
