"""Genes that a treatment changes, by comparison with vehicle controls."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREATMENT = ("pert_id", "cell_id", "pert_dose", "pert_time")


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function, evaluated from the inside out."""
    value = np.ones_like(x)
    for m in range(200, 0, -1):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        value = 1 + odd / (1 + even / value)
    return 1 / value


def two_sided_p(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Chance of a value of Student's t at least as far from 0 as ``t``."""
    t, freedom = np.asarray(t, float), np.asarray(freedom, float)
    far = t * t > freedom / (freedom / 2 + 1)  # where the fraction for the tail converges fast
    x = np.where(far, freedom / (freedom + t * t), t * t / (freedom + t * t))
    a, b = np.where(far, freedom / 2, 0.5), np.where(far, 0.5, freedom / 2)
    scale = np.array([math.lgamma(f / 2 + 0.5) - math.lgamma(f / 2) - math.lgamma(0.5) for f in freedom])
    with np.errstate(divide="ignore"):
        share = np.exp(scale + a * np.log(x) + b * np.log1p(-x)) / a * _beta_fraction(a, b, x)
    return np.clip(np.where(far, share, 1 - share), 0, 1)


def _moments(samples: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
    """Per group and gene position: number, mean, variance, and whether values differ; null and NaN are left out."""
    long = samples.select(*keys, F.posexplode("profile").alias("_at", "_v"))
    long = long.where(F.col("_v").isNotNull() & ~F.isnan("_v")).withColumn("_v", F.col("_v").cast("double"))
    values = F.struct(
        F.count("_v").alias("n"), F.avg("_v").alias("mean"), F.var_samp("_v").alias("var"), (F.min("_v") < F.max("_v")).alias("varies")
    )
    return long.groupBy(*keys, "_at").agg(values.alias(name)).where(F.col(name)["n"] >= 2)


def differential_expression(treated: DataFrame, controls: DataFrame, genes: list[tuple[int, str]]) -> DataFrame:
    """Welch's t test of every treatment (compound, cell line, dose, time) and gene against controls of that cell line and time.

    Both inputs have profiles in the order of ``genes``, pairs of position and
    id. Genes with fewer than two values on a side, or without any variation,
    are left out. ``q_value`` is the false discovery rate by Benjamini and
    Hochberg over the treatment's genes. Samples are reduced to moments before
    they are joined, so neither many controls nor many replicates meet in one
    task.
    """
    t = _moments(treated, TREATMENT, "t")
    c = _moments(controls, ("cell_id", "pert_time"), "c").withColumnsRenamed({"cell_id": "_cell", "pert_time": "_time", "_at": "_gene"})
    same = F.col("cell_id").eqNullSafe(F.col("_cell")) & F.col("pert_time").eqNullSafe(F.col("_time")) & (F.col("_at") == F.col("_gene"))
    both = t.join(c, same).where("t.varies or c.varies")
    spread_t, spread_c = F.col("t.var") / F.col("t.n"), F.col("c.var") / F.col("c.n")
    spread = spread_t + spread_c
    difference = F.col("t.mean") - F.col("c.mean")
    freedom = spread * spread / (spread_t * spread_t / (F.col("t.n") - 1) + spread_c * spread_c / (F.col("c.n") - 1))

    @F.pandas_udf("double")
    def p_value(t: pd.Series, freedom: pd.Series) -> pd.Series:
        return pd.Series(two_sided_p(t.to_numpy(), freedom.to_numpy()))

    ids = F.array(*[F.lit(gene) for _, gene in genes]) if genes else F.array().cast("array<string>")
    tested = both.select(
        *TREATMENT,
        F.get(ids, "_at").alias("gene_id"),
        F.col("t.n").alias("n_treated"),
        F.col("c.n").alias("n_control"),
        difference.alias("difference"),
        p_value(difference / F.sqrt(spread), freedom).alias("p_value"),
    )
    group = Window.partitionBy(*TREATMENT)
    up_to = F.count(F.lit(1)).over(group.orderBy("p_value"))
    rate = tested.withColumn("_rate", F.col("p_value") * F.count(F.lit(1)).over(group) / up_to)
    q_value = F.least(F.min("_rate").over(group.orderBy(F.desc("p_value"))), F.lit(1.0))
    return rate.withColumn("q_value", q_value).drop("_rate")
