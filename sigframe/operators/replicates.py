"""Signatures computed from, and rated by, their replicate samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigframe.functions.profiles import take_positions
from sigframe.operators.consensus import replicate_ids, replicate_means

# Makes the median deviation of normally distributed values their standard deviation.
DEVIATION_SCALE = 1.4826

# Profile values that one task sorts, well below 100 MB.
TASK_VALUES = 1 << 18


def _middle(value: str, place: str) -> Column:
    """Mean of the middle one or two of ``_n`` values whose places run from 1."""
    middle = F.col(place).isin(F.floor((F.col("_n") + 1) / 2), F.floor((F.col("_n") + 2) / 2))
    return F.avg(F.when(middle, F.col(value)))


def plate_medians(samples: DataFrame, length: int, plate: str = "rna_plate", profile: str = "profile") -> DataFrame:
    """``(plate, stats)``: for each position the exact median ``m`` and the median ``d`` of ``|value - m|``.

    ``samples`` has profiles of ``length`` values; null and NaN values count
    nowhere, and a position without values has null medians. Values are sorted
    per plate and position, so a large plate is spread over many tasks and none
    is held in memory. The samples are counted first, for the number of tasks:
    shuffled values take little room but sorted ones many times that, so tasks
    of a given shuffle size would need too much memory.
    """
    values = samples.select(plate, F.posexplode(profile).alias("_at", "_v"))
    values = values.withColumn("_v", F.nanvl(F.col("_v").cast("double"), F.lit(None)))
    values = values.repartition(samples.count() * length // TASK_VALUES + 1, plate, "_at")
    group = Window.partitionBy(plate, "_at")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = values.withColumn("_place", F.row_number().over(group.orderBy(F.asc_nulls_last("_v"))))
    ranked = ranked.withColumn("_n", F.count("_v").over(whole))
    ranked = ranked.withColumn("_m", _middle("_v", "_place").over(whole)).withColumn("_off", F.abs(F.col("_v") - F.col("_m")))
    ranked = ranked.withColumn("_place", F.row_number().over(group.orderBy(F.asc_nulls_last("_off"))))
    medians = ranked.groupBy(plate, "_at").agg(F.first("_m").alias("m"), _middle("_off", "_place").alias("d"))
    # One short row per plate: as many entries as positions.
    return medians.groupBy(plate).agg(F.array_sort(F.collect_list(F.struct("_at", "m", "d"))).alias("stats"))


def score_samples(samples: DataFrame, length: int, plate: str = "rna_plate", profile: str = "profile") -> DataFrame:
    """``samples`` with each of the ``length`` profile values as its distance from the plate's median, in median deviations.

    Null where the value is missing or the plate's values hardly differ.
    """

    def score(value: Column, stats: Column) -> Column:
        known = value.isNotNull() & ~F.isnan(value) & (stats["d"] > 0)
        return F.when(known, (value.cast("double") - stats["m"]) / (stats["d"] * DEVIATION_SCALE))

    stats = plate_medians(samples, length, plate, profile).withColumnRenamed(plate, "_plate")
    scored = samples.join(stats, F.col(plate).eqNullSafe(F.col("_plate")))
    return scored.withColumn(profile, F.zip_with(profile, "stats", score)).drop("_plate", "stats")


def signatures_from_samples(sigs: DataFrame, samples: DataFrame, matrix: DataFrame, positions: Sequence[int]) -> DataFrame:
    """``(sig_id, n_replicates, profile)``: mean plate score of each signature's replicates.

    Samples of every type with a profile take part in the plates' medians.
    Signatures without such a replicate are left out; means are rounded to 6
    decimals.
    """
    sliced = matrix.select("sample_id", take_positions("profile", positions).alias("profile"))
    plates = samples.select(F.col("inst_id").alias("sample_id"), "rna_plate")
    scored = score_samples(plates.join(sliced, "sample_id"), len(positions))
    scored = scored.select(F.col("sample_id").alias("replicate_id"), F.col("profile").alias("_p"))
    means = replicate_means(sigs, scored, len(positions))
    return means.withColumn("profile", F.transform("profile", lambda v: F.round(v, 6)))


def mean_correlation(profiles: Sequence[np.ndarray]) -> float | None:
    """Mean Pearson correlation of all pairs over the positions where both have a value; None if no pair has one."""
    x = np.array(profiles, np.float64)
    known, found = ~np.isnan(x), []
    for i in range(len(x)):
        for j in range(i):
            both = known[i] & known[j]
            a, b = x[i, both], x[j, both]
            if both.any() and a.min() < a.max() and b.min() < b.max():
                a, b = a - a.mean(), b - b.mean()
                found.append((a @ b) / np.sqrt((a @ a) * (b @ b)))
    return float(np.mean(found)) if found else None


def signature_quality(sigs: DataFrame, level3: DataFrame, level5: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Strength, replicate agreement and activity of every signature with a level-5 profile.

    ``strength`` counts the values that are at least 2 or at most -2;
    ``agreement`` is the mean correlation of all pairs of replicates, null if
    none is defined; ``activity`` is the root of strength times agreement (0 if
    negative) per gene. The replicates that one signature lists are brought
    together, a few short arrays.
    """
    own = level5.select(F.col("sample_id").alias("sig_id"), take_positions("profile", positions).alias("_p"))
    strong = F.filter("_p", lambda v: ~F.isnan(v) & (F.abs(v) >= 2))
    rated = sigs.select("sig_id").join(own, "sig_id").select("sig_id", F.size(strong).cast("long").alias("strength"))

    @F.pandas_udf("double")
    def agreement(replicates: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else mean_correlation([*r]) for r in replicates], dtype="float64")

    sliced = level3.select(F.col("sample_id").alias("replicate_id"), take_positions("profile", positions).alias("_p"))
    groups = replicate_ids(sigs).join(sliced, "replicate_id").groupBy("sig_id").agg(F.collect_list("_p").alias("_all"))
    groups = groups.select("sig_id", F.size("_all").cast("long").alias("n_replicates"), agreement("_all").alias("agreement"))
    found = rated.join(groups, "sig_id", "left")
    agreed = F.nanvl("agreement", F.lit(None).cast("double"))
    activity = F.sqrt(F.col("strength") * F.greatest(agreed, F.lit(0.0)) / len(positions))
    return found.select(
        "sig_id",
        F.coalesce("n_replicates", F.lit(0).cast("long")).alias("n_replicates"),
        "strength",
        agreed.alias("agreement"),
        F.when(agreed.isNotNull(), activity).alias("activity"),
    )
