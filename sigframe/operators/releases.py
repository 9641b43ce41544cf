"""Both signature releases as one metadata table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigframe.operators.dose_time import split_dose_time
from sigframe.schema import SIGNATURE_META

UNIFIED = ("sig_id", *SIGNATURE_META, "pert_iname")


class UnifiedReleases(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def unify_releases(current: DataFrame, older: DataFrame) -> UnifiedReleases:
    """``(rows, quarantine)``: one row per ``sig_id`` with numeric dose and time, and the ``release`` it comes from.

    A row of the current release wins over one of the older release, whose
    text dose and time are split into value and unit; rows where that fails go
    to the quarantine. One grouping merges both: of equal ids the smallest row
    stays, whatever the order of the input.
    """
    split = split_dose_time(older)
    both = (
        current.select(*UNIFIED, F.lit("sig_info").alias("release"))
        .unionByName(split.rows.select(*UNIFIED, F.lit("sig_info_v1").alias("release")))
        .groupBy("sig_id")
        .agg(F.min(F.struct("release", *UNIFIED[1:])).alias("first"))
    )
    return UnifiedReleases(both.select("sig_id", *[f"first.{c}" for c in UNIFIED[1:]], "first.release"), split.quarantine)
