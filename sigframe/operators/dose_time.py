"""Numeric dose and time columns for the older signature release.

The release stores dose and time as text (``pert_idose`` ``"10 um"``,
``pert_itime`` ``"24 h"``). ``split_dose_time`` parses both with built-in
expressions (see ``functions.dose_text``) in one projection and routes rows
that do not parse to a quarantine frame that names the failing column(s).
Both outputs derive from the same projection; a job that stores them writes
them in one pass partitioned by the parse flag.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigframe.functions.dose_text import parse_value_unit
from sigframe.schema import SENTINEL

PARSED = ("pert_dose", "pert_dose_unit", "pert_time", "pert_time_unit")


class DoseTimeSplit(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def parse_dose_time(
    df: DataFrame, dose_col: str = "pert_idose", time_col: str = "pert_itime", sentinel: str | None = SENTINEL
) -> DataFrame:
    """Input columns plus the four parsed columns, ``parse_ok`` and ``failed_column``.

    ``failed_column`` is ``'pert_idose'``, ``'pert_itime'`` or both joined by
    ``'|'``; null when the row parses. ``sentinel=None`` parses without the
    ``'-666'`` special case.
    """
    dose = parse_value_unit(dose_col, sentinel)
    time = parse_value_unit(time_col, sentinel)
    parsed = df.select(*df.columns, dose.alias("_d"), time.alias("_t"))
    failed = F.concat_ws(
        "|",
        F.when(~F.col("_d.ok"), F.lit(dose_col)),
        F.when(~F.col("_t.ok"), F.lit(time_col)),
    )
    ok = F.col("_d.ok") & F.col("_t.ok")
    return parsed.select(
        *df.columns,
        F.col("_d.value").alias("pert_dose"),
        F.col("_d.unit").alias("pert_dose_unit"),
        F.col("_t.value").alias("pert_time"),
        F.col("_t.unit").alias("pert_time_unit"),
        ok.alias("parse_ok"),
        F.when(~ok, failed).alias("failed_column"),
    )


def split_dose_time(
    df: DataFrame, dose_col: str = "pert_idose", time_col: str = "pert_itime", sentinel: str | None = SENTINEL
) -> DoseTimeSplit:
    """``(rows, quarantine)``: parsed rows with the four new columns, and failing rows.

    Repeated input lines stay repeated. Quarantine rows carry the input
    columns and ``failed_column``.
    """
    parsed = parse_dose_time(df, dose_col, time_col, sentinel)
    rows = parsed.filter(F.col("parse_ok")).select(*df.columns, *PARSED)
    quarantine = parsed.filter(~F.col("parse_ok")).select(*df.columns, "failed_column")
    return DoseTimeSplit(rows, quarantine)


def dose_range_text_release(df: DataFrame, dose_min: float = 0, dose_max: float = 5) -> DataFrame:
    """Parsed rows of the text release with ``dose_min < pert_dose < dose_max``."""
    if not dose_min < dose_max:
        raise ValueError(f"dose_min {dose_min!r} must be below dose_max {dose_max!r}")
    rows = split_dose_time(df).rows
    d = F.col("pert_dose")
    return rows.filter((d > F.lit(dose_min)) & (d < F.lit(dose_max)) & ~F.isnan(d))
