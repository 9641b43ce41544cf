"""Perturbation and drug lookups: last-line-wins maps and the drug semi join.

"The last line for a key wins" is ``max_by(value, line_no)`` in a grouped
aggregate: a partial+final hash aggregate on the key, no sort and no window.
Drug rows are matched to perturbation names with a null-safe left semi join;
the perturbation side is a fixed-size catalog, and AQE turns the join into a
broadcast join when that side measures small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigframe.operators.filters import COMPOUND_TYPE, filter_pert_type, filter_touchstone


def latest_by(df: DataFrame, key: str, columns: Sequence[str], order_col: str = "line_no") -> DataFrame:
    """One row per ``key``: ``columns`` taken from the row with the greatest ``order_col``.

    All columns come from that one row (nulls included), so they never mix
    values of different lines.
    """
    cols = [c for c in columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def touchstone_by(perts: DataFrame, key: str, pert_type: str = COMPOUND_TYPE, validate: bool = True) -> DataFrame:
    """Touchstone flag per ``key`` (``pert_id`` or ``pert_iname``) within one type; last line wins.

    Null names are left out of a lookup by name.
    """
    typed = filter_pert_type(perts, pert_type, validate)
    if key == "pert_iname":
        typed = typed.filter(F.col("pert_iname").isNotNull())
    if "is_touchstone" not in typed.columns:
        typed = typed.withColumn("is_touchstone", F.lit(None).cast("int"))
    return latest_by(typed, key, ["is_touchstone"])


def id_name_map(perts: DataFrame) -> DataFrame:
    """Perturbation id to name over all types; last line wins."""
    return latest_by(perts, "pert_id", ["pert_iname"])


def current_catalog(perts: DataFrame) -> DataFrame:
    """One row per ``pert_id``: every column from its latest line."""
    if "is_touchstone" not in perts.columns:
        perts = perts.withColumn("is_touchstone", F.lit(None).cast("int"))
    cols = ["pert_id", "pert_iname", "pert_type", "is_touchstone", "canonical_smiles", "line_no"]
    return latest_by(perts.select(*cols), "pert_id", cols)


def merge_catalog(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of lines into a catalog: per id, the line with the greatest ``line_no`` wins.

    Applying the same batch twice gives the same catalog as once.
    """
    cols = ["pert_id", "pert_iname", "pert_type", "is_touchstone", "canonical_smiles", "line_no"]
    if "is_touchstone" not in batch.columns:
        batch = batch.withColumn("is_touchstone", F.lit(None).cast("int"))
    return current_catalog(current.select(*cols).unionByName(batch.select(*cols)))


def touchstone_names(perts: DataFrame, pert_type: str = COMPOUND_TYPE, validate: bool = True) -> DataFrame:
    """Distinct names of the touchstone perturbations of one type (null kept as a name)."""
    return filter_touchstone(perts, pert_type, validate).select("pert_iname").distinct()


def drugs_for_perts(
    drugs: DataFrame, perts: DataFrame, pert_type: str = COMPOUND_TYPE, validate: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Drug rows whose name matches a touchstone perturbation of one type.

    Returns ``(rows, names)``: every matching drug row once (repeated drug
    lines all kept), and the distinct matched names. Names compare exactly;
    null equals null.
    """
    names = touchstone_names(perts, pert_type, validate)
    rows = drugs.join(names, drugs["pert_iname"].eqNullSafe(names["pert_iname"]), "left_semi")
    return rows, rows.select("pert_iname").distinct()


def matched_drug_names(drugs: DataFrame, perts: DataFrame, pert_type: str = COMPOUND_TYPE, validate: bool = True) -> DataFrame:
    """Matched names with the number of drug rows carrying each."""
    rows, _ = drugs_for_perts(drugs, perts, pert_type, validate)
    return rows.groupBy("pert_iname").agg(F.count(F.lit(1)).cast("long").alias("n_drug_rows"))
