"""Perturbation ids that denote one and the same compound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigframe.operators.filters import COMPOUND_TYPE
from sigframe.session import shared_dir


def _usable(text: Column) -> Column:
    """The text, or null where it says nothing about the compound."""
    return F.when(~text.isin("", "-666"), text)


def compound_identities(perts: DataFrame, sigs: DataFrame) -> DataFrame:
    """``(pert_id, compound_id, n_ids, n_signatures)``: one row per id of a compound.

    Ids belong together if they share a name (ignoring case and white space at
    the ends) or a structure, directly or by a chain of others. ``compound_id``
    is the smallest of them; signatures of all of them are counted together.
    Every round passes the smallest id on through names and structures and then
    follows it to its own smallest, so long chains shrink quickly.
    """
    shared_dir(perts.sparkSession)
    lines = perts.where((F.col("pert_type") == COMPOUND_TYPE) & F.col("pert_id").isNotNull())
    name = F.lower(F.regexp_replace("pert_iname", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    structure = F.when(F.col("canonical_smiles").rlike(r"[^\s\p{Z}]"), F.col("canonical_smiles"))
    marks = F.array(*[F.struct(F.lit(of).alias("of"), _usable(m).alias("mark")) for of, m in (("name", name), ("structure", structure))])
    shared = lines.select("pert_id", F.explode(marks).alias("m")).where("m.mark is not null").distinct().checkpoint()
    found = lines.select("pert_id", F.col("pert_id").alias("compound_id")).distinct().checkpoint()
    while True:
        least = shared.join(found, "pert_id").groupBy("m").agg(F.min("compound_id").alias("least"))
        passed = shared.join(least, "m").groupBy("pert_id").agg(F.min("least").alias("least"))
        ends = found.toDF("least", "end")
        new = found.join(passed, "pert_id", "left").withColumn("least", F.coalesce("least", "compound_id"))
        new = new.join(ends, "least").select("pert_id", F.col("end").alias("compound_id"), (F.col("end") < F.col("compound_id")).alias("moved"))
        new = new.checkpoint()
        found = new.select("pert_id", "compound_id")
        if new.where("moved").isEmpty():
            break
    counts = sigs.groupBy("pert_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = found.join(counts, "pert_id", "left").groupBy("compound_id")
    sizes = sizes.agg(F.count(F.lit(1)).alias("n_ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_signatures"))
    return found.join(sizes, "compound_id").select("pert_id", "compound_id", "n_ids", "n_signatures")
