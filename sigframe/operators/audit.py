"""Consistency of a release: ids, replicates and values that don't fit together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigframe.functions.tokens import split_bar

# What a signature shares with its replicates.
CONDITION = ("pert_id", "cell_id", "pert_dose", "pert_dose_unit", "pert_time", "pert_time_unit")


def _problems(rows: DataFrame, table: str, key: str, tests: Sequence[tuple[Column, str]]) -> DataFrame:
    """One row for every row of ``rows`` and each test that it fails."""
    found = F.filter(F.array(*[F.when(fails, F.lit(name)) for fails, name in tests]), lambda p: p.isNotNull())
    return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), F.explode(found).alias("problem")).distinct()


def _known(table: DataFrame, column: str, flag: str) -> DataFrame:
    """The distinct values of a column, each with a mark that an outer join brings along."""
    return table.select(F.col(column).alias(f"_{flag}_id")).distinct().withColumn(flag, F.lit(True))


def audit_release(
    sigs: DataFrame, samples: DataFrame, perts: DataFrame, genes: DataFrame, level3: DataFrame, level5: DataFrame
) -> DataFrame:
    """``(table_name, id, problem)``: every row of a release that doesn't fit the others, once per problem.

    Signatures and samples need a profile and a known perturbation; the
    replicates of a signature must exist and share its condition; a sample must
    be in a signature; a profile needs metadata, its full length and no gaps.
    Null equals null and NaN equals NaN. Only ids and conditions are joined;
    profiles are looked at where they are read.
    """
    condition = F.struct(*CONDITION)
    listed = sigs.select("sig_id", condition.alias("_own"), F.explode(split_bar("distil_id")).alias("_replicate"))
    there = samples.select(F.col("inst_id").alias("_sample"), condition.alias("_its"))
    replicates = listed.join(there, F.col("_replicate") == F.col("_sample"), "left")
    replicates = replicates.groupBy(F.col("sig_id").alias("_sig")).agg(
        F.bool_or(F.isnull("_sample")).alias("_unknown"),
        F.bool_or(F.col("_sample").isNotNull() & ~F.col("_own").eqNullSafe(F.col("_its"))).alias("_differs"),
    )
    perturbations = _known(perts, "pert_id", "pert")

    def with_marks(rows: DataFrame, key: str, matrix: DataFrame) -> DataFrame:
        rows = rows.join(_known(matrix, "sample_id", "profiled"), F.col(key) == F.col("_profiled_id"), "left")
        return rows.join(perturbations, F.col("pert_id") == F.col("_pert_id"), "left")

    both = [(F.isnull("profiled"), "no profile"), (F.isnull("pert"), "unknown perturbation")]
    signatures = with_marks(sigs.select("sig_id", "pert_id"), "sig_id", level5)
    signatures = signatures.join(replicates, F.col("sig_id") == F.col("_sig"), "left")
    used = _known(listed, "_replicate", "used")
    instances = with_marks(samples.select("inst_id", "pert_id"), "inst_id", level3)
    instances = instances.join(used, F.col("inst_id") == F.col("_used_id"), "left")

    n_genes = genes.agg(F.count(F.lit(1))).scalar()
    gap = F.exists("profile", lambda v: v.isNull() | F.isnan(v))

    def of_matrix(matrix: DataFrame, table: str, meta: DataFrame, key: str) -> DataFrame:
        rows = matrix.select("sample_id", (F.size("profile") < n_genes).alias("_short"), gap.alias("_gap"))
        rows = rows.join(_known(meta, key, "described"), F.col("sample_id") == F.col("_described_id"), "left")
        tests = [
            (F.isnull("described"), "no metadata"),
            (F.col("_short"), "short profile"),
            (F.col("_gap"), "missing value"),
        ]
        return _problems(rows, table, "sample_id", tests)

    return (
        _problems(
            signatures, "sig_info", "sig_id",
            [*both, (F.col("_unknown"), "unknown replicate"), (F.col("_differs"), "replicate differs")],
        )
        .union(_problems(instances, "inst_info", "inst_id", [*both, (F.isnull("used"), "in no signature")]))
        .union(of_matrix(level3, "expression_l3", samples, "inst_id"))
        .union(of_matrix(level5, "expression_l5", sigs, "sig_id"))
    )
