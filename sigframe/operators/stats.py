"""Summaries of signature, sample, perturbation and drug tables.

Every summary is one aggregation job: global summaries are a single
``agg`` (partial aggregates per task, one tiny final merge), grouped ones a
partial+final hash aggregate keyed on the group column. Text columns are
compared exactly; null counts as one extra value where a distinct count says
so, and all NaN values count as one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigframe.functions.tokens import is_missing, missing_to_null, target_tokens
from sigframe.operators.filters import COMPOUND_TYPE, dose_unit_rule, require_type
from sigframe.schema import DEFAULT_ROLES, SENTINEL, Roles


def distinct_with_null(column: str) -> Column:
    """Distinct values of ``column`` where null, when present, is one more value."""
    c = F.col(column)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def signature_stats(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row: ``n_rows`` and the distinct counts of cell, compound, dose and time."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct_with_null(roles.cell).alias("n_cells"),
        distinct_with_null(roles.compound).alias("n_compounds"),
        distinct_with_null(roles.dose).alias("n_doses"),
        distinct_with_null(roles.time).alias("n_times"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in STATS_COLUMNS])


STATS_COLUMNS = ("n_rows", "n_cells", "n_compounds", "n_doses", "n_times")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` (null is one row when present)."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str | Sequence[str]) -> DataFrame:
    """Rows per distinct value (or value tuple); null forms its own group."""
    cols = [column] if isinstance(column, str) else list(column)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))


def dose_unit_counts(samples: DataFrame, pert_type: str = COMPOUND_TYPE) -> DataFrame:
    """Rows per exact dose unit among samples of one perturbation type."""
    return value_counts(samples.filter(F.col("pert_type") == F.lit(pert_type)), "pert_dose_unit")


def sentinel_profile(df: DataFrame, columns: Sequence[str] | None = None, include_numeric: bool = False) -> DataFrame:
    """Count of the sentinel ``'-666'`` per column: ``(column_name, n_sentinel)``.

    Text columns count values exactly equal to ``'-666'``; numeric columns
    are skipped unless ``include_numeric`` (then the number -666 counts).
    One global aggregate, then an unpivot of its single row.
    """
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    numeric_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float", "int", "bigint")]
    if columns is None:
        columns = string_cols + (numeric_cols if include_numeric else [])
    aggs = []
    for c in columns:
        if c in string_cols:
            aggs.append(F.count_if(F.col(c) == F.lit(SENTINEL)).alias(c))
        else:
            aggs.append(F.count_if(F.col(c) == F.lit(-666)).alias(c))
    row = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("n_sentinel")) for c in columns]
    return row.select(F.inline(F.array(*pairs)))


def drug_stats(drugs: DataFrame) -> DataFrame:
    """One row: drug rows, distinct mechanisms and distinct target tokens.

    A mechanism or target is missing when null, empty or ``'NA'``; all
    missing mechanisms count as one value, and a missing target gives the
    token ``'nan'``. One aggregate over the rows exploded into target tokens:
    every row has at least one token, so its token at position 0 counts it.
    """
    tokens = drugs.select("moa", F.posexplode(target_tokens("target")).alias("pos", "token"))
    moa = missing_to_null("moa")
    return tokens.agg(
        F.count_if(F.col("pos") == 0).alias("n_drugs"),
        (F.count_distinct(moa) + F.coalesce(F.max(F.when(is_missing("moa"), 1).otherwise(0)), F.lit(0))).alias("n_moa"),
        F.count_distinct("token").alias("n_targets"),
    ).select(*[F.col(c).cast("long").alias(c) for c in ("n_drugs", "n_moa", "n_targets")])


def drug_target_tokens(drugs: DataFrame) -> DataFrame:
    """Distinct target tokens with the number of drug rows naming each.

    Tokens are deduplicated within a row first, so a row counts once per
    token; a missing target gives the token ``'nan'``.
    """
    return (
        drugs.select(F.explode(F.array_distinct(target_tokens("target"))).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )


def clinical_phase_counts(drugs: DataFrame) -> DataFrame:
    """Drug rows per clinical phase; null, empty and ``'NA'`` form one null group."""
    return (
        drugs.select(missing_to_null("clinical_phase").alias("clinical_phase"))
        .groupBy("clinical_phase")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )


def pert_stats(perts: DataFrame, pert_type: str = COMPOUND_TYPE, validate: bool = True) -> DataFrame:
    """One row: rows and the sum of ``is_touchstone``, overall and within one type.

    These are sums of the flag over rows (repeated lines count again), not
    distinct perturbations; null flags are ignored.
    """
    if validate:
        require_type(perts, pert_type)
    flag = F.col("is_touchstone") if "is_touchstone" in perts.columns else F.lit(None).cast("int")
    in_type = F.col("pert_type") == F.lit(pert_type)
    return perts.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(flag), F.lit(0)).alias("n_touchstone"),
        F.count_if(in_type).alias("n_rows_type"),
        F.coalesce(F.sum(F.when(in_type, flag)), F.lit(0)).alias("n_touchstone_type"),
    ).select(*[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_touchstone", "n_rows_type", "n_touchstone_type")])


def duplicate_names(perts: DataFrame) -> DataFrame:
    """Names on two or more rows (whatever their ids), with their row count."""
    return (
        perts.filter(F.col("pert_iname").isNotNull())
        .groupBy("pert_iname")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def pert_type_summary(samples: DataFrame) -> DataFrame:
    """Per perturbation type: rows, compounds, cell lines and dose-unit sentinels and nulls."""
    unit = F.col("pert_dose_unit")
    return samples.groupBy("pert_type").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("pert_id").cast("long").alias("n_perts"),
        F.count_distinct("cell_id").cast("long").alias("n_cells"),
        F.count_if(unit == F.lit(SENTINEL)).cast("long").alias("n_unit_sentinel"),
        F.count_if(unit.isNull()).cast("long").alias("n_unit_null"),
    )


def compound_signatures(sigs: DataFrame) -> DataFrame:
    """Compound signatures: type exactly ``'trt_cp'`` and unit not exactly the sentinel."""
    return sigs.filter((F.col("pert_type") == F.lit(COMPOUND_TYPE)) & dose_unit_rule(5))


def compound_cell_coverage(sigs: DataFrame) -> DataFrame:
    """Per compound: distinct cell lines, signatures and distinct (non-NaN) doses."""
    dose = F.col("pert_dose")
    return compound_signatures(sigs).groupBy("pert_id").agg(
        F.count_distinct("cell_id").cast("long").alias("n_cells"),
        F.count(F.lit(1)).cast("long").alias("n_signatures"),
        F.count_distinct(F.when(~F.isnan(dose), dose)).cast("long").alias("n_doses"),
    )


def dose_time_grid(sigs: DataFrame) -> DataFrame:
    """Signatures and distinct cell lines per (compound, dose, time)."""
    return compound_signatures(sigs).groupBy("pert_id", "pert_dose", "pert_time").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("cell_id").cast("long").alias("n_cells"),
    )


def cell_compound_counts(sigs: DataFrame) -> DataFrame:
    """Per (cell line, compound): signatures and distinct (non-NaN) doses and times.

    The long form of the cell-by-compound design matrix: one row per pair
    that occurs, so the output grows with the pairs, never with a column per
    compound. Partial aggregation runs before the shuffle, so a cell line
    holding a large share of the rows does not load one task.
    """
    dose, time = F.col("pert_dose"), F.col("pert_time")
    return compound_signatures(sigs).groupBy("cell_id", "pert_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_signatures"),
        F.count_distinct(F.when(~F.isnan(dose), dose)).cast("long").alias("n_doses"),
        F.count_distinct(F.when(~F.isnan(time), time)).cast("long").alias("n_times"),
    )


def plate_summary(samples: DataFrame, matrix: DataFrame, pert_type: str = COMPOUND_TYPE) -> DataFrame:
    """Per plate: samples, distinct cell lines, samples of ``pert_type`` and samples with a profile.

    The matrix contributes its distinct sample ids only (a match flag after
    a left join, so samples never multiply); the per-plate counts are one
    partial+final aggregate.
    """
    ids = matrix.select(F.col("sample_id").alias("_id")).distinct().withColumn("_has", F.lit(True))
    joined = samples.join(ids, samples["inst_id"] == ids["_id"], "left")
    return joined.groupBy("rna_plate").agg(
        F.count(F.lit(1)).cast("long").alias("n_samples"),
        F.count_distinct("cell_id").cast("long").alias("n_cells"),
        F.count_if(F.col("pert_type") == F.lit(pert_type)).cast("long").alias("n_type"),
        F.count_if(F.coalesce(F.col("_has"), F.lit(False))).cast("long").alias("n_with_profile"),
    )


def landmark_value_summary(sigs: DataFrame, catalog: Sequence[tuple[int, str]]) -> DataFrame:
    """Per landmark gene: count, mean, sample standard deviation, min and max of its values.

    ``sigs`` holds landmark-sliced profiles whose element ``i`` belongs to
    the ``i``-th ``(gene_idx, gene_id)`` of ``catalog``. Null and NaN values
    are left out. Each row is exploded into (gene, value) pairs and partially
    aggregated in the same task, so the shuffle carries one row per gene and
    task whatever the number of signatures.
    """
    idx = F.array(*[F.lit(i) for i, _ in catalog]) if catalog else F.array().cast("array<int>")
    ids = F.array(*[F.lit(g) for _, g in catalog]) if catalog else F.array().cast("array<string>")
    pairs = sigs.select(F.explode(F.arrays_zip(idx.alias("gene_idx"), ids.alias("gene_id"), F.col("profile").alias("value"))).alias("e"))
    values = pairs.select("e.gene_idx", "e.gene_id", F.col("e.value").cast("double").alias("value")).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    return values.groupBy("gene_id", "gene_idx").agg(
        F.count("value").cast("long").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("sd_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
