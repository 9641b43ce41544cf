"""Assembly of signature rows: metadata joined to the expression matrix.

Plan shape. The metadata filters (type, unit, cell line) are pushed into the
Parquet scan of the metadata. The landmark slice of each profile is computed
*before* the join, on the matrix side, so the join shuffles the short sliced
arrays rather than full profiles. The join is an equi inner join on the
sample id; AQE broadcasts the metadata side when it measures small at run
time and otherwise keeps a sort-merge join, and splits skewed partitions.

The landmark positions come from the gene catalog (a fixed, bounded table of
a few thousand rows) and enter the plan as a literal array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigframe.functions.profiles import profile_length, take_positions
from sigframe.operators.filters import COMPOUND_TYPE, dose_unit_rule, filter_cell_line, landmark_genes, require_type
from sigframe.schema import SIGNATURE_META

# Largest gene catalog the landmark positions may come from (the full
# expression space of the assay is about 12,000 genes).
MAX_GENES = 100_000


def landmark_positions(genes: DataFrame) -> list[int]:
    """Ascending ``gene_idx`` of the landmark genes (``is_lm`` exactly ``'1'``)."""
    rows = landmark_genes(genes).select("gene_idx").orderBy("gene_idx").limit(MAX_GENES + 1).collect()
    if len(rows) > MAX_GENES:
        raise ValueError(f"more than {MAX_GENES} landmark genes")
    return [r[0] for r in rows]


def landmark_catalog(genes: DataFrame) -> list[tuple[int, str]]:
    """Ascending ``(gene_idx, gene_id)`` pairs of the landmark genes."""
    rows = landmark_genes(genes).select("gene_idx", "gene_id").orderBy("gene_idx").limit(MAX_GENES + 1).collect()
    if len(rows) > MAX_GENES:
        raise ValueError(f"more than {MAX_GENES} landmark genes")
    return [(r[0], r[1]) for r in rows]


def slice_profiles(matrix: DataFrame, positions: list[int]) -> DataFrame:
    """Each profile cut down to ``positions``; a position past the end gives null."""
    return matrix.withColumn("profile", take_positions("profile", positions))


def check_unique_ids(meta: DataFrame, meta_key: str, matrix: DataFrame, matrix_key: str = "sample_id") -> None:
    """Fail if an id repeats in the kept metadata or in the matrix.

    One job over the id columns only: both id lists tagged by side, one
    partial+final aggregate, and at most one offending id to the driver.
    """
    dup = _id_checks(meta, meta_key, matrix, matrix_key).limit(1).collect()
    if dup:
        raise ValueError(f"{dup[0]['side']} id {dup[0]['id']!r} occurs {dup[0]['count']} times")


def _id_checks(meta: DataFrame, meta_key: str, matrix: DataFrame, matrix_key: str) -> DataFrame:
    ids = meta.select(F.lit("metadata").alias("side"), F.col(meta_key).alias("id")).unionByName(
        matrix.select(F.lit("matrix").alias("side"), F.col(matrix_key).alias("id"))
    )
    return ids.groupBy("side", "id").count().filter(F.col("count") > 1)


def validate_assembly(
    meta: DataFrame, kept: DataFrame, key: str, matrix: DataFrame, pert_type: str
) -> None:
    """Fail if ``pert_type`` does not occur in ``meta`` or an id repeats; one job.

    The type check is one more tagged row in the same union: the first
    metadata row of the type, if any (a pushed-down filter and a limit).
    """
    typed = meta.filter(F.col("pert_type") == F.lit(pert_type)).limit(1)
    marker = typed.select(F.lit("type").alias("side"), F.lit(None).cast("string").alias("id"), F.lit(0).cast("long").alias("count"))
    found = _id_checks(kept, key, matrix, "sample_id").limit(1).unionByName(marker).collect()
    if not any(r["side"] == "type" for r in found):
        raise ValueError(f"perturbation type {pert_type!r} does not occur")
    for r in found:
        if r["side"] != "type":
            raise ValueError(f"{r['side']} id {r['id']!r} occurs {r['count']} times")


def select_metadata(
    meta: DataFrame,
    level: int,
    pert_type: str = COMPOUND_TYPE,
    cell_line: str | None = None,
    validate: bool = True,
) -> DataFrame:
    """Metadata rows kept by the assembly: type, the level's unit rule, optional cell line."""
    if validate:
        require_type(meta, pert_type)
    kept = meta.filter((F.col("pert_type") == F.lit(pert_type)) & dose_unit_rule(level, pert_type))
    return filter_cell_line(kept, cell_line)


def build_signatures(
    meta: DataFrame,
    genes: DataFrame,
    matrix: DataFrame,
    level: int = 3,
    pert_type: str = COMPOUND_TYPE,
    landmarks: bool = True,
    cell_line: str | None = None,
    validate: bool = True,
    positions: list[int] | None = None,
) -> DataFrame:
    """Signature rows: kept metadata joined to its profile.

    Level 3 reads sample metadata (id ``inst_id``) and returns ``sample_id``
    first; level 5 reads signature metadata (id ``sig_id``) and returns
    ``sig_id`` last. Ids missing on either side are dropped. With
    ``landmarks`` the profile holds the landmark positions in ascending
    ``gene_idx`` (``positions`` if given, else read from ``genes``);
    otherwise the whole profile. With ``validate`` the type must occur and
    ids must not repeat on either side (checked together in one job).
    """
    key = {3: "inst_id", 5: "sig_id"}[level]
    kept = select_metadata(meta, level, pert_type, cell_line, validate=False).select(key, *SIGNATURE_META)
    if level == 5:
        kept = kept.withColumn("pert_dose", F.col("pert_dose").cast("double"))
    if validate:
        validate_assembly(meta, kept, key, matrix, pert_type)
    mat = matrix.select("sample_id", "profile")
    if landmarks:
        mat = slice_profiles(mat, landmark_positions(genes) if positions is None else positions)
    joined = kept.join(mat, kept[key] == mat["sample_id"], "inner")
    if level == 3:
        return joined.select(F.col(key).alias("sample_id"), *SIGNATURE_META, "profile")
    return joined.select(*SIGNATURE_META, "profile", F.col(key).alias("sig_id"))


def missing_matrix_samples(meta: DataFrame, matrix: DataFrame, key: str = "inst_id") -> DataFrame:
    """Metadata rows whose id has no profile (left anti join)."""
    return meta.join(matrix.select("sample_id"), meta[key] == F.col("sample_id"), "left_anti")


def orphan_matrix_samples(matrix: DataFrame, meta: DataFrame, key: str = "inst_id") -> DataFrame:
    """Profiles whose id has no metadata row, with their profile length."""
    ids = meta.select(F.col(key).alias("_id"))
    # Lengths first: the join then moves no profile.
    sizes = matrix.select("sample_id", profile_length("profile").cast("int").alias("n_values"))
    return sizes.join(ids, sizes["sample_id"] == ids["_id"], "left_anti")


def replicate_coverage(sigs: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per signature: replicates listed in ``distil_id`` and how many have a profile.

    ``distil_id`` joins the sample ids of a signature's replicates with
    ``'|'``. The replicate ids are exploded (a few per signature) and
    left-joined to the distinct matrix ids, then counted per signature; only
    id columns are shuffled. A signature without ``distil_id`` counts 0.
    """
    reps = sigs.select("sig_id", F.explode_outer(F.split(F.col("distil_id"), r"\|", -1)).alias("_rep"))
    ids = matrix.select(F.col("sample_id").alias("_rep")).distinct().withColumn("_has", F.lit(True))
    return (
        reps.join(ids, "_rep", "left")
        .groupBy("sig_id")
        .agg(
            F.count("_rep").cast("long").alias("n_replicates"),
            F.count_if(F.coalesce(F.col("_has"), F.lit(False))).cast("long").alias("n_with_profile"),
        )
    )


def select_profiles(matrix: DataFrame, meta: DataFrame, level: int = 3, pert_type: str = COMPOUND_TYPE) -> DataFrame:
    """Matrix rows of the samples kept by the level's type and unit rules, profiles unchanged."""
    key = {3: "inst_id", 5: "sig_id"}[level]
    ids = select_metadata(meta, level, pert_type, validate=False).select(F.col(key).alias("_id"))
    return matrix.join(ids, matrix["sample_id"] == ids["_id"], "left_semi")


def assembly_report(genes: DataFrame, meta: DataFrame, matrix: DataFrame, pert_type: str = COMPOUND_TYPE) -> DataFrame:
    """Counts along the level-3 assembly, as one row.

    The sample-side counts are one aggregate over the metadata left-joined
    to the distinct matrix ids (a match flag, so metadata rows never
    multiply); gene and matrix counts are one-row aggregates attached as
    scalar subqueries.
    """
    ids = matrix.select(F.col("sample_id").alias("_id")).distinct().withColumn("_in_matrix", F.lit(True))
    in_type = F.col("pert_type") == F.lit(pert_type)
    unit_ok = in_type & dose_unit_rule(3, pert_type)
    n_genes = genes.agg(F.count(F.lit(1))).scalar()
    n_landmarks = genes.agg(F.count_if(F.col("is_lm") == F.lit("1"))).scalar()
    n_matrix = matrix.agg(F.count(F.lit(1))).scalar()
    samples = meta.join(ids, meta["inst_id"] == ids["_id"], "left").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(in_type).alias("n_type"),
        F.count_if(unit_ok).alias("n_unit_kept"),
        F.count_if(unit_ok & F.coalesce(F.col("_in_matrix"), F.lit(False))).alias("n_matched"),
    )
    out = samples.select(
        n_genes.alias("n_genes"), n_landmarks.alias("n_landmarks"), "n_samples", "n_type", "n_unit_kept", "n_matched",
        n_matrix.alias("n_matrix"),
    )
    return out.select(*[F.col(c).cast("long").alias(c) for c in out.columns])
