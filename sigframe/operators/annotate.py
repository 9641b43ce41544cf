"""Drug and touchstone annotation of signatures, and filters on the annotation.

Plan shape. Both right-hand sides are reduced *before* the joins, so a
signature row can never multiply: perturbations to one latest line per id
(``max_by`` on ``line_no``), drugs to one row per name holding the
line-ordered arrays of phase, mechanism and target (``collect_list`` of
structs, sorted by ``line_no``). The signatures then take two left equi joins
on single keys. Both reduced sides are catalogs of bounded size; AQE makes the
joins broadcast joins when they measure small, and the signature side is
never shuffled in that case.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigframe.functions.membership import in_list
from sigframe.functions.tokens import first_element_has_token, split_bar
from sigframe.operators.lookup import latest_by
from sigframe.schema import ANNOTATION_FIELDS, SIGNATURE_META


def _field(name: str):
    return lambda e: e[name]


def drug_arrays(drugs: DataFrame) -> DataFrame:
    """One row per drug name: ``clinical_phase``, ``moa``, ``target`` arrays in ``line_no`` order."""
    entries = F.array_sort(F.collect_list(F.struct("line_no", *ANNOTATION_FIELDS)))
    grouped = drugs.filter(F.col("pert_iname").isNotNull()).groupBy("pert_iname").agg(entries.alias("_d"))
    return grouped.select(
        F.col("pert_iname").alias("_drug_name"),
        *[F.transform("_d", _field(f)).alias(f) for f in ANNOTATION_FIELDS],
    )


def annotate_signatures(sigs: DataFrame, perts: DataFrame, drugs: DataFrame, key: str = "sig_id") -> DataFrame:
    """Add ``touchstone`` and the ``clinical_phase``, ``moa``, ``target`` arrays to each signature.

    The perturbation of a signature is the latest ``pert_info`` line of its
    ``pert_id``; its name selects the drug rows (exact text). No matching
    line gives a null touchstone; no matching drug gives empty arrays.
    """
    flag = F.col("is_touchstone") if "is_touchstone" in perts.columns else F.lit(None).cast("int")
    latest = latest_by(perts.withColumn("is_touchstone", flag), "pert_id", ["is_touchstone", "pert_iname"]).select(
        F.col("pert_id").alias("_pid"), F.col("is_touchstone").alias("touchstone"), F.col("pert_iname").alias("_name")
    )
    per_name = drug_arrays(drugs)
    base = sigs.select(key, *SIGNATURE_META)
    joined = base.join(latest, base["pert_id"] == latest["_pid"], "left").join(
        per_name, F.col("_name") == per_name["_drug_name"], "left"
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        key,
        *SIGNATURE_META,
        F.col("touchstone").cast("int").alias("touchstone"),
        *[F.coalesce(F.col(f), empty).alias(f) for f in ANNOTATION_FIELDS],
    )


def filter_touchstone_flags(annotated: DataFrame, flags: Iterable) -> DataFrame:
    """Keep annotated signatures whose touchstone flag is in ``flags`` (``None`` keeps null)."""
    return annotated.filter(in_list("touchstone", annotated.schema["touchstone"].dataType, flags))


def filter_annotation_tokens(annotated: DataFrame, field: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose first ``field`` entry, split on ``'|'``, has a token in ``values``.

    ``field`` is ``clinical_phase``, ``moa`` or ``target``; later entries are
    never searched.
    """
    if field not in ANNOTATION_FIELDS:
        raise ValueError(f"field must be one of {ANNOTATION_FIELDS}")
    return annotated.filter(first_element_has_token(field, list(values)))


def moa_signature_counts(annotated: DataFrame) -> DataFrame:
    """Signatures and distinct compounds per mechanism token of the first drug entry."""
    first = F.get(F.col("moa"), 0)
    return (
        annotated.filter(first.isNotNull())
        .select("pert_id", F.explode(F.array_distinct(split_bar(first))).alias("moa_token"))
        .groupBy("moa_token")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_signatures"),
            F.count_distinct("pert_id").cast("long").alias("n_compounds"),
        )
    )


def touchstone_signatures(sigs: DataFrame, perts: DataFrame, key: str = "pert_id") -> DataFrame:
    """Signatures whose perturbation's latest line has ``is_touchstone`` = 1."""
    if "is_touchstone" not in perts.columns:
        return sigs.limit(0)
    latest = latest_by(perts, "pert_id", ["is_touchstone"])
    ids = latest.filter(F.col("is_touchstone") == F.lit(1)).select(F.col("pert_id").alias("_pid"))
    return sigs.join(ids, sigs[key] == ids["_pid"], "left_semi")


def touchstone_compounds(perts: DataFrame, pert_type: str) -> DataFrame:
    """``pert_id`` of the perturbations whose latest line is touchstone and of ``pert_type``."""
    if "is_touchstone" not in perts.columns:
        return perts.select("pert_id").limit(0)
    latest = latest_by(perts, "pert_id", ["is_touchstone", "pert_type"])
    return latest.filter((F.col("is_touchstone") == F.lit(1)) & (F.col("pert_type") == F.lit(pert_type))).select("pert_id")


def touchstone_cell_coverage(sigs: DataFrame, perts: DataFrame, pert_type: str) -> DataFrame:
    """Per cell line: signatures of touchstone perturbations, how many of them, and their share.

    ``sigs`` are signatures of ``pert_type``. A perturbation is touchstone
    when its latest catalog line is flagged and of that type. ``share`` is
    the cell line's distinct touchstone perturbations over all touchstone
    perturbations of the catalog (a scalar subquery, no cross join); cell
    lines without any touchstone signature are not listed.
    """
    ids = touchstone_compounds(perts, pert_type)
    total = ids.agg(F.count(F.lit(1))).scalar()
    hits = sigs.join(ids.select(F.col("pert_id").alias("_pid")), F.col("pert_id") == F.col("_pid"), "left_semi")
    per_cell = hits.groupBy("cell_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_signatures"),
        F.count_distinct("pert_id").cast("long").alias("n_touchstone"),
    )
    return per_cell.select(
        "cell_id", "n_signatures", "n_touchstone", F.lit(total).cast("long").alias("n_touchstone_total"),
        F.try_divide(F.col("n_touchstone"), F.lit(total)).cast("double").alias("share"),
    )


def filter_annotations(annotated: DataFrame, field: str, values: Sequence) -> DataFrame:
    """Keep annotated signatures by one field: touchstone flags in ``values``, or tokens of another field's first entry."""
    if field == "touchstone":
        return filter_touchstone_flags(annotated, values)
    return filter_annotation_tokens(annotated, field, values)


def target_gene_response(sigs: DataFrame, matrix: DataFrame, perts: DataFrame, drugs: DataFrame, genes: DataFrame) -> DataFrame:
    """Mean expression of each compound's annotated target genes over its signatures.

    Returns ``(pert_id, gene_id, gene_symbol, n_signatures, mean_value)``. Targets
    are the tokens of all drug entries of a compound that equal a gene symbol;
    genes that share a symbol count each. Null, NaN and absent values are left
    out, and a gene without any gives no row. The positions to read go to the
    signatures first, and each profile is cut down to them where it is joined.
    """
    targets = (
        annotate_signatures(sigs, perts, drugs)
        .select("pert_id", "target")
        .dropDuplicates(["pert_id"])
        .select("pert_id", F.explode(F.flatten(F.transform("target", lambda t: F.coalesce(split_bar(t), F.array())))).alias("_t"))
        .distinct()
    )
    read = targets.join(genes, F.col("_t") == F.col("gene_symbol")).groupBy("pert_id")
    read = read.agg(F.collect_list(F.struct("gene_id", "gene_symbol", "gene_idx")).alias("_genes"))
    profiles = matrix.select(F.col("sample_id").alias("sig_id"), "profile")
    values = F.transform(
        "_genes",
        lambda g: F.struct(g["gene_id"].alias("gene_id"), g["gene_symbol"].alias("gene_symbol"),
                           F.get("profile", g["gene_idx"]).cast("double").alias("v")),
    )
    found = sigs.select("sig_id", "pert_id").join(read, "pert_id").join(profiles, "sig_id")
    found = found.select("pert_id", F.explode(values).alias("g")).where(F.col("g.v").isNotNull() & ~F.isnan("g.v"))
    return found.groupBy("pert_id", "g.gene_id", "g.gene_symbol").agg(
        F.count(F.lit(1)).alias("n_signatures"), F.avg("g.v").alias("mean_value")
    )
